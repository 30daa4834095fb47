"""Built-in queries over a directory of input tables. Each is a function ``(spark, data_dir) -> DataFrame``.

Input tables are never modified. Queries that write output use a new directory under
``spark.checkpoint.dir`` and, if they need a store, work on a copy. To choose the output location,
call the underlying job in ``phraseloom.plans`` directly.
"""
