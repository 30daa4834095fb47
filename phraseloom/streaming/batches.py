"""Micro-batch helpers shared by all streaming jobs.

Spark replays a batch if the job stopped before checkpointing it, and the source logs also
contain duplicates. Every job therefore writes each batch in a single commit and is idempotent.
No job uses a watermark, because rows can arrive weeks late and must still be processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from phraseloom.session import materialize, scratch_scope


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The query triggers every ``interval``. If ``interval`` is None, it processes the available data and stops.
    """

    def process_with_cleanup(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(process_with_cleanup).start()


def filter_new_rows(batch: DataFrame, processed: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch, drop rows whose ``key`` is already in ``processed``, and materialize the result.

    IDs increase over time, so filtering ``processed`` to the batch's key range lets the scan skip most of the history.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    processed_keys = processed.select(key).where(
        col(key).between(lit(min_key), lit(max_key))
    )
    return materialize(batch.distinct().join(processed_keys, key, "left_anti"))
