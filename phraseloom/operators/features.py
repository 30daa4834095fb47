"""Build and profile MLlib sentence vectors without leaving the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    from_json,
    inline,
    lit,
    sqrt,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from phraseloom.functions.columns import coalesce_zero

_SPARSE_VECTOR_TYPE = 0


def as_ml_vector() -> Column:
    """Convert ``vector_size``, ``term_ids`` and ``weights`` from ``TermModel.sparse_vectors`` to a sparse MLlib vector.

    ``from_json`` is the only built-in function that can produce this type. The JSON round trip is lossless for doubles.
    """
    fields = struct(
        lit(_SPARSE_VECTOR_TYPE).alias("type"),
        col("vector_size").alias("size"),
        col("term_ids").alias("indices"),
        col("weights").alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(
        to_json(struct(fields.alias("vector"))), schema, {"mode": "FAILFAST"}
    )["vector"]


def profile_features(vectors: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(term_id, term, nonzeros, mean_weight, max_weight, norm)`` per ``features`` index, including zeros."""
    fields = unwrap_udt("features")
    weight = col("weight")
    cells = vectors.select(
        inline(arrays_zip(fields["indices"], fields["values"]))
    ).toDF("term_id", "weight")
    statistics = cells.groupBy("term_id").agg(
        count("*").alias("nonzeros"),
        (F.sum(weight) / vectors.count()).alias("mean_weight"),
        F.max(weight).alias("max_weight"),
        sqrt(F.sum(weight * weight)).alias("norm"),
    )
    return dictionary.join(statistics, "term_id", "left").select(
        "term_id",
        "term",
        *(coalesce_zero(name).alias(name) for name in statistics.columns[1:])
    )
