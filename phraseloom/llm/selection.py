"""Filter and deduplicate documents by id, avoiding a shuffle of their text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct, to_json

from phraseloom.operators.joins import materialize_lookup


def exclude_ids(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``rejected`` on ``doc_id``. Ids are broadcast only if their measured size is small."""
    rejected_ids = materialize_lookup(rejected.select("doc_id")).alias("rejected")
    return documents.alias("kept").join(
        rejected_ids, col("kept.doc_id").eqNullSafe(col("rejected.doc_id")), "left_anti"
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose JSON representation sorts first.

    Only rows with duplicate ids are aggregated in full.
    """
    documents = documents.dropna(subset="doc_id")
    duplicate_ids = (
        documents.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicate_rows = documents.select("doc_id", struct("*").alias("row")).join(
        materialize_lookup(duplicate_ids), "doc_id", "left_semi"
    )
    deduplicated = (
        duplicate_rows.groupBy("doc_id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return exclude_ids(documents, duplicate_ids).union(deduplicated)
