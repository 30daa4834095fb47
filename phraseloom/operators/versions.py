"""Detect changes between topic versions and find sentences reused across topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct, when

from phraseloom.functions.columns import digest, coalesce_zero
from phraseloom.operators.corpus import with_source_text
from phraseloom.operators.joins import lookup_join
from phraseloom.operators.ordering import add_exclusive_running_max
from phraseloom.session import materialize

DELIVERY_ORDER = ("modified_at", "file_id")


def classify_deliveries(files: DataFrame, previous_results: DataFrame) -> DataFrame:
    """Classify each ``(file_id, uri, modified_at, md5)`` by comparing it with the previous file for its uri.

    Adds ``action`` (``new``, ``changed`` or ``unchanged``) and ``stored_file_id``, the file that was
    loaded with this content. ``previous_results`` is the output of earlier runs and is never reclassified.
    """
    history = previous_results.unionByName(files, allowMissingColumns=True).withColumn(
        "is_news", col("action").isNull()
    )
    with_previous = add_exclusive_running_max(
        history, "previous", struct(*DELIVERY_ORDER, "md5"), ["uri"], DELIVERY_ORDER
    )
    action = (
        when(~col("is_news"), col("action"))
        .when(col("previous").isNull(), "new")
        .when(col("previous.md5") == col("md5"), "unchanged")
        .otherwise("changed")
    )
    stored_file_id = coalesce(
        "stored_file_id", when(action != "unchanged", col("file_id"))
    )
    classified = with_previous.withColumns(
        {"action": action, "stored_file_id": stored_file_id}
    ).drop("previous")
    stored_file = when(
        col("stored_file_id").isNotNull(), struct(*DELIVERY_ORDER, "stored_file_id")
    )
    return (
        add_exclusive_running_max(
            classified, "previous", stored_file, ["uri"], DELIVERY_ORDER
        )
        .where("is_news")
        .withColumn(
            "stored_file_id", coalesce("stored_file_id", "previous.stored_file_id")
        )
        .select(*files.columns, "action", "stored_file_id")
    )


def version_changes(corpus: DataFrame) -> DataFrame:
    """Count the distinct texts ``kept``, ``added`` and ``removed`` per ``(uri, doc_id)`` since ``previous_doc_id``."""
    text_hash = when(col("text").isNotNull(), digest("text"))
    texts = materialize(
        with_source_text(corpus)
        .select("uri", "doc_id", text_hash.alias("wording"))
        .distinct()
    )
    text_counts = texts.groupBy("uri", "doc_id").agg(count("wording").alias("size"))
    versions = materialize(
        add_exclusive_running_max(
            text_counts, "previous", struct("doc_id", "size"), ["uri"], ["doc_id"]
        )
    )
    versions = versions.withColumn("previous_doc_id", col("previous.doc_id"))
    texts = texts.where(col("wording").isNotNull())
    overlaps = (
        lookup_join(texts, versions, ["uri", "doc_id"])
        .join(
            texts.withColumnRenamed("doc_id", "previous_doc_id"),
            ["uri", "previous_doc_id", "wording"],
            "left_semi",
        )
        .groupBy("uri", "doc_id")
        .count()
    )
    unchanged_count = coalesce_zero("count")
    return versions.join(overlaps, ["uri", "doc_id"], "left").select(
        "uri",
        "doc_id",
        "previous_doc_id",
        unchanged_count.alias("kept"),
        (col("size") - unchanged_count).alias("added"),
        (coalesce_zero("previous.size") - unchanged_count).alias("removed"),
    )


def reused_sentences(corpus: DataFrame) -> DataFrame:
    """Return the non-empty texts that appear verbatim under multiple uris, with their usage counts."""
    return (
        with_source_text(corpus)
        .where(col("text") != "")
        .groupBy("text")
        .agg(
            F.min("sid").alias("first_sid"),
            count("*").alias("sentence_count"),
            count_distinct("doc_id").alias("document_count"),
            count_distinct("uri").alias("topic_count"),
        )
        .where(col("topic_count") > 1)
    )
