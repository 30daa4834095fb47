"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage consumes the full
output of the previous one, and all but the last preserve the input schema, including any extra columns.
Null text is treated as an empty string, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from phraseloom.llm import recipe
from phraseloom.llm.decontamination import find_leaks
from phraseloom.llm.jaccard import jaccard_classes
from phraseloom.llm.packing import pack_sequences
from phraseloom.llm.secrets import redacted
from phraseloom.llm.selection import deduplicate_by_id, exclude_ids
from phraseloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from phraseloom.llm.token_counts import count_tokens
from phraseloom.session import build_session, ensure_parallelism, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose compression classifier score meets the quality threshold."""
    model = recipe.train_quality_classifier(docs, LABELS.read(spark, sf_dir))
    return ensure_parallelism(docs, "doc_id").where(
        model.score("text") >= recipe.QUALITY.threshold
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    IDs are unique after this stage: the first row in sort order is kept for each ID, and null IDs are dropped.
    """
    docs = deduplicate_by_id(docs)
    clusters = jaccard_classes(docs, count_links=False)
    return exclude_ids(docs, clusters.where(col("doc_id") != col("component_id")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_ids(docs, find_leaks(docs, BENCHMARK.read(spark, sf_dir)))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return docs.withColumn("text", redacted("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document chunk."""
    return pack_sequences(
        count_tokens(docs, recipe.load_token_counter()), recipe.SEQUENCE_COSTS
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Like :func:`run`, but write each stage's result to a new ``<output>/<stage name>`` directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder that gets one table per stage")
    arguments = parser.parse_args()
    publish(build_session(), arguments.tables, arguments.output)
