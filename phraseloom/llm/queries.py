"""Predefined training-data queries over a directory of input tables; each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from phraseloom.llm.chat import rotate_perspectives
from phraseloom.llm.decontamination import flag_leaks
from phraseloom.llm.forest import embedding_classes
from phraseloom.llm.jaccard import jaccard_classes
from phraseloom.llm.packing import pack_sequences
from phraseloom.llm.quality import score_quality
from phraseloom.llm.recipe import (
    QUALITY,
    SEQUENCE_COSTS,
    TOKEN_LIMIT,
    TOXICITY,
    URL_RULES,
    train_quality_classifier,
    load_token_counter,
    train_toxicity_classifier,
)
from phraseloom.llm.secrets import KNOWN_PATTERNS, ScanSettings, scan_secrets
from phraseloom.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from phraseloom.llm.token_counts import count_tokens
from phraseloom.llm.toxicity import score_toxicity
from phraseloom.llm.urls import filter_urls


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using the compression-based classifier."""
    documents = DOCUMENTS.read(spark, data_dir)
    return QUALITY.report(
        score_quality(
            documents, train_quality_classifier(documents, LABELS.read(spark, data_dir))
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its flagged sentences."""
    documents = DOCUMENTS.read(spark, data_dir)
    return TOXICITY.report(
        score_toxicity(
            documents,
            train_toxicity_classifier(documents, LABELS.read(spark, data_dir)),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation.

    Labels are matched to pages by id. A page is bad if it is labelled low quality or toxic.
    """
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    page_labels = LABELS.read(spark, data_dir).select(
        col("doc_id").alias("page_id"), is_bad.alias("is_bad")
    )
    return filter_urls(PAGES.read(spark, data_dir), page_labels, URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to packed training sequences of several lengths."""
    return pack_sequences(
        count_tokens(DOCUMENTS.read(spark, data_dir), load_token_counter()),
        SEQUENCE_COSTS,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document and flag those over the token limit."""
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), load_token_counter())
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep per cluster."""
    return embedding_classes(EMBEDDINGS.read(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches.

    The span of an assignment is the whole match, from the first letter of its name to the end of its value.
    """
    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(
        DOCUMENTS.read(spark, data_dir), ScanSettings(whole_matches=True)
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching benchmark items."""
    return flag_leaks(DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation once per participant, with that speaker as the assistant and a matching loss mask."""
    return rotate_perspectives(CONVERSATIONS.read(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return jaccard_classes(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
