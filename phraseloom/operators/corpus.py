"""Common sentence corpus views used as input by most jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from phraseloom.functions import analysis
from phraseloom.functions.columns import with_pushdown_barrier
from phraseloom.functions.languages import SOURCE_LANGUAGE, get_language_text
from phraseloom.operators.joins import lookup_join, materialize_lookup
from phraseloom.operators.weighting import pooled_vectors
from phraseloom.session import stored


def with_source_text(corpus: DataFrame, language: str = SOURCE_LANGUAGE) -> DataFrame:
    """Add ``text``, the source-language value of the ``txt`` map, or null if it is missing."""
    return corpus.withColumn("text", get_language_text(col("txt"), language))


def source_sentences(corpus: DataFrame, language: str = SOURCE_LANGUAGE) -> DataFrame:
    """Add the source-language ``text`` and drop sentences that have none."""
    return with_source_text(corpus, language).where(col("text").isNotNull())


def with_terms(rows: DataFrame) -> DataFrame:
    """Add a ``terms`` column extracted from ``text``."""
    return rows.withColumn("terms", with_pushdown_barrier(analysis.terms(col("text"))))


def analyse(rows: DataFrame, *keep_columns: str) -> DataFrame:
    """Extract ``terms`` from ``text`` and store them with ``keep_columns`` to avoid recomputing the analysis."""
    return stored(with_terms(rows).select(*keep_columns, "terms"), dense=True)


def latest_topic_rows(corpus: DataFrame) -> DataFrame:
    """Return the rows of the latest version (highest ``doc_id``) of each URI."""
    latest_doc_ids = materialize_lookup(
        corpus.groupBy("uri").agg(F.max("doc_id").alias("doc_id"))
    )
    return lookup_join(corpus, latest_doc_ids, ["uri", "doc_id"], "left_semi")


def topic_vectors(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``weighting.pooled_vectors`` for the latest version of each ``uri``."""
    return pooled_vectors(
        with_terms(latest_topic_rows(with_source_text(corpus))), "uri"
    )
