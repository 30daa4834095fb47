"""Incremental document frequencies over a stream of sentences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_distinct, col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from phraseloom.operators.corpus import source_sentences, with_terms
from phraseloom.operators.weighting import MIN_OCCURRENCE
from phraseloom.sources.journal import Journal
from phraseloom.streaming.batches import start_foreach_batch

# Terms are never empty, so the empty string is a safe sentinel key for the total sentence count.
_SENTENCE_COUNT_KEY = ""


def stream_frequencies(
    corpus: DataFrame, output_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Count sentences per term in Spark's state store and upsert the totals updated by each batch.

    Writing totals rather than increments makes batch replays idempotent.
    """
    term_col = explode(
        array_append(array_distinct("terms"), _SENTENCE_COUNT_KEY)
    ).alias("term")
    totals = (
        with_terms(source_sentences(corpus))
        .select(term_col, "loaded_at")
        .groupBy("term")
        .agg(count("*").alias("df"), F.min("loaded_at").alias("first_seen"))
    )

    def upsert_totals(updated_totals: DataFrame) -> None:
        journal = Journal(updated_totals.sparkSession, output_path)
        journal.commit(
            "frequencies", {"frequencies": updated_totals}, keyed=["frequencies"]
        )

    return start_foreach_batch(
        totals, upsert_totals, checkpoint, interval, output_mode="update"
    )


def current_idf(journal: Journal, min_occurrence: int = MIN_OCCURRENCE) -> DataFrame:
    """Return the current ``(term, df, idf, first_seen)`` for terms in more than ``min_occurrence`` sentences."""
    totals = journal.read("frequencies", "term string, df bigint, first_seen timestamp")
    sentence_count = (
        totals.where(col("term") == _SENTENCE_COUNT_KEY).agg(F.max("df")).first()[0]
        or 0
    )
    terms = totals.where(
        (col("term") != _SENTENCE_COUNT_KEY) & (col("df") > min_occurrence)
    )
    return terms.select(
        "term", "df", (lit(sentence_count) / col("df")).alias("idf"), "first_seen"
    )
