"""Streaming jobs that score incoming sentences with a previously fitted and saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit
from pyspark.sql.streaming import StreamingQuery

from phraseloom.functions.columns import utc_date
from phraseloom.operators.corpus import with_terms
from phraseloom.operators.matching import Matcher
from phraseloom.operators.weighting import TermModel
from phraseloom.sources.journal import Journal
from phraseloom.streaming.batches import start_foreach_batch, filter_new_rows

_COVERAGE_COUNTS = ("request_count", "term_count", "unknown_count", "empty_vectors")


def stream_matches(
    requests: DataFrame,
    matcher: Matcher,
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each request's best match to :func:`answers` exactly once, even if the request is redelivered."""

    def match_batch(batch: DataFrame) -> None:
        journal = Journal(batch.sparkSession, output_path)
        new_requests = filter_new_rows(
            batch.select("request_id", "text"), answers(journal), "request_id"
        )
        best_matches = matcher.match(new_requests).where(col("rank") == 1).drop("rank")
        journal.commit(
            "match",
            {
                "answers": new_requests.select("request_id").join(
                    best_matches, "request_id", "left"
                )
            },
        )

    return start_foreach_batch(requests, match_batch, checkpoint, interval)


def answers(journal: Journal) -> DataFrame:
    """Read all match results. ``sid``, ``sim`` and ``matched_text`` are null for unmatched requests."""
    return journal.read(
        "answers", "request_id bigint, sid bigint, sim double, matched_text string"
    )


def stream_coverage(
    requests: DataFrame,
    model: TermModel,
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update :func:`daily_coverage`. Late requests count toward their event date."""

    def update_coverage(batch: DataFrame) -> None:
        journal = Journal(batch.sparkSession, output_path)
        processed_ids = journal.read("counted_requests", "request_id bigint")
        new_requests = filter_new_rows(
            batch.select("request_id", "text", "requested_at"),
            processed_ids,
            "request_id",
        )
        counts = daily_coverage(journal).unionByName(
            _coverage_per_request(new_requests, model)
        )
        daily_totals = counts.groupBy("request_day").agg(
            *(F.sum(name).alias(name) for name in _COVERAGE_COUNTS)
        )
        journal.commit(
            "coverage",
            {
                "days": daily_totals,
                "counted_requests": new_requests.select("request_id"),
            },
            whole=["days"],
        )

    return start_foreach_batch(requests, update_coverage, checkpoint, interval)


def daily_coverage(journal: Journal) -> DataFrame:
    """Read counts per UTC day of requests, terms, unknown (unweighted) terms, and requests with no known terms."""
    return journal.read(
        "days",
        ", ".join(
            ["request_day date", *(f"{name} bigint" for name in _COVERAGE_COUNTS)]
        ),
    )


def _coverage_per_request(requests: DataFrame, model: TermModel) -> DataFrame:
    occurrences = with_terms(requests).select(
        "request_id",
        utc_date("requested_at").alias("request_day"),
        explode_outer("terms").alias("term"),
    )
    return (
        model.join_terms(occurrences, model.weighted_terms(), "left")
        .groupBy("request_id", "request_day")
        .agg(
            lit(1).alias("request_count"),
            count("term").alias("term_count"),
            (count("term") - count("df")).alias("unknown_count"),
            (count("df") == 0).cast("int").alias("empty_vectors"),
        )
        .drop("request_id")
    )
