"""Test streaming jobs across restarts, with late or duplicate rows and replayed micro-batches."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from phraseloom.operators.matching import Matcher
from phraseloom.plans.loading import loaded_sentences
from phraseloom.sources import tables
from phraseloom.sources.journal import Journal
from phraseloom.sources.store import Store
from phraseloom.streaming.frequencies import current_idf, stream_frequencies
from phraseloom.streaming.requests import (
    answers,
    daily_coverage,
    stream_coverage,
    stream_matches,
)
from phraseloom.streaming.store import stream_topics, stream_writes
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_timestamp,
    create_df,
)

SECONDS_PER_DAY = 86_400
CORPUS_ROWS = [
    (sid, 1, "uri", 0, {"en": text}, None, make_timestamp(-sid))
    for sid, text in enumerate(
        ["Start the server.", "42", "Stop the server.", "Start it."], 1
    )
]
REQUEST_BATCHES = [
    [
        (2, None, "de", "Starting servers", make_timestamp(SECONDS_PER_DAY)),
        (4, None, "de", None, make_timestamp(SECONDS_PER_DAY)),
    ],
    [
        (1, None, "de", "Start anew", make_timestamp(0)),
        (2, None, "de", "Starting servers", make_timestamp(SECONDS_PER_DAY)),
        (3, 1, "de", "Hm", make_timestamp(SECONDS_PER_DAY)),
    ],
]


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def run(spark, tmp_path):
    """Return a runner that feeds batches one at a time, failing the job after each journal commit to force a replay."""
    original_commit = Journal.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped")

    def run_batches(table, batches, start_query):
        input_dir = tmp_path / "inbox"
        checkpoint = f"{tmp_path}/checkpoint"
        input_dir.mkdir()
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                create_arrow_table(table.schema, rows),
                input_dir / f"{batch_index}.parquet",
            )
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(Journal, "commit", commit_then_fail)
                start_query(
                    table.read_stream(spark, str(input_dir)), checkpoint
                ).awaitTermination()
            start_query(
                table.read_stream(spark, str(input_dir)), checkpoint
            ).awaitTermination()

    return run_batches


@pytest.fixture(scope="module")
def matcher(spark):
    return Matcher.fit(create_df(spark, tables.CORPUS_SENTENCES.schema, CORPUS_ROWS))


def test_sentence_ids_share_one_counter_across_batches(spark, run, path):
    first_file = (5, "a", make_timestamp(9), "<p>One. Two.</p>")
    late_file = (1, "b", make_timestamp(0), "<p>Three.</p>")
    malformed_file = (2, "c", make_timestamp(0), "<p>")
    batches = [[first_file, malformed_file], [late_file, first_file, malformed_file]]
    run(
        tables.TOPIC_FILES,
        batches,
        lambda files_df, checkpoint: stream_topics(files_df, path, checkpoint),
    )
    store = Store(spark, path)
    assert_same_rows(
        loaded_sentences(store).select("sid", "text"),
        [(1, "One."), (2, "Two."), (3, "Three.")],
    )
    assert_same_rows(
        store.read("rejected_files").select("file_id", "status"), [(2, "malformed")]
    )
    assert store.counter("sentenceId") == 3


def test_late_write_does_not_overwrite_newer_write(spark, run, path):
    batches = [
        [
            (1, "a", "set", "newer", None, make_timestamp(5)),
            (2, "b", "set", "older", None, make_timestamp(5)),
        ],
        [
            (3, "a", "set", "older", None, make_timestamp(1)),
            (4, "b", "set", "newer", None, make_timestamp(5)),
            (5, "c", "add", "", 0, make_timestamp(9)),
        ],
    ]
    run(
        tables.STORE_WRITES,
        batches,
        lambda writes_df, checkpoint: stream_writes(writes_df, path, checkpoint),
    )
    assert_same_rows(Store(spark, path).entries(), [("a", "newer"), ("b", "newer")])


def test_each_request_is_answered_exactly_once(spark, run, path, matcher):
    run(
        tables.MATCH_REQUESTS,
        REQUEST_BATCHES,
        lambda requests_df, checkpoint: stream_matches(
            requests_df, matcher, path, checkpoint
        ),
    )
    expected = [
        (1, 4, 1.0, "Start it."),
        (2, 1, 1.0, "Start the server."),
        (3, *[None] * 3),
        (4, *[None] * 3),
    ]
    assert_same_rows(answers(Journal(spark, path)), expected)


def test_late_requests_are_aggregated_by_event_date(spark, run, path, matcher):
    model = matcher.model
    run(
        tables.MATCH_REQUESTS,
        REQUEST_BATCHES,
        lambda requests_df, checkpoint: stream_coverage(
            requests_df, model, path, checkpoint
        ),
    )
    expected = [(date(2024, 1, 1), 1, 2, 1, 0), (date(2024, 1, 2), 3, 3, 1, 2)]
    assert_same_rows(daily_coverage(Journal(spark, path)), expected)


def test_document_frequencies_accumulate_across_batches(spark, run, path):
    batches = [CORPUS_ROWS[:2], CORPUS_ROWS[2:]]
    run(
        tables.CORPUS_SENTENCES,
        batches,
        lambda corpus_df, checkpoint: stream_frequencies(corpus_df, path, checkpoint),
    )
    assert_same_rows(
        current_idf(Journal(spark, path)),
        [("start", 2, 2.0, make_timestamp(-4)), ("server", 2, 2.0, make_timestamp(-3))],
    )
