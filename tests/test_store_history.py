"""Tests for repeated job runs on one store: concurrent writers, late-arriving data and long commit histories."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from uuid import UUID

import pytest
from pyspark.sql.functions import col, pmod

from phraseloom.functions.columns import newest_first_uuid
from phraseloom.operators import documents
from phraseloom.operators.matching import Matcher, extract_request_terms
from phraseloom.plans import loading, models, writes
from phraseloom.sources import journal
from phraseloom.sources.journal import CommitConflictError, Journal
from phraseloom.sources.store import Store
from phraseloom.sources.tables import (
    CORPUS_SENTENCES,
    STORE_ENTRIES,
    STORE_WRITES,
    TOPIC_FILES,
)
from phraseloom.streaming.store import merge_writes
from tests.plain import store as plain
from tests.support import (
    assert_same_rows,
    make_timestamp,
    read_bodies,
    read_english_texts,
    create_df,
    read_records,
    to_tuples,
)


def count_scanned_rows(df):
    """Execute a query over a single Parquet table and return the number of rows scanned."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path, monkeypatch):
    barrier = Barrier(2)
    original_publish = journal._CommitMarkers.publish

    def publish_after_barrier(*args):
        barrier.wait(timeout=60)
        return original_publish(*args)

    monkeypatch.setattr(journal._CommitMarkers, "publish", publish_after_barrier)
    stores = [Store(spark, str(tmp_path)) for _ in range(2)]
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(store.upsert, "race", store.counter_entry("key", n))
            for n, store in enumerate(stores)
        ]
    (winner,) = (n for n, future in enumerate(futures) if future.exception() is None)
    assert isinstance(futures[1 - winner].exception(), CommitConflictError)
    assert to_tuples(Store(spark, str(tmp_path)).entries()) == [("key", str(winner))]


def test_load_retries_after_commit_conflict(spark, tmp_path):
    files = [
        (file_id, "uri", make_timestamp(0), f"<p>Text {file_id}.</p>")
        for file_id in range(3)
    ]
    stale_store = Store(spark, str(tmp_path))
    concurrent_store = Store(spark, str(tmp_path))
    loading.load_topics(
        create_df(spark, TOPIC_FILES.schema, files[1:]), concurrent_store
    )
    loading.load_topics(create_df(spark, TOPIC_FILES.schema, files[:2]), stale_store)
    assert_same_rows(
        loading.loaded_sentences(stale_store).select("file_id", "sid"),
        [(1, 1), (2, 2), (0, 3)],
    )
    assert stale_store.counter("sentenceId") == 3


def test_uuid_keys_sort_newest_first(spark):
    timestamps = [make_timestamp(seconds) for seconds in (-6e10, -1, 0, 1e-6, 1e11)]
    rows = [
        (timestamp, number)
        for timestamp in timestamps
        for number in (-(2**63), -1, 0, 1, 2**62, 2**63 - 1)
    ]
    keyed_df = create_df(spark, "time timestamp, number bigint", rows).withColumn(
        "key", newest_first_uuid(col("time"), col("number"))
    )
    keys = [key for *_, key in sorted(to_tuples(keyed_df))]
    assert keys == sorted(set(keys), reverse=True)
    assert all(UUID(key).version == 8 and str(UUID(key)) == key for key in keys)


def test_late_arriving_file_does_not_overwrite_newer_version(
    spark, sample_dir, tmp_path
):
    files_df = TOPIC_FILES.read(spark, sample_dir)
    incremental_store = Store(spark, f"{tmp_path}/steps")
    loading.save_topics_by_uri(files_df.where("file_id % 3 = 0"), incremental_store)
    assert_same_rows(
        loading.save_topics_by_uri(
            files_df.where("file_id % 6 != 0"), incremental_store
        ),
        loading.save_topics_by_uri(files_df, Store(spark, f"{tmp_path}/once")),
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_write_log_replay_is_independent_of_batching(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    store = Store.create(spark, str(tmp_path), STORE_ENTRIES.read(spark, data_dir))
    writes_df = STORE_WRITES.read(spark, data_dir)
    for batch_id in (2, 0):
        writes.replay_writes(store, writes_df.where(pmod("write_id", 3) == batch_id))
    store.compact()
    last_ids_df = writes.replay_writes(store, writes_df)
    assert (
        dict(to_tuples(store.entries())),
        dict(to_tuples(last_ids_df)),
    ) == plain.replay_writes(
        read_bodies(data_dir), read_records(data_dir, "store_writes")
    )


def test_discovered_files_with_colliding_ids_are_each_loaded_once(spark, tmp_path):
    contents = {name: f"<p>{name}</p>" for name in "abc"}
    rows = [
        (7, name, make_timestamp(0), content, hashlib.md5(content.encode()).hexdigest())
        for name, content in contents.items()
    ]
    store = Store(spark, str(tmp_path))
    for batch in (rows[:1], rows, rows):
        loading.load_found_topics(
            create_df(spark, f"{TOPIC_FILES.schema}, md5 string", batch), store
        )
    assert_same_rows(
        loading.loaded_sentences(store).select("uri", "text"), zip("abc", "abc")
    )


def test_compaction_enables_data_skipping_for_small_batches(spark, tmp_path):
    def create_set_writes(start_id, count):
        return spark.range(start_id, start_id + count).selectExpr(
            "id AS write_id",
            "md5(string(id % 20000)) AS doc_key",
            "'set' AS op",
            "string(id) AS body",
            "0L AS amount",
            "timestamp_seconds(id) AS written_at",
        )

    store = Store(spark, str(tmp_path))
    for start_id in (0, 15_000):
        merge_writes(store, create_set_writes(start_id, 15_000))
    store.compact()
    for table_name in ("entries", "write_versions"):
        assert all("-compact-" in path for path in store.read(table_name).inputFiles())
        assert store.read(table_name).count() == 20_000
        assert (
            1
            <= count_scanned_rows(
                store.read(table_name, near=create_set_writes(5, 1).select("doc_key"))
            )
            < 20_000 / 2
        )
    merge_writes(store, create_set_writes(5, 1))
    assert store.get(hashlib.md5(b"5").hexdigest()).first().body == "20005"


def test_saved_matcher_prunes_index_for_small_batches(spark, sample_dir, tmp_path):
    fitted_matcher = Matcher.fit(CORPUS_SENTENCES.read(spark, sample_dir))
    model_journal = Journal(spark, str(tmp_path))
    models.save_matcher(fitted_matcher, model_journal)
    loaded_matcher = models.load_matcher(model_journal)
    requests_df = create_df(
        spark,
        "request_id bigint, text string",
        list(read_english_texts(sample_dir).items())[:3],
    )
    assert_same_rows(
        loaded_matcher.match(requests_df), fitted_matcher.match(requests_df)
    )
    assert (
        0
        < loaded_matcher._index_for(
            loaded_matcher.model.unit_vectors(extract_request_terms(requests_df))
        ).count()
        < fitted_matcher.index.count() / 20
    )
