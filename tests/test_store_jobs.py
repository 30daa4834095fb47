"""Tests for store state after a successful job run, a mid-run failure and a rerun."""

import json
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, second, udf

from phraseloom.plans import loading, maintenance, models, translating, writes
from phraseloom.sources import tables
from phraseloom.sources.journal import Journal
from phraseloom.sources.store import Store
from tests.plain import store as plain
from tests.plain import topics
from tests.support import assert_same_rows, read_bodies, create_df, read_records


@pytest.fixture
def read(spark, awkward_dir):
    return lambda table: table.read(spark, awkward_dir)


@pytest.fixture
def original(awkward_dir):
    return read_bodies(awkward_dir)


@pytest.fixture
def store(spark, read, tmp_path):
    return Store.create(spark, f"{tmp_path}/store [1]", read(tables.STORE_ENTRIES))


@pytest.fixture
def output(spark, tmp_path):
    return Journal(spark, f"{tmp_path}/output")


def read_current_entries(store):
    """Reopen the store and return its latest committed entries as a dict."""
    return dict(Store(store.spark, store.path).entries().collect())


@contextmanager
def stopping_before_publishing():
    """Make the next commit fail after writing its tables but before publishing them."""
    original_commit = Journal.commit

    def failing_commit(journal, job, output_tables, *args, **kwargs):
        failing_df = journal.spark.range(1).select(
            raise_error(lit("stopped")).cast("int").alias("never")
        )
        return original_commit(
            journal, job, {**output_tables, "failure": failing_df}, *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(Journal, "commit", failing_commit)
        yield


def test_upserts_deletes_and_compaction(spark, store, original):
    store.upsert(
        "first",
        create_df(
            spark,
            tables.STORE_ENTRIES.schema,
            [("Doc", None), ("new", "1"), ("gone", "1")],
        ),
    )
    store.upsert(
        "second",
        create_df(spark, tables.STORE_ENTRIES.schema, [("new", "2"), ("gone", None)]),
    )
    expected = {key: body for key, body in original.items() if key != "Doc"} | {
        "new": "2"
    }
    assert read_current_entries(store) == expected
    store.compact()
    assert read_current_entries(store) == expected


def test_key_lookup_uses_predicate_pushdown(store, capsys):
    store.get("Doc").explain("formatted")
    assert "EqualTo(doc_key,Doc)" in capsys.readouterr().out


def test_stale_writer_is_rejected(spark, store):
    stale_store = Store(spark, store.path)
    store.upsert("first", store.counter_entry("counter", 1))
    with pytest.raises(RuntimeError, match="Another job"):
        stale_store.upsert("second", store.counter_entry("counter", 2))
    assert read_current_entries(store)["counter"] == "1"


def test_load_stores_each_file_exactly_once(store, read, original, awkward_dir):
    with stopping_before_publishing():
        loading.load_topics(read(tables.TOPIC_FILES), store)
    assert read_current_entries(store) == original
    for _ in range(2):
        loading.load_topics(read(tables.TOPIC_FILES), store, language="de")

    files = {
        file.file_id: (file.content, topics.status(file.content))
        for file in read_records(awkward_dir, "topic_files")
    }
    final = read_current_entries(store)
    new_documents = plain.get_valid_documents(
        {key: body for key, body in final.items() if key not in original}
    )
    sentences = [
        sentence
        for document in new_documents.values()
        for sentence in document["sentences"]
    ]
    assert (
        len(new_documents)
        == len(final) - len(original)
        == sum(status == "ok" for _, status in files.values())
    )
    assert sorted(sentence["id"] for sentence in sentences) == list(
        range(41, int(final["sentenceId"]) + 1)
    )
    assert all(sentence["txt"].keys() == {"de"} for sentence in sentences)
    assert all(
        final[key] == body for key, body in original.items() if key != "sentenceId"
    )
    expected_rejected = [
        (file_id, *file) for file_id, file in files.items() if file[1] != "ok"
    ]
    assert_same_rows(
        store.read("rejected_files").select("file_id", "content", "status"),
        expected_rejected,
    )


def test_load_recovers_from_task_failures(spark, read, awkward_dir, tmp_path):
    @udf("string")
    def fail_first_attempt(content):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return content

    store = Store(spark, str(tmp_path))
    loading.load_topics(
        read(tables.TOPIC_FILES).withColumn("content", fail_first_attempt("content")),
        store,
    )
    valid_files = (
        file
        for file in read_records(awkward_dir, "topic_files")
        if topics.status(file.content) == "ok"
    )
    texts = [
        text for file in valid_files for _, text in topics.parse(file.content).sentences
    ]
    assert_same_rows(
        loading.loaded_sentences(store).select("sid", "text"), enumerate(texts, 1)
    )


def test_checksums_persist_across_runs(spark, read, tmp_path):
    files_df = read(tables.TOPIC_FILES)
    full_load_store = Store(spark, f"{tmp_path}/a")
    incremental_store = Store(spark, f"{tmp_path}/b")
    loading.load_topics(files_df, full_load_store, only_changed=True)
    for batch_df in (files_df.where(second("modified_at") < 6), files_df, files_df):
        loading.load_topics(batch_df, incremental_store, only_changed=True)
    assert_same_rows(
        loading.delivery_ledger(incremental_store),
        loading.delivery_ledger(full_load_store),
    )
    assert len(read_current_entries(incremental_store)) == len(
        read_current_entries(full_load_store)
    )


def test_increments_are_applied_exactly_once(store, read, original, awkward_dir):
    with stopping_before_publishing():
        writes.replay_writes(store, read(tables.STORE_WRITES))
    for _ in range(2):
        writes.replay_writes(store, read(tables.STORE_WRITES))
    assert (
        read_current_entries(store)
        == plain.replay_writes(original, read_records(awkward_dir, "store_writes"))[0]
    )
    rejection_reasons = {row.problem for row in store.read("rejected_writes").collect()}
    assert rejection_reasons == {"no key", "unknown op", "no body", "no amount"}


def test_duplicate_documents_is_idempotent(store, read, original):
    writes.duplicate_documents(store, read(tables.KEY_REQUESTS))
    copies = writes.duplicate_documents(store, read(tables.KEY_REQUESTS)).collect()
    assert read_current_entries(store) == original | {
        copy.new_key: original[copy.source_key] for copy in copies
    }
    assert len({copy.source_key for copy in copies}) == len(copies)


def test_repair_changes_only_ids_and_the_counter(store, original):
    repairs = maintenance.repair_sentence_ids(store).collect()
    expected = {key: plain.parse(body) for key, body in original.items()}
    for repair in repairs:
        expected[repair.doc_key]["sentences"][repair.ord]["id"] = repair.new_sid
    expected["sentenceId"] = max(repair.new_sid for repair in repairs)
    assert {
        key: plain.parse(body) for key, body in read_current_entries(store).items()
    } == expected
    assert maintenance.repair_sentence_ids(store).isEmpty()


def test_pruning_removes_stale_similarity_entries(store, original):
    results_by_key = {
        row.doc_key: row for row in maintenance.prune_similarity_lists(store).collect()
    }
    final = read_current_entries(store)
    for key, body in original.items():
        action = results_by_key[key].action if key in results_by_key else "kept"
        if action == "trimmed":
            assert [
                element["id"] for element in json.loads(final[key])["sims"]
            ] == results_by_key[key].kept_ids
        else:
            assert final.get(key) == (body if action == "kept" else None)
    assert {
        row.action for row in maintenance.prune_similarity_lists(store).collect()
    } == {"kept"}


def test_invalid_documents_are_quarantined_or_raise_in_strict_mode(
    read, output, original
):
    maintenance.validate_documents(read(tables.STORE_ENTRIES), output)
    document_statuses = [
        (key, body, plain.status(body)) for key, body in original.items()
    ]
    assert_same_rows(
        output.read("rejected_documents"),
        [row for row in document_statuses if row[2] not in ("valid", "other")],
    )
    with pytest.raises(SparkRuntimeException, match="does not decode"):
        maintenance.validate_documents(read(tables.STORE_ENTRIES), output, strict=True)


def test_exported_documents_match_stdlib_json_output(spark, data_dir, tmp_path):
    documents = {}
    for row in sorted(
        read_records(data_dir, "corpus_sentences"), key=lambda row: (row.pos, row.sid)
    ):
        documents.setdefault(row.doc_id, []).append(row)
    expected = [
        (doc_id, len(rows), plain.build_document_body(rows))
        for doc_id, rows in documents.items()
    ]
    exported_df = maintenance.export_documents(
        tables.CORPUS_SENTENCES.read(spark, data_dir), f"{tmp_path}/lines"
    )
    assert_same_rows(exported_df, expected)
    assert_same_rows(
        spark.read.text(f"{tmp_path}/lines"), [row[2:] for row in expected]
    )


def test_every_edit_is_applied_or_quarantined(read, output, awkward_dir):
    texts_df = translating.apply_edits(
        read(tables.CORPUS_SENTENCES), read(tables.TRANSLATION_EDITS), output
    )
    applied_count = sum(row.edits_applied for row in texts_df.collect())
    assert applied_count + output.read("rejected_edits").count() == len(
        read_records(awkward_dir, "translation_edits")
    )
    assert output.read("sentences").count() == len(
        read_records(awkward_dir, "corpus_sentences")
    )


def test_extend_dictionary_is_idempotent(spark, output):
    models.save_dictionary(
        create_df(spark, "term string, term_id bigint", [("old", 0)]), output
    )
    requests_df = create_df(
        spark,
        "request_id bigint, terms array<string>",
        [(2, ["a", "z"]), (1, ["z", "old", "b"])],
    )
    for _ in range(2):
        extended_df = models.extend_dictionary(output, requests_df)
        assert_same_rows(
            extended_df, [("old", 0, None), ("z", 1, 1), ("b", 2, 1), ("a", 3, 2)]
        )
