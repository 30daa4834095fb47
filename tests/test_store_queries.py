"""Compare store queries with a pure-Python reference that parses a dict of entries with the json module."""

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import unix_millis

from phraseloom.queries import similarity
from phraseloom.queries import store as queries
from phraseloom.sources.tables import CORPUS_SENTENCES
from tests.plain import store as plain
from tests.plain import text
from tests.support import UUID, assert_same_rows, read_bodies, read_records


@pytest.fixture
def store(data_dir):
    return read_bodies(data_dir)


@pytest.fixture
def requests(data_dir):
    return {
        request.request_id: request.doc_key
        for request in read_records(data_dir, "key_requests")
    }


@pytest.fixture
def set_writes(data_dir):
    return [
        write for write in read_records(data_dir, "store_writes") if write.op == "set"
    ]


def get_similarity_elements(body):
    return (
        (plain.get_typed_field(plain.parse(body), "sims", list) or [])
        if plain.entry_type(body) == "sim"
        else []
    )


def test_store_census(spark, data_dir, store):
    sizes_by_group = defaultdict(list)
    for body in store.values():
        sizes_by_group[plain.shape(body), plain.entry_type(body)].append(
            len(body.encode())
        )
    expected = [
        (*group_key, len(sizes), sum(sizes), max(sizes))
        for group_key, sizes in sizes_by_group.items()
    ]
    assert_same_rows(queries.store_census(spark, data_dir), expected)


def test_select_document_keys(spark, data_dir, store):
    documents = {
        key: plain.parse(body)
        for key, body in store.items()
        if plain.entry_type(body) == "document"
    }
    expected = [
        (key, plain.get_typed_field(document, "uri", str))
        for key, document in documents.items()
    ]
    assert_same_rows(queries.select_document_keys(spark, data_dir), expected)


def test_validate_store_documents(spark, data_dir, store):
    sentence_counts = {
        key: len(document["sentences"])
        for key, document in plain.get_valid_documents(store).items()
    }
    expected = [
        (key, plain.status(body), sentence_counts.get(key))
        for key, body in store.items()
    ]
    assert_same_rows(queries.validate_store_documents(spark, data_dir), expected)


def test_store_sentence_rows(spark, data_dir, store):
    assert_same_rows(
        queries.store_sentence_rows(spark, data_dir),
        map(vars, plain.get_sentence_rows(store)),
    )


def test_store_corpus_sentences(spark, data_dir, store):
    documents = plain.get_valid_documents(store)
    keys_oldest_first = sorted(
        reversed(documents), key=lambda key: documents[key]["_updatedAt"]
    )
    expected = []
    for row in plain.get_sentence_rows(store):
        if row.status in ("usable", "no_english"):
            document = documents[row.doc_key]
            doc_id = keys_oldest_first.index(row.doc_key) + 1
            loaded_ms = (
                document["_updatedAt"]
                if abs(document["_updatedAt"]) * 1000 < 2**63
                else None
            )
            texts = sorted(document["sentences"][row.ord]["txt"].items())
            expected.append((row.sid, doc_id, row.uri, row.pos, texts, None, loaded_ms))
    corpus_df = queries.store_corpus_sentences(spark, data_dir)
    assert corpus_df.dtypes == CORPUS_SENTENCES.read(spark, data_dir).dtypes
    assert_same_rows(
        corpus_df.withColumn("loaded_at", unix_millis("loaded_at")), expected
    )


def test_latest_document_versions(spark, data_dir, store):
    documents = plain.get_valid_documents(store)
    version_counts = Counter(document["uri"] for document in documents.values())
    latest = ((key, documents[key]) for key in plain.get_latest_keys(store))
    expected = [
        (
            doc["uri"],
            key,
            doc["_updatedAt"],
            len(doc["sentences"]),
            version_counts[doc["uri"]],
        )
        for key, doc in latest
    ]
    assert_same_rows(queries.latest_document_versions(spark, data_dir), expected)


def test_fetch_documents_by_key(spark, data_dir, store, requests):
    metadata_by_key = {
        key: (
            doc["uri"],
            doc["title"],
            doc["_updatedAt"],
            [sentence["id"] for sentence in doc["sentences"]],
        )
        for key, doc in plain.get_valid_documents(store).items()
    }
    expected = [
        (
            request_id,
            key,
            plain.status(store[key]),
            *metadata_by_key.get(key, [None] * 4),
        )
        for request_id, key in requests.items()
        if key in store
    ]
    assert_same_rows(queries.fetch_documents_by_key(spark, data_dir), expected)


def test_get_sample_entries(spark, data_dir, store, requests):
    def lookup_sample(key):
        if key not in store:
            return "missing", None, None
        fields = [
            plain.get_typed_field(plain.parse(store[key]), name, str)
            for name in ("click", "memo")
        ]
        return ("wrong_shape", None, None) if None in fields else ("found", *fields)

    expected = [
        (request_id, key, *lookup_sample(key)) for request_id, key in requests.items()
    ]
    assert_same_rows(queries.get_sample_entries(spark, data_dir), expected)


def test_lookup_stored_similars(spark, data_dir, store, requests):
    sentences_by_id = {
        str(sid): (row.uri, row.text)
        for sid, row in plain.get_usable_rows(store).items()
    }
    expected = []
    for request_id, key in requests.items():
        for rank, element in enumerate(
            reversed(get_similarity_elements(store.get(key, ""))), 1
        ):
            neighbor_id = plain.get_typed_field(element, "id", str)
            sim = plain.get_typed_field(element, "sim", int, float)
            sim = None if sim is None else float(sim)
            expected.append(
                (
                    request_id,
                    rank,
                    key,
                    neighbor_id,
                    sim,
                    *sentences_by_id.get(neighbor_id, (None, None)),
                )
            )
    assert_same_rows(queries.lookup_stored_similars(spark, data_dir), expected)


def test_flatten_tree_entries(spark, data_dir, store):
    parsed = {key: plain.parse(body) for key, body in store.items()}
    roots = {
        key: value
        for key, value in parsed.items()
        if plain.get_typed_field(value, "children", list) is not None
    }
    expected = [
        (key, *node) for key, root in roots.items() for node in plain.walk_tree(root)
    ]
    assert_same_rows(queries.flatten_tree_entries(spark, data_dir), expected)


def test_nest_tree_entries(spark, data_dir, store):
    def normalize_tree(node):
        children = [
            normalize_tree(child)
            for child in plain.get_typed_field(node, "children", list) or []
            if isinstance(child, dict)
        ]
        _, _, name, _, attributes = next(plain.walk_tree(node))
        return {"name": name, "children": children, "map": dict(attributes)}

    expected = []
    for key, root in ((key, plain.parse(body)) for key, body in store.items()):
        if plain.get_typed_field(root, "children", list) is not None:
            depths = [depth for _, depth, *_ in plain.walk_tree(root)]
            body = json.dumps(
                normalize_tree(root), ensure_ascii=False, separators=(",", ":")
            )
            expected.append((key, len(depths), max(depths), body))
    assert_same_rows(queries.nest_tree_entries(spark, data_dir), expected)


def test_replay_store_writes(spark, data_dir, store):
    final_state, last_write_ids = plain.replay_writes(
        store, read_records(data_dir, "store_writes")
    )
    expected = [
        (key, body, last_write_ids.get(key)) for key, body in final_state.items()
    ]
    assert_same_rows(queries.replay_store_writes(spark, data_dir), expected)


def test_saves_objects_and_arrays(spark, data_dir, set_writes):
    spare_store = read_bodies(data_dir, "spare_entries")
    saved, _ = plain.replay_writes(
        {},
        [
            write
            for write in set_writes
            if plain.shape(write.body or "") in ("object", "array")
        ],
    )
    expected = [
        (key, body, plain.shape(body), len(plain.parse(body)), key in spare_store)
        for key, body in saved.items()
    ]
    assert_same_rows(queries.save_mixed_entries(spark, data_dir), expected)


def test_upserts_documents_into_spare_store(spark, data_dir, store):
    spare_store = read_bodies(data_dir, "spare_entries")
    expected = {key: (key, body, "kept") for key, body in spare_store.items()}
    for key, body in store.items():
        if plain.entry_type(body) == "document":
            expected[key] = (
                key,
                body,
                {None: "inserted", body: "unchanged"}.get(
                    spare_store.get(key), "replaced"
                ),
            )
    assert_same_rows(
        queries.copy_documents_to_spare(spark, data_dir), expected.values()
    )


def test_copy_documents_under_new_keys(spark, data_dir, store, requests):
    copies = queries.copy_documents_under_new_keys(spark, data_dir).collect()
    expected = {
        key: store[key]
        for key in requests.values()
        if plain.entry_type(store.get(key, "")) == "document"
    }
    assert_same_rows(
        [(copy.source_key, copy.body) for copy in copies], expected.items()
    )
    assert len({copy.new_key for copy in copies} - set(store)) == len(expected)
    assert all(re.fullmatch(UUID, copy.new_key) for copy in copies)


def test_repair_sentence_ids(spark, data_dir, store):
    rows = plain.get_sentence_rows(store)
    next_sid = max(0, plain.get_sentence_counter(store), *(row.sid for row in rows)) + 1
    invalid_rows = (row for row in rows if row.status in ("unassigned", "repeated_id"))
    expected = [
        (row.doc_key, row.ord, row.sid, new_sid, row.status)
        for new_sid, row in enumerate(invalid_rows, next_sid)
    ]
    assert_same_rows(queries.repair_sentence_ids(spark, data_dir), expected)


def test_prune_stale_similars(spark, data_dir, store):
    latest_keys = plain.get_latest_keys(store)
    active_ids = {
        str(row.sid)
        for row in plain.get_sentence_rows(store)
        if row.sid > 0 and row.doc_key in latest_keys
    }
    expected = []
    for key, body in store.items():
        if key.startswith("sim::") and plain.entry_type(body) == "sim":
            neighbor_ids = [
                plain.get_typed_field(element, "id", str)
                for element in get_similarity_elements(body)
            ]
            valid_ids = [
                sid
                for sid in neighbor_ids
                if sid in active_ids and key.removeprefix("sim::") in active_ids
            ]
            expected.append(
                (
                    key,
                    (
                        "deleted"
                        if not valid_ids
                        else "kept" if valid_ids == neighbor_ids else "trimmed"
                    ),
                    valid_ids,
                )
            )
    assert_same_rows(queries.prune_stale_similars(spark, data_dir), expected)


def test_similarity_batch_stores_nearest_neighbor_last(spark, data_dir, store):
    expected = [
        (f"sim::{sid}", index, str(neighbor_id), sim)
        for sid, neighbors in plain.find_similar_sentences(store).items()
        for index, (neighbor_id, sim) in enumerate(reversed(neighbors[:5]))
    ]
    assert_same_rows(similarity.store_similar_sentences(spark, data_dir), expected)


def test_current_similar_sentences_excludes_same_topic(spark, data_dir, store):
    latest_keys = plain.get_latest_keys(store)
    rows = {
        sid: row
        for sid, row in plain.get_usable_rows(store).items()
        if row.doc_key in latest_keys
    }
    neighbors_by_sid = text.compute_text_similarities(
        {sid: row.text for sid, row in rows.items()}
    )
    cross_topic = {
        sid: [n for n in neighbors if rows[n[0]].uri != rows[sid].uri]
        for sid, neighbors in neighbors_by_sid.items()
    }
    top_k = text.get_top_k_rows(cross_topic)
    expected = [
        (sid, rank, rows[sid].uri, neighbor_id, rows[neighbor_id].uri, sim)
        for sid, rank, neighbor_id, sim in top_k
    ]
    assert_same_rows(similarity.current_similar_sentences(spark, data_dir), expected)


def test_refresh_reports_changed_neighbors(spark, data_dir, store, set_writes):
    old, new = (
        defaultdict(
            list,
            {
                sid: [neighbor_id for neighbor_id, _ in neighbors[:5]]
                for sid, neighbors in plain.find_similar_sentences(state).items()
            },
        )
        for state in (store, plain.replay_writes(store, set_writes)[0])
    )
    expected = [
        (
            sid,
            "added" if not old[sid] else "changed" if new[sid] else "removed",
            old[sid],
            new[sid],
        )
        for sid in {*old, *new}
        if old[sid] != new[sid]
    ]
    assert_same_rows(
        similarity.refresh_similars_after_writes(spark, data_dir), expected
    )
