"""Compare topic file queries with an event-based reference parser that reads files sequentially."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from phraseloom.queries import topics as queries
from phraseloom.queries.similarity import files_to_similar_sentences
from phraseloom.queries.store import set_document_titles
from tests.plain import store, text, topics
from tests.support import UUID, assert_same_rows, read_bodies, read_records


@pytest.fixture
def files(data_dir):
    return read_records(data_dir, "topic_files")


@pytest.fixture
def parsable(files):
    return [file for file in files if topics.status(file.content) == "ok"]


@pytest.fixture
def sentences(parsable):
    return [
        (file, ordinal, *segment)
        for file in parsable
        for ordinal, segment in enumerate(topics.parse(file.content).sentences)
    ]


def sort_by_modified_time(files):
    return sorted(files, key=lambda file: (file.modified_at, file.file_id))


def test_validate_topic_files(spark, data_dir, files):
    result_df = queries.validate_topic_files(spark, data_dir)
    assert_same_rows(
        result_df.drop("reason"),
        [(file.file_id, file.uri, topics.status(file.content)) for file in files],
    )
    assert all(
        (row.reason is None) == (row.status == "ok") for row in result_df.collect()
    )


def test_topic_text_nodes(spark, data_dir, parsable):
    expected = [
        (f.file_id, pos, *node)
        for f in parsable
        for pos, node in enumerate(topics.parse(f.content).nodes)
    ]
    assert_same_rows(queries.topic_text_nodes(spark, data_dir), expected)


def test_topic_inline_runs(spark, data_dir, parsable):
    expected = [
        (f.file_id, *indexed_run)
        for f in parsable
        for indexed_run in enumerate(topics.parse(f.content).runs)
    ]
    assert_same_rows(queries.topic_inline_runs(spark, data_dir), expected)


def test_segment_topic_files(spark, data_dir, sentences):
    assert_same_rows(
        queries.segment_topic_files(spark, data_dir),
        [(file.file_id, *rest) for file, *rest in sentences],
    )


def test_topic_terms_by_position(spark, data_dir, sentences):
    expected = [
        (file.file_id, ordinal, str(pos), text.terms(sentence))
        for file, ordinal, pos, sentence in sentences
    ]
    assert_same_rows(queries.topic_terms_by_position(spark, data_dir), expected)


def test_load_continues_sentence_ids_from_counter(spark, data_dir, sentences):
    loaded_df = queries.load_topic_files(spark, data_dir)
    numbered = enumerate(
        sentences, store.get_sentence_counter(read_bodies(data_dir)) + 1
    )
    expected = [
        (file.file_id, ordinal, file.uri, pos, sid, sentence)
        for sid, (file, ordinal, pos, sentence) in numbered
    ]
    assert_same_rows(loaded_df.drop("doc_key"), expected)
    key_pairs = loaded_df.select("doc_key", "file_id").distinct().collect()
    assert (
        len(key_pairs)
        == len(dict(key_pairs))
        == len({file.file_id for file, *_ in sentences})
    )
    assert all(re.fullmatch(UUID, key) for key, _ in key_pairs)


def test_incremental_load_skips_unchanged_files(spark, data_dir, files):
    expected, last_loaded = [], {}
    for file in sort_by_modified_time(files):
        md5 = (
            None
            if file.content is None
            else hashlib.md5(file.content.encode()).hexdigest()
        )
        if topics.status(file.content) != "ok":
            expected.append((file.file_id, file.uri, md5, "rejected", None))
            continue
        previous_file = last_loaded.get(file.uri)
        action = (
            "new"
            if previous_file is None
            else "unchanged" if previous_file.content == file.content else "changed"
        )
        last_loaded[file.uri] = previous_file if action == "unchanged" else file
        expected.append(
            (file.file_id, file.uri, md5, action, last_loaded[file.uri].file_id)
        )
    assert_same_rows(queries.load_changed_topic_files(spark, data_dir), expected)


def test_save_topics_by_uri(spark, data_dir, parsable):
    version_counts = Counter(file.uri for file in parsable)
    expected = [
        (
            uri,
            file.file_id,
            version_counts[uri],
            [sentence for _, sentence in topics.parse(file.content).sentences],
        )
        for uri, file in {
            file.uri: file for file in sort_by_modified_time(parsable)
        }.items()
    ]
    assert_same_rows(queries.save_topics_by_uri(spark, data_dir), expected)


def test_aligns_translations_with_matching_segmentation(spark, data_dir, parsable):
    uri_matches = (
        (re.fullmatch("/docs/([^/]+)/(.+)", file.uri), file)
        for file in sort_by_modified_time(parsable)
    )
    latest_sentences = {
        match.groups(): topics.parse(file.content).sentences
        for match, file in uri_matches
        if match
    }
    expected = []
    for (lang, path), translations in latest_sentences.items():
        source = latest_sentences.get(("en", path), [])
        if lang != "en" and [pos for pos, _ in source] == [
            pos for pos, _ in translations
        ]:
            expected += [
                (path, lang, ordinal, *segment, translations[ordinal][1])
                for ordinal, segment in enumerate(source)
            ]
    assert_same_rows(queries.align_translated_topics(spark, data_dir), expected)


def test_multilingual_documents_include_aligned_translations(spark, data_dir, parsable):
    aligned_rows = queries.align_translated_topics(spark, data_dir).collect()
    translations = defaultdict(list)
    for row in (
        aligned_rows + queries.align_diverged_translations(spark, data_dir).collect()
    ):
        translations[f"/docs/en/{row.topic_path}", row.ord].append(
            (row.lang, row.translation)
        )
    latest_by_uri = {
        file.uri: file
        for file in sort_by_modified_time(parsable)
        if re.fullmatch("/docs/en/.+", file.uri)
    }
    files = sorted(latest_by_uri.values(), key=lambda file: file.file_id)
    sentences = [
        (file, ordinal, *segment)
        for file in files
        for ordinal, segment in enumerate(topics.parse(file.content).sentences)
    ]
    expected = [
        (
            file.file_id,
            ordinal,
            file.uri,
            pos,
            sid,
            sentence,
            sorted(translations[file.uri, ordinal]),
        )
        for sid, (file, ordinal, pos, sentence) in enumerate(sentences, 1)
    ]
    assert_same_rows(
        queries.load_multilingual_topics(spark, data_dir).drop("doc_key"), expected
    )


def test_document_titles_use_latest_file_headings(spark, data_dir, parsable):
    latest_headings = {
        file.uri: (file.file_id, topics.extract_heading(file.content))
        for file in sort_by_modified_time(parsable)
    }
    expected = [
        (
            key,
            document["uri"],
            *latest_headings.get(document["uri"], (None, document["title"])),
        )
        for key, document in store.get_valid_documents(read_bodies(data_dir)).items()
    ]
    assert_same_rows(set_document_titles(spark, data_dir), expected)


def test_files_to_similar_sentences(spark, data_dir, sentences):
    sentences_by_id = {
        sid: (file.uri, sentence)
        for sid, (file, _, _, sentence) in enumerate(sentences, 1)
    }
    top_k = text.get_top_k_rows(
        text.compute_text_similarities(
            {sid: sentence for sid, (_, sentence) in sentences_by_id.items()}
        )
    )
    expected = [
        (
            sid,
            rank,
            *sentences_by_id[sid],
            neighbor_id,
            *sentences_by_id[neighbor_id],
            sim,
        )
        for sid, rank, neighbor_id, sim in top_k
    ]
    assert_same_rows(files_to_similar_sentences(spark, data_dir), expected)


def test_rebuilt_topics_are_well_formed_and_preserve_structure(
    spark, data_dir, parsable
):
    def extract_block_tags(content):
        tags = [
            (event_type, name)
            for event_type, name, _ in topics.parse_xml_events(content)
            if event_type in ("start", "end")
        ]
        return [
            (event_type, name)
            for event_type, name in tags
            if name not in topics.DITA.inline
        ]

    sources = {file.uri: file.content for file in sort_by_modified_time(parsable)}
    rebuilt_files = queries.rebuild_translated_topics(spark, data_dir).collect()
    expected = [
        (uri, lang)
        for uri in sources
        if re.fullmatch("/docs/en/.+", uri)
        for lang in ("ja", "de", "fr")
    ]
    assert_same_rows([(file.source_uri, file.lang) for file in rebuilt_files], expected)
    assert any(file.translated_count for file in rebuilt_files) == bool(sources)
    for file in rebuilt_files:
        assert extract_block_tags(file.content) == extract_block_tags(
            sources[file.source_uri]
        )
        assert file.translated_count > 0 or file.content == sources[file.source_uri]
        assert (
            file.translated_count
            <= file.sentence_count
            == len(topics.parse(sources[file.source_uri]).sentences)
        )
