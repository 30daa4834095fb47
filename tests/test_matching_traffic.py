"""Test shuffle volume, read volume and edge cases for suggestions and matching. All sentences are synthetic."""

from dataclasses import replace

import pytest

from phraseloom.operators import joins, matching, search
from phraseloom.plans import models
from phraseloom.sources.journal import Journal
from tests.support import assert_same_rows, create_df
from tests.traffic import generate_terms, shuffled

CORPUS_SCHEMA = "sid bigint, uri string, txt map<string,string>"
REQUESTS_SCHEMA = "request_id bigint, text string"
# Rows with the same ID share one vector, built from their combined terms.
EDGE_CASE_ROWS = [
    (1, "a", {"en": "start server", "de": "eins"}),
    (2, "b", {"en": "start server", "de": "", "fr": None, "ja": "ni"}),
    (2, "b", {"fr": "deux"}),
    (3, None, {"en": "start", "de": "drei"}),
    (3, "c", {"en": "server", "de": "drey"}),
    (None, "d", {"en": "start server", "de": "null"}),
    (4, "a", None),
    (5, "a", {"en": "", "de": "leer"}),
    (5, "a", {"en": "", "de": "leer"}),
    (6, "a", {"en": None, "de": "sechs"}),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Create a Parquet table of 5000 sentences with different translation coverage for each language."""
    rows = []
    path = f"{tmp_path_factory.mktemp('corpus')}/sentences"
    for sid, words in enumerate(generate_terms(5000, 8)):
        translations = {
            lang: f"{lang} {sid}"
            for lang, step in (("ja", 3), ("de", 4), ("fr", 5))
            if sid % step == 0
        }
        rows.append(
            (sid, f"topic {sid // 10}", {"en": " ".join(words), **translations})
        )
    create_df(spark, CORPUS_SCHEMA, rows).write.parquet(path)
    return spark.read.parquet(path)


def test_suggestions_do_not_shuffle_a_vector_once_per_language(spark, corpus, tmp_path):
    with shuffled(spark, tmp_path) as metrics:
        assert len(matching.suggest_translations(corpus).collect()) == 11_067
    assert 0 < metrics["bytes"] / 5000 < 1200


def test_suggestions_handle_null_and_duplicate_ids_and_missing_texts(spark):
    japanese = ("ja", 2, 1.0, "ni")
    german = ("de", 1, 1.0, "eins")
    french = ("fr", 2, 1.0, "deux")
    expected_by_sid = {
        1: [japanese, french],
        2: [japanese, german, german, french],
        3: [japanese, french] * 2,
    }
    expected = [
        (sid, *suggestion)
        for sid, suggestions in expected_by_sid.items()
        for suggestion in suggestions
    ]
    assert_same_rows(
        matching.suggest_translations(create_df(spark, CORPUS_SCHEMA, EDGE_CASE_ROWS)),
        expected,
    )


def test_backtest_limits_scans_of_translations(spark, corpus, tmp_path):
    with shuffled(spark, tmp_path) as metrics:
        assert (
            sum(
                row.sentence_count
                for row in matching.backtest_suggestions(corpus).collect()
            )
            == 1667 + 1250 + 1000
        )
    assert 0 < metrics["read"] / 5000 < 11


def test_backtest_counts_null_and_duplicate_ids_and_sentences_without_weights(spark):
    expected = [
        ("de", 0, 3, 0, 12, 12),
        ("de", 90, 4, 0, 16, 16),
        ("ja", 0, 1, 0, 2, 2),
    ]
    assert_same_rows(
        matching.backtest_suggestions(create_df(spark, CORPUS_SCHEMA, EDGE_CASE_ROWS)),
        expected,
    )


@pytest.fixture
def saved_matcher(spark, tmp_path, monkeypatch):
    """Return a factory that fits, saves and reloads a matcher, with every batch forced onto the large-batch path."""
    monkeypatch.setattr(joins, "LISTED_KEYS", 0)

    def fit_and_reload(corpus_df):
        journal = Journal(spark, f"{tmp_path}/model")
        models.save_matcher(matching.Matcher.fit(corpus_df), journal)
        return models.load_matcher(journal)

    return fit_and_reload


def test_large_batch_skips_duplicate_vectors_in_saved_index(
    spark, corpus, saved_matcher, tmp_path
):
    matcher = saved_matcher(corpus)
    queries_df = matcher.index.select("vector").limit(100).localCheckpoint()
    with shuffled(spark, tmp_path) as metrics:
        actual = matcher._index_for(queries_df).toArrow()
    assert 0 < metrics["read"] < matcher.index.count() / 2
    assert_same_rows(
        actual,
        replace(matcher, index=matcher.index.drop("is_repeat"))._index_for(queries_df),
    )


def test_saved_matcher_handles_edge_case_requests_and_long_vector_only_in_index(
    spark, saved_matcher, monkeypatch
):
    monkeypatch.setattr(search, "MAX_CARRIED_TERMS", 1)
    requests_df = create_df(
        spark,
        REQUESTS_SCHEMA,
        [(7, "start"), (7, "start"), (None, "server"), (8, None), (9, "")],
    )
    matches_df = saved_matcher(
        create_df(spark, CORPUS_SCHEMA, EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[6:])
    ).match(requests_df)
    expected = [
        (request_id, sid, sid, 0.707107, "start server")
        for request_id in (7, None)
        for sid in (1, 2)
    ]
    assert_same_rows(matches_df, expected)
