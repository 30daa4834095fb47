"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from phraseloom.operators import estimates
from phraseloom.queries import similarity, terms
from phraseloom.queries.definitions import get_sql_definition
from tests.plain import text
from tests.support import read_english_texts, read_records, run_sql, to_tuples


def test_approximate_search_has_high_recall(spark, data_dir):
    exact = text.compute_text_similarities(read_english_texts(data_dir))
    actual = defaultdict(list)
    for row in (
        similarity.approximate_top_similar(spark, data_dir).orderBy("rank").collect()
    ):
        actual[row.sid].append((row.similar_sid, row.sim))
        assert row.rank == len(actual[row.sid]) <= 5
    assert all(
        matches == [match for match in exact[sid] if match in matches]
        for sid, matches in actual.items()
    )

    hits = sum(
        sim >= exact[sid][:5][-1][1]
        for sid, matches in actual.items()
        for _, sim in matches
    )
    assert hits >= 0.9 * len(text.get_top_k_rows(exact))
    near_duplicates = [
        sid for sid, matches in exact.items() if matches and matches[0][1] > 0.9
    ]
    assert sum(
        any(sim > 0.9 for _, sim in actual[sid]) for sid in near_duplicates
    ) >= 0.98 * len(near_duplicates)


def test_sampled_term_similarities_are_within_tolerance(spark, data_dir):
    exact = {
        (i, j): sim
        for i, j, _, _, sim in to_tuples(
            run_sql(data_dir, get_sql_definition("term_column_similarities"))
        )
    }
    actual = {
        (i, j): sim
        for i, j, sim in similarity.approximate_term_similarities(
            spark, data_dir
        ).collect()
    }
    high_sim_pairs = {pair for pair, sim in exact.items() if sim >= 0.5}
    assert all(pair in exact and 0.3 < sim <= 1 for pair, sim in actual.items())
    assert len(high_sim_pairs & actual.keys()) >= 0.95 * len(high_sim_pairs)
    assert sum(
        abs(sim - exact[pair]) <= 0.1 for pair, sim in actual.items()
    ) >= 0.9 * len(actual)


def test_vocabulary_size_estimates_are_within_tolerance(spark, data_dir):
    texts = read_english_texts(data_dir)
    months = {
        r.sid: r.loaded_at.date().replace(day=1)
        for r in read_records(data_dir, "corpus_sentences")
        if r.sid in texts
    }
    rows = terms.approximate_vocabulary_sizes(spark, data_dir).collect()
    assert sorted(row.month_start for row in rows) == sorted(set(months.values()))
    for row in rows:
        cumulative_texts = [
            sentence
            for sid, sentence in texts.items()
            if months[sid] <= row.month_start
        ]
        assert row.sentence_count == len(cumulative_texts)
        assert row.wording_estimate == pytest.approx(
            len(set(cumulative_texts)), rel=0.05, abs=2
        )
        assert row.term_estimate == pytest.approx(
            len(set().union(*map(text.terms, cumulative_texts))), rel=0.05, abs=2
        )


@pytest.mark.parametrize("max_counters", [estimates.MAX_COUNTERS, 500])
def test_frequent_terms_are_all_reported(spark, data_dir, max_counters, monkeypatch):
    monkeypatch.setattr(estimates, "MAX_COUNTERS", max_counters)
    texts = read_english_texts(data_dir)
    exact = Counter(
        term for sentence in texts.values() for term in set(text.terms(sentence))
    )
    actual = dict(terms.approximate_frequent_terms(spark, data_dir).collect())
    assert {
        term for term, doc_freq in exact.items() if doc_freq > 0.01 * len(texts)
    } <= actual.keys()
    assert all(exact[term] >= 0.005 * len(texts) for term in actual)
    assert all(
        abs(doc_freq - exact[term]) <= 0.0025 * len(texts)
        for term, doc_freq in actual.items()
    )


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    sentences_df = spark.range(60_000).selectExpr(
        "array(concat('rare', id), concat('common', id % 7)) AS terms"
    )
    actual = dict(estimates.frequent_terms(sentences_df).collect())
    assert actual == {
        f"common{i}": pytest.approx(60_000 / 7, abs=150) for i in range(7)
    }
