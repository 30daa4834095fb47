"""Test that packed vectors match the reference weights and keep shuffle volume low during similarity search."""

import pytest
from pyspark.sql.functions import col

from phraseloom.operators import joins
from phraseloom.operators.similarity import similar_sentences
from phraseloom.operators.weighting import fit_packed_vectors
from tests.plain import text
from tests.support import create_df
from tests.traffic import generate_terms, shuffled

SENTENCES_SCHEMA = "sid bigint, terms array<string>"


@pytest.mark.parametrize("broadcast_rows", [1, 100_000])
def test_packing_is_lossless(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    vocabulary = [f"t{i}" for i in range(9000)]
    term_lists = dict(
        enumerate(
            [
                vocabulary,
                vocabulary + ["t7"] * 70_000,
                ["t7", "once"],
                ["alone"],
                [],
                ["t9", "t9", "t8"],
                ["t7"],
            ]
        )
    )
    vectors_df, codebook = fit_packed_vectors(
        create_df(spark, SENTENCES_SCHEMA, term_lists.items())
    )
    terms_by_code = {row.code: row.term for row in codebook.terms.collect()}
    actual = dict(vectors_df.select("sid", codebook.as_map(col("vector"))).collect())
    expected = {
        sid: vector for sid, vector in text.unit_vectors(term_lists).items() if vector
    }
    assert actual.keys() == expected.keys()
    for sid, vector in actual.items():
        assert {
            terms_by_code[code]: weight for code, weight in vector.items()
        } == pytest.approx(expected[sid], rel=1e-11)


def test_search_limits_shuffle_bytes_per_sentence(spark, tmp_path):
    sentences_df = create_df(
        spark, SENTENCES_SCHEMA, enumerate(generate_terms(5000, 20))
    )
    with shuffled(spark, tmp_path) as metrics:
        assert len(similar_sentences(sentences_df).collect()) == 24_924
    assert 0 < metrics["bytes"] / 5000 < 1500
