"""Test term dictionaries, term weights and column cosine similarities on examples that can be computed by hand."""

import pytest
from pyspark.errors import SparkRuntimeException

from phraseloom.operators import dictionary, joins, matrices, term_reports
from phraseloom.operators.weighting import TermModel
from phraseloom.queries import terms
from phraseloom.queries.definitions import get_sql_definition
from tests.support import assert_same_rows, create_df, run_sql

DENSE_ROWS = [
    [0.0, 0.3, 0.3, 0.0],
    [0.1, 0.2, 0.3, 0.1],
    [0.1, 1.3, 1.3, 0.1],
    [1.1, 0.3, 0.3, 1.1],
]


def create_sentences_df(spark, *texts):
    return create_df(
        spark,
        "sid bigint, terms array<string>",
        [(sid, text.split()) for sid, text in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def model(spark):
    return TermModel.fit(
        create_sentences_df(spark, *["foo bar baz"] * 4, "foo bari baz"),
        min_occurrence=3,
    ).numbered()


def test_vocabulary_includes_rare_terms(model):
    expected = [(0, "bar", 4), (1, "bari", 1), (2, "baz", 5), (3, "foo", 5)]
    assert_same_rows(model.vocabulary.select("term_id", "term", "df"), expected)


def test_weighting_excludes_rare_and_unknown_terms(spark, model):
    vectors_df = model.sparse_vectors(
        create_sentences_df(spark, "bar bari baz foo", "foo bari bar bar", "new", "")
    )
    expected = [
        (0, 4, [0, 2, 3], [5 / 12, 1 / 3, 1 / 3]),
        (1, 4, [0, 3], [5 / 6, 1 / 3]),
        (2, 4, [], []),
        (3, 4, [], []),
    ]
    assert_same_rows(vectors_df, expected)


def test_strict_lookups_raise_on_unknown_terms_and_ids(spark, model):
    with pytest.raises(SparkRuntimeException, match="no term new"):
        dictionary.encode_terms(
            create_sentences_df(spark, "foo new"), "sid", model.vocabulary, strict=True
        ).collect()
    with pytest.raises(SparkRuntimeException, match="no term_id 4"):
        dictionary.lookup_terms(
            create_df(spark, "term_id bigint", [(4,)]), model.vocabulary, strict=True
        ).collect()


def test_weights_are_unchanged_when_vocabulary_exceeds_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    expected = run_sql(awkward_dir, get_sql_definition("sentence_vectors"))
    assert_same_rows(terms.sentence_vectors(spark, awkward_dir), expected)


def test_posting_list_is_split_into_blocks_and_merged(spark):
    sids = [-1, 3, 7, 2**16, 2**60 + 1]
    sentences_df = create_df(
        spark,
        "sid bigint, terms array<string>",
        [(sid, ["common"]) for sid in reversed(sids)],
    )
    model = TermModel.fit(sentences_df).numbered()
    blocks_df = term_reports.posting_blocks(sentences_df, model).select("block", "sids")
    assert_same_rows(
        blocks_df, [(-1, [-1]), (0, [3, 7]), (1, [2**16]), (2**44, [2**60 + 1])]
    )
    assert_same_rows(
        term_reports.postings(sentences_df, model),
        [(0, "common", 2**60 + 2, sids, [1.0] * 5)],
    )


@pytest.mark.parametrize("max_dense_width", [matrices.MAX_DENSE_WIDTH, 0])
def test_dense_column_cosines(spark, max_dense_width, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_DENSE_WIDTH", max_dense_width)
    zero_rows = [None, [], [None, float("nan"), float("inf")]]
    matrix_df = create_df(
        spark, "weights array<double>", [(row,) for row in DENSE_ROWS + zero_rows]
    )
    expected = [
        (0, 1, 3, 0.3131641200041516),
        (0, 2, 3, 0.31558437213360124),
        (0, 3, 3, 1.0),
        (1, 2, 4, 0.9974992772959811),
        (1, 3, 3, 0.3131641200041516),
        (2, 3, 3, 0.31558437213360124),
    ]
    assert_same_rows(matrices.dense_column_cosines(matrix_df, 4), expected)
