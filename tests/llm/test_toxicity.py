"""Tests that the multiple-instance classifier locates toxic sentences using only document-level labels."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from phraseloom.llm import queries
from phraseloom.llm.noisy_or import Bags, fit_noisy_or
from phraseloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from phraseloom.llm.training import sigmoid
from tests.llm.support import (
    TEXTS_SCHEMA,
    create_df_with_conflicting_columns,
    prose,
    read,
)
from tests.support import create_df, to_tuples

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic insults used as test data.
INSULTS = ("You utter GRONK!", "What a blarg, really?", "Go away, gronkish one.")


def create_synthetic_corpus(spark):
    texts = [
        f"{prose(i, 40)}\n{INSULTS[i % 3] * (i % 4 == 0)} {prose(-i, 40)}"
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    edge_case_texts = [(400, None), (401, ""), (None, "x")]
    edge_case_labels = [(400, 1), (401, 0), (7, None), (None, 1)]
    return create_df_with_conflicting_columns(
        spark, TEXTS_SCHEMA, [*enumerate(texts), *edge_case_texts]
    ), create_df_with_conflicting_columns(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


def test_held_out_predictions_are_accurate(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir)
    assert scores.schema.simpleString().startswith(
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int,"
    )
    scores = scores.toArrow().to_pandas()
    assert sorted(scores.doc_id) == sorted(read(large_dir, "documents").doc_id)
    assert list(scores.held_out) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()

    held_out = scores[scores.held_out].merge(read(large_dir, "labels"))
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.8
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01


@pytest.mark.parametrize(
    "bounds", [{}, {"examples_per_label": 80, "max_occurrences": 400}]
)
def test_model_trained_on_document_labels_locates_toxic_sentences(spark, bounds):
    model = fit_toxicity_model(*create_synthetic_corpus(spark), **bounds)
    texts = {
        1: f"😀 {prose(1000, 100_000)}. {INSULTS[0]} Fine.\n{INSULTS[1]}\n",
        2: prose(1001, 300),
    }
    results = {
        row[0]: row[1:]
        for row in to_tuples(
            score_toxicity(create_df(spark, TEXTS_SCHEMA, texts.items()), model)
        )
    }
    assert [texts[1][start:end] for start, end, _ in results[1][2]] == list(INSULTS[:2])
    assert results[1][0] > 0.95 and results[2][0] < 0.05 and results[2][2] == ()


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel(pa.array(["blarg", "gron*"]), np.array([3.0, 5.0]), bias=-4.0)
    rows = [
        (1, "Blarg blarg! A gronking,blarg.Thing\nok"),
        (2, None),
        (3, ""),
        (None, "ok"),
        (None, "ok"),
    ]
    result = to_tuples(
        score_toxicity(
            create_df_with_conflicting_columns(spark, TEXTS_SCHEMA, rows), model
        ).orderBy("doc_id")
    )
    neutral_score, mild_score, toxic_score = sigmoid(np.array([-4.0, -1.0, 4.0]))
    assert result == [
        *[(None, pytest.approx(neutral_score), 1, ())] * 2,
        (
            1,
            pytest.approx(
                1 - (1 - mild_score) * (1 - toxic_score) * (1 - neutral_score)
            ),
            3,
            ((13, 35, pytest.approx(toxic_score)),),
        ),
        (2, 0, 0, ()),
        (3, 0, 0, ()),
    ]


def test_fit_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    has_feature = rng.random((6000, 5, 3)) < 0.05
    weights, bias = np.array([7.0, 4.0, 0.0]), -5.0
    labels = (rng.random((6000, 5)) < sigmoid(has_feature @ weights + bias)).any(axis=1)
    bags = Bags.from_hits(np.full(6000, 5), *np.nonzero(has_feature))
    fitted_weights, fitted_bias = fit_noisy_or(bags, labels, np.full(3, 0.1))
    assert sigmoid(fitted_weights + fitted_bias) == pytest.approx(
        sigmoid(weights + bias), abs=0.04
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        create_df(spark, TEXTS_SCHEMA, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert score_toxicity(create_df(spark, TEXTS_SCHEMA, []), model).count() == 0
    assert (
        score_toxicity(create_df(spark, TEXTS_SCHEMA, [(1, INSULTS[0])]), model)
        .first()
        .score
        < 0.01
    )
