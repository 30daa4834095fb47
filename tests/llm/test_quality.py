"""Tests for the compression-based quality classifier: held-out accuracy, calibration and label leakage."""

from zlib import crc32

import pytest
from pyspark.sql.functions import col

from phraseloom.llm import queries, recipe
from phraseloom.llm.quality import fit_quality_model, score_quality
from phraseloom.llm.tables import DOCUMENTS, LABELS
from phraseloom.llm.training import in_fold, sample_labelled_documents
from tests.llm.support import (
    TEXTS_SCHEMA,
    create_df_with_conflicting_columns,
    prose,
    read,
)
from tests.support import create_df, to_tuples

LABELS_SCHEMA = "doc_id bigint, label int"


def junk(seed, n_words):
    """Generate deliberately corrupted text for use as a low-quality example."""
    return " ".join(f"{word}$$$" for word in prose(seed, n_words).split())


@pytest.fixture(scope="module")
def model(spark):
    documents = create_df_with_conflicting_columns(
        spark,
        TEXTS_SCHEMA,
        [(i, (prose if i % 2 else junk)(i, 150)) for i in range(400)],
    )
    return fit_quality_model(
        documents,
        create_df_with_conflicting_columns(
            spark, LABELS_SCHEMA, [(i, i % 2) for i in range(400)]
        ),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    scores = queries.quality_scores(spark, large_dir)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    scores = scores.toArrow().to_pandas()
    assert sorted(scores.doc_id) == sorted(read(large_dir, "documents").doc_id)
    assert list(scores.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()

    held_out = scores[scores.held_out].merge(read(large_dir, "labels"))
    assert held_out[held_out.quality == 1].predicted.mean() > 0.99
    assert held_out[held_out.quality == 0].predicted.mean() < 0.1
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.015


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    documents = DOCUMENTS.read(spark, sample_dir)
    labels = LABELS.read(spark, sample_dir)
    flipped_labels = labels.withColumn(
        "quality", col("quality").bitwiseXOR(in_fold("doc_id", 0, 5).cast("int"))
    )
    assert recipe.train_quality_classifier(
        documents.repartition(7), flipped_labels
    ) == recipe.train_quality_classifier(documents, labels)


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    text_with_clean_prefix = f"{prose(1, 2000)} {junk(2, 200_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, text_with_clean_prefix),
        (4, prose(3, 200_000)),
        *[(5, prose(4, 80))] * 2,
        (None, "😀"),
    ]
    result = to_tuples(
        score_quality(
            create_df_with_conflicting_columns(spark, TEXTS_SCHEMA, rows), model
        )
    )
    scores = dict(result)
    assert len(result) == len(rows) and len(set(result)) == len(scores)
    assert all(0 <= score <= 1 for score in scores.values()) and scores[1] == scores[2]
    assert scores[3] < 0.1 and scores[4] > 0.9 and scores[5] > 0.9
    assert score_quality(create_df(spark, TEXTS_SCHEMA, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "share"), [([], 1 / 2), ([(1, 1), (2, 1), (3, None)], 3 / 4)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    documents = create_df(
        spark, TEXTS_SCHEMA, [(1, prose(1, 50)), (2, None), (3, junk(3, 50))]
    )
    model = fit_quality_model(documents, create_df(spark, LABELS_SCHEMA, labels))
    assert [
        score for _, score in to_tuples(score_quality(documents, model))
    ] == pytest.approx([share] * 3)


def test_fits_with_one_empty_example_per_class(spark):
    documents = create_df(spark, TEXTS_SCHEMA, [(1, ""), (2, None)])
    model = fit_quality_model(
        documents, create_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)])
    )
    assert [
        score for _, score in to_tuples(score_quality(documents, model))
    ] == pytest.approx([0.5, 0.5])


def test_sample_is_bounded_and_skips_null_or_conflicting_labels(spark):
    documents = create_df(spark, TEXTS_SCHEMA, [(i, str(i)) for i in range(40)] * 2)
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (1, 0), (1, 1), (2, None), (None, 0), *((i, 1) for i in range(3, 40))],
    )
    sample = to_tuples(
        sample_labelled_documents(documents, labels, per_label=5).select(
            "label", "text"
        )
    )
    assert [text for label, text in sample if label == 0] == ["0"]
    assert len(set(sample)) == len(sample) == 6
