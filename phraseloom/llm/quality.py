"""A text quality classifier that compares compression with two Zstandard dictionaries.

One dictionary is trained on good text and one on bad text. A text's *advantage* is the number of
bytes that the good dictionary saves over the bad one, per byte of text. A logistic regression, fitted
on examples held out from both dictionaries, converts the advantage into the probability of being good.
The compression ratio is a second feature, because repetitive text compresses to almost nothing
with either dictionary, so its advantage is always near zero.

A dictionary helps only until the compressor has seen enough of the text itself. Texts are therefore
compressed in blocks, which makes scores comparable between short and long texts.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    greatest,
    length,
    lit,
    pmod,
    substring,
)

from phraseloom.llm.batches import broadcast_model
from phraseloom.llm.expressions import text_or_empty
from phraseloom.llm.training import sample_labelled_documents, sigmoid
from phraseloom.session import ensure_parallelism

BLOCK_BYTES = 256
EXCERPT_LENGTH = 1024
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 3
# Minimum ratio of training bytes to dictionary size, so it captures recurring patterns instead of memorising examples.
EXAMPLE_BYTES_PER_BYTE = 8
MIN_DICTIONARY_BYTES = 256


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the logistic regression coefficients for advantage and compression ratio."""

    good: bytes
    bad: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def measure(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return one feature row per text: advantage and compression ratio. Both are 0 for an empty text."""
        compressors = [
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            )
            for dictionary in (self.good, self.bad)
        ]

        def compute_ratios(text: bytes) -> list[float]:
            blocks = _blocks(text)
            return [
                sum(len(compressor.compress(block)) for block in blocks)
                / (len(text) or 1)
                for compressor in compressors
            ]

        good_ratios, bad_ratios = (
            np.array([compute_ratios(text) for text in texts]).reshape(-1, 2).T
        )
        return np.column_stack(
            [bad_ratios - good_ratios, np.minimum(good_ratios, bad_ratios)]
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null counts as empty and scores like pure repetition."""
        model_broadcast = broadcast_model(self)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            model = model_broadcast.value
            return pa.array(
                sigmoid(
                    model.measure(text.as_py() for text in texts) @ model.slopes
                    + model.intercept
                )
            )

        return quality_score(text_or_empty(text).cast("binary"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 3000,
    dictionary_bytes: int = 2**14,
) -> QualityModel:
    """Fit a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, label), where label 1 is good and 0 bad.

    Samples at most ``examples_per_label`` documents per label and collects ``EXCERPT_LENGTH`` characters from
    a random offset in each. Scores are calibrated by three-fold cross-validation, using the fraction of good
    documents among all labels as the class prior. If either label has no examples, every text is scored
    with that prior.
    """
    max_start = greatest(length("text") - EXCERPT_LENGTH, lit(0))
    excerpt = substring(
        "text", (1 + pmod("lot", max_start + 1)).cast("int"), EXCERPT_LENGTH
    ).cast("binary")
    sample = sorted(
        sample_labelled_documents(documents, labels, examples_per_label)
        .select("lot", "label", excerpt)
        .collect()
    )
    bad_texts, good_texts = (
        [bytes(text) for _, label, text in sample if label == target]
        for target in (0, 1)
    )
    n_bad, n_good = labels.agg(
        *(count_if(col("label").cast("int") == label) for label in (0, 1))
    ).first()
    prior_log_odds = log((n_good + 1) / (n_bad + 1))
    if not (good_texts and bad_texts):
        return QualityModel(b"", b"", intercept=prior_log_odds)

    max_dict_size = (
        min(sum(map(len, texts)) for texts in (good_texts, bad_texts))
        // EXAMPLE_BYTES_PER_BYTE
    )
    dict_size = max(min(dictionary_bytes, max_dict_size), MIN_DICTIONARY_BYTES)

    def train_excluding_fold(fold: int | None) -> QualityModel:
        examples = (
            [text for i, text in enumerate(texts) if i % CALIBRATION_FOLDS != fold]
            for texts in (good_texts, bad_texts)
        )
        return QualityModel(
            *(_train_dictionary(texts, dict_size) for texts in examples)
        )

    fold_models = {
        fold: train_excluding_fold(fold) for fold in range(CALIBRATION_FOLDS)
    }

    def measure_out_of_fold(texts: list[bytes]) -> np.ndarray:
        return np.concatenate(
            [
                model.measure(texts[fold::CALIBRATION_FOLDS])
                for fold, model in fold_models.items()
            ]
        )

    *slopes, intercept = _fit_platt_scaling(
        measure_out_of_fold(good_texts), measure_out_of_fold(bad_texts)
    )
    return replace(
        train_excluding_fold(None),
        slopes=tuple(slopes),
        intercept=intercept + prior_log_odds,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row of ``documents``, including duplicate rows and null ids."""
    return ensure_parallelism(documents.select("doc_id", "text"), "doc_id").select(
        "doc_id", model.score("text").alias("score")
    )


def _blocks(text: bytes) -> list[bytes]:
    """Split the text into evenly sized blocks of at most ``BLOCK_BYTES``."""
    n_blocks = ceil(len(text) / BLOCK_BYTES)
    return [
        text[start:stop]
        for start, stop in pairwise(
            len(text) * i // (n_blocks or 1) for i in range(n_blocks + 1)
        )
    ]


def _train_dictionary(texts: list[bytes], dict_size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated examples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            dict_size, texts, k=64, d=6, level=COMPRESSION_LEVEL, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-dict_size:]


def _fit_platt_scaling(positives: np.ndarray, negatives: np.ndarray) -> list[float]:
    """Return the slopes and intercept of the log odds of being good, assuming balanced classes.

    Uses Platt scaling, whose smoothed targets keep the slopes finite on separable examples.
    """
    features = np.concatenate([positives, negatives])
    targets = np.repeat(
        [(len(positives) + 1) / (len(positives) + 2), 1 / (len(negatives) + 2)],
        [len(positives), len(negatives)],
    )
    design = np.column_stack([features, np.ones(len(features))])

    def compute_loss(coefs: np.ndarray) -> float:
        return np.logaddexp(0, design @ coefs).sum() - targets @ design @ coefs

    coefs, improvement = np.zeros(design.shape[1]), np.inf
    while improvement > 1e-9:
        scores = sigmoid(design @ coefs)
        step = np.linalg.lstsq(
            (design.T * scores * (1 - scores)) @ design, design.T @ (targets - scores)
        )[0]
        while compute_loss(coefs + step) > compute_loss(coefs):
            step /= 2
        coefs, improvement = coefs + step, compute_loss(coefs) - compute_loss(
            coefs + step
        )
    coefs[-1] -= log(len(positives) / len(negatives))
    return coefs.tolist()
