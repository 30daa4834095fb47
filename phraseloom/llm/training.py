"""Shared utilities for the two text classifiers: held-out folds, bounded training samples and the sigmoid."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, when, xxhash64

from phraseloom.llm.expressions import text_or_empty


def in_fold(id_column: str, fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Return ``(lot, label, text)`` for a stratified sample of at most ``per_label`` documents per label (0 and 1).

    ``documents`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``label``. ``lot`` is a
    hash of the id, and the lowest hashes are selected, so the sample is deterministic. Only the sampled
    ids are broadcast, and the corpus is not shuffled. Null and conflicting labels are ignored, and a
    duplicate id is sampled once, keeping its lexicographically greatest text.
    """
    resolved_labels = (
        labels.groupBy("doc_id")
        .agg(
            when(F.min("label") == F.max("label"), F.min("label"))
            .cast("int")
            .alias("label")
        )
        .withColumn("lot", xxhash64("doc_id"))
    )
    negatives, positives = (
        resolved_labels.where(col("label") == label).orderBy("lot").limit(per_label)
        for label in (0, 1)
    )
    sample = documents.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    return sample.groupBy("lot", "label").agg(
        F.max(text_or_empty("text")).alias("text")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
