"""Test latent space fitting when the vocabulary is too large to broadcast."""

import numpy as np

from phraseloom.operators import joins, latent_space, row_blocks
from phraseloom.operators.weighting import fit_packed_vectors
from phraseloom.plans import models
from phraseloom.sources.journal import Journal
from tests.support import create_df
from tests.traffic import WORDS, generate_terms, shuffled


def test_no_dense_array_is_shuffled_per_sentence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = [
        (sid, {"en": " ".join(terms)})
        for sid, terms in enumerate(generate_terms(20_000, 6))
    ]
    corpus_df = create_df(spark, "sid bigint, txt map<string,string>", rows)
    with shuffled(spark, tmp_path) as metrics:
        assert models.learn_latent_space(
            corpus_df, Journal(spark, f"{tmp_path}/model")
        ).count() == len(WORDS)
    assert 0 < metrics["bytes"] / len(rows) < 800


def test_block_size_and_reduced_precision_do_not_change_loadings(spark, monkeypatch):
    sentences_df = create_df(
        spark, "sid bigint, terms array<string>", enumerate(generate_terms(1000, 2))
    )
    vectors_df, codebook = fit_packed_vectors(sentences_df)

    def fit():
        return np.array(
            [
                row.loadings
                for row in sorted(
                    latent_space.fit_loadings(vectors_df, 3, codebook).collect()
                )
            ]
        )

    baseline = fit()
    monkeypatch.setattr(row_blocks, "CELLS_PER_BLOCK", 200)
    monkeypatch.setattr(latent_space, "DOUBLE_PRECISION_TERMS", 50)
    low_precision = fit()
    np.testing.assert_allclose(
        low_precision * np.sign((low_precision * baseline).sum(axis=0)),
        baseline,
        atol=1e-6,
    )
    np.testing.assert_allclose(low_precision.T @ low_precision, np.eye(3), atol=1e-10)
