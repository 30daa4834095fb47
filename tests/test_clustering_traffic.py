"""Test topic clustering when the centroids are too large to broadcast."""

import pytest

from phraseloom.operators import clustering, joins, row_blocks, weighting
from tests.support import create_df
from tests.traffic import generate_terms, shuffled


def create_topics_df(spark, num_topics):
    rows = [
        (f"topic {i}", terms) for i, terms in enumerate(generate_terms(num_topics, 120))
    ]
    return create_df(spark, "uri string, terms array<string>", [*rows, *rows[:3]])


def test_cells_are_not_shuffled_individually_in_every_iteration(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    members_df, cells_df = weighting.pooled_vectors(
        create_topics_df(session, 600), "uri"
    )
    with shuffled(spark, tmp_path) as metrics:
        assert len(clustering.cluster_vectors(members_df, cells_df).collect()) == 600
    assert 0 < metrics["rows"] / cells_df.count() < 4


def test_chunk_and_block_sizes_do_not_change_clusters(spark, monkeypatch):
    def fit():
        return sorted(
            clustering.cluster_vectors(
                *weighting.pooled_vectors(create_topics_df(spark, 40), "uri"), 4
            ).collect()
        )

    baseline = fit()
    monkeypatch.setattr(weighting, "MAX_GATHERED_TERMS", 150)
    monkeypatch.setattr(clustering, "TERMS_PER_PIECE", 16)
    monkeypatch.setattr(row_blocks, "CELLS_PER_BLOCK", 600)
    chunked = fit()
    assert [row[:2] for row in chunked] == [row[:2] for row in baseline]
    assert [row.centre_sim for row in chunked] == pytest.approx(
        [row.centre_sim for row in baseline], abs=1e-12
    )
