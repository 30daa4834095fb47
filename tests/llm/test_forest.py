"""Test the random projection forest against a brute-force all-pairs comparison."""

from math import inf, nan

import numpy as np

from phraseloom.llm import forest, queries
from phraseloom.llm.definitions import EMBEDDING_DUPLICATES_SQL
from phraseloom.llm.forest import SpillForest, embedding_classes
from tests.llm.support import (
    find_connected_components,
    create_df_with_conflicting_columns,
    run_sql,
)
from tests.support import assert_same_rows, create_df, to_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(unit_vectors, cosines, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalise_vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return unit_vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def generate_near_duplicate_vectors():
    """Return vector rows and their expected connected components.

    The rows include pairs above and below the threshold, a dense cluster of near duplicates, and exact duplicates.
    """
    rng = np.random.default_rng(0)
    base = normalise_vectors(rng.standard_normal((400, 24)))
    neighbours = 3 * generate_vectors_at_cosine(
        base, rng.uniform(0.97, 0.995, (400, 1)), rng
    )
    dense_cluster = generate_vectors_at_cosine(base[[0] * 300], 0.99, rng)
    vectors = np.concatenate([base, neighbours, dense_cluster, base[[0, 1] * 50]])
    labels = np.arange(len(vectors)) % 2
    adjacency = (normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    return rows, find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "embeddings", EMBEDDING_DUPLICATES_SQL)
    assert_same_rows(queries.embedding_duplicates(spark, sample_dir), expected)


def test_counts_each_edge_once_across_trees_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(forest, "VECTORS_PER_PART", 60)
    rows, expected = generate_near_duplicate_vectors()
    actual = embedding_classes(
        create_df(spark, VECTORS_SCHEMA, rows), forest=SpillForest(leaf_size=40)
    )
    assert_same_rows(
        actual,
        [
            (i, degree, component_id, i == component_id)
            for i, (degree, component_id) in expected.items()
        ],
    )


def test_single_tree_without_spill_misses_edges_but_has_no_false_positives(spark):
    rows, expected = generate_near_duplicate_vectors()
    actual = to_tuples(
        embedding_classes(
            create_df(spark, VECTORS_SCHEMA, rows),
            forest=SpillForest(trees=1, leaf_size=20, spill=0),
        )
    )
    assert all(
        degree <= expected[i][0] and expected[component_id][1] == expected[i][1]
        for i, degree, component_id, _ in actual
    )
    assert any(degree < expected[i][0] for i, degree, *_ in actual)


def test_recall_at_threshold_with_billion_scale_tree_depth():
    rng = np.random.default_rng(1)
    base = normalise_vectors(rng.standard_normal((2000, 64)))
    leaf_assignments = (
        SpillForest().leaves(vectors, 24, 0.98).to_pylist()
        for vectors in (base, generate_vectors_at_cosine(base, 0.98, rng))
    )
    assert (
        np.mean(
            [
                not set(left).isdisjoint(right)
                for left, right in zip(*leaf_assignments, strict=True)
            ]
        )
        > 0.99
    )


def test_leaves_stay_small_for_anisotropic_vectors(spark):
    vectors = np.random.default_rng(2).standard_normal((8000, 32)) + 1.3
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(i, vector, 1) for i, vector in enumerate(vectors.tolist())],
    )
    nodes = vectors_df.selectExpr("*", "vec_id AS node", "1L AS copies", "32 AS length")
    leaves = forest._assign_leaves(
        nodes, SpillForest(leaf_size=50, spill=0), 0.98
    ).selectExpr("explode(leaves) AS leaf")
    sizes = np.array([size for _, size in to_tuples(leaves.groupBy("leaf").count())])
    assert (sizes**2).sum() / sizes.sum() < 3 * 50


def test_handles_edge_cases(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0], 2),
    ]
    singletons += [([1.0, 0.0, 0.0], 1), ([-1.0, 0.0], 1)]
    duplicates = [
        (100, [1.0, 0.0], 1),
        (100, [1.0, 0.0], 1),
        (101, [1e300, 1e298], 1),
        (102, [1e-300, 0.0], 1),
    ]
    rows = [
        *((i, *singleton) for i, singleton in enumerate(singletons)),
        *duplicates,
        (102, None, 1),
        (None, [1.0, 0.0], 1),
    ]
    assert_same_rows(
        embedding_classes(
            create_df_with_conflicting_columns(spark, VECTORS_SCHEMA, rows)
        ),
        [
            *((i, 0, i, True) for i in range(len(singletons))),
            *((i, 2, 100, i == 100) for i in (100, 101, 102)),
        ],
    )
    assert embedding_classes(create_df(spark, VECTORS_SCHEMA, [])).count() == 0
