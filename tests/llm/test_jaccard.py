"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from phraseloom.llm import batches, jaccard, queries
from phraseloom.llm.classes import Tiling, build_tile_components
from phraseloom.llm.definitions import NEAR_DUPLICATES_SQL
from phraseloom.llm.jaccard import jaccard_classes
from phraseloom.llm.skipping import RankedSets, SkippingJoin
from phraseloom.operators import joins
from tests.llm.support import (
    TEXTS_SCHEMA,
    WORDS,
    find_connected_components,
    create_df_with_conflicting_columns,
    apply_random_edits,
    prose,
    run_sql,
)
from tests.support import assert_same_rows, create_df, to_tuples


def meets_jaccard_threshold(a, b, threshold):
    return bool(a) and len(a & b) >= Fraction(str(threshold)) * len(a | b)


def compute_expected_rows(rows, threshold=0.75, width=5):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components = find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b], threshold)
        ],
    )
    return [(doc_id, len(shingles[doc_id]), *components[doc_id]) for doc_id in shingles]


def build_ranked_sets(sets, is_entry=lambda token: True):
    tokens = [token for token_set in sets for token in sorted(token_set)]
    sizes = np.array([len(token_set) for token_set in sets])
    return RankedSets(
        sizes,
        np.cumsum([0, *sizes]),
        np.array(tokens),
        np.array([*map(is_entry, tokens)]),
    )


def collect_pairs(join):
    return sorted((int(b), int(a)) for a, matches in join.answers() for b in matches)


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_sql(sample_dir, "documents", NEAR_DUPLICATES_SQL),
    )


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.3, 2)])
def test_large_input_code_paths_handle_dense_clusters_chains_and_boilerplate(
    spark, monkeypatch, threshold, width
):
    monkeypatch.setattr(jaccard, "SHINGLES_PER_PART", 6000)
    monkeypatch.setattr(jaccard, "SHINGLES_PER_BUCKET", 2000)
    monkeypatch.setattr(batches, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 40)
    texts = [apply_random_edits(prose(0, 120), i, i % 6) for i in range(150)] + [
        prose(0, 120)
    ] * 200
    texts += [" ".join(WORDS[7 * i : 7 * i + 60]) for i in range(50)]
    texts += [f"{prose(1, 60)} {prose(100 + i, i % 30)}" for i in range(100)]
    texts += [
        apply_random_edits(prose(1000 + i // 3, 10 + i // 3 * 4), i, i % 3)
        for i in range(120)
    ]
    Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    documents = create_df(spark, TEXTS_SCHEMA, rows)
    expected = compute_expected_rows(rows, threshold, width)
    assert_same_rows(jaccard_classes(documents, threshold, width), expected)
    without_link_counts = jaccard_classes(
        documents, threshold, width, count_links=False
    )
    assert_same_rows(
        without_link_counts,
        [(doc_id, size, component_id) for doc_id, size, _, component_id in expected],
    )


def test_tiling_connects_large_group_in_few_tiles_without_missing_outlier_edges(spark):
    tile_count = spark.sparkContext.accumulator(0)

    def link_by_kind(tile):
        tile_count.add(1)
        members = tile.combine_chunks().to_batches()[0]
        kinds = members["kind"].to_numpy()
        return build_tile_components(members, kinds, np.bincount(kinds)[kinds] - 1)

    members = spark.range(2000).selectExpr(
        "id div 2000 AS crowd", "id AS node", "int(id IN (700, 1500)) AS kind"
    )
    connections = to_tuples(
        Tiling(["crowd"], lit(1), 50, link_by_kind).connections(members)
    )
    components = find_connected_components(
        range(2000), [(node, root) for node, root, _ in connections]
    )
    assert {
        node: component_id
        for node, (_, component_id) in components.items()
        if component_id
    } == {700: 700, 1500: 700}
    assert tile_count.value <= 130 < 40 * 41 / 2


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 150_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "a b",
        " A\x0bB\r\n",
        "b a",
        "ab",
        "É",
        "é",
        "a\xa0b",
        "a\x1cb",
    ]
    texts += ["x " * 9, "x " * 5, "x " * 4]
    texts += [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6",
        long_text,
        apply_random_edits(long_text, 0, 500),
        long_text[: len(long_text) // 2],
    ]
    rows = [*enumerate(texts), (15, texts[15]), (2**63 - 1, "a b"), (-(2**63), "b a")]
    assert_same_rows(
        jaccard_classes(
            create_df_with_conflicting_columns(
                spark, TEXTS_SCHEMA, [*rows, (None, "ab")]
            )
        ),
        compute_expected_rows(rows),
    )
    assert jaccard_classes(create_df(spark, TEXTS_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        jaccard_classes(create_df(spark, TEXTS_SCHEMA, []), threshold=0)


def test_duplicate_id_resolves_to_one_of_its_texts(spark):
    first, second = prose(1, 100), prose(2, 300)
    other_rows = [(2, f"{first} more"), (3, f"{second} more")]
    actual = sorted(
        to_tuples(
            jaccard_classes(
                create_df(
                    spark,
                    TEXTS_SCHEMA,
                    [(1, first), (1, second), (1, None), *other_rows],
                )
            )
        )
    )
    assert actual in (
        compute_expected_rows([(1, first), *other_rows]),
        compute_expected_rows([(1, second), *other_rows]),
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.75, 0.9, 1])
def test_skipping_join_emits_each_pair_once_across_token_partitions(threshold):
    rng = Random(0)
    base_sets = [set(rng.sample(range(60), rng.randint(3, 30))) for _ in range(6)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randrange(3)))
        for _ in range(150)
    ]
    sets.sort(key=len)
    partitions = [
        build_ranked_sets(
            sets, lambda token, partition_id=partition_id: token % 3 == partition_id
        )
        for partition_id in range(3)
    ]
    actual = sorted(
        pair
        for partition in partitions
        for pair in collect_pairs(SkippingJoin(partition, Fraction(str(threshold))))
    )
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    ]


def test_near_duplicates_reuse_a_single_probe(monkeypatch):
    probed, original_probe = [], SkippingJoin._probe
    monkeypatch.setattr(
        SkippingJoin,
        "_probe",
        lambda join, member: probed.append(member) or original_probe(join, member),
    )
    sets = [set(range(100)) - {i} for i in range(40)]
    assert collect_pairs(SkippingJoin(build_ranked_sets(sets), Fraction(3, 4))) == list(
        combinations(range(40), 2)
    )
    assert probed == [39]
