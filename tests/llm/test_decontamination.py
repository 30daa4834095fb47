"""Test decontamination against a brute-force sliding-window search, and SimHash against a reference implementation."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from phraseloom.llm import decontamination, queries
from phraseloom.llm.decontamination import (
    FULL_WEIGHT,
    LeakDetector,
    find_leaks,
    flag_leaks,
)
from phraseloom.llm.simhash import (
    FINGERPRINT_BITS,
    MAX_TOTAL_WEIGHT,
    MultiIndex,
    fingerprint,
    feature_tallies,
)
from phraseloom.operators import joins
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_no_python_udfs,
    create_df_with_conflicting_columns,
    apply_random_edits,
    prose,
    read,
)
from tests.support import assert_same_rows, create_df, to_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
EXHAUSTIVE_INDEX = MultiIndex(radius=FINGERPRINT_BITS, blocks=20)


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def compute_max_window_similarities(documents, items):
    """Return ``{(doc_id, item_id): max window similarity}`` for pairs that meet the threshold.

    Windows that extend past the end of the document are included.
    """

    def get_shingles(text):
        words = tokenize(text)
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    def sum_weights(counts):
        return sum(
            n * max(1, FULL_WEIGHT + 1 - (item_counts[shingle] or 1).bit_length())
            for shingle, n in counts.items()
        )

    bags = {item_id: Counter(get_shingles(text)) for item_id, text in items}
    item_counts = Counter(shingle for bag in bags.values() for shingle in bag)
    max_similarities = {}
    for doc_id, text in documents:
        doc_shingles = get_shingles(text)
        for item_id, bag in bags.items():
            if not bag.keys().isdisjoint(doc_shingles):
                windows = (
                    Counter((doc_shingles + [None] * bag.total())[i : i + bag.total()])
                    for i in range(len(doc_shingles))
                )
                max_similarities[doc_id, item_id] = max(
                    2
                    * sum_weights(window & bag)
                    / (sum_weights(window) + sum_weights(bag))
                    for window in windows
                )
    return {
        pair: similarity
        for pair, similarity in max_similarities.items()
        if similarity >= 0.75
    }


@pytest.fixture(scope="module")
def planted():
    """Return contaminated documents, benchmark items and their expected similarities.

    Some items share a prefix or repeat a phrase. Each document contains an exact or lightly edited copy of an item.
    """
    rng = Random(0)
    items = [
        (i, "which of the following is true of it " * (i % 2) + prose(i, 12 + 4 * i))
        for i in range(12)
    ]
    items.append((12, "say it again and " * 8))
    documents = [
        (
            i,
            f"{prose(100 + i, i % 70)} {apply_random_edits(rng.choice(items)[1], i, i % 4)} {prose(-i, i % 3 * 20)}",
        )
        for i in range(240)
    ]
    return documents, items, compute_max_window_similarities(documents, items)


def test_verification_is_exact_across_chunks_without_broadcast_joins(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(decontamination, "STRETCH", 25)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    documents, items, expected = planted
    leaks = find_leaks(
        create_df(spark, TEXTS_SCHEMA, documents),
        create_df(spark, ITEMS_SCHEMA, items),
        LeakDetector(index=EXHAUSTIVE_INDEX),
    )
    assert_same_rows(
        [row[:3] for row in to_tuples(leaks)],
        [(*pair, similarity) for pair, similarity in expected.items()],
    )


def test_default_radius_finds_all_exact_and_most_near_duplicates(spark, planted):
    documents, items, expected = planted
    actual = {
        row[:2]
        for row in to_tuples(
            find_leaks(
                create_df(spark, TEXTS_SCHEMA, documents),
                create_df(spark, ITEMS_SCHEMA, items),
            )
        )
    }
    near_duplicates = {pair for pair, similarity in expected.items() if similarity < 1}
    assert expected.keys() - near_duplicates <= actual <= expected.keys()
    assert len(actual & near_duplicates) >= 0.95 * len(near_duplicates) > 40


def test_sample_data_leaks_match_substring_search(spark, sample_dir):
    items = {
        row.item_id: " ".join(tokenize(row.text))
        for row in read(sample_dir, "benchmark").itertuples()
    }
    texts = {
        row.doc_id: " ".join(tokenize(row.text))
        for row in read(sample_dir, "documents").itertuples()
    }
    expected = {
        doc_id: tuple(i for i, item in sorted(items.items()) if item in text)
        for doc_id, text in texts.items()
    }
    flags = queries.benchmark_leaks(spark, sample_dir)
    assert_no_python_udfs(flags)
    assert any(expected.values())
    for doc_id, contaminated, item_ids, similarity in to_tuples(flags):
        assert contaminated == bool(item_ids) and (
            item_ids == expected.pop(doc_id) or 0.75 <= similarity < 1
        )
    assert not expected


def test_handles_edge_cases(spark):
    question = "How many Eggs does a quiet hen lay?"
    essay = prose(1, 3000)
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, essay),
        (4, None),
        (5, ""),
        (6, "too short"),
    ]
    trailing_leak_text = f"{prose(2, 100_000)} HOW many eggs,\ndoes a quiet hen lay"
    documents = [
        (1, None),
        (2, ""),
        (3, trailing_leak_text),
        (4, essay[4000:9000]),
        (5, "too short"),
        (None, question),
    ]
    documents += [(7, question * 2)] * 2
    tables = create_df_with_conflicting_columns(
        spark, TEXTS_SCHEMA, documents
    ), create_df_with_conflicting_columns(spark, ITEMS_SCHEMA, items)
    clean = (False, [], 0.0)
    leaked = (True, [1, 2], 1.0)
    flags = {3: leaked, 4: (True, [3], 1.0), None: leaked, 7: leaked}
    assert_same_rows(
        flag_leaks(*tables),
        [(doc_id, *flags.get(doc_id, clean)) for doc_id, _ in documents],
    )
    assert_same_rows(
        find_leaks(*tables).where("item_id = 1"),
        [(3, 1, 1.0, 100_000, 8), (None, 1, 1.0, 0, 8), (7, 1, 1.0, 0, 8)],
    )


def test_empty_tables(spark):
    rows = [(1, prose(0, 30))]
    assert (
        flag_leaks(
            create_df(spark, TEXTS_SCHEMA, []), create_df(spark, ITEMS_SCHEMA, rows)
        ).count()
        == 0
    )
    assert to_tuples(
        flag_leaks(
            create_df(spark, TEXTS_SCHEMA, rows), create_df(spark, ITEMS_SCHEMA, [])
        )
    ) == [(1, False, (), 0.0)]


def test_packed_simhash_matches_reference_hamming_distances(spark):
    rng = Random(1)
    bags = [
        [(rng.getrandbits(64) - 2**63, rng.randint(1, 8)) for _ in range(size)]
        for size in (1, 2, 7, 200)
    ]
    bags += [[(-1, MAX_TOTAL_WEIGHT)], [(0, MAX_TOTAL_WEIGHT)], [(-1, 4), (0, 4)]]
    reference = [
        sum(
            (sum(weight if value >> bit & 1 else -weight for value, weight in bag) > 0)
            << bit
            for bit in range(60)
        )
        for bag in bags
    ]
    features = create_df(
        spark,
        "bag int, hash bigint, weight bigint",
        [(i, *f) for i, bag in enumerate(bags) for f in bag],
    )
    fingerprint_col = fingerprint(
        array(*map(F.sum, feature_tallies(col("hash"), col("weight")))), F.sum("weight")
    ).alias("bits")
    packed = [
        bits
        for _, bits in sorted(to_tuples(features.groupBy("bag").agg(fingerprint_col)))
    ]
    assert [(a ^ b).bit_count() for a in packed for b in packed] == [
        (a ^ b).bit_count() for a in reference for b in reference
    ]


@pytest.mark.parametrize("index", [MultiIndex(), MultiIndex(radius=3, blocks=4)])
def test_multi_index_returns_each_fingerprint_within_radius_once(spark, index):
    rng = Random(2)
    indexed = rng.getrandbits(60)
    probes = [
        (i, indexed ^ sum(1 << bit for bit in rng.sample(range(60), i % 20)))
        for i in range(4000)
    ]
    left = create_df(spark, "left bigint", [(indexed,)]).withColumn(
        "key", explode(index.index_keys(col("left")))
    )
    right = create_df(spark, "i int, right bigint", probes).withColumn(
        "key", explode(index.probe_keys(col("right")))
    )
    matches = left.join(right, "key").where(
        index.is_match(col("key"), col("left"), col("right"))
    )
    assert_same_rows(
        matches.select("i"), [(i,) for i, _ in probes if i % 20 <= index.radius]
    )
