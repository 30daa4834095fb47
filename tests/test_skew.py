"""Tests that skew-handling operators match plain Python results and distribute work across tasks."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, when

from phraseloom.operators import families, joins, matrices, ordering
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def events():
    """Generate ``(key, step, amount)`` tuples ordered by step and skewed toward one hot key."""
    rng = random.Random(5)
    return [
        (rng.choice(["hot", "hot", f"k{rng.randint(0, 20)}"]), step, rng.randint(-5, 9))
        for step in range(600)
    ]


@pytest.fixture
def rows(spark, events):
    return create_df(
        spark,
        "key string, step int, amount bigint",
        random.Random(6).sample(events, len(events)),
    )


@pytest.fixture(scope="module")
def links():
    """Generate ``(node, lower-ID neighbour)`` edges for a star and two long paths, one shuffled and one in ID order."""
    shuffled_nodes = random.Random(7).sample(range(100, 160), 60)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(60)),
        *((230, node) for node in range(200, 260) if node != 230),
    ]
    return [(max(edge), min(edge)) for edge in edges]


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_running_sum_propagates_across_partitions(rows, events):
    totals, expected = Counter(), []
    for key, step, amount in events:
        expected.append((key, step, amount, totals[key]))
        totals[key] += amount
    assert_same_rows(
        ordering.add_exclusive_running_sum(
            rows, "before", col("amount"), ["key"], ["step"]
        ),
        expected,
    )


def test_running_max_propagates_across_all_null_partitions(rows, events):
    latest_by_key, expected = {}, []
    for key, step, amount in events:
        expected.append((key, step, amount, latest_by_key.get(key)))
        if step < 30:
            latest_by_key[key] = step, amount
    early_value = when(col("step") < 30, struct("step", "amount"))
    assert_same_rows(
        ordering.add_exclusive_running_max(
            rows, "latest", early_value, ["key"], ["step"]
        ),
        expected,
    )


def test_row_numbering_is_contiguous(rows, events):
    offsets = list(accumulate((abs(amount) for *_, amount in events), initial=2**40))
    numbered_df, next_number = ordering.number_rows(
        rows, "number", ["step"], 2**40, width=F.abs("amount")
    )
    assert_same_rows(numbered_df.select("step", "number"), enumerate(offsets[:-1]))
    assert next_number == offsets[-1]


def test_long_collected_lists_are_complete_and_sorted(rows, events):
    expected = defaultdict(list)
    for key, *values in events:
        expected[key].append(values)
    assert_same_rows(
        ordering.collect_sorted_lists(rows, "events", ["key"], ["step"]),
        expected.items(),
    )


def test_top_k_is_applied_before_the_shuffle(rows, capsys):
    assert "Partial" in get_query_plan(
        ordering.top_k(rows, ["key"], ["step"], 5), capsys
    )


def test_lookup_join_allows_aqe_skew_optimization(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 20 = 0, id, 0) AS key")
    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_salted_lookup_join_spreads_hot_key_across_partitions(
    rows, events, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    lookup_df = create_df(
        rows.sparkSession, "key string, label string", [("hot", "a"), ("k1", "b")]
    ).hint("merge")
    joined_df = joins.salted_lookup_join(rows, lookup_df, ["key"], ["step"], "left")
    assert_same_rows(
        joined_df, [(*event, {"hot": "a", "k1": "b"}.get(event[0])) for event in events]
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < sum(key == "hot" for key, *_ in events)


def test_connected_components_across_partitions(spark, links, monkeypatch):
    monkeypatch.setattr(families, "LINKS_PER_TASK", 25)
    nodes_by_component = defaultdict(list)
    for row in families.connected_components(
        create_df(spark, "node bigint, neighbour bigint", links)
    ).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(start, start + 60)) for start in (0, 100, 200)
    ]


def test_find_followers_across_partitions(spark, links, monkeypatch):
    monkeypatch.setattr(families, "LINKS_PER_TASK", 25)
    expected_followers = set()
    for node, neighbour in sorted(links):
        if neighbour not in expected_followers:
            expected_followers.add(node)
    followers_df = families.find_followers(
        create_df(spark, "node bigint, neighbour bigint", links)
    )
    assert_same_rows(followers_df, [(node,) for node in expected_followers])


def test_wide_row_cell_pairs_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_SIDE", 16)
    rows = [(size, [(index,) for index in range(size)]) for size in (0, 3, 200)]
    pairs_df = matrices.explode_cell_pairs(
        create_df(spark, "sid int, cells array<struct<index:int>>", rows),
        with_diagonal=False,
    )
    actual = pairs_df.select(
        "sid", "left.index", "right.index", spark_partition_id()
    ).collect()
    expected = [
        (size, *pair) for size in (3, 200) for pair in combinations(range(size), 2)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 2


@pytest.mark.parametrize("max_dense_width", [0, 10])
def test_column_cosines_handle_extreme_weights(spark, monkeypatch, max_dense_width):
    monkeypatch.setattr(matrices, "MAX_DENSE_WIDTH", max_dense_width)
    matrix_df = create_df(
        spark,
        "weights array<double>",
        [([1e200, 1e-200, 3.0],), ([2e200, 2e-200, 6.0],)],
    )
    assert_same_rows(
        matrices.dense_column_cosines(matrix_df, 3),
        [(*pair, 2, 1.0) for pair in combinations(range(3), 2)],
    )
