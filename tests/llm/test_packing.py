"""Tests for sequence packing: token coverage, utilisation and cost-based length selection."""

from collections import Counter, defaultdict
from random import Random

import pytest

from phraseloom.llm import queries, recipe
from phraseloom.llm.packing import pack_best_fit, pack_sequences, training_costs
from tests.llm.support import create_df_with_conflicting_columns
from tests.support import assert_same_rows, create_df, to_tuples

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
COSTS = training_costs([16, 32, 64], overhead=4, attention_parity=256)


def check_packing_and_get_utilisation(chunks, lengths, costs):
    """Assert that the chunks are a valid packing of ``{doc_id: n_tokens}`` and return total tokens / total capacity."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for doc_id, start, n_tokens, sequence_id, capacity, offset in to_tuples(chunks):
        by_document[doc_id].append((start, n_tokens))
        if n_tokens:
            by_sequence[sequence_id, capacity].extend(range(offset, offset + n_tokens))
    max_length = max(costs)
    assert {doc_id: sorted(spans) for doc_id, spans in by_document.items()} == {
        doc_id: [
            (start, min(max_length, n - start))
            for start in range(0, n or 1, max_length)
        ]
        for doc_id, n in lengths.items()
    }
    assert len(by_sequence) == len({sequence_id for sequence_id, _ in by_sequence})
    for (_, capacity), used_offsets in by_sequence.items():
        assert sorted(used_offsets) == list(range(len(used_offsets)))
        assert capacity == min(
            length for length in costs if length >= len(used_offsets)
        )
    return sum(lengths.values()) / sum(capacity for _, capacity in by_sequence)


def test_sample_packing_has_high_utilisation(spark, sample_dir):
    lengths = dict(
        to_tuples(queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens"))
    )
    assert (
        check_packing_and_get_utilisation(
            queries.packed_sequences(spark, sample_dir), lengths, recipe.SEQUENCE_COSTS
        )
        > 0.99
    )


def test_sharding_splits_large_document_and_ignores_row_order(spark):
    rng = Random(0)
    lengths = {i: int(rng.lognormvariate(2.5, 1)) for i in range(2000)} | {-1: 64_001}
    lengths_df = create_df(spark, LENGTHS_SCHEMA, lengths.items())
    chunks = pack_sequences(lengths_df, COSTS, pieces_per_shard=300)
    assert check_packing_and_get_utilisation(chunks, lengths, COSTS) > 0.99
    assert (
        chunks.where("doc_id = -1")
        .selectExpr("shiftright(sequence_id, 32)")
        .distinct()
        .count()
        >= 10
    )
    assert_same_rows(
        pack_sequences(lengths_df.repartition(5), COSTS, pieces_per_shard=300), chunks
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    chunks = pack_sequences(
        create_df(spark, LENGTHS_SCHEMA, [(None, 9)] * 3000),
        COSTS,
        pieces_per_shard=300,
    )
    shard_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in to_tuples(chunks.select("sequence_id"))
    )
    assert shard_sizes.total() == 3000 and max(shard_sizes.values()) < 400


def test_best_fit_selects_smallest_remaining_capacity():
    packing = pack_best_fit([2, 6, 8], {10: 1})
    assert (list(packing.sequence), list(packing.offset)) == ([0, 1, 0], [8, 0, 0])


def test_costs_determine_new_sequence_length():
    assert list(pack_best_fit([4] * 4, {4: 5, 8: 8, 16: 20}).capacities) == [8, 8]
    assert list(pack_best_fit([4] * 4, {4: 5, 8: 8, 16: 12}).capacities) == [16]
    assert list(pack_best_fit([5] * 2, {5: 6, 8: 8}).capacities) == [5, 5]


def test_underfilled_sequence_shrinks_to_fit():
    # Both long chunks start a sequence of length 8 to leave space for the short chunk, but only one receives it.
    assert list(pack_best_fit([2, 6, 6], {6: 7, 8: 8}).capacities) == [8, 6]


def test_mixed_lengths_cost_less_than_max_length_only():
    rng = Random(1)
    sizes = sorted(min(64, 1 + int(rng.lognormvariate(3, 0.6))) for _ in range(3000))
    mixed_length_cost, max_length_cost = (
        sum(map(COSTS.get, pack_best_fit(sizes, costs).capacities))
        for costs in (COSTS, {64: COSTS[64]})
    )
    assert mixed_length_cost < max_length_cost


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 6), (5, 5), (5, 5)]
    unassigned_rows = [(doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)]
    assigned_rows = [(None, 0, 6, 0, 16, 0), (5, 0, 5, 0, 16, 6), (5, 0, 5, 0, 16, 11)]
    assert_same_rows(
        pack_sequences(
            create_df_with_conflicting_columns(spark, LENGTHS_SCHEMA, rows), COSTS
        ),
        unassigned_rows + assigned_rows,
    )
    assert pack_sequences(create_df(spark, LENGTHS_SCHEMA, []), COSTS).count() == 0
    with pytest.raises(ValueError, match="length"):
        pack_sequences(create_df(spark, LENGTHS_SCHEMA, rows), {})
