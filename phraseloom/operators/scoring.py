"""The inner loop of the similarity search: cosine similarity between the vectors in each tile.

Spark co-locates the postings of each tile, and a task multiplies them in NumPy and returns only the
best matches. Most tiles have few rows, so they are batched into a single block-diagonal sparse
product. A large tile is computed as one dense product.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, lit, struct

from phraseloom.functions.vectors import SIMILARITY_DECIMALS
from phraseloom.operators.codebook import UnpackFn
from phraseloom.operators.forests import spanning_forest

# Tiles with at least this many rows use a dense product, unless their sides share more than MAX_DENSE_TERMS terms.
LARGE_TILE_ROWS = 128
MAX_DENSE_TERMS = 2048
# Approximate number of weight products held in memory at a time during sparse multiplication.
PRODUCTS_AT_ONCE = 500_000
_SIM_SCALE = 10**SIMILARITY_DECIMALS


class _Cells(NamedTuple):
    """The non-zero weights of the query or target side, in row order."""

    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class Pairs(NamedTuple):
    """Matching row pairs, ordered by query and then by target."""

    query: np.ndarray
    target: np.ndarray
    sim: np.ndarray

    def take(self, selector: np.ndarray) -> "Pairs":
        """Select pairs by index array or boolean mask."""
        return Pairs(*(column[selector] for column in self))

    def mirrored(self) -> "Pairs":
        """Return the pairs in both directions."""
        swapped = Pairs(self.target, self.query, self.sim).take(
            self.query != self.target
        )
        combined = Pairs(*map(np.concatenate, zip(self, swapped, strict=True)))
        return combined.take(np.argsort(combined.query << 32 | combined.target))


PairFilter = Callable[[Pairs], Pairs]
_ResultBuilder = Callable[[pa.RecordBatch, Pairs], pa.RecordBatch]


def match_struct(target: Column, sim: Column) -> Column:
    """Build a ``matches`` element that sorts by descending similarity, then by ascending target."""
    return struct((1 - sim).alias("distance"), target.alias("target"), sim.alias("sim"))


@dataclass(frozen=True)
class Tiles:
    """The output of ``tiles.replicate_to_tiles``, to be scored for cosine similarities above ``threshold``.

    ``columns`` form the tile key. Two vectors that share a term earlier than the one they are indexed under
    are scored in that earlier term's tile, so every pair is scored once. If ``symmetric``, it counts in both
    directions. Rows with the same ``apart_by`` value never match. Packed vectors require ``unpack``.
    If a ``query`` expression is given, that column is computed after the shuffle instead of being shuffled.
    ``dealt_by`` partitions by a subset of the key, co-locating tiles so that their shared vectors compress well.
    """

    postings: DataFrame
    columns: Sequence[str]
    threshold: float
    symmetric: bool
    apart_by: str | None = None
    unpack: UnpackFn | None = None
    query: Column | None = None
    dealt_by: Sequence[str] | None = None

    def lists(
        self,
        query_cols: Sequence[str],
        keep: PairFilter | None = None,
        mirrored: bool = True,
    ) -> DataFrame:
        """Return ``query_cols`` and the ``matches`` selected by ``keep`` for each query and tile."""

        def build_result(rows: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
            return _as_lists(rows, query_cols, keep(pairs) if keep else pairs)

        return self._score(
            build_result,
            mirrored,
            *query_cols,
            array(match_struct(col("target"), lit(1.0))).alias("matches"),
        )

    def partner_counts(self, thresholds: Sequence[float]) -> DataFrame:
        """Sum ``target.copies`` over matches above each threshold, as a ``partners`` array per ``query`` and tile."""

        def build_result(rows: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
            starts = np.flatnonzero(np.diff(pairs.query, prepend=-1))
            copies = np.asarray(rows["target"].field("copies"))[pairs.target]
            sums = np.column_stack(
                [
                    np.add.reduceat(copies * (pairs.sim > threshold), starts)
                    for threshold in thresholds
                ]
            )
            match_counts = pa.ListArray.from_arrays(
                np.arange(len(starts) + 1) * len(thresholds), sums.ravel()
            )
            return pa.record_batch(
                {
                    "query": rows["query"].take(pairs.query[starts]),
                    "partners": match_counts,
                }
            )

        return self._score(
            build_result,
            True,
            "query",
            lit(None).cast("array<bigint>").alias("partners"),
        )

    def _score(
        self, build_result: _ResultBuilder, mirrored: bool, *output_cols: Column | str
    ) -> DataFrame:
        tile = self.columns
        threshold = self.threshold
        symmetric = self.symmetric
        apart_by = self.apart_by
        unpack = self.unpack

        def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return (
                batch.drop_columns("vector").append_column(
                    "vector", unpack(batch["vector"])
                )
                if unpack
                else batch
            )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, starts in _rebatch_by_tile(map(unpack_batch, batches), tile):
                groups = _dictionary_encode(rows[apart_by]) if apart_by else None
                for pairs in _find_pairs_above_threshold(
                    rows, starts, threshold, symmetric, symmetric and mirrored
                ):
                    valid_pairs = (
                        pairs
                        if groups is None
                        else pairs.take(groups[pairs.query] != groups[pairs.target])
                    )
                    yield build_result(rows, valid_pairs)

        sorted_postings = self._dealt().sortWithinPartitions(
            *tile, desc("is_left"), "target"
        )
        if self.query is not None:
            sorted_postings = sorted_postings.withColumn("query", self.query)
        return sorted_postings.mapInArrow(
            score_partition, self.postings.select(*output_cols).schema
        )

    def _dealt(self) -> DataFrame:
        if self.dealt_by is None:
            return self.postings.repartition(*self.columns)
        # Compression reduces bytes but not the rows to sort, so fix the partition count to prevent AQE coalescing.
        partition_count = int(
            self.postings.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.postings.repartition(partition_count, *self.dealt_by)


def best_per_query(pairs: Pairs, limit: int) -> Pairs:
    """Return the top ``limit`` pairs per query; ties keep target order. One packed key sorts faster than three."""
    sort_keys = (
        pairs.query,
        np.rint((1 - pairs.sim) * _SIM_SCALE).astype(np.int64),
        np.arange(len(pairs.sim)),
    )
    sizes = [key.max(initial=0) + 1 for key in sort_keys]
    ranked = np.sort(np.ravel_multi_index(sort_keys, sizes))
    return pairs.take(
        ranked[_positions_within_runs(np.bincount(pairs.query)) < limit] % sizes[-1]
    )


def spanning_pairs(pairs: Pairs) -> Pairs:
    """Reduce the pairs to a spanning forest with the same connected components."""
    return pairs.take(spanning_forest(np.column_stack([pairs.query, pairs.target]))[1])


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], tile: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of one large tile or consecutive small tiles, along with each tile's start offset."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changes = [
            np.asarray(pc.not_equal(rows[name][1:], rows[name][:-1])) for name in tile
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        large_tiles = np.flatnonzero(np.diff(starts) >= LARGE_TILE_ROWS)
        for first, end in pairwise(
            np.unique([0, *large_tiles, *(large_tiles + 1), len(starts) - 1])
        ):
            yield rows[starts[first] : starts[end]], starts[first:end] - starts[first]
        pending = [rows[starts[-1] :]]
    yield from ((rows, np.array([0])) for rows in pending)


def _find_pairs_above_threshold(
    rows: pa.RecordBatch,
    starts: np.ndarray,
    threshold: float,
    upper_only: bool,
    mirrored: bool,
) -> Iterator[Pairs]:
    """Find the pairs above the threshold within each tile, in chunks of bounded size.

    With ``upper_only``, a row is scored only against itself and later rows; ``mirrored`` adds the reverse pairs.
    """
    queries, targets = _split_query_target_cells(rows)
    if len(starts) == 1 and len(rows) >= LARGE_TILE_ROWS:
        shared_terms = np.intersect1d(queries.term, targets.term)
        if len(shared_terms) <= MAX_DENSE_TERMS:
            return _dense_pairs(
                queries, targets, shared_terms, threshold, upper_only, mirrored
            )
    chunks = _sparse_pairs(queries, targets, starts, len(rows), threshold, upper_only)
    return map(Pairs.mirrored, chunks) if mirrored else chunks


def _split_query_target_cells(rows: pa.RecordBatch) -> tuple[_Cells, _Cells]:
    """Split the cells into queries (left rows) and targets (right rows).

    Terms before a row's ``place`` get weight 1 in a query and -1 in a target, so pairs sharing one fail the threshold.
    """
    vectors = rows["vector"]
    offsets = np.asarray(vectors.offsets)
    cell_range = slice(offsets[0], offsets[-1])
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(rows)), lengths)
    term = _dictionary_encode(vectors.keys[cell_range])
    is_prefix = _positions_within_runs(lengths) < np.asarray(rows["place"])[row]

    def select_cells(side_col: str, prefix_weight: float) -> _Cells:
        mask = np.asarray(rows[side_col])[row]
        weight = np.where(
            is_prefix, prefix_weight, np.asarray(vectors.items[cell_range])
        )
        return _Cells(row[mask], term[mask], weight[mask])

    return select_cells("is_left", 1.0), select_cells("is_right", -1.0)


def _dense_pairs(
    queries: _Cells,
    targets: _Cells,
    terms: np.ndarray,
    threshold: float,
    upper_only: bool,
    mirrored: bool,
) -> Iterator[Pairs]:
    def to_dense_matrix(cells: _Cells) -> tuple[np.ndarray, np.ndarray]:
        is_shared = np.isin(cells.term, terms)
        rows, matrix_row = np.unique(cells.row[is_shared], return_inverse=True)
        matrix = np.zeros((len(rows), len(terms)))
        matrix[matrix_row, np.searchsorted(terms, cells.term[is_shared])] = (
            cells.weight[is_shared]
        )
        return rows, matrix

    def find_matches(
        cosines: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[Pairs]:
        chunk_size = PRODUCTS_AT_ONCE // (len(columns) + 1) + 1
        for start in range(0, len(rows), chunk_size):
            sims = _round_half_up(cosines[start : start + chunk_size])
            row, column = np.nonzero(sims > threshold)
            yield Pairs(rows[start + row], columns[column], sims[row, column])

    (query_rows, left), (target_rows, right) = to_dense_matrix(
        queries
    ), to_dense_matrix(targets)
    cosines = left @ right.T
    for pairs in find_matches(cosines, query_rows, target_rows):
        yield (
            pairs.take(pairs.query <= pairs.target)
            if upper_only and not mirrored
            else pairs
        )
    # When both sides have the same rows, the product already contains both directions.
    if mirrored and not np.array_equal(query_rows, target_rows):
        yield from find_matches(cosines.T, target_rows, query_rows)


def _sparse_pairs(
    queries: _Cells,
    targets: _Cells,
    starts: np.ndarray,
    row_count: int,
    threshold: float,
    upper_only: bool,
) -> Iterator[Pairs]:
    sizes = np.diff(starts, append=row_count)
    tile_start = np.repeat(starts, sizes)
    tile_size = np.repeat(sizes, sizes)

    # Join each query cell to the contiguous run of sorted target cells with the same tile and term.
    term_count = max(queries.term.max(initial=0), targets.term.max(initial=0)) + 1
    query_keys, target_keys = (
        (tile_start[cells.row] * term_count + cells.term) * row_count
        for cells in (queries, targets)
    )
    target_order = np.argsort(target_keys + targets.row)
    target_keys = (target_keys + targets.row)[target_order]
    run_start = np.searchsorted(target_keys, query_keys + queries.row * upper_only)
    run_length = np.searchsorted(target_keys, query_keys + row_count) - run_start

    # Each row has one dot product per row in its tile; these sums are laid out in a single flat array.
    sums_end = np.cumsum(tile_size)
    sums_start = sums_end - tile_size
    cumulative_cost = (
        np.cumsum(np.bincount(queries.row, run_length, row_count)) + sums_end
    )
    chunk_bounds = np.flatnonzero(
        np.diff(cumulative_cost[queries.row] // PRODUCTS_AT_ONCE, prepend=-1, append=-1)
    )
    for start, end in pairwise(chunk_bounds):
        query_indices = np.repeat(np.arange(start, end), run_length[start:end])
        target_indices = target_order[
            run_start[query_indices] + _positions_within_runs(run_length[start:end])
        ]
        chunk_offset = sums_start[queries.row[start]]
        row_offsets = sums_start - chunk_offset - tile_start
        products = queries.weight[query_indices] * targets.weight[target_indices]
        sims = _round_half_up(
            np.bincount(
                row_offsets[queries.row[query_indices]] + targets.row[target_indices],
                products,
            )
        )
        match_indices = np.flatnonzero(sims > threshold)
        query = np.searchsorted(sums_end, match_indices + chunk_offset, side="right")
        yield Pairs(query, match_indices - row_offsets[query], sims[match_indices])


def _as_lists(
    rows: pa.RecordBatch, query_cols: Sequence[str], pairs: Pairs
) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(pairs.query, prepend=-1))
    fields = {
        "distance": 1 - pairs.sim,
        "target": rows["target"].take(pairs.target),
        "sim": pairs.sim,
    }
    matches = pa.ListArray.from_arrays(
        np.append(starts, len(pairs.sim)), pa.record_batch(fields).to_struct_array()
    )
    return (
        rows.select(list(query_cols))
        .take(pairs.query[starts])
        .append_column("matches", matches)
    )


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return np.asarray(values.dictionary_encode(null_encoding="encode").indices)


def _round_half_up(cosines: np.ndarray) -> np.ndarray:
    """Round half up, consistent with ``vectors.round_similarity``."""
    return np.floor(cosines * _SIM_SCALE + 0.5) / _SIM_SCALE
