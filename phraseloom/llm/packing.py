"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

A document is split into chunks only if it exceeds the maximum sequence length. Chunks are placed longest
first, each in the open sequence where it leaves the least free space. If none has space, a new sequence is
opened at the length with the lowest cost per token, estimated from how well the unplaced chunks can fill it.
Finally, each sequence is resized to the cheapest length that holds its contents.

Chunks are hash-partitioned into shards of bounded size that are packed independently. Each shard holds a
representative sample of chunk lengths, so sharding adds negligible padding.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from phraseloom.functions.columns import coalesce_zero
from phraseloom.operators.joins import lookup_join, materialize_lookup
from phraseloom.session import avoiding_small_files, observe_metrics, stored

CHUNKS_PER_SHARD = 20_000
_PIECE = ("doc_id", "token_start", "n_tokens")
_PLACEMENT = ("sequence_id", "capacity", "offset")


def training_costs(
    lengths: Sequence[int], overhead: int = 64, attention_parity: int = 32_768
) -> dict[int, float]:
    """Return the cost of each sequence length, in tokens: a fixed ``overhead`` plus the length plus attention.

    The attention term is quadratic in the length and equals the linear term at ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


@avoiding_small_files
def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float],
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack all tokens of ``lengths`` (doc_id, n_tokens) into sequences whose capacities are keys of ``costs``.

    Returns one row per chunk: ``doc_id``, its ``token_start`` and ``n_tokens`` in the document, and the
    ``sequence_id``, that sequence's ``capacity`` and the chunk's ``offset`` in it. Sequence ids are
    unique but not consecutive. Ties are broken by id, so the result doesn't depend on row order.

    A document with a null, zero or negative token count gets one row with 0 tokens and no sequence.
    Duplicate rows and null ids are packed like any others, except that duplicates numbering more than
    a tenth of a shard are salted by input position to avoid skew. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    max_length, costs = max(costs), dict(costs)
    total_tokens = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("total")
    rows = lengths.select(
        col("doc_id").cast("bigint"),
        total_tokens,
        monotonically_increasing_id().alias("row"),
    )
    documents, (n_chunks,) = observe_metrics(
        rows, coalesce_zero(F.sum(F.ceil(col("total") / max_length))), keep=stored
    )
    chunk_starts = F.sequence(
        lit(0), greatest(col("total") - 1, lit(0)), lit(max_length)
    )
    chunks = documents.withColumn("token_start", explode(chunk_starts)).withColumn(
        "n_tokens", least(col("total") - col("token_start"), lit(max_length))
    )

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "ascending"),
                ("doc_id", "descending"),
                ("token_start", "descending"),
            ]
        )
        packing = pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        placement = (
            key[0].as_py() << 32 | packing.sequence,
            packing.capacities[packing.sequence],
            packing.offset,
        )
        return pa.table(
            [*shard.select(_PIECE).columns, *placement], names=[*_PIECE, *_PLACEMENT]
        )

    shard_id = pmod(
        xxhash64("lot", "token_start"), max(1, ceil(n_chunks / pieces_per_shard))
    )
    packed_chunks = (
        _with_shard_key(
            chunks.where(col("n_tokens") > 0),
            documents,
            most_alike=pieces_per_shard // 10,
        )
        .select(*_PIECE, shard_id.alias("shard"))
        .groupBy("shard")
        .applyInArrow(
            pack_shard, ", ".join(f"{name} bigint" for name in (*_PIECE, *_PLACEMENT))
        )
    )
    return packed_chunks.unionByName(
        chunks.where(col("n_tokens") == 0).select(*_PIECE), allowMissingColumns=True
    )


def _with_shard_key(
    chunks: DataFrame, documents: DataFrame, most_alike: int
) -> DataFrame:
    """Add the shard key ``lot``: the document hash, or the row id if more than ``most_alike`` rows share that hash."""
    doc_hash = xxhash64("doc_id", "total")
    skewed_keys = materialize_lookup(
        documents.groupBy(doc_hash.alias("lot"))
        .count()
        .where(col("count") > most_alike)
    )
    salted_key = when(col("count").isNull(), col("lot")).otherwise(col("row"))
    return lookup_join(
        chunks.withColumn("lot", doc_hash), skewed_keys, ["lot"], "left"
    ).withColumn("lot", salted_key)


@dataclass(frozen=True)
class PackingResult:
    """The sequence index and offset of each chunk, and the capacity of each sequence."""

    sequence: np.ndarray
    offset: np.ndarray
    capacities: np.ndarray


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> PackingResult:
    """Pack one shard's chunks by best-fit decreasing. ``sizes`` must be sorted in ascending order."""
    sequence_ids, offsets = np.zeros((2, len(sizes)), dtype=np.int64)
    used_tokens: list[int] = []
    open_sequences: list[tuple[int, int]] = []
    for chunk_idx, size in reversed(list(enumerate(sizes))):
        best_fit_idx = bisect_left(open_sequences, (size, 0))
        if best_fit_idx < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_idx)
        else:
            free_space = _choose_sequence_length(sizes, chunk_idx, costs)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            sequence_id,
            used_tokens[sequence_id],
        )
        used_tokens[sequence_id] += size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    capacities = [
        next(length for length in lengths_by_cost if length >= n_tokens)
        for n_tokens in used_tokens
    ]
    return PackingResult(sequence_ids, offsets, np.array(capacities, dtype=np.int64))


def _choose_sequence_length(
    sizes: Sequence[int], chunk_idx: int, costs: Mapping[int, float]
) -> int:
    """Return the cheapest length per token when greedily filled with this chunk and the longest unplaced chunks."""

    def estimate_cost_per_token(length: int) -> float:
        n_tokens, search_end = sizes[chunk_idx], chunk_idx
        while search_end := bisect_right(sizes, length - n_tokens, hi=search_end):
            search_end -= 1
            n_tokens += sizes[search_end]
        return costs[length] / n_tokens

    return min(
        (length for length in sorted(costs) if length >= sizes[chunk_idx]),
        key=estimate_cost_per_token,
    )
