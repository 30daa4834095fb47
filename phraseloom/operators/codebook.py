"""Compact unit vector encoding that cuts storage and shuffle size from about twenty bytes per term to about two.

A weight is a term count divided by a document frequency, so it need not be stored or shuffled. Terms are
assigned codes by descending frequency. A *packed* vector is a binary value that lists its term codes,
rarest first, with a count after each repeated term. A small lookup table maps code ranges to document
frequencies, so tasks can recompute the weights at full precision.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    octet_length,
    xxhash64,
)

from phraseloom.operators import joins
from phraseloom.operators.ordering import number_rows
from phraseloom.session import stored

# Approximate maximum bucket size for vectors that share the same rarest term.
VECTORS_PER_BUCKET = 1024
_CODE_BITS = 40
_MAX_CODE = 2**_CODE_BITS - 1

UnpackFn = Callable[[pa.Array], pa.MapArray]


@dataclass(frozen=True)
class _FrequencyIndex:
    """Lookup table of distinct document frequencies and the first code of each.

    It has fewer than ``sqrt(2 * sum(frequencies))`` entries.
    """

    first_codes: np.ndarray
    frequencies: np.ndarray

    def df(self, codes: np.ndarray) -> np.ndarray:
        return self.frequencies[
            np.searchsorted(self.first_codes, codes, side="right") - 1
        ]

    def unpack(self, packed: pa.Array) -> pa.MapArray:
        offsets, codes, counts = _unpack_cells(packed)
        row_indices = _offsets_to_row_indices(offsets)
        weights = counts / self.df(codes)
        return pa.MapArray.from_arrays(
            offsets,
            codes,
            weights / np.sqrt(np.bincount(row_indices, weights * weights))[row_indices],
        )


@dataclass(frozen=True)
class Codebook:
    """A ``(term, code)`` mapping of a model's ``size`` weighted ``terms``, with column expressions for packed vectors."""

    terms: DataFrame
    size: int
    steps: _FrequencyIndex

    @classmethod
    def of(cls, weighted_terms: DataFrame) -> "Codebook":
        """Build a codebook from ``(term, df)`` rows, assigning codes from 0 by descending frequency."""
        by_rarity = weighted_terms.select((-col("df")).alias("rarity"), "term")
        terms, size = number_rows(by_rarity, "code", by_rarity.columns)
        first_codes = (
            terms.groupBy("rarity")
            .agg(F.min("code").alias("code"))
            .toArrow()
            .sort_by("code")
        )
        return cls(
            terms.drop("rarity"),
            size,
            _FrequencyIndex(
                first_codes["code"].to_numpy(), -first_codes["rarity"].to_numpy()
            ),
        )

    @property
    def unpack(self) -> UnpackFn:
        """An executor-side function that decodes packed vectors into unit vectors keyed by code."""
        return self.steps.unpack

    def unit_vectors(self, rows: DataFrame) -> DataFrame:
        """Replace ``terms`` with a packed ``vector`` and store the result. Rows with no weighted term are dropped.

        The remaining columns must form a unique key. A bounded number of the most frequent terms are broadcast
        and encoded map-side; only occurrences of the other terms require a join.
        """
        key_columns = rows.drop("terms").columns
        broadcast_limit = joins.BROADCAST_ROWS
        is_frequent = col("code") < broadcast_limit
        has_rare_terms = self.size > broadcast_limit
        frequent_terms = rows.sparkSession.sparkContext.broadcast(
            self.terms.where(is_frequent)
            .toArrow()
            .sort_by("code")["term"]
            .combine_chunks()
        )

        def encode(term_lists: pa.Array) -> pa.Array:
            terms = term_lists.flatten()
            row_indices = np.asarray(pc.list_parent_indices(term_lists))
            codes = np.asarray(pc.index_in(terms, frequent_terms.value).fill_null(-1))
            is_known = codes >= 0
            needs_lookup = (codes < 0) & has_rare_terms
            offsets = np.searchsorted(
                row_indices[needs_lookup], np.arange(len(term_lists) + 1)
            )
            unresolved_terms = pa.ListArray.from_arrays(
                offsets, terms.filter(needs_lookup)
            )
            vector = _pack_vectors(
                row_indices[is_known], codes[is_known], len(term_lists)
            )
            return pa.StructArray.from_arrays(
                [vector, unresolved_terms], ["vector", "others"]
            )

        parts = arrow_udf(encode, "vector binary, others array<string>")("terms")
        encoded = stored(
            rows.withColumn("_parts", parts).select(*key_columns, "_parts.*"),
            dense=True,
        )
        is_complete = F.size("others") == 0
        vectors = encoded.where(is_complete).drop("others")
        if has_rare_terms:
            completed = _with_rare_terms(
                encoded.where(~is_complete), self.terms.where(~is_frequent), key_columns
            )
            vectors = vectors.union(stored(completed, dense=True))
        return vectors.where(octet_length("vector") > 0)

    def as_map(self, packed: Column) -> Column:
        """Decode a packed vector into a ``map<code, weight>`` unit vector."""
        unpack = self.unpack
        return arrow_udf(lambda vectors: unpack(vectors), "map<bigint,double>")(packed)

    def length(self, packed: Column) -> Column:
        """Return the number of terms in a packed vector."""
        return arrow_udf(
            lambda vectors: pa.array(np.diff(_unpack_cells(vectors)[0])), "int"
        )(packed)

    def leading_terms(self, packed: Column, min_squared_norm: float) -> Column:
        """Return the prefix of term codes whose squared suffix norm exceeds ``min_squared_norm``."""
        unpack = self.unpack

        def get_prefix_codes(packed: pa.Array) -> pa.Array:
            vectors = unpack(packed)
            prefix_indices = np.flatnonzero(
                _squared_suffix_norms(vectors) > min_squared_norm
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(prefix_indices, vectors.offsets),
                vectors.keys.take(prefix_indices),
            )

        return arrow_udf(get_prefix_codes, "array<bigint>")(packed)

    def energy_from(self, packed: Column, position: Column) -> Column:
        """Return the squared norm of the vector suffix starting at the zero-based ``position``."""
        unpack = self.unpack

        def get_squared_suffix_norm(packed: pa.Array, positions: pa.Array) -> pa.Array:
            vectors = unpack(packed)
            return pa.array(
                _squared_suffix_norms(vectors)[
                    np.asarray(vectors.offsets)[:-1] + np.asarray(positions)
                ]
            )

        return arrow_udf(get_squared_suffix_norm, "double")(packed, position)

    def home(self, packed: Column, row_id: Column) -> Column:
        """Return a bucket key that co-locates similar vectors: the rarest term, salted by ``row_id`` if it is frequent."""
        frequency_index = self.steps

        def compute_bucket_key(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
            offsets, codes, _ = _unpack_cells(vectors)
            rarest_codes = codes[offsets[:-1]]
            salt = np.asarray(hashes) % (
                frequency_index.df(rarest_codes) // VECTORS_PER_BUCKET + 1
            )
            return pa.array(salt << _CODE_BITS | rarest_codes)

        return arrow_udf(compute_bucket_key, "bigint")(packed, xxhash64(row_id))


def _with_rare_terms(
    encoded: DataFrame, rare_terms: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Look up the terms of ``others`` in ``rare_terms`` and prepend the matching codes to each ``vector``."""

    def pack(code_lists: pa.Array) -> pa.Array:
        return _pack_vectors(
            np.asarray(pc.list_parent_indices(code_lists)),
            np.asarray(code_lists.flatten()),
            len(code_lists),
        )

    codes = joins.lookup_join(
        encoded.select(*key_columns, explode("others").alias("term")),
        rare_terms,
        ["term"],
    )
    parts = (
        codes.drop("term")
        .unionByName(encoded.drop("others"), allowMissingColumns=True)
        .repartition(*key_columns)
    )
    aggregated = parts.groupBy(*key_columns).agg(
        collect_list("code").alias("codes"), F.max("vector").alias("vector")
    )
    return aggregated.select(
        *key_columns,
        concat(arrow_udf(pack, "binary")("codes"), "vector").alias("vector")
    )


def _pack_vectors(
    row_indices: np.ndarray, codes: np.ndarray, row_count: int
) -> pa.Array:
    """Pack term occurrences into varint-encoded vectors.

    Counts are encoded as odd values and codes as even values. The high bit marks the first byte of each value.
    """
    cells, counts = np.unique(
        row_indices << _CODE_BITS | _MAX_CODE - codes.astype(np.int64),
        return_counts=True,
    )
    write_mask = np.column_stack([counts > 0, counts > 1])
    values = np.column_stack([2 * (_MAX_CODE - (cells & _MAX_CODE)), 2 * counts + 1])[
        write_mask
    ]
    value_offsets = np.append(
        0, np.cumsum(1 + np.searchsorted(128 ** np.arange(1, 9), values, side="right"))
    )
    value_indices = _offsets_to_row_indices(value_offsets)
    byte_positions = np.arange(len(value_indices)) - value_offsets[value_indices]
    data = (
        values[value_indices] >> 7 * byte_positions & 127 | 128 * (byte_positions == 0)
    ).astype(np.uint8)
    first_value_indices = np.searchsorted(
        np.repeat(cells >> _CODE_BITS, write_mask.sum(axis=1)), np.arange(row_count + 1)
    )
    offsets = value_offsets[first_value_indices].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), row_count, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack_cells(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed vectors into CSR-style arrays of row offsets, term codes and term counts."""
    packed = packed.cast(pa.binary())
    byte_offsets = np.frombuffer(
        packed.buffers()[1], np.int32, len(packed) + 1, 4 * packed.offset
    )
    data = np.frombuffer(packed.buffers()[2], np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ]
    value_offsets = np.flatnonzero(data >= 128)
    byte_positions = np.arange(len(data)) - np.repeat(
        value_offsets, np.diff(value_offsets, append=len(data))
    )
    values = np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * byte_positions, value_offsets
    )
    code_indices = np.flatnonzero(values & 1 == 0)
    next_values = np.append(values, 0)[code_indices + 1]
    offsets = np.searchsorted(
        value_offsets[code_indices], byte_offsets - byte_offsets[0]
    ).astype(np.int32)
    return (
        offsets,
        values[code_indices] >> 1,
        np.where(next_values & 1, next_values >> 1, 1),
    )


def _squared_suffix_norms(vectors: pa.MapArray) -> np.ndarray:
    offsets = np.asarray(vectors.offsets)
    prefix_sums = np.append(0, np.cumsum(np.asarray(vectors.items) ** 2))
    return 1 - (
        prefix_sums[:-1] - prefix_sums[offsets][_offsets_to_row_indices(offsets)]
    )


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
