"""Block multiplication of a large sparse matrix by a large dense table with one short array per term.

A join followed by a sum would shuffle one array per matrix cell. Instead, rows are partitioned into
blocks of bounded size, and each term's array is replicated once to every block that uses the term.
Each task multiplies one block in NumPy.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_keys,
    pmod,
    size,
    when,
    xxhash64,
)

from phraseloom.functions.columns import coalesce_zero
from phraseloom.operators.codebook import Codebook, UnpackFn
from phraseloom.session import observe_metrics, stored

# Approximate limits on the number of cells and rows per block.
CELLS_PER_BLOCK = 4_000_000
ROWS_PER_BLOCK = 600_000
_ROWS_PER_BATCH = 8192


class _Block(NamedTuple):
    """A sparse block in coordinate (COO) format, with the dense arrays of its ``terms`` chunked by input batch."""

    labels: pa.RecordBatch
    terms: pa.Array
    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray
    dense: list[np.ndarray]

    def product(self) -> np.ndarray:
        """Return the transposed product of the block and the dense arrays. Clears ``dense`` to free memory."""
        product = np.empty((self.dense[0].shape[1], len(self.labels)))
        for dim in range(len(product)):
            values = np.concatenate([chunk[:, dim] for chunk in self.dense])
            product[dim] = np.bincount(
                self.row, self.weight * values[self.column], len(self.labels)
            )
        self.dense.clear()
        return product


_BlockProcessor = Callable[[_Block], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class RowBlocks:
    """Sparse ``vector`` rows partitioned into ``count`` blocks; ``routes`` maps each ``term`` to its ``blocks``."""

    rows: DataFrame
    routes: DataFrame
    count: int
    unpack: UnpackFn | None

    @classmethod
    def of(
        cls, rows: DataFrame, row_id: Column, codebook: Codebook | None = None
    ) -> "RowBlocks":
        """Partition rows into blocks. If packed by a ``codebook``, terms are codes and similar rows are co-located."""
        vector = col("vector")
        partition_key = codebook.home(vector, row_id) if codebook else xxhash64(row_id)
        length = codebook.length(vector) if codebook else size(vector)
        rows, (cell_count, row_count) = observe_metrics(
            rows.withColumns({"_home": partition_key, "_length": length}),
            coalesce_zero(F.sum("_length")),
            F.count("*"),
            keep=lambda rows: stored(rows, dense=True),
        )
        min_blocks = ceil(max(cell_count / CELLS_PER_BLOCK, row_count / ROWS_PER_BLOCK))
        block_count = max(rows.sparkSession.sparkContext.defaultParallelism, min_blocks)
        rows = rows.withColumn("block", pmod(F.hash("_home"), lit(block_count))).drop(
            "_home", "_length"
        )
        term = explode(map_keys(codebook.as_map(vector) if codebook else vector)).alias(
            "term"
        )
        term_blocks = rows.select(term, "block").distinct()
        routes = (
            term_blocks.repartition("term")
            .groupBy("term")
            .agg(collect_list("block").alias("blocks"))
        )
        return cls(
            rows,
            stored(routes, dense=True),
            block_count,
            codebook.unpack if codebook else None,
        )

    def where(self, condition: Column) -> "RowBlocks":
        """Return a copy with only the rows that match ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def routed(self, table: DataFrame) -> DataFrame:
        """Add the ``blocks`` of each ``term``. The table is not shuffled if it was just grouped by term."""
        return table.join(self.routes, "term", "left")

    def times(self, table: DataFrame, values: Column) -> DataFrame:
        """Multiply each ``vector`` by a :meth:`routed` table and replace it with the product, ``values``.

        ``values`` is computed from the table's columns after the shuffle. Rows with no term in the table are dropped.
        """

        def multiply(block: _Block) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                block.labels, block.product(), np.unique(block.row)
            )

        return self._map(
            table, values, multiply, *self.rows.drop("vector", "block").columns
        )

    def gram_times(self, table: DataFrame, values: Column) -> DataFrame:
        """Return per-block sums of ``A'AV`` by ``term`` and ``V'A'AV`` by ``place``, as ``(term, place, values)``.

        Each row of ``A`` counts ``copies`` times, and ``V`` is specified as in :meth:`times`.
        """

        def multiply(block: _Block) -> Iterator[pa.RecordBatch]:
            np.multiply(
                block.weight,
                np.sqrt(np.asarray(block.labels["copies"]))[block.row],
                out=block.weight,
            )
            product, terms = block.product(), block.terms
            dims = np.arange(len(product))
            dim_keys = pa.record_batch(
                {"term": pa.nulls(len(dims), terms.type), "place": dims}
            )
            yield from _to_record_batches(dim_keys, product @ product.T, dims)
            gram_product = np.empty((len(product), len(terms)))
            for dim in dims:
                gram_product[dim] = np.bincount(
                    block.column, block.weight * product[dim][block.row], len(terms)
                )
            term_keys = pa.record_batch(
                {"term": terms, "place": pa.nulls(len(terms), pa.int64())}
            )
            yield from _to_record_batches(
                term_keys, gram_product, np.arange(len(terms))
            )

        return self._map(
            table, values, multiply, "term", lit(None).cast("bigint").alias("place")
        )

    def _map(
        self,
        table: DataFrame,
        values: Column,
        process_block: _BlockProcessor,
        *keys: Column | str,
    ) -> DataFrame:
        unpack = self.unpack

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if block := _read_block(batches, unpack):
                yield from process_block(block)

        replicated = table.withColumn("block", explode("blocks")).drop("blocks")
        colocated = self.rows.unionByName(
            replicated, allowMissingColumns=True
        ).repartitionById(self.count, "block")
        colocated = colocated.select(
            *self.rows.columns,
            "term",
            when(col("term").isNotNull(), values).alias("values"),
        )
        output_template = colocated.select(
            *keys, lit(None).cast("array<double>").alias("values")
        )
        return colocated.drop("block").mapInArrow(
            process_partition, output_template.schema
        )


def _read_block(
    batches: Iterator[pa.RecordBatch], unpack: UnpackFn | None
) -> _Block | None:
    labels, vectors, terms, dense = [], [], [], []
    for batch in batches:
        if sparse_rows := batch.drop_columns(["term", "values"]).filter(
            batch["vector"].is_valid()
        ):
            labels.append(sparse_rows.drop_columns("vector"))
            vectors.append(
                unpack(sparse_rows["vector"]) if unpack else sparse_rows["vector"]
            )
        if dense_rows := batch.select(["term", "values"]).filter(
            batch["term"].is_valid()
        ):
            terms.append(dense_rows["term"])
            dense.append(
                np.asarray(dense_rows["values"].flatten()).reshape(len(dense_rows), -1)
            )
    if not (labels and terms):
        return None
    lengths = np.concatenate([np.diff(chunk.offsets) for chunk in vectors])
    terms = pa.concat_arrays(terms)
    column = np.asarray(
        pc.index_in(
            pa.chunked_array([chunk.keys for chunk in vectors]), terms
        ).fill_null(-1)
    )
    cells = (
        np.repeat(np.arange(len(lengths)), lengths),
        column,
        np.concatenate([chunk.items for chunk in vectors]),
    )
    return _Block(
        pa.concat_batches(labels),
        terms,
        *(field[column >= 0] for field in cells),
        dense,
    )


def _to_record_batches(
    keys: pa.RecordBatch, transposed: np.ndarray, indices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(indices), _ROWS_PER_BATCH):
        batch_indices = indices[start : start + _ROWS_PER_BATCH]
        values = pa.FixedSizeListArray.from_arrays(
            transposed.T[batch_indices].ravel(), len(transposed)
        )
        yield keys.take(batch_indices).append_column(
            "values", values.cast(pa.list_(pa.float64()))
        )
