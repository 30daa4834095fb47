"""Cosine similarity between the columns of a row-oriented matrix.

Each row contributes the products of its non-zero cells to the corresponding column pairs. The products
are partially aggregated in each task before the shuffle, so a frequent column does not become a hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from phraseloom.functions.columns import digest, coalesce_zero
from phraseloom.operators.joins import (
    split_into_block_pairs,
    lookup_join,
    materialize_lookup,
)
from phraseloom.operators.weighting import TermModel
from phraseloom.session import materialize

# Maximum number of columns for which each task accumulates a local dense Gram matrix.
MAX_DENSE_WIDTH = 1024


def distinct_matrix_rows(sentences: DataFrame, model: TermModel) -> DataFrame:
    """Return the distinct rows of the sentence-term matrix with their lowest ``sid``, ``copies`` and ``cells``.

    The cells are ``struct<index, weight>`` in ascending order.
    """
    distinct_bags = sentences.groupBy(
        digest(sort_array("terms").alias("terms")).alias("bag")
    ).agg(F.min("sid").alias("sid"), count("*").alias("copies"))
    cells = arrays_zip(col("term_ids").alias("index"), col("weights").alias("weight"))
    rows = model.sparse_vectors(
        sentences.select("sid", "terms").join(distinct_bags.drop("bag"), "sid")
    )
    return materialize(rows.select("sid", "copies", cells.alias("cells")))


def explode_cell_pairs(rows: DataFrame, with_diagonal: bool) -> DataFrame:
    """Explode ``cells`` into pairs of an element (``left``) and each later one (``right``). Scans ``rows`` twice."""
    left_start, right_start = (get(name, 0)["index"] for name in ("cells", "partners"))
    slice_start = when(
        left_start == right_start, col("place") + (1 if with_diagonal else 2)
    ).otherwise(1)
    return (
        split_into_block_pairs(
            rows.withColumn("partners", col("cells")), "cells", "partners"
        )
        .where(left_start <= right_start)
        .select("*", posexplode("cells").alias("place", "left"))
        .withColumn(
            "right", explode(F.slice("partners", slice_start, size("partners")))
        )
        .drop("cells", "partners", "place")
    )


def term_column_cosines(sentences: DataFrame, model: TermModel) -> DataFrame:
    """Return the cosine of each co-occurring term pair as ``(i, j, term_i, term_j, sim)``, with term ids ``i < j``."""
    term_labels = model.weighted_terms().select(col("term_id").alias("i"), "term")
    pairs = _products_to_cosines(
        _sparse_products(distinct_matrix_rows(sentences, model)), term_labels
    )
    return pairs.select("i", "j", "term_i", "term_j", "sim")


def dense_shape(rows: DataFrame) -> DataFrame:
    """Return one row with the dimensions of the ``weights`` matrix and of its square similarity matrix."""
    width = coalesce_zero(F.max(array_size("weights"))).cast("bigint")
    return rows.agg(
        count("*").alias("matrix_rows"),
        width.alias("matrix_columns"),
        width.alias("similarity_rows"),
        width.alias("similarity_columns"),
    )


def dense_column_cosines(rows: DataFrame, width: int) -> DataFrame:
    """Return cosines as ``(i, j, shared_rows, sim)`` for pairs of ``weights`` columns that share a non-zero row.

    ``width`` is the length of the longest array. Null, NaN, infinite and missing elements count as 0.
    Each column is first scaled by its maximum absolute value to avoid overflow and underflow when squaring.
    """
    cells = rows.select(posexplode("weights").alias("index", "weight")).where(
        _is_finite_nonzero(col("weight"))
    )
    # Safe to collect: one value per column is the size of a single matrix row.
    max_abs_by_index = dict(
        cells.groupBy("index").agg(F.max(F.abs("weight"))).collect()
    )
    peaks = [max_abs_by_index.get(index, 1.0) for index in range(width)]
    if width <= MAX_DENSE_WIDTH:
        schema = "i int, j int, shared_rows bigint, product double"
        return _products_to_cosines(
            rows.select("weights").mapInArrow(
                partial(_dense_products, peaks=peaks), schema
            )
        )
    max_abs = from_json(lit(str(peaks)), "array<double>")

    def scale_cell(weight: Column, index: Column) -> Column:
        return when(
            _is_finite_nonzero(weight),
            struct(index.alias("index"), (weight / max_abs[index]).alias("weight")),
        )

    nonzero_cells = array_compact(transform("weights", scale_cell))
    return _products_to_cosines(
        _sparse_products(
            rows.select(nonzero_cells.alias("cells"), lit(1).alias("copies"))
        )
    )


def _is_finite_nonzero(weight: Column) -> Column:
    return (weight != 0) & (F.abs(weight) < float("inf"))


def _sparse_products(rows: DataFrame) -> DataFrame:
    return explode_cell_pairs(rows, with_diagonal=True).select(
        col("left.index").alias("i"),
        col("right.index").alias("j"),
        col("copies").alias("shared_rows"),
        (col("copies") * col("left.weight") * col("right.weight")).alias("product"),
    )


def _dense_products(
    batches: Iterator[pa.RecordBatch], peaks: list[float]
) -> Iterator[pa.RecordBatch]:
    width = len(peaks)
    products, shared_counts = np.zeros((2, width, width))
    for batch in batches:
        padded = pc.list_slice(
            batch["weights"].drop_null(), 0, max(width, 1), return_fixed_size_list=True
        )
        values = (
            padded.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, max(width, 1))[:, :width]
        )
        block = np.where(np.isfinite(values), values, 0.0)
        is_nonzero = (block != 0).astype(np.float64)
        block /= peaks
        products += block.T @ block
        shared_counts += is_nonzero.T @ is_nonzero
    i, j = np.nonzero(np.triu(shared_counts))
    columns = [
        i.astype(np.int32),
        j.astype(np.int32),
        shared_counts[i, j].astype(np.int64),
        products[i, j],
    ]
    yield pa.record_batch(columns, names=["i", "j", "shared_rows", "product"])


def _products_to_cosines(
    products: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Sum partial products with ``i <= j`` and divide by the column norms derived from the diagonal.

    ``labels`` holds column metadata keyed by index ``i``. It is joined to both sides along with the norms.
    """
    agg_exprs = F.sum("shared_rows").alias("shared_rows"), F.sum("product").alias(
        "product"
    )
    gram = materialize(products.groupBy("i", "j").agg(*agg_exprs))
    norms = gram.where(col("i") == col("j")).select("i", sqrt("product").alias("norm"))
    lookup = materialize_lookup(norms if labels is None else norms.join(labels, "i"))
    pairs = gram.where(col("i") < col("j"))
    for side in "ij":
        pairs = lookup_join(
            pairs,
            lookup.toDF(side, *(f"{name}_{side}" for name in lookup.columns[1:])),
            [side],
        )
    sim = try_divide("product", col("norm_i") * col("norm_j"))
    return pairs.withColumn("sim", sim).drop("product", "norm_i", "norm_j")
