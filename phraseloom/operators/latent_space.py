"""Latent semantic analysis: the leading right singular vectors of the sentence-by-term matrix.

Uses subspace iteration (Halko, Martinsson and Tropp, 2011). The basis is a table with one short array per
term, and it is multiplied by the matrix in row blocks. Only square matrices of roughly the target
dimension are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType

from phraseloom.operators.codebook import Codebook
from phraseloom.operators.row_blocks import RowBlocks
from phraseloom.operators.similarity import deduplicate_vectors
from phraseloom.session import observe_metrics, stored

DIMENSIONS = 20
EXTRA_DIMENSIONS = 20
# Stop iterating once the relative gain in captured energy is within this tolerance.
# The energy is bounded, so termination is guaranteed.
TOLERANCE = 0.02
# While iterating, the arrays of all but this many of a codebook's most frequent terms are shuffled in single precision.
# All sums and products are in double precision, and so are the loadings and the coordinates.
DOUBLE_PRECISION_TERMS = 32_768


def fit_loadings(
    vectors: DataFrame, dimensions: int = DIMENSIONS, codebook: Codebook | None = None
) -> DataFrame:
    """Fit orthonormal components, strongest first, to the matrix of unit row ``vectors``; return ``(term, loadings)``.

    The number of components is ``dimensions``, capped at the term count. Packed vectors require their ``codebook``.
    """
    matrix, terms = _build_matrix_and_terms(vectors, codebook)
    terms, (term_count,) = observe_metrics(terms, count("*"), keep=stored)
    width = min(dimensions + EXTRA_DIMENSIONS, term_count)
    basis = terms
    values = _random_initial_values(width)
    if width == 0:
        return terms.select(col("name").alias("term"), values.alias("loadings"))

    is_rare = col("term") >= DOUBLE_PRECISION_TERMS if codebook else lit(False)
    elementwise_sum = expr(
        f"array({', '.join(f'sum(values[{index}])' for index in range(width))})"
    ).alias("values")
    captured_energy = 0.0
    while True:
        partial_products = _downcast_rare_values(
            matrix.gram_times(basis, values), is_rare
        ).repartition("term")
        products = (
            partial_products.withColumn("values", _values_as_double())
            .groupBy("term", "place")
            .agg(elementwise_sum)
        )
        products = stored(_downcast_rare_values(matrix.routed(products), is_rare))
        projected_gram = np.array(
            [
                row
                for _, row in sorted(
                    products.select("place", "values").dropna().collect()
                )
            ]
        )
        eigenvalues, eigenvectors = _rayleigh_ritz(
            _compute_gram_matrix(basis.withColumn("values", values), width),
            projected_gram,
        )
        captured_energy, previous_energy = (
            eigenvalues[:dimensions].sum(),
            captured_energy,
        )
        if captured_energy - previous_energy <= TOLERANCE * captured_energy:
            break
        # Use the images of the Ritz vectors as the next basis, leaving vectors in the null space unchanged.
        is_nonzero = eigenvalues > 1e-9 * eigenvalues[0]
        update_matrix = (
            eigenvectors * is_nonzero / np.where(is_nonzero, eigenvalues, 1.0)
        )
        images = products.where(col("term").isNotNull())
        source_values = _values_as_double()
        if not is_nonzero.all():
            images = images.join(basis.select("term", values.alias("before")), "term")
            source_values = concat("before", source_values)
            update_matrix = np.vstack([eigenvectors * ~is_nonzero, update_matrix])
        basis = _downcast_rare_values(
            images.select(
                "term",
                "blocks",
                _multiply_by_matrix(source_values, update_matrix).alias("values"),
            ),
            is_rare,
        )
        values = _values_as_double()
    loadings = basis.select(
        "term",
        _multiply_by_matrix(values, eigenvectors[:, :dimensions]).alias("loadings"),
    )
    return loadings.join(terms.select("term", "name"), "term").select(
        col("name").alias("term"), "loadings"
    )


def project(
    vectors: DataFrame, loadings: DataFrame, codebook: Codebook | None = None
) -> DataFrame:
    """Project each sentence onto the components from :func:`fit_loadings` and return its ``coordinates``."""
    matrix = RowBlocks.of(vectors.select("sid", "vector"), col("sid"), codebook)
    components = loadings.toDF("term", "values")
    if codebook:
        components = components.join(codebook.terms, "term").select(
            col("code").alias("term"), "values"
        )
    return matrix.times(matrix.routed(components), col("values")).toDF(
        "sid", "coordinates"
    )


def _build_matrix_and_terms(
    vectors: DataFrame, codebook: Codebook | None
) -> tuple[RowBlocks, DataFrame]:
    """Return distinct rows with their ``copies``, and each ``term`` with its ``name``, ``energy`` and ``blocks``."""
    if codebook:
        matrix = RowBlocks.of(
            vectors.groupBy("vector").agg(count("*").alias("copies")),
            col("vector"),
            codebook,
        )
        vector = codebook.as_map(col("vector"))
        names = codebook.terms.selectExpr("code AS term", "term AS name")
    else:
        matrix = RowBlocks.of(
            deduplicate_vectors(vectors).drop("vector_key"), col("sid")
        )
        vector = col("vector")
        names = matrix.routes.selectExpr("term", "term AS name")
    cells = matrix.rows.select("copies", explode(vector).alias("term", "weight"))
    squared_norms = cells.groupBy("term").agg(
        F.sum(col("copies") * col("weight") ** 2).alias("energy")
    )
    return matrix, matrix.routed(squared_norms).join(names, "term")


def _downcast_rare_values(table: DataFrame, is_rare: Column) -> DataFrame:
    """Move the ``values`` of rare terms to a single-precision column; :func:`_values_as_double` reads either column."""
    float_values = when(is_rare, col("values").cast("array<float>"))
    return table.withColumns(
        {
            "singles": float_values,
            "values": when(~is_rare.eqNullSafe(True), col("values")),
        }
    )


def _values_as_double() -> Column:
    return coalesce("values", col("singles").cast("array<double>"))


def _random_initial_values(width: int) -> Column:
    """Generate deterministic noise, weighted towards high-energy columns to speed up convergence."""
    noise = transform(
        array_repeat(col("name"), width),
        lambda term, index: xxhash64(term, index) / 2.0**63,
    )
    return transform(noise, lambda value: value * (1 + col("energy")) ** 0.75)


def _compute_gram_matrix(basis: DataFrame, width: int) -> np.ndarray:
    partial_sums = basis.select("values").mapInArrow(
        partial(_compute_partial_gram, width=width), "place bigint, value double"
    )
    sums = sorted(partial_sums.groupBy("place").sum("value").collect())
    return np.array([value for _, value in sums]).reshape(width, width)


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        rows = _as_matrix(batch["values"], width)
        gram += rows.T @ rows
    yield pa.record_batch({"place": np.arange(gram.size), "value": gram.ravel()})


def _rayleigh_ritz(
    basis_gram: np.ndarray, projected_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, and the matching Ritz vectors as coefficients of the basis."""
    whitening = np.linalg.inv(np.linalg.cholesky(basis_gram)).T
    eigenvalues, rotation = np.linalg.eigh(whitening.T @ projected_gram @ whitening)
    return eigenvalues[::-1], (whitening @ rotation)[:, ::-1]


def _multiply_by_matrix(values: Column, matrix: np.ndarray) -> Column:
    def multiply(rows: pa.Array) -> pa.Array:
        product = _as_matrix(rows, len(matrix)) @ matrix
        return pa.FixedSizeListArray.from_arrays(product.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return arrow_udf(multiply, ArrayType(DoubleType()))(values)


def _as_matrix(rows: pa.Array, width: int) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, width)
