"""Column expressions for sparse vectors stored within a row.

A *unit vector* is an L2-normalised ``map<term, weight>`` whose entries follow a global term
order, rarest term first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    floor,
    get,
    lit,
    log,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

SIMILARITY_DECIMALS = 6


def term_counts(terms: Column) -> Column:
    """Count each distinct term in an array, returning ``array<struct<term, occurrences>>``."""

    def count_runs(sorted_terms: Column) -> Column:
        starts = array_compact(
            transform(
                sorted_terms,
                lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i - 1)), i),
            )
        )
        return transform(
            array(starts), lambda starts: _run_lengths(sorted_terms, starts)
        )[0]

    single_counts = arrays_zip(
        terms.alias("term"), array_repeat(lit(1), size(terms)).alias("occurrences")
    )
    run_counts = transform(array(sort_array(terms)), count_runs)[0]
    return when(size(array_distinct(terms)) == size(terms), single_counts).otherwise(
        run_counts
    )


def _run_lengths(sorted_terms: Column, starts: Column) -> Column:
    def encode_run(start: Column, index: Column) -> Column:
        end = coalesce(get(starts, index + 1), size(sorted_terms))
        return struct(
            sorted_terms[start].alias("term"), (end - start).alias("occurrences")
        )

    return transform(starts, encode_run)


def l2_norm(weights: Column) -> Column:
    """Return the Euclidean norm of an array of weights."""
    return sqrt(aggregate(weights, lit(0.0), _add_square))


def unit_vector(terms: Column, weights: Column) -> Column:
    """Build an L2-normalised map from ``terms`` to ``weights``."""

    def normalise(squared_norm: Column) -> Column:
        return transform(weights, lambda weight: weight / sqrt(squared_norm))

    return map_from_arrays(terms, aggregate(weights, lit(0.0), _add_square, normalise))


def leading_terms(vector: Column, min_energy: float) -> Column:
    """Return the prefix of a unit vector's terms whose suffix energy exceeds ``min_energy``.

    A term's suffix energy is the sum of the squared weights from that term to the end of the vector.
    """

    def make_state(count: Column, energy: Column) -> Column:
        return struct(count.alias("count"), energy.alias("energy"))

    def extend_prefix(acc: Column, weight: Column) -> Column:
        extended = make_state(acc["count"] + 1, acc["energy"] - weight * weight)
        return when(acc["energy"] > min_energy, extended).otherwise(acc)

    return F.slice(
        map_keys(vector),
        1,
        aggregate(map_values(vector), make_state(lit(0), lit(1.0)), extend_prefix)[
            "count"
        ],
    )


def rank_bucket(rank: Column) -> Column:
    """Map a positive number to an order-preserving log-scale bucket; 350 buckets cover all 64-bit values."""
    return floor(8 * log(rank))


def round_similarity(cosine: Column) -> Column:
    """Round a cosine similarity for comparison and output, so that summation order can't affect ties."""
    return F.round(cosine, SIMILARITY_DECIMALS)


def _add_square(total: Column, weight: Column) -> Column:
    return total + weight * weight
