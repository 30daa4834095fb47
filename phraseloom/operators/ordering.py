"""Ranking and running aggregates that stay parallel under key skew.

A window sends all rows of a key to one task. Running aggregates are instead computed on *slices*,
range partitions of roughly equal size, and each slice's local result is then combined with the
aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    flatten,
    from_json,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from phraseloom.functions.columns import coalesce_zero, collect_sorted_structs
from phraseloom.operators.joins import materialize_lookup
from phraseloom.session import materialize


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based ``rank``.

    Spark applies this limit in every task before the shuffle, which reduces skew from hot keys.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return top_k(df, keys, order_by, 1).drop("rank")


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    start: int = 0,
    width: Column | None = None,
) -> tuple[DataFrame, int]:
    """Number all rows consecutively from ``start``; ``order_by`` must be unique.

    With ``width``, each row reserves a range of that size and is assigned its first number.
    Returns the numbered rows and the next unused number.
    """
    width = lit(1) if width is None else width
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = materialize(
        _assign_range_partitions(df, order_by).withColumn(
            "_taken", F.sum(width).over(running_window)
        )
    )
    totals = dict(counted.groupBy("_slice").agg(F.max("_taken")).collect())
    offsets = list(
        accumulate(
            (totals.get(slice_id, 0) for slice_id in range(max(totals, default=0) + 1)),
            initial=start,
        )
    )
    slice_offset = from_json(lit(str(offsets)), "array<bigint>")[col("_slice")]
    return (
        counted.withColumn(output_col, slice_offset + col("_taken") - width).drop(
            "_slice", "_taken"
        ),
        offsets[-1],
    )


def add_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows per key, or 0 if there are none; ``order_by`` must be unique."""
    return _scan(
        df,
        output_col,
        value,
        keys,
        order_by,
        F.sum,
        lambda prefix, local: coalesce_zero(prefix) + coalesce_zero(local),
    )


def add_exclusive_running_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the maximum non-null ``value`` over preceding rows per key; ``order_by`` must be unique.

    If ``value`` is a struct that starts with the ``order_by`` columns, this is the latest preceding non-null value.
    """
    return _scan(df, output_col, value, keys, order_by, F.max, greatest)


def collect_sorted_lists(
    df: DataFrame, output_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Collect each key's rows into a sorted array of structs, for outputs that require a single list.

    Long lists are sorted and collected in parallel; only concatenating the sorted runs happens in a single task.
    """
    fields = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    runs = (
        _assign_range_partitions(df, [*keys, *order_by])
        .groupBy(*keys, "_slice")
        .agg(collect_sorted_structs(*fields).alias("run"))
    )
    return runs.groupBy(*keys).agg(
        flatten(collect_sorted_structs("_slice", "run")["run"]).alias(output_col)
    )


def _assign_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the range partition id as ``_slice``. Bounds are sampled, so ids are only stable within one action."""
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())


def _scan(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = materialize(
        _assign_range_partitions(df, [*keys, *order_by]).withColumn(
            "_local", aggregate(value).over(preceding_rows)
        )
    )
    # Only a slice's last key can continue, as the first key of later slices, so two boundary rows per slice suffice.
    row = struct(*keys, *order_by, combine(col("_local"), value).alias("_total"))
    total_at_end = aggregate(when(col("_is_end"), col("_row._total")))
    prefix_totals = (
        scanned.groupBy("_slice")
        .agg(create_map(lit(False), F.min(row), lit(True), F.max(row)).alias("_edges"))
        .select("_slice", explode("_edges").alias("_is_end", "_row"))
        .withColumns({key: col("_row")[key] for key in keys})
        .repartition(*keys)
        .groupBy(*keys, "_slice")
        .agg(aggregate(total_at_end).over(preceding_slices).alias("_carried"))
    )
    joined = scanned.join(materialize_lookup(prefix_totals), [*keys, "_slice"], "left")
    return joined.select(
        *df.columns, combine(col("_carried"), col("_local")).alias(output_col)
    )
