"""Joins that handle skewed keys.

The cost of a key that is hot on *both* sides is the product of its two row counts, which adaptive
query execution (AQE) can't detect from partition sizes. Rows with such a key are therefore hashed
by id into a grid of *tiles*: a left row is replicated across one grid row and a right row across
one grid column, so every pair is joined in exactly one tile.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_size,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from phraseloom.functions.columns import coalesce_zero
from phraseloom.session import observe_metrics

# Broadcast threshold for narrow tables (a term and a few numbers), checked against the actual row count.
BROADCAST_ROWS = 500_000
# Broadcast threshold for tables with variable-size rows, checked against a size estimated from the data.
BROADCAST_BYTES = 48 * 2**20
# Approximate maximum number of keys in an IN filter.
LISTED_KEYS = 500
# Target number of rows per tile from each side of the join.
TILE_SIDE = 2048
# Long arrays are paired in blocks of this many elements.
BLOCK_SIDE = 256
# Salting limits: maximum number of hot keys, target rows per salt, and maximum salts per key.
MAX_SALTED_KEYS = 100
ROWS_PER_SALT = 20_000
MAX_SALTS = 10_000


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    AQE splits a skewed join partition only if both sides were shuffled specifically for that join,
    which is not the case when ``table`` was just grouped by the same keys. A null-safe join
    condition forces dedicated shuffles. Null keys still never match.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    table = table.dropna(subset=list(keys)).withColumnsRenamed(key_aliases)
    return rows.join(
        table, [col(key).eqNullSafe(col(key_aliases[key])) for key in keys], how
    ).drop(*key_aliases.values())


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a :func:`lookup_join`, detecting and salting hot keys to spread them across tasks. Reads ``rows`` twice.

    Duplicates compress so well that AQE, which measures bytes, detects their skew late. Hot keys are
    identified with a sketch, which affects only partitioning and never the join result.
    """
    key_hash = xxhash64(*keys)
    sketch = call_function(
        "approx_top_k", key_hash, lit(MAX_SALTED_KEYS), lit(4 * MAX_SALTED_KEYS)
    )
    top_keys = rows.agg(sketch).first()[0]
    hot_key_salts = {
        key: min(ceil(count / ROWS_PER_SALT), MAX_SALTS)
        for key, count in top_keys
        if count > ROWS_PER_SALT
    }
    if not hot_key_salts:
        return lookup_join(rows, table, keys, how)
    salts_by_key = map_from_arrays(
        lit(list(hot_key_salts)).cast("array<bigint>"),
        lit(list(hot_key_salts.values())),
    )
    num_salts = coalesce(salts_by_key[key_hash], lit(1))
    salted_rows = rows.withColumn("salt", pmod(F.hash(*id_columns), num_salts))
    replicated_table = table.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(salted_rows, replicated_table, [*keys, "salt"], how).drop("salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure a stored or materialized table and broadcast it if small, to avoid shuffling the other side."""
    return (
        broadcast(table)
        if table.agg(_estimate_total_bytes(table)).first()[0] <= BROADCAST_BYTES
        else table
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if its estimated size is within the threshold."""
    return materialize_lookup_with_stats(rows)[0]


def materialize_lookup_with_stats(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize_lookup`, but also return the values of ``aggregates``, computed in the same pass."""
    table, (size_bytes, *stats) = observe_metrics(
        rows, _estimate_total_bytes(rows), *aggregates
    )
    return broadcast(table) if size_bytes <= BROADCAST_BYTES else table, stats


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that accepts every value in the single-column DataFrame ``keys``.

    Uses an IN list for few keys and a min/max range otherwise. It only reduces I/O, so a join is still required.
    """
    (name,) = keys.columns
    min_key, max_key, approx_key_count = keys.agg(
        F.min(name), F.max(name), approx_count_distinct(name)
    ).first()
    if approx_key_count > LISTED_KEYS:
        return col(name).between(min_key, max_key)
    return col(name).isin([key for (key,) in keys.dropna().distinct().collect()])


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join on keys that are skewed on both sides, with bounded work per tile. Reads its inputs twice."""
    ids = left.select(*keys, left_id).unionByName(
        right.select(*keys, right_id), allowMissingColumns=True
    )
    with_grid_size = _build_grid_sizer(ids, keys, left_id, right_id)
    left_tiles = with_grid_size(left).select(
        *left.columns,
        _hash_bucket("_rows", left_id).alias("_row"),
        _explode_buckets("_columns").alias("_column"),
    )
    right_tiles = with_grid_size(right).select(
        *right.columns,
        _explode_buckets("_rows").alias("_row"),
        _hash_bucket("_columns", right_id).alias("_column"),
    )
    return left_tiles.join(right_tiles.hint("merge"), [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def split_into_block_pairs(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Split large rows ahead of a cross product of the array columns ``left`` and ``right``. Reads ``rows`` twice.

    A row with many element pairs is exploded into one row per pair of array blocks, and these are
    repartitioned across all tasks. Other rows are not shuffled.
    """

    def explode_blocks(name: str) -> Column:
        starts = sequence(lit(1), size(name), lit(BLOCK_SIDE))
        return explode(
            transform(starts, lambda start: F.slice(name, start, BLOCK_SIDE))
        )

    is_large = size(left).cast("bigint") * size(right) > BLOCK_SIDE**2
    block_pairs = (
        rows.where(is_large)
        .withColumn(left, explode_blocks(left))
        .withColumn(right, explode_blocks(right))
    )
    # Blocks are small in bytes, so AQE would coalesce their partitions without an explicit partition count.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.where(~is_large).union(
        block_pairs.repartition(num_partitions, xxhash64(*rows.columns))
    )


def _build_grid_sizer(
    ids: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> Callable[[DataFrame], DataFrame]:
    """Count rows per key on both sides, and return a function that adds the grid size as ``_rows`` and ``_columns``."""
    is_hot_key = greatest("_rows", "_columns") > 1
    grids, (shared_key_count, hot_key_count) = observe_metrics(
        ids.groupBy(*keys)
        .agg(
            F.ceil(F.count(left_id) / TILE_SIDE).alias("_rows"),
            F.ceil(F.count(right_id) / TILE_SIDE).alias("_columns"),
        )
        .where((col("_rows") > 0) & (col("_columns") > 0)),
        F.count("*"),
        count_if(is_hot_key),
    )

    def with_grid_size(df: DataFrame) -> DataFrame:
        if shared_key_count <= BROADCAST_ROWS:
            # Drop unmatched rows before the shuffle, so a small batch never shuffles a large corpus.
            return df.join(broadcast(grids), list(keys))
        hot_key_grids = grids.where(is_hot_key)
        hot_key_grids = (
            broadcast(hot_key_grids)
            if hot_key_count <= BROADCAST_ROWS
            else hot_key_grids
        )
        return lookup_join(df, hot_key_grids, keys, "left").fillna(
            1, ["_rows", "_columns"]
        )

    return with_grid_size


def _estimate_total_bytes(table: DataFrame) -> Column:
    return coalesce_zero(F.sum(sum(map(_estimate_field_bytes, table.schema))))


def _estimate_field_bytes(field: StructField) -> Column:
    match field.dataType:
        case NumericType():
            return lit(8)
        case StringType() | BinaryType():
            return 16 + coalesce_zero(octet_length(field.name))
        case ArrayType(elementType=NumericType()):
            return 16 + coalesce_zero(8 * array_size(field.name))
    return 16 + 4 * octet_length(to_json(struct(field.name)))


def _hash_bucket(bucket_count_column: str, id_column: str) -> Column:
    return when(
        col(id_column).isNotNull(), pmod(xxhash64(id_column), col(bucket_count_column))
    )


def _explode_buckets(bucket_count_column: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(bucket_count_column) - 1))
