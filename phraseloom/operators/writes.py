"""Validate and replay a write log against a key-value store.

A write is ``(write_id, doc_key, op, body, amount, written_at)``. ``set`` upserts, ``add``
inserts only if the key is absent, and ``incr`` increments a counter. Writes are applied in
``(written_at, write_id)`` order. The log may be heavily skewed, so a key's writes are never processed
sequentially: results are computed from aggregates and partitioned running sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from phraseloom.operators.joins import lookup_join
from phraseloom.operators.ordering import add_exclusive_running_sum
from phraseloom.session import materialize

WRITE_ORDER = ("written_at", "write_id")
COUNTER_DIGITS = 18
_COUNTER_DECIMAL_TYPE = "decimal(38,0)"


def validate_writes(writes: DataFrame, op: str | None = None) -> DataFrame:
    """Add a ``problem`` column with each write's validation error (null if valid), filtering by ``op`` if given."""
    validation_error = (
        when(col("doc_key").isNull(), "no key")
        .when(~col("op").isin("set", "add", "incr").eqNullSafe(True), "unknown op")
        .when((col("op") != "incr") & col("body").isNull(), "no body")
        .when((col("op") == "incr") & col("amount").isNull(), "no amount")
    )
    filtered = writes if op is None else writes.where(col("op") == op)
    return filtered.withColumn("problem", validation_error)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``problem`` column."""
    return validated.where(col("problem").isNull()).drop("problem")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the distinct rows that failed validation, with their ``problem``."""
    return validated.where(col("problem").isNotNull()).distinct()


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the ``written_at``, ``write_id`` and ``body`` of the latest write for each ``doc_key``."""
    latest = F.max(struct(*WRITE_ORDER, "body")).alias("last")
    return writes.groupBy("doc_key").agg(latest).select("doc_key", "last.*")


def get_earliest_writes(writes: DataFrame) -> DataFrame:
    """Like :func:`get_latest_writes`, but return the earliest write and a ``writes`` count; expects deduplicated input."""
    earliest = F.min(struct(*WRITE_ORDER, "body")).alias("first")
    return (
        writes.groupBy("doc_key")
        .agg(earliest, count("*").alias("writes"))
        .select("doc_key", "first.*", "writes")
    )


def join_stored_metadata(
    changes: DataFrame, entries: DataFrame, **metadata: Column
) -> DataFrame:
    """Add whether each change's key ``existed`` in ``entries``, and ``metadata`` on its stored body (null if absent).

    The stored bodies themselves are not shuffled.
    """
    stored_metadata = entries.withColumns({"existed": lit(True), **metadata}).select(
        "doc_key", "existed", *metadata
    )
    return lookup_join(changes, stored_metadata, ["doc_key"], "left").fillna(
        False, "existed"
    )


def counter_values(entries: DataFrame, increments: DataFrame) -> DataFrame:
    """Add the resulting ``new_value`` to each valid increment; null if the stored value is not a counter."""
    keys = join_stored_metadata(
        increments.select("doc_key").distinct(),
        entries,
        stored_count=_parse_counter(col("body")),
    )
    running_totals = _accumulate_increments(
        increments, keys.select("doc_key", _initial_counter_value().alias("start"))
    )
    return running_totals.select(
        *increments.columns, col("after").try_cast("bigint").alias("new_value")
    )


def replay(entries: DataFrame, writes: DataFrame) -> DataFrame:
    """Replay valid ``writes`` (read twice) and return ``(doc_key, body, last_write_id)`` for each affected key.

    A key's base write is its last ``set``, or else an ``add`` that was the very first write to an absent
    key. Later increments are applied to its body until the value no longer parses as a counter.
    """
    write = struct(*WRITE_ORDER, "op", "body")
    keys = writes.groupBy("doc_key").agg(
        F.max(when(col("op") == "set", write)).alias("last_set"),
        F.min(write).alias("first"),
    )
    is_insert = ~col("existed") & (col("first.op") == "add")
    base_write = coalesce("last_set", when(is_insert, col("first")))
    initial_value = when(base_write.isNull(), _initial_counter_value()).otherwise(
        _parse_counter(base_write["body"])
    )
    keys = join_stored_metadata(keys, entries, stored_count=_parse_counter(col("body")))
    base_states = materialize(
        keys.select("doc_key", base_write.alias("base"), initial_value.alias("start"))
    )

    cutoffs = base_states.select(
        "doc_key", struct(*(f"base.{name}" for name in WRITE_ORDER)).alias("since")
    )
    increments = lookup_join(writes.where(col("op") == "incr"), cutoffs, ["doc_key"])
    # Without a base write the fields of ``since`` are null. Nulls sort first, so all increments pass the filter.
    increments = increments.where(struct(*WRITE_ORDER) > col("since")).select(
        "doc_key", *WRITE_ORDER, "amount"
    )
    running_totals = _accumulate_increments(
        increments, base_states.select("doc_key", "start").dropna()
    )
    counter_state = struct(*WRITE_ORDER, col("after").cast("string").alias("body"))
    overflow_state = when(F.abs("after") >= 10**COUNTER_DIGITS, counter_state)
    final_states = running_totals.groupBy("doc_key").agg(
        coalesce(F.min(overflow_state), F.max(counter_state)).alias("step")
    )
    return (
        base_states.join(final_states, "doc_key", "left")
        .select(
            "doc_key",
            coalesce("step.body", "base.body").alias("body"),
            coalesce("step.write_id", "base.write_id").alias("last_write_id"),
        )
        .where(col("body").isNotNull())
    )


def _parse_counter(body: Column) -> Column:
    return when(
        body.rlike(rf"\A-?[0-9]{{1,{COUNTER_DIGITS}}}\z"), body.try_cast("bigint")
    )


def _initial_counter_value() -> Column:
    """Return the stored counter value, or 0 if the key does not exist."""
    return when(col("existed"), col("stored_count")).otherwise(0)


def _accumulate_increments(
    increments: DataFrame, initial_values: DataFrame
) -> DataFrame:
    """Add the counter's running total as ``after`` to each increment whose key is in ``initial_values``."""
    amount = col("amount").cast(_COUNTER_DECIMAL_TYPE)
    prefix_sums = add_exclusive_running_sum(
        increments, "earlier", amount, ["doc_key"], WRITE_ORDER
    )
    return lookup_join(prefix_sums, initial_values, ["doc_key"]).withColumn(
        "after", col("earlier") + amount + col("start")
    )
