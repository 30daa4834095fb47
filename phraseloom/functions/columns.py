"""Small general-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    date_from_unix_date,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    lpad,
    regexp_replace,
    sha1,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    unix_micros,
    unix_seconds,
    xxhash64,
)


def with_pushdown_barrier(col: Column) -> Column:
    """Block predicate pushdown through an expensive expression so downstream filters don't recompute it.

    Catalyst inlines a regular projection into every filter it pushes down, but does not inline
    generator output. Use this as a top-level expression in ``select`` or ``withColumn``.
    """
    return explode(array(col))


def coalesce_array(col: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(col, array())


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def collect_sorted_structs(*fields: Column | str) -> Column:
    """Collect a group into an array of structs sorted by the given fields. Use only on groups of bounded size."""
    return sort_array(collect_list(struct(*fields)))


def digest(*cols: Column | str) -> Column:
    """Return the columns' SHA-256 hash truncated to 128 bits, for use as a compact shuffle key."""
    return unhex(substring(sha2(to_json(struct(*cols)), 256), 1, 32))


def fast_digest(*cols: Column | str) -> Column:
    """Compute a cheaper :func:`digest` from two seeded 64-bit hashes. Ignores nulls and array boundaries."""
    return unhex(
        concat(*(lpad(F.hex(xxhash64(lit(seed), *cols)), 16, "0") for seed in range(2)))
    )


def name_based_uuid(name: Column) -> Column:
    """Return a deterministic, lowercase, name-based (version 5) UUID."""
    return regexp_replace(
        sha1(name), "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )


def newest_first_uuid(timestamp: Column, number: Column, shift: int = 0) -> Column:
    """Return a version 8 UUID that sorts by ``(timestamp, number)`` descending. Distinct numbers never collide.

    The 122 payload bits hold the inverted microsecond timestamp, offset by ``shift``, and the inverted 64-bit number.
    """
    inverted_micros = (
        greatest(least(2**57 - 1 - unix_micros(timestamp), lit(2**58 - 2**32)), lit(0))
        + shift
    )
    inverted_number = number.bitwiseXOR(2**63 - 1)
    high_payload = shiftleft(inverted_micros, 2) + shiftrightunsigned(
        inverted_number, 62
    )
    high = (
        shiftleft(shiftright(high_payload, 12), 16)
        .bitwiseOR(0x8000)
        .bitwiseOR(high_payload % 2**12)
    )
    low = inverted_number.bitwiseAND(2**62 - 1).bitwiseOR(-(2**63))
    return regexp_replace(
        format_string("%016x%016x", high, low),
        "(.{8})(.{4})(.{4})(.{4})",
        "$1-$2-$3-$4-",
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
