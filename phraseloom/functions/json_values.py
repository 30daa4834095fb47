"""Strict, typed access to schemaless JSON through Spark's VARIANT type.

Accessors return null on a type mismatch instead of coercing: ``"7"`` is not an integer and
``7`` is not a string. Paths are JSON paths such as ``$.uri``; ``$`` is the root value.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_substr,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, VariantType

from phraseloom.functions import json_text
from phraseloom.functions.columns import with_pushdown_barrier

# Bodies up to this length cannot exceed Spark's parser limits on nesting depth or number, key and string length.
_NATIVE_PARSER_SAFE_LENGTH = 1000


def with_parsed_json(entries: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``json`` column, which is null unless the body is exactly one strict JSON value.

    For duplicate keys, the last value is used. Spark only supports this through a session setting, so
    this function enables ``spark.sql.variant.allowDuplicateKeys``. Spark also rejects valid JSON that
    exceeds its parser limits, so a Python fallback parser runs only on long bodies that Spark rejects.
    """
    entries.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body, json = col("body"), col("json")
    fallback_body = when(
        json.isNull() & (octet_length(body) > _NATIVE_PARSER_SAFE_LENGTH),
        try_validate_utf8(body),
    )
    parsed = entries.withColumn("json", with_pushdown_barrier(_parse_strict(body)))
    fallback_json = arrow_udf(_parse_without_limits, VariantType())(fallback_body)
    return parsed.withColumn(
        "json", with_pushdown_barrier(coalesce(json, fallback_json))
    )


def _parse_without_limits(bodies: pa.Array) -> pa.Array:
    def try_parse(body: str | None) -> dict[str, bytes] | None:
        try:
            return body and json_text.as_variant(json_text.parse(body))
        except ValueError:
            return None

    return pa.array(
        map(try_parse, bodies.to_numpy(zero_copy_only=False)),
        to_arrow_type(VariantType()),
    )


def _parse_strict(body: Column) -> Column:
    """Parse the body wrapped as ``[body, checksum]`` to detect trailing content, which Spark's parser ignores.

    The checksum is the second element if and only if the body contains exactly one value.
    """
    checksum = xxhash64(body)
    wrapped = try_parse_json(
        concat(lit("["), body, lit(","), checksum.cast("string"), lit("]"))
    )
    validated = transform(
        array(wrapped),
        lambda pair: when(integer_at(pair, "$[1]") == checksum, value_at(pair, "$[0]")),
    )
    return validated[0]


def shape(body: Column, json: Column) -> Column:
    """Classify a body as ``object``, ``array``, ``scalar`` or ``not_json`` using its text and parsed value."""
    first_char = regexp_substr(body, lit(r"\S"))
    return (
        when(json.isNull(), "not_json")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("scalar")
    )


def value_at(json: Column, path: str) -> Column:
    """Return the value at ``path`` as a variant, regardless of its JSON type."""
    return try_variant_get(json, path, "variant")


def string_at(json: Column, path: str = "$") -> Column:
    """Return the decoded string at ``path``."""
    return when(_type_at(json, path) == "STRING", try_variant_get(json, path, "string"))


def integer_at(json: Column, path: str = "$", sql_type: str = "bigint") -> Column:
    """Return the integer at ``path`` if it has no fraction or exponent and fits in ``sql_type``."""
    return when(_type_at(json, path) == "BIGINT", try_variant_get(json, path, sql_type))


def number_at(json: Column, path: str = "$") -> Column:
    """Return the numeric value at ``path`` as a double."""
    return when(
        _type_at(json, path).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        try_variant_get(json, path, "double"),
    )


def elements_at(json: Column, path: str = "$") -> Column:
    """Return the elements of the array at ``path``."""
    return try_variant_get(json, path, "array<variant>")


def members_at(json: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map keyed by member name."""
    return try_variant_get(json, path, "map<string,variant>")


def quote_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, or as JSON ``null`` if it is null."""
    return btrim(to_json(array(text)), lit("[]"))


def apply_text_edit(
    edit_fn: Callable[[str, object], str], body: Column | str, change: Column | str
) -> Column:
    """Apply ``edit_fn(body, change)`` to the raw JSON text. Return null for a null body.

    Editing the text avoids reserialization, which would round long numbers and replace unpaired surrogates.
    """

    def edit_batch(bodies: pa.Array, changes: pa.Array) -> pa.Array:
        pairs = zip(bodies.to_pylist(), changes.to_pylist(), strict=True)
        return pa.array(
            [body and edit_fn(body, change) for body, change in pairs], pa.string()
        )

    return arrow_udf(edit_batch, StringType())(body, change)


def _type_at(json: Column, path: str) -> Column:
    return schema_of_variant(value_at(json, path))
