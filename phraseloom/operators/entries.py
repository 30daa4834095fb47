"""Classify store entries, and fetch them by key as documents or typed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    forall,
    isnotnull,
    octet_length,
    when,
)

from phraseloom.functions import json_values as J
from phraseloom.operators.documents import decode_documents
from phraseloom.operators.joins import lookup_join, materialize_lookup


def with_shape(entries: DataFrame) -> DataFrame:
    """Add the parsed ``json`` and its ``shape``: ``object``, ``array``, ``scalar`` or ``not_json``."""
    return J.with_parsed_json(entries).withColumn(
        "shape", J.shape(col("body"), col("json"))
    )


def summarise_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entry counts and byte sizes by ``shape`` and declared ``entry_type``."""
    size_bytes = octet_length("body").cast("bigint")
    return (
        with_shape(entries)
        .groupBy("shape", J.string_at(col("json"), "$._type").alias("entry_type"))
        .agg(
            count("*").alias("entries"),
            F.sum(size_bytes).alias("total_bytes"),
            F.max(size_bytes).alias("max_bytes"),
        )
    )


def filter_requested(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Semi-join entries to requests on ``doc_key``, so a frequently requested entry is decoded only once."""
    return entries.join(
        materialize_lookup(requests.select("doc_key").distinct()),
        "doc_key",
        "left_semi",
    )


def fetch_documents(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the entry status for each distinct request with a known key, plus header fields for valid documents."""
    headers = decode_documents(filter_requested(entries, requests)).select(
        "doc_key",
        "status",
        "uri",
        "title",
        "updated_ms",
        col("sentences.id").alias("sentence_ids"),
    )
    return lookup_join(
        requests.select("request_id", "doc_key").distinct(), headers, ["doc_key"]
    )


def fetch_records(entries: DataFrame, requests: DataFrame, *fields: str) -> DataFrame:
    """Return the string ``fields`` and a ``status`` for each distinct request.

    The status is ``found``, ``missing`` for an unknown key, or ``wrong_shape`` if any field is not a string.
    """
    values = array(*(J.string_at(col("json"), f"$['{field}']") for field in fields))
    records = J.with_parsed_json(filter_requested(entries, requests)).select(
        "doc_key", values.alias("values")
    )
    is_complete = forall("values", isnotnull)
    return lookup_join(
        requests.select("request_id", "doc_key").distinct(),
        records,
        ["doc_key"],
        "left",
    ).select(
        "request_id",
        "doc_key",
        when(is_complete, "found")
        .when(~is_complete, "wrong_shape")
        .otherwise("missing")
        .alias("status"),
        *(
            when(is_complete, col("values")[index]).alias(field)
            for index, field in enumerate(fields)
        ),
    )
