"""Helpers for reading test tables without Spark and for comparing results."""

from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phraseloom.sources import tables

TABLES = [value for value in vars(tables).values() if isinstance(value, tables.Table)]
UUID = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def make_timestamp(seconds):
    """Return the timestamp ``seconds`` seconds after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples and a Spark DDL schema. Requires an active Spark session."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples via Arrow, so that its data is held in the JVM."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_topic_files_df(spark, contents_by_uri):
    """Create a topic files DataFrame with a single delivery timestamp and sequential IDs starting at 0."""
    rows = [
        (file_id, uri, make_timestamp(0), content)
        for file_id, (uri, content) in enumerate(contents_by_uri.items())
    ]
    return create_df(spark, tables.TOPIC_FILES.schema, rows)


def read_records(data_dir, table_name):
    """Read a table's rows as objects, sorted and deduplicated by the first column (log tables contain duplicates)."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )
    rows_by_key = {next(iter(row.values())): row for row in rows}
    return [SimpleNamespace(**rows_by_key[key]) for key in sorted(rows_by_key)]


def read_bodies(data_dir, table_name="store_entries"):
    return {entry.doc_key: entry.body for entry in read_records(data_dir, table_name)}


def read_english_texts(data_dir):
    texts = {
        row.sid: (row.txt or {}).get("en")
        for row in read_records(data_dir, "corpus_sentences")
    }
    return {sid: text for sid, text in texts.items() if text is not None}


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def to_tuples(rows):
    """Convert a DataFrame, Arrow table or iterable of rows to tuples, including nested lists and structs."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    return list(
        map(_to_nested_tuple, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=lambda row: repr(_drop_floats(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == _approx_if_float(
            expected_row
        )
    assert len(actual) == len(expected)


def _to_nested_tuple(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return (
        tuple(map(_to_nested_tuple, value))
        if isinstance(value, list | tuple)
        else value
    )


def _drop_floats(value):
    return (
        [_drop_floats(item) for item in value if not isinstance(item, float)]
        if isinstance(value, tuple)
        else value
    )


def _approx_if_float(value):
    if isinstance(value, tuple):
        return tuple(map(_approx_if_float, value))
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
