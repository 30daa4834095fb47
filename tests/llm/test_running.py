"""Tests for operator execution: CLI invocation, null-filled tables and task retries."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from phraseloom.llm import queries, tables
from phraseloom.llm.__main__ import main
from phraseloom.llm.decontamination import flag_leaks
from phraseloom.llm.jaccard import jaccard_classes
from phraseloom.llm.tables import BENCHMARK, DOCUMENTS
from phraseloom.queries.catalog import public_functions
from phraseloom.sources.tables import Table
from tests.support import create_arrow_table, assert_same_rows


@pytest.fixture(scope="module")
def null_dir(spark, tmp_path_factory):
    """Write every table with IDs 1, 2, 2 and null, leaving all other columns null, and return the directory."""
    data_dir = tmp_path_factory.mktemp("nulls")
    for table in (value for value in vars(tables).values() if isinstance(value, Table)):
        rows = [
            (row_id, *[None] * table.schema.count(",")) for row_id in (1, 2, 2, None)
        ]
        pq.write_table(
            create_arrow_table(table.schema, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", public_functions(queries))
def test_every_query_handles_null_columns(spark, null_dir, name):
    assert {row[0] for row in getattr(queries, name)(spark, null_dir).collect()} - {
        None
    } == {1, 2}


def test_cli_runs_query_by_name(spark, sample_dir, tmp_path):
    main(["secret_findings", sample_dir, f"{tmp_path}/findings"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/findings"),
        queries.secret_findings(spark, sample_dir),
    )


def test_results_are_unchanged_after_task_retries(spark, sample_dir):
    @udf("string")
    def fail_on_first_attempt(doc_id, text):
        if doc_id % 300 == 299 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return text

    documents = DOCUMENTS.read(spark, sample_dir)
    benchmark = BENCHMARK.read(spark, sample_dir)
    flaky_documents = documents.withColumn(
        "text", fail_on_first_attempt("doc_id", "text")
    )
    assert_same_rows(jaccard_classes(flaky_documents), jaccard_classes(documents))
    assert_same_rows(
        flag_leaks(flaky_documents, benchmark), flag_leaks(documents, benchmark)
    )
