"""Input table schemas, and readers for a directory that stores each table as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from phraseloom.session import apply_default_settings


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` after calling :func:`~phraseloom.session.apply_default_settings`."""
        return self.read_path(
            apply_default_settings(spark), f"{data_dir}/{self.name}.parquet"
        )

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def read_stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files as they arrive in ``folder`` or its subdirectories."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder)


CORPUS_SENTENCES = Table(
    "corpus_sentences",
    "sid bigint, doc_id bigint, uri string, pos int, txt map<string,string>, guide string, loaded_at timestamp",
)
STORE_ENTRIES = Table("store_entries", "doc_key string, body string")
SPARE_ENTRIES = Table("spare_entries", STORE_ENTRIES.schema)
GLOSSARY_TERMS = Table("glossary_terms", "line_id bigint, term string")
DENSE_TERM_ROWS = Table("dense_term_rows", "row_id bigint, weights array<double>")
DOCUMENTS = Table("documents", "doc_id bigint, text string")

# Event logs with at-least-once delivery. Rows with the same ID (the first column) are duplicates.
TOPIC_FILES = Table(
    "topic_files", "file_id bigint, uri string, modified_at timestamp, content string"
)
STORE_WRITES = Table(
    "store_writes",
    "write_id bigint, doc_key string, op string, body string, amount bigint, written_at timestamp",
)
KEY_REQUESTS = Table(
    "key_requests", "request_id bigint, doc_key string, requested_at timestamp"
)
TRANSLATION_EDITS = Table(
    "translation_edits",
    "edit_id bigint, sid bigint, lang string, op string, text string, edited_at timestamp",
)
MATCH_REQUESTS = Table(
    "match_requests",
    "request_id bigint, batch_id bigint, target_lang string, text string, requested_at timestamp",
)


def single_row_df(spark: SparkSession, schema: str, *values: object) -> DataFrame:
    """Create a single-row DataFrame from literals without starting a Python worker."""
    fields = StructType.fromDDL(schema).fields
    return spark.range(1, numPartitions=1).select(
        *(
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in zip(fields, values, strict=True)
        )
    )


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return single_row_df(
        spark, schema, *[None] * len(StructType.fromDDL(schema))
    ).limit(0)
