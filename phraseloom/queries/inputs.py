"""Input readers and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from phraseloom.operators.corpus import analyse, source_sentences
from phraseloom.operators.segmentation import with_status
from phraseloom.operators.weighting import fit_vectors
from phraseloom.session import new_run_folder, ensure_parallelism
from phraseloom.sources import tables
from phraseloom.sources.journal import Journal
from phraseloom.sources.store import Store


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sentence corpus, partitioned for parallel text analysis."""
    return ensure_parallelism(tables.CORPUS_SENTENCES.read(spark, data_dir), "sid")


def english_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sentences with English ``text``, extracting it from the language map before partitioning for analysis."""
    return ensure_parallelism(
        source_sentences(tables.CORPUS_SENTENCES.read(spark, data_dir)), "sid"
    )


def analysed_sentences(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Return ``sid``, ``extra_cols`` and ``terms`` for every sentence with English text."""
    return analyse(english_sentences(spark, data_dir), "sid", *extra_cols)


def sentence_vectors(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Return ``sid``, ``extra_cols`` and the unit vector for every sentence with weighted terms."""
    return fit_vectors(analysed_sentences(spark, data_dir, *extra_cols))


def match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of new sentences to match, partitioned for parallel text analysis."""
    return ensure_parallelism(tables.MATCH_REQUESTS.read(spark, data_dir))


def validated_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct topic files with their status, for single-pass use. Parsing reuses the deduplication shuffle."""
    return with_status(
        ensure_parallelism(tables.TOPIC_FILES.read(spark, data_dir))
    ).dropDuplicates(["file_id"])


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main store's entries, partitioned for parallel parsing."""
    return ensure_parallelism(tables.STORE_ENTRIES.read(spark, data_dir), "doc_key")


def create_store_from_table(
    spark: SparkSession, data_dir: str, table: tables.Table = tables.STORE_ENTRIES
) -> Store:
    """Create a store seeded with the entries of ``table``."""
    return Store.create(
        spark,
        new_run_folder(spark, "store"),
        ensure_parallelism(table.read(spark, data_dir), "doc_key"),
    )


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store."""
    return Store(spark, new_run_folder(spark, "store"))


def create_output_journal(spark: SparkSession) -> Journal:
    """Create a journal in a new directory for a job's output tables."""
    return Journal(spark, new_run_folder(spark, "output"))
