"""Queries on topic files and plain text: parsing, loading and translation alignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_entries, sort_array

from phraseloom.functions.languages import SOURCE_LANGUAGE, get_language_text
from phraseloom.operators import segmentation
from phraseloom.operators.corpus import with_terms
from phraseloom.plans import loading, translating
from phraseloom.queries import inputs
from phraseloom.session import new_run_folder, ensure_parallelism
from phraseloom.sources.tables import DOCUMENTS, TOPIC_FILES


def validate_topic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each input file as ok, empty or malformed, with a reason, and quarantine invalid files."""
    return loading.validate_topics(
        TOPIC_FILES.read(spark, data_dir), inputs.create_output_journal(spark)
    )


def topic_text_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each topic's numbered, normalised text nodes, excluding code blocks, comments and named entities."""
    return segmentation.extract_text_nodes(inputs.validated_topics(spark, data_dir))


def topic_inline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each outermost inline element, serialised as it appears within a sentence."""
    return segmentation.extract_inline_runs(inputs.validated_topics(spark, data_dir))


def segment_topic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each topic into sentences, preserving inline markup and text node positions."""
    return segmentation.segment_topics(inputs.validated_topics(spark, data_dir))


def topic_terms_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms of newly parsed sentences, labelled by position because they have no IDs yet."""
    sentences = with_terms(segment_topic_files(spark, data_dir))
    return sentences.select(
        "file_id", "ord", col("pos").cast("string").alias("doc"), "terms"
    )


def break_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each plain-text document into sentences."""
    return segmentation.segment_plain_text(
        ensure_parallelism(DOCUMENTS.read(spark, data_dir))
    )


def load_topic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file into the store as a new document and return the stored sentences with their assigned IDs."""
    store = inputs.create_store_from_table(spark, data_dir)
    loading.load_topics(TOPIC_FILES.read(spark, data_dir), store)
    return loading.loaded_sentences(store)


def load_changed_topic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files that differ from their URI's previous version and return the action taken for each file."""
    store = inputs.create_empty_store(spark)
    loading.load_topics(TOPIC_FILES.read(spark, data_dir), store, only_changed=True)
    return loading.delivery_ledger(store).select(
        "file_id", "uri", "md5", "action", "stored_file_id"
    )


def load_multilingual_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each English topic with its translated files and return the stored sentences in all their languages."""
    store = inputs.create_empty_store(spark)
    loading.load_translated_topics(TOPIC_FILES.read(spark, data_dir), store)
    translations = F.filter(
        map_entries("txt"), lambda entry: entry["key"] != SOURCE_LANGUAGE
    )
    text_columns = {
        "text": get_language_text(col("txt"), SOURCE_LANGUAGE),
        "translations": sort_array(translations).cast(
            "array<struct<lang:string,text:string>>"
        ),
    }
    return loading.loaded_sentence_maps(store).withColumns(text_columns).drop("txt")


def save_topics_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest file for each URI, using the URI as the key, and return the saved texts."""
    return loading.save_topics_by_uri(
        TOPIC_FILES.read(spark, data_dir),
        inputs.create_store_from_table(spark, data_dir),
    )


def align_translated_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align English sentences with translations from files whose segmentation exactly matches the source."""
    return translating.align_topics(
        TOPIC_FILES.read(spark, data_dir), inputs.create_output_journal(spark)
    )


def align_diverged_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align English sentences with translations from files with different segmentation or an older source version."""
    return translating.align_diverged_topics(
        TOPIC_FILES.read(spark, data_dir), inputs.create_output_journal(spark)
    )


def rebuild_translated_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each English topic in the target languages, using available corpus translations, and return the files."""
    files = TOPIC_FILES.read(spark, data_dir)
    corpus = inputs.corpus(spark, data_dir)
    return translating.rebuild_topics(
        files,
        corpus,
        new_run_folder(spark, "topics"),
        inputs.create_output_journal(spark),
    )
