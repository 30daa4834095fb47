"""Queries that read the key-value store, write to a copy of it, and repair it."""

from pyspark.sql import DataFrame, SparkSession

from phraseloom.operators import documents, entries, similarity_lists, trees
from phraseloom.plans import maintenance, writes
from phraseloom.queries import inputs
from phraseloom.session import new_run_folder, stored
from phraseloom.sources.tables import (
    CORPUS_SENTENCES,
    KEY_REQUESTS,
    SPARE_ENTRIES,
    STORE_WRITES,
    TOPIC_FILES,
)


def store_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry counts and sizes by JSON shape and declared type."""
    return entries.summarise_entries(inputs.entries(spark, data_dir))


def select_document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and URI of every entry of type ``document``, including invalid ones."""
    return documents.select_documents(inputs.entries(spark, data_dir)).select(
        "doc_key", "uri"
    )


def validate_store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each entry decodes as a document, with failure reasons, and quarantine malformed ones."""
    return maintenance.validate_documents(
        inputs.entries(spark, data_dir), inputs.create_output_journal(spark)
    )


def store_sentence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored sentence, flagging missing IDs, duplicate IDs and missing English text."""
    return documents.explode_document_sentences(
        stored(documents.valid_documents(inputs.entries(spark, data_dir)))
    )


def store_corpus_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored sentences to a corpus table so term and translation queries can run on loaded topics."""
    return documents.documents_to_corpus(
        stored(documents.valid_documents(inputs.entries(spark, data_dir)))
    )


def latest_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored document version for each URI."""
    return documents.latest_versions(
        documents.valid_documents(inputs.entries(spark, data_dir))
    )


def fetch_documents_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry for each request whose key exists, decoded if it is a document."""
    return entries.fetch_documents(
        inputs.entries(spark, data_dir), KEY_REQUESTS.read(spark, data_dir)
    )


def get_sample_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each requested key as a sample record. Missing keys get a status instead of raising an error."""
    return entries.fetch_records(
        inputs.entries(spark, data_dir),
        KEY_REQUESTS.read(spark, data_dir),
        "click",
        "memo",
    )


def lookup_stored_similars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored similarity list for each request, best match first, with the matched sentences' text."""
    sentences = documents.filter_valid_sentences(store_sentence_rows(spark, data_dir))
    return similarity_lists.lookup_lists(
        inputs.entries(spark, data_dir), KEY_REQUESTS.read(spark, data_dir), sentences
    )


def flatten_tree_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten recursive records into one row per node."""
    return trees.flatten_trees(inputs.entries(spark, data_dir))


def nest_tree_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild recursive records from their flattened nodes and save them to a new store."""
    return maintenance.save_trees(
        stored(flatten_tree_entries(spark, data_dir)), inputs.create_empty_store(spark)
    )


def upsert_store_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the upserts and return the store's entries with the action taken for each key."""
    store = inputs.create_store_from_table(spark, data_dir)
    write_results = writes.upsert_entries(store, STORE_WRITES.read(spark, data_dir))
    return (
        store.entries()
        .join(write_results, "doc_key", "left")
        .fillna({"action": "kept"})
    )


def insert_absent_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the insert-if-absent writes and return the store's entries with the rejected write count per key."""
    store = inputs.create_store_from_table(spark, data_dir)
    write_results = writes.insert_absent_entries(
        store, STORE_WRITES.read(spark, data_dir)
    )
    return store.entries().join(write_results, "doc_key", "left").fillna({"refused": 0})


def issue_counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value issued for each increment, continuing from the stored counters."""
    return writes.issue_counter_values(
        inputs.create_store_from_table(spark, data_dir),
        STORE_WRITES.read(spark, data_dir),
    )


def replay_store_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full write log and return the store's entries with the last write applied to each key."""
    store = inputs.create_store_from_table(spark, data_dir)
    write_results = writes.replay_writes(store, STORE_WRITES.read(spark, data_dir))
    return store.entries().join(write_results, "doc_key", "left")


def save_mixed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save JSON objects and arrays to the secondary store in one write and return the saved entries."""
    secondary_store = inputs.create_store_from_table(spark, data_dir, SPARE_ENTRIES)
    return writes.save_json_entries(secondary_store, STORE_WRITES.read(spark, data_dir))


def copy_documents_to_spare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all documents to the secondary store and return its entries with the action taken for each key."""
    secondary_store = inputs.create_store_from_table(spark, data_dir, SPARE_ENTRIES)
    write_results = writes.copy_documents(
        inputs.entries(spark, data_dir), secondary_store
    )
    return (
        secondary_store.entries()
        .join(write_results, "doc_key", "left")
        .fillna({"action": "kept"})
    )


def copy_documents_under_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate each requested document within the store and return the copies with their new keys."""
    return writes.duplicate_documents(
        inputs.create_store_from_table(spark, data_dir),
        KEY_REQUESTS.read(spark, data_dir),
    )


def encode_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as JSON Lines in the store's document format and return the documents."""
    return maintenance.export_documents(
        CORPUS_SENTENCES.read(spark, data_dir), new_run_folder(spark, "documents")
    )


def repair_sentence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new IDs to stored sentences with missing or duplicate IDs and return the changes."""
    return maintenance.repair_sentence_ids(
        inputs.create_store_from_table(spark, data_dir)
    )


def set_document_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each stored document's title to its topic file's heading and return the titles."""
    return maintenance.set_titles(
        inputs.create_store_from_table(spark, data_dir),
        TOPIC_FILES.read(spark, data_dir),
    )


def prune_stale_similars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove deleted or superseded sentences from the similarity lists and return what remains of each list."""
    return maintenance.prune_similarity_lists(
        inputs.create_store_from_table(spark, data_dir)
    )
