"""Job entry points. Each takes a SparkSession, paths and settings.

Jobs that write to a store or to named tables are safe to rerun after an interruption. Jobs that write
a *new* table or directory fail if the path already exists.
"""

from pyspark.sql import SparkSession

from phraseloom.functions.languages import SOURCE_LANGUAGE
from phraseloom.operators.corpus import analyse, source_sentences
from phraseloom.operators.documents import documents_to_corpus, valid_documents
from phraseloom.operators.matching import Matcher
from phraseloom.operators.similarity import DEFAULTS, SimilaritySettings
from phraseloom.plans import loading, maintenance, models, similarity, translating
from phraseloom.plans import writes as write_jobs
from phraseloom.queries.catalog import find_query
from phraseloom.session import ensure_parallelism, stored
from phraseloom.sources import tables
from phraseloom.sources.journal import Journal
from phraseloom.sources.store import Store
from phraseloom.sources.topic_folder import read_topic_folder
from phraseloom.streaming import frequencies
from phraseloom.streaming import requests as request_streams
from phraseloom.streaming import store as store_streams


def load(
    spark: SparkSession,
    files: str,
    store: str,
    language: str = SOURCE_LANGUAGE,
    only_changed: bool = False,
) -> None:
    """Split topic files into sentences, assign sentence IDs and load them into the store as documents."""
    loading.load_topics(
        tables.TOPIC_FILES.read_path(spark, files),
        Store(spark, store),
        language,
        only_changed,
    )


def load_folder(
    spark: SparkSession,
    folder: str,
    store: str,
    language: str = SOURCE_LANGUAGE,
    only_changed: bool = False,
) -> None:
    """Like load, but read the topic files from a directory tree."""
    loading.load_found_topics(
        read_topic_folder(spark, folder), Store(spark, store), language, only_changed
    )


def load_translated(spark: SparkSession, files: str, store: str) -> None:
    """Load the latest source topics into the store, with each sentence's translations from the translated files."""
    loading.load_translated_topics(
        tables.TOPIC_FILES.read_path(spark, files), Store(spark, store)
    )


def compare(
    spark: SparkSession,
    store: str,
    min_occurrence: int = DEFAULTS.min_occurrence,
    threshold: float = DEFAULTS.threshold,
    list_length: int = DEFAULTS.list_length,
) -> None:
    """Save the top matches for each stored sentence under the key sim::<sentence id>."""
    settings = SimilaritySettings(min_occurrence, threshold, list_length)
    similarity.store_similar_sentences(Store.existing(spark, store), settings)


def load_and_compare(
    spark: SparkSession,
    files: str,
    store: str,
    output: str,
    min_occurrence: int = DEFAULTS.min_occurrence,
    threshold: float = DEFAULTS.threshold,
    list_length: int = DEFAULTS.list_length,
) -> None:
    """Run load and compare, then write the matches and their texts to the 'matches' table."""
    settings = SimilaritySettings(min_occurrence, threshold, list_length)
    topics = tables.TOPIC_FILES.read_path(spark, files)
    matches = similarity.files_to_similar_sentences(
        topics, Store(spark, store), settings
    )
    Journal(spark, output).replace("load-and-compare", {"matches": matches})


def compare_text(
    spark: SparkSession,
    documents: str,
    output: str,
    min_occurrence: int = DEFAULTS.min_occurrence,
    threshold: float = DEFAULTS.threshold,
    list_length: int = DEFAULTS.list_length,
) -> None:
    """Write the top matches for each sentence in plain-text documents to the 'matches' table."""
    settings = SimilaritySettings(min_occurrence, threshold, list_length)
    docs = ensure_parallelism(tables.DOCUMENTS.read_path(spark, documents))
    similarity.plain_text_similar_sentences(docs, Journal(spark, output), settings)


def fit(
    spark: SparkSession,
    corpus: str,
    model: str,
    min_occurrence: int = DEFAULTS.min_occurrence,
    threshold: float = DEFAULTS.threshold,
    list_length: int = DEFAULTS.list_length,
) -> None:
    """Compute term weights and an index for a corpus, and save them as a model for match and stream-matches."""
    sentences = ensure_parallelism(tables.CORPUS_SENTENCES.read_path(spark, corpus))
    matcher = Matcher.fit(
        sentences, SimilaritySettings(min_occurrence, threshold, list_length)
    )
    models.save_matcher(matcher, Journal(spark, model))


def match(spark: SparkSession, requests: str, model: str, output: str) -> None:
    """Write the most similar indexed sentences for each request to the 'matches' table."""
    matcher = models.load_matcher(Journal(spark, model))
    matches = matcher.match(
        ensure_parallelism(tables.MATCH_REQUESTS.read_path(spark, requests))
    )
    Journal(spark, output).replace("match", {"matches": matches})


def apply_edits(spark: SparkSession, corpus: str, edits: str, output: str) -> None:
    """Merge a translation edit log into a corpus and write the result to the 'sentences' table."""
    sentences = tables.CORPUS_SENTENCES.read_path(spark, corpus)
    edit_log = tables.TRANSLATION_EDITS.read_path(spark, edits)
    translating.apply_edits(sentences, edit_log, Journal(spark, output))


def translate_topics(
    spark: SparkSession, files: str, corpus: str, output: str, reports: str
) -> None:
    """Translate source topics using the available corpus translations and write them to a new directory tree."""
    topics = tables.TOPIC_FILES.read_path(spark, files)
    sentences = tables.CORPUS_SENTENCES.read_path(spark, corpus)
    translating.rebuild_topics(topics, sentences, output, Journal(spark, reports))


def export_units(spark: SparkSession, corpus: str, output: str, reports: str) -> None:
    """Export corpus translations as TMX files to a new directory, with one subdirectory per target language."""
    translating.export_units(
        tables.CORPUS_SENTENCES.read_path(spark, corpus),
        output,
        Journal(spark, reports),
    )


def export_features(spark: SparkSession, corpus: str, output: str) -> None:
    """Write each sentence's term weights as an MLlib vector to 'features', and the vocabulary to 'dictionary'."""
    sentences = source_sentences(
        ensure_parallelism(tables.CORPUS_SENTENCES.read_path(spark, corpus))
    )
    models.export_features(analyse(sentences, "sid"), Journal(spark, output))


def import_store(spark: SparkSession, entries: str, store: str) -> None:
    """Create a store from a table of entries."""
    Store.create(spark, store, tables.STORE_ENTRIES.read_path(spark, entries))


def export_store(spark: SparkSession, store: str, output: str) -> None:
    """Export the store's current entries to a new Parquet table."""
    Store.existing(spark, store).entries().write.parquet(output)


def export_corpus(spark: SparkSession, store: str, output: str) -> None:
    """Export stored sentences to a new Parquet table with the schema expected by fit and the translation jobs."""
    documents_to_corpus(
        stored(valid_documents(Store.existing(spark, store).entries()))
    ).write.parquet(output)


def export_table(spark: SparkSession, source: str, table: str, output: str) -> None:
    """Export a job output table or store table, such as 'matches' or 'rejected_files', as plain Parquet."""
    Journal(spark, source).read(table).write.parquet(output)


def get(spark: SparkSession, store: str, key: str) -> None:
    """Look up an entry by key and print its body."""
    entry = Store.existing(spark, store).get(key).first()
    print(f"The store has no key {key!r}." if entry is None else entry.body)


def apply_writes(spark: SparkSession, writes: str, store: str) -> None:
    """Replay a log of set, add and incr writes against the store, applying each exactly once."""
    write_jobs.replay_writes(
        Store(spark, store), tables.STORE_WRITES.read_path(spark, writes)
    )


def copy_documents(spark: SparkSession, source: str, store: str) -> None:
    """Copy all documents from the source store to the target store, preserving their keys."""
    write_jobs.copy_documents(
        Store.existing(spark, source).entries(), Store(spark, store)
    )


def check_store(
    spark: SparkSession, store: str, output: str, strict: bool = False
) -> None:
    """Validate stored documents and write those that fail to decode to the 'rejected_documents' table."""
    maintenance.validate_documents(
        Store.existing(spark, store).entries(), Journal(spark, output), strict
    )


def repair_ids(spark: SparkSession, store: str) -> None:
    """Assign new IDs to stored sentences with missing or duplicate IDs."""
    maintenance.repair_sentence_ids(Store.existing(spark, store))


def set_titles(spark: SparkSession, files: str, store: str) -> None:
    """Set each stored document's title to the heading of its latest topic file."""
    maintenance.set_titles(
        Store.existing(spark, store), tables.TOPIC_FILES.read_path(spark, files)
    )


def prune_lists(spark: SparkSession, store: str) -> None:
    """Prune deleted or superseded sentences from the similarity lists."""
    maintenance.prune_similarity_lists(Store.existing(spark, store))


def compact(spark: SparkSession, store: str) -> None:
    """Compact and sort each table in a store or streaming output to restore lookup performance."""
    Store.existing(spark, store).compact()


def stream_topics(
    spark: SparkSession,
    inbox: str,
    store: str,
    checkpoint: str,
    language: str = SOURCE_LANGUAGE,
    interval: str | None = None,
) -> None:
    """Load topic files into the store as they arrive."""
    files = tables.TOPIC_FILES.read_stream(spark, inbox)
    store_streams.stream_topics(
        files, store, checkpoint, language, interval
    ).awaitTermination()


def stream_writes(
    spark: SparkSession,
    inbox: str,
    store: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Apply a stream of set writes to the store, handling late and duplicate records."""
    writes = tables.STORE_WRITES.read_stream(spark, inbox)
    store_streams.stream_writes(writes, store, checkpoint, interval).awaitTermination()


def stream_matches(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append the best match for each incoming sentence to the 'answers' table."""
    requests = tables.MATCH_REQUESTS.read_stream(spark, inbox)
    matcher = models.load_matcher(Journal(spark, model))
    request_streams.stream_matches(
        requests, matcher, output, checkpoint, interval
    ).awaitTermination()


def stream_coverage(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain daily out-of-vocabulary statistics for incoming text in the 'days' table."""
    requests = tables.MATCH_REQUESTS.read_stream(spark, inbox)
    term_model = models.load_term_model(Journal(spark, model))
    request_streams.stream_coverage(
        requests, term_model, output, checkpoint, interval
    ).awaitTermination()


def stream_frequencies(
    spark: SparkSession,
    inbox: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Count incoming sentences per term and append the updated totals to the 'frequencies' table."""
    sentences = tables.CORPUS_SENTENCES.read_stream(spark, inbox)
    frequencies.stream_frequencies(
        sentences, output, checkpoint, interval
    ).awaitTermination()


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a built-in query and write the result to a new Parquet table, or preview it if no output is given."""
    result = find_query(name)(spark, data)
    if output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(output)
