"""Jobs that load topic files into the document store.

Documents, the sentence counter, rejected files and a ledger of processed files are written in one atomic
commit. An interrupted run therefore leaves no partial state, and a rerun skips files already in the ledger.
Loaders can run concurrently: on a commit conflict, a loader retries against the latest committed state.
"""

import time
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    greatest,
    lit,
    md5,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from phraseloom.functions.columns import newest_first_uuid, coalesce_zero
from phraseloom.functions.languages import (
    SOURCE_LANGUAGE,
    upsert_texts,
    get_language_text,
)
from phraseloom.functions.markup import DITA, MarkupVocabulary
from phraseloom.operators import alignment, segmentation
from phraseloom.operators.documents import (
    SENTENCE_COUNTER,
    parse_body_sentences,
    build_document_body,
)
from phraseloom.operators.ordering import number_rows
from phraseloom.operators.versions import DELIVERY_ORDER, classify_deliveries
from phraseloom.session import materialize, observe_metrics, stored
from phraseloom.sources.journal import CommitConflictError, Journal
from phraseloom.sources.store import Store

LEDGER_SCHEMA = (
    "file_id bigint, uri string, modified_at timestamp, md5 string, "
    "action string, stored_file_id bigint, doc_key string"
)
_SAVED_SCHEMA = "doc_key string, modified_at timestamp, file_id bigint, versions bigint"


def validate_topics(files: DataFrame, output: Journal) -> DataFrame:
    """Return ``(file_id, uri, status, reason)`` for each file and write unparsable files to ``rejected_files``."""
    validated = segmentation.check_topics(files)
    output.replace(
        "validate-topics", {"rejected_files": segmentation.filter_unparsable(validated)}
    )
    return validated.select("file_id", "uri", "status", "reason")


def load_topics(
    files: DataFrame,
    store: Store,
    language: str = SOURCE_LANGUAGE,
    only_changed: bool = False,
    vocabulary: MarkupVocabulary = DITA,
) -> None:
    """Load each unprocessed, parsable file as a new document, storing its texts under ``language``.

    Sentence ids continue from the store's counter, in ``file_id`` order. With ``only_changed``,
    a file is skipped if its MD5 matches that of the previous file with the same uri.
    """
    _retry_on_conflict(
        store, lambda: _load(files, store, language, only_changed, vocabulary)
    )


def load_found_topics(
    files: DataFrame,
    store: Store,
    language: str = SOURCE_LANGUAGE,
    only_changed: bool = False,
) -> None:
    """Like :func:`load_topics`, for files whose ``file_id`` is only a hash, such as those read from a folder.

    Files are identified by ``uri``, ``modified_at`` and ``md5``. A file whose id collides is assigned a new one.
    """
    _retry_on_conflict(
        store,
        lambda: _load(
            _resolve_new_file_ids(files, store), store, language, only_changed, DITA
        ),
    )


def load_translated_topics(files: DataFrame, store: Store) -> None:
    """Load the latest source file per uri, unless already loaded, merging in sentences from its translated files.

    Translations with no matching source sentence are written to ``unplaced_translations`` with a reason.
    Stored documents are never updated, so translations that arrive after their source also go to that table.
    """
    validated = _validate_with_checksums(files)
    topics = alignment.segment_localised_files(validated)
    translations, unmatched = alignment.align_translations(
        alignment.pair_segmented_files(topics)
    )
    sources = alignment.with_translations(
        topics.where(col("lang") == SOURCE_LANGUAGE), translations
    )

    def build_language_map(sentence: Column) -> Column:
        return upsert_texts(
            _single_language_map(SOURCE_LANGUAGE, sentence), sentence["translations"]
        )

    def load() -> None:
        ledger = delivery_ledger(store, validated.select("file_id"))
        new_topics, new_files = (
            df.join(ledger, "file_id", "left_anti") for df in (sources, validated)
        )
        new_topics = stored(new_topics)
        file_actions = _mark_as_new(new_files.join(new_topics, "file_id", "left_semi"))
        already_merged = store.read(
            "merged_files", "file_id bigint", near=topics.select("file_id")
        )
        late_files = topics.join(new_topics, "topic_path", "left_anti").join(
            already_merged, "file_id", "left_anti"
        )
        late_texts = translations.join(late_files, ["topic_path", "lang"], "left_semi")
        reports = {
            "merged_files": topics.join(new_topics, "topic_path", "left_semi").select(
                "file_id"
            ),
            "unplaced_translations": unmatched.union(
                late_texts.select("*", lit("its source was loaded before"))
            ),
        }
        _commit_topics(
            store,
            new_files,
            file_actions,
            new_topics,
            build_language_map,
            whole=["unplaced_translations"],
            **reports,
        )

    _retry_on_conflict(store, load)


def delivery_ledger(store: Store, lookup_keys: DataFrame | None = None) -> DataFrame:
    """Return the ledger of processed files, with each file's ``action`` and, if it was loaded, its document key."""
    return store.read("deliveries", LEDGER_SCHEMA, lookup_keys)


def loaded_sentence_maps(store: Store) -> DataFrame:
    """Return the stored sentences of all loaded files as ``(file_id, ord, doc_key, uri, pos, sid, txt)``."""
    documents = store.entries().join(
        delivery_ledger(store).select("doc_key", "file_id", "uri"), "doc_key"
    )
    return documents.select(
        "*", posexplode(parse_body_sentences(col("body"))).alias("ord", "sentence")
    ).select(
        "file_id",
        "ord",
        "doc_key",
        "uri",
        "sentence.pos",
        col("sentence.id").alias("sid"),
        "sentence.txt",
    )


def loaded_sentences(store: Store, language: str = SOURCE_LANGUAGE) -> DataFrame:
    """Return :func:`loaded_sentence_maps` with the ``txt`` map replaced by the ``text`` in ``language``."""
    return (
        loaded_sentence_maps(store)
        .withColumn("text", get_language_text(col("txt"), language))
        .drop("txt")
    )


def save_topics_by_uri(
    files: DataFrame,
    store: Store,
    language: str = SOURCE_LANGUAGE,
    vocabulary: MarkupVocabulary = DITA,
) -> DataFrame:
    """Upsert the latest parsable file for each uri, keyed by uri, without assigning sentence ids.

    A late-arriving file never overwrites a newer one. Returns ``(doc_key, file_id, versions, texts)``
    for every uri saved by any run of this job, with the currently stored texts.
    """
    processed_ids = store.read(
        "offered_files", "file_id bigint", near=files.select("file_id")
    )
    validated = segmentation.check_topics(
        files.join(processed_ids, "file_id", "left_anti")
    )
    incoming = materialize(
        segmentation.filter_parsable(validated)
        .groupBy(col("uri").alias("doc_key"))
        .agg(F.max(struct(*DELIVERY_ORDER)).alias("newest"), count("*").alias("files"))
    )
    # For a new uri the stored fields are null. Nulls sort first, so the incoming file is selected.
    latest_version = greatest("newest", struct(*DELIVERY_ORDER))
    saved_files = materialize(
        incoming.join(
            store.read("saved_files", _SAVED_SCHEMA, incoming.select("doc_key")),
            "doc_key",
            "left",
        ).select(
            "doc_key",
            *(latest_version[name].alias(name) for name in DELIVERY_ORDER),
            (coalesce_zero("versions") + col("files")).alias("versions"),
        )
    )
    topics = segmentation.with_sentences(
        validated.join(saved_files, "file_id", "left_semi"), vocabulary
    )
    store.upsert(
        "save-topics",
        topics.select(
            col("uri").alias("doc_key"),
            _build_document_body(partial(_single_language_map, language)).alias("body"),
        ),
        keyed=["saved_files"],
        saved_files=saved_files,
        offered_files=validated.select("file_id"),
        rejected_files=segmentation.filter_unparsable(validated),
    )
    texts = transform(
        parse_body_sentences(col("body"))["txt"],
        lambda txt: get_language_text(txt, language),
    )
    documents = store.entries().join(
        store.read("saved_files", _SAVED_SCHEMA), "doc_key"
    )
    return documents.select("doc_key", "file_id", "versions", texts.alias("texts"))


def _retry_on_conflict(store: Store, job: Callable[[], None]) -> None:
    """Retry ``job`` on commit conflicts. Each conflict means another job committed, so retries cannot livelock."""
    while True:
        try:
            return job()
        except CommitConflictError:
            store.refresh()


def _load(
    files: DataFrame,
    store: Store,
    language: str,
    only_changed: bool,
    vocabulary: MarkupVocabulary,
) -> None:
    validated = _validate_with_checksums(
        files.join(
            delivery_ledger(store, files.select("file_id")), "file_id", "left_anti"
        )
    )
    if validated.isEmpty() and not store.get(SENTENCE_COUNTER).isEmpty():
        return
    to_load = segmentation.filter_parsable(validated)
    file_actions = _mark_as_new(to_load)
    if only_changed:
        history = (
            delivery_ledger(store, to_load.select("uri"))
            .where(col("action") != "rejected")
            .drop("doc_key")
        )
        file_actions = materialize(
            classify_deliveries(
                _select_file_metadata(to_load),
                history.join(to_load, "uri", "left_semi"),
            )
        )
        to_load = to_load.join(
            file_actions.where(col("stored_file_id") == col("file_id")),
            "file_id",
            "left_semi",
        )
    topics = segmentation.with_sentences(to_load, vocabulary).select(
        "file_id", "uri", "modified_at", "sentences"
    )
    _commit_topics(
        store,
        validated,
        file_actions,
        stored(topics),
        partial(_single_language_map, language),
    )


def _commit_topics(
    store: Store,
    validated: DataFrame,
    file_actions: DataFrame,
    topics: DataFrame,
    texts: Callable[[Column], Column],
    whole: Collection[str] = (),
    **reports: DataFrame,
) -> None:
    """Assign sentence ids and commit ``topics``, with ledger rows for ``file_actions`` and the rejected files.

    Documents in one load share a timestamp and the lowest key breaks the tie, so newer files get lower keys.
    """
    topics = store.with_unused_keys(
        topics, partial(newest_first_uuid, col("modified_at"), col("file_id"))
    )
    sizes = topics.select("file_id", size("sentences").alias("size"))
    first_sids, next_sid = number_rows(
        sizes,
        "first_sid",
        ["file_id"],
        store.counter(SENTENCE_COUNTER) + 1,
        col("size"),
    )
    documents = topics.join(first_sids, "file_id").select(
        "doc_key", _build_document_body(texts, col("first_sid")).alias("body")
    )

    rejected = _select_file_metadata(validated.where(col("status") != "ok")).withColumn(
        "action", lit("rejected")
    )
    ledger_rows = file_actions.join(
        topics.select("file_id", "doc_key"), "file_id", "left"
    )
    store.upsert(
        "load-topics",
        documents.union(store.counter_entry(SENTENCE_COUNTER, next_sid - 1)),
        whole=whole,
        deliveries=ledger_rows.unionByName(rejected, allowMissingColumns=True),
        rejected_files=segmentation.filter_unparsable(validated),
        **reports,
    )


def _resolve_new_file_ids(files: DataFrame, store: Store) -> DataFrame:
    ledger = delivery_ledger(store, files.select("uri"))
    files = stored(files.join(ledger, ["uri", "modified_at", "md5"], "left_anti"))
    while True:
        ids = files.select("file_id")
        id_counts = (
            ids.union(delivery_ledger(store, ids).select("file_id"))
            .groupBy("file_id")
            .count()
        )
        collisions, (collision_count,) = observe_metrics(
            id_counts.where(col("count") > 1), count("*")
        )
        if not collision_count:
            return files
        file_id = when(col("count").isNull(), col("file_id")).otherwise(
            xxhash64("file_id", "uri")
        )
        files = (
            files.join(collisions, "file_id", "left")
            .withColumn("file_id", file_id)
            .drop("count")
        )


def _validate_with_checksums(files: DataFrame) -> DataFrame:
    return segmentation.check_topics(files.withColumn("md5", md5("content")))


def _select_file_metadata(validated: DataFrame) -> DataFrame:
    return validated.select("file_id", "uri", "modified_at", "md5")


def _mark_as_new(validated: DataFrame) -> DataFrame:
    return _select_file_metadata(validated).withColumns(
        {"action": lit("new"), "stored_file_id": col("file_id")}
    )


def _single_language_map(language: str, sentence: Column) -> Column:
    return create_map(lit(language), sentence["text"])


def _build_document_body(
    texts: Callable[[Column], Column], first_sid: Column | None = None
) -> Column:
    """Build a document body from ``uri`` and ``sentences``, timestamped now. Without ``first_sid``, all ids are 0."""

    def to_sentence_struct(sentence: Column, index: Column) -> Column:
        sid = lit(0) if first_sid is None else first_sid + index
        return struct(
            sentence["pos"].alias("pos"), sid.alias("id"), texts(sentence).alias("txt")
        )

    now_ms = lit(time.time_ns() // 1_000_000)
    return build_document_body(
        col("uri"), transform("sentences", to_sentence_struct), now_ms, now_ms
    )
