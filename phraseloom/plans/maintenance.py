"""Jobs that validate and repair a store and export documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_size, col, explode, when

from phraseloom.operators import documents, segmentation, similarity_lists, trees
from phraseloom.operators.entries import filter_requested
from phraseloom.operators.joins import lookup_join, materialize_lookup
from phraseloom.operators.ordering import number_rows
from phraseloom.session import materialize, stored
from phraseloom.sources.journal import Journal
from phraseloom.sources.store import ENTRIES, Store


def validate_documents(
    entries: DataFrame, output: Journal, strict: bool = False
) -> DataFrame:
    """Validate every entry against the document schema and return ``(doc_key, status, sentence_count)``.

    Malformed entries are written to ``rejected_documents``. With ``strict``, the first one fails the job.
    """
    validated = materialize(
        documents.decode_documents(entries, strict).select(
            "doc_key",
            when(documents.is_malformed(), col("body")).alias("body"),
            "status",
            array_size("sentences").alias("sentence_count"),
        )
    )
    rejected = validated.where(documents.is_malformed()).drop("sentence_count")
    output.replace("validate-documents", {"rejected_documents": rejected})
    return validated.drop("body")


def repair_sentence_ids(store: Store) -> DataFrame:
    """Replace unassigned or duplicate sentence ids with new ids above both the counter and all ids in use.

    Returns ``(doc_key, ord, old_sid, new_sid, reason)`` for each repaired sentence.
    """
    valid_docs = stored(documents.valid_documents(store.entries()))
    max_sid = valid_docs.agg(F.max(array_max("sentences.id"))).first()[0] or 0
    invalid_ids = documents.explode_document_sentences(valid_docs).where(
        col("status").isin("unassigned", "repeated_id")
    )
    invalid_ids = invalid_ids.select(
        "doc_key", "ord", col("sid").alias("old_sid"), col("status").alias("reason")
    )
    first_sid = max(0, max_sid, store.counter(documents.SENTENCE_COUNTER)) + 1
    repairs, next_sid = number_rows(
        invalid_ids, "new_sid", ["doc_key", "ord"], first_sid
    )
    repaired_docs = documents.with_sentence_ids(
        filter_requested(store.entries(), repairs), repairs
    )
    return store.upsert(
        "repair-ids",
        repaired_docs.union(
            store.counter_entry(documents.SENTENCE_COUNTER, next_sid - 1)
        ),
        repaired_ids=repairs.select("doc_key", "ord", "old_sid", "new_sid", "reason"),
    )["repaired_ids"]


def prune_similarity_lists(store: Store) -> DataFrame:
    """Delete the similarity lists of stale sentences and remove those sentences from all other lists.

    A sentence is stale if it is not in the latest version of any uri. Returns ``(doc_key, action, kept_ids)`` per list.
    """
    valid_docs = stored(documents.valid_documents(store.entries()))
    active_sids = documents.filter_to_latest_versions(valid_docs, valid_docs).select(
        explode("sentences.id").alias("sid")
    )
    pruned_lists = materialize(
        similarity_lists.prune_lists(store.entries(), active_sids.where(col("sid") > 0))
    )
    changes = pruned_lists.where(col("action") != "kept")
    return store.upsert("prune-lists", changes, pruned_lists=pruned_lists.drop("body"))[
        "pruned_lists"
    ]


def set_titles(store: Store, files: DataFrame) -> DataFrame:
    """Set each valid document's title to the heading of the latest parsable file with the same uri.

    Returns ``(doc_key, uri, file_id, title)`` per valid document, read back from the store. If no file
    matches, ``file_id`` is null and the document is left unchanged.
    """
    latest_files = stored(
        segmentation.get_latest_files(segmentation.check_topics(files))
    )
    titles = materialize_lookup(
        segmentation.extract_headings(latest_files).join(
            latest_files.select("file_id", "uri"), "file_id"
        )
    )
    valid_docs = documents.decode_documents(store.entries()).where(
        col("status") == "valid"
    )
    outdated_docs = lookup_join(valid_docs, titles, ["uri"]).where(
        col("title") != col("heading")
    )
    store.upsert(
        "set-titles",
        outdated_docs.withColumn(
            "body", documents.with_title(col("body"), col("heading"))
        ),
    )
    current_docs = lookup_join(
        documents.valid_documents(store.entries()), titles, ["uri"], "left"
    )
    return current_docs.select("doc_key", "uri", "file_id", "title")


def save_trees(nodes: DataFrame, store: Store) -> DataFrame:
    """Nest node rows into recursive records, upsert them and read back ``(doc_key, node_count, max_depth, body)``."""
    nested = stored(trees.nest_trees(nodes))
    return nested.drop("body").join(
        store.upsert("save-trees", nested)[ENTRIES], "doc_key"
    )


def export_documents(corpus: DataFrame, output_dir: str) -> DataFrame:
    """Write the corpus documents as JSON Lines to a new ``output_dir``; return ``(doc_id, sentence_count, body)``."""
    encoded = materialize(documents.encode_documents(corpus))
    encoded.select("body").write.text(output_dir)
    return encoded
