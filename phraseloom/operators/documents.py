"""JSON encoding, validation and sentence extraction for stored documents.

A document body has the following structure::

    {"uri": ..., "title": ..., "sentences": [{"pos": 0, "id": 1, "txt": {"en": ...}}],
     "_type": "document", "_createdAt": <epoch ms>, "_updatedAt": <epoch ms>}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    count,
    forall,
    format_string,
    from_json,
    greatest,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    timestamp_micros,
    to_json,
    transform,
    transform_values,
    try_multiply,
    unix_millis,
    when,
)

from phraseloom.functions import json_text
from phraseloom.functions import json_values as J
from phraseloom.functions.columns import with_pushdown_barrier
from phraseloom.functions.languages import (
    SOURCE_LANGUAGE,
    get_language_text,
    drop_null_texts,
)
from phraseloom.operators.joins import lookup_join, materialize_lookup
from phraseloom.operators.ordering import number_rows, collect_sorted_lists

DOCUMENT_TYPE = "document"
SENTENCE_COUNTER = "sentenceId"
_SENTENCES_SCHEMA = "sentences array<struct<pos:int,id:bigint,txt:map<string,string>>>"


def build_document_body(
    uri: Column,
    sentences: Column,
    created_ms: Column,
    updated_ms: Column,
    title: Column | None = None,
) -> Column:
    """Build a document's JSON body from ``sentences`` of ``struct<pos, id, txt>``. The title defaults to the URI."""
    return to_json(
        struct(
            uri.alias("uri"),
            (uri if title is None else title).alias("title"),
            sentences.alias("sentences"),
            lit(DOCUMENT_TYPE).alias("_type"),
            created_ms.alias("_createdAt"),
            updated_ms.alias("_updatedAt"),
        )
    )


def parse_body_sentences(body: Column) -> Column:
    """Parse ``sentences`` from the output of :func:`build_document_body`. Use :func:`decode_documents` for other bodies."""
    return from_json(body, _SENTENCES_SCHEMA, {"mode": "FAILFAST"})["sentences"]


def encode_documents(corpus: DataFrame) -> DataFrame:
    """Aggregate sentence rows into ``(doc_id, sentence_count, body)``.

    The created and updated timestamps are each document's earliest and latest ``loaded_at``.
    """
    rows = corpus.select(
        "doc_id",
        "pos",
        col("sid").alias("id"),
        map_entries(drop_null_texts(col("txt"))).alias("txt"),
    )
    headers = corpus.groupBy("doc_id").agg(
        F.min("uri").alias("uri"),
        unix_millis(F.min("loaded_at")).alias("created_ms"),
        unix_millis(F.max("loaded_at")).alias("updated_ms"),
    )
    sentences = transform(
        "rows", lambda row: row.withField("txt", map_from_entries(row["txt"]))
    )
    body = build_document_body(
        col("uri"), sentences, col("created_ms"), col("updated_ms")
    )
    nested = collect_sorted_lists(rows, "rows", ["doc_id"], ["pos", "id"]).join(
        headers, "doc_id"
    )
    return nested.select(
        "doc_id", size("rows").alias("sentence_count"), body.alias("body")
    )


def filter_by_type(entries: DataFrame, entry_type: str) -> DataFrame:
    """Return the entries that are JSON objects with the given ``_type``, with their parsed ``json``.

    Bodies that contain neither the quoted type name nor an escape sequence can't match and are skipped before parsing.
    """
    is_candidate = col("body").contains(f'"{entry_type}"') | col("body").contains("\\")
    return J.with_parsed_json(entries.where(is_candidate)).where(
        J.string_at(col("json"), "$._type") == entry_type
    )


def select_documents(entries: DataFrame) -> DataFrame:
    """Return all entries of the document type, valid or not, with their ``uri`` if it is a string."""
    return (
        filter_by_type(entries, DOCUMENT_TYPE)
        .withColumn("uri", J.string_at(col("json"), "$.uri"))
        .drop("json")
    )


def decode_documents(entries: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status`` and, for valid documents, ``uri``, ``title``, ``created_ms``, ``updated_ms`` and ``sentences``.

    ``status`` is the first match among ``not_json``, ``other`` (not a document), ``bad_header``,
    ``bad_sentences`` and ``valid``. If ``strict``, entries matching :func:`is_malformed` raise an error.
    """
    json = col("json")
    header = {
        "uri": J.string_at(json, "$.uri"),
        "title": J.string_at(json, "$.title"),
        "created_ms": J.integer_at(json, "$._createdAt"),
        "updated_ms": J.integer_at(json, "$._updatedAt"),
    }
    fields = {
        **header,
        "sentences": transform(J.elements_at(json, "$.sentences"), _decode_sentence),
    }
    is_document = J.string_at(json, "$._type") == DOCUMENT_TYPE
    decoded = when(
        is_document, struct(*(value.alias(name) for name, value in fields.items()))
    )

    document = col("document")
    status = (
        when(json.isNull(), "not_json")
        .when(document.isNull(), "other")
        .when(greatest(*(document[name].isNull() for name in header)), "bad_header")
        .when(forall(document["sentences"], _is_complete), "valid")
        .otherwise("bad_sentences")
    )
    validated = (
        J.with_parsed_json(entries)
        .withColumn("document", with_pushdown_barrier(decoded))
        .withColumn("status", status)
    )
    if strict:
        decode_error = raise_error(
            format_string("Entry %s does not decode: %s", "doc_key", "status")
        )
        validated = validated.where(when(is_malformed(), decode_error).otherwise(True))
    valid_fields = (
        when(col("status") == "valid", document[name]).alias(name) for name in fields
    )
    return validated.select(*entries.columns, "status", *valid_fields)


def is_malformed() -> Column:
    """Return a predicate for :func:`decode_documents` rows to quarantine: status is neither ``valid`` nor ``other``."""
    return ~col("status").isin("valid", "other")


def valid_documents(entries: DataFrame) -> DataFrame:
    """Decode entries and return the valid documents without their raw bodies."""
    return (
        decode_documents(entries).where(col("status") == "valid").drop("body", "status")
    )


def explode_document_sentences(
    documents: DataFrame, language: str = SOURCE_LANGUAGE
) -> DataFrame:
    """Explode decoded ``documents`` into one row per sentence. The input is scanned twice.

    The columns are ``(doc_key, ord, uri, pos, sid, text, langs, status)``. ``status`` is the first match among
    ``unassigned`` (ID below 1), ``repeated_id`` (ID used by an earlier sentence, by ``doc_key`` and ``ord``),
    ``no_english`` (no text in ``language``) and ``usable``. IDs are unique among usable sentences.
    """
    rows = documents.select(
        "doc_key", "uri", posexplode("sentences").alias("ord", "sentence")
    ).select(
        "doc_key",
        "ord",
        "uri",
        "sentence.pos",
        col("sentence.id").alias("sid"),
        get_language_text(col("sentence.txt"), language).alias("text"),
        sort_array(map_keys("sentence.txt")).alias("langs"),
    )
    duplicate_ids = materialize_lookup(
        rows.where(col("sid") >= 1)
        .groupBy("sid")
        .agg(F.min(struct("doc_key", "ord")).alias("owner"), count("*").alias("claims"))
        .where(col("claims") > 1)
        .select(
            "sid",
            col("owner.doc_key").alias("owner_key"),
            col("owner.ord").alias("owner_ord"),
        )
    )
    status = (
        when(col("sid") < 1, "unassigned")
        .when(
            (col("doc_key") != col("owner_key")) | (col("ord") != col("owner_ord")),
            "repeated_id",
        )
        .when(col("text").isNull(), "no_english")
        .otherwise("usable")
    )
    return lookup_join(rows, duplicate_ids, ["sid"], "left").select(
        *rows.columns, status.alias("status")
    )


def filter_valid_sentences(rows: DataFrame) -> DataFrame:
    """Keep the ``usable`` rows from :func:`explode_document_sentences`, which have text and a unique ID."""
    return rows.where(col("status") == "usable")


def documents_to_corpus(documents: DataFrame) -> DataFrame:
    """Flatten documents into the corpus schema, reversing :func:`encode_documents`.

    Sentences with an unassigned or already used ID are dropped. Documents are numbered oldest first, so the
    latest version of each URI (see :func:`latest_versions`) has its highest ``doc_id``.
    """
    sort_keys = documents.select("doc_key", bitwise_not("updated_ms").alias("age"))
    recency_ranks, document_count = number_rows(
        sort_keys, "newer_documents", ["age", "doc_key"]
    )
    valid_id_rows = explode_document_sentences(documents).where(
        col("status").isin("usable", "no_english")
    )
    return (
        documents.join(recency_ranks, "doc_key")
        .select("*", posexplode("sentences").alias("ord", "sentence"))
        .join(valid_id_rows, ["doc_key", "ord"], "left_semi")
        .select(
            col("sentence.id").alias("sid"),
            (document_count - col("newer_documents")).alias("doc_id"),
            "uri",
            "sentence.pos",
            "sentence.txt",
            lit(None).cast("string").alias("guide"),
            timestamp_micros(try_multiply("updated_ms", lit(1000))).alias("loaded_at"),
        )
    )


def latest_versions(documents: DataFrame) -> DataFrame:
    """Return the latest version and the number of ``versions`` for each ``uri`` in valid ``documents``.

    Ties are broken by the lowest ``doc_key``.
    """
    updated_desc = bitwise_not("updated_ms")
    version = struct(
        updated_desc, "doc_key", "updated_ms", size("sentences").alias("sentence_count")
    )
    latest = documents.groupBy("uri").agg(
        F.min(version).alias("newest"), count("*").alias("versions")
    )
    return latest.select(
        "uri",
        "newest.doc_key",
        "newest.updated_ms",
        "newest.sentence_count",
        "versions",
    )


def filter_to_latest_versions(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Keep the ``rows`` whose ``doc_key`` is the latest version of its URI."""
    return lookup_join(
        rows, latest_versions(documents).select("doc_key"), ["doc_key"], "left_semi"
    )


def with_sentence_ids(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``(doc_key, ord, new_sid)`` ID ``changes`` and return the affected entries, preserving all other content."""
    new_ids = changes.groupBy("doc_key").agg(
        collect_list(array("ord", "new_sid")).alias("new_ids")
    )
    return entries.join(new_ids, "doc_key").select(
        "doc_key",
        J.apply_text_edit(_replace_sentence_ids, "body", "new_ids").alias("body"),
    )


def with_title(body: Column, title: Column) -> Column:
    """Replace the title in a valid document body, preserving all other content."""
    return J.apply_text_edit(_replace_title, body, J.quote_json_string(title))


def _replace_sentence_ids(body: str, new_ids: list[list[int]]) -> str:
    sentence_spans = json_text.find_element_spans(
        body, json_text.find_member_span(body, "sentences").start
    )
    return json_text.replace_spans(
        body,
        [
            (
                json_text.find_member_span(body, "id", sentence_spans[index].start),
                str(sid),
            )
            for index, sid in new_ids
        ],
    )


def _replace_title(body: str, quoted_title: str) -> str:
    return json_text.replace_spans(
        body, [(json_text.find_member_span(body, "title"), quoted_title)]
    )


def _decode_sentence(json: Column) -> Column:
    return struct(
        J.integer_at(json, "$.pos", "int").alias("pos"),
        J.integer_at(json, "$.id").alias("id"),
        transform_values(
            J.members_at(json, "$.txt"), lambda _, text: J.string_at(text)
        ).alias("txt"),
    )


def _is_complete(sentence: Column) -> Column:
    has_only_strings = forall(map_values(sentence["txt"]), isnotnull).eqNullSafe(True)
    return sentence["pos"].isNotNull() & sentence["id"].isNotNull() & has_only_strings
