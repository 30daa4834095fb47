"""Similarity lists, stored under ``sim::<sentence id>`` so that an editor can fetch them by key.

Each body has the form ``{"_type": "sim", "sims": [{"id": "17", "sim": 0.5}]}``, with the best match last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    posexplode,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from phraseloom.functions import json_text
from phraseloom.functions import json_values as J
from phraseloom.functions.columns import (
    with_pushdown_barrier,
    coalesce_array,
    collect_sorted_structs,
)
from phraseloom.operators.documents import filter_by_type
from phraseloom.operators.entries import filter_requested
from phraseloom.operators.joins import lookup_join
from phraseloom.session import materialize, stored

LIST_TYPE = "sim"
KEY_PREFIX = "sim::"
LIST_SCHEMA = "sims array<struct<id:string,sim:double>>"


def list_key(sid: Column | str) -> Column:
    """Build the document key for a sentence's similarity list."""
    return concat_ws("", lit(KEY_PREFIX), sid)


def sid_from_list_key(doc_key: Column | str) -> Column:
    """Strip the prefix from a list key and return the sentence id as a string."""
    return substr(doc_key, lit(len(KEY_PREFIX) + 1))


def encode_lists(matches: DataFrame) -> DataFrame:
    """Encode ``(sid, rank, similar_sid, sim)`` as ``(sid, doc_key, body, partner_ids)``, with ids ordered best first."""
    ranked = col("ranked")
    elements = transform(
        reverse(ranked),
        lambda m: struct(
            m["similar_sid"].cast("string").alias("id"), m["sim"].alias("sim")
        ),
    )
    body = to_json(struct(lit(LIST_TYPE).alias("_type"), elements.alias("sims")))
    lists = matches.groupBy("sid").agg(
        collect_sorted_structs("rank", "similar_sid", "sim").alias("ranked")
    )
    return lists.select(
        "sid",
        list_key("sid").alias("doc_key"),
        body.alias("body"),
        ranked["similar_sid"].alias("partner_ids"),
    )


def decode_lists(entries: DataFrame) -> DataFrame:
    """Decode :func:`encode_lists` output to ``(doc_key, place, rank, similar_id, sim)``; the last element has rank 1."""
    sims = from_json("body", LIST_SCHEMA, {"mode": "FAILFAST"})["sims"]
    return _explode_ranked_elements(
        entries.withColumn("elements", with_pushdown_barrier(sims)),
        col("element.id"),
        col("element.sim"),
    )


def list_elements(entries: DataFrame) -> DataFrame:
    """Like :func:`decode_lists`, but skip entries of other types and return null for fields of the wrong type."""
    return _explode_ranked_elements(
        _parse_list_entries(entries),
        J.string_at(col("element"), "$.id"),
        J.number_at(col("element"), "$.sim"),
    )


def lookup_lists(
    entries: DataFrame, requests: DataFrame, sentences: DataFrame
) -> DataFrame:
    """Look up the list for each distinct request, enriching its matches with ``uri`` and ``text`` from ``sentences``."""
    sentence_lookup = sentences.select(
        col("sid").cast("string").alias("similar_id"), "uri", "text"
    )
    lists = lookup_join(
        list_elements(filter_requested(entries, requests)),
        sentence_lookup,
        ["similar_id"],
        "left",
    )
    results = lookup_join(
        requests.select("request_id", "doc_key").distinct(), lists, ["doc_key"]
    )
    return results.select(
        "request_id", "rank", "doc_key", "similar_id", "sim", "uri", "text"
    )


def prune_lists(entries: DataFrame, active_sids: DataFrame) -> DataFrame:
    """Prune lists against the ``sid`` column of ``active_sids``, returning ``(doc_key, action, kept_ids, body)``.

    ``action`` is ``kept``, ``trimmed`` or ``deleted``; ``body`` is the updated body of a trimmed list, otherwise null.
    """
    active_ids = materialize(
        active_sids.select(col("sid").cast("string").alias("id")).distinct()
    )
    ids = transform("elements", lambda element: J.string_at(element, "$.id")).alias(
        "ids"
    )
    lists = stored(
        _parse_list_entries(
            entries.where(col("doc_key").startswith(KEY_PREFIX))
        ).select("doc_key", "body", ids)
    )
    active_lists = lists.join(
        active_ids, sid_from_list_key("doc_key") == col("id"), "left_semi"
    )
    elements = active_lists.select("doc_key", posexplode("ids").alias("place", "id"))
    retained_by_list = (
        lookup_join(elements, active_ids, ["id"], "left_semi")
        .groupBy("doc_key")
        .agg(collect_sorted_structs("place", "id"))
    )

    retained_elements = col("kept")
    action = (
        when(retained_elements.isNull(), "deleted")
        .when(size(retained_elements) == size("ids"), "kept")
        .otherwise("trimmed")
    )
    return lists.join(
        retained_by_list.toDF("doc_key", "kept"), "doc_key", "left"
    ).select(
        "doc_key",
        action.alias("action"),
        coalesce_array(retained_elements["id"]).alias("kept_ids"),
        J.apply_text_edit(
            _trim_list_body,
            when(action == "trimmed", col("body")),
            retained_elements["place"],
        ).alias("body"),
    )


def find_changed_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the sentences whose matches differ between two :func:`encode_lists` outputs, ignoring scores."""
    joined = old_lists.select("sid", col("partner_ids").alias("old_ids")).join(
        new_lists.select("sid", col("partner_ids").alias("new_ids")), "sid", "full"
    )
    old_ids = col("old_ids")
    new_ids = col("new_ids")
    change = (
        when(old_ids.isNull(), "added")
        .when(new_ids.isNull(), "removed")
        .otherwise("changed")
    )
    return joined.where(~old_ids.eqNullSafe(new_ids)).select(
        "sid",
        change.alias("change"),
        coalesce_array(old_ids).alias("old_ids"),
        coalesce_array(new_ids).alias("new_ids"),
    )


def _trim_list_body(body: str, kept_places: list[int]) -> str:
    sims_span = json_text.find_member_span(body, "sims")
    element_spans = json_text.find_element_spans(body, sims_span.start)
    return json_text.replace_spans(
        body,
        [
            (
                sims_span,
                f"[{','.join(body[element_spans[index]] for index in kept_places)}]",
            )
        ],
    )


def _parse_list_entries(entries: DataFrame) -> DataFrame:
    return filter_by_type(entries, LIST_TYPE).withColumn(
        "elements", J.elements_at(col("json"), "$.sims")
    )


def _explode_ranked_elements(
    lists: DataFrame, similar_id: Column, sim: Column
) -> DataFrame:
    length = size("elements").alias("length")
    elements = lists.select(
        "doc_key", length, posexplode("elements").alias("place", "element")
    )
    rank = (col("length") - col("place")).alias("rank")
    return elements.select(
        "doc_key", "place", rank, similar_id.alias("similar_id"), sim.alias("sim")
    )
