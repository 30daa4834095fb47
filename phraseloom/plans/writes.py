"""Jobs that apply batches of writes to a store and copy documents.

Each job makes a single commit. Invalid writes go to the ``rejected_writes`` table with their ``problem``.
Jobs that are not naturally idempotent record processed inputs in the same commit and skip them on reruns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    sha2,
    size,
    struct,
    when,
)

from phraseloom.functions import json_values as J
from phraseloom.functions.columns import name_based_uuid
from phraseloom.operators import writes as ops
from phraseloom.operators.documents import select_documents
from phraseloom.operators.entries import filter_requested, with_shape
from phraseloom.session import materialize, observe_metrics, stored
from phraseloom.sources.store import ENTRIES, Store

_APPLIED_COLUMNS = ("doc_key", *ops.WRITE_ORDER, "op", "body", "amount")
_REPLAYED_SCHEMA = "doc_key string, last_write_id bigint, newest struct<written_at:timestamp,write_id:bigint>"


def upsert_entries(store: Store, writes: DataFrame) -> DataFrame:
    """Apply ``set`` writes with last-write-wins semantics. Returns ``(doc_key, action, write_id)`` per written key."""
    validated = ops.validate_writes(writes, "set")
    latest_writes = materialize(ops.get_latest_writes(ops.filter_valid(validated)))
    action = when(col("existed"), "replaced").otherwise("inserted")
    with_metadata = ops.join_stored_metadata(
        latest_writes, store.entries(near=latest_writes)
    )
    results = with_metadata.select("doc_key", action.alias("action"), "write_id")
    return store.upsert(
        "upsert",
        latest_writes,
        upserts=results,
        rejected_writes=ops.filter_rejected(validated),
    )["upserts"]


def insert_absent_entries(store: Store, writes: DataFrame) -> DataFrame:
    """Apply ``add`` writes, inserting the earliest write for each key that does not exist yet.

    Returns, per requested key, the ``write_id`` that inserted it (or null) and the number of ``refused`` writes.
    """
    validated = ops.validate_writes(writes, "add")
    earliest_writes = ops.get_earliest_writes(ops.filter_valid(validated).distinct())
    earliest_writes = materialize(
        ops.join_stored_metadata(earliest_writes, store.entries(near=validated))
    )
    is_new = ~col("existed")
    results = earliest_writes.select(
        "doc_key",
        when(is_new, col("write_id")).alias("write_id"),
        (col("writes") - is_new.cast("int")).alias("refused"),
    )
    return store.upsert(
        "insert",
        earliest_writes.where(is_new),
        inserts=results,
        rejected_writes=ops.filter_rejected(validated),
    )["inserts"]


def save_json_entries(store: Store, writes: DataFrame) -> DataFrame:
    """Apply ``set`` writes whose body is a JSON object or array.

    Returns ``(doc_key, body, shape, members, replaced)`` per written key, read back from the store.
    """
    is_container = col("shape").isin("object", "array")
    problem = coalesce("problem", when(~is_container, "not an object or array"))
    parsed = with_shape(ops.validate_writes(writes, "set"))
    validated = materialize(parsed.withColumn("problem", problem).drop("json", "shape"))
    latest_writes = ops.get_latest_writes(ops.filter_valid(validated))
    with_metadata = ops.join_stored_metadata(
        latest_writes, store.entries(near=validated)
    )
    results = with_metadata.select("doc_key", col("existed").alias("replaced"))
    written_tables = store.upsert(
        "save-json",
        latest_writes,
        saved_keys=results,
        rejected_writes=ops.filter_rejected(validated),
    )
    member_count = coalesce(
        array_size(J.elements_at(col("json"))), size(J.members_at(col("json")))
    )
    saved_entries = with_shape(
        written_tables[ENTRIES].join(written_tables["saved_keys"], "doc_key")
    )
    return saved_entries.select(
        "doc_key", "body", "shape", member_count.alias("members"), "replaced"
    )


def issue_counter_values(store: Store, writes: DataFrame) -> DataFrame:
    """Apply unprocessed ``incr`` writes, initializing missing counters to 0.

    Returns ``(write_id, doc_key, new_value)`` for every increment processed by any run of this job.
    """
    validated = materialize(
        _filter_new_writes(ops.validate_writes(writes, "incr"), store)
    )
    issued_values = materialize(
        ops.counter_values(store.entries(near=validated), ops.filter_valid(validated))
    )
    updates = issued_values.where(col("new_value").isNotNull()).withColumn(
        "body", col("new_value").cast("string")
    )
    store.upsert(
        "increment",
        ops.get_latest_writes(updates),
        issued_values=issued_values.select("write_id", "doc_key", "new_value"),
        seen_writes=validated.select("write_id"),
        rejected_writes=ops.filter_rejected(validated),
    )
    return store.read(
        "issued_values", "write_id bigint, doc_key string, new_value bigint"
    )


def replay_writes(store: Store, writes: DataFrame) -> DataFrame:
    """Apply unprocessed ``set``, ``add`` and ``incr`` writes as if they ran sequentially.

    If a write is older than one already applied to its key, the key is recomputed from its original body
    and its full write history. The result is therefore independent of how the log is split into batches.
    Returns the ``last_write_id`` that took effect for every key written by any run of this job.
    """
    validated = stored(_filter_new_writes(ops.validate_writes(writes), store))
    valid_writes = ops.filter_valid(validated).select(*_APPLIED_COLUMNS)
    sort_key = struct(*ops.WRITE_ORDER)
    entries = store.entries(near=valid_writes)
    key_state, (late_key_count,) = observe_metrics(
        valid_writes.groupBy("doc_key")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .join(
            store.read(
                "replayed_keys", _REPLAYED_SCHEMA, valid_writes.select("doc_key")
            ),
            "doc_key",
            "left",
        )
        .withColumn("is_late", col("first") < col("newest")),
        count_if("is_late"),
    )
    base_entries, write_log = entries, valid_writes
    if late_key_count:
        late_keys = key_state.where("is_late").select("doc_key")
        originals, history = (
            store.read(name, near=late_keys).join(late_keys, "doc_key", "left_semi")
            for name in ("original_entries", "applied_writes")
        )
        base_entries = entries.join(late_keys, "doc_key", "left_anti").unionByName(
            originals
        )
        write_log = valid_writes.unionByName(history)
    results = materialize(ops.replay(base_entries, write_log))

    replayed = key_state.withColumnRenamed("last_write_id", "earlier_id").join(
        results, "doc_key", "left"
    )
    store.upsert(
        "replay",
        results,
        keyed=["replayed_keys"],
        replayed_keys=replayed.select(
            "doc_key",
            coalesce("last_write_id", "earlier_id").alias("last_write_id"),
            greatest("last", "newest").alias("newest"),
        ),
        original_entries=entries.join(
            key_state.where(col("newest").isNull()), "doc_key", "left_semi"
        ),
        applied_writes=valid_writes,
        seen_writes=validated.select("write_id"),
        rejected_writes=ops.filter_rejected(validated),
    )
    return store.read("replayed_keys", _REPLAYED_SCHEMA).drop("newest").dropna()


def copy_documents(entries: DataFrame, target: Store) -> DataFrame:
    """Copy the documents in ``entries`` to ``target`` under the same keys, skipping unchanged ones.

    Returns ``(doc_key, action)`` per document, where ``action`` is ``inserted``, ``replaced`` or ``unchanged``.
    """
    checksum = sha2("body", 256)
    is_unchanged = col("old_checksum") == checksum
    action = (
        when(~col("existed"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("replaced")
    )
    copies = ops.join_stored_metadata(
        select_documents(entries), target.entries(), old_checksum=checksum
    )
    copies = materialize(copies.select("doc_key", "body", action.alias("action")))
    changed = copies.where(col("action") != "unchanged")
    return target.upsert("copy", changed, copied_keys=copies.drop("body"))[
        "copied_keys"
    ]


def duplicate_documents(store: Store, requests: DataFrame) -> DataFrame:
    """Copy each requested document to a new UUID key, unless it has already been copied.

    Returns ``(source_key, new_key, body)`` for every copy made by any run of this job, read back from the store.
    """
    schema = "source_key string, new_key string"
    requested_docs = select_documents(
        filter_requested(store.entries(near=requests), requests)
    )
    originals = requested_docs.select(col("doc_key").alias("source_key"), "body")
    originals = materialize(
        originals.join(store.read("duplicates", schema), "source_key", "left_anti")
    )
    copies = store.with_unused_keys(
        originals,
        lambda attempt: name_based_uuid(concat(lit(f"{attempt}:"), "source_key")),
    )
    store.upsert(
        "duplicate",
        copies,
        duplicates=copies.select("source_key", col("doc_key").alias("new_key")),
    )
    saved_copies = store.read("duplicates", schema).join(
        store.entries().withColumnRenamed("doc_key", "new_key"), "new_key"
    )
    return saved_copies.select("source_key", "new_key", "body")


def _filter_new_writes(writes: DataFrame, store: Store) -> DataFrame:
    processed_ids = store.read(
        "seen_writes", "write_id bigint", near=writes.select("write_id")
    )
    return writes.dropDuplicates(["write_id"]).join(
        processed_ids, "write_id", "left_anti"
    )
