"""Stream data into the document store. See ``batches.start_foreach_batch`` for ``checkpoint`` and ``interval``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from phraseloom.functions.languages import SOURCE_LANGUAGE
from phraseloom.operators import writes as ops
from phraseloom.plans.loading import load_topics
from phraseloom.session import materialize
from phraseloom.sources.store import Store
from phraseloom.streaming.batches import start_foreach_batch


def stream_topics(
    files: DataFrame,
    store_path: str,
    checkpoint: str,
    language: str = SOURCE_LANGUAGE,
    interval: str | None = None,
) -> StreamingQuery:
    """Load topic files as they arrive. The store's ledger and counter persist across batches and restarts."""
    return start_foreach_batch(
        files,
        lambda batch: load_topics(
            batch, Store(batch.sparkSession, store_path), language
        ),
        checkpoint,
        interval,
    )


def stream_writes(
    writes: DataFrame, store_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Apply ``set`` writes as they arrive. The final state is independent of arrival order and batch boundaries."""
    return start_foreach_batch(
        writes,
        lambda batch: merge_writes(Store(batch.sparkSession, store_path), batch),
        checkpoint,
        interval,
    )


def merge_writes(store: Store, writes: DataFrame) -> None:
    """Upsert the latest ``set`` write for each key, unless the stored version is the same or newer."""
    validated = ops.validate_writes(writes, "set")
    stored_versions = write_versions(store, validated.select("doc_key")).select(
        "doc_key", struct(*ops.WRITE_ORDER).alias("held")
    )
    newer_writes = materialize(
        ops.get_latest_writes(ops.filter_valid(validated))
        .join(stored_versions, "doc_key", "left")
        .where(col("held").isNull() | (struct(*ops.WRITE_ORDER) > col("held")))
    )
    store.upsert(
        "merge-writes",
        newer_writes,
        keyed=["write_versions"],
        write_versions=newer_writes.select("doc_key", *ops.WRITE_ORDER),
        rejected_writes=ops.filter_rejected(validated),
    )


def write_versions(store: Store, lookup_keys: DataFrame | None = None) -> DataFrame:
    """Return the ``written_at`` and ``write_id`` of the latest streamed write applied to each key."""
    return store.read(
        "write_versions",
        "doc_key string, written_at timestamp, write_id bigint",
        lookup_keys,
    )
