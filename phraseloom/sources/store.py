"""The document store: a ``(doc_key, body)`` table backed by a journal.

Jobs write only changed entries, along with their report and quarantine tables, so write cost
scales with batch size rather than store size.
"""

from collections.abc import Callable, Collection
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from phraseloom.sources.journal import Journal
from phraseloom.sources.tables import STORE_ENTRIES, single_row_df

ENTRIES = "entries"
_JSON_INTEGER = r"\A[ \t\r\n]*+(-?(?:0|[1-9][0-9]*+))[ \t\r\n]*+\z"


class Store(Journal):
    """A key-value store of text bodies, mostly JSON. A path with no commits is treated as an empty store."""

    @classmethod
    def create(cls, spark: SparkSession, path: str, entries: DataFrame) -> "Store":
        """Create a store initialised with a copy of ``entries``."""
        store = cls(spark, path)
        if store.commit_count:
            raise FileExistsError(f"{path} already holds a store")
        store.upsert("import", entries)
        return store

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Store":
        """Open an existing store, raising if it has no commits to catch an incorrect path."""
        store = cls(spark, path)
        if not store.commit_count:
            raise FileNotFoundError(f"{path} holds no store")
        return store

    def entries(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current entries. If ``near`` is given, keys not in its ``doc_key`` column may be skipped."""
        keys = None if near is None else near.select("doc_key")
        return self.read(ENTRIES, STORE_ENTRIES.schema, keys).where(
            col("body").isNotNull()
        )

    def get(self, key: str) -> DataFrame:
        """Return the entry for ``key`` as a DataFrame with at most one row."""
        return self.newest(ENTRIES, STORE_ENTRIES.schema, key).where(
            col("body").isNotNull()
        )

    def upsert(
        self,
        job: str,
        entries: DataFrame,
        whole: Collection[str] = (),
        keyed: Collection[str] = (),
        **reports: DataFrame,
    ) -> dict[str, DataFrame]:
        """Upsert ``entries``, which must have unique keys. A null body is a tombstone that deletes its key.

        ``reports`` are additional tables in the same :meth:`commit`. Returns all written tables, read back from storage.
        """
        return self.commit(
            job,
            {ENTRIES: entries.select("doc_key", "body"), **reports},
            whole,
            [ENTRIES, *keyed],
        )

    def counter(self, key: str) -> int:
        """Return the JSON integer stored under ``key``, or 0 if it is missing or invalid."""
        rows = (
            self.get(key)
            .select(regexp_extract("body", _JSON_INTEGER, 1).try_cast("bigint"))
            .collect()
        )
        return (rows[0][0] or 0) if rows else 0

    def counter_entry(self, key: str, value: int) -> DataFrame:
        """Build the entry that sets a counter. Commit it together with the rows that use the counter's values."""
        return single_row_df(self.spark, STORE_ENTRIES.schema, key, value)

    def with_unused_keys(
        self, df: DataFrame, key_fn: Callable[[int], Column]
    ) -> DataFrame:
        """Add ``doc_key`` using the first of ``key_fn(0)``, ``key_fn(1)``, ... that collides with no existing key.

        Unlike random keys, these are deterministic across task retries.
        """

        def has_no_collisions(candidates: DataFrame) -> bool:
            existing_keys = self.read(
                ENTRIES, "doc_key string", near=candidates.select("doc_key")
            )
            return (
                not self.commit_count
                or existing_keys.join(candidates, "doc_key", "left_semi").isEmpty()
            )

        return next(
            filter(
                has_no_collisions,
                (df.withColumn("doc_key", key_fn(attempt)) for attempt in count()),
            )
        )

    def _worth_keeping(self, name: str) -> DataFrame:
        return self.entries() if name == ENTRIES else self.read(name)
