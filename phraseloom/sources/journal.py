"""An append-only output directory with atomic commits across multiple Parquet tables.

A commit writes its tables to a new subdirectory and then publishes the marker ``<number>.done``, which
lists every table's directories. If a job fails mid-commit, readers still see the previous snapshot. If two
jobs start from the same snapshot, only one can commit. Data is never overwritten or deleted.
"""

import json
import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from phraseloom.operators.joins import broadcast_if_small, build_pushdown_filter
from phraseloom.operators.ordering import first_per_key
from phraseloom.session import hadoop_path
from phraseloom.sources.tables import empty_df


class CommitConflictError(RuntimeError):
    """Raised when a concurrent job committed first, so this job's results may be stale."""


class Journal:
    """A snapshot of the commits under ``path`` as of the last :meth:`refresh`, plus this instance's own commits.

    The first column of a table is its key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._markers = _CommitMarkers(spark, self.path)
        self.refresh()

    def refresh(self) -> None:
        """Load the latest snapshot, including commits from other jobs."""
        self.commit_count = self._markers.count()
        manifest = (
            json.loads(self._markers.read(self.commit_count - 1))
            if self.commit_count
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._keyed: set[str] = set(manifest.get("keyed", ()))

    def commit(
        self,
        job: str,
        tables: Mapping[str, DataFrame],
        whole: Collection[str] = (),
        keyed: Collection[str] = (),
    ) -> dict[str, DataFrame]:
        """Write the tables, publish them atomically and return them read back from storage.

        Rows are appended by default. Tables named in ``whole`` replace all earlier versions.
        Tables named in ``keyed`` must have unique keys and are upserted by key.
        """
        version = self.commit_count
        commit_dir = f"{version:09d}-{job}-{uuid.uuid4().hex[:8]}"
        folders = dict(self._folders)
        keyed = self._keyed.union(keyed)

        @inheritable_thread_target(self.spark)
        def write_table(name: str) -> None:
            tables[name].withColumn("_commit", lit(version)).write.parquet(
                f"{self.path}/{commit_dir}/{name}"
            )

        # Most tables are small reports, so writing them sequentially would leave the cluster idle.
        with ThreadPoolExecutor() as pool:
            list(pool.map(write_table, tables))
        for name in tables:
            folders[name] = [
                *([] if name in whole else folders.get(name, [])),
                f"{commit_dir}/{name}",
            ]
        if not self._markers.publish(
            version,
            json.dumps({"folders": folders, "keyed": sorted(keyed)}),
            commit_dir,
        ):
            raise CommitConflictError(
                f"Another job wrote to {self.path} in the meantime; run this one again."
            )
        self.commit_count, self._folders, self._keyed = version + 1, folders, keyed
        return {
            name: self._scan(folders[name][-1:], df.schema.toDDL())
            for name, df in tables.items()
        }

    def replace(
        self, job: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """:meth:`commit` the tables as full replacements so that reruns are idempotent."""
        return self.commit(job, tables, whole=tables)

    def read(
        self, name: str, schema: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist and ``schema`` is given, return an empty DataFrame.

        ``near`` is a single-column DataFrame of lookup values for predicate pushdown. Its column name must match
        a table column (the key, for keyed tables). Rows with other values may be skipped.
        """
        folders = self._folders.get(name)
        if not folders and schema is None:
            raise FileNotFoundError(f"{self.path} holds no table {name}")
        if not folders:
            return empty_df(self.spark, schema)
        pushdown_filter = lit(True) if near is None else build_pushdown_filter(near)

        def scan_filtered(paths: list[str]) -> DataFrame:
            return self._scan(paths, schema and f"{schema}, _commit int").where(
                pushdown_filter
            )

        if name not in self._keyed or len(folders) == 1:
            return scan_filtered(folders).drop("_commit")
        # The base commit is usually by far the largest, so it is only anti-joined against keys written later.
        base = scan_filtered(folders[:1])
        changes = scan_filtered(folders[1:])
        key = base.columns[0]
        latest_changes = (
            first_per_key(changes, [key], [desc("_commit")])
            if len(folders) > 2
            else changes
        )
        unchanged = base.join(broadcast_if_small(changes.select(key)), key, "left_anti")
        return unchanged.unionByName(latest_changes).drop("_commit")

    def newest(self, name: str, schema: str, key: object) -> DataFrame:
        """Return the latest row for ``key``, if any. The filter is pushed down to the Parquet scans."""
        df = self._scan(self._folders.get(name, []), f"{schema}, _commit int")
        return df.where(df[0] == key).orderBy(desc("_commit")).limit(1).drop("_commit")

    def compact(self) -> None:
        """Compact each table's commits into one, sorted by key to enable data skipping on lookups."""
        tables = {name: self._worth_keeping(name) for name in self._folders}
        self.replace(
            "compact", {name: df.orderBy(df.columns[0]) for name, df in tables.items()}
        )

    def _worth_keeping(self, name: str) -> DataFrame:
        return self.read(name)

    def _scan(self, folders: list[str], schema: str | None) -> DataFrame:
        if not folders:
            return empty_df(self.spark, schema)
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", len(folders) > 1)
        )
        return reader.parquet(
            *(_escape_glob(f"{self.path}/{folder}") for folder in folders)
        )


class _CommitMarkers:
    """A directory's commit markers (``000000000.done``, ``000000001.done``, ...), each published once, atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files, self._folder = hadoop_path(spark, folder)

    def count(self) -> int:
        """Count the markers. Versions are contiguous, so a binary search avoids listing the directory."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._marker(version))

        upper_bound = next(
            filter(is_missing, (2**exponent - 1 for exponent in count()))
        )
        return bisect_left(range(upper_bound), True, key=is_missing)

    def read(self, version: int) -> bytes:
        stream = self._files.open(self._marker(version))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, version: int, content: str, staging_dir: str) -> bool:
        """Stage the marker in ``staging_dir`` and publish it. Return ``False`` if this version already exists."""
        staging_path = self._folder.suffix(f"/{staging_dir}/_marker")
        marker_path = self._marker(version)
        stream = self._files.create(staging_path, False)
        stream.write(content.encode())
        stream.close()
        if self._files.getUri().getScheme() != "file":
            return self._files.rename(staging_path, marker_path)
        # A local rename would overwrite an existing marker, whereas creating a hard link fails.
        try:
            os.link(staging_path.toUri().getPath(), marker_path.toUri().getPath())
        except FileExistsError:
            return False
        return True

    def _marker(self, version: int) -> object:
        return self._folder.suffix(f"/{version:09d}.done")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
