"""Read and write topic files in a directory tree on a file system shared by all executors."""

import posixpath
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, xxhash64


def read_topic_folder(
    spark: SparkSession, folder: str, pattern: str = "*.dita"
) -> DataFrame:
    """Recursively read matching files in ``folder``, one row per file, with the ``topic_files`` columns plus metadata.

    ``path`` and ``uri`` hold the source location. ``byte_count`` and ``md5`` are computed from the raw bytes.
    ``file_id`` hashes the path, modification time and content; ``loading.load_found_topics`` resolves collisions.
    """
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter=pattern)
        .load(folder)
    )
    return files.select(
        xxhash64("path", "modificationTime", "content").alias("file_id"),
        col("path").alias("uri"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("content"),
        "path",
        col("length").alias("byte_count"),
        md5("content").alias("md5"),
    )


def write_topic_folder(files: DataFrame, folder: str) -> int:
    """Write each ``content`` as UTF-8 to its ``relative_path`` under a new ``folder`` and return the file count.

    Task retries are idempotent: they rewrite the same files. A path that resolves outside the folder raises an error.
    """
    file_system, root = _resolve_filesystem(folder)
    if file_system.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already exists")
    file_system.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relative_path, content in zip(*batch.columns):
                target = posixpath.normpath(f"{root}/{relative_path.as_py()}")
                if not target.startswith(f"{root}/"):
                    raise ValueError(f"{relative_path} lies outside the folder")
                file_system.create_dir(posixpath.dirname(target))
                with file_system.open_output_stream(target, compression=None) as output:
                    output.write(content.as_py().encode())
            yield pa.record_batch({"written": [batch.num_rows]})

    write_counts = files.select("relative_path", "content").mapInArrow(
        write_partition, "written bigint"
    )
    return write_counts.agg(F.sum("written")).first()[0] or 0


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and root path for ``folder``, mapping Hadoop's s3a scheme to Arrow's s3.

    Tasks write through Arrow because Spark has no writer for individual files.
    """
    uri = (
        folder.replace("s3a://", "s3://")
        if urlparse(folder).scheme
        else posixpath.abspath(folder)
    )
    file_system, root = fs.FileSystem.from_uri(uri)
    return file_system, posixpath.normpath(root)
