"""Spark session configuration and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Thread
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Planner estimates ignore growth from exploding arrays, so rely on AQE's runtime sizes for broadcast joins.
_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
}
# Text takes far longer to process per byte than Spark assumes, so target smaller partitions.
_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
_SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Rows can be entire documents, so limit Arrow batches sent to Python workers by bytes as well as row count.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SETTINGS = {
    **_BROADCAST_SETTINGS,
    **_PARTITION_SETTINGS,
    **_SKEW_SETTINGS,
    **_ARROW_BATCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs have many stages, so enlarge the codegen cache and disable call-site capture for columns.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Scratch tables are read only once or twice by the job that wrote them, so minimise write cost.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
OBSERVATION_SECONDS = 30
BYTES_PER_FILE = 32 * 2**20

_scratch: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)
_file_count: ContextVar[int | None] = ContextVar("file_count", default=None)
_Operator = TypeVar("_Operator", bound=Callable)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. Master and sizing come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("phraseloom")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended SQL settings to an existing session, skipping any group with a key already set."""
    for settings in (
        _BROADCAST_SETTINGS,
        _PARTITION_SETTINGS,
        _SKEW_SETTINGS,
        _ARROW_BATCH_SETTINGS,
    ):
        if all(spark.conf.get(key, None) is None for key in settings):
            for key, value in settings.items():
                spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it then gets a temporary folder that is removed at exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or _temporary_folder())
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        jvm_path,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return _repartition_for_write(rows).checkpoint()


def stored(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Prefer this to :func:`materialize` for wide or large results, since readers scan only what they need.
    Upstream shuffle files are released as soon as the table is written. The table is deleted when the
    enclosing :func:`scratch_scope` exits or, if there is none, when the application ends.
    ``dense`` enables zstd compression, which is slightly slower to write but roughly halves the size of text.
    """
    spark = rows.sparkSession
    path = new_run_folder(spark, "table")
    options = _SCRATCH_OPTIONS | ({"compression": "zstd"} if dense else {})
    with _temporarily_enable(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    ):
        _repartition_for_write(rows).write.options(**options).parquet(path)
    fs, jvm_path = hadoop_path(spark, path)
    if scope := _scratch.get():
        scope.callback(fs.delete, jvm_path, True)
    else:
        fs.deleteOnExit(jvm_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables this thread wrote with :func:`stored` in the block. Use in long-running jobs."""
    with ExitStack() as scope, _override_context_var(_scratch, scope):
        yield


def avoiding_small_files(operator: _Operator) -> _Operator:
    """Decorate an operator to avoid small files, assuming its tables are no larger than its first argument.

    A session tuned for much larger data would write each table as thousands of tiny files, one per shuffle
    partition. In that case, repartition intermediate tables and any returned DataFrame to about one file per core.
    """

    @wraps(operator)
    def wrapper(source: DataFrame, *args: object, **kwargs: object) -> object:
        spark = source.sparkSession
        estimated_bytes = (
            source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        num_files = max(
            spark.sparkContext.defaultParallelism, estimated_bytes // BYTES_PER_FILE
        )
        should_repartition = 10 * num_files <= int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        with _override_context_var(
            _file_count, num_files if should_repartition else None
        ):
            result = operator(source, *args, **kwargs)
            return (
                _repartition_for_write(result)
                if isinstance(result, DataFrame)
                else result
            )

    return wrapper


def observe_metrics(
    rows: DataFrame,
    *metrics: Column,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, list]:
    """Return ``keep(rows)`` and the values of the aggregate ``metrics``, observed in the same pass."""
    observation = Observation()
    aliased_metrics = (metric.alias(str(i)) for i, metric in enumerate(metrics))
    observed = _repartition_for_write(rows).observe(observation, *aliased_metrics)
    # No shuffle may follow: retried tasks are counted exactly once only in a job's final stage.
    with _override_context_var(_file_count, None):
        result = keep(observed)
    # Metrics arrive in a listener event that Spark may drop under load; on timeout, fall back to an aggregation.
    values: dict[str, object] = {}
    listener = Thread(target=lambda: values.update(observation.get), daemon=True)
    listener.start()
    listener.join(OBSERVATION_SECONDS)
    return result, (
        [values[str(i)] for i in range(len(metrics))]
        if values
        else list(result.agg(*metrics).first())
    )


def ensure_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Distribute ``df`` across all cores before expensive per-row processing.

    A DataFrame with more partitions than cores is returned unchanged. Otherwise it is repartitioned, even
    if it appears to have one split per core, because each Parquet row group is read by only one split.
    Hash partitioning on ``unique_key`` avoids the sort that round-robin partitioning requires.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, *unique_key)
    )


def _repartition_for_write(rows: DataFrame) -> DataFrame:
    return rows.repartition(num_files) if (num_files := _file_count.get()) else rows


@contextmanager
def _override_context_var(variable: ContextVar, value: object) -> Iterator[None]:
    token = variable.set(value)
    try:
        yield
    finally:
        variable.reset(token)


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="phraseloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    with ExitStack() as stack:
        if spark.conf.get(setting) != "true":
            spark.conf.set(setting, "true")
            stack.callback(spark.conf.set, setting, "false")
        yield
