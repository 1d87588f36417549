"""Spark session setup, shared scratch storage, and checkpointing and caching helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimtrail.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static configs that Spark reads only at startup.
STARTUP_SETTINGS = {
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A few reports generate more classes than the default codegen cache holds, so a backfill or
    # streaming query would repeatedly recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Runtime configs, applied only if the session has not already set them.
SESSION_DEFAULTS = {
    # Hot-key rows compress so well that millions fit under Spark's default skew thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Use RocksDB because per-folio and per-reference streaming state would outgrow the executor heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_WORKING_FOLDER_KEY = "claimtrail.workingFolder"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for skewed data. Size the cluster via `settings` or spark-submit."""
    builder = SparkSession.builder.appName("claimtrail")
    if master:
        builder = builder.master(master)
    return apply_defaults(
        builder.config(map=STARTUP_SETTINGS | dict(settings or {})).getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for any unset configs on an existing session, such as a notebook's."""
    defaults = SESSION_DEFAULTS | STREAM_DEFAULTS
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    set_missing_configs(spark, defaults)
    return spark


def set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `settings` without overriding configs already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB instead of 64 MB, unless already set."""
    set_missing_configs(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimtrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the active `working_files` directory, or else the checkpoint one."""
    parent = spark.conf.get(_WORKING_FOLDER_KEY, None) or get_checkpoint_dir(spark)
    return f"{parent.rstrip('/')}/claimtrail-{uuid.uuid4().hex}"


@contextmanager
def working_files(spark: SparkSession) -> Iterator[str]:
    """Store the session's intermediate tables in a temporary directory that is deleted on exit.

    Results that depend on those tables must be written or collected inside the `with` block.
    """
    previous_dir = spark.conf.get(_WORKING_FOLDER_KEY, "")
    with filesystem.temporary_folder(spark, get_checkpoint_dir(spark)) as working_dir:
        spark.conf.set(_WORKING_FOLDER_KEY, working_dir)
        try:
            yield working_dir
        finally:
            spark.conf.set(_WORKING_FOLDER_KEY, previous_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_pass(
    rows: DataFrame, *partition_by: str, rows_per_group: int | None = None
) -> DataFrame:
    """Materialize `rows` as Parquet, for iterative algorithms or readers that need only a subset.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop they
    grow so large that planning stalls; reading Parquet back resets the estimate to the actual size.

    Set `rows_per_group` when individual rows are large. A scan decodes thousands of rows per batch
    regardless of their size, but never more than one row group.
    """
    scratch_path = new_scratch_path(rows.sparkSession)
    writer = rows.write.partitionBy(*partition_by)
    if rows_per_group:
        writer.option("parquet.block.row.count.limit", rows_per_group)
        # With statistics on, the writer would retain each row group's min and max until it closes.
        writer.option("parquet.column.statistics.enabled", False)
    writer.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
