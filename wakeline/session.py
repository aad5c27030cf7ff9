"""Spark session configuration, shared scratch space and checkpointing."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import wakeline
from wakeline.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The last value set by `tune_shuffle_partitions`, used to distinguish it from a user override.
TUNED_PARTITIONS_SETTING = "wakeline.fittedPartitions"

# Shuffled rows are several times their Parquet size, so this much input is enough for one task.
INPUT_BYTES_PER_PARTITION = 128 << 20
# Above this partition count, tracking shuffle blocks costs more than spilling.
MAX_PARTITIONS = 100_000

# Settings that the jobs rely on; also applied to externally created sessions.
REQUIRED_SETTINGS = {
    # Timestamps are stored as timezone-naive UTC, and Spark does time arithmetic in the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit value applies."""
    builder = SparkSession.builder.appName("wakeline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and pickle this package by value, so executors do not need it installed."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    cloudpickle.register_pickle_by_value(wakeline)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Raise the initial shuffle partition count to suit the input size, unless the user has set it.

    Adaptive query execution (AQE) coalesces the partitions of a small shuffle but adds none to a large one,
    so the session's largest input determines the count, regardless of read order.
    """
    target_count = min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    configured_count, tuned_count = (
        spark.conf.get(key, None)
        for key in (INITIAL_PARTITIONS_SETTING, TUNED_PARTITIONS_SETTING)
    )
    if configured_count in (
        None,
        tuned_count,
    ) and target_count > get_shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, target_count)
        spark.conf.set(TUNED_PARTITIONS_SETTING, target_count)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    Falls back to a temporary directory only in local mode, where the executors run on this machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wakeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with a nullable version of the given schema."""
    return spark.range(0).drop("id").to(schema.toNullable())


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_partitioning(rows: DataFrame) -> DataFrame:
    """Checkpoint like `materialize`, preserving partitioning and sort order for downstream joins.

    A checkpoint loses both unless it is planned with AQE disabled. Shuffle files are deleted immediately.
    """
    conf = rows.sparkSession.conf
    previous_aqe = conf.get(ADAPTIVE_SETTING)
    conf.set(ADAPTIVE_SETTING, "false")
    try:
        planned_rdd = rows.rdd
    finally:
        conf.set(ADAPTIVE_SETTING, previous_aqe)
    checkpointed_df = materialize(rows)
    planned_rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_table(
    rows: DataFrame, *partition_by: str, arranged: bool = False
) -> Iterator[DataFrame]:
    """Store `rows` as a temporary Parquet table in the shared directory for the duration of the context.

    Unlike a checkpoint, the table supports partition pruning and gives Spark accurate size statistics.
    Set `arranged` to skip the shuffle when each task already holds only a few partition values.
    """
    spark = rows.sparkSession
    scratch_dir = Folder(spark, shared_folder(spark))
    with scratch_dir.work_folder("scratch") as name:
        path = f"{scratch_dir.path}/{name}/rows"
        output_df = (
            rows.hint("rebalance", *partition_by)
            if partition_by and not arranged
            else rows
        )
        output_df.write.parquet(path, partitionBy=list(partition_by))
        yield spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently, so one job's stragglers overlap with the others' work."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
