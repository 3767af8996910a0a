"""SparkSession configuration and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# Aggregating or sorting this many narrow rows uses little executor memory.
ROWS_PER_TASK = 500_000

# Defaults that the jobs are tuned for. Values set by the caller always take precedence.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A task can hold this many sketches. By default, Spark falls back to sorting beyond 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A Python worker holds several copies of a batch of long strings; Spark's default is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state grows with the number of orders, so keep it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Overrides for single-node sessions.
SINGLE_NODE_SETTINGS = {
    # Data is small and local files are cheap to open, so use smaller partitions to keep cores busy.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
    # A streaming query opens one state store per partition, and Spark's default is 200.
    "spark.sql.shuffle.partitions": "16",
    # Local renames are atomic. The default manager spawns processes for each checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Omit `master` when `spark-submit` provides it."""
    builder = (
        SparkSession.builder.appName("tillworks")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Streaming and iterative jobs repeat their stages, so reuse the compiled code.
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings that are not already set on the session."""
    defaults = DEFAULT_SETTINGS | (
        SINGLE_NODE_SETTINGS if is_single_node(spark) else {}
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism to the given number of narrow rows.

    Spark coalesces small partitions but never splits those of an aggregation, so with a fixed
    partition count, task memory grows with the data. Counts are only ever increased. Narrow rows
    take about ten times their shuffle size in memory, so coalescing uses a smaller target size.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    defaults = {
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
    }
    num_tasks = math.ceil(rows / ROWS_PER_TASK)
    overrides = {
        name: str(num_tasks)
        for name, default in defaults.items()
        if num_tasks > int(spark.conf.get(name, None) or default)
    }
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with settings(
        spark, overrides | {size_key: spark.conf.get(size_key, None) or "8m"}
    ):
        yield


def is_single_node(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run as threads in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small tables do not leave cores idle.

    The first failure cancels pending jobs and is raised once the running jobs have finished.
    """
    items = list(items)
    if len(items) < 2:
        return [work(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
