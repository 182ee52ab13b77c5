"""Spark execution helpers: session settings, concurrent actions, caching and partitioning."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    # A run or a micro-batch generates more classes than the default cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These two are meant for shared and interactive sessions and add overhead to every query plan.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum number of partial results merged by a single task.
MAX_FAN_IN = 10_000

# Schedules an action that the job's result doesn't block on, such as writing a report.
Defer = Callable[[Callable[[], Any]], Any]


def session_builder(app_name: str = "backlog-gate") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps straggler tasks from leaving the cluster idle. If an action fails, the others
    still finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but persist to executor disk only, so large tables don't use up memory."""
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def is_single_wave(scan_df: DataFrame) -> bool:
    """Return whether a file scan has no more partitions than there are cores.

    Such a scan takes as long as its slowest task, and with few row groups most cores may sit idle.
    """
    return (
        scan_df.rdd.getNumPartitions()
        <= scan_df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_cores(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Shuffle the rows into one partition per core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *cols)


def repartition_small_scan(scan_df: DataFrame, *row_id: str) -> DataFrame:
    """Repartition a small scan before expensive per-row work. Large scans are left unchanged."""
    return (
        repartition_by_cores(scan_df, *row_id) if is_single_wave(scan_df) else scan_df
    )


def limit_fan_in(df: DataFrame) -> DataFrame:
    """Coalesce to at most ``MAX_FAN_IN`` partitions, without a shuffle, before a top-N or sketch.

    Every partition sends its top rows or sketch to a single final task. With a million partitions,
    that task would become the bottleneck.
    """
    return df.coalesce(MAX_FAN_IN)


def has_many_files(df: DataFrame) -> bool:
    """Return whether tasks would have to read multiple input files after `limit_fan_in`."""
    return len(df._jdf.inputFiles()) > MAX_FAN_IN


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
