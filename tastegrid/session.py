"""Spark session setup and parallelism helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Minimum task size as a fraction of the maximum. Avoids creating tiny tasks just to fill cores.
MIN_TASK_SHARE = 1 / 40

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache holds; evicted ones lose JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so they are slower than no whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with the rating log, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def compute_task_count(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return a task count that keeps each task within ``max_per_task``.

    The count is rounded up to a multiple of the core count, unless that makes tasks too small.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = ceil(total_work / (max_per_task * num_cores))
    max_tasks = ceil(total_work / (max_per_task * MIN_TASK_SHARE))
    return max(1, min(num_waves * num_cores, max_tasks))


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to the items concurrently, so one job's stages can use another's idle cores.

    Threads inherit the caller's job group and scratch scope. ``max_workers`` caps the thread count.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run ``steps`` concurrently using ``parallel_map`` and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
