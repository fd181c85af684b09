"""SparkSession setup and parallelism helpers. The default configuration tunes jobs but does not affect results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression triples the time it takes to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single search job generates more classes than the default cache size of 100, and iterative jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_TASKS = 1_000_000


def get_session(
    app_name: str = "kinsift",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the `spark-submit` setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, total_work: float, work_per_task: float) -> int:
    """Return the number of tasks to use for a compute-heavy stage.

    Adaptive query execution sizes tasks by input bytes, which underestimates stages that fan out rows. This allocates
    one task per `work_per_task` instead, and uses smaller tasks if cores would otherwise be idle.
    """
    full_tasks = total_work / work_per_task
    return int(
        max(1, min(full_tasks, _MAX_TASKS), min(core_count(spark), full_tasks * 100))
    )


def run_in_parallel(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables that submit Spark jobs concurrently, so short stages do not leave cores idle."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
