"""SparkSession setup for the CLI, and a helper for running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# Cluster size, memory, shuffle partitions and spark.checkpoint.dir are left to spark-submit.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site of every column costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A batch run or micro-batch generates more classes than the default codegen cache holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "tillbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent steps concurrently, so that one job's stragglers do not leave the cluster idle.

    Waits for all steps to finish, then returns their results by key or raises the first failure in submission order.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            key: pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
    return {key: future.result() for key, future in futures.items()}
