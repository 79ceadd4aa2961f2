"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark averages shuffle block sizes above 2,000 partitions and fails to detect skewed keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    # The jobs run many short queries. These three settings avoid recompiling the same generated code for
    # each query and capturing the Python call site of every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
CONCURRENT_JOBS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project's default config, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName("wardlake")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, threads: int = CONCURRENT_JOBS
) -> list:
    """Call ``func`` on each item in a thread pool, so small tables are not blocked by large ones.

    Results are returned in the order of ``items``. Exceptions are raised only after all calls have finished.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
