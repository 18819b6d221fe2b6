"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

SESSION_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2000 partitions Spark reports only mean block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A feature build generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "hoopframe", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution (AQE) and skew join handling."""
    config = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured partition count, for shuffles that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Submit one Spark job per item, up to ``at_once`` at a time, and return results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
