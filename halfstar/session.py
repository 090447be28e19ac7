"""Helpers for creating a Spark session, reading its configuration and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_TASK_KEY = "spark.halfstar.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000
MAX_CONCURRENT_ACTIONS = 6

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # One megabyte of Parquet holds over 100,000 ratings, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Use a shuffled hash join to avoid sorting the ratings when every lookup-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative fits reuse the same generated code many times.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    name: str = "halfstar", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to every item, submitting the Spark jobs concurrently.

    Results are returned in the order of ``items``. The jobs inherit the caller's job group and tags, so
    cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
