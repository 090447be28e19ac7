"""Intermediate tables, written under the shared folder named by ``spark.checkpoint.dir``.

A written table cuts the lineage, survives the loss of any executor and tells the planner its true
size. Each application makes one folder of its own there and removes it when it ends.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Any, TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from halfstar.functions.expressions import named_exprs
from halfstar.storage import files
from halfstar.storage.sizes import is_cheap_to_measure, size_cache, total_bytes_sql

Lent = TypeVar("Lent")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope_dir: ContextVar[str | None] = ContextVar("open_scope", default=None)
_active_writes: Counter[SparkSession] = Counter()
_previous_cleanup_conf: dict[SparkSession, str] = {}
_cleanup_conf_lock = Lock()


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique scratch path accessible to all executors."""
    parent = _current_scope_dir.get() or _get_application_dir(
        spark, _get_checkpoint_dir(spark)
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back, using the ``spark`` session if given."""
    return _write_and_read_back(df, spark or df.sparkSession, {})[0]


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named SQL aggregates over it in the same pass."""
    return _write_and_read_back(df, df.sparkSession, aggregates)


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build(), spark, {}, path)[0]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    with _temp_dir(spark) as folder, _scratch_scope(folder):
        yield


@contextmanager
def borrowed(spark: SparkSession, build: Callable[[], Lent]) -> Iterator[Lent]:
    """Yield the result of ``build`` and delete its scratch tables on exit. Tables created inside the block are kept."""
    with _temp_dir(spark) as folder:
        with _scratch_scope(folder):
            result = build()
        yield result


@contextmanager
def _temp_dir(spark: SparkSession) -> Iterator[str]:
    folder = new_scratch_path(spark, "scope")
    try:
        yield folder
    finally:
        filesystem, hadoop_path = files.resolve_filesystem(spark, folder)
        filesystem.delete(hadoop_path, True)


@contextmanager
def _scratch_scope(folder: str) -> Iterator[None]:
    token = _current_scope_dir.set(folder)
    try:
        yield
    finally:
        _current_scope_dir.reset(token)


def _write_and_read_back(
    df: DataFrame,
    spark: SparkSession,
    aggregates: dict[str, str],
    path: str | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    path = path or new_scratch_path(spark)
    schema = df.schema
    observation = Observation()
    metric_exprs = aggregates | (
        {"_bytes": total_bytes_sql(schema)} if is_cheap_to_measure(schema) else {}
    )
    with releasing_shuffles(df.sparkSession):
        (
            df.observe(observation, *named_exprs(**metric_exprs))
            if metric_exprs
            else df
        ).write.parquet(path)
    materialized_df = spark.read.schema(schema).parquet(path)
    metrics = dict(observation.get) if metric_exprs else {}
    if "_bytes" in metrics:
        size_cache[materialized_df] = metrics.pop("_bytes")
    return materialized_df, metrics


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    with _cleanup_conf_lock:
        if not _active_writes[spark]:
            _previous_cleanup_conf[spark] = spark.conf.get(SHUFFLE_CLEANUP_CONF)
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _cleanup_conf_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(SHUFFLE_CLEANUP_CONF, _previous_cleanup_conf.pop(spark))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_application_dir(spark: SparkSession, shared_folder: str) -> str:
    folder = f"{shared_folder.rstrip('/')}/halfstar-{uuid4().hex}"
    filesystem, hadoop_path = files.resolve_filesystem(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder
