"""Skew-resistant joins for data in which a single key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    pmod,
)
from pyspark.sql.types import ArrayType

from halfstar.functions.expressions import double, named_exprs
from halfstar.session import get_rows_per_task, get_shuffle_partitions
from halfstar.storage.files import estimate_size_bytes
from halfstar.storage.scratch import materialize_with_metrics
from halfstar.storage.sizes import size_cache, estimate_uncompressed_bytes

BROADCAST_LIMIT_BYTES = 64 << 20

# Maximum number of hot keys to track. Any key outside the top 10,000 holds under 0.01% of the rows.
MOST_HOT_KEYS = 10_000
# Expected number of sampled rows for a key that exactly fills one task, when estimating key frequencies.
SIGHTINGS_PER_TASK = 1_000
# A task that sorts or groups narrow rows is sized at this multiple of the per-key row limit.
KEYS_PER_TASK = 10

# Salting by partition id spreads even identical rows and is stable across task retries.
_ONE_SALT = "spark_partition_id() % coalesce(_salts, 1)"
_EVERY_SALT = "explode(sequence(0, coalesce(_salts, 1) - 1))"

_hot_keys_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], DataFrame | None]
] = WeakKeyDictionary()
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    origin: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with ``table``. The result is the same as a regular join.

    The table is broadcast if it passes :func:`fits_broadcast`. Otherwise both sides are shuffled: each
    hot key's rows are salted across several tasks, and the matching table rows are replicated to each.
    If ``rows`` is small, as in a micro-batch, a large table is first filtered to the matching keys.

    :param table: its size is measured before the join, so materialize it if it is expensive to compute.
    :param how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    :param null_safe: whether null keys match each other.
    :param origin: a DataFrame that has all the keys of ``rows`` and is cheaper to scan; in a chain of
        lookups, the initial input.
    :param tasks: minimum number of tasks for a shuffle join, e.g. from :func:`estimate_partition_count`.
    """
    keys = _validate_join_args(keys, how)
    if fits_broadcast(table):
        return _join(rows, broadcast(table), keys, how, null_safe)
    origin = rows if origin is None else origin
    would_auto_broadcast = is_auto_broadcastable(table)
    if is_auto_broadcastable(lookup_keys := origin.select(keys)) and fits_broadcast(
        lookup_keys
    ):
        table = _join(
            table, broadcast(lookup_keys.distinct()), keys, "left_semi", null_safe
        )
    if would_auto_broadcast:
        # Force a sort-merge join; Spark would otherwise broadcast the table based on its compressed size.
        table = table.hint("merge")
    return salted_join(
        rows, table, keys, how, null_safe=null_safe, origin=origin, tasks=tasks
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    origin: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run the salted shuffle join of :func:`lookup_join` directly, for a table known to grow with ``rows``."""
    keys = _validate_join_args(keys, how)
    if (hot_keys := get_hot_keys(rows if origin is None else origin, keys)) is not None:
        rows = _add_salt(rows, hot_keys, keys, _ONE_SALT)
        table = _add_salt(table, hot_keys, keys, _EVERY_SALT)
        keys = [*keys, "_salt"]
    rows = _maybe_repartition(rows, keys, tasks)
    table = _maybe_repartition(table, keys, tasks)
    return _join(rows, table, keys, how, null_safe).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, for a result that is immediately filtered or aggregated.

    Spark does not detect a key with a few thousand rows on each side as skewed, yet it produces millions
    of pairs in one task. Both sides of such a key are split into blocks, and each pair of blocks (a tile)
    is distributed separately across the tasks. Both inputs are read twice, so they should be materialized.
    See :func:`lookup_join` for ``tasks``.
    """
    keys, spark = _validate_join_args(keys, "inner"), left.sparkSession
    rows_per_task = get_rows_per_task(spark)
    num_partitions = max(get_shuffle_partitions(spark), tasks or 1)
    tagged_keys = left.select(*keys, *named_exprs(_left="true")).union(
        right.select(*keys, *named_exprs(_left="false"))
    )
    block_counts = {
        name: f"int(least(ceil({name} / {math.isqrt(rows_per_task)}), {4 * num_partitions}))"
        for name in ("_down", "_across")
    }
    grid_sizes, metrics = materialize_with_metrics(
        tagged_keys.groupBy(keys)
        .agg(*named_exprs(_down="count_if(_left)", _across="count_if(NOT _left)"))
        .withColumn("_pairs", expr("double(_down) * _across"))
        .where(col("_pairs") > rows_per_task)
        .orderBy(desc("_pairs"))
        .limit(MOST_HOT_KEYS)
        .select(*keys, *named_exprs(**block_counts)),
        keys="count(*)",
    )
    if not metrics["keys"]:
        return _join(
            _maybe_repartition(left, keys, tasks),
            _maybe_repartition(right, keys, tasks),
            keys,
            "inner",
            False,
        )
    tile_keys = [*keys, *block_counts]

    def assign_tiles(rows: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return (
            _join(rows, broadcast(grid_sizes), keys, "left", False)
            .withColumn(
                hash_col, pmod(F.hash(*rows.columns), expr(f"coalesce({hash_col}, 1)"))
            )
            .withColumn(
                replica_col,
                expr(f"explode(sequence(0, coalesce({replica_col}, 1) - 1))"),
            )
            .repartition(num_partitions, *tile_keys)
        )

    # Force a sort-merge join; Spark's size estimate ignores the replicated rows, so it might broadcast a side.
    tiled_right = assign_tiles(right, "_across", "_down").hint("merge")
    return _join(
        assign_tiles(left, "_down", "_across"), tiled_right, tile_keys, "inner", False
    ).drop(*block_counts)


def repartition_with_salt(
    rows: DataFrame, key: str, origin: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``key``, salting hot keys across several partitions.

    Useful before an aggregation whose state is much wider than its input: narrow rows are shuffled
    instead of one wide partial aggregate per key and partition. See :func:`lookup_join` for ``origin``.
    If ``tasks`` is omitted, Spark sizes the partitions by compressed bytes.
    """
    hot_keys = get_hot_keys(rows if origin is None else origin, [key])
    partition_args = [tasks] if tasks else []
    if hot_keys is None:
        return rows.repartition(*partition_args, key)
    return (
        _add_salt(rows, hot_keys, [key], _ONE_SALT)
        .repartition(*partition_args, key, "_salt")
        .drop("_salt")
    )


def estimate_partition_count(rows: DataFrame, weight: float = 1) -> int | None:
    """Return a partition count that bounds the number of ``rows`` per task, or ``None`` if the input is small.

    Spark sizes partitions by compressed bytes, but narrow rows take many times that space when sorted or grouped.

    :param rows: counted once, so it should be read from storage.
    :param weight: the number of narrow rows that each input row is equivalent to.
    """
    if is_auto_broadcastable(rows):
        return None
    if rows not in _row_count_cache:
        _row_count_cache[rows] = rows.count()
    task_load = _row_count_cache[rows] * weight / get_rows_per_task(rows.sparkSession)
    return math.ceil(
        max(
            task_load / KEYS_PER_TASK,
            min(task_load, rows.sparkSession.sparkContext.defaultParallelism),
            1,
        )
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast.

    The limit is 64 MiB uncompressed. A table whose stored size already exceeds that is rejected without
    a scan. A negative ``spark.sql.autoBroadcastJoinThreshold`` disables broadcasting.
    """
    if _get_broadcast_threshold(table.sparkSession) < 0:
        return False
    if (
        table not in size_cache
        and _has_single_source(table)
        and estimate_size_bytes(table) > BROADCAST_LIMIT_BYTES
    ):
        return False
    return estimate_uncompressed_bytes(table) <= BROADCAST_LIMIT_BYTES


def is_auto_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark would broadcast ``table`` automatically."""
    return estimate_size_bytes(table) <= _get_broadcast_threshold(table.sparkSession)


def get_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, each with the number of ``_salts`` it needs.

    The counts are estimates, which affect partitioning but never the join result. The result is capped
    at :data:`MOST_HOT_KEYS` and cached per DataFrame, so an iterative fit computes it only once.
    """
    cache = _hot_keys_cache.setdefault(rows, {})
    if tuple(keys) not in cache:
        cache[tuple(keys)] = _estimate_hot_keys(rows, keys)
    return cache[tuple(keys)]


def _validate_join_args(keys: str | Sequence[str], how: str) -> list[str]:
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    return [keys] if isinstance(keys, str) else list(keys)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _has_single_source(table: DataFrame) -> bool:
    """Return whether the plan has a single source; for joins, the planner's estimate multiplies input sizes."""
    return table._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def _estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    spark = rows.sparkSession
    rows_per_task = get_rows_per_task(spark)
    fraction = min(1.0, SIGHTINGS_PER_TASK / rows_per_task)
    num_tasks_sql = f"ceil(count / {double(rows_per_task * fraction)})"
    hot_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .where(f"{num_tasks_sql} > 1")
        .orderBy(desc("count"))
        .limit(MOST_HOT_KEYS)
        .selectExpr(
            *keys,
            f"int(least({num_tasks_sql}, {4 * get_shuffle_partitions(spark)})) AS _salts",
        )
    )
    # Inline the keys as a literal so that they need no storage and are identical on both sides of a join.
    hot_keys_json = hot_keys.selectExpr("to_json(collect_list(struct(*)))").first()[0]
    parsed = inline(from_json(lit(hot_keys_json), ArrayType(hot_keys.schema)))
    return (
        None
        if hot_keys_json == "[]"
        else spark.range(1, numPartitions=1).select(parsed)
    )


def _maybe_repartition(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    return rows.repartition(tasks, *keys) if tasks else rows


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_sql: str
) -> DataFrame:
    return (
        _join(rows, broadcast(hot_keys), keys, "left", True)
        .withColumn("_salt", expr(salt_sql))
        .drop("_salts")
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_twin_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
