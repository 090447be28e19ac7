"""Ranks and running totals that never sort a whole table, or a whole group, in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, spark_partition_id

from halfstar.functions.expressions import named_exprs, stack_sql
from halfstar.operators.joins import fits_broadcast, lookup_join
from halfstar.storage.scratch import materialize, materialize_with_metrics

# Scores are rounded before comparison so that floating-point summation order cannot affect ties.
SCORE_DECIMALS = 9
POSITIONS_PER_BLOCK = 64


def order_by_score_desc(score_col: str, tie_break_col: str) -> list[Column]:
    """Return a sort order of rounded ``score_col`` descending, then ``tie_break_col`` ascending."""
    return [expr(f"round({score_col}, {SCORE_DECIMALS})").desc(), col(tie_break_col)]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them in ``rank``.

    Spark applies the limit inside every input partition before it shuffles (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups are pruned on the map side.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {k}")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    **totals: str,
) -> DataFrame:
    """Add, for each ``name="SQL"``, the sum over a group's rows up to and including the current one.

    ``rank="1"`` numbers the rows. ``order_by`` must leave no ties within a group, and ``group_cols``
    must not be null. The rows are range-partitioned and summed per partition; a group that spans
    several partitions is offset by its subtotals from the preceding ones.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df, metrics = materialize_with_metrics(
        partitioned_df, several="min(_range) < max(_range)"
    )
    partition_keys = [*group_cols, "_range"]
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: expr(f"sum({sql})").over(running_window) for name, sql in totals.items()
    }
    if metrics["several"]:
        preceding_window = (
            Window.partitionBy(*group_cols)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        subtotals = partitioned_df.groupBy(partition_keys).agg(
            *named_exprs(**{name: f"sum({sql})" for name, sql in totals.items()})
        )
        offsets = subtotals.select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in totals
            ),
        )
        # At most one group crosses each partition boundary, so this has fewer rows than there are partitions.
        offsets = offsets.dropna("all", subset=[f"_carried_{name}" for name in totals])
        partitioned_df = partitioned_df.join(broadcast(offsets), partition_keys, "left")
        sums = {
            name: total + expr(f"coalesce(_carried_{name}, 0)")
            for name, total in sums.items()
        }
    return partitioned_df.select(
        *df.columns, *(total.alias(name) for name, total in sums.items())
    )


def top_k_unseen(
    users: DataFrame,
    candidates: DataFrame,
    seen: DataFrame,
    order_by: Sequence[Column],
    k: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each user's first ``k`` unseen movies from a shared candidate list.

    Users are never cross joined with the list. A user's seen positions are aggregated into one bitmask
    per block of 64 positions. The first unseen positions lie in such a block, just after one or at the
    start of the list, so only those blocks are scanned, however long the user's history is.

    :param users: ``user_id`` and ``group_cols``, which select the user's candidate list.
    :param candidates: ``group_cols``, ``movie_id`` and any columns that ``order_by`` needs.
    :param seen: ``user_id`` and ``movie_id``; duplicates are allowed.
    :return: the columns of ``users`` and ``candidates``, and a 1-based ``rank``.
    """
    # No user needs more candidates than the length of the longest history plus k.
    max_candidates = (
        seen.groupBy("user_id")
        .count()
        .selectExpr(f"coalesce(max(count), 0) + {k}")
        .scalar()
    )
    ranked_candidates = with_running_totals(
        candidates, order_by, group_cols, _place="1"
    ).withColumn("_place", expr("_place - 1"))
    ranked_candidates = materialize(
        ranked_candidates.where(col("_place") < max_candidates)
    )
    seen_with_groups = (
        lookup_join(seen, users.select("user_id", *group_cols), "user_id", "inner")
        if group_cols
        else seen
    )
    seen_positions = lookup_join(
        seen_with_groups,
        ranked_candidates.select(*group_cols, "movie_id", "_place"),
        [*group_cols, "movie_id"],
        "inner",
    )
    unseen_positions = _first_unseen_positions(
        _build_seen_bitmasks(users, seen_positions, k), k
    ).join(users, "user_id")
    if not fits_broadcast(ranked_candidates):
        # Hot key detection in the join would otherwise recompute the unseen positions.
        unseen_positions = materialize(unseen_positions)
    return lookup_join(
        unseen_positions, ranked_candidates, [*group_cols, "_place"], "inner"
    ).drop("_place")


def _build_seen_bitmasks(
    users: DataFrame, seen_positions: DataFrame, k: int
) -> DataFrame:
    """Return the blocks that can hold each user's first ``k`` unseen positions, with seen positions set in ``mask``."""
    block_sql = f"_place div {POSITIONS_PER_BLOCK}"
    bit_sql = f"int(_place % {POSITIONS_PER_BLOCK})"
    lookahead_blocks = math.ceil(k / POSITIONS_PER_BLOCK)
    mask_exprs = [
        f"{block_sql}, shiftleft(1L, {bit_sql})",
        *(f"{block_sql} + {offset + 1}, 0L" for offset in range(lookahead_blocks)),
    ]
    masks = seen_positions.selectExpr("user_id", stack_sql("block, mask", mask_exprs))
    leading_blocks = users.selectExpr(
        "user_id",
        f"explode(sequence(0L, {lookahead_blocks - 1}L)) AS block",
        "0L AS mask",
    )
    return (
        masks.unionByName(leading_blocks)
        .groupBy("user_id", "block")
        .agg(*named_exprs(mask="bit_or(mask)"))
    )


def _first_unseen_positions(blocks: DataFrame, k: int) -> DataFrame:
    """Return each user's first ``k`` positions whose bit is unset. ``rank`` is the running count of unset bits."""
    last_bit = POSITIONS_PER_BLOCK - 1
    blocks_with_unseen = blocks.withColumn("free", expr("bit_count(~mask)")).where(
        "free > 0"
    )
    return (
        top_k(blocks_with_unseen, ["user_id"], ["block"], k)
        .withColumn(
            "free_before",
            expr("sum(free) OVER (PARTITION BY user_id ORDER BY block) - free"),
        )
        .where(f"free_before < {k}")
        .withColumn("bit", expr(f"explode(sequence(0, {last_bit}))"))
        .where("getbit(mask, bit) = 0")
        .withColumn(
            "rank",
            expr(f"int(free_before + bit_count(shiftleft(~mask, {last_bit} - bit)))"),
        )
        .where(f"rank <= {k}")
        .selectExpr("user_id", f"block * {POSITIONS_PER_BLOCK} + bit AS _place", "rank")
    )
