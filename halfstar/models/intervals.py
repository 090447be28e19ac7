"""Distribution-free margins of error using split conformal prediction (Lei et al., JASA 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import named_exprs
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import with_running_totals
from halfstar.storage.scratch import materialize


def conformal_margins(
    errors: DataFrame, group_col: str, coverage_pct: int
) -> DataFrame:
    """Compute the per-group ``margin`` that covers a new, exchangeable error with ``coverage_pct`` percent probability.

    The margin is the absolute error at rank ``ceil((n + 1) * coverage_pct / 100)``. Groups with too few
    errors to reach that rank are omitted. Ranks are exact, and large groups are distributed across tasks.

    :param errors: the ``error`` of held-out rows and their group, which must not be null.
    """
    if not 0 < coverage_pct < 100:
        raise ValueError(
            f"the coverage must lie between 0 and 100 percent, not {coverage_pct}"
        )
    error_counts = materialize(
        errors.groupBy(group_col, F.abs("error").alias("margin")).agg(
            *named_exprs(n="count(*)")
        )
    )
    target_ranks = materialize(
        error_counts.groupBy(group_col).agg(
            *named_exprs(needed=f"((sum(n) + 1) * {coverage_pct} + 99) div 100")
        )
    )
    ranked = lookup_join(
        with_running_totals(error_counts, ["margin"], [group_col], covered="n"),
        target_ranks,
        group_col,
        "inner",
        origin=error_counts,
    )
    return (
        ranked.where("covered >= needed")
        .groupBy(group_col)
        .agg(*named_exprs(margin="min(margin)"))
    )
