"""Approximate statistics from mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, expr, lit

from halfstar.functions.expressions import (
    double,
    finite_or_null,
    named_exprs,
    stack_sql,
)

# With 2 ** 14 HyperLogLog registers, a distinct count has a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns in one pass: exact count and range, approximate distinct count and quartiles.

    Null, NaN and infinite values are excluded.
    """

    def build_summary_sql(column: str) -> str:
        value = finite_or_null(f"`{column}`")
        # Hash the original value, because distinct large ids can be equal once cast to double.
        sketch = f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64(`{column}`)), {HLL_PRECISION})"
        quartiles = f"percentile_approx({value}, array(0.25D, 0.5D, 0.75D), {QUANTILE_ACCURACY})"
        return f"'{column}', count({value}), min({value}), max({value}), hll_sketch_estimate({sketch}), {quartiles}"

    output_cols = "column_name, n, min_value, max_value, distinct_values, q"
    profile = df.selectExpr(stack_sql(output_cols, map(build_summary_sql, columns)))
    return profile.selectExpr(
        "* EXCEPT (q)", "q[0] AS q1", "q[1] AS median", "q[2] AS q3"
    )


def find_heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return ``key``, ``n`` and ``total`` for the values of the integer ``key`` found in at least ``share`` of the rows.

    A frequent-items pass with ``2 / share`` counters finds every candidate, and a second pass
    counts only those. Neither pass keeps state for every distinct value.
    """
    candidates = df.freqItems([key], support=share / 2).first()[0]
    total = df.count()
    counts = (
        df.where(f"{key} IN ({', '.join(map(str, candidates)) or 'NULL'})")
        .groupBy(key)
        .agg(*named_exprs(n="count(*)"))
    )
    return counts.withColumn("total", lit(total).cast("bigint")).where(
        f"n / total >= {double(share)}"
    )


def rolling_distinct_count(
    df: DataFrame, group_col: str, value_col: str, window_months: int
) -> DataFrame:
    """Compute counts over a trailing window of calendar months for each group and ``month`` that has rows.

    The window spans ``window_months`` months, including the current one. ``n`` is its exact row count and
    ``distinct`` estimates its distinct values of ``value_col``. Each row is added to one monthly sketch;
    only the sketches are replicated across windows.
    """
    monthly = df.groupBy(group_col, "month").agg(
        *named_exprs(
            n="count(*)", sketch=f"hll_sketch_agg({value_col}, {HLL_PRECISION})"
        )
    )
    windows = monthly.withColumn(
        "lag", expr(f"explode(sequence(0, {window_months - 1}))")
    )
    return (
        windows.groupBy(group_col, add_months("month", "lag").alias("month"))
        .agg(
            *named_exprs(
                n="sum(n)",
                distinct="hll_sketch_estimate(hll_union_agg(sketch))",
                newest="min(lag)",
            )
        )
        .where("newest = 0")
        .drop("newest")
    )
