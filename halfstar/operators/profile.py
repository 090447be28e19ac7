"""Descriptive statistics of a table: column summaries, frequencies, histograms and box plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import NumericType

from halfstar.functions.expressions import (
    double,
    finite_or_null,
    named_exprs,
    stack_sql,
)
from halfstar.operators.joins import lookup_join
from halfstar.operators.quantiles import exact_quantiles
from halfstar.storage.scratch import materialize, materialize_with_metrics

# Histogram conventions: the bin width if all values are equal, and the tolerance at a bin's closed right edge.
FALLBACK_BIN_WIDTH = 0.1
BIN_EDGE_TOLERANCE = 1e-8
# A box plot's whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def summarize_columns(
    df: DataFrame, columns: Sequence[str], numbers_from: DataFrame | None = None
) -> DataFrame:
    """Return each column's row and missing counts, plus the range, exact quartiles and mean of numeric columns.

    Null, NaN and infinite values count as missing.

    :param numbers_from: an optional cheaper source of the same rows, with at least the numeric
        columns. It is used for the quartiles, which take several passes.
    """
    numeric_cols = [
        column
        for column in columns
        if isinstance(df.schema[column].dataType, NumericType)
    ]
    quartiles = exact_quantiles(
        df if numbers_from is None else numbers_from, numeric_cols
    )

    def build_summary_sql(column: str) -> str:
        value = f"`{column}`"
        statistics = [double(None)] * 6
        if column in numeric_cols:
            value, (q1, median, q3) = finite_or_null(value), map(
                double, quartiles[column]
            )
            statistics = [
                f"min({value})",
                q1,
                median,
                f"avg({value})",
                q3,
                f"max({value})",
            ]
        return ", ".join(
            [f"'{column}'", "count(*)", f"count(*) - count({value})", *statistics]
        )

    output_cols = (
        "column_name, n, n_missing, min_value, q1, median, mean, q3, max_value"
    )
    return df.selectExpr(stack_sql(output_cols, map(build_summary_sql, columns)))


def count_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return the count ``n`` and relative frequency ``share`` of each value of ``column``, excluding null and NaN."""
    counts = df.dropna(subset=[column]).groupBy(column).agg(*named_exprs(n="count(*)"))
    return counts.withColumn("share", col("n") / counts.selectExpr("sum(n)").scalar())


def compute_log_histogram(
    counts: DataFrame, count_col: str, bins: int = 10
) -> DataFrame:
    """Compute a log10 histogram of the positive column ``n``: ``bin``, ``log_low``, ``log_high`` and ``count_col``.

    The range of the values spans ``bins - 1`` widths, and bins are centred on multiples of the
    width. They are closed on the right, and empty ones are kept.
    """
    if bins < 2:
        raise ValueError(f"a histogram needs at least two bins, not {bins}")
    values = (
        counts.groupBy("n")
        .agg(*named_exprs(size="count(*)"))
        .selectExpr("log10(n) AS x", "size")
    )
    values, metrics = materialize_with_metrics(
        values, low="coalesce(min(x), 0)", high="coalesce(max(x), 0)", rows="count(*)"
    )
    width = (metrics["high"] - metrics["low"]) / (bins - 1) or FALLBACK_BIN_WIDTH
    origin = width / 2 + math.floor((metrics["low"] - width / 2) / width) * width
    last_bin = (
        max(1, math.ceil((metrics["high"] - origin) / width - BIN_EDGE_TOLERANCE))
        if metrics["rows"]
        else 0
    )

    origin_sql = double(origin)
    width_sql = double(width)
    bin_sql = f"greatest(1, ceil((x - {origin_sql}) / {width_sql} - {double(BIN_EDGE_TOLERANCE)}))"
    empty_bins = counts.sparkSession.range(1, last_bin + 1, numPartitions=1).selectExpr(
        "id AS bin", "0L AS size"
    )
    binned = values.selectExpr(f"{bin_sql} AS bin", "size").unionByName(empty_bins)
    return (
        binned.groupBy("bin")
        .agg(*named_exprs(size="sum(size)"))
        .selectExpr(
            "int(bin) AS bin",
            f"{origin_sql} + (bin - 1) * {width_sql} AS log_low",
            f"{origin_sql} + bin * {width_sql} AS log_high",
            f"size AS {count_col}",
        )
    )


def with_quartiles_and_outliers(counts: DataFrame, group_col: str) -> DataFrame:
    """Add each group's quartiles of the count ``n``, and a ``side`` column that flags outliers as ``low`` or ``high``.

    The quartiles are exact. They are computed over distinct count values, and counts that sum to ``N``
    have fewer than ``sqrt(2 * N)`` of those, so the aggregation state stays small even for the largest group.
    """
    quartiles = counts.groupBy(group_col).agg(
        *named_exprs(q="percentile(n, array(0.25D, 0.5D, 0.75D))")
    )
    boxes = materialize(
        quartiles.selectExpr(group_col, "q[0] AS q1", "q[1] AS median", "q[2] AS q3")
    )
    max_whisker_sql = f"{double(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    outlier_side = expr(
        f"CASE WHEN n < q1 - {max_whisker_sql} THEN 'low' WHEN n > q3 + {max_whisker_sql} THEN 'high' END"
    )
    return lookup_join(counts, boxes, group_col, null_safe=True).withColumn(
        "side", outlier_side
    )


def compute_box_statistics(
    flagged_df: DataFrame, group_col: str, count_col: str
) -> DataFrame:
    """Aggregate the output of :func:`with_quartiles_and_outliers` to one box per group, with its size in ``count_col``."""
    quartile_cols = ["q1", "median", "q3"]
    aggregations = {
        "whisker_low": "least(q1, min(n) FILTER (WHERE side IS NULL))",
        "whisker_high": "greatest(q3, max(n) FILTER (WHERE side IS NULL))",
        "outliers": "count(side)",
    }
    boxes = flagged_df.groupBy(group_col, *quartile_cols).agg(
        count("*").alias(count_col), *named_exprs(**aggregations)
    )
    return boxes.select(group_col, count_col, *quartile_cols, *aggregations)
