"""Helpers for building column expressions as SQL strings.

Each model fit generates dozens of expressions. A SQL string costs one JVM call per expression
instead of one per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Vectors with a norm below this are floating-point noise and are treated as zero vectors.
NORM_EPSILON = 1e-12


def double(value: float | None) -> str:
    """Format a finite number or ``None`` as a SQL double literal. A bare ``0.25`` would parse as a decimal."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def named_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` arguments to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def stack_sql(columns: str, rows: Iterable[str]) -> str:
    """Build SQL that unpivots a wide row, given the output column names and the values of each output row."""
    rows = list(rows)
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"


def finite_or_null(column: str) -> str:
    """Build SQL that casts a column to double and replaces NaN and infinite values with null."""
    return f"if(abs(double({column})) < double('Infinity'), double({column}), NULL)"


def strict_sum(value: str) -> str:
    """Build SQL that sums doubles and returns null if any value is missing, unlike ``sum``, which skips nulls."""
    return f"nanvl(sum(coalesce({value}, double('NaN'))), NULL)"


def dot(left: Sequence[str], right: Sequence[str]) -> str:
    """Build SQL for the dot product of two vectors stored as one column per dimension."""
    return f"({' + '.join(f'{a} * {b}' for a, b in zip(left, right, strict=True))})"


def root_mean_square(error: str) -> str:
    """Build SQL for the root mean square of an error expression, ignoring nulls."""
    return f"sqrt(avg(pow({error}, 2)))"


def floor_power_of_ten(count: str) -> str:
    """Build SQL that rounds a positive integer down to a power of ten, returning 0 for null."""
    return f"coalesce(bigint(rpad('1', length(string({count})), '0')), 0)"
