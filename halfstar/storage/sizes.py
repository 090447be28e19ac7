"""In-memory size estimates for DataFrames. Each is computed at most once, during the write where possible."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

ROW_OVERHEAD_BYTES = 16

size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_projection_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], DataFrame]] = (
    WeakKeyDictionary()
)


def estimate_uncompressed_bytes(df: DataFrame) -> int:
    """Return an upper bound on the uncompressed size of ``df``."""
    if df not in size_cache:
        size_cache[df] = df.selectExpr(total_bytes_sql(df.schema)).first()[0]
    return size_cache[df]


def inherit_size_estimate(parent_df: DataFrame, subset_df: DataFrame) -> DataFrame:
    """Copy any cached size estimate from ``parent_df`` to a subset of its rows or columns, and return the subset."""
    if parent_df in size_cache:
        size_cache[subset_df] = size_cache[parent_df]
    return subset_df


def select_cached(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns, memoizing the resulting DataFrame so that its size is computed only once."""
    projections = _projection_cache.setdefault(df, {})
    if columns not in projections:
        projections[columns] = inherit_size_estimate(df, df.select(*columns))
    return projections[columns]


def total_bytes_sql(schema: StructType) -> str:
    """Return a SQL aggregate expression that estimates the total size of the rows in bytes."""
    # A nested value takes at most eight bytes per character of its JSON representation.
    nested_template = "8 + 8L * coalesce(octet_length(to_json({})), 0)"
    field_exprs = (
        _flat_field_bytes_sql(field) or nested_template.format(_quote_field_name(field))
        for field in schema
    )
    return f"coalesce(sum({' + '.join([f'{ROW_OVERHEAD_BYTES}L', *field_exprs])}), 0)"


def is_cheap_to_measure(schema: StructType) -> bool:
    """Return whether :func:`total_bytes_sql` needs only value lengths, with no JSON serialization."""
    return all(map(_flat_field_bytes_sql, schema))


def _flat_field_bytes_sql(field: StructField) -> str | None:
    name = _quote_field_name(field)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({name}), 0L)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        return f"24 + coalesce(16L * array_size({name}) + octet_length(array_join({name}, '')), 0)"
    return None


def _quote_field_name(field: StructField) -> str:
    return f"`{field.name.replace('`', '``')}`"
