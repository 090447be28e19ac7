"""Strict parsers for the fields of a delimited line. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# Eighteen digits always fit in 64 bits. Anchor with \z because $ also matches before a line separator.
INTEGER_PATTERN = r"^ *[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"^ *[0-9]+(\.[0-9]+)? *\z"


def whole_number(field: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, ignoring surrounding spaces."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def decimal_number(field: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double, ignoring surrounding spaces."""
    return when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
