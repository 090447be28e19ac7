"""Bloom filtering to rule out most non-matching rows without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from halfstar.functions.expressions import named_exprs

# These give a false positive rate of about 1 in 60, which rises once the filter reaches its maximum size.
BITS_PER_KEY = 4
KEYS_PER_WORD = 6
MAX_FILTER_WORDS = 1 << 21


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that might match a row of ``keys`` on all its columns and rows that definitely do not.

    The Bloom filter is built from ``keys`` as a broadcast table of 64-bit words. ``num_keys`` is an
    approximate count, used only to size the filter.
    """
    cast_keys = keys.select(
        *(
            col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    num_words = min(num_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = f"shiftrightunsigned({key_hash}, {6 * BITS_PER_KEY}) % {num_words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    bloom_filter = cast_keys.groupBy(*named_exprs(_word=word_index)).agg(
        *named_exprs(_bits=f"bit_or({bit_mask})")
    )
    joined = df.withColumn("_word", expr(word_index)).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = expr(f"(({bit_mask}) & ~coalesce(_bits, 0L)) = 0")
    return joined.where(might_match).select(df.columns), joined.where(
        ~might_match
    ).select(df.columns)
