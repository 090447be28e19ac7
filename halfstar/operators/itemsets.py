"""Weighted frequent itemset mining by pattern growth (Han, Pei and Yin, SIGMOD 2000).

MLlib's FP-growth counts baskets but cannot weight them or sum other columns, and it sends all baskets of
a common item to one task. Here every step is an aggregation that Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    monotonically_increasing_id,
    product,
)

from halfstar.functions.expressions import named_exprs
from halfstar.operators.joins import lookup_join
from halfstar.storage.scratch import materialize, materialize_with_metrics
from halfstar.storage.sizes import select_cached


def find_frequent_itemsets(baskets: DataFrame, min_weight: int) -> DataFrame:
    """Return all non-empty itemsets, of any size, whose baskets have a total weight of at least ``min_weight``.

    Each itemset carries the *tails* of its baskets: their frequent items that sort after its last item.
    Identical tails are merged, and only frequent itemsets are extended, by one tail item per level.

    :param baskets: an ``items`` array (order, duplicates and nulls are ignored), a positive
        ``weight``, and any additional numeric columns.
    :return: the sorted ``items``, with every other column summed over the baskets that contain them.
    """
    value_cols = [column for column in baskets.columns if column != "items"]
    sums = named_exprs(**{column: f"sum({column})" for column in value_cols})
    is_frequent = col("weight") >= min_weight
    unique_baskets = baskets.groupBy(
        *named_exprs(items="sort_array(array_distinct(array_compact(items)))")
    ).agg(*sums)
    unique_baskets = materialize(
        unique_baskets.withColumn("_basket", monotonically_increasing_id())
    )
    basket_items = unique_baskets.withColumn("items", explode("items")).withColumn(
        "items", array("items")
    )
    levels = [materialize(basket_items.groupBy("items").agg(*sums).where(is_frequent))]

    def filter_frequent(df: DataFrame) -> DataFrame:
        return lookup_join(df, select_cached(levels[-1], "items"), "items", "left_semi")

    def extend_itemsets(df: DataFrame) -> DataFrame:
        group_keys = named_exprs(
            items="array_append(items, _item)",
            _tail="slice(_tail, _place + 2, size(_tail))",
        )
        return (
            df.selectExpr("*", "posexplode(_tail) AS (_place, _item)")
            .groupBy(group_keys)
            .agg(*sums)
        )

    tails = named_exprs(_tail="sort_array(collect_list(items[0]))")
    candidates = (
        filter_frequent(basket_items).groupBy("_basket", *value_cols).agg(*tails)
    )
    candidates = extend_itemsets(candidates.withColumn("items", F.slice("_tail", 1, 0)))
    has_frequent = True
    while has_frequent:
        candidates = materialize(extend_itemsets(candidates))
        level, metrics = materialize_with_metrics(
            candidates.groupBy("items").agg(*sums).where(is_frequent), sets="count(*)"
        )
        levels.append(level)
        candidates = filter_frequent(candidates)
        has_frequent = metrics["sets"]
    return reduce(DataFrame.union, levels)


def with_lift(itemsets: DataFrame, total_weight: int) -> DataFrame:
    """Add each itemset's relative ``support`` and its ``lift`` over the support expected for independent items."""
    itemsets = itemsets.withColumn("support", col("weight") / total_weight)
    item_support = itemsets.where("size(items) = 1").selectExpr(
        "items[0] AS _item", "support AS _alone"
    )
    exploded = lookup_join(
        itemsets.withColumn("_item", explode("items")), item_support, "_item"
    )
    return exploded.groupBy(itemsets.columns).agg(
        (col("support") / product("_alone")).alias("lift")
    )
