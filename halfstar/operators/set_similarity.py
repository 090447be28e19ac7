"""Exact top-1 Jaccard similarity join that avoids comparing all pairs of sets.

Two sets that meet the threshold share most of their items. This allows two strategies:

- Subset join: a small set has few subsets that are large enough, so small sets are joined on those subsets.
  Only the smallest entry containing a subset can be a best match through it, so each subset keeps one row.
  Work stays linear even where millions of titles such as "Harbour of X, The (2008)" all resemble each other.
- Prefix filtering: with items ordered from rare to common, two similar sets share an item in their prefixes
  (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008). Pairs with a large set are
  joined on those prefixes, filtered by length and position, and verified. Frequent items are split across tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
)

from halfstar.functions.expressions import named_exprs
from halfstar.operators.joins import lookup_join, salted_join, tiled_join
from halfstar.storage.scratch import materialize

# A set of eight items has 93 subsets that can reach a similarity of 0.6, and one of twelve has 794.
MAX_SMALL_SET_SIZE = 8


def find_most_similar_sets(
    queries: DataFrame,
    entries: DataFrame,
    threshold: float,
    max_small_size: int = MAX_SMALL_SET_SIZE,
) -> DataFrame:
    """Add the ``id`` and ``similarity`` of the most similar set in ``entries`` to each row of ``queries``.

    Both are null unless the similarity meets ``threshold``, which is compared exactly. Ties go to
    the smallest id. Item order, duplicate items and null items are ignored, and null and empty
    sets match nothing. Identical sets are deduplicated before matching.

    :param queries: rows with an array of ``items``. They are read twice.
    :param entries: ``id`` and ``items``.
    :param max_small_size: the largest set size that uses the subset join. It does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    share = Fraction(str(threshold))
    normalized_items = sort_array(array_distinct(array_compact("items")))
    queries = queries.withColumn("_set", normalized_items)
    query_sets = materialize(queries.select("_set").where("size(_set) > 0").distinct())
    entry_sets = materialize(
        entries.groupBy(normalized_items.alias("_set"))
        .agg(*named_exprs(id="min(id)"))
        .where("size(_set) > 0")
    )

    overlaps = _overlaps_by_subset_join(
        query_sets, entry_sets, share, max_small_size
    ).union(_overlaps_by_prefix_filter(query_sets, entry_sets, share, max_small_size))
    union_size_sql = "(size(_set) + size - shared)"
    best_matches = (
        overlaps.where(_meets_threshold_sql("shared", union_size_sql, share))
        .groupBy("_set")
        .agg(
            *named_exprs(
                best=f"min(struct(-shared / {union_size_sql} AS distance, id))"
            )
        )
        .selectExpr("_set", "best.id", "-best.distance AS similarity")
    )
    return lookup_join(queries, materialize(best_matches), "_set").drop("_set")


def _meets_threshold_sql(
    numerator_sql: str, denominator_sql: str, share: Fraction
) -> str:
    return f"{numerator_sql} * {share.denominator}BD >= {denominator_sql} * {share.numerator}BD"


def _overlaps_by_subset_join(
    query_sets: DataFrame, entry_sets: DataFrame, share: Fraction, max_small_size: int
) -> DataFrame:
    """Compute overlaps between small sets. An overlap may be underestimated, but never for a set's best match."""

    def explode_subsets(sets: DataFrame) -> DataFrame:
        return (
            sets.where(size("_set") <= max_small_size)
            .withColumn(
                "mask", expr("explode(sequence(1, shiftleft(1, size(_set)) - 1))")
            )
            .where(_meets_threshold_sql("bit_count(mask)", "size(_set)", share))
            .withColumn(
                "subset", expr("filter(_set, (item, place) -> getbit(mask, place) = 1)")
            )
        )

    subset_index = (
        explode_subsets(entry_sets)
        .groupBy("subset")
        .agg(*named_exprs(holder="min(struct(size(_set) AS size, id))"))
    )
    # Hint a sort-merge join: Spark estimates the subsets' size from the unexploded sets and might broadcast them.
    matches = salted_join(
        explode_subsets(query_sets), subset_index.hint("merge"), "subset", "inner"
    )
    return matches.selectExpr(
        "_set", "holder.id", "holder.size", "size(subset) AS shared"
    )


def _overlaps_by_prefix_filter(
    query_sets: DataFrame, entry_sets: DataFrame, share: Fraction, max_small_size: int
) -> DataFrame:
    """Compute overlaps that can meet the threshold, for pairs with at least one large set."""
    sets = query_sets.selectExpr("*", "true AS asks").unionByName(
        entry_sets.selectExpr("*", "false AS asks"), True
    )
    sets = sets.where(
        _meets_threshold_sql("size(_set)", str(max_small_size + 1), share)
    )
    sets = materialize(sets.withColumn("set_no", monotonically_increasing_id()))
    set_items = sets.selectExpr("set_no", "id", "asks", "explode(_set) AS item")
    item_pair_counts = materialize(
        set_items.groupBy("item").agg(
            *named_exprs(pairs="double(count_if(asks)) * count_if(NOT asks)")
        )
    )
    max_unmatched_sql = f"int(size(ranked) * {share.denominator - share.numerator}BD div {share.denominator})"
    prefixes = materialize(
        lookup_join(set_items, item_pair_counts, "item")
        .groupBy("set_no", "id", "asks")
        .agg(*named_exprs(ranked="sort_array(collect_list(struct(pairs, item)))"))
        .selectExpr(
            "id",
            "asks",
            "ranked.item AS items",
            f"posexplode(slice(ranked, 1, {max_unmatched_sql} + 1))",
        )
        .where("col.pairs > 0")
        .selectExpr(
            "id",
            "asks",
            "items",
            "pos",
            "col.item",
            f"size(items) > {max_small_size} AS large",
        )
    )
    # Large entries are joined with all queries, and small entries only with large queries.
    query_prefixes = prefixes.where("asks").selectExpr(
        "item", "large", "items AS ours", "pos AS our_place"
    )
    size_key_sql = "explode(array_distinct(array(true, NOT large))) AS large"
    entry_prefixes = prefixes.where("NOT asks").selectExpr(
        "item", size_key_sql, "id", "items AS theirs", "pos AS their_place"
    )

    # Keep each pair only at its first shared item, where the shorter suffix is an upper bound on the overlap.
    max_overlap_sql = "least(size(ours) - our_place, size(theirs) - their_place)"
    return (
        tiled_join(query_prefixes, entry_prefixes, ["item", "large"])
        .where(
            _meets_threshold_sql(
                max_overlap_sql,
                f"(size(ours) + size(theirs) - {max_overlap_sql})",
                share,
            )
        )
        .where(
            "size(array_intersect(slice(ours, 1, our_place), slice(theirs, 1, their_place))) = 0"
        )
        .selectExpr(
            "sort_array(ours)",
            "id",
            "size(theirs)",
            "size(array_intersect(ours, theirs))",
        )
    )
