"""Jobs that sample and split the ratings, and clean up an externally supplied holdout set."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.expressions import double, named_exprs, stack_sql
from halfstar.functions.ratings import RATING_FIELDS, is_in_rating_range
from halfstar.operators.joins import estimate_partition_count, lookup_join
from halfstar.operators.sampling import stratified_draw
from halfstar.operators.splits import (
    HOLDOUT,
    TUNING,
    UNUSABLE,
    assign_sides,
    flag_known,
    rows_not_in,
    side_of,
    two_splits,
    verify_coverage,
)
from halfstar.sources.tables import read_catalogue, read_valid_ratings, read_table
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_cleanup,
    scratch_scope,
)
from halfstar.storage.store import Store, create_small_df

log = logging.getLogger(__name__)


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    share: float = HOLDOUT.share,
    seed: int = HOLDOUT.seed,
) -> DataFrame:
    """Deterministically sample an exact fraction of each rating quartile and flag it as ``held``."""
    flagged_ratings = stratified_draw(read_valid_ratings(spark, data_dir), share, seed)
    return flagged_ratings.selectExpr("rating_id", "rating", "stratum", "drawn AS held")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = HOLDOUT.share,
    seed: int = HOLDOUT.seed,
) -> DataFrame:
    """Split the ratings into development and validation sets, enriched with title, genres and year.

    Sampled rows whose user or movie would be missing from the development set are moved back to it. Writes
    ``holdout``, partitioned by ``side``, and ``quarantine``, which holds the invalid rows with a reason.
    """
    store = Store(spark, output)
    split = replace(HOLDOUT, share=share, seed=seed)
    ratings = read_table(spark, data_dir, "ratings")
    catalogue = read_catalogue(spark, data_dir)
    with scratch_scope(spark):
        split_df = assign_sides(ratings, split)
        split_df = lookup_join(
            split_df,
            catalogue,
            "movie_id",
            origin=ratings,
            tasks=estimate_partition_count(ratings),
        )
        split_df = split_df.select(
            *ratings.columns, "title", "genres", "year", "drawn", "side"
        )
        holdout = store.write("holdout", split_df, partition_by="side")
    store.write(
        "quarantine",
        find_invalid_ratings(side_of(holdout, UNUSABLE).select(ratings.columns)),
    )
    verify_coverage(holdout, split)
    return holdout.where(f"side != '{UNUSABLE}'")


def tuning_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = HOLDOUT.seed,
    validation_share: float = HOLDOUT.share,
    test_share: float = TUNING.share,
) -> DataFrame:
    """Split the development set into train and test sets, marking cold-start test rows as dropped.

    Writes ``tuning``, partitioned by ``side``, and the row count of each side to ``tuning_sizes``.
    """
    store, (outer_split, inner_split) = Store(spark, output), two_splits(
        seed, validation_share, test_share
    )
    with scratch_scope(spark):
        ratings = read_valid_ratings(spark, data_dir).drop("ts")
        development = materialize(
            side_of(assign_sides(ratings, outer_split), outer_split.undrawn)
        )
        tuning = store.write(
            "tuning",
            assign_sides(development, inner_split).drop("drawn"),
            partition_by="side",
        )
    row_counts = dict.fromkeys([TUNING.undrawn, TUNING.covered, TUNING.uncovered], 0)
    row_counts.update(tuning.groupBy("side").count().collect())
    store.write(
        "tuning_sizes",
        create_small_df(spark, list(row_counts.items()), "side string, n bigint"),
    )
    log.info(
        "the tuning split dropped %d of %d rows",
        row_counts[TUNING.uncovered],
        sum(row_counts.values()),
    )
    return tuning


def split_balance(
    spark: SparkSession,
    data_dir: str,
    seed: int = HOLDOUT.seed,
    validation_share: float = HOLDOUT.share,
    test_share: float = TUNING.share,
) -> DataFrame:
    """Compare each side's rating distribution with the overall one and report the total variation ``distance``."""
    outer_split, inner_split = two_splits(seed, validation_share, test_share)
    sides = [
        outer_split.covered,
        inner_split.undrawn,
        inner_split.covered,
        inner_split.uncovered,
    ]

    def compare_distributions() -> DataFrame:
        holdout = materialize(
            assign_sides(read_valid_ratings(spark, data_dir).drop("ts"), outer_split)
        )
        validation = holdout.where(f"side = '{outer_split.covered}'")
        split_df = assign_sides(
            side_of(holdout, outer_split.undrawn), inner_split
        ).unionByName(validation)
        counts = split_df.groupBy("rating").agg(
            *named_exprs(
                overall="count(*)", **{s: f"count_if(side = '{s}')" for s in sides}
            )
        )
        counts, totals = materialize_with_metrics(
            counts, **{side: f"sum({side})" for side in ["overall", *sides]}
        )
        shares = {
            side: f"try_divide({side}, {double(total)})"
            for side, total in totals.items()
        }
        overall_share = shares.pop("overall")
        distances = counts.agg(
            *named_exprs(
                **{
                    side: f"sum(abs({shares[side]} - {overall_share})) / 2"
                    for side in sides
                }
            )
        ).first()
        row_exprs = (
            f"'{side}', rating, {side}, {shares[side]}, {overall_share}, {double(distances[side])}"
            for side in sides
        )
        return counts.selectExpr(
            stack_sql("side, rating, n, share, overall_share, distance", row_exprs)
        )

    return materialize_and_cleanup(spark, compare_distributions)


def repair_given_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep probe rows in the holdout set if their user and movie appear in training, and move the rest to training."""
    ratings = read_table(spark, data_dir, "ratings")
    probes = flag_known(read_table(spark, data_dir, "probe_ratings"), ratings)
    training = ratings.selectExpr(
        "'ratings' AS origin",
        "rating_id AS row_id",
        *RATING_FIELDS,
        "'training' AS side",
    )
    side_sql = "if(known, 'holdout', 'training')"
    return training.union(
        probes.selectExpr("'probe_ratings'", "probe_id", *RATING_FIELDS, side_sql)
    )


def holdout_leak_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop probe rows that duplicate a training row, since this data leakage would inflate model performance."""
    probes = read_table(spark, data_dir, "probe_ratings")
    ratings = read_table(spark, data_dir, "ratings")
    return rows_not_in(probes, ratings, RATING_FIELDS)


def find_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with a missing or out-of-range rating, with ``reason`` set to ``missing_rating`` or ``off_scale``."""
    reason_sql = "if(rating IS NULL OR isnan(rating), 'missing_rating', 'off_scale')"
    return ratings.where(~is_in_rating_range()).selectExpr(
        "*", f"{reason_sql} AS reason"
    )
