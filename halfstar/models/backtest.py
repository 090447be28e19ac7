"""Expanding-window backtest: evaluate each year with a movie and user effects model fitted on all earlier years.

All fits share a single shuffle of the ratings into user blocks. A rating is test data for its own year's model
and training data for every later one. Each task evaluates the models sequentially on its block, so it holds
only one year's user effects in memory at a time and emits only per-year counts and sums of squared errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.expressions import double, named_exprs
from halfstar.functions.times import is_valid_timestamp, utc_year
from halfstar.operators.user_blocks import Block, UserBlocks
from halfstar.storage.scratch import borrowed, materialize
from halfstar.storage.store import create_small_df

SCHEMA = "test_year int, n_train bigint, n_test bigint, rmse double, n_known bigint, rmse_known double"
SQUARED_ERRORS_SCHEMA = "test_year bigint, n_train bigint, n_test bigint, n_known bigint, of_test double, of_known double"


class _YearSplit(NamedTuple):
    """A train/test split: the test year, and the count and mean of all earlier ratings."""

    test_year: int
    n_train: int
    mu: float


def backtest_by_year(ratings: DataFrame, lam: float) -> DataFrame:
    """Return the RMSE for each year after the first, over all ratings and over those with a known user and movie."""
    valid_df = ratings.where(is_valid_timestamp())
    valid_df = valid_df.select(
        "user_id",
        "movie_id",
        *named_exprs(rating="double(rating)"),
        utc_year().alias("year"),
    )
    movie_year_stats = materialize(
        valid_df.groupBy("movie_id", "year").agg(
            *named_exprs(n="count(*)", total="sum(rating)")
        )
    )
    splits = _build_year_splits(movie_year_stats)
    if not splits:
        return create_small_df(ratings.sparkSession, [], SCHEMA)

    effects = _movie_effects(movie_year_stats, splits, lam)
    metrics = named_exprs(
        n_test="sum(n_test)",
        rmse="sqrt(sum(of_test) / sum(n_test))",
        n_known="sum(n_known)",
        rmse_known="sqrt(try_divide(sum(of_known), sum(n_known)))",
    )
    with borrowed(
        ratings.sparkSession, lambda: UserBlocks.in_scratch(valid_df)
    ) as blocks:
        errors_df = _squared_errors(blocks, effects, list(map(tuple, splits)), lam)
        return materialize(
            errors_df.groupBy(*named_exprs(test_year="int(test_year)"), "n_train").agg(
                *metrics
            )
        )


def _build_year_splits(movie_year_stats: DataFrame) -> list[_YearSplit]:
    # Safe to collect: valid timestamps span fewer than 130 years.
    year_stats = sorted(
        movie_year_stats.groupBy("year")
        .agg(*named_exprs(n="sum(n)", total="sum(total)"))
        .collect()
    )
    splits, n_train, total = [], 0, 0.0
    for previous, current in pairwise(year_stats):
        n_train = n_train + previous.n
        total = total + previous.total
        splits.append(_YearSplit(current.year, n_train, total / n_train))
    return splits


def _movie_effects(
    movie_year_stats: DataFrame, splits: list[_YearSplit], lam: float
) -> DataFrame:
    """Compute one movie effect column per split, which is null if the movie has no ratings before the test year."""

    def effect_expr(split: _YearSplit) -> str:
        train_filter = f"FILTER (WHERE year < {split.test_year})"
        return f"sum(total - n * {double(split.mu)}) {train_filter} / (sum(n) {train_filter} + {double(lam)})"

    columns = named_exprs(
        **{f"b_{split.test_year}": effect_expr(split) for split in splits}
    )
    return materialize(movie_year_stats.groupBy("movie_id").agg(*columns))


def _squared_errors(
    blocks: UserBlocks,
    effects: DataFrame,
    splits: list[tuple[int, int, float]],
    lam: float,
) -> DataFrame:
    """Return :data:`SQUARED_ERRORS_SCHEMA` rows per block and split. Splits are plain tuples, so tasks need not import this module."""

    def compute_residuals(subset: Block, year: int, mu: float) -> np.ndarray:
        return (
            subset.cells["rating"]
            - mu
            - np.nan_to_num(subset.of_movies(f"b_{year}"))[subset.movie]
        )

    def compute_user_sums(block: Block) -> Iterator[np.ndarray]:
        for year, _, mu in splits:
            train = block.where(block.cells["year"] < year)
            yield train.per_user()
            yield train.per_user(np.nan_to_num(compute_residuals(train, year, mu)))

    def sum_squared_errors(block: Block, sums: Iterator[np.ndarray]) -> pa.Table:
        rows = []
        for year, n_train, mu in splits:
            test = block.where(block.cells["year"] == year)
            n_u = next(sums)
            residual_sum = next(sums)
            sq_errors = (
                compute_residuals(test, year, mu)
                - (residual_sum / (np.maximum(n_u, 1) + lam))[test.user]
            ) ** 2
            known_sq_errors = sq_errors[
                (n_u > 0)[test.user]
                & ~np.isnan(test.of_movies(f"b_{year}"))[test.movie]
            ]
            counts = {
                "test_year": year,
                "n_train": n_train,
                "n_test": len(sq_errors),
                "n_known": len(known_sq_errors),
            }
            rows.append(
                counts
                | {
                    "of_test": np.nansum(sq_errors),
                    "of_known": np.nansum(known_sq_errors),
                }
            )
        return pa.Table.from_pylist(rows)

    return blocks.map_with_sums(
        effects, compute_user_sums, sum_squared_errors, SQUARED_ERRORS_SCHEMA
    )
