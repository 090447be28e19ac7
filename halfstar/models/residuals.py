"""Aggregate the residuals of the movie and user effects on large inputs, without joining either effect table.

Two joins would shuffle and sort all ratings twice, in tasks that grow with the input. Instead, ratings are
shuffled once into bounded-size blocks partitioned by user, where each user's effect is fitted and subtracted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.operators.joins import is_auto_broadcastable
from halfstar.operators.packed_blocks import (
    ScalarStats,
    PackedBlocks,
    Replies,
    ReplyFn,
    ShardedTable,
    sum_replies,
    make_sum_reply,
)
from halfstar.operators.user_blocks import Block, apply_split_user_totals

# Pickle this module by value into task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENT_COLUMN_TYPES = {"n": "bigint", "total": "double", "within": "double"}


def should_use_blocks(ratings: DataFrame) -> bool:
    """Return whether the ratings are too large to auto-broadcast, have the expected schema and have no missing values."""
    if (
        is_auto_broadcastable(ratings)
        or dict(ratings.dtypes).get("rating") != "double"
        or set(USER_MOVIE_KEY) - set(ratings.columns)
    ):
        return False
    return not ratings.where(
        "user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR isnan(rating)"
    ).count()


@dataclass(frozen=True)
class ResidualAggregator:
    """Computes residual moments per key: count ``n``, sum ``total`` and sum of squared deviations ``within``."""

    blocks: PackedBlocks
    offsets: ShardedTable
    user_type: str

    @staticmethod
    def in_scratch(ratings: DataFrame, offsets: DataFrame) -> ResidualAggregator:
        """Store ratings that pass :func:`should_use_blocks`, and the ``offset`` to subtract for each ``movie_id``."""
        blocks = PackedBlocks.in_scratch(ratings.select(*USER_MOVIE_KEY, "rating"))
        return ResidualAggregator(
            blocks, blocks.joined(offsets), dict(ratings.dtypes)["user_id"]
        )

    def by_user(self) -> DataFrame:
        """Return residual moments per ``user_id`` after subtracting the movie offsets."""

        def build_user_moments(block: Block, sums: Iterator[np.ndarray]) -> pa.Table:
            return pa.table(
                {"user_id": block.users, **_moments_from_sums(*sums)}
            ).filter(block.at_home)

        schema = ", ".join(
            map(" ".join, {"user_id": self.user_type, **MOMENT_COLUMN_TYPES}.items())
        )
        return self.blocks.map_with_sums(
            self.offsets, _sum_residuals_by_user, build_user_moments, schema
        )

    def by_movie(self, lam: float) -> DataFrame:
        """Return residual moments per ``movie_id`` after also subtracting user effects fitted with penalty ``lam``."""
        split_user_totals = self.blocks.split_totals(
            self.offsets, _sum_residuals_by_user
        )

        def compute_partial_sums(block: Block) -> tuple[ReplyFn, ScalarStats]:
            n_u, total, _ = apply_split_user_totals(
                _sum_residuals_by_user(block), block.split, split_user_totals
            )
            residuals = (
                _subtract_movie_offset(block) - (total / (n_u + lam))[block.user]
            )
            return (
                make_sum_reply(
                    [
                        block.per_movie(values)
                        for values in (None, residuals, residuals**2)
                    ]
                ),
                {},
            )

        def merge_partial_sums(
            movies: pa.Table, replies: Replies
        ) -> tuple[pa.Table, ScalarStats]:
            return (
                pa.table(
                    {
                        "movie_id": movies["movie_id"],
                        **_moments_from_sums(*sum_replies(replies, 3, len(movies))),
                    }
                ),
                {},
            )

        return self.blocks.exchange(
            self.offsets, ["offset"], compute_partial_sums, merge_partial_sums
        ).table(**MOMENT_COLUMN_TYPES)


def _subtract_movie_offset(block: Block) -> np.ndarray:
    return block.cells["rating"] - block.of_movies("offset")[block.movie]


def _sum_residuals_by_user(block: Block) -> list[np.ndarray]:
    residuals = _subtract_movie_offset(block)
    return [block.per_user(values) for values in (None, residuals, residuals**2)]


def _moments_from_sums(
    n: np.ndarray, total: np.ndarray, sum_squares: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "n": n.astype(np.int64),
        "total": total,
        "within": np.maximum(sum_squares - total**2 / n, 0),
    }
