"""Iterative solvers that fit the effects jointly instead of once each in sequence.

The ratings are partitioned into user blocks once. Each iteration then exchanges only per-movie values:
user effects are recomputed locally within each block and materialized only once, at the end.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.expressions import double, named_exprs
from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models.effects import GENRES, MOVIE, USER, YEAR, fit_effects
from halfstar.operators.joins import lookup_join
from halfstar.operators.packed_blocks import (
    ScalarStats,
    PackedBlocks,
    Replies,
    ReplyFn,
    ShardedTable,
    make_sum_reply,
    with_columns,
)
from halfstar.operators.user_blocks import Block, apply_split_user_totals
from halfstar.storage.scratch import materialize, materialize_with_metrics

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# Maps ratings to the regression target that the effects are fitted to.
TargetFunction = Callable[[np.ndarray], np.ndarray]


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within the iteration limit."""


@dataclass(frozen=True)
class JointFit:
    """Effect tables by name, and the convergence metric recorded after each iteration."""

    tables: dict[str, DataFrame]
    progress: list[float | None]


def backfit(
    ratings: DataFrame, catalogue: DataFrame, lam: float, iterations: int
) -> JointFit:
    """Refit the four effects in turn, each on the residuals of the other three, tracking the training RMSE.

    Genres and year are movie attributes, so three of the four updates need only per-movie sums of
    the residuals after user effects. Each iteration scans the ratings once.
    """
    if iterations < 1:
        raise ValueError(f"backfitting needs at least one iteration, not {iterations}")
    initial_model = fit_effects(ratings, effects=[MOVIE], lam=lam)
    blocks = _pack_ratings(ratings)
    target = _centered_target(initial_model.mu)
    penalty = double(lam)
    movies = lookup_join(
        initial_model.tables[MOVIE.name],
        catalogue.select("movie_id", "genres", "year"),
        "movie_id",
    )
    movies = materialize(
        movies.selectExpr(
            "movie_id", "genres", "year", "n_m", "b_m", "0D AS b_g", "0D AS b_y"
        )
    )

    tables, rmse_history = {}, []
    for iteration in range(1, iterations + 1):
        offsets = blocks.joined(
            movies.select("movie_id", *named_exprs(offset="b_m + b_g + b_y"))
        )
        if iteration == iterations:
            tables[USER.name] = _fit_user_effects(
                ratings, blocks, offsets, "offset", target, lam
            )
        residual_sums = _update_movie_shards(
            blocks, offsets, "offset", target, lam, _with_residuals, squares=True
        )
        residual_sums = materialize(
            residual_sums.table(leftover="double", squares="double")
        )
        movies = materialize(
            movies.drop("leftover", "squares").join(residual_sums, "movie_id")
        )
        for effect, other_effect in ((GENRES, YEAR), (YEAR, GENRES)):
            effect_sql = f"sum(leftover - n_m * (b_m + {other_effect.column})) / (sum(n_m) + {penalty})"
            agg_exprs = named_exprs(
                **{effect.count: "sum(n_m)", effect.column: effect_sql}
            )
            table = materialize(movies.groupBy(effect.key).agg(*agg_exprs))
            movies = lookup_join(
                movies.drop(effect.column),
                table.drop(effect.count),
                effect.key,
                null_safe=True,
            )
            tables[effect.name] = table

        sse_sql = (
            "squares - 2 * (b_m + b_g + b_y) * leftover + n_m * pow(b_m + b_g + b_y, 2)"
        )
        tables[MOVIE.name], metrics = materialize_with_metrics(
            movies, rmse=f"sqrt(abs(sum({sse_sql})) / sum(n_m))"
        )
        rmse_history.append(metrics["rmse"])
        log.info(
            "backfitting, iteration %d: training RMSE %s", iteration, metrics["rmse"]
        )
        movies = tables[MOVIE.name].withColumn(
            "b_m", expr(f"(leftover - n_m * (b_g + b_y)) / (n_m + {penalty})")
        )
    return JointFit(tables, rmse_history)


def solve_least_squares(
    ratings: DataFrame, lam: float, tolerance: float, max_iterations: int
) -> JointFit:
    """Find the movie and user effects that minimise squared error with an L2 penalty of ``lam``.

    The optimal user effects have a closed form given the movie effects, which leaves a symmetric linear
    system in the movie effects alone. The preconditioned conjugate gradient method solves it with one
    pass over the ratings per iteration, and needs far fewer iterations than alternating updates.

    The convergence metric is the gap: the largest distance of any effect from its optimum given the others.

    :raises ConvergenceError: if the gap is still above ``tolerance`` after ``max_iterations``.
    """
    if lam <= 0:
        raise ValueError(
            f"the minimum is unique only for a positive penalty, not {lam}"
        )
    initial_model = fit_effects(ratings, effects=[MOVIE], lam=lam)
    blocks = _pack_ratings(ratings)
    target = _centered_target(initial_model.mu)

    def regularized_counts(movies: pa.Table) -> np.ndarray:
        return movies["n_m"].to_numpy() + lam

    def init_solver_state(
        movies: pa.Table, leftover: np.ndarray
    ) -> tuple[pa.Table, ScalarStats]:
        """Add the residual of each movie's normal equation, given optimal user effects, and a zero search direction."""
        cg_residual = leftover - regularized_counts(movies) * movies["b_m"].to_numpy()
        return (
            with_columns(
                movies, imbalance=cg_residual, direction=np.zeros(len(movies))
            ),
            {},
        )

    def compute_convergence_stats(movies: pa.Table) -> ScalarStats:
        abs_residual = np.abs(movies["imbalance"].to_numpy())
        gaps = abs_residual / regularized_counts(movies)
        return {
            "gap": np.nanmax(gaps, initial=0),
            "size": np.nansum(abs_residual * gaps),
        }

    def update_direction(beta: float, movies: pa.Table) -> pa.Table:
        preconditioned_residual = movies["imbalance"].to_numpy() / regularized_counts(
            movies
        )
        return with_columns(
            movies,
            direction=preconditioned_residual + beta * movies["direction"].to_numpy(),
        )

    def compute_curvature(
        movies: pa.Table, leftover: np.ndarray
    ) -> tuple[pa.Table, ScalarStats]:
        direction = movies["direction"].to_numpy()
        residual_delta = leftover - regularized_counts(movies) * direction
        return with_columns(movies, change=residual_delta), {
            "curvature": -np.nansum(direction * residual_delta)
        }

    def apply_step(step_size: float, movies: pa.Table) -> pa.Table:
        delta_cols = {"b_m": "direction", "imbalance": "change"}
        updated_cols = {
            name: movies[name].to_numpy() + step_size * movies[delta_col].to_numpy()
            for name, delta_col in delta_cols.items()
        }
        return with_columns(movies, **updated_cols)

    movies = blocks.joined(
        initial_model.tables[MOVIE.name].selectExpr(
            "movie_id", "double(n_m) AS n_m", "b_m"
        )
    )
    movies = _update_movie_shards(blocks, movies, "b_m", target, lam, init_solver_state)
    gap_history, prev_norm_sq = [], float("inf")
    while True:
        shard_stats = movies.measure(compute_convergence_stats)
        gap = max((stats["gap"] for stats in shard_stats), default=0.0)
        norm_sq = sum(stats["size"] for stats in shard_stats)
        gap_history.append(gap)
        log.info("least squares, iteration %d: gap %g", len(gap_history), gap)
        if gap <= tolerance:
            user_effects = _fit_user_effects(
                ratings, blocks, movies, "b_m", target, lam
            )
            movie_effects = movies.table(n_m="double", b_m="double").where(
                "movie_id IS NOT NULL"
            )
            movie_effects = movie_effects.selectExpr(
                "movie_id", "bigint(n_m) AS n_m", "b_m"
            )
            return JointFit(
                {MOVIE.name: movie_effects, USER.name: user_effects}, gap_history
            )
        if len(gap_history) >= max_iterations:
            raise ConvergenceError(
                f"the gap is still {gap:g} after {max_iterations} iterations; wanted {tolerance:g}"
            )

        with_direction = movies.revised(
            partial(update_direction, norm_sq / prev_norm_sq)
        )
        with_curvature = _update_movie_shards(
            blocks, with_direction, "direction", np.zeros_like, lam, compute_curvature
        )
        movies, prev_norm_sq = (
            with_curvature.revised(
                partial(apply_step, norm_sq / with_curvature.total("curvature"))
            ),
            norm_sq,
        )


def _pack_ratings(ratings: DataFrame) -> PackedBlocks:
    return PackedBlocks.in_scratch(
        ratings.select(*USER_MOVIE_KEY, *named_exprs(rating="double(rating)"))
    )


def _centered_target(mu: float | None) -> TargetFunction:
    return lambda ratings: ratings - (np.nan if mu is None else mu)


def _user_sums(offset: str, target: TargetFunction, block: Block) -> list[np.ndarray]:
    residuals = target(block.cells["rating"]) - block.of_movies(offset)[block.movie]
    is_valid = ~np.isnan(residuals)
    return [
        block.per_user(),
        block.per_user(is_valid),
        block.per_user(np.where(is_valid, residuals, 0)),
    ]


def _regularized_user_effects(
    sums: Iterator[np.ndarray], lam: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-user counts and effects from the output of :func:`_user_sums`."""
    n_u, valid_count, residual_sum = sums
    return n_u, np.where(valid_count > 0, residual_sum / (n_u + lam), np.nan)


def _fit_user_effects(
    ratings: DataFrame,
    blocks: PackedBlocks,
    movies: ShardedTable,
    offset: str,
    target: TargetFunction,
    lam: float,
) -> DataFrame:
    """Fit user effects on ``target`` minus each movie's ``offset`` and materialize the result."""

    def build_user_table(block: Block, sums: Iterator[np.ndarray]) -> pa.Table:
        n_u, b_u = _regularized_user_effects(sums, lam)
        columns = {
            "user_id": block.users,
            "n_u": n_u.astype(np.int64),
            "b_u": pa.array(b_u, from_pandas=True),
        }
        return pa.table(columns).filter(block.at_home)

    schema = f"user_id {dict(ratings.dtypes)['user_id']}, n_u bigint, b_u double"
    return materialize(
        blocks.map_with_sums(
            movies.select(offset),
            partial(_user_sums, offset, target),
            build_user_table,
            schema,
        )
    )


def _update_movie_shards(
    blocks: PackedBlocks,
    movies: ShardedTable,
    offset: str,
    target: TargetFunction,
    lam: float,
    update_fn: Callable[..., tuple[pa.Table, ScalarStats]],
    squares: bool = False,
) -> ShardedTable:
    """Apply ``update_fn`` to each shard with the per-movie sums of ``target`` minus the user effects.

    If ``squares`` is set, the per-movie sums of squared residuals are passed as well.
    """
    user_sums_fn = partial(_user_sums, offset, target)
    powers = (1, 2) if squares else (1,)
    split_totals = blocks.split_totals(movies.select(offset), user_sums_fn)

    def aggregate_block(block: Block) -> tuple[ReplyFn, ScalarStats]:
        _, b_u = _regularized_user_effects(
            apply_split_user_totals(user_sums_fn(block), block.split, split_totals), lam
        )
        block = block.identified()
        residuals = target(block.cells["rating"]) - b_u[block.user]
        has_ratings = block.per_movie() > 0
        return (
            make_sum_reply(
                [
                    np.where(has_ratings, block.per_movie(residuals**power), np.nan)
                    for power in powers
                ]
            ),
            {},
        )

    def update_shard(shard: pa.Table, replies: Replies) -> tuple[pa.Table, ScalarStats]:
        sums = np.zeros((len(powers), len(shard)))
        has_ratings = np.zeros(len(shard), bool)
        for indices, partial_sums in replies:
            sums[:, indices] += np.nan_to_num(partial_sums)
            has_ratings[indices] |= ~np.isnan(partial_sums[0])
        return update_fn(shard, *np.where(has_ratings, sums, np.nan))

    return blocks.exchange(movies, [offset], aggregate_block, update_shard)


def _with_residuals(
    movies: pa.Table, leftover: np.ndarray, squares: np.ndarray
) -> tuple[pa.Table, ScalarStats]:
    return (
        pa.table(
            {"movie_id": movies["movie_id"], "leftover": leftover, "squares": squares}
        ),
        {},
    )
