"""Bradley-Terry strengths from pairwise comparisons (Bradley and Terry, 1952).

Comparing two items only within one rater's scores cancels out rater bias. An item of
strength ``a`` beats one of strength ``b`` with probability ``1 / (1 + exp(b - a))``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.expressions import named_exprs, stack_sql
from halfstar.operators.joins import (
    estimate_partition_count,
    fits_broadcast,
    lookup_join,
    tiled_join,
)
from halfstar.operators.ranking import SCORE_DECIMALS, with_running_totals
from halfstar.operators.sums import sum_arrays
from halfstar.storage.scratch import materialize, materialize_with_metrics

# The fit has converged when no strength would change by more than this.
TOLERANCE = 1e-9
# Conjugate gradient stops once the residual norm falls to this fraction of the gradient norm.
CG_RESIDUAL_TOLERANCE = 1e-6

# Maps (item indices, rival indices, games, item wins) to the terms to add to the item and to the rival.
PairTerms = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def build_pairwise_comparisons(scores: DataFrame) -> DataFrame:
    """Compare every pair of items scored by the same rater. Scores equal to nine decimals count as half a win each.

    Comparisons are aggregated map-side, and raters with very many items are split across tasks to avoid skew.

    :param scores: one row per ``rater`` and ``item``, with its ``score``.
    :return: one row per pair with ``item < rival``, with their ``games`` and the item's ``wins``.
    """
    scores = materialize(
        scores.select("rater", "item", F.round("score", SCORE_DECIMALS).alias("score"))
    )
    rival_scores = scores.toDF("rater", "rival", "rival_score")
    pairs = tiled_join(
        scores, rival_scores, "rater", estimate_partition_count(scores)
    ).where("item < rival")
    return pairs.groupBy("item", "rival").agg(
        *named_exprs(games="count(*)", wins="sum(1 + sign(score - rival_score)) / 2")
    )


def fit_strengths(comparisons: DataFrame) -> DataFrame:
    """Fit strengths by maximum likelihood with an L2 penalty of half their squares, which keeps unbeaten items finite.

    Each solver step is an aggregation over ``comparisons``. The driver holds a few values per item, and
    collects the comparisons themselves only if they are small enough to broadcast.

    :param comparisons: the output of :func:`build_pairwise_comparisons`.
    :return: each ``item`` with its ``comparisons``, ``wins`` and ``strength``.
    """
    comparisons = materialize(comparisons)
    unpivoted = comparisons.selectExpr(
        stack_sql("player, won", ["item, wins", "rival, games - wins"]), "games"
    )
    totals = unpivoted.groupBy(*named_exprs(item="player")).agg(
        *named_exprs(comparisons="sum(games)", wins="sum(won)")
    )
    items, metrics = materialize_with_metrics(
        with_running_totals(totals, ["item"], place="1"), count="count(*)"
    )
    indexed, item_indices, num_items = (
        comparisons,
        items.selectExpr("item", "place - 1"),
        metrics["count"],
    )
    for side in ("item", "rival"):
        indexed = lookup_join(
            indexed, item_indices.toDF(side, f"{side}_place"), side, origin=comparisons
        )
    indexed = materialize(indexed.select("item_place", "rival_place", "games", "wins"))
    collected = indexed.toArrow() if fits_broadcast(indexed) else None

    def sum_by_item(terms_fn: PairTerms) -> np.ndarray:
        def sum_batch(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
            item_idx, rival_idx, games, wins = (
                column.to_numpy() for column in batch.columns
            )
            item_terms, rival_terms = terms_fn(item_idx, rival_idx, games, wins)
            return np.bincount(item_idx, item_terms, num_items) + np.bincount(
                rival_idx, rival_terms, num_items
            )

        return (
            sum_arrays(indexed, sum_batch, num_items)
            if collected is None
            else sum_batch(collected)
        )

    strengths = pa.table(
        {
            "place": np.arange(1, num_items + 1),
            "strength": _solve_newton(sum_by_item, num_items),
        }
    )
    return items.join(
        comparisons.sparkSession.createDataFrame(strengths), "place"
    ).drop("place")


def _solve_newton(
    sum_by_item: Callable[[PairTerms], np.ndarray], num_items: int
) -> np.ndarray:
    """Solve for the strengths with Newton's method, halving any step that does not reduce the gradient norm."""
    strengths, step, best_norm = np.zeros(num_items), np.zeros(num_items), np.inf

    def compute_win_probs(item_idx: np.ndarray, rival_idx: np.ndarray) -> np.ndarray:
        candidate = strengths + step
        return (1 + np.tanh((candidate[item_idx] - candidate[rival_idx]) / 2)) / 2

    def compute_gradient_terms(
        item_idx: np.ndarray, rival_idx: np.ndarray, games: np.ndarray, wins: np.ndarray
    ) -> tuple:
        return (
            residual := wins - games * compute_win_probs(item_idx, rival_idx)
        ), -residual

    def evaluate_hessian(direction: np.ndarray | None = None) -> np.ndarray:
        """Return the negative Hessian times ``direction``, or its diagonal if no direction is given."""

        def compute_hessian_terms(
            item_idx: np.ndarray,
            rival_idx: np.ndarray,
            games: np.ndarray,
            _: np.ndarray,
        ) -> tuple:
            variance = (
                games
                * (win_prob := compute_win_probs(item_idx, rival_idx))
                * (1 - win_prob)
            )
            if direction is None:
                return variance, variance
            return (
                product := variance * (direction[item_idx] - direction[rival_idx])
            ), -product

        return sum_by_item(compute_hessian_terms) + (
            1 if direction is None else direction
        )

    while best_norm == np.inf or np.abs(step).max(initial=0) > TOLERANCE:
        gradient = sum_by_item(compute_gradient_terms) - strengths - step
        if (norm := np.linalg.norm(gradient)) < best_norm:
            strengths, step, best_norm = (
                strengths + step,
                _solve_conjugate_gradient(
                    evaluate_hessian, evaluate_hessian(), gradient
                ),
                norm,
            )
        else:
            step = step / 2
    return strengths


def _solve_conjugate_gradient(
    matvec: Callable[..., np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for an implicit positive definite matrix, preconditioned with its ``diagonal``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    while np.linalg.norm(residual) > max(
        CG_RESIDUAL_TOLERANCE * np.linalg.norm(rhs), TOLERANCE
    ):
        product = matvec(direction)
        prev_rho = residual @ (residual / diagonal)
        step_size = prev_rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / prev_rho * direction
        )
    return solution
