"""Cross-validation of the four-effect model. All folds and penalties share a single shuffle of the ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.expressions import double, named_exprs, stack_sql
from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models.effects import ALL_EFFECTS
from halfstar.models.sweeps import sweep_folds
from halfstar.models.tuning import LAMBDA_GRID, mark_best


def cross_validate(
    ratings: DataFrame,
    catalogue: DataFrame,
    num_folds: int,
    grid: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Cross-validate with folds assigned by ``rating_id``, returning ``lam``, ``mean_rmse``, ``sd_rmse`` and ``best``."""
    with_folds = ratings.select(
        *USER_MOVIE_KEY,
        *named_exprs(
            rating="double(rating)", fold=f"int(pmod(rating_id, {num_folds}))"
        ),
    )
    sweep = sweep_folds(
        with_folds.where("rating IS NOT NULL"), catalogue, num_folds, grid
    )
    rmse_exprs = {
        f"rmse_{i}": f"sqrt({sweep.squared_error(len(ALL_EFFECTS), i)} / sum(held))"
        for i in range(len(grid))
    }
    stack_rows = (
        f"{double(lam)}, avg({name}), stddev_samp({name})"
        for lam, name in zip(grid, rmse_exprs, strict=True)
    )
    fold_scores = sweep.cells.groupBy("fold").agg(*named_exprs(**rmse_exprs))
    return mark_best(
        fold_scores.selectExpr(stack_sql("lam, mean_rmse, sd_rmse", stack_rows)),
        "mean_rmse",
        "lam",
    )
