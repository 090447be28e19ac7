"""Jobs that tune the regularization penalty on the probe set, by cross-validation, or without a holdout split."""

from __future__ import annotations

from collections.abc import Sequence
from operator import call

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import ALL_EFFECTS
from halfstar.models.tuning import (
    LAMBDA_GRID,
    compute_leave_one_out_curve,
    select_best_penalties,
    score_predictions,
    search_penalty,
    compute_tuning_curves,
    score_penalty_pairs,
)
from halfstar.models.validation import cross_validate
from halfstar.models.variances import fit_with_estimated_penalties
from halfstar.session import run_concurrently
from halfstar.sources.tables import (
    read_catalogue,
    read_valid_ratings,
    read_train_and_test,
)
from halfstar.storage.scratch import materialize_and_cleanup, scratch_scope
from halfstar.storage.store import Store, create_small_df

VARIANCES_SCHEMA = "model int, effect string, levels bigint, var_effect double, var_noise double, lam double"


def lambda_sweep(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Compute the probe RMSE of models 2 to 5, which each add one effect, for every penalty in ``grid``."""
    curves = compute_tuning_curves(
        *read_train_and_test(spark, data_dir), read_catalogue(spark, data_dir), grid
    )
    return curves.where("lam IS NOT NULL").select("model", "lam", "rmse")


def best_lambda_per_model(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Return each model's best penalty and the corresponding probe RMSE."""
    return select_best_penalties(lambda_sweep(spark, data_dir, grid)).where(
        "rmse IS NOT NULL"
    )


def cross_validated_lambda(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    grid: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Tune the four-effect model's penalty by cross-validation, reporting the RMSE spread across folds."""
    ratings = read_valid_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return materialize_and_cleanup(
        spark, lambda: cross_validate(ratings, catalogue, folds, grid)
    )


def leave_one_out_lambda(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Tune the movie effect's penalty by predicting each rating from its movie's other ratings."""
    return compute_leave_one_out_curve(read_valid_ratings(spark, data_dir), grid)


def separate_lambda_grid(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Compute the probe RMSE for every (movie penalty, user penalty) pair and flag the best one."""
    return score_penalty_pairs(*read_train_and_test(spark, data_dir), grid)


def lambda_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_lam: float = 20.0,
    step: float = 0.01,
) -> DataFrame:
    """Search for the four-effect model's best penalty to within ``step``, without being limited to the grid.

    Writes ``penalties_tried``, with the probe RMSE of each trial.
    """
    store = Store(spark, output)
    catalogue = read_catalogue(spark, data_dir)
    with scratch_scope(spark):
        trials = search_penalty(
            *read_train_and_test(spark, data_dir), catalogue, max_lam, step
        )
        return (
            store.write("penalties_tried", trials)
            .where("chosen")
            .select("n", "lam", "rmse")
        )


def estimated_penalties(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Estimate a penalty per effect from variance components, without a grid search or tuning split.

    ``rmse`` is the probe RMSE of the model up to and including that effect. Writes ``report``, which adds
    the same model's best single penalty from ``grid`` (``grid_lam``) and its RMSE (``grid_rmse``) for comparison.
    """
    store = Store(spark, output)
    catalogue = read_catalogue(spark, data_dir)
    train, test = read_train_and_test(spark, data_dir)

    def fit_and_score() -> DataFrame:
        model, effect_variances = fit_with_estimated_penalties(train, catalogue)
        rows = [
            (model_id, name, *variances, variances.lam)
            for model_id, (name, variances) in enumerate(effect_variances.items(), 2)
        ]
        residuals = {
            str(model_id): model.residual(effects=ALL_EFFECTS[: model_id - 1])
            for model_id, *_ in rows
        }
        scores = score_predictions(model, test, catalogue, "model", residuals)
        return create_small_df(spark, rows, VARIANCES_SCHEMA).join(
            scores.drop("n"), "model"
        )

    with scratch_scope(spark):
        estimates, curves = run_concurrently(
            spark,
            call,
            [
                fit_and_score,
                lambda: compute_tuning_curves(train, test, catalogue, grid),
            ],
        )
        grid_best = select_best_penalties(curves).selectExpr(
            "model", "lam AS grid_lam", "rmse AS grid_rmse"
        )
        return store.write("report", estimates.join(grid_best, "model")).drop(
            *grid_best.columns
        )
