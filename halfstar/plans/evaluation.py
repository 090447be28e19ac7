"""Evaluation and error analysis jobs for the additive model.

The model is fitted on the ratings and evaluated on the probe ratings. Unless noted otherwise,
jobs only evaluate probe rows whose user and movie both appear in the training data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from halfstar.functions.expressions import (
    double,
    named_exprs,
    floor_power_of_ten,
    root_mean_square,
    stack_sql,
)
from halfstar.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    RATING_MIDPOINT,
    clip_to_scale,
)
from halfstar.models.backtest import backtest_by_year
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    KNOWN_USER_AND_MOVIE,
    MOVIE,
    MOVIE_AND_USER,
    fit_effects,
    with_target_met,
)
from halfstar.models.evaluation import (
    ablate,
    bootstrap_by_user,
    ndcg_by_user,
    paired_gains,
)
from halfstar.models.intervals import conformal_margins
from halfstar.models.tuning import ERROR_DECIMALS
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import order_by_score_desc, top_k
from halfstar.operators.splits import flag_known
from halfstar.sources.tables import (
    read_catalogue,
    read_valid_ratings,
    read_table,
    read_train_and_test,
)
from halfstar.storage.scratch import materialize, materialize_and_cleanup


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model, which always predicts the global mean rating."""
    train, test = read_train_and_test(spark, data_dir)
    n_train, mu = train.selectExpr("count(*)", "avg(rating)").first()
    rmse = root_mean_square(f"rating - {double(mu)}")
    metrics = named_exprs(
        n_train=f"{n_train}L", mu=double(mu), n_test="count(*)", rmse=rmse
    )
    return flag_known(test, train).where("known").agg(*metrics)


def holdout_rmse(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Compare the four-effect model's RMSE with the target, on ``all`` probe rows and on the ``known`` ones.

    RMSE is null for a scope with any unscored row, because skipping such rows would give an optimistic result.
    """
    (train, test), catalogue = read_train_and_test(spark, data_dir), read_catalogue(
        spark, data_dir
    )
    model = fit_effects(train, catalogue, lam=lam)
    errors = model.attach(test, catalogue).select(
        *named_exprs(error=model.residual(strict=True), known=KNOWN_USER_AND_MOVIE)
    )

    def scope_metrics_sql(scope: str, condition: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        return f"'{scope}', count(*) {filter_clause}, count_if(error IS NULL AND {condition}), sqrt(avg(error * error) {filter_clause})"

    stack_expr = stack_sql(
        "scope, n, n_unscored, rmse",
        [scope_metrics_sql("all", "true"), scope_metrics_sql("known", "known")],
    )
    return with_target_met(
        errors.selectExpr(stack_expr).withColumn(
            "rmse", expr("if(n_unscored = 0, rmse, NULL)")
        )
    )


def effect_ablation(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Measure each effect's contribution by refitting the model without it."""
    return ablate(
        *read_train_and_test(spark, data_dir), read_catalogue(spark, data_dir), lam
    )


def effect_significance(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Test whether each added effect significantly reduces the squared error, with standard errors clustered by user.

    ``significant`` means that the gain is more than two standard errors above zero.
    """
    gains = paired_gains(
        *read_train_and_test(spark, data_dir), read_catalogue(spark, data_dir), lam
    )
    return gains.withColumn(
        "significant", expr(f"round(gain - 2 * se, {ERROR_DECIMALS}) > 0")
    )


def yearly_backtest(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Backtest the movie and user model with an expanding window: fit on all earlier years, predict the next."""
    return backtest_by_year(read_valid_ratings(spark, data_dir), lam)


def error_by_support(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Compute error metrics over all probe rows, grouped by the training rating counts of their user and movie.

    Each band is the count rounded down to a power of ten, or 0 for an unseen user or movie.
    """
    return (
        _compute_probe_errors(spark, data_dir, lam, known_only=False)
        .groupBy(
            *named_exprs(
                user_band=floor_power_of_ten("n_u"),
                movie_band=floor_power_of_ten("n_m"),
            )
        )
        .agg(
            *named_exprs(
                n="count(*)",
                bias="avg(error)",
                mae="avg(abs(error))",
                rmse=root_mean_square("error"),
            )
        )
    )


def prediction_calibration(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Compare the four-effect model's predictions with the actual ratings, binning predictions to the nearest half star."""
    (train, test), catalogue = read_train_and_test(spark, data_dir), read_catalogue(
        spark, data_dir
    )
    model = fit_effects(train, catalogue, lam=lam)
    rmse = root_mean_square("rating - pred")
    return (
        model.attach(test, catalogue, known_only=True)
        .selectExpr("rating", f"{model.prediction()} AS pred")
        .groupBy(expr("floor(2 * pred + 0.5D) / 2 AS band"))
        .agg(
            *named_exprs(
                n="count(*)",
                mean_pred="avg(pred)",
                mean_rating="avg(rating)",
                rmse=rmse,
            )
        )
    )


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    percent: int = 90,
    share: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Score every probe row with the movie and user model, adding a conformal interval with ``percent`` target coverage.

    A random ``share`` of the ratings is held out for calibration, and its residuals determine one margin per
    ``user_band`` (see :func:`error_by_support`). For a band with too few calibration rows, the interval spans
    the full rating scale. The actual probe ratings are not used.
    """
    if not 0 < share < 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    ratings = read_valid_ratings(spark, data_dir)
    is_calibration = expr(
        f"md5(concat('{int(seed)}:', rating_id)) < '{int(share * 16**8):08x}'"
    )
    model = fit_effects(ratings.where(~is_calibration), effects=MOVIE_AND_USER, lam=lam)

    def with_predictions(df: DataFrame) -> DataFrame:
        pred = clip_to_scale(coalesce(expr(model.prediction()), lit(RATING_MIDPOINT)))
        return model.attach(df).withColumns(
            {"pred": pred, "user_band": expr(floor_power_of_ten("n_u"))}
        )

    errors = with_predictions(ratings.where(is_calibration)).withColumn(
        "error", expr("rating - pred")
    )
    margins = materialize_and_cleanup(
        spark, lambda: conformal_margins(errors, "user_band", percent)
    )
    bounds = named_exprs(
        low=f"greatest(pred - margin, {MIN_RATING}D)",
        high=f"least(pred + margin, {MAX_RATING}D)",
    )
    probes = with_predictions(read_table(spark, data_dir, "probe_ratings"))
    return lookup_join(probes, margins, "user_band").select(
        "probe_id", "user_band", "pred", *bounds
    )


def worst_predicted_movies(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    top: int = 100,
    min_ratings: int = 5,
) -> DataFrame:
    """Return the movies with the highest probe RMSE under the movie and user model."""
    errors = _compute_probe_errors(spark, data_dir, lam)
    movie_errors = errors.groupBy("movie_id").agg(
        *named_exprs(n="count(*)", rmse=root_mean_square("error"))
    )
    worst_movies = top_k(
        movie_errors.where(col("n") >= min_ratings),
        [],
        order_by_score_desc("rmse", "movie_id"),
        top,
    )
    enriched = worst_movies.join(
        read_table(spark, data_dir, "movies"), "movie_id", "left"
    )
    return enriched.select("movie_id", "rank", "title", "n", "rmse")


def ranking_quality(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA, k: int = 10
) -> DataFrame:
    """Compute NDCG@k for each user, ranking their probe movies by the movie effect."""
    train, test = read_train_and_test(spark, data_dir)
    probes = fit_effects(train, effects=[MOVIE], lam=lam).attach(test)
    scored = probes.groupBy("user_id", "movie_id").agg(
        *named_exprs(gain="avg(rating)", score="coalesce(max(b_m), 0)")
    )
    return ndcg_by_user(materialize(scored), k)


def bootstrap_rmse(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    resamples: int = 400,
    seed: int = 1,
) -> DataFrame:
    """Estimate the uncertainty of the movie and user model's RMSE by bootstrapping over probe users."""
    return bootstrap_by_user(
        _compute_probe_errors(spark, data_dir, lam), resamples, seed
    )


def _compute_probe_errors(
    spark: SparkSession, data_dir: str, lam: float, known_only: bool = True
) -> DataFrame:
    """Return the probe rows with their training counts and the movie and user model's residual as ``error``."""
    train, test = read_train_and_test(spark, data_dir)
    model = fit_effects(train, effects=MOVIE_AND_USER, lam=lam)
    return model.attach(test, known_only=known_only).withColumn(
        "error", expr(model.residual())
    )
