"""Model release jobs: measure drift between versions and promote a retrained model if it performs better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from halfstar.functions.expressions import double, named_exprs, root_mean_square
from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    EffectsModel,
    stack_effect_levels,
    fit_effects,
)
from halfstar.models.tuning import ERROR_DECIMALS
from halfstar.plans.updates import current_ratings_upsert
from halfstar.sources.tables import (
    compute_table_fingerprints,
    read_catalogue,
    read_valid_ratings,
    read_rated_events,
)
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import Store

# Effect changes below this threshold are treated as floating-point noise.
DRIFT_TOLERANCE = 1e-9
DRIFT_STATUSES = ("added", "removed", "same", "changed")


def model_version_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Measure the drift in each effect after refitting with the feed's ratings added and the global mean fixed.

    Writes both fits as versions of ``model``, along with ``drift`` and a per-effect ``drift_summary``.
    """
    store = Store(spark, output)
    catalogue = read_catalogue(spark, data_dir)
    ratings = read_valid_ratings(spark, data_dir).select(*USER_MOVIE_KEY, "rating")
    with scratch_scope(spark):
        old_model = EffectsModel.load(
            fit_effects(ratings, catalogue, lam=lam).save(store)
        )
        events = materialize(read_rated_events(spark, data_dir).select(ratings.columns))
        new_model = EffectsModel.load(
            fit_effects(
                ratings.union(events), catalogue, lam=lam, mu=old_model.mu
            ).save(store)
        )
    drift = store.write("drift", compare_models(old_model, new_model))
    status_counts = named_exprs(
        **{status: f"count_if(status = '{status}')" for status in DRIFT_STATUSES}
    )
    drift_stats = named_exprs(
        mean_drift="avg(abs(drift))", largest_drift="max(abs(drift))"
    )
    store.write(
        "drift_summary", drift.groupBy("effect").agg(*status_counts, *drift_stats)
    )
    return drift


def retrain_and_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Retrain on each user's current ratings and promote the new model only if its RMSE on the probe set is lower.

    Writes the tables of :func:`~halfstar.plans.updates.current_ratings_upsert`, ``candidates/old``,
    ``candidates/new`` and ``decision``. The active model is saved as the latest version of ``model``.
    """
    fingerprints = compute_table_fingerprints(
        spark, data_dir, "ratings", "movies", "rating_feed", "probe_ratings"
    )
    store = Store(spark, output).resume(**fingerprints, lam=float(lam))
    catalogue = read_catalogue(spark, data_dir)

    def retrain() -> EffectsModel:
        current_ratings = current_ratings_upsert(spark, data_dir, store.root)
        return fit_effects(
            materialize(current_ratings.select(*USER_MOVIE_KEY, "rating")),
            catalogue,
            lam=lam,
        )

    ratings = read_valid_ratings(spark, data_dir)
    old_model = EffectsModel.once(
        store, lambda: fit_effects(ratings, catalogue, lam=lam), "candidates/old"
    )
    old_model.save(store, number=0)
    new_model = EffectsModel.once(store, retrain, "candidates/new")

    def evaluate(version: str, model: EffectsModel) -> DataFrame:
        metadata_cols = named_exprs(
            version=f"'{version}'", n_train=f"{model.n_train}L", mu=double(model.mu)
        )
        probes = model.attach(
            read_valid_ratings(spark, data_dir, "probe_ratings"), catalogue
        )
        return probes.agg(
            *metadata_cols,
            *named_exprs(n_test="count(*)", rmse=root_mean_square(model.residual())),
        )

    def select_model() -> DataFrame:
        scores = materialize(
            evaluate("old", old_model).union(evaluate("new", new_model))
        )
        rmse_by_version = dict(
            scores.select("version", F.round("rmse", ERROR_DECIMALS)).collect()
        )
        improved = (
            None not in rmse_by_version.values()
            and rmse_by_version["new"] < rmse_by_version["old"]
        )
        return scores.withColumn(
            "in_use", col("version") == ("new" if improved else "old")
        )

    decision = store.stage("decision", select_model)
    if decision.where("in_use").first().version == "new":
        new_model.save(store, number=1)
    return decision


def compare_models(old_model: EffectsModel, new_model: EffectsModel) -> DataFrame:
    """Return old and new counts and values, ``drift`` and ``status`` for each ``effect`` and ``level`` in either model."""
    old_levels, new_levels = (
        stack_effect_levels(model.tables, model.effects).withColumnsRenamed(
            {"n": f"n_{version}", "b": f"b_{version}"}
        )
        for version, model in {"old": old_model, "new": new_model}.items()
    )
    delta_sql = "coalesce(b_new, 0) - coalesce(b_old, 0)"
    status_sql = "CASE 0 WHEN n_old THEN 'added' WHEN n_new THEN 'removed' WHEN drift THEN 'same' ELSE 'changed' END"
    return (
        old_levels.unionByName(new_levels, allowMissingColumns=True)
        .groupBy("effect", "level")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("n_old", "n_new", "b_old", "b_new")
            )
        )
        .fillna(0, ["n_old", "n_new"])
        .withColumn(
            "drift",
            expr(f"if(abs({delta_sql}) < {double(DRIFT_TOLERANCE)}, 0, {delta_sql})"),
        )
        .withColumn("status", expr(status_sql))
    )
