"""The regularised additive model: ``prediction = mu + b_m + b_u + b_g + b_y``.

``mu`` is the mean rating. The effects of the movie, the user, the full genres string and the
release year are fitted once each, in that order, on the residuals of the preceding effects::

    effect = sum(rating - mu - earlier effects) / (count + lam)

The fit scans the ratings three times: for movie totals, for user effects, and for per-movie residuals,
from which the last two effects are derived. Multiple *variants*, each with its own penalties, can share
those passes, which makes tuning cheap. Any other list of effects can be fitted the same way, with one
pass per effect. A null rating makes the mean and every effect that depends on it null.
A single variant on a large dataset is fitted in blocks of users instead of with joins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import groupby, takewhile
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from halfstar.functions.expressions import double, named_exprs, strict_sum
from halfstar.functions.times import MIN_VALID_TS, MAX_VALID_TS, SECONDS_PER_DAY
from halfstar.models.residuals import ResidualAggregator, should_use_blocks
from halfstar.operators.joins import fits_broadcast, repartition_with_salt, lookup_join
from halfstar.storage.scratch import (
    borrowed,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from halfstar.storage.sizes import select_cached
from halfstar.storage.store import Store, Version

DEFAULT_LAMBDA = 5.0
# The root mean squared error that a model has to beat.
TARGET_RMSE = 0.8649


@dataclass(frozen=True)
class Effect:
    """One model term: its key column or columns, and the names of its count and value columns.

    ``derived`` maps computed key columns to SQL expressions over the input rows and the catalogue.
    """

    name: str
    key: str | Sequence[str] = field(hash=False)
    count: str
    column: str
    derived: Mapping[str, str] = field(default_factory=dict, hash=False)

    @classmethod
    def on(cls, *columns: str, **derived: str) -> Effect:
        """Create an effect keyed by ``columns`` and by any derived columns given as ``name="SQL"``."""
        keys = [*columns, *derived]
        name = "_".join(keys)
        return cls(name, keys, f"n_{name}", f"b_{name}", derived)

    @property
    def keys(self) -> list[str]:
        """The key columns as a list."""
        return [self.key] if isinstance(self.key, str) else list(self.key)

    def reads(self, column: str) -> bool:
        """Return whether ``column`` is a non-derived key column or is referenced in the SQL of a derived one."""
        pattern = re.compile(rf"(?<!\w){re.escape(column)}(?!\w)", re.IGNORECASE)
        return column in set(self.keys) - set(self.derived) or any(
            map(pattern.search, self.derived.values())
        )


MOVIE = Effect("movie", "movie_id", "n_m", "b_m")
USER = Effect("user", "user_id", "n_u", "b_u")
GENRES = Effect("genres", "genres", "n_g", "b_g")
YEAR = Effect("year", "year", "n_y", "b_y")
# Age of the movie, in years, at the time of the rating.
AGE = Effect.on(
    age=f"if(ts BETWEEN {MIN_VALID_TS} AND {MAX_VALID_TS}, year(date_from_unix_date(ts div {SECONDS_PER_DAY})), NULL)"
    " - year"
)

MOVIE_AND_USER = (MOVIE, USER)
GENRES_AND_YEAR = (GENRES, YEAR)
ALL_EFFECTS = (*MOVIE_AND_USER, *GENRES_AND_YEAR)

# SQL predicate on the output of `attach`: true if both user and movie were seen in training, else null.
KNOWN_USER_AND_MOVIE = "n_u > 0 AND n_m > 0"

# A variant maps effect names to their penalties. Omitted effects contribute 0.
Variant = Mapping[str, float]


def make_variant(lam: float, effects: Sequence[Effect] = ALL_EFFECTS) -> Variant:
    """Build a variant that applies the penalty ``lam`` to each of ``effects``."""
    if lam < 0:
        raise ValueError(f"a penalty cannot be negative: {lam}")
    return {effect.name: float(lam) for effect in effects}


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model: ``mu`` and one table per effect. The ``index`` argument of a method selects the variant.

    A newly fitted model also keeps ``movie_totals``, the materialized source of its first table, whose size is known.
    """

    mu: float | None
    n_train: int
    variants: Sequence[Variant]
    effects: Sequence[Effect] = ()
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    movie_totals: DataFrame | None = None

    @property
    def indices(self) -> range:
        """The variant indices."""
        return range(len(self.variants))

    def column(self, effect: Effect, index: int = 0) -> str:
        """Return SQL for an effect's value, indexing into its array column if there are multiple variants."""
        return effect.column if len(self.variants) == 1 else f"{effect.column}[{index}]"

    def attach(
        self,
        rows: DataFrame,
        catalogue: DataFrame | None = None,
        *,
        known_only: bool = False,
        coming: Sequence[Effect] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        """Join every effect and its count onto ``rows``; both are null for keys not seen in training.

        :param catalogue: lookup table for ``genres``, ``year`` and any other column that an effect reads
            and that is missing from ``rows``.
        :param known_only: drop rows whose user or movie was not seen in training.
        :param coming: effects not yet fitted, whose catalogue columns should also be joined.
        :param tasks: see :func:`~halfstar.operators.joins.lookup_join`.
        """
        result = rows
        movie_is_first = MOVIE in self.effects[:1]
        for table in self._movie_tables(
            _select_catalogue_features(
                catalogue, rows, [*GENRES_AND_YEAR, *self.effects, *coming]
            )
        ):
            result = lookup_join(result, table, MOVIE.key, origin=rows, tasks=tasks)
        for effect in self.effects:
            if effect != MOVIE or not movie_is_first:
                origin = (
                    rows
                    if set(effect.keys) <= set(rows.columns) - set(effect.derived)
                    else None
                )
                result = _with_derived_keys(result, effect)
                table = self.tables[effect.name]
                null_safe = effect not in MOVIE_AND_USER
                result = lookup_join(
                    result,
                    table,
                    effect.keys,
                    null_safe=null_safe,
                    origin=origin,
                    tasks=tasks,
                )
            if known_only and effect in MOVIE_AND_USER:
                result = result.where(f"{effect.count} IS NOT NULL")
        return _with_movie_effects(result, self) if movie_is_first else result

    def prediction(
        self,
        index: int = 0,
        effects: Sequence[Effect] | None = None,
        *,
        strict: bool = False,
    ) -> str:
        """Return SQL for the unclipped prediction on attached rows. An unseen key adds 0, or null if ``strict``."""
        terms = [
            self.column(effect, index)
            for effect in (self.effects if effects is None else effects)
        ]
        if not strict:
            terms = [f"coalesce({term}, 0D)" for term in terms]
        return f"({' + '.join([double(self.mu), *terms])})"

    def residual(
        self,
        index: int = 0,
        effects: Sequence[Effect] | None = None,
        *,
        strict: bool = False,
    ) -> str:
        """Return SQL for the rating minus :meth:`prediction`."""
        return f"(rating - {self.prediction(index, effects, strict=strict)})"

    def effect_table(self, effect: Effect) -> DataFrame:
        """Return an effect's key, count ``n`` and value for the first variant."""
        return self.tables[effect.name].selectExpr(
            *effect.keys,
            f"{effect.count} AS n",
            f"{self.column(effect)} AS {effect.column}",
        )

    def describe(self) -> dict[str, Any]:
        """Return the model's metadata, excluding its tables."""
        effects = list(map(asdict, self.effects))
        return {
            "mu": self.mu,
            "n_train": self.n_train,
            "variants": list(self.variants),
            "effects": effects,
        }

    def save(
        self, store: Store, name: str = "model", number: int | None = None
    ) -> Version:
        """Publish the model atomically; readers see the previous version until the write completes."""
        return store.publish(name, self.tables, self.describe(), number=number)

    @classmethod
    def load(cls, version: Version) -> EffectsModel:
        """Load a saved model."""
        info = version.info
        effects = [Effect(**effect) for effect in info["effects"]]
        tables = {effect.name: version.table(effect.name) for effect in effects}
        return cls(info["mu"], info["n_train"], info["variants"], effects, tables)

    @classmethod
    def once(
        cls, store: Store, fit_fn: Callable[[], EffectsModel], name: str = "model"
    ) -> EffectsModel:
        """Load the latest saved model, fitting and saving one first if none exists."""
        if not store.has(name):
            with scratch_scope(store.spark):
                fit_fn().save(store, name)
        return cls.load(store.latest(name))

    def _movie_tables(self, feature_tables: list[DataFrame]) -> list[DataFrame]:
        """Return the lookup tables keyed by movie, pre-joining two that would each shuffle the input rows."""
        if MOVIE not in self.effects[:1]:
            return feature_tables
        # Carry only the count and sum through the shuffles; each variant's movie effect is derived afterwards.
        totals = self.movie_totals or select_cached(
            self.tables[MOVIE.name], MOVIE.key, MOVIE.count, "sum_m"
        )
        if not feature_tables or fits_broadcast(totals):
            return [totals, *feature_tables]
        return [materialize(totals.join(*feature_tables, MOVIE.key, "full"))]


def fit_effects(
    ratings: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    effects: Sequence[Effect] = ALL_EFFECTS,
    lam: float = DEFAULT_LAMBDA,
    mu: float | None = None,
) -> EffectsModel:
    """Fit ``effects`` in order with the penalty ``lam``. See :func:`fit_variants` for the other arguments."""
    return fit_variants(
        ratings, [make_variant(lam, effects)], catalogue, effects=effects, mu=mu
    )


def fit_variants(
    ratings: DataFrame,
    variants: Sequence[Variant],
    catalogue: DataFrame | None = None,
    *,
    effects: Sequence[Effect] = ALL_EFFECTS,
    mu: float | None = None,
    only_for: DataFrame | None = None,
) -> EffectsModel:
    """Fit multiple variants in shared passes over ``ratings``.

    :param catalogue: lookup table for columns that the effects read and the ratings lack, such as
        ``genres`` or ``title``. Null is a regular key value, shared by movies missing from the catalogue.
    :param effects: all effects that the variants may reference, in fitting order.
    :param mu: a fixed global mean to use instead of the mean of ``ratings``.
    :param only_for: the only rows that the model will score. No other effect depends on the last one,
        so if it has a composite key, it is fitted only for the key values present in these rows.
    """
    requested_names = {name for penalties in variants for name in penalties}
    effects = [effect for effect in effects if effect.name in requested_names]
    if sorted(effect.name for effect in effects) != sorted(requested_names):
        raise ValueError(
            f"each of the effects {sorted(requested_names)} must be listed once"
        )
    model = _fit_base_model(ratings, variants, MOVIE in effects[:1], mu)
    if (
        len(variants) == 1
        and tuple(effects[:2]) == MOVIE_AND_USER
        and should_use_blocks(ratings)
    ):
        model = _fit_in_blocks(
            model,
            ratings,
            catalogue,
            list(takewhile(GENRES_AND_YEAR.__contains__, effects[2:])),
        )
    for is_catalogue_effect, group in groupby(
        effects[len(model.effects) :], GENRES_AND_YEAR.__contains__
    ):
        if is_catalogue_effect:
            group = list(group)
            model = fit_on_cells(
                model,
                group,
                _aggregate_cell_residuals(model, ratings, catalogue, group),
            )
        else:
            for effect in group:
                rows = ratings
                if (
                    only_for is not None
                    and effect == effects[-1]
                    and len(effect.keys) > 1
                ):
                    rows = _filter_by_last_effect_key(
                        ratings, only_for, catalogue, effects
                    )
                rows = _prepare_effect_input(effect, model, rows, catalogue)
                model = _with_effect(
                    model, effect, _aggregate_residuals(model, rows, effect.keys)
                )
    return model


def fit_on_cells(
    model: EffectsModel, effects: Sequence[Effect], cells: DataFrame
) -> EffectsModel:
    """Fit additional effects from counts ``n`` and residual sums ``left_<index>`` grouped by all their keys."""
    for effect in effects:
        model = _with_effect(model, effect, cells)
        if effect != effects[-1]:
            cells = _subtract_effect(model, effect, cells)
    return model


def stack_effect_levels(
    tables: Mapping[str, DataFrame], effects: Sequence[Effect] = ALL_EFFECTS
) -> DataFrame:
    """Union effect tables into ``effect``, ``level`` (the key as a string, or JSON if composite), ``n`` and ``b``."""

    def level_sql(keys: list[str]) -> str:
        return (
            f"string({keys[0]})"
            if len(keys) == 1
            else f"to_json(struct({', '.join(keys)}))"
        )

    level_dfs = (
        tables[effect.name].select(
            *named_exprs(
                effect=f"'{effect.name}'",
                level=level_sql(effect.keys),
                n=effect.count,
                b=effect.column,
            )
        )
        for effect in effects
        if effect.name in tables
    )
    return reduce(DataFrame.unionByName, level_dfs)


def with_target_met(scores: DataFrame) -> DataFrame:
    """Add ``meets_target``: whether ``rmse`` is below :data:`TARGET_RMSE`, or null if ``rmse`` is null."""
    return scores.withColumn("meets_target", col("rmse") < TARGET_RMSE)


def _regularized_effect(
    model: EffectsModel, effect: Effect, sum_exprs: Sequence[str], count_expr: str
) -> Column:
    """Build an effect's value column from SQL for each variant's residual sum and for the count."""
    values = [
        (
            f"{sum_expr} / ({count_expr} + {double(penalties[effect.name])})"
            if effect.name in penalties
            else "0D"
        )
        for sum_expr, penalties in zip(sum_exprs, model.variants, strict=True)
    ]
    # Use an array: with one column per variant, the generated join code exceeds the JVM's compilation limit.
    return expr(values[0] if len(values) == 1 else f"array({', '.join(values)})").alias(
        effect.column
    )


def _with_movie_effects(rows: DataFrame, model: EffectsModel) -> DataFrame:
    residual_sum = f"(sum_m - n_m * {double(model.mu)})"
    return rows.select(
        "*",
        _regularized_effect(model, MOVIE, [residual_sum] * len(model.variants), "n_m"),
    )


def _fit_base_model(
    ratings: DataFrame,
    variants: Sequence[Variant],
    include_movie_effect: bool,
    mu: float | None,
) -> EffectsModel:
    """Fit the global mean and, optionally, the movie effect, which is derived from the same aggregates."""
    agg_exprs = named_exprs(n_m="count(*)", sum_m=strict_sum("rating"))
    totals, metrics = materialize_with_metrics(
        ratings.groupBy(MOVIE.keys if include_movie_effect else []).agg(*agg_exprs),
        n="coalesce(sum(n_m), 0)",
        mean=f"try_divide({strict_sum('sum_m')}, sum(n_m))",
    )
    model = EffectsModel(metrics["mean"] if mu is None else mu, metrics["n"], variants)
    if not include_movie_effect:
        return model
    return replace(
        model,
        effects=[MOVIE],
        tables={MOVIE.name: _with_movie_effects(totals, model)},
        movie_totals=totals,
    )


def _fit_in_blocks(
    model: EffectsModel,
    ratings: DataFrame,
    catalogue: DataFrame | None,
    catalogue_effects: list[Effect],
) -> EffectsModel:
    """Add the user effect and, given a catalogue, ``catalogue_effects`` to a movie-effect model in one shuffle."""
    offsets = model.tables[MOVIE.name].select(
        MOVIE.key, *named_exprs(offset=model.prediction())
    )
    with borrowed(
        ratings.sparkSession, lambda: ResidualAggregator.in_scratch(ratings, offsets)
    ) as aggregator:
        user_effects = aggregator.by_user().select(
            USER.key,
            col("n").alias(USER.count),
            _regularized_effect(model, USER, ["total"], "n"),
        )
        model = replace(
            model,
            effects=[MOVIE, USER],
            tables={**model.tables, USER.name: materialize(user_effects)},
        )
        if catalogue is None or not catalogue_effects:
            return model
        movie_residuals = aggregator.by_movie(model.variants[0][USER.name]).selectExpr(
            MOVIE.key, "n", "total AS left_0"
        )
        return fit_on_cells(
            model,
            catalogue_effects,
            _aggregate_by_catalogue_keys(
                model,
                movie_residuals,
                catalogue,
                [effect.key for effect in catalogue_effects],
            ),
        )


def _with_derived_keys(rows: DataFrame, effect: Effect) -> DataFrame:
    if missing := set(effect.keys).difference(rows.columns, effect.derived):
        raise ValueError(
            f"the effect {effect.name} needs the columns {sorted(missing)}, which the rows lack"
        )
    try:
        return (
            rows.withColumns({name: expr(sql) for name, sql in effect.derived.items()})
            if effect.derived
            else rows
        )
    except AnalysisException as exc:
        raise ValueError(
            f"the key of the effect {effect.name} cannot be derived: {exc.getMessage()}"
        ) from exc


def _select_catalogue_features(
    catalogue: DataFrame | None, rows: DataFrame, effects: Sequence[Effect]
) -> list[DataFrame]:
    """Select the catalogue columns that the effects read and ``rows`` lacks, as a list of zero or one DataFrame."""
    missing_cols = (
        []
        if catalogue is None
        else [column for column in catalogue.columns if column not in rows.columns]
    )
    required_cols = [
        column
        for column in missing_cols
        if any(effect.reads(column) for effect in effects)
    ]
    return (
        [select_cached(catalogue, MOVIE.key, *required_cols)] if required_cols else []
    )


def _filter_by_last_effect_key(
    ratings: DataFrame,
    scoring_rows: DataFrame,
    catalogue: DataFrame | None,
    effects: Sequence[Effect],
) -> DataFrame:
    """Semi-join the ratings to ``scoring_rows`` on the last effect's key, adding the columns that the effects read."""
    last_effect = effects[-1]

    def with_join_keys(rows: DataFrame) -> DataFrame:
        for table in _select_catalogue_features(catalogue, rows, effects):
            rows = lookup_join(rows, table, MOVIE.key)
        # A derived key may overwrite an existing column, so preserve the original row in a struct.
        return _with_derived_keys(rows.withColumn("_row", struct("*")), last_effect)

    rows = with_join_keys(ratings)
    scoring_keys = materialize(
        with_join_keys(scoring_rows).select(last_effect.keys).distinct()
    )
    return materialize(
        lookup_join(
            rows, scoring_keys, last_effect.keys, "left_semi", null_safe=True
        ).select("_row.*")
    )


def _prepare_effect_input(
    effect: Effect, model: EffectsModel, ratings: DataFrame, catalogue: DataFrame | None
) -> DataFrame:
    """Add the fitted effects and the next effect's key to the ratings, joining the catalogue only if required."""
    if list(model.effects) == [MOVIE] and effect == USER:
        rows = lookup_join(ratings, model.movie_totals, MOVIE.key)
        if len(model.variants) > 1 and not fits_broadcast(model.movie_totals):
            # The join spread each user's rows across partitions, so per-variant partial sums would exceed them in size.
            rows = repartition_with_salt(rows, USER.key, origin=ratings)
        return _with_movie_effects(rows, model)
    feature_tables = _select_catalogue_features(
        catalogue, ratings, [*model.effects, effect]
    )
    is_wide_user_agg = (
        effect == USER and len(model.variants) > 1 and MOVIE not in model.effects
    )
    if is_wide_user_agg and feature_tables and not fits_broadcast(*feature_tables):
        ratings = repartition_with_salt(
            lookup_join(ratings, *feature_tables, MOVIE.key), USER.key, origin=ratings
        )
        feature_tables = []
    return _with_derived_keys(
        model.attach(ratings, catalogue if feature_tables else None, coming=[effect]),
        effect,
    )


def _aggregate_cell_residuals(
    model: EffectsModel,
    ratings: DataFrame,
    catalogue: DataFrame | None,
    effects: list[Effect],
) -> DataFrame:
    """Sum residuals by genres and year, pre-aggregating by movie to avoid joining the genres string to every rating."""
    keys = [effect.key for effect in effects]
    if catalogue is None:
        return materialize(
            _aggregate_residuals(
                model, reduce(_with_derived_keys, effects, model.attach(ratings)), keys
            )
        )
    movie_residuals = _aggregate_residuals(
        model, _prepare_effect_input(MOVIE, model, ratings, catalogue), MOVIE.keys
    )
    return _aggregate_by_catalogue_keys(model, movie_residuals, catalogue, keys)


def _aggregate_by_catalogue_keys(
    model: EffectsModel,
    movie_residuals: DataFrame,
    catalogue: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Sum per-movie residuals by the given catalogue columns and materialize the result."""
    sum_exprs = {
        f"left_{index}": strict_sum(f"left_{index}") for index in model.indices
    }
    return materialize(
        movie_residuals.join(catalogue, MOVIE.key, "left")
        .groupBy(keys)
        .agg(*named_exprs(n="sum(n)", **sum_exprs))
    )


def _aggregate_residuals(
    model: EffectsModel, attached_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the count ``n`` and each variant's residual sum, grouped by ``keys``."""
    sum_exprs = {
        f"left_{index}": strict_sum(model.residual(index, strict=True))
        for index in model.indices
    }
    return attached_df.groupBy(keys).agg(*named_exprs(n="count(*)", **sum_exprs))


def _with_effect(
    model: EffectsModel, effect: Effect, residuals: DataFrame
) -> EffectsModel:
    """Fit an effect on the model's aggregated residuals and return the extended model."""
    effect_col = _regularized_effect(
        model,
        effect,
        [strict_sum(f"left_{index}") for index in model.indices],
        "sum(n)",
    )
    table = materialize(
        residuals.groupBy(effect.keys).agg(F.sum("n").alias(effect.count), effect_col)
    )
    return replace(
        model,
        effects=[*model.effects, effect],
        tables={**model.tables, effect.name: table},
    )


def _subtract_effect(
    model: EffectsModel, effect: Effect, residuals: DataFrame
) -> DataFrame:
    """Subtract a newly fitted effect from the aggregated residuals."""
    updated_cols = {
        f"left_{index}": expr(f"left_{index} - n * {model.column(effect, index)}")
        for index in model.indices
    }
    return lookup_join(
        residuals, model.tables[effect.name], effect.keys, null_safe=True
    ).withColumns(updated_cols)
