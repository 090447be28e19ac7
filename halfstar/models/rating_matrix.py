"""The stored user-by-movie matrix: indexed, bucketed by user and by movie, and appended to in batches.

Each batch atomically appends one version of ``matrix`` without rewriting existing data. A version contains

- ``users`` and ``movies``: the indices assigned in the batch, contiguous with those of earlier batches;
- ``by_user`` and ``by_movie``: its cells, with ``user_no``, ``movie_no``, the rating count ``n`` and their ``total``;
- ``events``: its event ids, used to deduplicate redelivered events.

All versions share the same bucketing, so together they form one bucketed table per side. Use
:meth:`RatingMatrix.copy_to` to compact a matrix into a new folder once it has many batches or outgrows its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from halfstar.functions.expressions import double, named_exprs
from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    MOVIE,
    MOVIE_AND_USER,
    USER,
    EffectsModel,
    make_variant,
)
from halfstar.operators.joins import lookup_join
from halfstar.operators.matrix import PartitionLayout, MatrixSide, SparseMatrix
from halfstar.operators.ranking import with_running_totals
from halfstar.session import run_concurrently, get_shuffle_partitions
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from halfstar.storage.sizes import select_cached
from halfstar.storage.store import Store

MATRIX_NAME = "matrix"
SIDE_NAMES = (USER.name, MOVIE.name)


class RatingMatrix:
    """The rating matrix in ``store``. It must be initialised with :meth:`start_from` before any other use."""

    def __init__(self, store: Store) -> None:
        self._store, self._spark = store, store.spark

    @property
    def is_started(self) -> bool:
        """Whether the store contains a matrix."""
        return self._store.has(MATRIX_NAME)

    def start_from(self, ratings: DataFrame, buckets: int | None = None) -> None:
        """Initialise the matrix from ``ratings``, indexing users and movies in id order. No-op if it already exists.

        :param buckets: fixed for this folder, so size it for growth. Defaults to the number of shuffle partitions.
        """
        if not self.is_started:
            events = ratings.selectExpr(
                *USER_MOVIE_KEY, "rating", "bigint(NULL) AS event_id"
            )
            with scratch_scope(self._spark):
                self._add_batch(events, self._new_layouts(buckets), {})

    def add(self, events: DataFrame) -> None:
        """Append events, skipping duplicates. New users and movies are indexed in order of their first event.

        Late-arriving events are counted normally and never change an existing index. Indices are independent
        of batch boundaries only if batches arrive in event id order.
        """
        with scratch_scope(self._spark):
            events = events.select(
                "event_id", *USER_MOVIE_KEY, "rating"
            ).dropDuplicates(["event_id"])
            events, metrics = materialize_with_metrics(
                events, low="min(event_id)", high="max(event_id)"
            )
            # Predicate pushdown uses Parquet statistics to skip stored ids outside the batch's range.
            existing_ids = self._events().where(
                col("event_id").between(lit(metrics["low"]), lit(metrics["high"]))
            )
            new_events, metrics = materialize_with_metrics(
                events.join(existing_ids, "event_id", "left_anti"), rows="count(*)"
            )
            if metrics["rows"]:
                self._add_batch(
                    new_events,
                    self._layouts(),
                    self._store.latest(MATRIX_NAME).info["numbered"],
                )

    def copy_to(self, store: Store, buckets: int | None = None) -> RatingMatrix:
        """Compact all batches into one version in a store with no matrix, and return the copy. The source is unchanged.

        The copy has one cell per pair and one file per bucket, and splits the keys that are currently skewed.
        It preserves all indices and event ids, so fitted models and the event feed remain compatible with it.

        :param buckets: defaults to this matrix's bucket count.
        """
        target = RatingMatrix(store)
        info = self._store.latest(MATRIX_NAME).info
        if target.is_started:
            raise FileExistsError(f"{store.root} already holds a matrix")
        by_user = self.read().sides["user_no"]
        layouts = self._new_layouts(buckets or info["buckets"])
        tables = {"events": self._events()} | {
            f"{side}s": self.numbering(side) for side in SIDE_NAMES
        }
        with scratch_scope(self._spark):
            cells = by_user.sums(
                by_user.cells, {"n": "n", "total": "total"}, ["movie_no"]
            )
            target._publish(cells, tables, layouts, info["numbered"])
        return target

    def numbering(self, side: str) -> DataFrame:
        """Return the id-to-index mapping for ``side``, which is ``user`` or ``movie``."""
        return self._store.read_all(
            MATRIX_NAME, f"{side}_id bigint, {side}_no bigint", f"{side}s"
        )

    def read(self) -> SparseMatrix:
        """Read the cells of all batches. A pair rated in several batches has one cell per batch."""
        versions = self._store.versions(MATRIX_NAME)
        root = f"{self._store.root}/{MATRIX_NAME}/"
        version_dirs = ",".join(version.path.removeprefix(root) for version in versions)

        def read_side(table_name: str, layout: PartitionLayout) -> MatrixSide:
            cells = layout.bucketing.read(
                self._spark,
                versions[-1].schema(table_name),
                f"{root}{{{version_dirs}}}/{table_name}",
            )
            return MatrixSide(layout, cells)

        return SparseMatrix(
            {
                layout.key: read_side(f"by_{side}", layout)
                for side, layout in self._layouts().items()
            }
        )

    def fit(self, lam: float = DEFAULT_LAMBDA) -> EffectsModel:
        """Fit movie and user effects from the stored cells alone. The effect tables include both ids and indices."""
        matrix = self.read()
        penalties = [make_variant(lam, MOVIE_AND_USER)]
        movie_totals = matrix.sums("movie_no", {"n_m": "n", "sum_m": "total"}).join(
            self.numbering(MOVIE.name), "movie_no"
        )
        movie_totals, metrics = materialize_with_metrics(
            movie_totals, n="coalesce(sum(n_m), 0)", mu="sum(sum_m) / sum(n_m)"
        )
        mu, lam = double(metrics["mu"]), double(lam)
        movies = movie_totals.selectExpr(
            "*", f"(sum_m - n_m * {mu}) / (n_m + {lam}) AS b_m"
        )
        user_residuals = matrix.sums(
            "user_no",
            {"n_u": "n", "left": f"total - n * ({mu} + b_m)"},
            movies["movie_no", "b_m"],
        )
        users = user_residuals.join(self.numbering(USER.name), "user_no")
        users = materialize(
            users.selectExpr(
                "user_id", "user_no", "n_u", f"left / (n_u + {lam}) AS b_u"
            )
        )
        return EffectsModel(
            metrics["mu"],
            metrics["n"],
            penalties,
            MOVIE_AND_USER,
            {MOVIE.name: movies, USER.name: users},
        )

    def predict(self, model: EffectsModel) -> DataFrame:
        """Return each rated pair's ids, indices, ``n``, ``mean_rating`` and ``pred``, using a model from :meth:`fit`."""
        by_user = self.read().sides["user_no"]
        users = select_cached(model.tables[USER.name], "user_no", "user_id", "b_u")
        pairs = by_user.sums(
            by_user.join(users),
            {"n": "n", "total": "total"},
            ["user_id", "b_u", "movie_no"],
        )
        movies = model.tables[MOVIE.name].select("movie_no", "movie_id", "b_m")
        joined = lookup_join(pairs, movies, "movie_no", "inner", origin=by_user.cells)
        return joined.select(
            *USER_MOVIE_KEY,
            "user_no",
            "movie_no",
            "n",
            *named_exprs(mean_rating="total / n", pred=model.prediction()),
        )

    def _events(self) -> DataFrame:
        return self._store.read_all(MATRIX_NAME, "event_id bigint", "events")

    def _new_layouts(self, buckets: int | None) -> dict[str, PartitionLayout]:
        return {
            side: PartitionLayout(
                f"{side}_no", buckets or get_shuffle_partitions(self._spark)
            )
            for side in SIDE_NAMES
        }

    def _layouts(self) -> dict[str, PartitionLayout]:
        info = self._store.latest(MATRIX_NAME).info
        return {
            side: PartitionLayout(
                f"{side}_no", info["buckets"], dict(info["splits"][side])
            )
            for side in SIDE_NAMES
        }

    def _add_batch(
        self,
        events: DataFrame,
        layouts: dict[str, PartitionLayout],
        index_offsets: dict[str, int],
    ) -> None:
        pairs = materialize(
            events.groupBy(USER_MOVIE_KEY).agg(
                *named_exprs(n="count(*)", total="sum(rating)", first="min(event_id)")
            )
        )
        tables = {"events": events.select("event_id").dropna()}
        cells = pairs
        index_counts = {}

        assignments = run_concurrently(
            self._spark,
            lambda side: self._newcomers(pairs, side, index_offsets.get(side, 0)),
            SIDE_NAMES,
        )
        for side, (new_indices, count) in zip(SIDE_NAMES, assignments, strict=True):
            tables[f"{side}s"], index_counts[side] = new_indices, count
            cells = lookup_join(
                cells,
                self.numbering(side).union(new_indices),
                f"{side}_id",
                "inner",
                origin=pairs,
            )
        self._publish(cells, tables, layouts, index_counts)

    def _publish(
        self,
        cells: DataFrame,
        tables: dict[str, DataFrame],
        layouts: dict[str, PartitionLayout],
        index_counts: dict[str, int],
    ) -> None:
        """Write ``cells`` bucketed by user and by movie, together with the other ``tables``, as a single version."""
        cells, metrics = materialize_with_metrics(
            cells.select("user_no", "movie_no", "n", "total"), cells="count(*)"
        )
        info = {
            "buckets": layouts[USER.name].buckets,
            "numbered": index_counts,
            "splits": {},
        }
        tables, bucketing = dict(tables), {}
        for side in SIDE_NAMES:
            layout = layouts[side].fitted_to(cells, metrics["cells"])
            tables[f"by_{side}"], bucketing[f"by_{side}"] = (
                layout.sliced(cells),
                layout.bucketing,
            )
            info["splits"][side] = list(layout.splits.items())
        self._store.publish(MATRIX_NAME, tables, info, bucketing=bucketing)

    def _newcomers(
        self, pairs: DataFrame, side: str, offset: int
    ) -> tuple[DataFrame, int]:
        """Assign indices from ``offset`` onwards to new users or movies, and return them with the updated total count."""
        key = f"{side}_id"
        new_ids = (
            pairs.groupBy(key)
            .agg(*named_exprs(first="min(first)"))
            .join(self.numbering(side), key, "left_anti")
        )
        new_indices = with_running_totals(
            new_ids, ["first", key], place="1"
        ).selectExpr(key, f"place + {offset - 1} AS {side}_no")
        new_indices, metrics = materialize_with_metrics(new_indices, rows="count(*)")
        return new_indices, offset + metrics["rows"]
