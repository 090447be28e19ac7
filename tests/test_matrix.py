"""Test the stored matrix's contents after batches, replays and interruptions, and that its operations avoid shuffles."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from halfstar.models.effects import MOVIE_AND_USER, fit_effects
from halfstar.models.rating_matrix import RatingMatrix
from halfstar.operators.matrix import SparseMatrix
from halfstar.plans.updates import rating_matrix_store
from halfstar.plans.updates_sql import RATING_MATRIX_STORE
from halfstar.sources.tables import read_valid_ratings
from halfstar.storage.store import Store, create_small_df
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, create_duckdb_views, plan_of, write_data

pytestmark = pytest.mark.side_by_side

EVENTS_SCHEMA = "event_id bigint, user_id bigint, movie_id bigint, rating double"


def count_shuffles_per_cell_scan(df):
    """Return the number of shuffles between each bucketed cell scan and the root of the query plan."""
    ancestors, counts = {}, []
    for line in plan_of(df).strip().splitlines():
        depth = re.match("[ :+-]*", line).end()
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line[depth:]}
        if "Bucketed:" in line:
            counts.append(
                sum(node.startswith("Exchange") for node in ancestors.values())
            )
    return counts


def test_indices_are_stable_and_assigned_by_id_then_by_first_event(spark, tmp_path):
    store = Store(spark, str(tmp_path / "Ann's folder"))
    matrix = RatingMatrix(store)
    matrix.start_from(
        create_small_df(spark, [(0, 50, 7, 5.0), (0, 20, 7, 1.0)], EVENTS_SCHEMA),
        buckets=2,
    )
    first_batch = [(5, 10, 9, 3.0), (3, 99, 7, 3.0), (3, 99, 7, 3.0), (6, 50, 7, 3.0)]
    for batch in (first_batch, [(1, 1, 1, 3.0), first_batch[0]], first_batch):
        matrix.add(create_small_df(spark, batch, EVENTS_SCHEMA))
    # The mean is 3 and all movie effects are 0, so with a penalty of 2 the nonzero user effects are 2 / 4 and -2 / 3.
    expected = [(20, 7, 0, 0, 1, 1.0, 7 / 3), (50, 7, 1, 0, 2, 4.0, 3.5)]
    expected += [
        (99, 7, 2, 0, 1, 3.0, 3.0),
        (10, 9, 3, 1, 1, 3.0, 3.0),
        (1, 1, 4, 2, 1, 3.0, 3.0),
    ]
    assert_same_rows(matrix.predict(matrix.fit(lam=2)), expected)
    assert len(store.versions("matrix")) == 3


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_copy_compacts_batches_into_new_buckets_and_resumes_incremental_updates(
    sessions, session
):
    spark = sessions[session]
    matrix = RatingMatrix(Store(spark))
    # Movie 7 fits in the initial single bucket, but becomes a hot key that must be split with four buckets.
    matrix.start_from(
        create_small_df(
            spark, [(0, user, 7, 1.0 + user % 5) for user in range(300)], EVENTS_SCHEMA
        ),
        buckets=1,
    )
    processed_events = [(1, 5, 7, 4.0), (2, 900, 8, 2.0)]
    matrix.add(create_small_df(spark, processed_events, EVENTS_SCHEMA))
    model = matrix.fit()
    copy = matrix.copy_to(Store(spark), buckets=4)

    assert_same_rows(copy.predict(model), matrix.predict(model))
    by_user, by_movie = (copy.read().sides[key] for key in ("user_no", "movie_no"))
    assert by_user.cells.count() == by_movie.cells.count() == 301
    assert len(by_user.cells.inputFiles()) == 4 and list(by_movie.layout.splits) == [0]

    copy.add(
        create_small_df(spark, [*processed_events, (3, -1, 9, 3.0)], EVENTS_SCHEMA)
    )
    updated_cells = (
        copy.predict(copy.fit()).where("user_id IN (5, 900, -1)").drop("pred")
    )
    assert_same_rows(
        updated_cells,
        [(5, 7, 5, 0, 2, 2.5), (900, 8, 300, 1, 1, 2.0), (-1, 9, 301, 2, 1, 3.0)],
    )
    assert matrix.read().sides["user_no"].cells.count() == 302


def test_copy_supports_empty_matrix_and_refuses_to_overwrite(spark):
    matrix = RatingMatrix(Store(spark))
    store = Store(spark)
    matrix.start_from(create_small_df(spark, [], EVENTS_SCHEMA))
    assert matrix.copy_to(store).read().sides["movie_no"].cells.isEmpty()
    with pytest.raises(FileExistsError):
        matrix.copy_to(store)


def test_feed_is_appended_without_rereading_ratings_despite_interruptions(
    spark, awkward_data, tmp_path, despite_stops
):
    output_dir = tmp_path / "out"
    RatingMatrix(Store(spark, str(output_dir))).start_from(
        read_valid_ratings(spark, awkward_data)
    )
    feed_only_dir = write_data(
        tmp_path / "data", rating_feed=make_edge_case_tables()["rating_feed"]
    )
    result = despite_stops(
        output_dir,
        lambda: rating_matrix_store(spark, feed_only_dir, str(output_dir), batches=2),
    )
    assert_same_rows(
        result,
        create_duckdb_views(awkward_data).sql(RATING_MATRIX_STORE).to_arrow_table(),
    )


def test_effects_match_plain_fit_and_both_sides_join_and_aggregate_without_shuffle(
    cramped, small_data
):
    matrix = RatingMatrix(Store(cramped))
    ratings = read_valid_ratings(cramped, small_data)
    matrix.start_from(ratings, buckets=3)
    matrix_model = matrix.fit()
    reference_model = fit_effects(ratings, effects=MOVIE_AND_USER)
    for effect in MOVIE_AND_USER:
        assert_same_rows(
            matrix_model.effect_table(effect), reference_model.effect_table(effect)
        )
        side = matrix.read().sides[f"{effect.name}_no"]
        totals = side.sums(
            side.join(matrix_model.tables[effect.name]),
            {"left": f"total - n * {effect.column}"},
        )
        assert count_shuffles_per_cell_scan(totals) == [
            0
        ] and "Broadcast" not in plan_of(totals)


@pytest.mark.parametrize(
    ("session", "key", "shuffles"),
    [
        ("roomy", "id % 500", [0]),
        ("roomy", "least(id, 500)", [0, 1]),
        ("cramped", "least(id, 500)", [1]),
    ],
    ids=["in place", "only a split key is regrouped", "without broadcasts"],
)
def test_sums_with_join_on_other_key_shuffle_at_most_once(
    sessions, session, key, shuffles
):
    cells = (
        sessions[session]
        .range(900, numPartitions=6)
        .selectExpr(f"{key} AS a", "least(id % 70, 40) AS b")
    )
    weights = sessions[session].range(41).selectExpr("id AS b", "id * id AS weight")
    sums = SparseMatrix.in_scratch(cells, ["a", "b"], 900).sums(
        "a", {"total": "weight"}, weights
    )
    assert count_shuffles_per_cell_scan(sums) == shuffles
    assert_same_rows(
        sums, cells.join(weights, "b").groupBy("a").agg(F.sum("weight").alias("total"))
    )


def test_heavily_duplicated_cell_is_spread_across_buckets(cramped):
    cells = cramped.range(1200, numPartitions=12).selectExpr(
        "if(id % 10 = 0, id, -1) AS a", "7L AS b"
    )
    matrix = SparseMatrix.in_scratch(cells, ["a", "b"], 1200)
    side = matrix.sides["a"]
    assert side.cells.where("a = -1").select(input_file_name()).distinct().count() > 1
    assert_same_rows(matrix.sums("a", {"count": "1"}), cells.groupBy("a").count())
    assert side.join(cells.select("a").distinct()).count() == 1200
