"""Tests for top-k, running totals and unseen-movie ranking against plain Python results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc

from halfstar.operators.ranking import (
    order_by_score_desc,
    top_k_unseen,
    with_running_totals,
    top_k,
)
from tests.support import assert_same_rows, plan_of

pytestmark = pytest.mark.side_by_side


def test_top_k_ignores_floating_point_error_and_breaks_ties_by_id(spark):
    df = spark.createDataFrame(
        [("g", 2, 0.1 + 0.2), ("g", 1, 0.3), ("g", 3, 0.2)],
        "g string, id int, score double",
    )
    assert_same_rows(
        top_k(df, ["g"], order_by_score_desc("score", "id"), 2).select("id", "rank"),
        [(1, 1), (2, 2)],
    )


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS g", "id")
    assert "Partial" in plan_of(top_k(df, ["g"], ["id"], 10))
    assert "TakeOrderedAndProject" in plan_of(top_k(df, [], ["g", "id"], 10))


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_running_totals_accumulate_across_range_partitions(sessions, session):
    groups = {1: [3], 2: list(range(-20, 180)), 3: [1, 1, 1]}
    rows = [
        (group, position, value)
        for group, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = sessions[session].createDataFrame(rows[::-1], "g int, place int, value long")
    expected = [
        (group, position, values[position], position + 1, total)
        for group, values in groups.items()
        for position, total in enumerate(accumulate(values))
    ]
    assert_same_rows(
        with_running_totals(df, ["place"], ["g"], rank="1", total="value"), expected
    )


@pytest.mark.parametrize(("session", "k"), [("roomy", 10), ("cramped", 70)])
def test_top_k_unseen_returns_highest_ranked_unseen_movies(sessions, session, k):
    session = sessions[session]
    rng = random.Random(1)
    movies = list(range(900))
    seen_by_user = {
        1: [],
        2: movies,
        3: movies[:-3],
        4: movies[:64],
        5: movies[:127] + [5, 5, 5000],
        6: [movie for movie in movies if movie % 64 != 63],
        7: rng.sample(movies, 700),
        8: movies[64:],
    }
    rankings = {0: movies, 1: movies[::-1]}
    seen_pairs = [
        (user, movie) for user in seen_by_user for movie in seen_by_user[user]
    ]
    actual_df = top_k_unseen(
        session.createDataFrame(
            [(user, user // 8) for user in seen_by_user], "user_id long, list int"
        ),
        session.createDataFrame(
            [
                (list_id, movie, position)
                for list_id, ranking in rankings.items()
                for position, movie in enumerate(ranking)
            ],
            "list int, movie_id long, place int",
        ),
        session.createDataFrame(seen_pairs, "user_id long, movie_id long"),
        [asc("place")],
        k,
        ["list"],
    )
    expected = [
        (user, rank, movie)
        for user, history in seen_by_user.items()
        for rank, movie in enumerate(
            [movie for movie in rankings[user // 8] if movie not in history][:k], 1
        )
    ]
    assert_same_rows(actual_df.select("user_id", "rank", "movie_id"), expected)
