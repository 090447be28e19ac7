"""Test k-cores and connected components against pure Python reference implementations."""

import random
from collections import Counter

import pytest

from halfstar.operators.graph import compute_k_core, find_rating_components
from halfstar.plans.quality import dense_rating_core, rating_graph_components
from halfstar.storage.store import create_small_df
from tests.support import assert_same_rows, read_ratings_pandas

pytestmark = pytest.mark.side_by_side

PAIRS_SCHEMA = "user_id bigint, movie_id bigint"


def reference_k_core(pairs, min_degree):
    while True:
        user_degrees, movie_degrees = Counter(user for user, _ in pairs), Counter(
            movie for _, movie in pairs
        )
        remaining_pairs = {
            (user, movie)
            for user, movie in pairs
            if min(user_degrees[user], movie_degrees[movie]) >= min_degree
        }
        if remaining_pairs == pairs:
            return remaining_pairs
        pairs = remaining_pairs


def reference_connected_components(pairs):
    components = {}
    for user, movie in pairs:
        merged = components.get(("user", user), {("user", user)}) | components.get(
            ("movie", movie), {("movie", movie)}
        )
        components.update(dict.fromkeys(merged, merged))
    for node, members in components.items():
        movies = [node_id for node_type, node_id in members if node_type == "movie"]
        yield *node, min(movies), len(members) - len(movies), len(movies)


@pytest.mark.parametrize(
    ("session", "data", "least"), [("roomy", "small", 20), ("cramped", "awkward", 5)]
)
def test_k_core_matches_reference(sessions, datasets, session, data, least):
    data_dir = datasets[data]
    pairs = (
        read_ratings_pandas(data_dir)
        .groupby(["user_id", "movie_id"])
        .rating.agg(list)
        .to_dict()
    )
    expected = [
        (*pair, len(pairs[pair]), sum(pairs[pair]) / len(pairs[pair]))
        for pair in reference_k_core(set(pairs), least)
    ]
    assert 0 < len(expected) < len(pairs)
    assert_same_rows(
        dense_rating_core(sessions[session], data_dir, least, least), expected
    )


def test_k_core_removals_cascade_along_chain(spark):
    cycle = [(user, movie) for user in (-1, -2) for movie in (-1, 0)]
    chain = [(user, movie) for user in range(6) for movie in (user, user + 1)]
    assert_same_rows(
        compute_k_core(create_small_df(spark, cycle + chain, PAIRS_SCHEMA), 2, 2), cycle
    )
    assert_same_rows(
        compute_k_core(create_small_df(spark, chain, PAIRS_SCHEMA), 2, 2), []
    )


def test_connected_components_match_reference(cramped, awkward_data):
    pairs = (
        read_ratings_pandas(awkward_data)[["user_id", "movie_id"]].to_numpy().tolist()
    )
    assert_same_rows(
        rating_graph_components(cramped, awkward_data),
        list(reference_connected_components(pairs)),
    )


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_long_chain_is_one_component_and_equal_user_and_movie_ids_are_distinct_nodes(
    sessions, session
):
    movies = random.Random(3).sample(range(1000), 300)
    pairs = [
        (user, movie) for user in range(299) for movie in movies[user : user + 2]
    ] + [(5000, 6000), (6000, 5000)]
    assert_same_rows(
        find_rating_components(create_small_df(sessions[session], pairs, PAIRS_SCHEMA)),
        list(reference_connected_components(pairs)),
    )
