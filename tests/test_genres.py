"""Test frequent itemsets against brute-force enumeration, and preference strengths against a dense solver."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from halfstar.functions.catalogue import NO_GENRES
from halfstar.models.preferences import fit_strengths
from halfstar.operators.itemsets import find_frequent_itemsets, with_lift
from halfstar.plans.genres import genre_preference_strengths
from halfstar.storage.store import create_small_df
from tests.support import assert_same_rows, read_ratings_pandas, write_data

pytestmark = pytest.mark.side_by_side

MATCHES_SCHEMA = "item int, rival int, games bigint, wins double"


def reference_strengths(wins):
    strengths = np.zeros(len(wins))
    games = wins + wins.T
    for _ in range(100):
        win_probs = 1 / (1 + np.exp(strengths - strengths[:, None]))
        variances = games * win_probs * win_probs.T
        gradient = (wins * win_probs.T - wins.T * win_probs).sum(axis=1) - strengths
        strengths += np.linalg.solve(
            np.diag(1 + variances.sum(axis=1)) - variances, gradient
        )
    return strengths


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_itemsets_and_lifts_match_brute_force_enumeration(sessions, session):
    rng = random.Random(0)
    weights = Counter()
    values = Counter()
    baskets = [
        (rng.choices("aaabbcdefg", k=rng.randrange(7)), rng.randint(1, 3), i)
        for i in range(200)
    ]
    for items, weight, value in baskets:
        for subset in (
            subset
            for size in range(1, 7)
            for subset in combinations(sorted(set(items)), size)
        ):
            weights[subset] += weight
            values[subset] += value
    # A basket with thousands of infrequent items has too many subsets to enumerate.
    baskets += [([None, *map(str, range(3000))], 1, 0), (None, 1, 0)]
    expected = [
        (
            list(items),
            weight,
            values[items],
            weight / 500,
            weight / 500 / math.prod(weights[i,] / 500 for i in items),
        )
        for items, weight in weights.items()
        if weight >= 12
    ]
    baskets_df = create_small_df(
        sessions[session], baskets, "items array<string>, weight bigint, value bigint"
    )
    assert_same_rows(with_lift(find_frequent_itemsets(baskets_df, 12), 500), expected)
    assert max(len(items) for items, *_ in expected) >= 4


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_genre_strengths_match_dense_solver(spark, datasets, data):
    ratings_by_user = defaultdict(lambda: defaultdict(list))
    pair_wins = Counter()
    for row in read_ratings_pandas(datasets[data]).dropna(subset="genres").itertuples():
        for genre in set(row.genres.split("|")) - {"", NO_GENRES}:
            ratings_by_user[row.user_id][genre].append(row.rating)
    for ratings_by_genre in ratings_by_user.values():
        means = {
            genre: round(np.mean(values), 9)
            for genre, values in ratings_by_genre.items()
        }
        pair_wins.update(
            {
                (a, b): (1 + np.sign(means[a] - means[b])) / 2
                for a, b in permutations(means, 2)
            }
        )
    genres = sorted({genre for genre, _ in pair_wins})
    wins = np.array([[pair_wins[a, b] for b in genres] for a in genres])
    actual = sorted(genre_preference_strengths(spark, datasets[data]).collect())
    assert [row[:3] for row in actual] == list(
        zip(genres, (wins + wins.T).sum(axis=1), wins.sum(axis=1), strict=True)
    )
    np.testing.assert_allclose(
        [row.strength for row in actual], reference_strengths(wins), atol=1e-7
    )
    sorted_by_strength = sorted(actual, key=lambda row: round(row.strength, 6))
    assert [row.rank for row in sorted_by_strength] == list(range(1, len(genres) + 1))


@pytest.mark.parametrize(
    ("session", "matches"),
    [
        (
            "roomy",
            [(0, 1, 10**9, 1e9), (1, 2, 10**9, 7e8), (0, 2, 1, 0.0), (3, 4, 2, 0.5)],
        ),
        ("cramped", [(0, 1, 10, 6.0), (1, 2, 4, 1.5)]),
    ],
    ids=["unbeaten and apart", "summed by Spark"],
)
def test_fit_strengths_matches_dense_solver(sessions, session, matches):
    wins = np.zeros([1 + max(rival for _, rival, *_ in matches)] * 2)
    for item, rival, games, item_wins in matches:
        wins[item, rival], wins[rival, item] = item_wins, games - item_wins
    actual = sorted(
        fit_strengths(
            create_small_df(sessions[session], matches, MATCHES_SCHEMA)
        ).collect()
    )
    np.testing.assert_allclose(
        [row.strength for row in actual], reference_strengths(wins), atol=1e-6
    )


def test_genre_ranking_ignores_user_bias_and_breaks_ties_by_name(spark, tmp_path):
    # "Saga" has by far the highest mean rating, but the only user who rated multiple genres rates it lowest.
    ratings = [(i, i, 1, 5.0, 1) for i in range(1, 20)] + [
        (20, 0, 1, 1.0, 1),
        (21, 0, 2, 2.0, 1),
    ]
    data_dir = write_data(
        tmp_path,
        ratings=ratings,
        movies=[(1, None, "Saga"), (2, None, "farce|Farce|Farce")],
    )
    ranking = genre_preference_strengths(spark, data_dir).drop("strength")
    assert_same_rows(
        ranking, [("Saga", 2, 0.0, 1), ("Farce", 2, 1.5, 2), ("farce", 2, 1.5, 3)]
    )
