"""A small synthetic test dataset with heavy skew and deliberately malformed values and text."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
FEED_START = datetime(2025, 1, 4, tzinfo=UTC)

TITLES = [
    "Alpha (1995)",
    "Beta (1995)",
    "Gamma (1958)",
    "Delta (1959)",
    "Range (1992-1995)",
    "Trailing space (1995) ",
    "Wide brackets（2001）",
    "Wide digits (２００１)",
    "Clapper 2001🎬",
    "Signed (+199)",
    "Ancient (0007)",
    "Line break (2001\n",
    "1995)",
    "abc",
    "",
    None,
]
GENRES = [
    "A|B",
    "B|A",
    "A",
    "a",
    "A |",
    "|",
    "A|A|C",
    "C|(no genres listed)",
    "(no genres listed)",
    "É|𝔸",
    "",
    None,
]
EDGE_CASE_RATINGS = [None, NAN, INFINITY, -INFINITY, -1.0, 0.0, 0.49, 5.5, 2.75]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -5,
    1,
    4_000_000_000,
    4_000_000_001,
    1_700_000_000_000,
    2**63 - 1,
]

RATING_LINES = [
    "1::2::3.5::100",
    "1::2::3.5::100",
    " 007 :: 02 :: 5 :: 9 ",
    "1::3::0.5::999999999999999999",
    "1::4::5.01::1",
    "1::5::.5::1",
    "1::5::4.::1",
    "1::5::4,5::1",
    "1::5::1e0::1",
    "1::9::NA::",
    "1::2::3::2020-01-01",
    "1::2::3::1234567890123456789",
    "1::2::3::4\u2028",
    "\t1::2::3::4",
    "+1::2::3::4",
    "１::2::3::4",
    "1:::2::3::4",
    "1::::3::4",
    "1::2::3",
    "1::2::3::4::",
    "1,2,3,4",
    "user::movie::rating::time",
    "",
    None,
]
MOVIE_LINES = [
    '2::"Quoted" Tale, A: Part II (1995)::A|B',
    "002::Listed again (2000)::C",
    "3::A::B (2000)::C",
    " 4 ::Short (1990)",
    "5",
    "6:::Colon (1991)::::",
    "x7::Lettered (1999)::A",
    "",
    None,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table except the archives, skewed toward one movie, one user and one duplicated row."""
    rng = random.Random(seed)
    movie_ids = [-(2**62), -3, 0, *range(1, 75), 2**62, 2**62 + 1]
    user_ids = [-(2**62), -1, *range(40), 2**62, 2**62 + 1]

    def make_rating(timestamps: range) -> tuple:
        return (
            user_ids[5] if rng.random() < 0.3 else rng.choice(user_ids),
            (
                movie_ids[4]
                if rng.random() < 0.3
                else rng.choice(movie_ids[: rng.choice([8, 30, 99])])
            ),
            (
                rng.choice(EDGE_CASE_RATINGS)
                if rng.random() < 0.08
                else rng.randint(1, 10) / 2
            ),
            (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.08
                else rng.choice(timestamps)
            ),
        )

    ts_range = range(1_400_000_000, 1_520_000_000)
    ratings = [make_rating(ts_range) for _ in range(1200)] + [(7, 7, 4.0, None)] * 300
    ratings += [
        (100 + i, 100 + i // 2, rng.randint(1, 10) / 2, ts_range[0]) for i in range(40)
    ]
    rng.shuffle(ratings)
    probe_ratings = [make_rating(ts_range) for _ in range(300)] + ratings[:30]
    probe_ratings += [(999, 1, 3.0, 5), (1, 998, 3.0, 5), (999, 999, 1.0, 5)]
    catalogue_ids = [movie_id for movie_id in movie_ids if movie_id % 9] + [998]

    events = []
    for event_id in range(1, 401):
        received_at = FEED_START + timedelta(
            minutes=40 * event_id, microseconds=event_id % 2
        )
        received_ts = int(received_at.timestamp())
        user_id, movie_id, rating, ts = make_rating(
            range(
                received_ts - 172_800 - 1200,
                received_ts + 600,
                rng.choice([600, 1200, 86_400]),
            )
        )
        is_new_user = event_id % 50 == 0
        is_new_movie = event_id % 70 == 0
        events.append(
            (
                event_id * 3,
                user_id + 900 * is_new_user,
                movie_id + 900 * is_new_movie,
                rating,
                ts,
                received_at,
            )
        )

    return {
        "ratings": [(i * 7 - 50, *row) for i, row in enumerate(ratings)],
        "movies": [
            (movie_id, rng.choice(TITLES), rng.choice(GENRES))
            for movie_id in catalogue_ids
        ],
        "probe_ratings": [(i, *row) for i, row in enumerate(probe_ratings)],
        "rating_feed": events + rng.sample(events, 40) + [events[10]] * 200,
        "rating_lines": list(enumerate(RATING_LINES, 1)),
        "movie_lines": list(enumerate(MOVIE_LINES, 1)),
    }
