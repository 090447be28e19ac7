"""Tests for set similarity and catalogue linking against a brute-force all-pairs search. All titles are fictional."""

import io
import random
import re
import zipfile
from fractions import Fraction

import pytest

from halfstar.operators.set_similarity import find_most_similar_sets
from halfstar.plans.linking import catalogue_links
from halfstar.sources.archives import MOVIES_MEMBER
from halfstar.storage.store import Store, create_small_df
from tests.support import (
    assert_same_rows,
    create_duckdb_views,
    write_data,
    make_zip_bytes,
)

pytestmark = pytest.mark.side_by_side


def reference_best_match(items, entries, threshold):
    scored = [
        (-Fraction(len(items & other), len(items | other)), id_)
        for id_, other in entries
        if items & other
    ]
    neg_similarity, id_ = min(scored, default=(0, None))
    return (
        (id_, float(-neg_similarity))
        if -neg_similarity >= Fraction(str(threshold))
        else (None, None)
    )


@pytest.mark.parametrize(
    ("session", "threshold", "small_set"),
    [("roomy", 0.6, 8), ("cramped", 0.6, 4), ("roomy", 0.35, 0), ("roomy", 1, 3)],
)
def test_most_similar_sets_match_brute_force(sessions, session, threshold, small_set):
    rng = random.Random(0)

    def generate_item_lists(count):
        weights = [1 / (1 + item) for item in range(40)]
        return [
            None,
            [],
            [None],
            *(
                rng.choices(range(40), weights, k=rng.randint(1, 25))
                for _ in range(count)
            ),
        ]

    queries = list(enumerate(generate_item_lists(300)))
    entries = list(enumerate(generate_item_lists(400)))
    entry_sets = [(id_, set(items or []) - {None}) for id_, items in entries]
    expected = [
        (query_id, *reference_best_match(set(items or []), entry_sets, threshold))
        for query_id, items in queries
    ]
    queries_df = create_small_df(
        sessions[session], queries, "row int, items array<int>"
    )
    entries_df = create_small_df(
        sessions[session], entries, "id bigint, items array<int>"
    )
    assert_same_rows(
        find_most_similar_sets(queries_df, entries_df, threshold, small_set).drop(
            "items"
        ),
        expected,
    )
    assert sum(id_ is not None for _, id_, _ in expected) > 5


def test_mutually_similar_sets_avoid_all_pairs_comparison(spark):
    entries_df = spark.range(40_000).selectExpr(
        "id", "array(-1L, -2L, -3L, id) AS items"
    )
    queries_df = spark.range(39_999, 80_000).selectExpr(
        "array(-1L, -2L, -3L, id) AS items"
    )
    match_counts_df = (
        find_most_similar_sets(queries_df, entries_df, 0.6)
        .groupBy("id", "similarity")
        .count()
    )
    assert_same_rows(match_counts_df, [(39_999, 1.0, 1), (0, 0.6, 40_000)])


def test_catalogue_links_use_first_line_per_source_id(spark, tmp_path):
    titles = {
        5: "Ferry, The (2003)",
        4: "The Ferry (2003)",
        6: "Été à Zell (1999)",
        7: "a b c d",
        8: "?",
        9: None,
    }
    lines = [
        " 01 ::THE FERRY (2003)::A",
        "1::Été à Zell (1999)::A",
        "2::Ete a Zell (1999)",
        "3::a b c e::x::y",
    ]
    lines = list(enumerate([*lines, "4", "x::?"]))
    archives = [
        (3, "later.zip", make_zip_bytes({MOVIES_MEMBER: "1::a b c d::A\r2::?::A"})),
        (2, "first.zip", make_zip_bytes({MOVIES_MEMBER: "header\r\n1::ÉTÉ À ZELL::A"})),
        (1, "cut.zip", make_zip_bytes({MOVIES_MEMBER: "1::Ferry, The (2003)::A"})[:-9]),
    ]
    movies = [(movie_id, title, None) for movie_id, title in titles.items()]
    data_dir = write_data(
        tmp_path / "data", movies=movies, movie_lines=lines, rating_archives=archives
    )
    expected = [
        ("text", 1, "THE FERRY (2003)", 4, 1.0),
        ("text", 2, "Ete a Zell (1999)", None, None),
        ("text", 3, "a b c e", 7, 0.6),
        ("text", 4, "", None, None),
        ("zip", 1, "ÉTÉ À ZELL", 6, 0.75),
        ("zip", 2, "?", None, None),
    ]
    links_df = catalogue_links(spark, data_dir, str(tmp_path / "out"))
    assert links_df.columns == [
        "source",
        "source_id",
        "title",
        "movie_id",
        "similarity",
    ]
    assert_same_rows(links_df, expected)
    assert_same_rows(
        Store(spark, str(tmp_path / "out")).read("catalogue_links"), expected
    )


def test_catalogue_links_match_brute_force(spark, medium_data):
    def tokenize(title):
        return set(re.findall(r"[^\W_]+", (title or "").lower()))

    conn = create_duckdb_views(medium_data)
    first_titles = {}
    lines = conn.sql(
        "SELECT 'text', line FROM movie_lines WHERE line IS NOT NULL ORDER BY line_id"
    ).fetchall()
    for (content,) in conn.sql(
        "SELECT content FROM rating_archives ORDER BY archive_id"
    ).fetchall():
        if (
            zipfile.is_zipfile(file := io.BytesIO(content))
            and MOVIES_MEMBER in zipfile.ZipFile(file).namelist()
        ):
            lines += [
                ("zip", line.decode())
                for line in zipfile.ZipFile(file).read(MOVIES_MEMBER).splitlines()
            ]
    for source, line in lines:
        source_id, title, *_ = *line.split("::", 2), ""
        if re.fullmatch(" *[0-9]{1,18} *", source_id):
            first_titles.setdefault((source, int(source_id)), title)
    entries = [
        (movie_id, tokenize(title))
        for movie_id, title, _ in conn.sql("FROM movies").fetchall()
    ]
    expected = [
        (*key, title, *reference_best_match(tokenize(title), entries, 0.6))
        for key, title in first_titles.items()
    ]
    assert_same_rows(catalogue_links(spark, medium_data), expected)
