"""Test ingestion of zip archives and text files. All inputs are synthetic, including the deliberately corrupted ones."""

import zipfile

import pytest

from halfstar.plans.ingest import (
    archive_ingest,
    archive_load_report,
    parse_rating_lines,
    scan_zip_member,
    text_export_ingest,
)
from halfstar.sources import archives, zips
from halfstar.sources.delimited import parse_movies, parse_ratings, read_text_files
from halfstar.storage.store import Store, create_small_df
from tests.support import assert_same_rows, configured, write_data, make_zip_bytes

RATINGS = archives.RATINGS_MEMBER
MOVIES = archives.MOVIES_MEMBER
EXPORT_ZIP = make_zip_bytes(
    {
        RATINGS: "1::07::4::9\nbroken\n2::8::NA::\n",
        MOVIES: "7::First (1999)::A\n007::Again::B\nx::y::z",
    }
)


def test_parse_ratings_assigns_first_matching_status(spark):
    expected = [
        (" 01 :: 2 :: 4.5 :: 9 ", 1, 2, 4.5, 9, "ok"),
        ("1::2::4::", 1, 2, 4.0, None, "bad_ts"),
        ("1::2::99::x", 1, 2, 99.0, None, "bad_rating"),
        ("1:::2::NA::9", 1, None, None, 9, "bad_id"),
        ("1::2::3::4::5", None, None, None, None, "bad_shape"),
        (None, None, None, None, None, "bad_shape"),
    ]
    assert_same_rows(
        parse_ratings(
            create_small_df(spark, [row[:1] for row in expected], "line string")
        ),
        expected,
    )


def test_parse_movies_preserves_text(spark):
    expected = [
        (
            '1::"Quoted" Tale, A: Part II (1995)::Drama',
            1,
            '"Quoted" Tale, A: Part II (1995)',
            "Drama",
        ),
        ("2::Short (1990)", 2, "Short (1990)", ""),
        ("3::A::B (2000)::C", 3, "A", "B (2000)::C"),
        ("", None, "", ""),
        (None, None, None, None),
    ]
    assert_same_rows(
        parse_movies(
            create_small_df(spark, [row[:1] for row in expected], "line string")
        ),
        expected,
    )


def test_invalid_rating_lines_are_quarantined(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data", rating_lines=[(1, "1::2::3::4"), (2, "1::2::30::4")]
    )
    parse_rating_lines(spark, data_dir, str(tmp_path / "out"))
    snapshot = Store(spark, str(tmp_path / "out")).latest("parsed")
    assert_same_rows(snapshot.table("ratings"), [(1, 1, 2, 3.0, 4)])
    assert_same_rows(snapshot.table("quarantine"), [(2, "1::2::30::4", "bad_rating")])


def test_text_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 601)]
    (tmp_path / "b.dat").write_text("\r\n".join(lines[400:]))
    (tmp_path / "a.dat").write_text("\n".join(lines[:400]) + "\n")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert_same_rows(
            read_text_files(spark, str(tmp_path)), list(enumerate(lines, 1))
        )


def test_text_export_loads_from_directories_and_rerun_overwrites_it(spark, tmp_path):
    def write_and_ingest(ratings_text):
        for name, text in {
            "rating_lines": ratings_text,
            "movie_lines": "7::First (1999)::A\n7::Again::B\n?",
        }.items():
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / "part.dat").write_text(text)
        return text_export_ingest(spark, str(tmp_path), str(tmp_path / "out"))

    assert_same_rows(
        write_and_ingest("1::7::4::9"), [(1, 1, 7, 4.0, 9, "First (1999)", "A", 1999)]
    )
    write_and_ingest("header\n2::8::9.5::")
    snapshot = Store(spark, str(tmp_path / "out")).latest("export")
    assert_same_rows(
        snapshot.table("ratings"), [(2, 2, 8, 9.5, None, None, None, None)]
    )
    rejected = [("ratings", 1, "header", "bad_shape"), ("movies", 3, "?", "bad_id")]
    assert_same_rows(snapshot.table("rejected_lines"), rejected)
    assert_same_rows(
        snapshot.table("repeated_movies").select("movie_id", "listings"), [(7, 2)]
    )


@pytest.mark.parametrize("chunk", [3, zips.CHUNK_CHARACTERS])
def test_zip_members_are_split_on_universal_newlines(
    spark, tmp_path, monkeypatch, chunk
):
    monkeypatch.setattr(zips, "CHUNK_CHARACTERS", chunk)
    monkeypatch.setattr(zips, "CHUNKS_PER_BATCH", 2)
    member_bytes = "ab\r\nc\rd\n\n é\u2028f \r\r\n".encode() + b"\xffg"
    content = make_zip_bytes(
        {RATINGS: member_bytes, MOVIES: "\n", f"backup/{RATINGS}": "ignored"}
    )
    lines = scan_zip_member(
        spark, write_data(tmp_path, rating_archives=[(5, "a.zip", content)])
    )
    expected = ["ab", "c", "d", "", " é\u2028f ", "", "\ufffdg"]
    assert_same_rows(
        lines,
        [(5, MOVIES, 1, ""), *((5, RATINGS, *line) for line in enumerate(expected, 1))],
    )


def test_unreadable_archives_are_reported_and_yield_no_lines(spark, tmp_path):
    uncompressed_zip = make_zip_bytes(
        {RATINGS: "1::2::3::4", MOVIES: "2::a::b"}, zipfile.ZIP_STORED
    )
    contents = [
        None,
        b"",
        b"no zip",
        EXPORT_ZIP[:-30],
        uncompressed_zip.replace(b"1::2", b"9::9"),
        make_zip_bytes({MOVIES: "only"}),
    ]
    data_dir = write_data(
        tmp_path / "data",
        rating_archives=[(i, "a.zip", content) for i, content in enumerate(contents)],
    )
    assert_same_rows(
        scan_zip_member(spark, data_dir, str(tmp_path / "out")),
        [(5, MOVIES, 1, "only")],
    )
    problems = (
        Store(spark, str(tmp_path / "out")).read("archive_problems").drop("file_name")
    )
    corrupt_archives = [
        (archive_id, None, "not_a_complete_zip") for archive_id in range(1, 5)
    ]
    assert_same_rows(
        problems,
        [(0, None, "no_content"), *corrupt_archives, (5, RATINGS, "missing_member")],
    )


def test_ratings_join_only_to_movies_from_same_archive(spark, tmp_path):
    contents = [
        EXPORT_ZIP,
        make_zip_bytes({RATINGS: "1::7::1::1", MOVIES: ""}),
        make_zip_bytes({RATINGS: "1::7::1::1"}),
    ]
    data_dir = write_data(
        tmp_path / "data",
        rating_archives=[(i, "a.zip", content) for i, content in enumerate(contents)],
    )
    assert_same_rows(
        archive_ingest(spark, data_dir, str(tmp_path / "out")),
        [
            (0, 1, 1, 7, 4.0, 9, "First (1999)", "A"),
            (0, 3, 2, 8, *[None] * 4),
            (1, 1, 1, 7, 1.0, 1, None, None),
        ],
    )
    snapshot = Store(spark, str(tmp_path / "out")).latest("loads")
    assert_same_rows(
        snapshot.table("rejected_archives"), [(2, "a.zip", MOVIES, "missing_member")]
    )
    assert_same_rows(
        snapshot.table("rejected_lines"),
        [
            (0, "ratings", 2, "broken", "bad_shape"),
            (0, "movies", 3, "x::y::z", "bad_id"),
        ],
    )


def test_load_report_includes_every_archive(spark, tmp_path):
    uploads = [
        (1, "good.zip", EXPORT_ZIP),
        (2, "bare.zip", make_zip_bytes({})),
        (3, "lost.zip", None),
    ]
    assert_same_rows(
        archive_load_report(spark, write_data(tmp_path, rating_archives=uploads)),
        [
            (1, "good.zip", "loaded", 2, 1, 1, 2),
            (2, "bare.zip", "missing_member", 0, 0, 0, 0),
            (3, "lost.zip", "no_content", 0, 0, 0, 0),
        ],
    )


def test_incremental_ingest_loads_each_archive_once_despite_interruptions(
    spark, tmp_path, despite_stops
):
    upload_dir = tmp_path / "rating_archives"
    upload_dir.mkdir()
    (upload_dir / "notes.txt").write_text("not an archive")

    def ingest():
        return archive_ingest(spark, str(tmp_path), str(tmp_path / "out"))

    (upload_dir / "b.zip").write_bytes(EXPORT_ZIP)
    assert ingest().count() == 2

    def upload_and_ingest():
        for name in ("a.zip", "c.zip"):
            (upload_dir / name).write_bytes(EXPORT_ZIP)
            ingest()
        return ingest()

    loaded = despite_stops(tmp_path, upload_and_ingest)
    assert_same_rows(
        loaded.groupBy("archive_id").count().drop("archive_id"), [(2,)] * 3
    )


def test_repaired_upload_is_loaded_exactly_once(spark, tmp_path):
    (tmp_path / "rating_archives").mkdir()
    outcomes = []
    for content in (
        EXPORT_ZIP[:40],
        EXPORT_ZIP[:40],
        EXPORT_ZIP,
        EXPORT_ZIP,
        make_zip_bytes({RATINGS: "1::1::1::1", MOVIES: ""}),
    ):
        (tmp_path / "rating_archives/a.zip").write_bytes(content)
        (row,) = archive_load_report(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        outcomes.append(
            (
                row.status,
                row.ratings,
                len(Store(spark, str(tmp_path / "out")).versions("loads")),
            )
        )
    assert outcomes == [("not_a_complete_zip", 0, 1)] * 2 + [("loaded", 2, 2)] * 3


def test_corruption_at_end_of_large_member_discards_all_lines(spark, tmp_path):
    content = make_zip_bytes(
        {RATINGS: "1::2::3::4\n" * 40_000 + "last", MOVIES: "2::a::b"},
        zipfile.ZIP_STORED,
    )
    data_dir = write_data(
        tmp_path, rating_archives=[(1, "a.zip", content.replace(b"last", b"lost"))]
    )
    assert scan_zip_member(spark, data_dir).isEmpty()


def test_rerun_with_corrected_member_names_matches_fresh_run(spark, tmp_path):
    content = make_zip_bytes(
        {"site/ratings.dat": "1::2::3::4\n5::2::4::6", "site/movies.dat": "2::a::b"}
    )
    data_dir = write_data(tmp_path / "data", rating_archives=[(1, "a.zip", content)])
    output_dir = str(tmp_path / "out")
    assert archive_ingest(spark, data_dir, output_dir).isEmpty()
    loaded = archive_ingest(
        spark, data_dir, output_dir, "site/ratings.dat", "site/movies.dat"
    )
    assert_same_rows(
        loaded, [(1, 1, 1, 2, 3.0, 4, "a", "b"), (1, 2, 5, 2, 4.0, 6, "a", "b")]
    )
