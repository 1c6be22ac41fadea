"""Tests for text file ingestion jobs. All lines, including the malformed ones, are synthetic."""

import gzip
import os
from datetime import date

import pytest

from halfstar.plans import deliveries
from halfstar.sources.store import Store
from tests.support import assert_same_rows, write_tables

VALID_RATING_LINES = {
    "1::10::4::86400": (1, 10, 4.0, 86_400, date(1970, 1, 2)),
    " 1 :: 010 :: 04.0 :: 86400 ": (1, 10, 4.0, 86_400, date(1970, 1, 2)),
    "2::11::0.50::-1": (2, 11, 0.5, -1, date(1969, 12, 31)),
    "999999999999999999::12::5::9999999999": (
        10**18 - 1,
        12,
        5.0,
        10**10 - 1,
        date(2286, 11, 20),
    ),
    "3::77::2.5::0": (3, 77, 2.5, 0, date(1970, 1, 1)),
}
INVALID_RATING_LINES = {
    "": "fields",
    "1,10,4,5": "fields",
    "1::10::4::5::": "fields",
    "user::movie::rating::time": "id",
    '"1"::"10"::"4"::"5"': "id",
    "1:::10::4::5": "id",
    "-1::10::4::5": "id",
    "1::1234567890123456789::9::5": "id",
    "1\t::10::4::5": "id",
    "1::10::NaN::x": "rating",
    "1::10::5.5::5": "rating",
    "1::10::0::5": "rating",
    "1::10::.5::5": "rating",
    "1::10::4.::5": "rating",
    "1::10::４::5": "rating",
    "1::10::4::12345678901": "time",
    "1::10::4::": "time",
    "1::10::4::5 ": "time",
}
VALID_MOVIE_LINES = [
    '10::The "Kite", a\\b (1995)::Drama|Live-Action',
    ' 010 ::The "Kite", a\\b (1995)::Drama|Live-Action',
    "11::::",
    "13::: Padded ::Comédie",
]
INVALID_MOVIE_LINES = {
    "12::One Name (1950)::War": "conflict",
    "012::one name (1950)::War": "conflict",
    "10::With::Separator::War": "fields",
    "x10::Name::War": "id",
    "": "fields",
}


def write_lines(path, lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def rating_files(tmp_path):
    write_lines(tmp_path / "ratings" / "good.dat", VALID_RATING_LINES, ending="\r\n")
    write_lines(tmp_path / "ratings" / "bad é+5%.dat", INVALID_RATING_LINES)
    return str(tmp_path / "ratings")


@pytest.fixture
def movie_file(tmp_path):
    return write_lines(
        tmp_path / "movies.dat", [*VALID_MOVIE_LINES, *INVALID_MOVIE_LINES]
    )


def test_ingest_ratings_parses_valid_lines_and_is_idempotent(
    spark, rating_files, tmp_path
):
    for _ in range(2):
        stored = deliveries.ingest_ratings(spark, rating_files, str(tmp_path / "out"))
        assert collect_sorted_rows(stored) == sorted(
            VALID_RATING_LINES.values(), key=str
        )
    lines = (
        Store(spark, f"{tmp_path}/out/ingested_ratings").current().read("rating_lines")
    )
    quarantine = lines.filter("status = 'rejected'").select("line", "reason")
    assert dict(quarantine.collect()) == INVALID_RATING_LINES


def test_ingest_movies_preserves_text_fields(spark, movie_file):
    assert collect_sorted_rows(deliveries.ingest_movies(spark, movie_file)) == [
        (10, 'The "Kite", a\\b (1995)', "Drama|Live-Action", 1995, "1990s"),
        (11, "", "", None, None),
        (13, ": Padded ", "Comédie", None, None),
    ]


def test_invalid_lines_are_quarantined(
    spark, rating_files, movie_file, tmp_path, no_broadcast
):
    rejected = deliveries.rejected_lines(
        spark, rating_files, movie_file, str(tmp_path / "out")
    )
    expected = [
        ("rating", "bad é+5%.dat", *entry) for entry in INVALID_RATING_LINES.items()
    ]
    expected += [
        ("movie", "movies.dat", *entry) for entry in INVALID_MOVIE_LINES.items()
    ]
    assert collect_sorted_rows(rejected) == sorted(expected, key=str)
    counts = Store(spark, f"{tmp_path}/out/quarantine").current().read("counts")
    assert ("movie", "movies.dat", "conflict", 2) in collect_sorted_rows(counts)


def test_analysis_table_keeps_unmatched_ratings(spark, rating_files, movie_file):
    analysis_df = deliveries.build_analysis_table(spark, rating_files, movie_file)
    assert len(analysis_df.columns) == 29
    assert collect_sorted_rows(
        analysis_df.select("movie_id", "decade", "action", "war")
    ) == [
        (10, "1990s", True, False),
        (10, "1990s", True, False),
        (11, None, False, False),
        (12, None, None, None),
        (77, None, None, None),
    ]


def test_loads_compressed_and_multipart_files(spark, tmp_path):
    write_lines(tmp_path / "in" / "file_name=007" / "part-0.txt", ["1::2::3::4"])
    (tmp_path / "in" / "file_name=007" / "part-1.gz").write_bytes(
        gzip.compress(b"1::2::4::4\nx\n")
    )
    assert collect_sorted_rows(
        deliveries.resume_rating_load(spark, f"{tmp_path}/in")
    ) == [("007", 2, 1, 7.0)]


def test_loads_plain_compressed_and_multipart_files_from_one_directory(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    write_lines(input_dir / "small.dat", ["1::2::3::4", "1::2::3::5", "bad"])
    assert deliveries.resume_rating_load(spark, str(input_dir), output_dir).count() == 1
    write_lines(input_dir / "file_name=big 5%.dat" / "p0", ["1::2::1::6"])
    write_lines(input_dir / "file_name=big 5%.dat" / "p1", ["1::2::1::7", ""])
    write_lines(input_dir / "monday" / "deep.dat", ["1::2::2::8"])
    (input_dir / "packed.gz").write_bytes(gzip.compress(b"1::2::4::9\n"))
    assert collect_sorted_rows(
        deliveries.resume_rating_load(spark, str(input_dir), output_dir)
    ) == [
        ("big 5%.dat", 2, 1, 2.0),
        ("deep.dat", 1, 0, 2.0),
        ("packed.gz", 1, 0, 4.0),
        ("small.dat", 2, 1, 6.0),
    ]
    valid_df = deliveries.ingest_ratings(spark, str(input_dir), output_dir)
    lines = (
        Store(spark, f"{output_dir}/ingested_ratings").current().read("rating_lines")
    )
    assert sorted(row.rated_at for row in valid_df.collect()) == [4, 5, 6, 7, 8, 9]
    assert lines.filter("status = 'rejected'").count() == 2


def test_resumed_load_processes_each_file_exactly_once(spark, rating_files, tmp_path):
    def load():
        return collect_sorted_rows(
            deliveries.resume_rating_load(spark, rating_files, str(tmp_path / "out"))
        )

    initial_rows = [
        ("bad é+5%.dat", 0, len(INVALID_RATING_LINES), 0.0),
        ("good.dat", 5, 0, 16.0),
    ]
    assert load() == initial_rows
    late_file = write_lines(
        tmp_path / "ratings" / "late.dat", ["5::6::1.5::7", "5::6::1.5::7", "?"]
    )
    os.utime(late_file, (10**9, 10**9))
    assert load() == [*initial_rows, ("late.dat", 2, 1, 3.0)]
    assert load() == [*initial_rows, ("late.dat", 2, 1, 3.0)]


def test_failed_load_does_not_commit_partial_file(spark, tmp_path):
    def load():
        return collect_sorted_rows(
            deliveries.resume_rating_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        )

    write_lines(tmp_path / "in" / "a.dat", ["1::2::3::4"] * 10)
    valid_gzip = gzip.compress(b"1::2::1::4\n" * 50_000)
    (tmp_path / "in" / "b.gz").write_bytes(valid_gzip[:-8] + bytes(8))
    with pytest.raises(Exception, match="b.gz"):
        load()
    (tmp_path / "in" / "b.gz").write_bytes(valid_gzip)
    assert load() == [("a.dat", 10, 0, 30.0), ("b.gz", 50_000, 0, 50_000.0)]


def test_catalogue_upsert_is_idempotent(spark, movie_file, tmp_path):
    existing_movies = [
        (10, 'The "Kite", a\\b (1995)', "Drama|Live-Action"),
        (11, None, ""),
        (12, None, None),
    ]
    data_dir = write_tables(tmp_path / "data", movies=existing_movies)
    first_run, second_run = (
        deliveries.merge_catalogue(spark, data_dir, movie_file, f"{tmp_path}/out")
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run) == [
        (*existing_movies[0], "unchanged"),
        (11, "", "", "updated"),
        (12, None, None, "kept"),
        (13, ": Padded ", "Comédie", "inserted"),
    ]
    assert_same_rows(second_run.drop("outcome"), first_run.drop("outcome"))
    assert {row.outcome for row in second_run.collect()} == {"unchanged", "kept"}
