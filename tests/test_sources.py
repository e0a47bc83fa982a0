"""Tests for line parsing and file I/O. The malformed lines and edge-case strings are synthetic."""

import gzip
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from ratewright.sizing import create_local_df
from ratewright.sources.csv_files import BLANK, NA, read_csv, write_csv
from ratewright.sources.lines import parse_export, parse_movies, parse_ratings
from ratewright.sources.tables import LINES_SCHEMA, MOVIES_SCHEMA
from ratewright.sources.text import read_lines
from tests.samples import MALFORMED_RATING_LINES, TITLES, number_lines
from tests.support import to_multiset, session_settings

TEXTS = st.none() | st.text(
    st.sampled_from(list('"",, \\#\tNA\0\ufeff'))
    | st.characters(exclude_characters="\r\n", codec="utf-8"),
    max_size=8,
)
TEXT_PAIRS = st.lists(st.tuples(TEXTS, TEXTS), min_size=40, max_size=80)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def parse_and_collect(spark, parser, lines):
    return [
        row[1:]
        for row in sorted(
            parser(create_local_df(spark, number_lines(lines), LINES_SCHEMA))
            .drop("line")
            .collect()
        )
    ]


def read_csv_lines(directory):
    return [
        line
        for part in sorted(directory.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_parse_ratings_allows_leading_zeros_and_one_carriage_return(spark):
    assert parse_and_collect(
        spark,
        parse_ratings,
        ["007::999999999999999999::0.5::9999999999\r", "1::2::5.0::0"],
    ) == [
        ("ok", 7, 999999999999999999, 0.5, 9999999999),
        ("ok", 1, 2, 5.0, 0),
    ]


def test_parse_ratings_flags_malformed_lines_and_returns_null_fields(spark):
    assert parse_and_collect(spark, parse_ratings, MALFORMED_RATING_LINES) == [
        ("malformed", *[None] * 4)
    ] * len(MALFORMED_RATING_LINES)


def test_parse_movies_splits_on_first_two_delimiters(spark):
    assert parse_and_collect(
        spark, parse_movies, ["1::a: b::x::y", "2", '01::"Again"::Z\r', "x::y::z", None]
    ) == [
        ("ok", 1, "a: b", "x::y"),
        ("ok", 2, "", ""),
        ("repeat", 1, '"Again"', "Z"),
        ("malformed", None, None, None),
        ("malformed", None, None, None),
    ]


@few_examples
@given(TEXT_PAIRS)
@example([("NA", ""), (None, '","'), ('"' * 50_000, "\\")])
def test_parse_export_preserves_arbitrary_text(spark, pairs):
    def quote_field(text):
        return "NA" if text is None else '"' + text.replace('"', '""') + '"'

    lines = [
        f"1,NA,3.25,4,{quote_field(title)},{quote_field(genres)}"
        for title, genres in pairs
    ]
    assert parse_and_collect(spark, parse_export, lines) == [
        ("ok", 1, None, 3.25, 4, *pair) for pair in pairs
    ]


@pytest.mark.parametrize("null", [NA, BLANK])
@few_examples
@given(TEXT_PAIRS)
@example([(title, title) for title in TITLES])
@example(
    [
        ("".join(chars),) * 2
        for size in range(5)
        for chars in product('\0",\\ a', repeat=size)
    ]
)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, null, pairs):
    movies = create_local_df(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs) if NA not in pair],
        MOVIES_SCHEMA,
    )
    assert to_multiset(
        write_csv(movies, str(tmp_path_factory.mktemp("csv") / "movies"), null)
    ) == to_multiset(movies)


@pytest.mark.parametrize(
    ("null", "record"), [(NA, '1,"a, ""b""",NA'), (BLANK, '1,"a, ""b""",')]
)
def test_write_csv_includes_header_and_doubles_quotes(spark, tmp_path, null, record):
    write_csv(
        create_local_df(spark, [(1, 'a, "b"', None)], MOVIES_SCHEMA),
        str(tmp_path / "movies"),
        null,
    )
    assert read_csv_lines(tmp_path / "movies") == ["movie_id,title,genres", record]


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        '"user_id","rating","title"\n5000000000,3.5,"A, B"\n2,NA,"C"\n'
    )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [
        ("user_id", "bigint"),
        ("rating", "double"),
        ("title", "string"),
    ]
    assert df.collect() == [(5_000_000_000, 3.5, "A, B"), (2, None, "C")]


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "in.csv").write_text("movie_id,genres,title\n1,Drama,Swapped (1990)\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path / "in.csv"), MOVIES_SCHEMA).collect()


def test_text_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [
        "" if index % 50 == 7 else f"line {index}" + "\r" * (index % 2)
        for index in range(900)
    ]
    (tmp_path / "a.dat").write_bytes("\n".join(lines[:100]).encode())
    (tmp_path / "b.dat").write_bytes("\n".join(lines[100:800]).encode() + b"\n")
    (tmp_path / "c.dat.gz").write_bytes(gzip.compress("\n".join(lines[800:]).encode()))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert sorted(read_lines(spark, str(tmp_path)).collect()) == number_lines(lines)
