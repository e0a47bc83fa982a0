import datetime

import pytest
from pyspark.sql.functions import array, lit

from ratewright.functions import ages, dates, genres, stars, titles
from ratewright.sizing import create_local_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that loads the keys of `cases` into a `value` column and maps each to the expression's result."""

    def evaluate_expression(expression, data_type, cases):
        df = create_local_df(spark, [(value,) for value in cases], f"value {data_type}")
        return dict(df.select("value", expression).collect())

    return evaluate_expression


def test_release_year_requires_four_ascii_digits_at_end_of_title(evaluate):
    cases = {
        'Gamma (a.k.a. "G") (2005)': 2005,
        "1999)": 1999,
        "Old (0001)": 1,
        "Untitled": None,
        "Padded (1999) ": None,
        "Signed (-999)": None,
        "Wide (\uff11\uff19\uff19\uff19)": None,
        "Separator (1999)\u2028": None,
        "": None,
        None: None,
    }
    assert evaluate(titles.release_year("value"), "string", cases) == cases


def test_titles_are_split_by_code_point(evaluate):
    cases = {
        "abc": ["", "abc"],
        "a\U0001f3acbcde": ["a", "\U0001f3acbcde"],
        None: [None, None],
    }
    assert (
        evaluate(
            array(titles.title_prefix("value"), titles.title_suffix("value")),
            "string",
            cases,
        )
        == cases
    )


def test_tags_are_distinct_non_empty_and_not_normalized(evaluate):
    cases = {"B||A|B| A|a": ["B", "A", " A", "a"], "|": [], "": [], None: []}
    assert evaluate(genres.tags("value"), "string", cases) == cases


def test_has_tag_requires_exact_match(evaluate):
    cases = {"Drama|Noir": True, "Film-Noir": False, " Noir": False}
    assert evaluate(genres.has_tag("Noir", "value"), "string", cases) == cases


def test_slots_pad_with_null_and_keep_remainder_in_last_slot(evaluate):
    cases = {
        "A": ["A", None, None],
        "A||C|D": ["A", "", "C|D"],
        "": ["", None, None],
        None: [None] * 3,
    }
    assert evaluate(array(*genres.slots("value", count=3)), "string", cases) == cases


def test_review_year_rolls_over_at_midnight_utc(evaluate):
    cases = {946684799: 1999, 946684800: 2000, 0: 1970, 9_999_999_999: 2286, None: None}
    assert evaluate(dates.review_year("value"), "bigint", cases) == cases


def test_weeks_start_on_monday_utc(evaluate):
    cases = {
        0: datetime.date(1969, 12, 29),
        345_599: datetime.date(1969, 12, 29),
        345_600: datetime.date(1970, 1, 5),
    }
    assert evaluate(dates.week_start("value"), "bigint", cases) == cases


def test_movie_age_is_non_negative_and_preserves_null(evaluate):
    cases = {1990: 9, 1999: 0, 2000: 0, None: None}
    assert evaluate(ages.movie_age(lit(1999), "value"), "int", cases) == cases


def test_age_buckets_have_inclusive_bounds_and_end_at_100(evaluate):
    cases = {
        0: "0-20",
        20: "0-20",
        21: "21-35",
        60: "36-60",
        100: "61+",
        101: None,
        None: None,
    }
    assert evaluate(ages.age_bucket("value"), "int", cases) == cases


def test_half_stars_round_down(evaluate):
    cases = {0.5: 0, 4.5: 4, 5.0: 5, None: None}
    assert evaluate(stars.whole_star("value"), "double", cases) == cases


def test_clip_applies_only_upper_bound_and_preserves_null(evaluate):
    cases = {5.2: 5.0, -1.0: -1.0, None: None}
    assert evaluate(stars.clip("value"), "double", cases) == cases
