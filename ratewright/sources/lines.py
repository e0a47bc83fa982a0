"""Parse raw lines into typed columns.

Each parser takes `line_id` and `line`, keeps both, and adds `status` and the typed fields. Invalid input
never fails the job: a line that does not match its format is marked `malformed` and has null fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from ratewright.functions import evaluate_once
from ratewright.functions.stars import MAX_STARS, MIN_STARS

OK = "ok"
MALFORMED = "malformed"
DUPLICATE = "repeat"
HEADER = "header"
REJECTED = "rejected"

RATING_FIELDS = {
    "user_id": "long",
    "movie_id": "long",
    "rating": "double",
    "ts": "long",
}
MOVIE_FIELDS = ("movie_id", "title", "genres")
EXPORT_FIELDS = (*RATING_FIELDS, "title", "genres")
MAX_TS = 9_999_999_999

# The raw formats are `user_id::movie_id::rating::ts` and `movie_id::title::genres`.
DELIMITER = "::"
_ID = "[0-9]{1,18}"
_RATING_VALUE = r"(?:0\.5|[1-4](?:\.[05])?|5(?:\.0)?)"
_RATING_LINE = rf"\A{_ID}::{_ID}::{_RATING_VALUE}::[0-9]{{1,10}}\z"
_MOVIE_LINE = rf"\A{_ID}(?:::|\z)"

# The export format is CSV with unquoted numbers, quoted strings with doubled inner quotes, and NA for null.
EXPORT_HEADER = ",".join(f'"{name}"' for name in EXPORT_FIELDS)
_INTEGER = f"(?:{_ID}|NA)"
_DECIMAL = r"(?:[0-9]++(?:\.[0-9]++)?|NA)"
# Possessive quantifiers keep matching linear and avoid stack overflows on long strings.
_TEXT_FIELD_PATTERN = '("(?:[^"]++|"")*+"|NA)'
_EXPORT_LINE_PATTERN = rf"\A{_INTEGER},{_INTEGER},{_DECIMAL},{_INTEGER},{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN}\z"


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse `user_id::movie_id::rating::ts`. `status` is `ok` or `malformed`."""
    validated_df = _validate_lines(lines, _RATING_LINE)
    fields = [
        when(
            col("fits"), _extract_field(DELIMITER, position).try_cast(data_type)
        ).alias(name)
        for position, (name, data_type) in enumerate(RATING_FIELDS.items(), start=1)
    ]
    return validated_df.select(
        "line_id",
        "line",
        when(col("fits"), OK).otherwise(MALFORMED).alias("status"),
        *fields,
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse `movie_id::title::genres`. The first line per movie is marked `ok` and later duplicates `repeat`.

    Quotes are treated as literals, any extra `::` stays in `genres`, and missing fields become empty strings.
    """
    is_valid = col("fits")
    tokens = split("text", DELIMITER, len(MOVIE_FIELDS))
    parsed_df = _validate_lines(lines, _MOVIE_LINE).select(
        "line_id",
        "line",
        when(is_valid, get(tokens, 0).try_cast("long")).alias("movie_id"),
        when(is_valid, coalesce(get(tokens, 1), lit(""))).alias("title"),
        when(is_valid, coalesce(get(tokens, 2), lit(""))).alias("genres"),
    )
    # Join back on the unique `line_id` to avoid skew when one movie has many duplicates.
    first_lines_df = (
        parsed_df.groupBy("movie_id")
        .agg(F.min("line_id").alias("line_id"))
        .selectExpr("line_id", "true AS is_first")
    )
    status = (
        when(isnull("movie_id"), MALFORMED)
        .when(col("is_first"), OK)
        .otherwise(DUPLICATE)
    )
    return parsed_df.join(first_lines_df, "line_id", "left").select(
        "line_id", "line", status.alias("status"), *MOVIE_FIELDS
    )


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse a CSV export of ratings with title and genres. `status` is `ok`, `header` or `malformed`.

    This is stricter than a CSV reader: it distinguishes unquoted NA from quoted NA, rejects stray quotes,
    and prevents an unclosed quote from corrupting the next line.
    """
    is_valid = col("fits")
    status = (
        when(is_valid, OK)
        .when(col("text") == EXPORT_HEADER, HEADER)
        .otherwise(MALFORMED)
    )
    numeric_cols = [
        when(is_valid, _extract_field(",", position).try_cast(data_type)).alias(name)
        for position, (name, data_type) in enumerate(RATING_FIELDS.items(), start=1)
    ]
    string_cols = [
        when(is_valid, regexp_extract("text", _EXPORT_LINE_PATTERN, group)).alias(name)
        for group, name in enumerate(("title", "genres"), start=1)
    ]
    return (
        _validate_lines(lines, _EXPORT_LINE_PATTERN)
        .select("line_id", "line", status.alias("status"), *numeric_cols, *string_cols)
        .withColumns({"title": _unquote("title"), "genres": _unquote("genres")})
    )


def parse_usable_export(lines: DataFrame) -> DataFrame:
    """Like `parse_export`, but mark only records usable by models as `ok`. Other non-header lines are `rejected`.

    A usable record has both IDs, a rating on the half-star scale, and a timestamp that is null or at most ten digits.
    """
    rating = col("rating")
    is_valid_rating = rating.between(MIN_STARS, MAX_STARS) & (rating % 0.5 == 0)
    is_usable = (
        isnotnull("user_id")
        & isnotnull("movie_id")
        & is_valid_rating
        & (coalesce("ts", lit(0)) <= MAX_TS)
    )
    status = (
        when(is_usable, OK).when(col("status") == HEADER, HEADER).otherwise(REJECTED)
    )
    fields = [when(is_usable, col(name)).alias(name) for name in EXPORT_FIELDS]
    return parse_export(lines).select(
        "line_id", "line", status.alias("status"), *fields
    )


def _validate_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Add `text` (the line with one trailing carriage return stripped) and `fits` (whether it matches `pattern`)."""
    line = col("line")
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return lines.withColumn("text", text).withColumn(
        "fits", evaluate_once(col("text").rlike(pattern))
    )


def _extract_field(delimiter: str, position: int) -> Column:
    # Unlike `split` and `split_part`, this avoids compiling a regex for every row.
    return substring_index(substring_index("text", delimiter, position), delimiter, -1)


def _unquote(col_name: str) -> Column:
    quoted = col(col_name)
    unquoted = substring(quoted, 2, length(quoted) - 2)
    return when(quoted != "NA", replace(unquoted, lit('""'), lit('"')))
