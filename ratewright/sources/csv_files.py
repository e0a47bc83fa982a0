"""Read and write CSV with a header, doubled inner quotes and preserved whitespace, so that strings round-trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Null markers: NA in data exports, an empty field in submissions and predictions.
NA = "NA"
BLANK = ""

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to NUL, which drops NUL characters from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null: str = NA,
) -> DataFrame:
    """Read CSV files, failing on a mismatched header or malformed record. The schema is inferred if omitted."""
    # The reader always parses an unquoted empty field as null. An empty `nullValue` would also parse quoted
    # empty strings as null, so use a sentinel that no single-line field can match.
    null_value = "\n" if null == BLANK else null
    reader = spark.read.options(
        **_DIALECT, nullValue=null_value, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(rows: DataFrame, path: str, null: str = NA) -> DataFrame:
    """Write `rows` as CSV part files to a new directory and return a DataFrame that reads them back."""
    rows.write.options(**_DIALECT, nullValue=null).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema, null)
