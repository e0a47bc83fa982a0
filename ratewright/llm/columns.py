"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.udf import UserDefinedFunction

from ratewright.functions import evaluate_once


def row_key() -> Column:
    """Return a non-null join key for a document row that distinguishes rows with the same id but different text."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Otherwise `value` is re-evaluated per element when used in a higher-order function or inlined by filter pushdown.
    """
    return transform(array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_python_column(
    df: DataFrame, name: str, udf: UserDefinedFunction, argument: Column
) -> DataFrame:
    """Add `udf(argument)` as a column, evaluated once per row regardless of downstream filters.

    The argument goes in a temporary column, because Spark cannot call Python on an expression with nested lambdas.
    """
    argument_col = unique_column_name(df.withColumn(name, lit(None)), "argument")
    udf_result = udf.asNondeterministic()(col(argument_col))
    return (
        df.withColumn(argument_col, evaluate_once(argument))
        .withColumn(name, udf_result)
        .drop(argument_col)
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Keep the first row per key, sorted by `order`. Spark discards the other rows without buffering them."""
    row_number_col = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(order))
    )
    return ranked_df.filter(col(row_number_col) == 1).drop(row_number_col)
