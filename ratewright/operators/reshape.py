"""Reshape results from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ratewright.functions import ColumnOrName


def stack(
    cases: Mapping[str | int, Sequence[ColumnOrName]], *output_cols: str
) -> Column:
    """Return a generator expression that emits one row per case, with its key and values in `output_cols`."""
    exprs = [expr for key, values in cases.items() for expr in (lit(key), *values)]
    return F.stack(lit(len(cases)), *exprs).alias(*output_cols)


def aggregate_cases(
    df: DataFrame, cases: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Compute a struct of aggregates per case in one pass, and return one row per case with its key in `label_col`."""
    aggregated_df = df.agg(
        *[aggregates.alias(key) for key, aggregates in cases.items()]
    )
    return aggregated_df.unpivot([], None, label_col, "_case").select(
        label_col, "_case.*"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(
    dfs_by_label: Mapping[str | bool, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's label."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
