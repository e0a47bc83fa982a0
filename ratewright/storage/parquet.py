"""Write Parquet tables and read them back for downstream steps."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ratewright.concurrency import run_concurrently


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new `path` and return the written table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to `<output_dir>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark,
        *[
            partial(write_table, rows, f"{output_dir}/{name}")
            for name, rows in tables.items()
        ],
    )
    return dict(zip(tables, written_dfs, strict=True))
