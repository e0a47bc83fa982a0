"""Helpers that compare results and build small inputs."""

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter

from ratewright.operators import salting
from ratewright.sources.tables import SCHEMAS
from ratewright.storage.files import HadoopPath
from ratewright.storage.scratch import new_scratch_path

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_publishing(where: str = ""):
    """Simulate a crash after writing a version whose path contains `where`, but before creating its commit marker."""
    original_touch = HadoopPath.touch

    def touch_or_raise(marker):
        if where in str(marker):
            raise Stop
        original_touch(marker)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (Stop, StreamingQueryException)
    ) as exc_info:
        patch.setattr(HadoopPath, "touch", touch_or_raise)
        yield
    assert exc_info.type is Stop or "Stop" in str(exc_info.value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    for name in exact_cols:
        assert actual[name].equals(expected[name]), f"column {name} differs"
    for name in float_cols:
        assert pc.is_null(actual[name]).equals(
            pc.is_null(expected[name])
        ), f"nulls of column {name} differ"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=tolerance, atol=tolerance, err_msg=name
        )


def assert_close_rows(actual, expected) -> None:
    """Assert that two lists of tuples are non-empty and equal within floating-point tolerance, ignoring order."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: [
                f"{cell:.4f}" if isinstance(cell, float) else str(cell) for cell in row
            ],
        )

    approx_expected = [
        tuple(
            pytest.approx(cell, abs=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in sort_rows(expected)
    ]
    assert approx_expected and sort_rows(actual) == approx_expected


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the given input table."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def every_key_hot(enabled: bool = True):
    """Patch the salting settings so that a key with a few dozen rows is treated as a hot key."""
    with pytest.MonkeyPatch.context() as patch:
        if enabled:
            patch.setattr(salting, "SAMPLE_FRACTION", 0.5)
            patch.setattr(salting, "ROWS_PER_SALT", 20)
        yield


def fail_on_read(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any job that reads its rows."""
    return df.filter("raise_error('must not be read again') IS NULL")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark):
    """Yield a list that captures the physical plan of each DataFrame written, collected or counted in the block."""
    plans = []

    def patch_action(cls, name):
        action = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            plans.append(physical_plan(self._df if cls is DataFrameWriter else self))
            return action(self, *args, **kwargs)

        patch.setattr(cls, name, wrapper)

    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        for name in ("parquet", "csv", "saveAsTable"):
            patch_action(DataFrameWriter, name)
        for name in ("collect", "count", "isEmpty"):
            patch_action(type(spark.range(0)), name)
        yield plans


def subplans_between_scan_and_join(plan: str, scan: str) -> list[str]:
    """For each scan whose line contains `scan`, return the plan text between it and the join above it."""
    return [fragment.rpartition("Join")[2] for fragment in plan.split(scan)[:-1]]


def shuffle_keys_above_scan(plan: str, scan: str) -> list[list[str]]:
    """For each scan whose line contains `scan`, return the keys of every downstream shuffle in execution order."""
    keys_per_scan, path = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        shuffle = re.search(
            r"\bExchange (?:\w+partitioning\((.*), \d+\)|SinglePartition)", line
        )
        path = [*(node for node in path if node[0] < depth), (depth, shuffle)]
        if scan in line:
            keys_per_scan.append(
                [
                    re.sub(r"#\w+| ", "", shuffle[1] or "")
                    for _, shuffle in reversed(path)
                    if shuffle
                ]
            )
    return keys_per_scan


def list_scratch_tables(spark) -> set[Path]:
    return set(
        Path(urlparse(new_scratch_path(spark, "any")).path).parent.glob("table-*")
    )
