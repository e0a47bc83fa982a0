"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ratewright.concurrency import run_concurrently
from ratewright.sizing import is_small
from ratewright.storage.buckets import read_bucketed, write_bucketed
from ratewright.storage.files import ManagedDirectory
from ratewright.storage.parquet import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_roots_lock = threading.Lock()
_materialized_dirs: WeakKeyDictionary[DataFrame, ManagedDirectory] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[ManagedDirectory]] = ContextVar("scratch_scope")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage. Data written there is deleted when the application exits."""
    return f"{_get_or_create_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, *bucket_keys: str) -> DataFrame:
    """Write `rows` to scratch storage, bucketed if keys are given, and read them back.

    This truncates the lineage, avoids recomputation across consumers, survives executor
    loss and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    scratch_dir = ManagedDirectory(rows.sparkSession, path)
    _scratch_scope.get([]).append(scratch_dir)
    if bucket_keys:
        write_bucketed(rows, path, bucket_keys)
        table = read_bucketed(
            rows.sparkSession, path, rows.schema.toNullable().toDDL(), bucket_keys
        )
    else:
        table = write_table(rows, f"{path}/rows")
    _materialized_dirs[table] = scratch_dir
    return table


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[partial(materialize, rows) for rows in tables]
    )


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_dirs:
            _materialized_dirs.pop(table).remove()


def release_shuffles(source: DataFrame) -> None:
    """Trigger cleanup of shuffle files from completed stages over a stored `source`, unless it is small.

    Spark only detects unused shuffles during driver garbage collection, which may not run for half an hour.
    """
    if not is_small(source):
        source.sparkSession._jvm.System.gc()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release every table materialized inside the block on exit.

    Yields a `retain` function that materializes a DataFrame, if it is not already materialized, and
    transfers its ownership to the parent scope.
    """
    parent_dirs = _scratch_scope.get([])
    scope_dirs = []

    def retain(rows: DataFrame) -> DataFrame:
        table = rows if rows in _materialized_dirs else materialize(rows)
        if _materialized_dirs[table] in scope_dirs:
            scope_dirs.remove(_materialized_dirs[table])
            parent_dirs.append(_materialized_dirs[table])
        return table

    token = _scratch_scope.set(scope_dirs)
    try:
        yield retain
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scope_dirs:
            scratch_dir.remove()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def _get_or_create_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_roots_lock:
        if key not in _scratch_roots:
            root = f"{checkpoint_dir}/ratewright-{uuid4().hex}"
            ManagedDirectory(spark, root).remove_on_exit()
            _scratch_roots[key] = root
        return _scratch_roots[key]
