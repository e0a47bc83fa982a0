"""Tables with exactly-once batch writes whose cost scales with the batch size rather than the table size.

Each batch is written as a new part. When there are too many parts, the newer half is compacted into one, along
with any older parts that are not much larger. This bounds write amplification: a row is rewritten only when its
part grows by a constant factor, and small batches never trigger a rewrite of a large table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.sizing import create_local_df
from ratewright.storage.buckets import read_bucketed, write_bucketed
from ratewright.storage.files import HadoopPath
from ratewright.storage.versions import Version, VersionedDirectory

# By convention, batch 0 is the table's initial load of historical data, if any.
HISTORY_BATCH_ID = 0
MAX_DELTAS = 16
# Compaction includes an older part if it is at most this many times the combined size of all newer parts.
SIZE_RATIO = 2


class AppendTable:
    """An append-only table written in batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, max_deltas: int = MAX_DELTAS
    ):
        self._spark = spark
        self._folder = VersionedDirectory(spark, path)
        self._schema = schema
        self._max_deltas = max_deltas

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._folder.last_number()

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch idempotently. IDs must increase: one at or below the last is ignored as a replay."""
        parts = self._folder.live()
        if parts and batch_id <= parts[-1].number:
            return
        to_compact = self._parts_to_fold(parts)
        is_base = len(to_compact) == len(parts)
        with self._folder.publish(
            batch_id,
            since=0 if is_base else to_compact[0].since if to_compact else batch_id,
        ) as version_dir:
            self._write(
                self._scan(to_compact).unionByName(df) if to_compact else df,
                f"{version_dir}/rows",
                is_base,
            )
        if to_compact:
            # Retain the parts that were just compacted, since concurrent readers may still be scanning them.
            self._folder.release_except(parts + self._folder.live())

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.stored_rows()

    def stored_rows(self) -> DataFrame:
        """Read the rows of all live parts as stored, without merging."""
        return self._scan(self._folder.live())

    def _parts_to_fold(self, parts: list[Version]) -> list[Version]:
        if len(parts) <= self._max_deltas:
            return []
        sizes = [HadoopPath(self._spark, part.path).size() for part in parts]
        start = len(parts) - 1 - self._max_deltas // 2
        while start and sizes[start - 1] <= SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        return parts[start:]

    def _write(self, df: DataFrame, path: str, is_base: bool) -> None:
        df.write.parquet(path)

    def _scan(self, parts: list[Version]) -> DataFrame:
        if not parts:
            return create_local_df(self._spark, [], self._schema)
        paths = [f"{part.path}/rows" for part in parts]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


class MergeTable(AppendTable):
    """A merge-on-read table with one row per non-null key, into which each batch is upserted.

    `merge_fn(df, *keys)` reduces rows to one per key and must be commutative and associative.
    The oldest part, the base, is bucketed by the keys. Reads join the later parts (the deltas)
    to it, so only the base rows with changed keys are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_fn: Callable[..., DataFrame],
        max_deltas: int = MAX_DELTAS,
    ):
        super().__init__(spark, path, schema, max_deltas)
        self._keys = list(keys)
        self._merge = merge_fn

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch, with one row per key."""
        parts = self._folder.live()
        if len(parts) < 2:
            return self._scan(parts)
        base_df = read_bucketed(
            self._spark, f"{parts[0].path}/rows", self._schema, self._keys
        )
        delta_df = self._scan(parts[1:])
        changed_keys = delta_df.select(*self._keys).distinct()
        merged_df = self._merge(
            base_df.join(changed_keys, self._keys, "left_semi").unionByName(delta_df),
            *self._keys,
        )
        return merged_df.unionByName(
            base_df.join(changed_keys, self._keys, "left_anti")
        )

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the merged rows whose key appears in `lookup_df`. Only the matching base rows are shuffled."""
        parts = self._folder.live()
        keys = lookup_df.select(*self._keys)
        matched_df = self._scan(parts[1:]).join(keys, self._keys, "left_semi")
        if parts:
            base_df = read_bucketed(
                self._spark, f"{parts[0].path}/rows", self._schema, self._keys
            )
            matched_df = base_df.join(keys, self._keys, "left_semi").unionByName(
                matched_df
            )
        return self._merge(matched_df, *self._keys)

    def _write(self, df: DataFrame, path: str, is_base: bool) -> None:
        merged_df = self._merge(df, *self._keys)
        if is_base:
            write_bucketed(merged_df, path, self._keys)
        else:
            merged_df.sortWithinPartitions(*self._keys).write.parquet(path)
