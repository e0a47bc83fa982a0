"""The `warc` data source.

WARC files have no sync markers and are not splittable, so each input partition holds whole files.
Predicates on header columns are pushed down to the scan, which evaluates them on a record's headers before
decoding its content. Each write task attempt creates its own files, and the commit lists those of the
successful attempts in a manifest, so executor loss cannot produce duplicate or partial records.

Paths can be URIs for any filesystem that PyArrow supports.
"""

import io
import json
import operator
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ratewright.llm.warc.records import (
    RECORD_END,
    Headers,
    MalformedArchiveError,
    encode_record,
    gzip_member,
    read_records,
    split_http,
)

# Maps column names to the corresponding WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = pa.schema(
    [
        *[(column, pa.string()) for column in HEADER_COLUMNS],
        ("content_length", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("file", pa.string()),
    ]
)
PUSHDOWN_COLUMNS = [*HEADER_COLUMNS, "content_length"]
COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

MANIFEST = "_MANIFEST"
MAX_FILE_BYTES = 128 * 2**20
OPEN_COST_BYTES = 2**20
BUFFER_BYTES = 2**18
BATCH_BYTES = 4 * 2**20
BATCH_ROWS = 4096
COMPRESSION_LEVEL = 3


def read_warc(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    payloads: bool = True,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the records matching `condition` from a .warc or .warc.gz file, or a directory of them.

    Returns one row per record, with schema `SCHEMA`. Predicates on header columns are pushed down to the scan.
    Missing headers are null, and `headers` holds all of a record's headers under lowercase names. If `payloads`
    is false, no content is decoded and `http_head` and `payload` are null. A corrupt file raises an error unless
    `skip_damaged` is set, in which case the records before the corruption are returned. An empty directory
    returns no rows.
    """
    _register_data_source(spark)
    min_partitions = spark.sparkContext.defaultParallelism
    reader = spark.read.options(
        payloads=payloads, skipDamaged=skip_damaged, minPartitions=min_partitions
    )
    # Spark 4.1 reuses the last pushed-down predicates for all scans of a loaded Python source, so filtering one
    # DataFrame in two ways would lose rows. The non-deterministic filter blocks pushdown of any later filters.
    return (
        reader.load(path, WarcDataSource.name())
        .where(condition)
        .where(spark_partition_id() >= 0)
    )


def write_warc(
    records_df: DataFrame,
    path: str,
    compress: bool = True,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write rows with any subset of the `SCHEMA` columns to a new directory, omitting null headers and other columns."""
    _register_data_source(records_df.sparkSession)
    projected_df = records_df.select(
        *[column for column in SCHEMA.names if column in records_df.columns]
    )
    options = {"compress": compress, "maxFileBytes": max_file_bytes}
    projected_df.write.format(WarcDataSource.name()).options(**options).mode(
        "append"
    ).save(path)


class WarcDataSource(ds.DataSource):
    """Data source for WARC files. `read_warc` and `write_warc` register it and set its options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            self.options.get("payloads", "true").lower() == "true",
            self.options.get("skipDamaged", "false").lower() == "true",
            int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        filesystem, output_dir = _resolve_filesystem(self.options["path"])
        if filesystem.get_file_info(f"{output_dir}/{MANIFEST}").is_file:
            raise FileExistsError(f"{self.options['path']} already holds an archive")
        filesystem.create_dir(output_dir)
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("maxFileBytes", MAX_FILE_BYTES)),
        )


@dataclass
class WarcReader(ds.DataSourceReader):
    """Scans WARC files, applying pushed-down predicates."""

    path: str
    payloads: bool = True
    skip_damaged: bool = False
    min_partitions: int = 1
    predicates: tuple[ds.Filter, ...] = ()

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.predicates = tuple(filter(_is_pushable, filters))
        return [predicate for predicate in filters if not _is_pushable(predicate)]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack files into partitions, largest first, capping the target size to preserve parallelism."""
        file_costs = sorted(
            (
                (info.size + OPEN_COST_BYTES, info.path)
                for info in _list_archives(self.path)
            ),
            reverse=True,
        )
        target_bytes = min(
            MAX_FILE_BYTES, sum(cost for cost, _ in file_costs) / self.min_partitions
        )
        file_groups: list[list[str]] = [[]]
        group_bytes = 0
        for cost, path in file_costs:
            if group_bytes >= target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(path)
            group_bytes += cost
        return [ds.InputPartition(group) for group in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            batch_bytes += len(row["payload"] or b"")
            if batch_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    def _read_file(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.path)
        with io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES) as file:
            try:
                for headers, block in read_records(file, self._wanted, self.payloads):
                    http_head, payload = (
                        (None, None) if block is None else split_http(headers, block)
                    )
                    row = {
                        column: _get_header_value(column, headers)
                        for column in PUSHDOWN_COLUMNS
                    }
                    yield row | {
                        "headers": headers,
                        "http_head": http_head,
                        "payload": payload,
                        "file": path,
                    }
            except MalformedArchiveError as error:
                if not self.skip_damaged:
                    raise MalformedArchiveError(f"{path}: {error}") from error

    def _wanted(self, headers: Headers) -> bool:
        return all(
            _evaluate_predicate(predicate, headers) for predicate in self.predicates
        )


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """Commit message listing the files written by one task attempt."""

    names: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Writes WARC files, rolling over at about `max_file_bytes`, and commits a manifest once all tasks succeed."""

    path: str
    compress: bool
    max_file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, output_dir = _resolve_filesystem(self.path)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(
                f"part-{uuid4().hex}.warc" + (".gz" if self.compress else "")
            )
            with filesystem.open_output_stream(
                f"{output_dir}/{file_names[-1]}",
                compression=None,
                buffer_size=BUFFER_BYTES,
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.max_file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WrittenFiles(file_names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        with filesystem.open_output_stream(f"{output_dir}/{MANIFEST}") as manifest:
            manifest.write(
                json.dumps(
                    [name for message in messages for name in message.names]
                ).encode()
            )

    def _encode(self, row: dict) -> bytes:
        headers = {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        existing_names = {name.lower() for name in headers}
        for name, value in row.get("headers") or ():
            if value is not None and name.lower() not in existing_names:
                headers[name] = value
        http_head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode("latin-1") + RECORD_END
        )
        record = encode_record(headers, http_head + (row.get("payload") or b""))
        return gzip_member(record, COMPRESSION_LEVEL) if self.compress else record


def _register_data_source(spark: SparkSession) -> None:
    # Spark rejects a Python reader that implements `pushFilters` unless this is enabled.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path)
        if urlparse(path).scheme
        else (fs.LocalFileSystem(), os.path.abspath(path))
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (info := filesystem.get_file_info(root)).is_file:
        return [info]
    file_infos = [
        info
        for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if info.is_file
    ]
    if not filesystem.get_file_info(f"{root}/{MANIFEST}").is_file:
        return [
            info
            for info in file_infos
            if info.base_name.endswith((".warc", ".warc.gz"))
        ]
    info_by_name = {info.base_name: info for info in file_infos}
    with filesystem.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        return [info_by_name[name] for name in json.loads(manifest.read())]


def _get_header_value(column: str, headers: Headers) -> str | int | None:
    return (
        int(headers["content-length"])
        if column == "content_length"
        else headers.get(HEADER_COLUMNS[column].lower())
    )


def _is_pushable(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_pushable(predicate.child)
    is_supported = isinstance(predicate, (ds.IsNull, ds.IsNotNull, *COMPARISONS))
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in PUSHDOWN_COLUMNS
    )


def _evaluate_predicate(predicate: ds.Filter, headers: Headers) -> bool | None:
    """Evaluate a predicate against a record's headers using SQL three-valued logic."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(predicate.attribute[0], headers)
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return (
        None if value is None else COMPARISONS[type(predicate)](value, predicate.value)
    )
