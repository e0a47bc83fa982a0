"""Bundle many small fixed-width records into a few binary rows to reduce shuffle overhead."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm.arrays import group_start_mask, sort_with_order
from ratewright.llm.words import lengths_to_offsets

RECORD_BUNDLE_SCHEMA = "address bigint, records binary"


def pack_records(addresses: np.ndarray, records: np.ndarray) -> pa.Table:
    """Bundle records into one `RECORD_BUNDLE_SCHEMA` row per address, preserving their order.

    With one row per record, the row overhead would exceed the payload.
    """
    addresses, order = sort_with_order(addresses)
    starts = np.flatnonzero(group_start_mask(addresses))
    offsets = np.append(starts, len(records)) * records.itemsize
    return pa.table(
        {
            "address": addresses[starts],
            "records": split_binary(records.take(order).view(np.uint8), offsets),
        }
    )


def unpack_records(
    bundles: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from all `RECORD_BUNDLE_SCHEMA` rows and the record offsets delimiting each bundle."""
    data, offsets = concat_binary(bundles["records"])
    return data.view(dtype), offsets // dtype.itemsize


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup consecutive rows by the size of a binary column, regardless of input batch boundaries.

    Each yielded table holds at most `max_bytes` in `column`, plus one row.
    """
    buffered, buffered_bytes = [], 0
    for batch in batches:
        ends = buffered_bytes + np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        while len(ends) and ends[-1] >= max_bytes:
            n_rows = int(np.searchsorted(ends, max_bytes)) + 1
            yield pa.Table.from_batches([*buffered, batch[:n_rows]])
            buffered = []
            buffered_bytes = 0
            batch = batch[n_rows:]
            ends = ends[n_rows:] - ends[n_rows - 1]
        if len(ends):
            buffered = [*buffered, batch]
            buffered_bytes = ends[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def concat_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate binary values, which must be non-null, and return the bytes and the offsets delimiting each value."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return (
        np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), np.uint8),
        offsets,
    )


def split_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split bytes at `offsets` into a binary array. This is the inverse of `concat_binary`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
