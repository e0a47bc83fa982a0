"""Sorting, grouping and range helpers for the NumPy code inside tasks."""

import numpy as np


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative 64-bit `keys` in order, and where each came from. Equal keys keep their order."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting values that carry their index is several times faster than sorting indices.
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it in any of the `keys`. The first always does."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def group_minimum(values: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """For each element, the least value of its group. Groups are consecutive and begin at `heads`."""
    starts = np.flatnonzero(heads)
    return np.repeat(
        np.minimum.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts + lengths - ends, lengths)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals as maximal ones, in order. Intervals that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[apart + 1]]), np.concatenate(
        [ends[apart], ends[-1:]]
    )


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in the half-open intervals, which must be in order and must not overlap."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def sliding_uint64(text: np.ndarray) -> np.ndarray:
    """At each place of a byte array, and at its end, the next eight bytes as a little-endian number."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=1)
