"""Build per-shard suffix arrays and longest common prefix (LCP) arrays, and merge sorted runs across shards."""

from collections import deque
from collections.abc import Iterator

import numpy as np

from ratewright.llm.arrays import (
    sliding_uint64,
    group_start_mask,
    group_minimum,
    sort_with_order,
)

# Kasai's algorithm is sequential, so it is vectorised by splitting the text into lanes of this many suffixes.
SUFFIXES_PER_LANE = 61


def build_suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the suffix array of a byte array. Suffixes with the same first `depth` bytes are ordered by offset."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    radix, width = int(codes[-1]) + 1, 1
    depth = max(len(text), 1) if depth is None else depth
    symbols = codes[text]
    keys = symbols.copy()
    # With a dense alphabet, the initial sort key can pack as many symbols as fit in 63 bits alongside an index.
    while (
        width < depth
        and (radix ** (width + 1)).bit_length() + len(text).bit_length() <= 63
    ):
        keys *= radix
        keys[:-width] += symbols[width:]
        width += 1
    return deque(iter_prefix_doubling(keys, width, depth), maxlen=1)[0][0]


def iter_prefix_doubling(
    keys: np.ndarray, width: int, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort suffixes by prefix doubling, yielding (order, rank) after each pass. Both arrays are updated in place.

    `keys` order the suffixes by their first `width` symbols. As in Larsson and Sadakane (2007), a suffix's rank is
    the position of its group, and each pass sorts only the groups that still have ties, by the rank of the suffix
    `width` positions later. The last entry of the rank array is the empty suffix, with rank 0.
    """
    size = len(keys)
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    positions = suffixes = np.arange(size)
    while True:
        keys, permutation = sort_with_order(keys)
        suffixes = suffixes[permutation]
        is_group_start = group_start_mask(keys)
        group_ranks = np.maximum.accumulate(positions * is_group_start) + 1
        order[positions], rank[suffixes] = suffixes, group_ranks
        yield order, rank
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if width >= depth or not len(unsorted):
            return
        step = min(width, depth - width)
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        width = width + step
        keys = group_ranks[unsorted] * (size + 1) + rank[suffixes + step]


def build_lcp_array(
    text: np.ndarray, order: np.ndarray, depth: int | None = None
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix in `order` and its predecessor, capped at the sort `depth`.

    Following Kasai et al. (2001), suffixes are visited in text order. The LCP drops by at most one from one suffix
    to the next, so each comparison resumes from there.
    """
    size, words = len(text), sliding_uint64(text)
    depth = max(size, 1) if depth is None else depth
    predecessors = np.full(size, size)
    lcp = np.empty(size, np.int32)
    predecessors[order[1:]] = order[:-1]
    matched = np.zeros(-(-size // SUFFIXES_PER_LANE), np.int64)
    for step in range(min(SUFFIXES_PER_LANE, size)):
        current = np.arange(step, size, SUFFIXES_PER_LANE)
        previous = predecessors[step::SUFFIXES_PER_LANE].copy()
        matched = matched[: len(current)]
        limit = np.minimum(size - np.maximum(current, previous), depth + 1)
        n_equal = _common_prefix_bytes(
            words[current + matched], words[previous + matched]
        )
        matched += n_equal
        lanes = np.flatnonzero((n_equal == 8) & (matched < limit))
        while len(lanes):
            n_equal = _common_prefix_bytes(
                words[current[lanes] + matched[lanes]],
                words[previous[lanes] + matched[lanes]],
            )
            matched[lanes] += n_equal
            lanes = lanes[(n_equal == 8) & (matched[lanes] < limit[lanes])]
        lcp[step::SUFFIXES_PER_LANE] = matched = np.minimum(matched, limit)
        # Suffixes that first differ right after the sort depth may be in either order, so they give no lower bound.
        matched = np.where(matched == depth, 0, np.maximum(matched - 1, 0))
    return np.minimum(lcp[order], depth)


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes of each pair of `sliding_uint64` values."""
    difference = left ^ right
    return np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3


class RunMerger:
    """Merge runs of records sorted by `string`, keeping only the records with the minimum `doc_id` per string."""

    def __init__(self) -> None:
        self._runs: list[np.ndarray] = []
        self._beaten: list[np.ndarray] = []

    def __len__(self) -> int:
        return sum(map(len, self._runs))

    def add(self, run: np.ndarray) -> None:
        """Add a sorted run. Runs of similar size are merged eagerly, so each record is copied only a few times."""
        self._runs.append(run)
        while len(self._runs) > 1 and len(self._runs[-2]) <= 2 * len(self._runs[-1]):
            self._merge_last_two()

    def take_run(self) -> np.ndarray:
        """Remove and return all buffered records as one run. The merger must not be empty."""
        while len(self._runs) > 1:
            self._merge_last_two()
        return self._runs.pop()

    def take_beaten(self) -> np.ndarray:
        """Return the `place` of every record dropped as a duplicate of a smaller `doc_id` since the last call."""
        positions, self._beaten = (
            np.concatenate([np.empty(0, np.int64), *self._beaten]),
            [],
        )
        return positions

    def _merge_last_two(self) -> None:
        newer, older = self._runs.pop(), self._runs.pop()
        positions = np.searchsorted(older["string"], newer["string"])
        # NumPy copies structured records field by field unless they are viewed as raw bytes.
        raw_dtype = np.dtype((np.void, older.itemsize))
        merged = np.insert(
            older.view(raw_dtype), positions, newer.view(raw_dtype)
        ).view(older.dtype)
        is_duplicate = merged["doc_id"] > group_minimum(
            merged["doc_id"], group_start_mask(merged["string"])
        )
        self._runs.append(merged.view(raw_dtype)[~is_duplicate].view(older.dtype))
        self._beaten.append(merged["place"][is_duplicate])
