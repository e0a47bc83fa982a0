"""Tokenize Arrow text batches into dictionary-encoded words, so expensive work runs once per distinct word in a batch."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20
# Each row counts as at least this many bytes, which also caps the number of rows per slice.
MIN_ROW_BYTES = 2**10


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text i are `distinct[index[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of words per text, dropping empty words."""
        flat_words = word_lists.flatten()
        encoded = flat_words.dictionary_encode()
        is_non_empty = pc.binary_length(flat_words).to_numpy() > 0
        offsets = lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in order."""
        return hash_strings(self.distinct)[self.index]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def expand(self, subtokens: pa.ListArray) -> pa.ListArray:
        """Return one list per text, replacing each word with its `subtokens` (given as one list per distinct word)."""
        expanded = subtokens.take(self.index)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.offsets), expanded.values
        )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with a non-null `text` column into slices of `max_bytes` of text, exceeded by at most one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            np.maximum(pc.binary_length(batch["text"]).to_numpy(), MIN_ROW_BYTES)
        )[:-1]
        slice_starts = np.flatnonzero(
            np.diff(byte_offsets // max_bytes, prepend=-1)
        ).tolist()
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks, and Arrow would otherwise retain the memory of its largest batch.
    pa.default_memory_pool().release_unused()


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    return Words.of_lists(pc.ascii_split_whitespace(texts))


def split_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and digits."""
    tokens = split_on_whitespace(texts)
    subtokens = Words.of_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pN]+")
    )
    indices_per_text = tokens.expand(to_list_array(subtokens.offsets, subtokens.index))
    return Words(
        subtokens.distinct,
        indices_per_text.values.to_numpy(),
        indices_per_text.offsets.to_numpy(),
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose element i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
