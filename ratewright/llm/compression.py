"""Score texts by their compressed size difference under two zstandard dictionaries, one per class.

Two design choices make the size difference meaningful. First, words are encoded as fixed-width codes, so a
dictionary saves bytes only on whole words and stems, never on accidental substring matches. Second, the
dictionaries are trained contrastively: both end with the same common words, and each adds the words that are
significantly more frequent in its class. Dictionaries trained independently on raw text differ mostly by
chance, and that noise outweighs the signal from the few words that make a text toxic.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from ratewright.llm.words import (
    hash_strings,
    splitmix64_mix,
    lengths_to_offsets,
    split_alphanumeric,
)

STEM_LETTERS = 5
WINDOW_WORDS = 48
COMPRESSION_LEVEL = 5
# Zstandard stores a block uncompressed unless it reaches a minimum saving, and does not search for matches in
# the block's last bytes. Zero-padding each window works around both.
PADDING = bytes(32)

COMMON_WORDS = 256
# Minimum frequency ratio between classes and log-likelihood ratio (p = 1e-5) for a word to be discriminative.
MIN_RATE_RATIO = 8
MIN_G_STATISTIC = 19.5


class CodedTexts(NamedTuple):
    """Encoded texts. Text i is `index[offsets[i]:offsets[i + 1]]`; `codes[w]` holds word w's stem and word codes."""

    codes: np.ndarray
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "CodedTexts":
        """Tokenize and encode full texts, ignoring case and punctuation."""
        words = split_alphanumeric(texts)
        stems = splitmix64_mix(
            hash_strings(pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS))
        )
        return cls(
            np.column_stack([stems, hash_strings(words.distinct)]),
            words.index,
            words.offsets,
        )

    @classmethod
    def joined(cls, parts: list["CodedTexts"]) -> "CodedTexts":
        """Concatenate the parts, deduplicating `codes` to one row per distinct word."""
        codes = np.vstack([part.codes for part in parts])
        _, first_idx, inverse = np.unique(
            codes[:, 1], return_index=True, return_inverse=True
        )
        id_maps = np.split(
            inverse.astype(np.int32),
            np.cumsum([len(part.codes) for part in parts])[:-1],
        )
        index = np.concatenate(
            [id_map[part.index] for id_map, part in zip(id_maps, parts, strict=True)]
        )
        return cls(
            codes[first_idx],
            index,
            lengths_to_offsets(
                np.concatenate([np.diff(part.offsets) for part in parts])
            ),
        )

    def take(self, mask: np.ndarray) -> "CodedTexts":
        """Return the texts selected by a boolean mask."""
        sizes = np.diff(self.offsets)
        return CodedTexts(
            self.codes,
            self.index[np.repeat(mask, sizes)],
            lengths_to_offsets(sizes[mask]),
        )


class WindowGains(NamedTuple):
    """Bytes saved and word count per window. The windows of text i are `offsets[i]:offsets[i + 1]`."""

    gains: np.ndarray
    n_words: np.ndarray
    offsets: np.ndarray

    def strongest_stretch(self, threshold: float) -> np.ndarray:
        """Return each text's maximum subarray sum of window gains minus `threshold` bytes per word, floored at 0."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(self.gains - threshold * self.n_words)]
        )
        sums_per_text = (
            prefix_sums[start : stop + 1]
            for start, stop in pairwise(self.offsets.tolist())
        )
        return np.array(
            [(sums - np.minimum.accumulate(sums)).max() for sums in sums_per_text]
        )


class DictionaryPair(NamedTuple):
    """Raw dictionary contents for the positive (`marked`) and negative (`ordinary`) classes."""

    marked: bytes
    ordinary: bytes

    def compare(self, texts: CodedTexts) -> WindowGains:
        """Compress each window with both dictionaries and return the bytes saved by `marked` over `ordinary`."""
        n_windows = -(-np.diff(texts.offsets) // WINDOW_WORDS)
        offsets = lengths_to_offsets(n_windows)
        text_ids = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = (
            texts.offsets[text_ids]
            + (np.arange(len(text_ids)) - offsets[text_ids]) * WINDOW_WORDS
        )
        bounds = np.append(starts, len(texts.index))
        encoded = texts.codes[texts.index]
        compress_marked, compress_ordinary = (
            _build_compressor(content).compress for content in self
        )
        windows = (
            PADDING + encoded[start:stop].tobytes() + PADDING
            for start, stop in pairwise(bounds.tolist())
        )
        gains = [
            len(compress_ordinary(window)) - len(compress_marked(window))
            for window in windows
        ]
        return WindowGains(np.array(gains, np.int64), np.diff(bounds), offsets)


class DictionaryTrainer:
    """Trains dictionary pairs on subsets of a labelled text sample.

    Duplicate texts would make their rare words look typical of a class. To prevent this, a word is counted only
    on the first occurrence of its trigram context and at most once per text. Texts that consist mostly of
    previously seen trigrams are excluded.
    """

    def __init__(self, texts: CodedTexts, is_marked: np.ndarray):
        sizes = np.diff(texts.offsets)
        word_codes = texts.codes[:, 1]
        text_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        keys = word_codes[texts.index]
        keys[1:] += splitmix64_mix(word_codes)[texts.index[:-1]]
        keys[:-1] += splitmix64_mix(splitmix64_mix(word_codes))[texts.index[1:]]
        is_counted = _first_occurrence_mask(keys)
        is_counted &= (
            2 * np.bincount(text_ids[is_counted], minlength=len(sizes)) >= sizes
        )[text_ids]
        keys = (
            text_ids[is_counted] * np.int64(len(word_codes)) + texts.index[is_counted]
        )
        is_counted[is_counted] = _first_occurrence_mask(keys)
        self._owners = text_ids[is_counted]
        self._words = texts.index[is_counted]
        self._codes = texts.codes
        self._is_marked = is_marked

    def train(self, mask: np.ndarray) -> DictionaryPair:
        """Train a dictionary pair on the texts selected by a boolean mask."""
        counts = np.array(
            [
                np.bincount(
                    self._words[(mask & class_mask)[self._owners]],
                    minlength=len(self._codes),
                )
                for class_mask in (self._is_marked, ~self._is_marked)
            ]
        )
        totals = counts.sum(axis=1)
        common_codes = self._codes[
            np.argsort(counts.sum(axis=0), kind="stable")[-COMMON_WORDS:]
        ]
        words = _select_discriminative_words(counts, totals)

        # Back off to stems for words that are too rare to be significant on their own.
        counts[:, np.concatenate(words)] = 0
        stem_codes, stem_ids = np.unique(self._codes[:, 0], return_inverse=True)
        stems = _select_discriminative_words(
            np.array([np.bincount(stem_ids, class_counts) for class_counts in counts]),
            totals,
        )

        class_codes = [
            np.concatenate([stem_codes[stems[label]], self._codes[words[label], 1]])
            for label in (0, 1)
        ]
        shared_codes = common_codes[
            ~np.isin(common_codes, np.concatenate(class_codes)).any(axis=1)
        ]
        return DictionaryPair(
            *(
                PADDING + codes.tobytes() + shared_codes.tobytes() + PADDING
                for codes in class_codes
            )
        )


def _first_occurrence_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each key. Sorts `keys` in place to save memory."""
    order = np.argsort(keys, kind="stable")
    is_first = np.ones(len(keys), bool)
    keys.sort()
    is_first[order[1:]] = keys[1:] != keys[:-1]
    return is_first


def _select_discriminative_words(
    counts: np.ndarray, totals: np.ndarray
) -> list[np.ndarray]:
    """For each of the two class rows of `counts`, return the columns that pass the G-test and rate ratio thresholds."""
    if not totals.all():
        return [np.empty(0, np.int64)] * 2
    expected = counts.sum(axis=0) * totals[:, None] / totals.sum()
    ratios = np.divide(counts, expected, np.ones(counts.shape), where=counts > 0)
    g_statistic = 2 * (counts * np.log(ratios)).sum(axis=0)
    significant = np.flatnonzero(g_statistic >= MIN_G_STATISTIC)
    ranked = significant[np.argsort(-g_statistic[significant], kind="stable")]
    rates = counts[:, ranked] / totals[:, None]
    return [
        ranked[rates[label] >= MIN_RATE_RATIO * rates[1 - label]] for label in (0, 1)
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary)
