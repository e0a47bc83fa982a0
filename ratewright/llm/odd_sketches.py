"""MinHash bands and odd sketches of word shingles (Mitzenmacher, Pagh and Pham, WWW 2014).

Each MinHash sample flips one bit of a small bitmap. Matching samples cancel in the XOR of two bitmaps,
so its popcount reflects only the samples that differ. This makes the sketch accurate at the high
similarities of near duplicates, at one sixteenth of the size of the MinHash signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratewright.llm.words import splitmix64_mix, to_list_array, split_on_whitespace

FINGERPRINT_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>"
)
SHINGLES_PER_CHUNK = 256
# Number of standard deviations an estimate must fall below the threshold for a pair to be rejected.
PREFILTER_MARGIN = 5.5


@dataclass(frozen=True)
class Sketcher:
    """Similarity settings and sketch computation for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each text is represented by its set of distinct
    shingles, or by a single shingle of all its words if it is too short. With the defaults, a pair exactly at the
    threshold shares no band with a probability of about five in a million, and far less at higher similarities.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_rows: int = 6
    n_samples: int = 512
    sketch_bits: int = 1024
    seed: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError("threshold must be a share and shingle_words positive")
        if self.n_bands * self.band_rows > self.n_samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit in the samples, and sketch_bits be a multiple of 64"
            )

    @property
    def max_odd_bits(self) -> int:
        """The largest plausible XOR popcount for a pair at the similarity threshold."""
        n_differing = self.n_samples * (1 - self.threshold)
        parity_bias = math.exp(-4 * n_differing / self.sketch_bits)
        mean = self.sketch_bits / 2 * (1 - parity_bias)
        sampling_variance = (2 * parity_bias) ** 2 * n_differing * self.threshold
        folding_variance = (
            self.sketch_bits / 4 * (1 - parity_bias**2)
            - 2 * n_differing * parity_bias**2
        )
        return math.ceil(
            mean + PREFILTER_MARGIN * math.sqrt(sampling_variance + folding_variance)
        )

    def estimate(self, odd_bits: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from XOR popcounts. Only meaningful for high similarities."""
        parity_bias = np.maximum(
            1 - 2 * odd_bits / self.sketch_bits, 1 / self.sketch_bits
        )
        return 1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias)

    def fingerprints(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the `FINGERPRINT_SCHEMA` columns. Identical shingle sets have identical digests."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        shingles = self._shingle_hashes(words.hashes(), words.offsets)
        multipliers = np.random.default_rng(self.seed).integers(
            0, 2**32, self.n_samples, np.uint32
        ) | np.uint32(1)
        signatures = np.full((len(texts), self.n_samples), 2**32 - 1, np.uint32)
        sizes, digests = [], []
        for signature, (start, stop) in zip(
            signatures, pairwise(words.offsets.tolist()), strict=True
        ):
            distinct = _sorted_distinct(
                shingles[
                    start : max(stop - self.shingle_words + 1, min(stop, start + 1))
                ]
            )
            sizes.append(len(distinct))
            digests.append(xxhash.xxh3_128_digest(distinct.tobytes()))
            hashes32 = distinct.astype(np.uint32)[:, None] | np.uint32(1)
            for i in range(0, len(hashes32), SHINGLES_PER_CHUNK):
                np.minimum(
                    signature,
                    (hashes32[i : i + SHINGLES_PER_CHUNK] * multipliers).min(axis=0),
                    out=signature,
                )

        sample_hashes = splitmix64_mix(
            signatures | np.arange(self.n_samples, dtype=np.uint64) << np.uint64(32)
        )
        bands = (
            sample_hashes[:, : self.n_bands * self.band_rows]
            .reshape(len(texts), self.n_bands, -1)
            .sum(axis=2)
        )
        return {
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "bands": _to_long_arrays(bands),
            "sketch": _to_long_arrays(self._fold(sample_hashes)),
        }

    def shingle_set(self, text: str) -> set[bytes]:
        """Return the full set of unhashed shingles in a text."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *[
                        words[shift:]
                        for shift in range(min(self.shingle_words, len(words)))
                    ]
                ),
            )
        )

    def similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the Jaccard similarity of two shingle sets meets the threshold, using exact arithmetic."""
        threshold = Fraction(str(self.threshold))
        overlap = len(left & right)
        return (
            overlap > 0
            and overlap * threshold.denominator
            >= threshold.numerator * (len(left) + len(right) - overlap)
        )

    def _shingle_hashes(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Hash the shingle starting at each word, truncating shingles at the end of each text."""
        words_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(word_hashes)
        )
        hashes = word_hashes.copy()
        for shift in range(1, self.shingle_words):
            np.copyto(
                hashes[:-shift],
                splitmix64_mix(hashes[:-shift]) + word_hashes[shift:],
                where=words_left[:-shift] > shift,
            )
        return splitmix64_mix(hashes)

    def _fold(self, sample_hashes: np.ndarray) -> np.ndarray:
        bit_indices = (sample_hashes % np.uint64(self.sketch_bits)).astype(np.int64)
        bit_indices += np.arange(len(bit_indices))[:, None] * self.sketch_bits
        parity = (
            np.bincount(
                bit_indices.ravel(), minlength=len(bit_indices) * self.sketch_bits
            ).astype(np.uint8)
            & 1
        )
        return np.packbits(parity.reshape(len(bit_indices), -1), axis=1)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _to_long_arrays(matrix: np.ndarray) -> pa.ListArray:
    longs = np.ascontiguousarray(matrix).view(np.int64)
    return to_list_array(np.arange(len(longs) + 1) * longs.shape[1], longs.ravel())
