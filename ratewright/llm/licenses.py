"""Detect license text anywhere in a document by patience alignment against templates.

A template matches if enough of its words align, in order, with a span of the text. The number of words the two
have in common is an upper bound on the alignment length, so it serves as a prefilter that rules out most
documents, and most windows in the rest, with no false negatives.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.llm.columns import text_or_empty
from ratewright.llm.license_templates import PROPRIETARY_LICENSE_ID, TEMPLATES, Template
from ratewright.llm.patience import Pair, align
from ratewright.llm.words import split_alphanumeric, slice_text_batches

MIN_COVERAGE = 0.8
# Maximum match length relative to the template, allowing for inserted names, numbering and markup.
MAX_SPAN_RATIO = 1.5
# Templates of up to this many words must match exactly, since a partial match is only a mention of the license.
MAX_NOTICE_WORDS = 12
WORD_PATTERN = r"[^\W_]+"
SCHEMA = "doc_id bigint, matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


class Match(NamedTuple):
    """A template match. `weight` (aligned words minus missing and inserted words) ranks overlapping matches."""

    weight: int
    license: str
    coverage: float
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return doc_id and `matches`, a list of (license, coverage, start, end) sorted by start, for each row of `docs`.

    Coverage is the fraction of template words that aligned, ignoring case and punctuation. Spans are in code
    points and end-exclusive. When matches overlap, the best is kept, with ties broken by earliest start and then
    by license name. "All rights reserved" is reported only if the text grants no license.

    Texts are never truncated, and null or empty texts have no matches. Null ids and duplicate rows pass through,
    other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    scanner = LicenseScanner(templates, min_coverage)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": scanner.scan(batch["text"])},
                schema=schema,
            )

    return docs.select(
        docs["doc_id"].cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(scan_batches, SCHEMA)


class LicenseScanner:
    """Scans batches of texts against preprocessed license templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._wordings = [_Wording(template, min_coverage) for template in templates]
        self._vocabulary = sorted(
            {word for matcher in self._wordings for word in matcher.words}
        )
        self._counts = np.array(
            [
                [matcher.counts[word] for word in self._vocabulary]
                for matcher in self._wordings
            ]
        )

    def scan(self, texts: pa.Array) -> list[list[tuple[str, float, int, int]]]:
        """Return the (license, coverage, start, end) matches for each text."""
        results = [[] for _ in range(len(texts))]
        for row, matchers in self._possible_wordings(texts).items():
            tokens = list(re.finditer(WORD_PATTERN, texts[row].as_py()))
            words = [token[0].lower() for token in tokens]
            positions = defaultdict(list)
            for pos, word in enumerate(words):
                positions[word].append(pos)
            matches = _remove_overlaps(
                [
                    match
                    for matcher in matchers
                    for match in matcher.find(words, positions)
                ]
            )
            matches = [
                match for match in matches if match.license != PROPRIETARY_LICENSE_ID
            ] or matches
            results[row] = [
                (
                    m.license,
                    m.coverage,
                    tokens[m.first_word].start(),
                    tokens[m.last_word].end(),
                )
                for m in matches
            ]
        return results

    def _possible_wordings(self, texts: pa.Array) -> dict[int, list["_Wording"]]:
        words = split_alphanumeric(texts)
        vocab_size = len(self._vocabulary)
        vocab_ids = pc.index_in(words.distinct, pa.array(self._vocabulary, pa.string()))
        token_ids = vocab_ids.fill_null(-1).to_numpy()[words.index]
        keys, counts = np.unique(
            (words.owners() * vocab_size + token_ids)[token_ids >= 0],
            return_counts=True,
        )
        candidates = defaultdict(list)
        for matcher, template_counts in zip(self._wordings, self._counts, strict=True):
            n_shared = np.bincount(
                keys // vocab_size,
                np.minimum(counts, template_counts[keys % vocab_size]),
            )
            for row in np.flatnonzero(n_shared >= matcher.min_words).tolist():
                candidates[row].append(matcher)
        return candidates


class _Wording:
    def __init__(self, template: Template, min_coverage: float):
        self.license = template.license
        self.words = re.findall(WORD_PATTERN, template.text.lower())
        if len(self.words) < 2:
            raise ValueError(
                f"a template of {template.license} has fewer than two words"
            )
        self.counts = Counter(self.words)
        coverage, span_ratio = (
            (1, 1)
            if len(self.words) <= MAX_NOTICE_WORDS
            else (min_coverage, MAX_SPAN_RATIO)
        )
        self.min_words = max(2, math.ceil(round(coverage * len(self.words), 9)))
        self._reach = math.ceil(span_ratio * len(self.words))
        self._key_phrases = [
            self._places_of(phrase)
            for phrase in template.key_phrases.split("|")
            if phrase
        ]

    def find(
        self, words: list[str], positions: dict[str, list[int]]
    ) -> Iterator[Match]:
        """Yield the matches in a text from left to right. `positions` maps each word to its indices in `words`."""
        hits = sorted(pos for word in self.counts for pos in positions.get(word, ()))
        min_start = 0
        for start in self._window_starts(words, hits):
            if start >= min_start and (match := self._match(words, start)):
                min_start = match.last_word + 1
                yield match

    def _places_of(self, phrase: str) -> range:
        words = re.findall(WORD_PATTERN, phrase.lower())
        for start in range(len(self.words)):
            if self.words[start : start + len(words)] == words:
                return range(start, start + len(words))
        raise ValueError(
            f"a template of {self.license} lacks its key phrase {phrase!r}"
        )

    def _has_key_phrases(self, pairs: list[Pair]) -> bool:
        shifts = {
            template_pos: text_pos - template_pos for text_pos, template_pos in pairs
        }
        return all(
            phrase[0] in shifts and len(set(map(shifts.get, phrase))) == 1
            for phrase in self._key_phrases
        )

    def _window_starts(self, words: list[str], hits: list[int]) -> Iterator[int]:
        """Yield the hits that start a sliding window sharing at least `min_words` words with the template."""
        remaining = Counter(self.counts)
        n_shared = 0
        right = 0
        for start in hits:
            while right < len(hits) and hits[right] < start + self._reach:
                n_shared += remaining[words[hits[right]]] > 0
                remaining[words[hits[right]]] -= 1
                right += 1
            if n_shared >= self.min_words:
                yield start
            remaining[words[start]] += 1
            n_shared -= remaining[words[start]] > 0

    def _match(self, words: list[str], start: int) -> Match | None:
        pairs = self._aligned(words, start)
        if len(pairs) >= self.min_words and pairs[0][0] > start:
            # The window started early and may have truncated the match, so realign from the first aligned word.
            pairs = max(pairs, self._aligned(words, pairs[0][0]), key=len)
        if len(pairs) < self.min_words or not self._has_key_phrases(pairs):
            return None
        first, last = pairs[0][0], pairs[-1][0]
        missing = len(self.words) - len(pairs)
        inserted = last + 1 - first - len(pairs)
        return Match(
            len(pairs) - missing - inserted,
            self.license,
            len(pairs) / len(self.words),
            first,
            last,
        )

    def _aligned(self, words: list[str], start: int) -> list[Pair]:
        """Return a window's aligned (text, template) position pairs, dropping isolated words that align by chance."""
        pairs = {
            (start + window_pos, template_pos)
            for window_pos, template_pos in align(
                words[start : start + self._reach], self.words
            )
        }
        return sorted(
            (i, j)
            for i, j in pairs
            if (i - 1, j - 1) in pairs or (i + 1, j + 1) in pairs
        )


def _remove_overlaps(matches: list[Match]) -> list[Match]:
    covered_positions: set[int] = set()
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match.weight, match.first_word, match.license)
    ):
        if covered_positions.isdisjoint(
            span := range(match.first_word, match.last_word + 1)
        ):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
