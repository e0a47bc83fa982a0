"""Detect and collapse periodic runs of words, such as those produced by a text generator stuck in a loop.

Each text's word IDs are compressed into a grammar. Every run crosses the boundary between the two children of
the lowest symbol that derives the whole run (I et al., 2015). Each rule is therefore searched once for runs crossing
its boundary, and the results are copied to every occurrence of the rule. A run that extends beyond a rule is
found as fragments, which are merged into maximal intervals. All comparisons are exact rather than hash-based.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ratewright.llm.arrays import (
    group_start_mask,
    interval_mask,
    merge_intervals,
    concat_ranges,
    sort_with_order,
)
from ratewright.llm.columns import text_or_empty, unique_column_name, with_python_column
from ratewright.llm.grammar import Grammar, re_pair
from ratewright.llm.parcels import split_binary, concat_binary
from ratewright.llm.suffix_array import iter_prefix_doubling
from ratewright.llm.words import (
    Words,
    lengths_to_offsets,
    to_list_array,
    split_on_whitespace,
    slice_text_batches,
)

MIN_RUN_WORDS = 12
# Maximum number of candidate periods tested per batch, regardless of how often a word occurs.
PERIODS_PER_STEP = 2**16

_FIELDS = {
    "n_words": "bigint",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
    "collapsed": "string",
}


class Runs(NamedTuple):
    """The half-open word intervals of runs and their smallest periods."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


class _Nonterminals(NamedTuple):
    """The start, child boundary and end positions of one occurrence of each nonterminal."""

    starts: np.ndarray
    boundaries: np.ndarray
    ends: np.ndarray


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, keep_layout: bool = False
) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` columns without a shuffle, replacing any such existing columns.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span of at
    least `min_words` words that contains its smallest period at least twice. `runs` lists (start, length, period),
    sorted by start and then period. `collapsed` drops the words after the first period of each run and joins the rest
    with single spaces. With `keep_layout`, each dropped word is instead removed along with its preceding whitespace,
    so line breaks and indentation are preserved and a text without runs is returned unchanged.

    Null texts are treated as empty; empty and blank texts have no words or runs. Duplicate rows and other columns
    pass through, and empty input returns no rows. Each text is searched in full in one task, regardless of length.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items()))
    def analyse(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_analyse_texts(batch["text"], min_words, keep_layout) for batch in batches]
        )

    result_col = unique_column_name(docs, "periodicity")
    with_result = with_python_column(docs, result_col, analyse, text_or_empty())
    return with_result.withColumns(
        {name: col(result_col)[name] for name in _FIELDS}
    ).drop(result_col)


def find_runs(words: Words, min_words: int = MIN_RUN_WORDS) -> Runs:
    """Return the runs in a batch of texts, sorted by start and period. Word positions are global to the batch."""
    # Give each text its own word IDs so that no rule or run crosses a text boundary.
    keys, positions = sort_with_order(
        words.owners() * len(words.distinct) + words.index
    )
    sorted_ids = np.cumsum(group_start_mask(keys)) - 1
    ids = np.empty(len(keys), np.int64)
    ids[positions] = sorted_ids

    grammar = re_pair(ids)
    nodes = _collect_nonterminals(grammar, words.offsets)
    node_ids, *runs = _find_crossing_runs(
        nodes, ids, sorted_ids * len(ids) + positions, min_words
    )
    return _merge_maximal_runs(
        _expand_rule_occurrences(grammar, node_ids, Runs(*runs)), len(ids)
    )


def _analyse_texts(
    texts: pa.Array, min_words: int, keep_layout: bool
) -> pa.StructArray:
    words = split_on_whitespace(texts)
    starts, ends, periods = find_runs(words, min_words)
    text_starts = words.offsets[np.searchsorted(words.offsets, starts, "right") - 1]
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, ends - starts, periods], ["start", "length", "period"]
    )
    drop_ranges = merge_intervals(starts + periods, ends)
    if keep_layout:
        collapsed = _remove_word_ranges(texts, *drop_ranges)
    else:
        keep_mask = ~interval_mask(*drop_ranges, len(words.index))
        kept_words = to_list_array(
            lengths_to_offsets(keep_mask)[words.offsets],
            words.distinct.take(words.index[keep_mask]),
        )
        collapsed = pc.binary_join(kept_words, pa.scalar(" ", texts.type))
    columns = [
        np.diff(words.offsets),
        to_list_array(np.searchsorted(starts, words.offsets), runs),
        collapsed,
    ]
    return pa.StructArray.from_arrays(columns, list(_FIELDS))


def _remove_word_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given word ranges from `texts`. A range must not start at the first word of a text."""
    data, offsets = concat_binary(texts.cast(pa.large_binary()))
    in_word = ~np.isin(data, list(b" \t\n\v\f\r"))
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    keep_mask = ~interval_mask(word_ends[starts - 1], word_ends[ends - 1], len(data))
    return split_binary(data[keep_mask], lengths_to_offsets(keep_mask)[offsets]).cast(
        texts.type
    )


def _collect_nonterminals(grammar: Grammar, text_offsets: np.ndarray) -> _Nonterminals:
    """Return the grammar rules, followed by the nodes of a balanced tree over each text's top-level symbols."""
    starts = grammar.uses[grammar.use_offsets[:-1]]
    rules = (
        starts,
        starts + grammar.lengths[grammar.pairs[:, 0]],
        starts + grammar.lengths[grammar.n_terminals :],
    )

    bounds = np.append(grammar.top_starts, text_offsets[-1])
    first_symbols = np.searchsorted(bounds, text_offsets)
    n_inner = np.maximum(np.diff(first_symbols) - 1, 0)
    inner = concat_ranges(first_symbols[:-1] + 1, n_inner)
    # The k-th boundary of a text joins two subtrees whose width in symbols is the largest power of two dividing k.
    ordinals = inner - np.repeat(first_symbols[:-1], n_inner)
    width = ordinals & -ordinals
    tree = (
        bounds[inner - width],
        bounds[inner],
        bounds[np.minimum(inner + width, np.repeat(first_symbols[1:], n_inner))],
    )
    return _Nonterminals(*map(np.concatenate, zip(rules, tree, strict=True)))


def _find_crossing_runs(
    nodes: _Nonterminals, ids: np.ndarray, occurrences: np.ndarray, min_words: int
) -> np.ndarray:
    """Return one column (nonterminal, start, end, period) per run crossing a boundary, clipped to that nonterminal.

    A run has a full period on one side of the boundary, so the word after the boundary also occurs one period away.
    `occurrences` holds id * len(ids) + position for every word, in sorted order.
    """
    lce_index = _CommonExtensionIndex(ids)
    eligible = np.flatnonzero(nodes.ends - nodes.starts >= min_words)
    base_keys = ids[nodes.boundaries[eligible]] * len(ids)
    lower, upper = (
        np.searchsorted(occurrences, base_keys + bound[eligible])
        for bound in (nodes.starts, nodes.ends)
    )
    offsets = lengths_to_offsets(upper - lower)
    results = [np.empty((4, 0), np.int64)]
    for start in range(0, offsets[-1], PERIODS_PER_STEP):
        end = min(start + PERIODS_PER_STEP, offsets[-1])
        batch = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        n_done = np.maximum(start - offsets[batch], 0)
        counts = np.diff(offsets[batch] + n_done, append=end)
        node = np.repeat(eligible[batch], counts)
        matches = occurrences[concat_ranges(lower[batch] + n_done, counts)] % len(ids)
        boundaries = nodes.boundaries[node]
        left = np.minimum(matches, boundaries)
        right = np.maximum(matches, boundaries)
        min_match = np.maximum(right - left, min_words - (right - left))
        is_candidate = (left < right) & lce_index.may_reach(left, right, min_match)
        node = node[is_candidate]
        left = left[is_candidate]
        right = right[is_candidate]
        min_match = min_match[is_candidate]

        n_before = np.minimum(
            lce_index.backward(left, right), left - nodes.starts[node]
        )
        n_after = np.minimum(lce_index.forward(left, right), nodes.ends[node] - right)
        runs = np.stack([node, left - n_before, right + n_after, right - left])
        results.append(_keep_smallest_periods(runs[:, n_before + n_after >= min_match]))
    return _keep_smallest_periods(np.hstack(results))


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate by nonterminal and interval, keeping the smallest period. Its multiples match the same interval."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, group_start_mask(*runs[:3])]


def _expand_rule_occurrences(
    grammar: Grammar, node_ids: np.ndarray, runs: Runs
) -> Runs:
    """Copy each run found in a rule to every other occurrence of that rule."""
    rule_runs = np.flatnonzero(node_ids < len(grammar.pairs))
    first_uses = grammar.use_offsets[node_ids[rule_runs]]
    n_copies = grammar.use_offsets[node_ids[rule_runs] + 1] - first_uses - 1
    shifts = grammar.uses[concat_ranges(first_uses + 1, n_copies)] - np.repeat(
        grammar.uses[first_uses], n_copies
    )
    starts, ends, periods = (np.repeat(values[rule_runs], n_copies) for values in runs)
    return Runs(
        *map(
            np.concatenate,
            zip(runs, (starts + shifts, ends + shifts, periods), strict=True),
        )
    )


def _merge_maximal_runs(fragments: Runs, n_words: int) -> Runs:
    """Merge run fragments that have the same period and overlap by at least one period."""
    period_offsets = fragments.periods * (n_words + 1)
    starts, ends = merge_intervals(
        period_offsets + fragments.starts,
        period_offsets + fragments.ends - fragments.periods,
    )
    periods, starts = np.divmod(starts, n_words + 1)
    order = np.lexsort([periods, starts])
    return Runs(starts[order], (ends % (n_words + 1) + periods)[order], periods[order])


class _CommonExtensionIndex:
    """Longest common extension (LCE) index built from prefix-doubling ranks of blocks of 1, 2, 4, ... words."""

    def __init__(self, ids: np.ndarray):
        self._names = [
            ranks.copy() for _, ranks in iter_prefix_doubling(ids, 1, 2 * len(ids))
        ]

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, min_match: np.ndarray
    ) -> np.ndarray:
        """Cheaply prefilter position pairs with equal words, rejecting most that match fewer than `min_match` words."""
        words = self._names[0]
        return (
            (min_match == 1)
            | (words[left - 1] == words[right - 1])
            | (words[left + 1] == words[right + 1])
        )

    def forward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the number of consecutive matching words starting at the two positions."""
        n_matched = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            n_matched += (
                ranks[left + n_matched] == ranks[right + n_matched]
            ) * 2**level
        return n_matched

    def backward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the number of consecutive matching words just before the two positions. `left` must be the earlier."""
        n_matched = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            shift = np.minimum(n_matched + 2**level, left)
            n_matched += (
                (shift == n_matched + 2**level)
                & (ranks[left - shift] == ranks[right - shift])
            ) * 2**level
        return n_matched
