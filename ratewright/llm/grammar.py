"""Re-Pair (Larsson and Moffat, 2000): replace the most frequent adjacent pair with a new symbol until no pair repeats.

A replacement changes only the counts of overlapping pairs and creates no pair more frequent than those. Any pair
that outranks all overlapping pairs would therefore be replaced unchanged by the sequential algorithm, so each pass
replaces all such pairs at once. A symbol between two non-repeating pairs is final and is skipped in later passes.
"""

from typing import NamedTuple

import numpy as np

from ratewright.llm.arrays import group_start_mask, sort_with_order


class Grammar(NamedTuple):
    """A Re-Pair grammar. Rule r is symbol `n_terminals + r` and expands to `pairs[r]`.

    `lengths` holds the number of terminals each symbol expands to. The symbols in `top`, which start at `top_starts`,
    derive the whole sequence. In that derivation, rule r starts at each of `uses[use_offsets[r]:use_offsets[r + 1]]`.
    """

    n_terminals: int
    pairs: np.ndarray
    lengths: np.ndarray
    uses: np.ndarray
    use_offsets: np.ndarray
    top: np.ndarray
    top_starts: np.ndarray


def re_pair(terminals: np.ndarray) -> Grammar:
    """Build the Re-Pair grammar for a sequence of small non-negative integers."""
    n_terminals = int(terminals.max(initial=-1)) + 1
    # Each rule shortens the sequence by at least two symbols, which bounds the number of rules.
    lengths = np.ones(n_terminals + len(terminals) // 2, np.int64)
    n_symbols = n_terminals
    symbol_at = terminals.astype(np.int64)
    active_idx = np.arange(len(terminals))
    pairs = [np.empty((0, 2), np.int64)]
    uses = [np.empty(0, np.int64)]
    use_counts = [[0]]
    rng = np.random.default_rng(0)
    while len(active_idx):
        symbols = symbol_at[active_idx]
        is_adjacent = active_idx[:-1] + lengths[symbols[:-1]] == active_idx[1:]
        positions, counts, is_active = _choose_pairs(
            symbols, is_adjacent, n_symbols, rng
        )
        first_positions = positions[np.cumsum(counts) - counts]
        rules = n_symbols + np.arange(len(counts))
        pairs.append(
            np.column_stack([symbols[first_positions], symbols[first_positions + 1]])
        )
        uses.append(active_idx[positions])
        use_counts.append(counts)
        lengths[rules], n_symbols = lengths[pairs[-1]].sum(axis=1), n_symbols + len(
            rules
        )
        symbol_at[active_idx[positions]], symbol_at[active_idx[positions + 1]] = (
            np.repeat(rules, counts),
            -1,
        )
        is_active[positions + 1] = False
        active_idx = active_idx[is_active]

    top_starts = np.flatnonzero(symbol_at >= 0)
    return Grammar(
        n_terminals,
        np.concatenate(pairs),
        lengths[:n_symbols],
        np.concatenate(uses),
        np.cumsum(np.concatenate(use_counts)),
        symbol_at[top_starts],
        top_starts,
    )


def _choose_pairs(
    symbols: np.ndarray,
    is_adjacent: np.ndarray,
    n_symbols: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start positions of the pairs to replace (grouped by pair), their counts, and a non-final symbol mask."""
    # In a run of identical symbols, only every second pair can be replaced.
    is_equal_pair = is_adjacent & (symbols[:-1] == symbols[1:])
    indices = np.arange(len(is_adjacent))
    is_skipped = is_equal_pair & (
        (indices - np.maximum.accumulate(indices * group_start_mask(is_equal_pair))) & 1
        == 1
    )
    positions = np.flatnonzero(is_adjacent & ~is_skipped)
    keys, order = sort_with_order(
        symbols[positions] * n_symbols + symbols[positions + 1]
    )
    counts = np.diff(np.flatnonzero(group_start_mask(keys)), append=len(keys))
    positions = positions[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]

    # Break ties randomly so that a long repeated substring shrinks by a constant fraction in each pass.
    ranks = counts * len(counts) + rng.permutation(len(counts))
    rank_at = np.zeros(len(symbols), np.int64)
    rank_at[positions] = np.repeat(ranks, counts)
    rank_at[indices[is_skipped]] = rank_at[indices[is_skipped] - 1]
    neighbour_ranks = np.maximum(rank_at[positions - 1], rank_at[positions + 1])
    is_selected = (
        np.maximum.reduceat(neighbour_ranks, np.cumsum(counts) - counts) <= ranks
    )
    return (
        positions[np.repeat(is_selected, counts)],
        counts[is_selected],
        (rank_at > 0) | np.roll(rank_at > 0, 1),
    )
