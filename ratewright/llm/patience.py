"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text index, template index) pairs of aligned words, increasing in both indices.

    Words that occur exactly once on each side are anchors, and their longest common subsequence is kept.
    The gaps between anchors are aligned the same way, since more words become unique within a smaller range.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        # Extend matches only from an end adjacent to an aligned pair, since the text's outer boundaries are arbitrary.
        while (
            text_gap
            and template_gap
            and text_gap[0] > 0
            and text[text_gap[0]] == template[template_gap[0]]
        ):
            pairs.append((text_gap[0], template_gap[0]))
            text_gap = text_gap[1:]
            template_gap = template_gap[1:]
        while (
            text_gap
            and template_gap
            and text_gap.stop < len(text)
            and text[text_gap[-1]] == template[template_gap[-1]]
        ):
            pairs.append((text_gap[-1], template_gap[-1]))
            text_gap = text_gap[:-1]
            template_gap = template_gap[:-1]
        if (
            text_gap
            and template_gap
            and (
                anchors := longest_increasing_subsequence(
                    _find_anchors(text, text_gap, template, template_gap)
                )
            )
        ):
            pairs += anchors
            for (i1, j1), (i2, j2) in pairwise(
                [
                    (text_gap.start - 1, template_gap.start - 1),
                    *anchors,
                    (text_gap.stop, template_gap.stop),
                ]
            ):
                gaps.append((range(i1 + 1, i2), range(j1 + 1, j2)))
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of `pairs` whose second index increases, using patience sorting.

    `pairs` must be sorted by first index.
    """
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[Hashable],
    text_gap: range,
    template: Sequence[Hashable],
    template_gap: range,
) -> list[Pair]:
    """Match words that occur once in each range, falling back to the first occurrence of the rarest shared word."""
    text_index = _index_word_positions(text, text_gap)
    template_index = _index_word_positions(template, template_gap)
    shared = [
        (positions, template_index[word])
        for word, positions in text_index.items()
        if word in template_index
    ]
    unique = [
        (text_pos[0], template_pos[0])
        for text_pos, template_pos in shared
        if len(text_pos) == len(template_pos) == 1
    ]
    if unique or not shared:
        return unique
    text_pos, template_pos = min(shared, key=lambda pair: len(pair[0]) + len(pair[1]))
    return [(text_pos[0], template_pos[0])]


def _index_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions
