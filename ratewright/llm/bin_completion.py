"""Bin packing by bin completion (Korf, AAAI 2002 and IJCAI 2003), for a single bounded group of item lengths.

Best-fit decreasing provides the initial incumbent. The search then fills one bin at a time, starting with the largest
remaining item and trying its undominated completions from fullest to emptiest. A branch is pruned when its wasted
space rules out using one bin fewer than the incumbent. The number of completions tried per bin doubles on each pass,
until the packing is proven optimal, the step budget is exhausted or the passes stop improving. The budget counts
steps rather than time, so a retried task produces the same packing.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np

Bin = tuple[int, ...]
# The step budget scales with the gap between the incumbent and the lower bound, capped at this many bins.
MAX_BINS_AT_STAKE = 16
# The lower bound rounds lengths to halves of a bin, to thirds and so on, up to this denominator.
FINEST_ROUNDING = 20


def pack_lengths(
    lengths: Sequence[int], capacity: int, steps_per_bin: int
) -> list[Bin]:
    """Pack the given lengths into bins, never using more bins than best-fit decreasing."""
    if any(not 0 < length <= capacity for length in lengths):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    search = _Search(sorted(lengths), capacity, steps_per_bin)
    max_branches = 1
    while not search.finished() and search.run(max_branches):
        if max_branches == 1:
            # The first pass may use the full budget. Wider passes share one bin's budget, renewed only on improvement.
            search.await_next_saving()
        max_branches *= 2
    return search.incumbent


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin with the least free space that still fits it."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(bins_by_free_space, (length, 0))
        if best_fit == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = bins_by_free_space.pop(best_fit)
        bins[bin_index].append(length)
        insort(bins_by_free_space, (free_space - length, bin_index))
    return [tuple(items) for items in bins]


def min_bins_lower_bound(sorted_lengths: list[int], capacity: int) -> int:
    """Return a lower bound on the number of bins needed. Lengths must be in ascending order."""
    return max(
        _wasted_space_bound(sorted_lengths, capacity),
        _fekete_schepers_bound(sorted_lengths, capacity),
    )


def _fekete_schepers_bound(lengths: list[int], capacity: int) -> int:
    """Compute a lower bound using dual feasible functions (Fekete and Schepers, 2001).

    If a length over j/(k + 1) of the capacity counts as j/k, no bin's total exceeds 1.
    """
    distinct, counts = np.unique(np.array(lengths, np.int64), return_counts=True)
    denominators = np.arange(1, FINEST_ROUNDING)
    rounded = (np.outer(denominators + 1, distinct) - 1) // capacity
    return int((-(-(rounded @ counts) // denominators)).max())


def _wasted_space_bound(sorted_lengths: list[int], capacity: int) -> int:
    """Compute a lower bound from the space that smaller items cannot fill next to items over half the capacity."""
    prefix_sums = [0, *accumulate(sorted_lengths)]
    total_free_space = waste = 0
    for length in reversed(
        sorted_lengths[bisect_right(sorted_lengths, capacity // 2) :]
    ):
        total_free_space += capacity - length
        waste = max(
            waste,
            total_free_space
            - prefix_sums[bisect_right(sorted_lengths, capacity - length)],
        )
    return -(-(prefix_sums[-1] + waste) // capacity)


class _Search:
    def __init__(self, sorted_lengths: list[int], capacity: int, steps_per_bin: int):
        self.incumbent = best_fit_decreasing(sorted_lengths, capacity)
        self._lengths = sorted_lengths
        self._total = sum(sorted_lengths)
        self._capacity = capacity
        self._floor = min_bins_lower_bound(sorted_lengths, capacity)
        self._steps = steps_per_bin * min(
            len(self.incumbent) - self._floor, MAX_BINS_AT_STAKE
        )
        self._patience, self._withheld = steps_per_bin, 0

    def await_next_saving(self) -> None:
        """Cap the available steps at one bin's budget, reserving the rest until the incumbent improves."""
        remaining_steps = self._steps + self._withheld
        self._steps = min(remaining_steps, self._patience)
        self._withheld = remaining_steps - self._steps

    def finished(self) -> bool:
        return len(self.incumbent) <= self._floor or self._steps <= 0

    def run(self, max_branches: int) -> bool:
        """Search depth first with at most `max_branches` completions per bin. Return whether that limit was hit."""
        remaining = list(self._lengths)
        bins: list[Bin] = []
        stack: list[list[Bin]] = []
        waste, hit_limit = 0, False
        while not self.finished():
            if not remaining and len(bins) < len(self.incumbent):
                self.incumbent = list(bins)
                self.await_next_saving()
            allowed_waste = (
                (len(self.incumbent) - 1) * self._capacity - self._total - waste
            )
            completions = list(
                islice(self._completions(remaining, allowed_waste), max_branches)
            )
            hit_limit |= len(completions) == max_branches
            stack.append(completions[::-1])

            while not stack[-1]:
                stack.pop()
                if not stack:
                    return hit_limit
                waste -= self._capacity - sum(bins[-1])
                for length in bins.pop():
                    insort(remaining, length)
            bins.append(stack[-1].pop())
            waste += self._capacity - sum(bins[-1])
            for length in bins[-1]:
                del remaining[bisect_right(remaining, length) - 1]
        return hit_limit

    def _completions(self, remaining: list[int], allowed_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item and stay within `allowed_waste`, fullest first."""
        self._steps -= 1
        if not remaining or allowed_waste < 0:
            return
        largest = remaining[-1]
        free_space = self._capacity - remaining[-1]
        candidates = remaining[
            : bisect_right(remaining, free_space, hi=len(remaining) - 1)
        ]
        if candidates and candidates[-1] == free_space:
            yield largest, free_space
            return

        # Try exact-fit pairs first, starting with the most balanced, to save small items for the final gaps.
        for i in range(bisect_left(candidates, free_space / 2), len(candidates)):
            self._steps -= 1
            high = candidates[i]
            is_last_copy = i + 1 == len(candidates) or candidates[i + 1] > high
            low_index = bisect_left(candidates, free_space - high)
            if (
                is_last_copy
                and low_index < i
                and candidates[low_index] == free_space - high
            ):
                yield largest, high, free_space - high

        # Subset-sum bitsets: bit s of reachable[i] is set if a subset of the i smallest candidates sums to s.
        mask = (2 << free_space) - 1
        reachable = list(
            accumulate(
                candidates,
                lambda sums, length: (sums | sums << length) & mask,
                initial=1,
            )
        )
        self._steps -= len(candidates)
        for waste in range(min(allowed_waste, free_space) + 1):
            for subset in self._subsets(candidates, reachable, free_space - waste):
                if (waste or len(subset) != 2) and not self._dominated(
                    subset, candidates, waste
                ):
                    yield largest, *subset

    def _subsets(
        self, candidates: list[int], reachable: list[int], target: int
    ) -> Iterator[Bin]:
        """Yield every multiset of `candidates` that sums to `target`, those with the largest items first."""
        stack = [((), len(candidates), target)]
        while stack and self._steps > 0:
            self._steps -= 1
            subset, n_usable, remainder = stack.pop()
            n_usable = bisect_right(candidates, remainder, hi=n_usable)
            if not remainder:
                yield subset
            elif reachable[n_usable] >> remainder & 1:
                length = candidates[n_usable - 1]
                stack.append((subset, bisect_left(candidates, length), remainder))
                stack.append(((*subset, length), n_usable - 1, remainder - length))

    def _dominated(self, subset: Bin, candidates: list[int], waste: int) -> bool:
        """Check whether an unused item could be added, replace a smaller one, or replace several of no larger sum."""
        multi_item_sums: set[int] = set()
        for i, length in enumerate(subset):
            multi_item_sums |= {
                total + length for total in multi_item_sums.union(subset[:i])
            }
            self._steps -= len(multi_item_sums)
        ranges = [(item + 1, item + waste) for item in (0, *subset)]
        ranges += [(total, total + waste) for total in multi_item_sums]
        used = subset[::-1]
        return any(
            _count_between(candidates, *bounds) > _count_between(used, *bounds)
            for bounds in ranges
        )


def _count_between(sorted_lengths: Sequence[int], low: int, high: int) -> int:
    return bisect_right(sorted_lengths, high) - bisect_left(sorted_lengths, low)
