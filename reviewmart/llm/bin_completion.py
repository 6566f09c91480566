"""Bin packing of a single pool of items by bin completion (Korf, 2002 and 2003).

Sizes are small integers, so items are stored as ``counts``, a histogram indexed by size.
A bin is a tuple of item sizes. Sets of sizes or subset sums are stored as integer bitsets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Bin = tuple[int, ...]

_BASE_STEPS = 10_000


def pack_sizes(sizes: np.ndarray, capacity: int, steps_per_item: int = 3) -> list[Bin]:
    """Pack items with sizes from 1 to ``capacity`` into bins.

    Best-fit decreasing gives the first incumbent, and branch-and-bound improves on it until it is
    proven optimal or the step budget is exhausted. Every item is packed either way.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    incumbent = best_fit_decreasing(counts)
    search = _BinCompletionSearch(counts, steps_per_item * len(sizes) + _BASE_STEPS)
    while improved := search.packing_within(len(incumbent) - 1):
        incumbent = improved
    return incumbent


def best_fit_decreasing(counts: np.ndarray) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    capacity = len(counts) - 1
    bins_by_free_space: list[list[list[int]]] = [[] for _ in counts]
    free_space_mask = 0
    for size in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        free_space, items = capacity, []
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        items.append(size)
        bins_by_free_space[free_space - size].append(items)
        free_space_mask |= 1 << free_space - size
    return [tuple(items) for bins in bins_by_free_space for items in bins]


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the unused capacity of any packing.

    Items over half the capacity each need their own bin. The remaining gaps up to a given size can
    only be filled by items up to that size, so any shortfall in those items' total size is wasted.
    """
    half = len(counts) // 2
    shortfall = (counts[::-1][:half] - counts[:half]) * np.arange(half)
    return int(shortfall.cumsum().max(initial=0))


class _BinCompletionSearch:
    """Depth-first search that completes one bin at a time, starting from the largest remaining item."""

    def __init__(self, counts: np.ndarray, steps: int) -> None:
        self._all = counts
        self._left = counts.copy()
        self._steps = steps
        self._capacity = len(counts) - 1

    def packing_within(self, max_bins: int) -> list[Bin] | None:
        """Return a packing of at most ``max_bins`` bins, or None if infeasible or the step budget runs out."""
        self._left = self._all.copy()
        waste_budget = max_bins * self._capacity - int(
            self._all @ np.arange(len(self._all))
        )
        if waste_lower_bound(self._left) > waste_budget:
            return None
        bins: list[Bin] = []
        stack = [self._completions(waste_budget)]
        while stack and self._steps > 0:
            if len(bins) == len(stack):
                waste_budget += self._move(bins.pop(), +1)
            if (completion := next(stack[-1], None)) is None:
                stack.pop()
                continue
            self._steps -= 1
            bins.append(completion)
            waste_budget -= self._move(completion, -1)
            if not self._left.any():
                return bins
            if waste_lower_bound(self._left) <= waste_budget:
                stack.append(self._completions(waste_budget))
        return None

    def _move(self, completion: Bin, delta: int) -> int:
        """Add ``delta`` to the remaining count for each item in the bin, and return its unused capacity."""
        for size in completion:
            self._left[size] += delta
        return self._capacity - sum(completion)

    def _completions(self, waste_budget: int) -> Iterator[Bin]:
        """Yield undominated bins within ``waste_budget`` that contain the largest remaining item, fullest first."""
        largest = self._sizes_left(()).bit_length() - 1
        free_space = self._capacity - largest
        if self._sizes_left((largest,)) >> free_space & 1:
            yield largest, free_space
            return
        subset_sums = self._sums_left(free_space)
        for target_sum in range(free_space, max(free_space - waste_budget, 0) - 1, -1):
            if subset_sums >> target_sum & 1:
                for completion in self._fillings((largest,), target_sum, subset_sums):
                    if not self._dominated(completion):
                        yield completion

    def _sizes_left(self, excluded: Bin) -> int:
        """Return the bitset of sizes still available after removing the ``excluded`` items."""
        sizes = int.from_bytes(
            np.packbits(self._left > 0, bitorder="little").tobytes(), "little"
        )
        return sizes - sum(
            1 << size
            for size, count in Counter(excluded).items()
            if self._left[size] == count
        )

    def _sums_left(self, max_sum: int) -> int:
        """Return the bitset of subset sums of the remaining items, up to ``max_sum``."""
        subset_sums, mask = 1, (2 << max_sum) - 1
        for size in np.flatnonzero(self._left[: max_sum + 1]).tolist():
            for _ in range(min(self._left[size], max_sum // size)):
                subset_sums |= subset_sums << size & mask
            if subset_sums >> size == mask >> size:
                break
        return subset_sums

    def _fillings(
        self, partial_bin: Bin, target_sum: int, subset_sums: int
    ) -> Iterator[Bin]:
        """Yield every extension of ``partial_bin`` by smaller items summing to ``target_sum``, largest items first."""
        if not target_sum:
            yield partial_bin
            return
        max_size = min(target_sum, partial_bin[-1] - (len(partial_bin) > 1))
        sizes = self._sizes_left(partial_bin) & (2 << max_size) - 1
        self._steps -= 1
        while sizes and self._steps > 0:
            size = sizes.bit_length() - 1
            sizes ^= 1 << size
            for count in range(
                min(
                    int(self._left[size]) - (size == partial_bin[0]), target_sum // size
                ),
                0,
                -1,
            ):
                if subset_sums >> target_sum - count * size & 1:
                    yield from self._fillings(
                        partial_bin + (size,) * count,
                        target_sum - count * size,
                        subset_sums,
                    )

    def _dominated(self, completion: Bin) -> bool:
        """Return whether adding one unpacked item, or swapping it for items in the bin, gives a dominating bin."""
        unpacked_sizes = self._sizes_left(completion)
        slack = self._capacity - sum(completion)
        item_sizes = multi_item_sums = 0
        for size in completion[1:]:
            multi_item_sums |= (multi_item_sums | item_sizes) << size
            item_sizes |= 1 << size
        subset_sums = multi_item_sums | item_sizes | 1
        return bool(unpacked_sizes & multi_item_sums) or any(
            unpacked_sizes & subset_sums << gain for gain in range(1, slack + 1)
        )
