"""Bin packing by bin completion: a branch-and-bound search that fills one whole bin at each step (Korf, 2002)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

# Maximum number of candidate completions examined per bin, starting with the largest items.
_MAX_COMPLETIONS_PER_BIN = 400


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit = bisect_left(bins_by_free_space, (size, 0))
        if best_fit == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = bins_by_free_space.pop(best_fit)
        bins[bin_index].append(size)
        insort(bins_by_free_space, (free_space - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total size plus the space by large items that small ones cannot fill."""
    size_range = np.arange(capacity + 1)
    counts = np.bincount(sizes, minlength=capacity + 1)
    is_small = 2 * size_range < capacity
    waste = np.cumsum(((counts[::-1] - counts) * size_range)[is_small]).max()
    return -(-(sum(sizes) + int(waste)) // capacity)


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, effort: int
) -> list[list[int]]:
    """Pack items into as few bins as possible within a search budget of about ``effort`` completions.

    Best-fit decreasing provides the initial incumbent, so the result is never worse. A branch is pruned once it wastes
    more space than a packing with one fewer bin allows. The search stops early if the incumbent meets the lower bound.
    If the budget runs out first, best fit packs the current branch's remaining items and the better packing is kept.

    Filling the first bins completely can use up the small items that later bins need. Half of the budget is therefore
    reserved for a second search, which fixes the best-fit bins with above-average load and repacks only the rest.
    """
    if not len(sizes):
        return []
    incumbent = _BinCompletionSearch(sizes, capacity, effort // 2).run()
    if len(incumbent) == bin_count_lower_bound(sizes, capacity):
        return incumbent
    best_fit_bins = best_fit_decreasing(sizes, capacity)
    mean_load = sum(sizes) / len(best_fit_bins)
    fixed_bins = [items for items in best_fit_bins if sum(items) > mean_load]
    sizes_to_repack = [
        size for items in best_fit_bins if sum(items) <= mean_load for size in items
    ]
    return min(
        incumbent,
        fixed_bins + _BinCompletionSearch(sizes_to_repack, capacity, effort // 2).run(),
        key=len,
    )


class _BinCompletionSearch:
    """A depth-first search over bin completions. ``_stock`` holds the unpacked item sizes in ascending order."""

    def __init__(self, sizes: Sequence[int], capacity: int, effort: int):
        self._stock = sorted(sizes)
        self._capacity = capacity
        self._effort = effort

    def run(self) -> list[list[int]]:
        remaining, capacity = self._stock, self._capacity
        incumbent = best_fit_decreasing(remaining, capacity)
        lower_bound = bin_count_lower_bound(remaining, capacity)
        slack = (len(incumbent) - 1) * capacity - sum(remaining)
        bins: list[list[int]] = []
        branches = [self._undominated_fillings(slack)]
        while branches and len(incumbent) > lower_bound and self._effort > 0:
            if len(bins) == len(branches):
                slack += capacity - sum(bins[-1])
                for size in bins.pop():
                    insort(remaining, size)
            completion = next(branches[-1], None)
            if completion is None or capacity - sum(completion) > slack:
                branches.pop()
                continue
            bins.append(completion)
            slack -= capacity - sum(completion)
            for size in completion:
                remaining.pop(bisect_right(remaining, size) - 1)
            if remaining:
                branches.append(self._fillings_after(completion, slack))
            else:
                slack -= (len(incumbent) - len(bins)) * capacity
                incumbent = list(bins)
        return (
            min(incumbent, bins + best_fit_decreasing(remaining, capacity), key=len)
            if bins
            else incumbent
        )

    def _fillings_after(self, previous: list[int], slack: int) -> Iterator[list[int]]:
        """Yield the previous completion if it can be repeated (duplicate sizes are common), then the undominated ones."""
        remaining = self._stock
        is_available = (
            bisect_right(remaining, size) - bisect_left(remaining, size) >= n
            for size, n in Counter(previous).items()
        )
        if self._capacity - sum(previous) <= slack and all(is_available):
            self._effort -= 1
            yield previous
        yield from (
            completion
            for completion in self._undominated_fillings(slack)
            if completion != previous
        )

    def _undominated_fillings(self, slack: int) -> Iterator[list[int]]:
        """Yield undominated completions that contain the largest item and waste at most ``slack``, fullest first."""
        remaining, inexact_fits = self._stock, []
        for indices, waste in islice(self._maximal_choices(), _MAX_COMPLETIONS_PER_BIN):
            self._effort -= 1
            selected_sizes = [remaining[index] for index in indices]
            if 0 < waste <= slack:
                inexact_fits.append((waste, selected_sizes))
            elif not waste and not self._is_dominated(selected_sizes, 0):
                yield [remaining[-1], *selected_sizes]
                if len(selected_sizes) <= 1:
                    return
        for waste, selected_sizes in sorted(inexact_fits):
            if not self._is_dominated(selected_sizes, waste):
                yield [remaining[-1], *selected_sizes]

    def _maximal_choices(self) -> Iterator[tuple[list[int], int]]:
        """Yield (descending indices, waste) for subsets that fit with the largest item and leave no room for a smaller one."""
        remaining, indices = self._stock, []
        free_space = self._capacity - remaining[-1]
        cursor = len(remaining) - 1
        while True:
            while (cursor := bisect_right(remaining, free_space, 0, cursor) - 1) >= 0:
                indices.append(cursor)
                free_space -= remaining[cursor]
            yield indices, free_space
            while cursor <= 0:
                if not indices:
                    return
                size = remaining[indices.pop()]
                free_space += size
                # Substituting a smaller item is only worthwhile if it leaves room for another item.
                cursor = bisect_right(
                    remaining, min(size - 1, free_space - remaining[0])
                )

    def _is_dominated(self, selected_sizes: list[int], waste: int) -> bool:
        """Return whether one excluded item could replace a subset of ``selected_sizes`` and leave the bin at least as full."""
        remaining = self._stock
        largest_index = len(self._stock) - 1

        def has_excluded_between(low: int, high: int) -> bool:
            num_in_range = bisect_right(
                remaining, high, 0, largest_index
            ) - bisect_left(remaining, low, 0, largest_index)
            return num_in_range > 0 and num_in_range > sum(
                low <= size <= high for size in selected_sizes
            )

        subset_sums: set[int] = set()
        for size in selected_sizes:
            new_sums = {
                total + size for total in subset_sums if total + size <= remaining[-1]
            }
            if has_excluded_between(size + 1, size + waste) or any(
                has_excluded_between(s, s + waste) for s in new_sums
            ):
                return True
            subset_sums |= new_sums | {size}
        return has_excluded_between(1, waste)
