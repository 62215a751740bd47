"""Bin packing for a single pool of item sizes, using bin completion (Korf, 2002; Fukunaga and Korf, 2007)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Bound the bin count using the total size plus the space next to large items that even split items can't fill."""
    sizes = sorted(sizes)
    n_small = bisect_right(sizes, capacity // 2)
    waste = carry = n_consumed = 0
    for size in reversed(sizes[n_small:]):
        free_space = capacity - size
        n_fitting = bisect_right(sizes, free_space, n_consumed, n_small)
        carry = carry + sum(sizes[n_consumed:n_fitting])
        n_consumed = n_fitting
        waste += max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


def complete_bins(sizes: Iterable[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all sizes, each from 1 to `capacity`, into the fewest bins found within `max_steps` search steps.

    The search takes the largest remaining item and branches on the undominated completions of its bin. A branch is
    pruned when it has wasted too much space to beat the incumbent. Best-fit decreasing gives the first incumbent,
    and completes the open branch if the step budget runs out. If the search ends within budget, the result is optimal.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Iterable[int], capacity: int, max_steps: int):
        self.stock = sorted(sizes)
        self.capacity = capacity
        self.steps = max_steps
        self.unpacked = sum(self.stock)
        self.bins: list[Bin] = []
        self.best = best_fit_decreasing(self.stock, capacity)

    def run(self) -> list[Bin]:
        lower_bound = bin_count_lower_bound(self.stock, self.capacity)
        branches = [self._branch()]
        while branches and len(self.best) > lower_bound and self.steps > 0:
            if next(branches[-1], None) is None:
                branches.pop()
            elif self.stock:
                branches.append(self._branch())
            else:
                self.best = list(self.bins)
        return min(
            self.best,
            self.bins + best_fit_decreasing(self.stock, self.capacity),
            key=len,
        )

    def _spare(self) -> int:
        """Return how much space the remaining bins can waste while still beating the incumbent."""
        return (len(self.best) - 1 - len(self.bins)) * self.capacity - self.unpacked

    def _branch(self) -> Iterator[Bin]:
        """Apply and yield each candidate completion of the largest item's bin, backtracking when resumed."""
        for completion in self._completions():
            for size in completion:
                del self.stock[bisect_right(self.stock, size) - 1]
            self.bins.append(completion)
            self.unpacked -= sum(completion)
            yield completion
            self.unpacked += sum(self.bins.pop())
            for size in completion:
                insort(self.stock, size)

    def _completions(self) -> Iterator[Bin]:
        """Yield completions by least waste, then fewest items, which saves the small items for the last bins."""
        remaining = self.stock
        if self.unpacked <= self.capacity:
            if self._spare() >= 0:
                yield tuple(reversed(remaining))
            return
        largest = remaining[-1]
        free_space = self.capacity - remaining[-1]
        for waste in range(free_space + 1):
            target = free_space - waste
            end = bisect_right(remaining, target, 0, len(remaining) - 1)
            min_count = -(-target // remaining[end - 1]) if end else 0
            for count in range(min_count, min(end, target // remaining[0]) + 1):
                for subset in self._subsets(target, count, end):
                    if waste > self._spare():
                        return
                    if not self._is_dominated(subset, waste):
                        yield largest, *subset
            self.steps -= 1
            if waste >= self._spare() or self.steps <= 0:
                return

    def _subsets(self, target: int, count: int, end: int) -> Iterator[Bin]:
        """Yield each multiset of `count` sizes from `self.stock[:end]` that sums to `target`, most balanced first."""
        if count == 0:
            if target == 0:
                yield ()
            return
        remaining = self.stock
        start = bisect_left(remaining, -(-target // count), 0, end)
        while (
            start < end
            and remaining[start] + (count - 1) * remaining[0] <= target
            and self.steps > 0
        ):
            size = remaining[start]
            stop = bisect_right(remaining, size, start, end)
            self.steps -= 1
            if stop >= count and sum(remaining[stop - count : stop]) >= target:
                for copies in range(min(count, stop - start, target // size), 0, -1):
                    self.steps -= 1
                    for rest in self._subsets(
                        target - copies * size, count - copies, start
                    ):
                        yield (size,) * copies + rest
            start = stop

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Check whether an excluded item could be added to the bin, or replace part of `subset` with no more waste."""
        self.steps -= len(subset)
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        # Bit s is set if size s dominates: it equals a multi-item sum, or exceeds a subset sum by at most `waste`.
        dominating_sizes = multi_item_sums
        subset_sums = 1 | single_item_sums | multi_item_sums
        for excess in range(1, waste + 1):
            dominating_sizes |= subset_sums << excess
        counts_in_bin = Counter((*subset, self.stock[-1]))
        dominating_sizes &= (2 << self.stock[-1]) - 1
        while dominating_sizes:
            size = dominating_sizes.bit_length() - 1
            if (
                bisect_right(self.stock, size) - bisect_left(self.stock, size)
                > counts_in_bin[size]
            ):
                return True
            dominating_sizes ^= 1 << size
        return False
