"""Bin packing for a bounded group of items, using bin completion (branch and bound over bins).

Based on Korf, "A New Algorithm for Optimal Bin Packing" (2002). Best-fit decreasing provides the
initial incumbent. The search then takes the largest remaining item and branches on the undominated
completions of its bin, fullest first. A branch is pruned once it has wasted too much capacity to
use fewer bins than the incumbent.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

# The sizes of the items in a bin, largest first.
Bin = tuple[int, ...]

# Per-item and base step budgets. Once they run out, the search returns its best solution so far.
STEPS_PER_ITEM, FREE_STEPS = 60, 200_000
# Maximum number of steps spent enumerating the completions of one bin.
STEPS_PER_BIN = 2_000


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack all items into the fewest bins found, never more than best-fit decreasing uses.

    The result is optimal if the search finishes within its step limits, which only bound runtime.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    state = _SearchState(sizes, FREE_STEPS + STEPS_PER_ITEM * len(sizes))
    path: list[Bin] = []
    stack = [state.completions(capacity)] if len(incumbent) > min_bins else []
    waste = 0
    while stack and len(incumbent) > min_bins and state.steps > 0:
        if len(path) == len(stack):
            waste -= capacity - sum(path[-1])
            state.put_back(path.pop())
        completion = next(stack[-1], None)
        if (
            completion is None
            or waste + capacity - sum(completion)
            > (len(incumbent) - 1) * capacity - total_size
        ):
            stack.pop()
            continue
        state.take(completion)
        path.append(completion)
        waste += capacity - sum(completion)
        if state.sizes:
            stack.append(state.completions(capacity))
        else:
            incumbent = list(path)
    if state.steps <= 0:
        incumbent = min(
            incumbent,
            path + best_fit_decreasing(list(state.counts.elements()), capacity),
            key=len,
        )
    return incumbent


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return [tuple(items) for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    Each item larger than half the capacity needs its own bin. Smaller items can only use gaps at
    least as large as themselves, and the overflow from those gaps needs additional bins.
    """
    gaps = sorted(capacity - size for size in sizes if 2 * size > capacity)
    num_large_items = len(gaps)
    overflow = 0
    max_overflow = 0
    for size in sorted((size for size in sizes if 2 * size <= capacity), reverse=True):
        while gaps and gaps[-1] >= size:
            overflow -= gaps.pop()
        overflow += size
        max_overflow = max(max_overflow, overflow)
    return num_large_items + -(-max_overflow // capacity)


class _SearchState:
    """The unpacked items, counted by size, and the remaining step budget."""

    def __init__(self, sizes: Sequence[int], steps: int):
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.steps = steps

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def completions(self, capacity: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest remaining item, fullest first."""
        largest = self.sizes[-1]
        partial_bins = []
        for _, (items, free_space) in zip(
            range(STEPS_PER_BIN), self._extend((largest,), capacity)
        ):
            self.steps -= 1
            if free_space:
                partial_bins.append((items, free_space))
            elif not self._is_dominated(items, free_space):
                yield items
        for items, free_space in sorted(
            partial_bins, key=lambda candidate: candidate[1]
        ):
            self.steps -= 1
            if not self._is_dominated(items, free_space):
                yield items

    def _extend(self, items: Bin, capacity: int) -> Iterator[tuple[Bin, int]]:
        """Yield `items` and every feasible extension of it, each with its remaining capacity."""
        free_space = capacity - sum(items)
        yield items, free_space
        max_size = min(free_space, items[-1] - (len(items) > 1))
        for index in reversed(range(bisect_right(self.sizes, max_size))):
            size = self.sizes[index]
            available = self.counts[size] - (size == items[0])
            for copies in range(min(available, free_space // size), 0, -1):
                yield from self._extend(items + (size,) * copies, capacity)

    def _is_dominated(self, items: Bin, free_space: int) -> bool:
        """Check if an unpacked item can be added, or replace a subset of no greater total size."""
        used_counts = Counter(items)
        single_sizes, subset_sums = set(), set()
        for size in items[1:]:
            subset_sums |= {total + size for total in single_sizes | subset_sums}
            single_sizes.add(size)
        swap_ranges = [(1, free_space)]
        swap_ranges += [(size + 1, size + free_space) for size in single_sizes]
        swap_ranges += [(total, total + free_space) for total in subset_sums]
        return any(
            self.counts[self.sizes[index]] > used_counts[self.sizes[index]]
            for low, high in swap_ranges
            for index in range(
                bisect_left(self.sizes, low), bisect_right(self.sizes, high)
            )
        )
