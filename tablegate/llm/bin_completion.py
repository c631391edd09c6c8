"""Bin packing by bin completion (Korf, 2002): branch and bound over whole bins, seeded with best-fit decreasing.

Sets of lengths and subset sums are stored as integer bitsets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

Bin = tuple[int, ...]

# By default the search tries this many completions, plus one per item, before returning the best packing found.
SEARCH_BUDGET = 20_000


class Packing(NamedTuple):
    """Packed bins and a proven lower ``bound`` on the number of bins needed for the same items."""

    bins: list[Bin]
    bound: int


def solve_bin_packing(
    lengths: Sequence[int], capacity: int, search_budget: int | None = SEARCH_BUDGET
) -> Packing:
    """Pack lengths from 1 to ``capacity`` into bins: never worse than best fit, and optimal if the search completes.

    The search stops after ``search_budget`` completions plus one per item. With None it runs until the packing is
    proven optimal, which can take exponential time.

    Each search level completes the bin of the largest remaining item. A branch is pruned when its bins waste more
    space than a packing with one bin fewer than the incumbent allows. On backtracking from a new maximum depth,
    best fit packs the remaining items, and the result replaces the incumbent if it uses fewer bins.
    """
    total, remaining = sum(lengths), Counter(lengths)
    incumbent = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(remaining, capacity)
    bins: list[Bin] = []
    branches: list[Iterator[Bin | None]] = []
    waste = max_depth = 0
    for _ in (
        repeat(None) if search_budget is None else range(search_budget + len(lengths))
    ):
        if len(incumbent) == min_bins:
            break
        allowed_waste = (len(incumbent) - 1) * capacity - total - waste
        if len(branches) == len(bins):
            branches.append(generate_completions(remaining, capacity, allowed_waste))
        completion = next(branches[-1], ())
        if completion is None:
            continue
        if completion and capacity - sum(completion) <= allowed_waste:
            bins.append(completion)
            remaining.subtract(completion)
            waste += capacity - sum(completion)
            continue
        if len(bins) > max_depth or len(bins) * capacity - waste == total:
            max_depth = len(bins)
            incumbent = min(
                incumbent,
                bins + best_fit_decreasing(list(remaining.elements()), capacity),
                key=len,
            )
        if not bins:
            min_bins = len(incumbent)
            break
        branches.pop()
        remaining.update(bins[-1])
        waste -= capacity - sum(bins.pop())
    else:
        incumbent = min(
            incumbent,
            bins + best_fit_decreasing(list(remaining.elements()), capacity),
            key=len,
        )
    return Packing(incumbent, min_bins)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_bits = 1 << capacity
    for length in sorted(lengths, reverse=True):
        feasible_bits = residual_bits >> length
        residual = length + (feasible_bits & -feasible_bits).bit_length() - 1
        items = bins_by_residual[residual].pop() if residual < capacity else []
        if items and not bins_by_residual[residual]:
            residual_bits ^= 1 << residual
        items.append(length)
        bins_by_residual[residual - length].append(items)
        residual_bits |= 1 << residual - length
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def lower_bound(counts: Counter[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound, counting unfillable space beside items over half a bin as waste."""
    residual_counts = {
        capacity - length: count
        for length, count in counts.items()
        if 2 * length > capacity
    }
    waste = unplaced = 0
    for size in sorted({*counts, *residual_counts}):
        unplaced += size * (counts[size] - residual_counts.get(size, 0))
        waste = waste + max(0, -unplaced)
        unplaced = max(0, unplaced)
    return -(
        -(sum(length * count for length, count in counts.items()) + waste) // capacity
    )


def generate_completions(
    counts: Counter[int], capacity: int, allowed_waste: int
) -> Iterator[Bin | None]:
    """Yield undominated bins that contain the largest item and waste at most ``allowed_waste``, fullest first.

    Dominated completions yield None so the caller can count them against its budget. ``counts`` must be the same each
    time the iterator resumes. Derived tables are not kept between yields, as thousands of levels may be suspended.
    """
    largest = max((length for length, count in counts.items() if count), default=0)
    residual = capacity - largest
    if not largest or allowed_waste < 0:
        return
    if not residual or counts[residual] > (residual == largest):
        yield (largest, residual) if residual else (largest,)
        return
    subset = None
    while (
        subset := _next_subset(
            candidates := _count_fitting_items(counts, largest, residual),
            residual,
            subset,
        )
    ) is not None:
        if residual - sum(subset) > allowed_waste:
            return
        dominated = _is_dominated(subset, candidates, residual)
        del candidates
        yield None if dominated else (largest, *subset)


def _count_fitting_items(
    counts: Counter[int], largest: int, residual: int
) -> dict[int, int]:
    """Return counts by length of the items that still fit after placing one copy of the largest."""
    candidates = {
        length: count
        for length, count in counts.items()
        if count and length <= residual
    }
    if largest <= residual:
        candidates[largest] -= 1
    return candidates


def _next_subset(
    counts: dict[int, int], residual: int, previous: Bin | None
) -> Bin | None:
    """Return the subset after ``previous`` that fits in ``residual``, in descending order of sum, then items."""
    lengths = sorted(counts)
    sum_mask, reachable = (2 << residual) - 1, [1]
    for length in lengths:
        shifted = sums = reachable[-1]
        for _ in range(min(counts[length], residual // length)):
            shifted <<= length
            sums |= shifted
        reachable.append(sums & sum_mask)

    def find_subset(target: int, length_limit: int) -> Bin | None:
        n_usable = bisect_right(lengths, min(target, length_limit - 1))
        if not reachable[n_usable] >> target & 1:
            return None
        items: list[int] = []
        while target:
            n_usable = min(n_usable, bisect_right(lengths, target)) - 1
            length = lengths[n_usable]
            copies = min(counts[length], target // length)
            while not reachable[n_usable] >> target - copies * length & 1:
                copies -= 1
            items += [length] * copies
            target -= copies * length
        return tuple(items)

    if previous is not None:
        for prefix_length in reversed(range(len(previous))):
            if (
                suffix := find_subset(
                    sum(previous[prefix_length:]), previous[prefix_length]
                )
            ) is not None:
                return previous[:prefix_length] + suffix
        sum_mask = (1 << sum(previous)) - 1
    targets = reachable[-1] & sum_mask
    return find_subset(targets.bit_length() - 1, residual + 1) if targets else None


def _is_dominated(items: Bin, counts: dict[int, int], residual: int) -> bool:
    """Return whether an excluded item could be added, or replace one smaller item or several with no larger sum."""
    used = Counter(items)
    slack = residual - sum(items)
    single_item_sums = multi_item_sums = 0
    for length in items:
        multi_item_sums |= (single_item_sums | multi_item_sums) << length
        single_item_sums |= 1 << length
    dominating_lengths = multi_item_sums
    for gain in range(1, slack + 1):
        dominating_lengths |= (1 | single_item_sums | multi_item_sums) << gain
    return any(
        count > used.get(length, 0) and dominating_lengths >> length & 1
        for length, count in counts.items()
    )
