"""Bin packing over a length histogram using best-fit decreasing, refined by bin completion.

A plan lists bin patterns and their repeat counts. Its size depends on the bin capacity rather than
the number of items, so a single small search handles a corpus of any size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

BinPattern = tuple[int, ...]
PackingPlan = list[tuple[BinPattern, int]]

MAX_SEARCH_STEPS = 5_000
# At this depth interval, complete the partial plan with best fit to try to improve the incumbent.
_COMPLETION_INTERVAL = 25


def count_bins(plan: PackingPlan) -> int:
    return sum(repeats for _, repeats in plan)


def pack_best_fit_decreasing(counts: np.ndarray) -> PackingPlan:
    """Pack `counts[n]` items of length n by best-fit decreasing. Capacity is `len(counts) - 1`."""
    capacity = len(counts) - 1
    # Identical bins are grouped as (free_space, pattern, num_bins), in ascending order of free
    # space. The last group holds the empty bins.
    bin_groups = [(capacity, (), int(counts.sum()) + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, pattern, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                bin_groups,
                (
                    free_space - per_bin * length,
                    pattern + (length,) * per_bin,
                    num_filled,
                ),
            )
            if num_filled < num_bins:
                insort(bin_groups, (free_space, pattern, num_bins - num_filled))
            remaining -= num_filled * per_bin
    return [(pattern, num_bins) for _, pattern, num_bins in bin_groups if pattern]


def compute_waste_lower_bound(counts: np.ndarray) -> int:
    """Compute a lower bound on the wasted space in any packing.

    The bound is the space that smaller items cannot fill in bins with an item over half capacity.
    """
    gap_sizes = np.arange(len(counts) // 2)
    return int(
        np.cumsum(gap_sizes * (counts[::-1][gap_sizes] - counts[gap_sizes])).max()
    )


def generate_undominated_patterns(
    counts: np.ndarray, max_waste: int
) -> Iterator[BinPattern | None]:
    """Yield patterns containing the largest item, least waste first, or None for dominated ones."""
    remaining = counts.copy()
    largest = int(np.flatnonzero(remaining)[-1])
    remaining[largest] -= 1
    free_space = len(counts) - 1 - largest
    available = [
        (length, int(remaining[length]))
        for length in np.flatnonzero(remaining[: free_space + 1]).tolist()
    ]

    # Bit s of subset_sums[i] is set if items of the i smallest lengths can sum to s.
    subset_sums = [1]
    range_mask = (2 << free_space) - 1
    for length, count in available:
        reachable = subset_sums[-1]
        for _ in range(
            min(count, free_space // length) if reachable != range_mask else 0
        ):
            reachable |= reachable << length & range_mask
        subset_sums.append(reachable)

    def generate_subsets(target_sum: int, num_lengths: int) -> Iterator[BinPattern]:
        if target_sum == 0:
            yield ()
        for index in reversed(
            range(bisect_left(available, (target_sum + 1,), hi=num_lengths))
        ):
            length, count = available[index]
            for repeats in range(min(count, target_sum // length), 0, -1):
                if subset_sums[index] >> (target_sum - repeats * length) & 1:
                    for subset in generate_subsets(
                        target_sum - repeats * length, index
                    ):
                        yield (length,) * repeats + subset

    for waste in range(min(max_waste, free_space) + 1):
        if subset_sums[-1] >> (free_space - waste) & 1:
            for subset in generate_subsets(free_space - waste, len(available)):
                yield (
                    None
                    if _is_dominated(subset, waste, remaining)
                    else (largest, *subset)
                )


def _is_dominated(items: BinPattern, waste: int, counts: np.ndarray) -> bool:
    """Return whether adding or swapping in an unused item gives a dominating pattern.

    The item must fit in the bin. It may fill free space, replace one smaller item, or replace
    several items whose total length does not exceed its own.
    """
    has_unused = (
        counts > np.bincount(items, minlength=len(counts)) if items else counts > 0
    )
    single_sums, multi_sums = 0, 0
    for length in items:
        multi_sums |= (multi_sums | single_sums) << length
        single_sums |= 1 << length
    swap_mask = multi_sums
    for gain in range(1, waste + 1):
        swap_mask |= (multi_sums | single_sums | 1) << gain
    return bool(
        swap_mask & int.from_bytes(np.packbits(has_unused, bitorder="little"), "little")
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int, step_budget: int = MAX_SEARCH_STEPS
) -> PackingPlan:
    """Pack `histogram[length]` items of each length, using no more bins than best-fit decreasing.

    Runs branch and bound over undominated patterns containing the largest remaining item, pruning
    branches with too much waste to improve on the incumbent. Each pattern is tried at its maximum
    repeat count, then just once. The plan is optimal if the search finishes within `step_budget`.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie in 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    lengths = np.arange(capacity + 1)
    incumbent = pack_best_fit_decreasing(counts)
    best_bin_count = count_bins(incumbent)

    def get_waste_budget(remaining: np.ndarray, bins_used: int) -> int:
        return (best_bin_count - 1 - bins_used) * capacity - int(remaining @ lengths)

    def generate_branches(remaining: np.ndarray, bins_used: int):
        for pattern in generate_undominated_patterns(
            remaining, get_waste_budget(remaining, bins_used)
        ):
            if compute_waste_lower_bound(remaining) > get_waste_budget(
                remaining, bins_used
            ):
                return
            if pattern is None:
                yield None
                continue
            required = np.bincount(pattern, minlength=len(remaining))
            max_repeats = min(
                int(remaining[length] // required[length]) for length in set(pattern)
            )
            for repeats in sorted({max_repeats, 1}, reverse=True):
                yield (
                    pattern,
                    repeats,
                ), remaining - repeats * required, bins_used + repeats

    path = []
    stack = [generate_branches(counts, 0)] if incumbent else []
    while stack and step_budget > 0:
        del path[len(stack) - 1 :]
        try:
            branch = next(stack[-1])
        except StopIteration:
            stack.pop()
            continue
        step_budget -= 1
        if branch is None:
            continue
        plan_entry, remaining, bins_used = branch
        path.append(plan_entry)
        if compute_waste_lower_bound(remaining) > get_waste_budget(
            remaining, bins_used
        ):
            continue
        if not remaining.any() or len(path) % _COMPLETION_INTERVAL == 0:
            candidate_plan = path + pack_best_fit_decreasing(remaining)
            if count_bins(candidate_plan) < best_bin_count:
                incumbent, best_bin_count = candidate_plan, count_bins(candidate_plan)
        if remaining.any():
            stack.append(generate_branches(remaining, bins_used))

    pattern_counts = Counter()
    for pattern, repeats in incumbent:
        pattern_counts[pattern] += repeats
    return sorted(pattern_counts.items(), reverse=True)
