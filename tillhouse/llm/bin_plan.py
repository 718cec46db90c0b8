"""Plan a bin packing from a histogram of item lengths.

Items of equal length are interchangeable, so bins with identical contents are planned as one group.
Running time and plan size depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of `count` bins with identical `contents`, given as ordered (length, item count) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix the bins guaranteed to appear in some optimal packing, then pack the rest with best-fit decreasing."""
    fixed_bins, remaining = fix_dominant_bins(length_counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    length_counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Apply the Martello and Toth (1990) reduction, returning the fixed bins and the remaining item counts.

    A set of items dominates another if the other can be partitioned into subsets that each fit in the place
    of one of its items. A set that dominates every set containing a given item can be fixed without
    losing optimality. Removing items only eliminates competing sets, so it is fixed as often as it can be formed.
    """
    remaining = +Counter(length_counts)
    fixed_bins = []
    lengths, changed = sorted(remaining), True
    while changed:
        changed = False
        for length in lengths[::-1]:
            while remaining[length] and (
                dominant_set := _find_dominant_set(length, remaining, lengths, capacity)
            ):
                contents = Counter(dominant_set)
                bin_count = min(
                    remaining[item_length] // items_per_bin
                    for item_length, items_per_bin in contents.items()
                )
                for item_length, items_per_bin in contents.items():
                    remaining[item_length] -= items_per_bin * bin_count
                    if not remaining[item_length]:
                        del lengths[bisect_left(lengths, item_length)]
                fixed_bins.append(BinGroup(bin_count, tuple(contents.items())))
                changed = True
    return fixed_bins, +remaining


def _find_dominant_set(
    length: int, remaining: Counter, lengths: list[int], capacity: int
) -> tuple[int, ...]:
    """Return a dominant set of up to three lengths that includes `length`, or an empty tuple if none is found."""

    def expand_candidates(candidate_lengths: list[int]) -> list[int]:
        return [
            item_length
            for item_length in candidate_lengths
            for _ in range(min(3, remaining[item_length] - (item_length == length)))
        ]

    free_space = capacity - length
    num_fitting = bisect_right(lengths, free_space)
    smallest = expand_candidates(lengths[: min(num_fitting, 4)])[:3]
    if not smallest:
        return (length,)
    largest = expand_candidates(lengths[max(0, num_fitting - 2) : num_fitting])[-1]
    if largest == free_space or len(smallest) == 1 or sum(smallest[:2]) > free_space:
        return length, largest
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return ()

    # At most two more items fit in the bin. Pair each candidate with the largest preceding one that still fits.
    candidates = expand_candidates(lengths[:num_fitting])
    pair_bounds = (
        (first, bisect_right(candidates, free_space - first, hi=index))
        for index, first in enumerate(candidates)
    )
    pairs = [
        (first, candidates[upper_bound - 1])
        for first, upper_bound in pair_bounds
        if upper_bound
    ]
    competing_pairs = [pair for pair in pairs if sum(pair) > largest]
    if not competing_pairs:
        return length, largest
    first, second = max(competing_pairs)
    is_dominant = first == largest and all(
        smaller <= second for _, smaller in competing_pairs
    )
    return (length, first, second) if is_dominant else ()


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Pack items longest first, placing each in the fullest bin that has enough free space."""
    groups_by_free_space = [(capacity, BinGroup(sum(length_counts.values()), ()))]
    for length, remaining_count in sorted(length_counts.items(), reverse=True):
        while remaining_count:
            free_space, group = groups_by_free_space.pop(
                bisect_left(groups_by_free_space, length, key=itemgetter(0))
            )
            # Once a bin receives an item of this length, it remains the best fit until no more will fit.
            items_per_bin = min(free_space // length, remaining_count)
            bin_count = min(group.count, remaining_count // items_per_bin)
            remaining_count -= bin_count * items_per_bin
            insort(
                groups_by_free_space,
                (
                    free_space - items_per_bin * length,
                    BinGroup(bin_count, (*group.contents, (length, items_per_bin))),
                ),
                key=itemgetter(0),
            )
            if bin_count < group.count:
                insort(
                    groups_by_free_space,
                    (free_space, BinGroup(group.count - bin_count, group.contents)),
                    key=itemgetter(0),
                )
    return [group for _, group in groups_by_free_space if group.contents]
