"""Bin packing over a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space. The planner handles both in groups,
so plan size and running time depend only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of equal-length items, packed ``per_bin`` to a bin at ``first_offset``, starting with ``first_bin``."""

    length: int
    items: int
    per_bin: int
    first_bin: int
    first_offset: int


class _BinGroup(NamedTuple):
    room: int
    first: int
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Assign ``histogram[length]`` items of each length to bins. Lengths must be between 1 and ``capacity``.

    At most two items longer than a third of the capacity fit in a bin, so these are paired first. Pairing the
    longest remaining item with the longest one that fits yields a maximum matching. The smaller items are then
    packed using best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    planner = _BinPlanner(capacity)
    planner.match(
        Counter(
            {
                length: count
                for length, count in histogram.items()
                if 3 * length > capacity
            }
        )
    )
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        planner.best_fit(length, histogram[length])
    return planner.runs


class _BinPlanner:
    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.runs: list[PlacementRun] = []
        self.by_room: list[_BinGroup] = []
        self.opened = 0

    def match(self, remaining: Counter[int]) -> None:
        lengths = sorted(+remaining)
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (remaining[longest] == 1)
            num_fitting = bisect_right(
                lengths, self.capacity - longest, hi=num_candidates
            )
            bin_contents = (
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            bins = self._open(
                min(
                    remaining[length] // bin_contents.count(length)
                    for length in bin_contents
                )
            )
            for length in bin_contents:
                bins = self._put(bins, length, 1)
                remaining[length] -= bins.count
                if not remaining[length]:
                    lengths.remove(length)
            self._shelve(bins)

    def best_fit(self, length: int, num_items: int) -> None:
        while num_items:
            best_idx = bisect_left(self.by_room, (length,))
            if best_idx < len(self.by_room):
                bins = self.by_room.pop(best_idx)
            else:
                bins = self._open(max(num_items // (self.capacity // length), 1))
            # A bin remains the best fit after receiving an item, so keep filling it until no more fit.
            per_bin = min(bins.room // length, num_items)
            bins_used = min(bins.count, num_items // per_bin)
            self._shelve(self._put(bins._replace(count=bins_used), length, per_bin))
            self._shelve(
                _BinGroup(bins.room, bins.first + bins_used, bins.count - bins_used)
            )
            num_items -= bins_used * per_bin

    def _open(self, count: int) -> _BinGroup:
        self.opened += count
        return _BinGroup(self.capacity, self.opened - count, count)

    def _put(self, bins: _BinGroup, length: int, per_bin: int) -> _BinGroup:
        self.runs.append(
            PlacementRun(
                length,
                bins.count * per_bin,
                per_bin,
                bins.first,
                self.capacity - bins.room,
            )
        )
        return bins._replace(room=bins.room - length * per_bin)

    def _shelve(self, bins: _BinGroup) -> None:
        if bins.room and bins.count:
            insort(self.by_room, bins)
