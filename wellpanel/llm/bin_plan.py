"""Bin packing for any number of items, planned from a histogram of item sizes.

At most two items larger than a third of the capacity fit in a bin, so these are paired by greedy
matching. Smaller items are then packed using best-fit decreasing. Bins with identical contents
are tracked as a single range, so the size of the plan depends only on the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class _BinRange(NamedTuple):
    """``count`` consecutive bins starting at ``first``, each with ``gap`` remaining capacity."""

    gap: int
    first: int
    count: int


class BinPlan:
    """Maps the ``n``-th item of each size to a bin and an offset within it."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        if any(not 0 < size <= capacity for size in counts):
            raise ValueError(f"Sizes must be from 1 to the capacity of {capacity}")
        packer = _Packer(counts, capacity)
        packer.match_large_items()
        packer.fit_small_items()
        self.n_bins = packer.n_bins
        # Index items globally across sizes so one binary search finds an item's packing step.
        self._first_of_size = np.cumsum(
            [0, *(counts.get(size, 0) for size in range(capacity))]
        )
        sizes, ranks, self._bins, self._per_bin, self._offsets = (
            np.array(sorted(packer.steps), np.int64).reshape(-1, 5).T
        )
        self._first_items = self._first_of_size[sizes] + ranks

    def places(
        self, sizes: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and offset, given its size and zero-based rank in that size."""
        item_ids = self._first_of_size[sizes] + ranks
        step = np.searchsorted(self._first_items, item_ids, "right") - 1
        relative_bins, slots = np.divmod(
            item_ids - self._first_items[step], self._per_bin[step]
        )
        return self._bins[step] + relative_bins, self._offsets[step] + slots * sizes


class _Packer:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity, self.counts = capacity, counts
        self.left = {size: count for size, count in counts.items() if count}
        self.open: list[_BinRange] = []
        self.n_bins = 0
        self.steps: list[tuple[int, int, int, int, int]] = []

    def match_large_items(self) -> None:
        """Greedily pair the largest item with the largest that fits, maximising the pair count."""
        sizes = sorted(size for size in self.left if 3 * size > self.capacity)
        while sizes:
            size = sizes[-1]
            n_candidates = bisect_right(sizes, self.capacity - size)
            if n_candidates == len(sizes) and self.left[size] == 1:
                n_candidates -= 1
            bin_items = [size, sizes[n_candidates - 1]] if n_candidates else [size]
            bins = self._new_bins(
                min(self.left[s] // bin_items.count(s) for s in bin_items)
            )
            for item_size in bin_items:
                bins = self._put(bins, item_size, 1)
            insort(self.open, bins)
            for item_size in set(bin_items):
                if not self.left[item_size]:
                    sizes.remove(item_size)

    def fit_small_items(self) -> None:
        """Pack the remaining items using best-fit decreasing.

        Items of one size are placed in bulk, since a bin stays the best fit until no more fit.
        """
        for size in sorted(self.left, reverse=True):
            while remaining := self.left[size]:
                index = bisect_left(self.open, (size,))
                if index < len(self.open):
                    gap, first, count = self.open.pop(index)
                else:
                    gap, first, count = self._new_bins(
                        max(1, remaining // (self.capacity // size))
                    )
                per_bin = min(gap // size, remaining)
                n_filled = min(count, remaining // per_bin)
                insort(
                    self.open, self._put(_BinRange(gap, first, n_filled), size, per_bin)
                )
                if n_filled < count:
                    insort(
                        self.open, _BinRange(gap, first + n_filled, count - n_filled)
                    )

    def _new_bins(self, count: int) -> _BinRange:
        self.n_bins += count
        return _BinRange(self.capacity, self.n_bins - count, count)

    def _put(self, bins: _BinRange, size: int, per_bin: int) -> _BinRange:
        start_rank = self.counts[size] - self.left[size]
        self.steps.append(
            (size, start_rank, bins.first, per_bin, self.capacity - bins.gap)
        )
        self.left[size] -= bins.count * per_bin
        return bins._replace(gap=bins.gap - size * per_bin)
