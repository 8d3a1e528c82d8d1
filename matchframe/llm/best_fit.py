"""Best-fit decreasing bin packing for any number of items with small integer sizes.

Items of equal size are interchangeable, as are bins with equal remaining capacity, so both are processed
in runs. The result matches item-by-item packing, but the running time and plan size are bounded by a
function of the capacity alone.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``items`` items to consecutive bins from ``first_bin``, ``per_bin`` in each at ``offset``."""

    size: int
    items: int
    per_bin: int
    first_bin: int
    offset: int


class OpenBins:
    """Runs of consecutive bins, indexed by remaining capacity in a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._runs_below = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(self._leaves)]

    def add(self, free_space: int, bins: range) -> None:
        """Add a run of ``bins``, each with ``free_space`` remaining."""
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._count(free_space, 1)

    def take_tightest(self, size: int) -> tuple[int, range] | None:
        """Pop a run with the least free space that still fits ``size``, in logarithmic time."""
        node = self._leaves + size
        while not self._runs_below[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._runs_below[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return free_space, self._runs[free_space].pop()

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._runs_below[node] += delta
            node //= 2


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack ``counts[size]`` items of each size, largest first, each into the fullest bin that fits it.

    Each size opens or splits off at most two runs of bins, and a run holds fewer than sqrt(2 * capacity)
    distinct sizes. This gives fewer than 3 * capacity^1.5 placements, and about 2 * capacity in practice.
    """
    if not all(0 < size <= capacity for size in counts):
        raise ValueError(f"Sizes must lie between 1 and the capacity, {capacity}")
    open_bins, n_bins = OpenBins(capacity), 0
    for size in sorted(counts, reverse=True):
        n_remaining = counts[size]
        while n_remaining:
            if best_fit := open_bins.take_tightest(size):
                free_space, bins = best_fit
            else:
                free_space = capacity
                bins = range(
                    n_bins, n_bins + (n_remaining - 1) // (capacity // size) + 1
                )
                n_bins = bins.stop
            # Once a bin receives an item, it remains the best fit until no more items of this size fit.
            per_bin = free_space // size
            n_placed = min(n_remaining, per_bin * len(bins))
            yield Placement(size, n_placed, per_bin, bins.start, capacity - free_space)
            n_filled, remainder = divmod(n_placed, per_bin)
            n_used = n_filled + bool(remainder)
            open_bins.add(free_space - per_bin * size, bins[:n_filled])
            open_bins.add(free_space - remainder * size, bins[n_filled:n_used])
            open_bins.add(free_space, bins[n_used:])
            n_remaining -= n_placed
