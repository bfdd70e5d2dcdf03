"""Best-two-fit bin packing (Friesen and Langston, 1991) on a histogram of lengths."""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np


def pack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack `histogram[length]` items of each length, yielding a bin's length counts and the number of identical bins.

    Each bin is filled greedily with the longest item that fits. If it then has multiple items and is not full, its
    shortest item is swapped for the two unpacked items that best fill the space, provided that improves the fit.
    Identical bins are emitted in bulk until a length runs out, so runtime depends on the capacity, not the item counts.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        remaining = unpacked.copy()
        greedy_bin, free_space = Counter(), capacity
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            length = int(candidates[-1])
            greedy_bin[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= greedy_bin[length]
            free_space -= length * greedy_bin[length]

        packed_bin, shortest = greedy_bin, min(greedy_bin)
        if (
            free_space
            and greedy_bin.total() > 1
            and sum(pair := _find_best_pair(remaining, free_space + shortest))
            > shortest
        ):
            packed_bin = greedy_bin - Counter([shortest]) + Counter(pair)
        required = packed_bin | greedy_bin
        n_bins = 1 + min(
            (int(unpacked[length]) - required[length]) // count
            for length, count in packed_bin.items()
        )
        for length, count in packed_bin.items():
            unpacked[length] -= count * n_bins
        yield packed_bin, n_bins


def _find_best_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two remaining lengths with the largest sum that fits in `free_space`.

    Ties go to the most balanced pair, which saves small items for later bins.
    """
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    available = (longer > shorter) | (remaining[shorter] > 1)
    shorter = shorter[available][::-1]
    longer = longer[available][::-1]
    if not len(shorter):
        return ()
    best = np.argmax(shorter + longer)
    return int(shorter[best]), int(longer[best])
