"""Best-fit-decreasing bin packing with a segment tree over the bins' free space (Ding et al., 2024)."""

from collections import defaultdict

import numpy as np


class OpenBins:
    """Bins indexed by free space. Inserting a bin and removing the best fit both cost O(log capacity).

    Leaf `r` stores `r` if some bin has exactly that much free space. Each internal node stores its subtree's maximum.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return its id and free space, or None if no bin fits."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < size)
        free_space = node - self._first_leaf
        if len(self._bins[free_space]) == 1:
            self._set_leaf(free_space, 0)
        return self._bins[free_space].pop(), free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items of size 1 to `capacity` and return each item's bin id and offset. Ties are packed in input order."""
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins, n_bins = OpenBins(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, free_space = open_bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
    return bin_ids, offsets
