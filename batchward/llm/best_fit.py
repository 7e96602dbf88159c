"""Best-fit-decreasing bin packing, with a segment tree over the remaining capacities.

The tree has one leaf per capacity, not per bin, so search cost is independent of the number of
open bins (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
"""

import numpy as np


class CapacityTree:
    """Segment tree of open bins by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, bin_id: int) -> None:
        """Insert ``bin_id`` with its ``remaining`` capacity."""
        self._bins[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``; return its remaining capacity and id, or None."""
        subtree_max, node = self._most, 1
        if subtree_max[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (subtree_max[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return remaining, bin_id

    def _set_leaf(self, remaining: int, value: int) -> None:
        subtree_max = self._most
        node = self._leaves + remaining
        while node and subtree_max[node] != value:
            subtree_max[node] = value
            value = max(value, subtree_max[node ^ 1])
            node = node // 2


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id. ``lengths`` must be between 1 and ``capacity``."""
    tree, n_bins = CapacityTree(capacity), 0
    bin_ids = np.empty(len(lengths), np.int32)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        remaining, bin_id = tree.take_tightest(length) or (capacity, n_bins)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item] = bin_id
        if remaining > length:
            tree.add(remaining - length, bin_id)
    return bin_ids
