"""Multiway number partitioning with the Karmarkar-Karp largest differencing method."""

import heapq
from collections.abc import Sequence

import numpy as np

EMPTY = -1


def partition_weights(weights: Sequence[int], loads: Sequence[float]) -> np.ndarray:
    """Assign each weight to a partition to balance the totals, given the initial `loads`.

    Each weight starts as a partial solution with one non-empty partition, and `loads` forms one
    more. The two solutions with the largest spread are merged, pairing the heaviest partition of
    one with the lightest of the other, until one remains. Each partition is represented by its
    load and a tree of its members.
    """
    num_items = len(weights)
    num_partitions = len(loads)
    parents = list(range(num_items + num_partitions))
    padding = [(0, EMPTY)] * (num_partitions - 1)
    initial = sorted(
        zip(loads, range(num_items, num_items + num_partitions), strict=True),
        reverse=True,
    )
    heap = [
        (-weight, item, [(weight, item), *padding])
        for item, weight in enumerate(weights)
    ]
    heap.append((initial[-1][0] - initial[0][0], num_items, initial))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, entry_id, widest = heapq.heappop(heap)
        merged = []
        for (load, root), (other_load, other_root) in zip(
            widest, reversed(heap[0][2]), strict=True
        ):
            # Keep the larger index as root, so each tree ends up under its partition's initial node.
            if root < other_root:
                root, other_root = other_root, root
            if other_root != EMPTY:
                parents[other_root] = root
            merged.append((load + other_load, root))
        merged.sort(reverse=True)
        heapq.heapreplace(heap, (merged[-1][0] - merged[0][0], entry_id, merged))
    for item in reversed(range(num_items)):
        parents[item] = parents[parents[item]]
    return np.array(parents[:num_items], np.int64) - num_items
