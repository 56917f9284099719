"""Best-fit decreasing bin packing, with lower bounds for estimating its optimality gap."""

import numpy as np

MAX_STEPS = 32
MAX_THRESHOLDS = 1024


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID and offset in that bin. Ties are placed in input order.

    Bins are indexed by free space. Bit ``r`` of a bitmask is set if any bin has ``r`` units free,
    so the best fit for an item is the lowest set bit at or above its length.
    """
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = num_bins = 0
    placements = []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        placements.append((bin_id, capacity - free_space))
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    result = np.empty((len(lengths), 2), np.int64)
    result[order] = np.reshape(placements, (-1, 2))
    return result[:, 0], result[:, 1]


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed for the given item lengths and counts.

    A dual-feasible function transforms lengths so that items that fit in a bin still fit. The
    transformed total length divided by the transformed capacity is therefore a lower bound. This
    returns the tightest bound from the Martello-Toth, Carlier-Clautiaux-Moukrim and
    Fekete-Schepers functions.
    """
    lengths = lengths.astype(np.int64)

    def compute_bound(mapped_lengths: np.ndarray, mapped_capacity: int) -> int:
        return -(-int(mapped_lengths @ counts) // mapped_capacity)

    bounds = [compute_bound(lengths, capacity)]
    slack = capacity - lengths
    thresholds = np.unique(np.minimum(lengths, slack + 1))
    thresholds = thresholds[2 * thresholds <= capacity]
    for threshold in thresholds[:: len(thresholds) // MAX_THRESHOLDS + 1].tolist():
        rounded = np.where(
            slack < threshold, capacity, lengths * (lengths >= threshold)
        )
        bounds.append(compute_bound(rounded, capacity))
        slots = capacity // threshold
        scaled = np.where(
            lengths > slack,
            2 * (slots - slack // threshold),
            2 * (lengths // threshold),
        )
        bounds.append(
            compute_bound(np.where(lengths == slack, slots, scaled), 2 * slots)
        )
    for num_steps in range(1, MAX_STEPS + 1):
        step, remainder = np.divmod(lengths * (num_steps + 1), capacity)
        quantised = np.where(remainder == 0, lengths * num_steps, step * capacity)
        bounds.append(compute_bound(quantised, capacity * num_steps))
    return max(bounds)
