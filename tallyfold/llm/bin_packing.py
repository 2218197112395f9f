"""Best-fit decreasing bin packing for a bounded set of items, with lower bounds to check solution quality."""

from collections import defaultdict

import numpy as np

_ROUNDING_ORDERS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin, packing largest first into the fullest bin that fits. Ties keep input order."""
    assignments = np.empty(len(sizes), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = n_bins = (
        0  # Bit `r` of `free_space_mask` is set while some bin has exactly `r` free space.
    )
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        assignments[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return assignments


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual-feasible function maps sizes so that items that fit in a bin still fit, so the mapped total also gives a
    bound. This takes the best of Fekete and Schepers' rounding functions, each applied after Martello and Toth's
    function, which drops items below a threshold and assigns a full bin to items that leave less than that free.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    all_sizes = np.arange(capacity + 1)
    size_mappings = [all_sizes]
    for order in range(1, _ROUNDING_ORDERS + 1):
        quotient, remainder = np.divmod(all_sizes * (order + 1), capacity)
        size_mappings.append(
            np.where(remainder == 0, all_sizes * order, quotient * capacity)
        )
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = len(sizes) - np.cumsum(counts)[capacity - thresholds]
    lower_bound = 0
    for mapped_sizes in size_mappings:
        cumulative_size = np.cumsum(mapped_sizes * counts)
        medium_total = (
            cumulative_size[capacity - thresholds] - cumulative_size[thresholds - 1]
        )
        lower_bound = max(
            lower_bound,
            int((n_large_items - (-medium_total // mapped_sizes[capacity])).max()),
        )
    return lower_bound
