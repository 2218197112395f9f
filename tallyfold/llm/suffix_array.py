"""Suffix array construction by Lyndon grouping (Baier, 2016), without recursion or renaming.

Phase 1 groups suffixes by their longest Lyndon prefix, in descending order: a group is processed after its higher
neighbours, and its members then extend the prefixes at their previous smaller positions. Phase 2 runs in ascending
order and sorts each group by the suffixes that follow the shared prefix. Both phases process all ready groups in
one vectorised step. A group's id is its first slot in the suffix array.
"""

import numpy as np

from tallyfold.llm.arrays import find_equal_runs, offsets, concat_ranges


class _Groups:
    """Tracks the group id of each position and the end of each group's slot range."""

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        bounds = offsets(counts)
        self.of = bounds[symbols]
        self.ends = np.zeros(len(symbols), np.int64)
        self.ends[bounds[:-1][counts > 0]] = bounds[1:][counts > 0]

    def split_upwards(self, positions: np.ndarray, keys: np.ndarray) -> None:
        """Move `positions` to the highest slots of their groups, forming new groups ordered by `keys`."""
        keys = self.of[positions] * (2 * len(self.of)) + keys
        order = np.argsort(keys)
        positions = positions[order]
        run_starts, n_moved = find_equal_runs(self.of[positions])
        old_groups = self.of[positions[run_starts]]
        self.ends[old_groups] -= n_moved
        slots = concat_ranges(self.ends[old_groups], n_moved)
        run_starts, run_lengths = find_equal_runs(keys[order])
        self.ends[slots[run_starts]] = slots[run_starts] + run_lengths
        self.of[positions] = np.repeat(slots[run_starts], run_lengths)


def build_lyndon_groups(symbols: np.ndarray) -> tuple[_Groups, np.ndarray, np.ndarray]:
    """Return the Lyndon groups and, per position, its prefix's consecutive repeat count and where the repeats end."""
    groups, n_symbols = _Groups(symbols), len(symbols)
    repeat_counts = np.empty(n_symbols, np.int64)
    repeat_ends = np.empty(n_symbols, np.int64)
    # Prefixes at the active positions partition the text. A peak's previous smaller position is the prior active one.
    active_positions = np.arange(n_symbols + 1)
    while len(active_positions) > 1:
        active_groups = groups.of[active_positions[:-1]]
        run_starts, run_lengths = find_equal_runs(active_groups)
        run_groups = active_groups[run_starts]
        is_rising = np.append(run_groups[:-1] < run_groups[1:], False)
        rising_runs = np.flatnonzero(is_rising)
        precedes_peak = ~is_rising[rising_runs + 1]
        peaks = (
            rising_runs[precedes_peak] + 1
            if len(rising_runs)
            else np.arange(len(run_starts))
        )

        # A prefix followed by more repeats of a peak sorts higher. A prefix still being extended sorts above all of these.
        rising_indices = concat_ranges(
            run_starts[rising_runs], run_lengths[rising_runs]
        )
        keys = 2 * groups.ends[active_groups[rising_indices + 1]] - 1
        previous_smaller = np.cumsum(run_lengths[rising_runs])[precedes_peak] - 1
        merged_peaks = rising_runs[precedes_peak] + 1
        keys[previous_smaller] = 2 * (
            run_groups[merged_peaks] + run_lengths[merged_peaks] - 1
        )
        groups.split_upwards(active_positions[rising_indices], keys)

        peak_indices = concat_ranges(run_starts[peaks], run_lengths[peaks])
        peak_ends = np.repeat(
            run_starts[peaks] + run_lengths[peaks], run_lengths[peaks]
        )
        (
            repeat_counts[active_positions[peak_indices]],
            repeat_ends[active_positions[peak_indices]],
        ) = (peak_ends - peak_indices, active_positions[peak_ends])
        active_positions = np.delete(active_positions, peak_indices)
    return groups, repeat_counts, repeat_ends


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of small non-negative integers."""
    groups, repeat_counts, repeat_ends = build_lyndon_groups(symbols)
    n_symbols = len(symbols)
    suffix_array = np.argsort(groups.of)
    ranks = np.append(groups.of, -1)
    group_sizes = groups.ends - np.arange(n_symbols)
    is_tied = np.append(group_sizes[groups.of] > 1, False)
    blocked_positions = np.flatnonzero(is_tied[:-1] & is_tied[repeat_ends])
    # A group with multiple members depends on the groups of the suffixes that follow them, which all sort lower.
    edges = np.sort(
        (groups.of[repeat_ends[blocked_positions]] << 32) + groups.of[blocked_positions]
    )
    edges = edges[find_equal_runs(edges)[0]]
    dependants = edges % 2**32
    bounds = offsets(np.bincount(edges >> 32, minlength=n_symbols))
    in_degrees = np.bincount(dependants, minlength=n_symbols)
    ready_groups = np.flatnonzero((group_sizes > 1) & (in_degrees == 0))
    while len(ready_groups):
        slots = concat_ranges(ready_groups, group_sizes[ready_groups])
        members = suffix_array[slots]
        members = members[
            np.argsort(
                (ranks[members] + repeat_counts[members]) * (n_symbols + 1)
                + ranks[repeat_ends[members]]
            )
        ]
        suffix_array[slots], ranks[members] = members, slots
        successors = np.sort(
            dependants[
                concat_ranges(
                    bounds[ready_groups],
                    bounds[ready_groups + 1] - bounds[ready_groups],
                )
            ]
        )
        run_starts, counts = find_equal_runs(successors)
        successors = successors[run_starts]
        in_degrees[successors] -= counts
        ready_groups = successors[in_degrees[successors] == 0]
    return suffix_array
