"""NumPy helpers for grouped data in flat arrays and for 64-bit hashing."""

import ctypes
import platform

import numpy as np

# An odd multiplier (2**64 divided by the golden ratio) and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIXER = np.uint64(0x94D049BB133111EB)
# glibc mallopt parameters: M_TRIM_THRESHOLD (-1) and M_MMAP_THRESHOLD (-3).
_ALLOCATOR_SETTINGS = {-1: 2**27, -3: 2**25}


def configure_allocator() -> None:
    """Configure glibc to retain 128 MB of freed memory for reuse, avoiding the cost of zeroing new pages."""
    if platform.libc_ver()[0] == "glibc":
        for setting, size in _ALLOCATOR_SETTINGS.items():
            ctypes.CDLL(None).mallopt(setting, size)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MIXER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MIXER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` hashes in O(log width) passes."""
    n_windows = len(hashes) - width + 1
    if width == 1 or n_windows <= 0:
        return hashes[: max(n_windows, 0)]
    half = width // 2
    half_hashes = rolling_hashes(hashes, half)
    combined = (
        half_hashes[:n_windows] * np.uint64(pow(int(GOLDEN_RATIO_64), half, 2**64))
        + half_hashes[half : half + n_windows]
    )
    return combined * GOLDEN_RATIO_64 + hashes[width - 1 :] if width % 2 else combined


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def group_ids_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def groups_from_start_mask(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each group, given a mask of group starts."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    return groups_from_start_mask(mark_run_starts(*columns))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 64-bit integers and return them with their original indices. Several times faster than `argsort`.

    Each key's high bits are packed above its index and sorted. The result rarely needs a corrective sort.
    """
    if not len(keys):
        return keys, np.arange(0)
    packed = (keys - keys.min()).view(np.uint64)
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed <<= np.uint64(64 - max(int(packed.max()).bit_length(), 1))
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        correction = np.argsort(keys, kind="stable")
        return keys[correction], order[correction]
    return keys, order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and the zero-based dense rank of every key."""
    keys, order = sort_keys(keys)
    is_start = mark_run_starts(keys)
    increments = is_start.astype(np.int32)
    ranks = np.empty(len(keys), np.int32)
    increments[:1] = 0
    ranks[order] = increments.cumsum(dtype=np.int32)
    return order[np.flatnonzero(is_start)], ranks.astype(np.int64)


def find(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a membership mask for `query_keys` and the indices of the matches in `sorted_keys`."""
    indices = np.searchsorted(sorted_keys, query_keys)
    found = (
        sorted_keys.take(indices, mode="clip") == query_keys
        if len(sorted_keys)
        else np.zeros(len(query_keys), bool)
    )
    return found, indices.compress(found)


class KeySet:
    """Sorted hashes with a bitmap prefilter, optimised for bulk lookups that mostly miss."""

    def __init__(self, sorted_keys: np.ndarray):
        self.keys = sorted_keys
        prefix_bits = min(len(sorted_keys).bit_length() + 6, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[sorted_keys >> self._shift] = True

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching keys in `query_keys` and in this set."""
        candidates = np.flatnonzero(
            self._occupied[(query_keys >> self._shift).view(np.int64)]
        )
        candidates = candidates[np.argsort(query_keys[candidates])]
        found, indices = find(self.keys, query_keys[candidates])
        return candidates[found], indices


def sums(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum values by group id. Integer inputs give integer sums, which are exact up to 2**53."""
    return np.bincount(group_ids, values, n_groups).astype(
        np.float64 if values.dtype.kind == "f" else np.int64, copy=False
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true at positions covered by a span."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )
