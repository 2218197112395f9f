"""Shingle sets, circulant MinHash signatures (Li and Li, 2022), and exact Jaccard clustering of small groups."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyfold.llm.arrays import (
    mark_run_starts,
    distinct,
    mix64,
    offsets,
    concat_ranges,
    rolling_hashes,
)
from tallyfold.llm.texts import Texts

_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 512


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_words` words, after ASCII lowercasing.

    A shorter text yields its whole word sequence as one shingle, and a text with no words yields none.
    """
    words = Texts(pc.ascii_lower(texts)).words()
    hashes = words.hashes()
    shingles = mix64(rolling_hashes(hashes, shingle_words))
    shingle_sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(sorted_shingles[mark_run_starts(sorted_shingles)])
        else:
            shingle_sets.append(
                mix64(rolling_hashes(hashes[start:end], max(end - start, 1)))
            )
    return shingle_sets


class CirculantMinHash:
    """MinHash with two permutations: an initial one, and a second that is circularly shifted for each coordinate.

    A shingle's values under all shifts form one contiguous slice, whereas standard MinHash computes a separate hash
    for each coordinate.
    """

    def __init__(self, n_bands: int, rows_per_band: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._scatter, second_permutation = (
            rng.permutation(2**_UNIVERSE_BITS).astype(np.int32) for _ in range(2)
        )
        self._ring = np.concatenate(
            (second_permutation[-n_bands * rows_per_band :], second_permutation)
        )
        self._multipliers = rng.integers(
            2**64, size=(n_bands, rows_per_band), dtype=np.uint64
        ) | np.uint64(1)

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash signatures, one row per set."""
        shifts = sliding_window_view(self._ring, self._multipliers.size)
        signatures = np.full(
            (len(shingle_sets), self._multipliers.size), 2**_UNIVERSE_BITS, np.int32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                indices = self._scatter[
                    shingles[start : start + _SHINGLE_BATCH_SIZE]
                    >> np.uint64(64 - _UNIVERSE_BITS)
                ]
                np.minimum(signature, shifts[indices].min(axis=0), out=signature)
        return signatures

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one hash per LSH band of each set's signature."""
        bands = self.signatures(shingle_sets).astype(np.uint64).reshape(
            len(shingle_sets), *self._multipliers.shape
        ) + np.uint64(1)
        return mix64((bands * self._multipliers).sum(axis=2)).view(np.int64)


def cluster_by_jaccard(shingle_sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Return the smallest index in each non-empty set's connected component at `percent` Jaccard similarity or more.

    Comparisons are skipped for sets that are already connected, and for those whose sizes or unshared shingles put
    them below the threshold.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids = distinct(np.concatenate(shingle_sets))
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    n_shared = np.add.reduceat(is_shared, offsets(sizes)[:-1], dtype=np.int64)
    shingle_ids = shingle_ids[is_shared]
    bounds = offsets(n_shared)
    in_current = np.zeros(sizes.sum(), np.int32)
    roots = np.arange(len(shingle_sets))
    unvisited = np.flatnonzero(100 * n_shared >= percent * sizes)
    while len(unvisited) > 1:
        root = unvisited[0]
        stack = [unvisited[0]]
        unvisited = unvisited[1:]
        while stack and len(unvisited):
            current = stack.pop()
            thresholds = percent * (sizes[current] + sizes[unvisited])
            eligible = np.flatnonzero(
                (100 + percent) * np.minimum(n_shared[current], n_shared[unvisited])
                >= thresholds
            )
            current_shingles = shingle_ids[bounds[current] : bounds[current + 1]]
            candidates = unvisited[eligible]
            in_current[current_shingles] = 1
            is_common = in_current[
                shingle_ids[concat_ranges(bounds[candidates], n_shared[candidates])]
            ]
            intersection_sizes = np.add.reduceat(
                is_common, offsets(n_shared[candidates])[:-1]
            )
            in_current[current_shingles] = 0
            matches = eligible[
                (100 + percent) * intersection_sizes >= thresholds[eligible]
            ]
            roots[unvisited[matches]] = root
            stack.extend(unvisited[matches])
            unvisited = np.delete(unvisited, matches)
    return roots
