"""Spatial partitioning and cheap distance lower bounds for pruning nearest-neighbour searches."""

import math
from typing import NamedTuple

import numpy as np

_SKETCH_AXES = 6
_LEAF_SIZE = 256
_TILE_PAIRS = 2**18
_TREE_DESCENT_PAIRS = 2**15
_SKETCH_BATCH_ROWS = 4_096


class Sketcher:
    """Project points onto a sample's principal components and append the residual norm.

    The distance between two sketches is a lower bound on the true distance, so it can be used to prune candidates.
    """

    def __init__(self, sample: np.ndarray):
        self.centre = sample.mean(axis=0)
        centred = sample - self.centre
        self.axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_SKETCH_AXES:]

    def __call__(self, points: np.ndarray) -> np.ndarray:
        centred = points - self.centre
        projected = centred @ self.axes
        return np.column_stack(
            [projected, np.linalg.norm(centred - projected @ self.axes.T, axis=1)]
        )


class CellTree:
    """A k-d tree that partitions sketch space into at least `min_cells` cells, balanced on a sample.

    Node 1 is the root, and node n has children 2n and 2n + 1. Each leaf node is a cell.
    """

    def __init__(self, sketches: np.ndarray, min_cells: float):
        self.depth = math.ceil(math.log2(max(min_cells, 1)))
        n_leaves = 2**self.depth
        self.axis = np.zeros(n_leaves, dtype=int)
        self.cut = np.zeros(n_leaves)
        self.low = np.full((2 * n_leaves, sketches.shape[1]), -np.inf)
        self.high = -self.low
        sketches_by_node = {1: sketches}
        for node in range(1, n_leaves):
            node_sketches = sketches_by_node.pop(node)
            axis, threshold = _find_best_split(node_sketches)
            right_mask = node_sketches[:, axis] > threshold
            left, right = children = [2 * node, 2 * node + 1]
            sketches_by_node[left], sketches_by_node[right] = (
                node_sketches[~right_mask],
                node_sketches[right_mask],
            )
            self.axis[node], self.cut[node] = axis, threshold
            self.low[children], self.high[children] = self.low[node], self.high[node]
            self.high[left, axis], self.low[right, axis] = (
                min(threshold, self.high[node, axis]),
                threshold,
            )

    def cell_of(self, sketches: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each sketch."""
        rows = np.arange(len(sketches))
        nodes = np.ones(len(sketches), dtype=np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (sketches[rows, self.axis[nodes]] > self.cut[nodes])
        return nodes

    def other_cells_within(
        self, sketches: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the cells strictly within each sketch's radius, excluding its own cell.

        Return row indexes, cell IDs and distances, sorted by row and then by distance.
        """
        matches = []
        batch_size = max(1, _TREE_DESCENT_PAIRS >> self.depth)
        for batch_rows in np.array_split(
            np.arange(len(sketches)), len(sketches) // batch_size + 1
        ):
            rows, nodes = self._descend(batch_rows, sketches, radii)
            matches.append(
                (
                    rows,
                    nodes,
                    np.sqrt(
                        _squared_distance_to_box(
                            sketches[rows], self.low[nodes], self.high[nodes]
                        )
                    ),
                )
            )
        rows, nodes, distances = map(np.concatenate, zip(*matches))
        order = np.lexsort((distances, rows))
        order = order[nodes[order] != self.cell_of(sketches)[rows[order]]]
        return rows[order], nodes[order], distances[order]

    def _descend(
        self, rows: np.ndarray, sketches: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.ones(len(rows), dtype=np.int32)
        for _ in range(self.depth):
            rows = rows.repeat(2)
            nodes = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()
            in_radius = (
                _squared_distance_to_box(
                    sketches[rows], self.low[nodes], self.high[nodes]
                )
                < radii[rows] ** 2
            )
            rows, nodes = rows[in_radius], nodes[in_radius]
        return rows, nodes


def _find_best_split(sketches: np.ndarray) -> tuple[int, float]:
    """Return the highest-variance axis and a split threshold just above its median.

    If the sketches cannot be split, the threshold is infinite and they all go to the left child.
    """
    if len(sketches) < 2:
        return 0, np.inf
    axis = sketches.var(axis=0).argmax()
    values = sketches[:, axis]
    median = np.median(values)
    # Split between sample values so rounding error in a recomputed sketch cannot move it across the threshold.
    return axis, (median + values.min(where=values > median, initial=np.inf)) / 2


def _squared_distance_to_box(
    sketches: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    offsets = sketches - np.maximum(np.minimum(sketches, high), low)
    return np.einsum("ij,ij->i", offsets, offsets)


class _Leaf(NamedTuple):
    """A leaf's candidate indexes, centred and augmented vectors `[x, |x|^2, 1]`, and sketch bounding box."""

    members: np.ndarray
    lifted: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _BestMatches:
    """Track each query's nearest candidate, computing squared distances with one matrix product per tile."""

    def __init__(
        self, queries: np.ndarray, max_distances: np.ndarray, max_sq_norm: float
    ):
        query_sq_norms = np.vecdot(queries, queries)
        self.squared = max_distances**2
        self.nearest = np.full(len(queries), -1)
        self._left = np.column_stack(
            [-2 * queries, np.ones(len(queries)), query_sq_norms]
        )
        self._rough_left = self._left.astype(np.float32)
        relative_error = (self._left.shape[1] + 2) * np.finfo(np.float32).eps
        self._rough_error = relative_error * (
            2 * (query_sq_norms + max_sq_norm)
        ).astype(np.float32)

    def compare(self, query_mask: np.ndarray, leaf: _Leaf) -> None:
        """Update the selected queries' best matches using the leaf's candidates.

        A float32 pass is twice as fast and rules out most queries. The rest are recomputed in float64.
        """
        selected_rows = np.flatnonzero(query_mask)
        tile_size = _TILE_PAIRS // len(leaf.members) + 1
        for start in range(0, len(selected_rows), tile_size):
            rows = selected_rows[start : start + tile_size]
            approx_sq_dists = (
                leaf.lifted.astype(np.float32) @ self._rough_left[rows].T
            ).min(axis=0)
            rows = rows[
                ~(approx_sq_dists > self.squared[rows] + self._rough_error[rows])
            ]
            sq_dists = self._left[rows] @ leaf.lifted.T
            nearest = sq_dists.argmin(axis=1)
            min_sq_dists = sq_dists.min(axis=1)
            closer = min_sq_dists < self.squared[rows]
            self.squared[rows[closer]], self.nearest[rows[closer]] = (
                min_sq_dists[closer],
                leaf.members[nearest[closer]],
            )


class CandidateIndex:
    """A nearest-neighbour index that partitions candidates into leaves once and is reused across query batches."""

    def __init__(self, candidates: np.ndarray, sketcher: Sketcher):
        self.candidates = candidates
        self.sketcher = sketcher
        batches = np.array_split(candidates, len(candidates) // _SKETCH_BATCH_ROWS + 1)
        sketches = np.concatenate([sketcher(batch) for batch in batches])
        self._tree = CellTree(sketches, len(candidates) / _LEAF_SIZE)
        leaf_ids = self._tree.cell_of(sketches)
        self._leaves = {}
        for leaf_id in np.unique(leaf_ids):
            members = np.flatnonzero(leaf_ids == leaf_id)
            centred = candidates[members] - sketcher.centre
            leaf_sketches = sketches[members]
            augmented = np.column_stack(
                [centred, np.vecdot(centred, centred), np.ones(len(members))]
            )
            self._leaves[leaf_id] = _Leaf(
                members, augmented, leaf_sketches.min(axis=0), leaf_sketches.max(axis=0)
            )
        self._greatest_square = max(
            leaf.lifted[:, -2].max() for leaf in self._leaves.values()
        )

    def nearest(
        self, queries: np.ndarray, max_distances: np.ndarray, slack: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each query's nearest candidate and the distance to it.

        If no candidate is closer than the query's maximum distance, return -1 and that maximum.
        Leaves are searched one at a time and pruned if they cannot improve the current best distance
        by a factor of `slack`. A slack of 1 gives an exact search.
        """
        sketches = np.asfortranarray(self.sketcher(queries))
        query_leaf_ids = self._tree.cell_of(sketches)
        best = _BestMatches(
            queries - self.sketcher.centre, max_distances, self._greatest_square
        )
        for leaf_id, leaf in self._leaves.items():
            best.compare(query_leaf_ids == leaf_id, leaf)
        for leaf_id, leaf in self._leaves.items():
            sq_lower_bounds = _squared_distance_to_box(sketches, leaf.low, leaf.high)
            best.compare(
                (sq_lower_bounds * slack**2 < best.squared)
                & (query_leaf_ids != leaf_id),
                leaf,
            )

        # Inner products lose precision at small distances, so recompute the final distances directly.
        distances = np.linalg.norm(queries - self.candidates[best.nearest], axis=1)
        return best.nearest, np.where(best.nearest >= 0, distances, max_distances)


def find_nearest_candidates(
    queries: np.ndarray,
    max_distances: np.ndarray,
    candidates: np.ndarray,
    sketcher: Sketcher,
    slack: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a single-use index and search it with `CandidateIndex.nearest`."""
    return CandidateIndex(candidates, sketcher).nearest(queries, max_distances, slack)
