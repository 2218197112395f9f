"""Opposite-class nearest neighbour search, and kernel width estimation from the resulting distances.

Each class is partitioned into cells. An example first searches its home cell (the opposite-class cell containing
it) to get an upper bound on its distance. It then probes the cells within that bound in rounds, nearest first,
pruning cells as the bound tightens. Every step is a join on the cell key, and skewed cells are split into tiles.
A task holds one tile's candidates in memory and streams the queries in small batches.
"""

import itertools
import math
from collections.abc import Callable
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyfold.functions.arrow import split_into_lists, to_matrix, to_vector
from tallyfold.learning.cells import (
    CandidateIndex,
    CellTree,
    Sketcher,
    find_nearest_candidates,
)
from tallyfold.operators.joins import apply_to_cogroup_batches
from tallyfold.operators.reduction import reduce_batches
from tallyfold.operators.sampling import collect_sample
from tallyfold.operators.sizing import spread
from tallyfold.operators.skew import HotKeys, tile_hot_keys
from tallyfold.results import create_df_from_columns
from tallyfold.workspace import session_setting, stage

CELL_ROWS = 65_536
# At this sample size, the median falls outside the population's 45th-55th percentiles with probability below 1e-9.
ANCHORS = 4_096
_SAMPLE_PER_CELL = 64
_SAMPLE_LIMITS = (2_048, 500_000)
_AUDIT_SAMPLE_ROWS = 1_024
# Number of cells probed in the first round, and the growth factor per round.
_FIRST_VISITS, _VISIT_GROWTH = 3, 8
# Per-batch limits on queries and on the total cells they could list for probing; the tighter limit applies.
_BATCH_QUERIES, _BATCH_VISITS = 10_000, 2**19
_CELL_KEYS = ["side", "cell"]
_NEIGHBOUR_SCHEMA = "example_id bigint, y int, neighbour_id bigint, distance double"


class _Tile(NamedTuple):
    """The indexed candidates held by one task, with their ids."""

    ids: np.ndarray
    candidates: CandidateIndex


class OppositeClassSearch:
    """Finds opposite-class neighbours in `examples`, which need a unique `example_id`, `features` and `y` (+1/-1)."""

    def __init__(self, examples: DataFrame, seed: int, cell_rows: int = CELL_ROWS):
        self.examples = examples
        self.seed = seed
        self.cell_rows = cell_rows
        self._tile_rows = 2 * cell_rows
        class_sizes = dict(examples.groupBy("y").count().collect())
        self.count = sum(class_sizes.values())
        self.has_both_classes = len(class_sizes) == 2
        self._sample = (
            self._draw_for_both(class_sizes) if self.has_both_classes else None
        )
        self._cells = {
            y: self._cut_class(y, size)
            for y, size in class_sizes.items()
            if self.has_both_classes
        }

    def nearest(self, approx_factor: float = 1.0) -> DataFrame:
        """Return a `neighbour_id` per example whose `distance` is at most `approx_factor` times the true minimum.

        Both columns are null if there is no opposite class.
        """
        if not self.has_both_classes:
            null_columns = {
                "neighbour_id": F.lit(None).cast("bigint"),
                "distance": F.lit(None).cast("double"),
            }
            return self.examples.select("example_id", "y").withColumns(null_columns)

        queries = self._placed(self.examples.withColumn("side", -F.col("y")))

        home_schema = f"{_NEIGHBOUR_SCHEMA}, features array<double>, cells array<struct<cell: int, gap: double>>"
        max_cells = max(2**tree.depth for _, tree in self._cells.values())
        batch_rows = min(_BATCH_QUERIES, math.ceil(_BATCH_VISITS / max_cells))
        search = _make_home_cell_search(self._cells, approx_factor)
        results = []
        matches = self._meet(
            queries, search, home_schema, batch_rows, self._crowded_homes
        )
        for visits in (
            _FIRST_VISITS * _VISIT_GROWTH**round_index
            for round_index in itertools.count()
        ):
            settled, pending = _stage_settled_and_pending(matches)
            results.append(settled)
            if pending is None:
                break
            matches = self._visit(pending, visits, approx_factor)
        best_matches = _select_nearest(reduce(DataFrame.unionByName, results))
        return best_matches.select(
            "example_id", "y", "best.neighbour_id", "best.distance"
        )

    def _visit(
        self, queries: DataFrame, visits: int, approx_factor: float
    ) -> DataFrame:
        """Probe each query's `visits` nearest remaining cells, then prune cells that cannot hold a better match."""
        probe_cell = F.explode(F.slice("cells.cell", 1, visits))
        probes = queries.withColumns({"side": -F.col("y"), "cell": probe_cell}).drop(
            "cells"
        )
        matches = _select_nearest(
            self._meet(
                probes,
                _make_other_cell_search(approx_factor),
                _NEIGHBOUR_SCHEMA,
                _BATCH_QUERIES,
            )
        )
        updated = queries.join(matches, ["example_id", "y"], "left").withColumns(
            {
                name: F.coalesce(f"best.{name}", name)
                for name in ("neighbour_id", "distance")
            }
        )
        remaining = F.filter(
            "cells",
            lambda cell, i: (i >= visits)
            & (cell["gap"] * approx_factor < F.col("distance")),
        )
        return updated.withColumn("cells", remaining).drop("best")

    def near(self, tolerance: float, share: float) -> DataFrame:
        """Like `nearest`, but only a fraction `share` of examples must be within `tolerance` times the true minimum.

        A much larger approximation factor is far cheaper and usually sufficient. Results are validated against a
        sample's exact distances, and the factor is reduced until they pass or it reaches `tolerance`, which is safe.
        """
        if not self.has_both_classes:
            return self.nearest()
        sample = collect_sample(
            self.examples,
            "example_id",
            _AUDIT_SAMPLE_ROWS,
            self.count,
            self.seed,
            "audit",
        )
        max_distances = pa.table(
            {
                "example_id": sample["example_id"],
                "allowed": tolerance
                * compute_opposite_class_distances(sample, self.examples),
            }
        )
        limits = F.broadcast(self.examples.sparkSession.createDataFrame(max_distances))
        min_pass_rate = share + 4 * math.sqrt(share * (1 - share) / _AUDIT_SAMPLE_ROWS)
        for approx_factor in (8 * tolerance, 3 * tolerance):
            matches = stage(self.nearest(approx_factor))
            num_passed = (
                matches.join(limits, "example_id")
                .filter(F.col("distance") <= F.col("allowed"))
                .count()
            )
            if num_passed >= min_pass_rate * sample.num_rows:
                return matches
        return self.nearest(tolerance)

    @cached_property
    def _candidates(self) -> DataFrame:
        """Each class's deduplicated vectors with their cells. A duplicate can never be a closer match."""
        deduplicated = self.examples.groupBy("y", "features").agg(
            F.min("example_id").alias("example_id")
        )
        return stage(self._placed(deduplicated.withColumnRenamed("y", "side")))

    @cached_property
    def _crowded_candidates(self) -> HotKeys:
        """Hot cells with too many candidates for one task. These are the same in every round."""
        return HotKeys(self._candidates, _CELL_KEYS, self._tile_rows)

    @cached_property
    def _crowded_homes(self) -> HotKeys | None:
        """Hot home cells, estimated from the sample. None if the sample is empty or all queries fit in one tile."""
        if self.count <= self._tile_rows or not self._sample.num_rows:
            return None
        sides = -to_vector(self._sample["y"])
        cells = _assign_cells(self._cells, sides, to_matrix(self._sample["features"]))
        home_cells = create_df_from_columns(
            self.examples.sparkSession, [sides, cells], "side int, cell int"
        )
        return HotKeys(
            home_cells,
            _CELL_KEYS,
            math.ceil(self._tile_rows * self._sample.num_rows / self.count),
        )

    def _cells_and_sample(self, size: int) -> tuple[float, int]:
        """Return the target cell count and sample size for partitioning a class of `size` rows."""
        num_cells = max(
            size / self.cell_rows,
            self.examples.sparkSession.sparkContext.defaultParallelism,
        )
        return num_cells, int(np.clip(num_cells * _SAMPLE_PER_CELL, *_SAMPLE_LIMITS))

    def _draw_for_both(self, class_sizes: dict[int, int]) -> pa.Table:
        """Collect one random sample large enough for each class, except any that would exceed the size limit."""
        target_sizes = {
            y: self._cells_and_sample(size)[1] for y, size in class_sizes.items()
        }
        rates = (
            min(1, (target_sizes[y] + 6 * math.sqrt(target_sizes[y])) / size)
            for y, size in class_sizes.items()
        )
        max_rows = min(2 * sum(target_sizes.values()), _SAMPLE_LIMITS[1])
        rate = max((rate for rate in rates if rate * self.count <= max_rows), default=0)
        return collect_sample(
            self.examples,
            "example_id",
            int(rate * self.count),
            self.count,
            self.seed,
            "cells",
        )

    def _cut_class(self, y: int, size: int) -> tuple[Sketcher, CellTree]:
        num_cells, sample_size = self._cells_and_sample(size)
        # Both the shared sample and the fallback select the class's rows with the lowest random values.
        rows = self._sample.filter(to_vector(self._sample["y"]) == y)[:sample_size]
        if rows.num_rows < min(sample_size, size):
            rows = collect_sample(
                self.examples.filter(F.col("y") == y),
                "example_id",
                sample_size,
                size,
                self.seed,
                "cells",
            )
        sample = to_matrix(rows["features"])
        sketcher = Sketcher(sample)
        return sketcher, CellTree(sketcher(sample), min(num_cells, len(sample) / 8))

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add a `cell` column, using the cell tree of the class given by each row's `side`."""
        classes = self._cells

        @F.arrow_udf("int")
        def assign_cell(side: pa.Array, features: pa.Array) -> pa.Array:
            return pa.array(
                _assign_cells(classes, to_vector(side), to_matrix(features))
            )

        return df.withColumn("cell", assign_cell("side", "features"))

    def _meet(
        self,
        queries: DataFrame,
        search: Callable,
        schema: str,
        batch_rows: int,
        hot_cells: HotKeys | None = None,
    ) -> DataFrame:
        """Cogroup queries and candidates by cell and call `search` per query batch, tiling skewed cells.

        Queries are counted first to detect skew, unless their `hot_cells` are provided.
        """
        candidates, tile_keys = self._candidates, []
        if self.count > self._tile_rows:
            hot_keys = (
                HotKeys(queries, _CELL_KEYS, self._tile_rows)
                if hot_cells is None
                else hot_cells
            ), self._crowded_candidates
            queries, candidates, tile_keys = tile_hot_keys(
                queries, candidates, *hot_keys, ["example_id"]
            )
        queries = queries.withColumn(
            "is_first_copy", F.col(tile_keys[-1]) == 0 if tile_keys else F.lit(True)
        )
        keys = [*_CELL_KEYS, *tile_keys]
        group_id = F.hash("side", *tile_keys).cast("bigint") + F.col("cell")
        build_index = partial(_index_tile, self._cells)
        return apply_to_cogroup_batches(
            queries, candidates, keys, build_index, search, schema, group_id, batch_rows
        )


def _assign_cells(
    classes: dict[int, tuple[Sketcher, CellTree]], sides: np.ndarray, points: np.ndarray
) -> np.ndarray:
    cells = np.zeros(len(sides), dtype=np.int32)
    for y, (sketcher, tree) in classes.items():
        cells[sides == y] = tree.cell_of(sketcher(points[sides == y]))
    return cells


def _stage_settled_and_pending(
    matches: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Stage settled and pending queries as separately readable partitions. Pending is None if no cells remain."""
    is_pending = F.col("goes_on")
    metrics = Observation()
    flagged = matches.withColumn("goes_on", F.size("cells") > 0).observe(
        metrics, F.count_if(is_pending).alias("pending")
    )
    # Keeping both output files open lets a task write its partitions without sorting.
    with session_setting(
        matches.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"
    ):
        staged = stage(
            flagged.withColumn("features", F.when(is_pending, F.col("features"))),
            "goes_on",
        )
    settled, pending = (
        staged.filter(condition).drop("goes_on")
        for condition in (~is_pending, is_pending)
    )
    return settled, pending if metrics.get["pending"] else None


def _select_nearest(matches: DataFrame) -> DataFrame:
    return matches.groupBy("example_id", "y").agg(
        F.min(F.struct("distance", "neighbour_id")).alias("best")
    )


def _index_tile(
    classes: dict[int, tuple[Sketcher, CellTree]], candidates: pa.Table
) -> _Tile:
    """Index the candidates in id order, so that tie-breaking does not depend on input order."""
    sketcher, _ = classes[candidates["side"][0].as_py()]
    ids = to_vector(candidates["example_id"])
    points = np.empty((len(ids), len(sketcher.centre)))
    ranks = ids.argsort(kind="stable").argsort()
    for chunk in candidates["features"].chunks:
        points[ranks[: len(chunk)]], ranks = to_matrix(chunk), ranks[len(chunk) :]
    return _Tile(np.sort(ids), CandidateIndex(points, sketcher))


def _search_tile(
    queries: pa.Table,
    max_distances: np.ndarray,
    tile: _Tile | None,
    approx_factor: float,
) -> pa.Table:
    """Find each query's nearest candidate. `neighbour_id` is null if none is closer than its maximum distance."""
    neighbour_ids = pa.nulls(queries.num_rows, pa.int64())
    distances = max_distances
    if tile is not None:
        indices, distances = tile.candidates.nearest(
            to_matrix(queries["features"]), max_distances, approx_factor
        )
        neighbour_ids = pa.array(tile.ids[indices], mask=indices < 0)
    matches = queries.select(["example_id", "y"]).append_column(
        "neighbour_id", neighbour_ids
    )
    return matches.append_column("distance", pa.array(distances))


def _make_home_cell_search(
    classes: dict[int, tuple[Sketcher, CellTree]], approx_factor: float
) -> Callable:
    def search(queries: pa.Table, tile: _Tile | None) -> pa.Table:
        sketcher, tree = classes[queries["side"][0].as_py()]
        matches = _search_tile(
            queries, np.full(queries.num_rows, np.inf), tile, approx_factor
        )
        # A query is replicated to every tile of a hot cell, but only one copy needs to list further cells to probe.
        radii = np.where(
            to_vector(queries["is_first_copy"]),
            to_vector(matches["distance"]) / approx_factor,
            0,
        )
        query_indices, *cell_fields = tree.other_cells_within(
            sketcher(to_matrix(queries["features"])), radii
        )
        cell_structs = pa.StructArray.from_arrays(cell_fields, ["cell", "gap"])
        cells_to_probe = split_into_lists(
            cell_structs, np.bincount(query_indices, minlength=queries.num_rows)
        )
        return matches.append_column("features", queries["features"]).append_column(
            "cells", cells_to_probe
        )

    return search


def _make_other_cell_search(approx_factor: float) -> Callable:
    def search(queries: pa.Table, tile: _Tile | None) -> pa.Table:
        return _search_tile(
            queries, to_vector(queries["distance"]), tile, approx_factor
        ).drop_null()

    return search


def compute_opposite_class_distances(
    anchors: pa.Table, examples: DataFrame
) -> np.ndarray:
    """Compute exact opposite-class distances for a few `anchors` in one pass; infinite if that class is empty."""
    points = to_matrix(anchors["features"])
    labels = to_vector(anchors["y"])

    def compute_min_distances(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        batch_labels = to_vector(batch["y"])
        distances = np.full(len(points), np.inf)
        for y in np.unique(batch_labels):
            mask = labels != y
            candidates = features[batch_labels == y]
            _, distances[mask] = find_nearest_candidates(
                points[mask], distances[mask], candidates, Sketcher(candidates)
            )
        return distances

    return reduce_batches(
        spread(examples.select("features", "y")), compute_min_distances, np.minimum
    )


def sample_opposite_class_distances(
    examples: DataFrame, count: int, seed: int, num_anchors: int = ANCHORS
) -> np.ndarray | None:
    """Return exact opposite-class distances for `num_anchors` random examples, or None if a class is empty."""
    if count == 0:
        return None
    distances = compute_opposite_class_distances(
        collect_sample(examples, "example_id", num_anchors, count, seed, "width"),
        examples,
    )
    return distances if np.isfinite(distances).all() else None


def estimate_base_gamma(
    examples: DataFrame, count: int, seed: int, num_anchors: int = ANCHORS
) -> float | None:
    """Estimate the RBF gamma as `1 / (2 s^2)`, where `s` is the median opposite-class distance (Jaakkola's rule).

    Samples `num_anchors` examples and returns None if a class is empty. If most have a duplicate in the opposite
    class, `s` would be zero, so it falls back to the median of the positive distances, or 1 if there are none.
    """
    distances = sample_opposite_class_distances(examples, count, seed, num_anchors)
    if distances is None:
        return None
    positive = distances[distances > 0]
    sigma = np.median(distances) or (np.median(positive) if len(positive) else 1.0)
    return float(1 / (2 * sigma**2))
