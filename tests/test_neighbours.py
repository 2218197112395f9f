"""Tests for nearest-neighbour search and kernel width against a brute-force reference."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.functions.arrow import to_matrix
from tallyfold.learning import neighbours
from tallyfold.learning.cells import CellTree, Sketcher, find_nearest_candidates
from tallyfold.learning.examples import read_examples
from tallyfold.learning.neighbours import OppositeClassSearch, estimate_base_gamma
from tallyfold.operators.sampling import collect_sample
from tallyfold.operators.skew import HotKeys
from tallyfold.plans.classifiers.distances import (
    kernel_width_estimate,
    kernel_width_median,
    nearest_opposite_class,
    nearest_opposite_class_approx,
)
from tests.brute_force import nearest_opposite_class_distances, read_valid_examples
from tests.support import (
    assert_same_rows,
    records,
    to_sorted_tuples,
    write_examples,
    write_input,
)


def make_collinear_points(*coordinates: float) -> np.ndarray:
    return np.outer(coordinates, np.eye(34)[0])


@settings(max_examples=25)
@given(
    st.integers(0, 1000),
    st.integers(1, 1500),
    st.sampled_from([1, 3, 34]),
    st.sampled_from([1.0, 1.5]),
)
def test_leaf_pruning_stays_within_approximation_factor(
    seed, num_candidates, dimension, approx_factor
):
    rng = np.random.default_rng(seed)
    queries, candidates = (
        rng.normal(size=(num_rows, dimension)).round(1)
        for num_rows in (40, num_candidates)
    )
    _, actual = find_nearest_candidates(
        queries, np.full(40, np.inf), candidates, Sketcher(candidates), approx_factor
    )
    exact = np.linalg.norm(queries[:, None] - candidates, axis=2).min(axis=1)
    assert (exact - 1e-9 <= actual).all() and (
        actual <= approx_factor * exact + 1e-7
    ).all()


def test_distances_and_kernel_width_for_four_points(spark, tmp_path):
    data_dir = write_examples(
        tmp_path, make_collinear_points(0, 1, 3, 5), [-1, -1, 1, 1]
    )
    assert [
        row[2] for row in to_sorted_tuples(nearest_opposite_class(spark, data_dir))
    ] == [3, 2, 2, 4]
    for job in (kernel_width_median, kernel_width_estimate):
        assert to_sorted_tuples(job(spark, data_dir)) == [(4, 2.5, 0.08)]


def test_search_is_exact_with_many_cells_and_duplicate_points(
    spark, medium_dir, tmp_path
):
    _, features, y = read_valid_examples(medium_dir)
    features[::3] = features[0]
    search = OppositeClassSearch(
        read_examples(spark, write_examples(tmp_path, features, y)),
        seed=1,
        cell_rows=30,
    )
    assert [row[3] for row in to_sorted_tuples(search.nearest())] == pytest.approx(
        nearest_opposite_class_distances(features, y), abs=1e-9
    )


def test_multi_round_search_visits_fewer_cells(spark, medium_dir, monkeypatch):
    _, features, y = read_valid_examples(medium_dir)
    original_visit = OppositeClassSearch._visit
    visit_counts = []

    def count_visits(search, queries_df, max_visits, approx_factor):
        visit_counts[-1] += queries_df.selectExpr(
            f"sum(least(size(cells), {max_visits}))"
        ).first()[0]
        return original_visit(search, queries_df, max_visits, approx_factor)

    monkeypatch.setattr(OppositeClassSearch, "_visit", count_visits)
    search = OppositeClassSearch(read_examples(spark, medium_dir), seed=1, cell_rows=20)
    for first_visits in (neighbours._FIRST_VISITS, 10_000):
        monkeypatch.setattr(neighbours, "_FIRST_VISITS", first_visits)
        visit_counts.append(0)
        assert [row[3] for row in to_sorted_tuples(search.nearest())] == pytest.approx(
            nearest_opposite_class_distances(features, y), abs=1e-9
        )
    assert visit_counts[0] < visit_counts[1]


def test_later_rounds_prune_resolved_queries_and_reuse_candidate_hot_keys(
    spark, tmp_path, monkeypatch
):
    hot_key_inputs = []
    plans = []
    original_visit = OppositeClassSearch._visit

    def capture_plan(search, queries_df, max_visits, approx_factor):
        plans.append(queries_df._jdf.queryExecution().executedPlan().toString())
        return original_visit(search, queries_df, max_visits, approx_factor)

    monkeypatch.setattr(OppositeClassSearch, "_visit", capture_plan)
    monkeypatch.setattr(
        neighbours,
        "HotKeys",
        lambda df, *args: hot_key_inputs.append(df) or HotKeys(df, *args),
    )
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 34))
    y = rng.choice([-1, 1], 300)
    search = OppositeClassSearch(
        read_examples(spark, write_examples(tmp_path, features, y)),
        seed=1,
        cell_rows=20,
    )
    assert [row[3] for row in to_sorted_tuples(search.nearest())] == pytest.approx(
        nearest_opposite_class_distances(features, y), abs=1e-9
    )
    assert len(plans) > 1 and all(
        re.search(r"PartitionFilters: \[[^]]*goes_on", plan) for plan in plans
    )
    assert sum(df is search._candidates for df in hot_key_inputs) == 1


def test_single_sample_partitions_both_classes_and_detects_skewed_cell(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    rng = np.random.default_rng(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    features = make_collinear_points(*rng.normal(size=600))
    y = rng.choice([-1, 1], 600)
    features[::2] = features[0]
    examples_df = read_examples(spark, write_examples(tmp_path, features, y))
    search = OppositeClassSearch(
        examples_df.mapInArrow(count_rows, examples_df.schema), seed=1, cell_rows=50
    )
    assert [row[3] for row in to_sorted_tuples(search.nearest())] == pytest.approx(
        nearest_opposite_class_distances(features, y), abs=1e-9
    )
    # One scan each for the class counts, the sample, the candidates and the queries.
    assert rows_read.value == 4 * 600
    assert search._crowded_homes


@pytest.mark.parametrize(
    ("positives", "most_sampled"), [(1_400, 500_000), (9, 500_000), (1_400, 100)]
)
def test_cells_use_per_class_samples_even_for_rare_classes(
    spark, tmp_path, monkeypatch, positives, most_sampled
):
    monkeypatch.setattr(neighbours, "_SAMPLE_LIMITS", (100, most_sampled))
    features = np.random.default_rng(0).normal(size=(3_000, 34))
    y = np.where(np.arange(3_000) < positives, 1, -1)
    examples_df = read_examples(spark, write_examples(tmp_path, features, y))
    search = OppositeClassSearch(examples_df, seed=1)
    for label, class_size in ((1, positives), (-1, 3_000 - positives)):
        _, sample_size = search._cells_and_sample(class_size)
        sample = collect_sample(
            examples_df.filter(f"y = {label}"),
            "example_id",
            sample_size,
            class_size,
            1,
            "cells",
        )
        assert (
            search._cells[label][0].centre == to_matrix(sample["features"]).mean(axis=0)
        ).all()


def test_search_returns_one_row_per_id_including_null_and_drops_invalid_rows(
    spark, tmp_path
):
    ids = [1, 1, 2, 2, None, 3, 4]
    labels = ["g", "g", "b", "b", "b", "g", None]
    rows = [
        *zip(ids, make_collinear_points(0, 0, 3, 7, 20, 9, 1).tolist(), labels),
        (5, None, "g"),
        (6, [1.0], "b"),
    ]
    nearest_df = nearest_opposite_class(
        spark, write_input(tmp_path, "radar_returns", rows)
    )
    assert to_sorted_tuples(nearest_df) == [
        (None, -1, 11),
        (1, 1, 3),
        (2, -1, 2),
        (3, 1, 2),
    ]


@pytest.mark.parametrize(("repeated", "sigma"), [(1, 3), (2, 3.5), (4, 4)])
def test_kernel_width_counts_duplicate_rows_but_uses_one_distance_per_id(
    spark, tmp_path, repeated, sigma
):
    rows = list(zip(range(4), make_collinear_points(0, 1, 3, 5).tolist(), "bbgg"))
    data_dir = write_input(
        tmp_path,
        "radar_returns",
        [*rows, *rows[:repeated], (4, None, "g"), (5, rows[0][1], None)],
    )
    assert to_sorted_tuples(kernel_width_median(spark, data_dir)) == [
        (4 + repeated, sigma, 0.5 / sigma**2)
    ]


def test_search_limits_candidate_cells_per_batch(spark, tmp_path, monkeypatch):
    class BoundedTree(CellTree):
        def other_cells_within(self, sketches, radii):
            if len(sketches) * 2**self.depth > 64:
                raise MemoryError(f"{len(sketches)} queries at once")
            return super().other_cells_within(sketches, radii)

    monkeypatch.setattr(neighbours, "CellTree", BoundedTree)
    monkeypatch.setattr(neighbours, "_BATCH_VISITS", 64)
    rng = np.random.default_rng(0)
    features = rng.normal(size=(600, 34))
    y = rng.choice([-1, 1], 600)
    actual = to_sorted_tuples(
        nearest_opposite_class(spark, write_examples(tmp_path, features, y))
    )
    assert [row[2] for row in actual] == pytest.approx(
        nearest_opposite_class_distances(features, y), abs=1e-9
    )


@pytest.mark.parametrize("shape", ["sample data", "plane"])
def test_approximate_neighbours_are_valid_and_mostly_within_tolerance(
    spark, medium_dir, tmp_path, shape
):
    _, features, y = read_valid_examples(medium_dir)
    if shape == "plane":
        features = np.random.default_rng(0).uniform(size=(len(y), 2)) @ np.eye(2, 34)
    actual = to_sorted_tuples(
        nearest_opposite_class_approx(spark, write_examples(tmp_path, features, y))
    )
    _, _, neighbour_ids, distances = map(np.array, zip(*actual))
    assert (y[neighbour_ids] == -y).all()
    assert distances == pytest.approx(
        np.linalg.norm(features - features[neighbour_ids], axis=1)
    )
    assert (
        np.mean(distances <= 1.2 * nearest_opposite_class_distances(features, y) + 1e-6)
        >= 0.9
    )


def test_approximate_search_respects_batch_size_without_changing_results(
    spark, tmp_path, monkeypatch
):
    class BoundedTree(CellTree):
        def other_cells_within(self, sketches, radii):
            if len(sketches) > 7:
                raise MemoryError(f"{len(sketches)} queries at once")
            return super().other_cells_within(sketches, radii)

    rng = np.random.default_rng(0)
    data_dir = write_examples(
        tmp_path, rng.normal(size=(400, 34)), rng.choice([-1, 1], 400)
    )
    expected = nearest_opposite_class_approx(spark, data_dir).toArrow()
    monkeypatch.setattr(neighbours, "CellTree", BoundedTree)
    monkeypatch.setattr(neighbours, "_BATCH_QUERIES", 7)
    assert_same_rows(nearest_opposite_class_approx(spark, data_dir), expected)


def test_subsampled_kernel_width_is_between_45th_and_55th_percentiles(spark, tmp_path):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(6_000, 3)) * rng.uniform(size=(6_000, 1))
    y = rng.choice([-1, 1], 6_000)
    (estimate,) = records(
        kernel_width_estimate(
            spark, write_examples(tmp_path, features @ np.eye(3, 34), y)
        )
    )
    assert estimate["n_examples"] == 6_000 and estimate["gamma"] == pytest.approx(
        0.5 / estimate["sigma"] ** 2
    )
    assert (
        0.45
        <= np.mean(nearest_opposite_class_distances(features, y) <= estimate["sigma"])
        <= 0.55
    )


def test_single_class_returns_null_distances(spark, tmp_path):
    data_dir = write_examples(tmp_path, make_collinear_points(0, 1), [1, 1])
    assert to_sorted_tuples(nearest_opposite_class_approx(spark, data_dir)) == [
        (0, 1, None, None),
        (1, 1, None, None),
    ]
    for job in (kernel_width_median, kernel_width_estimate):
        assert to_sorted_tuples(job(spark, data_dir)) == [(2, None, None)]


def test_cross_class_duplicates_give_zero_width_but_valid_base_gamma(spark, tmp_path):
    data_dir = write_examples(
        tmp_path, make_collinear_points(0.3, 0.3, 0.3, 2.3), [1, -1, 1, 1]
    )
    for job in (kernel_width_median, kernel_width_estimate):
        assert to_sorted_tuples(job(spark, data_dir)) == [(4, 0, None)]
    assert estimate_base_gamma(
        read_examples(spark, data_dir), 4, seed=1
    ) == pytest.approx(1 / 8)
