"""Tests for logistic regression: convergence, stochastic solvers and per-epoch sampling orders."""

from itertools import combinations

import numpy as np
import pytest
from tallyfold.plans.solvers.custom import REGRESSION_OBJECTIVES, custom_objective_train
from tallyfold.plans.solvers.orders import epoch_visit_order
from tests.brute_force import (
    logistic_optimum,
    logistic_loss,
    read_rows,
    read_valid_examples,
)
from tests.support import group_rows, records, to_sorted_tuples, write_examples


def optimality_gap_closed_fraction(
    features: np.ndarray, y: np.ndarray, loss: float
) -> float:
    return (np.log(2) - loss) / (
        np.log(2) - logistic_loss(features, y, logistic_optimum(features, y))
    )


@pytest.fixture(scope="module")
def several_passes_dir(medium_dir, tmp_path_factory) -> str:
    """Write three noisy copies of the sample data, enough for four passes with the default settings."""
    _, features, y = read_valid_examples(medium_dir)
    noisy_features = np.tile(features, (3, 1)) + np.random.default_rng(0).normal(
        0, 0.05, (3 * len(y), 34)
    )
    return write_examples(
        tmp_path_factory.mktemp("passes"), noisy_features, np.tile(y, 3)
    )


def reference_sgd_steps(
    beta: np.ndarray, rows: np.ndarray, step: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one SGD step per row and return the final coefficients and the sums of `H` and `H g / 2`."""
    hessian, drift = 0, 0
    for row in rows:
        p = 1 / (1 + np.exp(row @ beta))
        gradient = 0.2 * beta - p * row
        row_hessian = p * (1 - p) * np.outer(row, row) + 0.2 * np.eye(len(row))
        beta = beta - step * gradient
        hessian = hessian + row_hessian
        drift = drift + row_hessian @ gradient / 2
    return beta, hessian, drift


@pytest.mark.parametrize("name", REGRESSION_OBJECTIVES)
def test_regression_derivatives_match_finite_differences(name):
    rng, (loss, gradient, hessian) = (
        np.random.default_rng(0),
        REGRESSION_OBJECTIVES[name],
    )
    row = rng.normal(size=5)
    beta = rng.normal(size=4)
    deltas = 1e-6 * np.eye(4)
    for function, derivative in ((loss, gradient), (gradient, hessian)):
        finite_differences = (
            function(row, beta + deltas) - function(row, beta - deltas)
        ) / 2e-6
        assert derivative(row, beta) == pytest.approx(finite_differences, abs=1e-7)


def test_regression_objectives_converge_to_minimum(spark, medium_dir):
    rows = np.array(
        [
            [*row["embedding"], 1, row["label"]]
            for row in read_rows(medium_dir, "embeddings")
        ]
    )
    traces = group_rows(
        records(custom_objective_train(spark, medium_dir).orderBy("epoch")), "loss_name"
    )
    assert traces.keys() == REGRESSION_OBJECTIVES.keys()
    for name, trace in traces.items():
        (loss, gradient, _), optimum = REGRESSION_OBJECTIVES[name], np.zeros(
            rows.shape[1] - 1
        )
        for _ in range(500):
            optimum = optimum - 0.5 * gradient(rows, optimum).mean(axis=0)
        initial, final, minimum = (
            loss(rows, np.array(beta)).mean()
            for beta in (0 * optimum, trace[-1]["estimate"], optimum)
        )
        assert (initial - final) / (initial - minimum) > 0.999 and [
            row["estimate"] for row in trace[:-1]
        ] == [None] * 99
        assert all(
            row["objective"] == pytest.approx(loss(rows, np.array(row["start"])).mean())
            for row in trace
        )


def test_epoch_orders_match_sampling_schemes(spark, medium_dir):
    ids = sorted(row["example_id"] for row in read_rows(medium_dir, "radar_returns"))
    visits = sorted(
        records(epoch_visit_order(spark, medium_dir)), key=lambda row: row["position"]
    )
    epochs = group_rows(visits, "scheme", "epoch")
    assert len(epochs) == 12
    assert all(
        [row["position"] for row in rows] == list(range(1, len(ids) + 1))
        for rows in epochs.values()
    )
    orders = {key: [row["example_id"] for row in rows] for key, rows in epochs.items()}
    assert all(
        0.58 < len(set(orders["sg", epoch])) / len(ids) < 0.68 for epoch in (1, 2, 3, 4)
    )
    assert all(
        orders["flipflop", epoch + 1] == orders["flipflop", epoch][::-1]
        for epoch in (1, 3)
    )
    permutations = [
        ids,
        *(orders["rr", epoch] for epoch in (1, 2, 3, 4)),
        orders["flipflop", 1],
        orders["flipflop", 3],
    ]
    assert all(sorted(order) == ids for order in permutations)
    assert all(
        abs(np.corrcoef(np.argsort(a), np.argsort(b))[0, 1]) < 0.15
        for a, b in combinations(permutations, 2)
    )
