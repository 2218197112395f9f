"""Test PAC-Bayes weights, bounds and votes against a brute-force reference implementation."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.learning.examples import read_examples, split_examples
from tallyfold.learning.pac_bayes import kl_divergence, minimise_bound
from tallyfold.plans.classifiers.ensembles import (
    ensemble_size_sweep,
    pac_bayes_ensemble_train,
)
from tallyfold.plans.classifiers.saved import (
    pac_bayes_bound,
    pac_bayes_weights,
    weighted_vote,
)
from tests.brute_force import (
    nearest_opposite_class_distances,
    compute_pac_bayes_bound,
    saved_models,
    svm_scores,
    read_valid_examples,
)
from tests.support import (
    records,
    read_output_rows,
    to_sorted_tuples,
    write_examples,
    write_input,
)


def test_zero_weights_do_not_contribute_to_kl_divergence():
    assert kl_divergence(np.array([1.0, 0.0]), np.array([0.5, 0.5])) == pytest.approx(
        math.log(2)
    )


@given(st.lists(st.floats(0, 1), min_size=1, max_size=30), st.integers(1, 10**12))
def test_alternating_minimisation_never_increases_bound(losses, n_valid):
    results = [
        minimise_bound(np.array(losses), n_valid, max_alternations=limit)
        for limit in (1, 2, 3, 1000)
    ]
    assert (np.diff([result.bound for result in results]) <= 1e-12).all()
    assert results[-1].rho.sum() == pytest.approx(1) and not results[0].converged


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_saved_classifier_weights_bounds_and_votes_match_reference(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    ids, features, y = read_valid_examples(data_dir)
    names, models = zip(*sorted(saved_models(data_dir, "svm").items()))
    predictions = np.sign([svm_scores(svm, features) for svm in models])
    losses = (predictions != y).mean(axis=1).tolist()
    reference = compute_pac_bayes_bound(losses, len(y))

    expected_weights = [
        pytest.approx((*row, reference["lambda"], True), abs=1e-9)
        for row in zip(names, losses, reference["rho"])
    ]
    assert to_sorted_tuples(pac_bayes_weights(spark, data_dir)) == expected_weights

    expected_bounds = [
        (size, *list(compute_pac_bayes_bound(losses[:size], len(y)).values())[1:])
        for size in range(1, len(names) + 1)
    ]
    assert to_sorted_tuples(pac_bayes_bound(spark, data_dir)) == [
        pytest.approx(row, abs=1e-9) for row in expected_bounds
    ]

    expected_votes = np.sign((reference["rho"] @ predictions).round(9))
    assert to_sorted_tuples(weighted_vote(spark, data_dir)) == list(
        zip(ids, y, expected_votes, expected_votes != y, np.sign(sum(predictions)))
    )


def test_tied_vote_counts_as_misclassification(spark, tmp_path):
    constant_models = [
        {"gamma": 1.0, "bias": bias, "coefs": [0.0], "vectors": [[0.0] * 34]}
        for bias in (1.0, -1.0)
    ]
    write_input(
        tmp_path,
        "saved_models",
        [(name, svm, None, None) for name, svm in zip("ab", constant_models)],
    )
    data_dir = write_examples(tmp_path, np.eye(2, 34), [1, -1])
    assert to_sorted_tuples(weighted_vote(spark, data_dir)) == [
        (0, 1, 0, True, 0),
        (1, -1, 0, True, 0),
    ]


def test_ensemble_results_are_reproducible_from_saved_members(
    spark, medium_dir, tmp_path
):
    result = sorted(
        records(pac_bayes_ensemble_train(spark, medium_dir, tmp_path)),
        key=lambda row: row["member"],
    )
    members = sorted(
        read_output_rows(spark, tmp_path, "members"), key=lambda row: row["member"]
    )
    ids, features, y = read_valid_examples(medium_dir)
    train_ids = [
        row["example_id"]
        for row in records(split_examples(read_examples(spark, medium_dir)).train)
    ]
    train_mask = np.isin(ids, train_ids)
    predictions = np.sign([svm_scores(member["svm"], features) for member in members])
    base_gamma = (
        0.5
        / np.median(
            nearest_opposite_class_distances(features[train_mask], y[train_mask])
        )
        ** 2
    )

    assert [row["member"] for row in result] == list(range(1, 25))
    for row, member, predicted in zip(result, members, predictions):
        validation_mask = train_mask & ~np.isin(ids, member["subsample_ids"])
        assert row["n_valid"] == validation_mask.sum() == train_mask.sum() - 35
        assert row["loss"] == pytest.approx(np.mean((predicted != y)[validation_mask]))
        assert round(math.log10(row["gamma"] / base_gamma), 9) in (-4, -2, 0, 2, 4)

    reference = compute_pac_bayes_bound(
        [row["loss"] for row in result], train_mask.sum() - 35
    )
    test_loss = np.mean((np.sign(reference["rho"] @ predictions) != y)[~train_mask])
    assert [row["rho"] for row in result] == pytest.approx(reference["rho"], abs=1e-9)
    assert (result[0]["bound"], result[0]["test_loss"]) == pytest.approx(
        (reference["bound"], test_loss)
    )
    assert test_loss < reference["bound"] + 0.03
    assert to_sorted_tuples(pac_bayes_ensemble_train(spark, medium_dir)) == [
        tuple(row.values()) for row in result
    ]


def test_larger_ensembles_have_lower_loss_and_bound(spark, medium_dir, tmp_path):
    sweep_rows = sorted(
        records(ensemble_size_sweep(spark, medium_dir, tmp_path)),
        key=lambda row: row["size"],
    )
    assert [row["size"] for row in sweep_rows] == list(range(1, 25)) and len(
        read_output_rows(spark, tmp_path, "runs")
    ) == 720
    for row in sweep_rows:
        for metric_col, upper_col in (
            ("losses", "loss_upper"),
            ("bounds", "bound_upper"),
            ("seconds", "seconds_upper"),
        ):
            assert (
                len(row[metric_col]) == 30
                and min(row[metric_col]) > 0
                and len(set(row[metric_col])) > 1
            )
            assert row[upper_col] == pytest.approx(
                np.mean(row[metric_col]) + np.std(row[metric_col], ddof=1)
            )
        assert np.mean(row["bounds"]) > np.mean(row["losses"]) - 0.05
    assert all(
        np.mean(sweep_rows[-1][metric_col]) < np.mean(sweep_rows[0][metric_col])
        for metric_col in ("losses", "bounds")
    )


def test_returns_no_rows_without_validation_examples(spark, empty_dir, tmp_path):
    insufficient_data_dir = write_examples(
        tmp_path, np.random.default_rng(0).normal(size=(62, 34)), [1, -1] * 31
    )
    assert pac_bayes_ensemble_train(spark, insufficient_data_dir).count() == 0
    for job in (ensemble_size_sweep, pac_bayes_weights, pac_bayes_bound, weighted_vote):
        assert job(spark, empty_dir).count() == 0
