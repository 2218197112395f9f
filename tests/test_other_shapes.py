"""Tests for learning jobs with feature, dimension, state and action counts that differ from the sample data."""

import numpy as np
import pytest

from tallyfold.plans.agents import q_tables
from tallyfold.plans.agents.policies import epsilon_greedy_assign
from tallyfold.plans.agents.q_networks import dqn_train_parallel, q_network_score
from tallyfold.plans.classifiers.distances import nearest_opposite_class
from tallyfold.plans.classifiers.ensembles import ensemble_baseline_report
from tallyfold.plans.solvers.quadratic import quadratic_derivatives, quadratic_minimizer
from tallyfold.plans.solvers.traces import iterate_running_average
from tests.brute_force import (
    train_q_table,
    read_training_transitions_by_agent,
    predict_q_values,
)
from tests.support import (
    records,
    read_output_rows,
    to_sorted_tuples,
    write_examples,
    write_input,
)


@pytest.fixture(scope="module")
def ten_features(tmp_path_factory) -> tuple[str, np.ndarray, np.ndarray]:
    features = np.random.default_rng(0).uniform(-1, 1, (400, 10))
    y = np.sign(features[:, 0] + features[:, 1])
    return write_examples(tmp_path_factory.mktemp("ten"), features, y), features, y


def test_ensemble_baseline_report_with_ten_features(
    spark, ten_features, empty_dir, tmp_path
):
    settings = {"largest_size": 3, "repeats": 4, "n_features": 10}
    report = records(
        ensemble_baseline_report(spark, ten_features[0], tmp_path, **settings)
    )
    (baseline,) = (
        grid_row
        for grid_row in read_output_rows(spark, tmp_path, "grid")
        if grid_row["chosen"]
    )
    assert (
        sorted(row["size"] for row in report) == [1, 2, 3]
        and baseline["test_loss"] < 0.15
    )
    for row in report:
        assert all(
            row[name] == baseline[name]
            for name in ("n_train", "n_test", "cost_exponent", "gamma_exponent")
        )
        assert (
            row["baseline_loss"] == baseline["test_loss"]
            and row["baseline_seconds"] > 0
        )
        upper_loss = np.mean(row["losses"]) + np.std(row["losses"], ddof=1)
        assert row["excess_loss"] == pytest.approx(upper_loss - baseline["test_loss"])
    assert ensemble_baseline_report(spark, empty_dir).count() == 0


def test_quadratics_in_two_dimensions(spark, tmp_path):
    trace_rows = [
        (1, epoch, 1, "rr", "constant", 0.1, [epoch, 0.0], 1.0) for epoch in (1, 2)
    ]
    write_input(tmp_path, "solver_traces", trace_rows)
    data_dir = write_input(
        tmp_path, "quadratic_terms", [(1, 1, [1.0, 0.0, 0.0, 2.0], [-2.0, -8.0], 0.0)]
    )
    assert to_sorted_tuples(
        quadratic_minimizer(spark, data_dir).select("pos", "x")
    ) == [(1, 1), (2, 2)]
    assert to_sorted_tuples(
        quadratic_derivatives(spark, data_dir, [1, 2]).select("gradient")
    ) == [(0,), (0,)]
    averages_df = iterate_running_average(spark, data_dir).filter("epoch = 2")
    assert to_sorted_tuples(averages_df.select("pos", "mean_x")) == [(1, 1.5), (2, 0)]
    with pytest.raises(Exception, match="equally long"):
        quadratic_minimizer(
            spark, write_input(tmp_path, "quadratic_terms", [(2, 2, [1.0], [1.0], 0.0)])
        ).collect()


def test_q_table_with_five_states_and_three_actions(spark, tmp_path):
    rng = np.random.default_rng(0)
    initial_q = np.zeros((5, 3))
    steps = [
        (
            1,
            episode,
            step_no,
            False,
            rng.integers(5),
            rng.integers(3),
            rng.normal(),
            step_no == 10,
        )
        for episode in range(20)
        for step_no in range(1, 11)
    ]
    write_input(tmp_path, "saved_models", [("blank", None, None, initial_q.tolist())])
    data_dir = write_input(tmp_path, "grid_steps", steps)
    jobs = (
        (q_tables.q_learning_train, "q_learning"),
        (q_tables.sarsa_train, "sarsa"),
        (q_tables.q_learning_resume, "q_learning"),
    )
    for job, rule in jobs:
        q_values = [
            row[2]
            for row in to_sorted_tuples(
                job(spark, data_dir, shape=(5, 3)).select("state", "action", "q")
            )
        ]
        assert q_values == pytest.approx(
            train_q_table(
                read_training_transitions_by_agent(data_dir)[1], rule, initial_q
            ).ravel()
        )
    assert q_tables.q_learning_pooled_fit(spark, data_dir, shape=(5, 3)).count() == 15
    assert {
        row["chosen_action"]
        for row in records(epsilon_greedy_assign(spark, data_dir, epsilon=1))
    } == {0, 1, 2}
    with pytest.raises(Exception, match="outside a table of 4 states"):
        q_tables.sarsa_train(spark, data_dir, shape=(4, 3))


def test_q_networks_with_two_inputs_and_three_actions(spark, tmp_path):
    steps = [
        (1, 0, n, False, [n / 8, 1.0], n % 3, 1.0, [0.0, 1.0], False)
        for n in range(1, 51)
    ]
    data_dir = write_input(tmp_path, "pole_transitions", steps)
    scored_df = dqn_train_parallel(
        spark, data_dir, tmp_path, obs_width=2, hidden_sizes=[5], n_actions=3, warmup=40
    )
    assert [row["updates"] for row in records(scored_df)] == [2] * 50
    (saved_model,) = read_output_rows(spark, tmp_path, "networks")
    write_input(tmp_path, "saved_models", [("small", None, saved_model["dqn"], None)])
    q_values = [
        row[1:]
        for row in to_sorted_tuples(
            q_network_score(spark, data_dir).select("step_no", "q0", "q1", "q2")
        )
    ]
    assert np.array(q_values) == pytest.approx(
        predict_q_values(saved_model["dqn"]["online"], [step[4] for step in steps])
    )
