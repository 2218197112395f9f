"""Tests for Q-network gradients, the optimiser, the replay buffer, and per-agent and pooled training."""

import numpy as np
import pytest

from tallyfold.learning import parallel_q
from tallyfold.learning.deep_q import AgentTraining
from tallyfold.learning.parallel_q import ParallelTraining
from tallyfold.learning.q_network import Learner, QNetwork
from tallyfold.learning.replay import ReplayBuffer, number_transitions
from tallyfold.plans.agents.policies import epsilon_decay_assign
from tallyfold.plans.agents.q_networks import (
    dqn_pooled_finetune,
    dqn_train,
    dqn_train_parallel,
    replay_minibatches,
)
from tallyfold.sources.inputs import read_input
from tallyfold.workspace import stage
from tests.brute_force import (
    read_complete_transitions,
    predict_q_values,
    read_ordered_steps,
    saved_models,
    compute_q_values_and_targets,
)
from tests.support import (
    assert_proportion,
    group_rows,
    records,
    read_output_rows,
    to_sorted_tuples,
    write_input,
)

SMALL_REPLAY = ReplayBuffer(seed=1, capacity=70, warmup=20, batch_size=8)


@pytest.fixture(scope="module")
def numbered(spark, awkward_dir):
    return stage(number_transitions(read_input(spark, awkward_dir, "pole_transitions")))


def check_minibatches(batches: list[dict], data_dir: str, replay: ReplayBuffer) -> None:
    logs = group_rows(read_complete_transitions(data_dir), "agent_id")
    expected_keys = [
        (agent, position)
        for agent, log in logs.items()
        for position, step in enumerate(log, 1)
        if position > replay.warmup and step["step_no"] % 5 == 0
    ]
    assert (
        sorted((batch["agent_id"], batch["position"]) for batch in batches)
        == expected_keys
    )
    for batch in batches:
        log, last_position, sampled_positions = (
            logs[batch["agent_id"]],
            batch["position"],
            batch["picks"],
        )
        assert (
            batch["memory_size"] == min(last_position, replay.capacity)
            and len(set(sampled_positions)) == replay.batch_size
        )
        assert (
            last_position - batch["memory_size"] < min(sampled_positions)
            and max(sampled_positions) <= last_position
        )
        for column in ("obs", "action", "reward", "next_obs", "done"):
            assert batch[f"{column}_batch"] == [
                log[position - 1][column] for position in sampled_positions
            ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = (3, 5, 4, 2)
    parameters = rng.normal(size=54)
    gradient = QNetwork(layer_sizes, np.empty(54))
    batch = rng.normal(size=(9, 3)), rng.integers(2, size=9), rng.normal(size=9)

    def compute_loss(delta: np.ndarray) -> float:
        return QNetwork(layer_sizes, parameters + delta).error_gradient(
            *batch, gradient
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(54)
    ]
    compute_loss(np.zeros(54))
    assert gradient.parameters == pytest.approx(numerical_gradient, abs=1e-6)


def test_updates_match_adam_formula():
    network = QNetwork((1, 2), np.zeros(4))
    learner = Learner(network, network)
    expected = np.zeros(4)
    first_moment = 0
    second_moment = 0
    for step, gradient in enumerate(
        np.random.default_rng(0).normal(size=(30, 4)) * [1, 1e-9, 1e4, 0], 1
    ):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        expected -= (
            0.001
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        learner.update(gradient, 0.001)
    assert network.parameters == pytest.approx(expected, abs=1e-13)


def test_minibatches_are_sampled_uniformly_from_replay_buffer(spark, medium_dir):
    batches = records(replay_minibatches(spark, medium_dir))
    check_minibatches(batches, medium_dir, ReplayBuffer(seed=0))
    assert_proportion(
        (
            b["position"] - position >= b["memory_size"] / 2
            for b in batches
            for position in b["picks"]
        ),
        0.5,
    )


def test_chunking_does_not_change_minibatches(numbered, awkward_dir):
    chunked_batches = SMALL_REPLAY.minibatches(numbered, stretch_rows=30).toArrow()
    check_minibatches(records(chunked_batches), awkward_dir, SMALL_REPLAY)
    assert to_sorted_tuples(chunked_batches) == to_sorted_tuples(
        SMALL_REPLAY.minibatches(numbered)
    )


def test_chunking_does_not_change_trained_networks(numbered):
    training = AgentTraining(SMALL_REPLAY, sync_every=7, layer_sizes=(4, 6, 2))
    assert to_sorted_tuples(
        training.run(numbered, stretch_rows=100)
    ) == to_sorted_tuples(training.run(numbered))


def test_target_network_matches_online_network_at_last_sync(numbered):
    def train_networks(transitions_df, **kwargs) -> dict:
        training = AgentTraining(
            SMALL_REPLAY._replace(every=1), layer_sizes=(4, 6, 2), **kwargs
        )
        return group_rows(records(training.run(transitions_df)), "agent_id")[1][0][
            "dqn"
        ]

    at_sync, after_sync = (
        train_networks(numbered.filter(f"position <= {20 + n}"), sync_every=10)
        for n in (10, 20)
    )
    assert (
        at_sync["target"]
        != at_sync["online"]
        == after_sync["target"]
        != after_sync["online"]
    )


def test_each_agent_fits_its_own_targets(spark, medium_dir, tmp_path):
    scored = group_rows(
        records(dqn_train(spark, medium_dir, tmp_path).orderBy("episode", "step_no")),
        "agent_id",
    )
    logs = group_rows(read_complete_transitions(medium_dir), "agent_id")
    converged_count = 0
    assert scored.keys() == logs.keys() and read_output_rows(
        spark, tmp_path, "incomplete_transitions"
    )
    for model in read_output_rows(spark, tmp_path, "networks"):
        log, rows = logs[model["agent_id"]], scored[model["agent_id"]]
        updates = sum(step["step_no"] % 5 == 0 for step in log[200:])
        q, targets = compute_q_values_and_targets(model["dqn"], log)
        assert {row["updates"] for row in rows} == {updates}
        assert np.array([(row["q"], row["target"]) for row in rows]) == pytest.approx(
            np.column_stack([q, targets])
        )
        if updates and (updates - 1) % 200 >= 99:
            converged_count += 1
            assert np.mean((q - targets) ** 2) < np.mean(targets**2) / 10
    assert converged_count


def test_parallel_training_splits_long_log_across_tasks_and_fits_targets(
    spark, medium_dir, tmp_path
):
    steps = read_complete_transitions(medium_dir)
    repeated_steps = steps * (24_000 // len(steps) + 1)
    long_log = [
        {**step, "agent_id": -1, "episode": episode}
        for episode, step in enumerate(repeated_steps)
    ]
    data_dir = write_input(
        tmp_path,
        "pole_transitions",
        [tuple(step.values()) for step in steps + long_log],
    )
    scored = group_rows(records(dqn_train_parallel(spark, data_dir)), "agent_id")
    for agent, log in group_rows(steps + long_log, "agent_id").items():
        updates = sum(step["step_no"] % 5 == 0 for step in log[200:])
        q, targets = np.array([(row["q"], row["target"]) for row in scored[agent]]).T
        assert len(q) == len(log) and {row["updates"] for row in scored[agent]} == {
            updates
        }
        assert updates < 200 or np.mean((q - targets) ** 2) < np.mean(targets**2) / 10
        assert agent != -1 or q.mean() > 3

    numbered_df = stage(
        number_transitions(read_input(spark, data_dir, "pole_transitions"))
    )
    _, batches_df = ParallelTraining(AgentTraining(ReplayBuffer(seed=1))).schedule(
        numbered_df
    )
    rounds = group_rows(
        records(
            batches_df.filter("agent_id = -1").groupBy("round", "task", "pass").count()
        ),
        "round",
    )
    assert len(rounds) == 10 and all(
        len(group_rows(passes, "task")) > 1 for passes in rounds.values()
    )
    assert max(row["count"] for passes in rounds.values() for row in passes) <= 200


def test_weight_averaging_is_independent_of_pass_grouping(numbered, monkeypatch):
    monkeypatch.setattr(parallel_q, "_AVERAGED_AT_ONCE", 3)
    training = AgentTraining(SMALL_REPLAY, sync_every=4, layer_sizes=(4, 6, 2))
    ungrouped, grouped = (
        to_sorted_tuples(ParallelTraining(training, 2, passes).run(numbered))
        for passes in (1, 1_000)
    )
    assert [row[:2] for row in ungrouped] == [
        row[:2] for row in to_sorted_tuples(training.run(numbered))
    ]
    for (*_, left), (*_, right) in zip(ungrouped, grouped, strict=True):
        assert np.array(left["online"][0]["weights"]) == pytest.approx(
            np.array(right["online"][0]["weights"]), abs=1e-6
        )


def test_pooled_training_matches_full_batch_adam_and_resumes(
    spark, awkward_dir, tmp_path
):
    dqn_pooled_finetune(spark, awkward_dir, tmp_path, updates=1)
    resumed_df = dqn_pooled_finetune(spark, awkward_dir, tmp_path, updates=3)
    losses = group_rows(records(resumed_df.orderBy("updates")), "model_name")
    steps = read_complete_transitions(awkward_dir)
    final_models = group_rows(read_output_rows(spark, tmp_path, "models"), "model_name")
    batch = np.array([step["obs"] for step in steps]), np.array(
        [step["action"] for step in steps]
    )
    for name, dqn in saved_models(awkward_dir, "dqn").items():
        parameters = np.concatenate(
            [
                np.ravel(layer[field])
                for layer in dqn["online"]
                for field in ("weights", "bias")
            ]
        )
        online = QNetwork((4, 128, 128, 2), parameters)
        gradient = QNetwork((4, 128, 128, 2), parameters.copy())
        learner, expected = Learner(online, online), []
        for _ in range(4):
            expected.append(
                online.error_gradient(
                    *batch, compute_q_values_and_targets(dqn, steps)[1], gradient
                )
            )
            learner.update(gradient.parameters, 0.001)
        assert [row["loss"] for row in losses[name]] == pytest.approx(
            expected, rel=1e-9
        )
        (final_model,) = final_models[name]
        assert (
            list(final_model) == ["model_name", "svm", "dqn", "q_table"]
            and final_model["dqn"]["target"] == dqn["target"]
        )
        assert np.mean(
            np.subtract(*compute_q_values_and_targets(final_model["dqn"], steps)) ** 2
        ) == pytest.approx(expected[-1])


def test_epsilon_decays_with_each_action_selection(spark, medium_dir):
    (dqn,) = saved_models(medium_dir, "dqn").values()
    steps = [
        step
        for step in read_ordered_steps(medium_dir, "pole_transitions")
        if step["obs"] and not step["is_test"]
    ]
    step_indices = [
        index
        for agent_steps in group_rows(steps, "agent_id").values()
        for index in range(len(agent_steps))
    ]
    rows = records(
        epsilon_decay_assign(spark, medium_dir, decay=1e-4).orderBy(
            "agent_id", "episode", "step_no"
        )
    )
    epsilons = [max(0.01, 0.1 - index * 1e-4) for index in step_indices]
    best_actions = predict_q_values(
        dqn["online"], [step["obs"] for step in steps]
    ).argmax(axis=1)
    assert [(row["epsilon"], row["best_action"]) for row in rows] == list(
        zip(epsilons, best_actions)
    )
    assert all(
        row["explored"] or row["chosen_action"] == row["best_action"] for row in rows
    )
    assert_proportion((row["explored"] for row in rows), np.mean(epsilons))
    assert_proportion((row["chosen_action"] for row in rows if row["explored"]), 0.5)


@pytest.mark.parametrize(
    "job", [dqn_train, dqn_pooled_finetune, replay_minibatches, epsilon_decay_assign]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
