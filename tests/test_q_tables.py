"""Tests for tabular learning against a sequential Python reference implementation."""

import numpy as np
import pytest

from tallyfold.learning import tabular
from tallyfold.learning.tabular import UPDATE_RULES, UpdateRule
from tallyfold.plans.agents import q_tables
from tallyfold.plans.agents.policies import epsilon_greedy_assign
from tallyfold.sources.inputs import read_input
from tests.brute_force import (
    train_q_table,
    read_training_transitions_by_agent,
    read_ordered_steps,
    read_rows,
    saved_models,
    td_target,
)
from tests.support import (
    assert_proportion,
    group_rows,
    records,
    read_output_rows,
    to_sorted_tuples,
    write_input,
)

TRAIN_JOBS = {"q_learning": q_tables.q_learning_train, "sarsa": q_tables.sarsa_train}
POOLED_FIT_JOBS = {
    "q_learning": q_tables.q_learning_pooled_fit,
    "sarsa": q_tables.sarsa_pooled_fit,
}
parametrize_rules = pytest.mark.parametrize("rule", UPDATE_RULES)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_q_table(rows: list[dict], column: str = "q") -> np.ndarray:
    table = np.zeros((48, 4))
    for row in rows:
        table[row["state"], row["action"]] += row.get(column, 1)
    return table


def check_q_tables(result_df, data_dir: str, rule: str) -> None:
    tables = group_rows(records(result_df), "agent_id")
    transitions = read_training_transitions_by_agent(data_dir)
    assert tables.keys() == transitions.keys()
    for agent, rows in tables.items():
        q = train_q_table(transitions[agent], rule)
        assert len(rows) == 192 and to_q_table(rows) == pytest.approx(q, abs=1e-10)
        assert (
            to_q_table(rows, "visits")
            == to_q_table([step for step, _ in transitions[agent]])
        ).all()
        assert (
            to_q_table(rows, "is_greedy") == (q >= q.max(axis=1, keepdims=True) - 1e-9)
        ).all()


def check_resumed_q_tables(result_df, data_dir: str) -> None:
    tables = group_rows(records(result_df), "model_name", "agent_id")
    transitions = read_training_transitions_by_agent(data_dir)
    initial_tables = saved_models(data_dir, "q_table")
    assert len(tables) == len(transitions) * len(initial_tables)
    for (model, agent), rows in tables.items():
        assert to_q_table(rows) == pytest.approx(
            train_q_table(transitions[agent], "q_learning", initial_tables[model]),
            abs=1e-10,
        )


@parametrize_rules
def test_single_step_updates(rule):
    initial_q = np.zeros(192)
    initial_q[4:6] = 2, 5
    q, _ = UpdateRule(rule, 0.1).learn(
        initial_q, np.array([0, 1]), np.array([-1.0, -1.0]), np.array([4, 192])
    )
    assert q[:2] == pytest.approx([0.35 if rule == "q_learning" else 0.08, -0.1])


@parametrize_rules
def test_each_agent_trains_in_log_order(spark, data_dir, rule):
    check_q_tables(TRAIN_JOBS[rule](spark, data_dir), data_dir, rule)


@parametrize_rules
def test_chunking_does_not_change_q_tables(spark, small_dir, rule):
    tables_df = q_tables.train_agents(
        read_input(spark, small_dir, "grid_steps"),
        UpdateRule(rule, 0.1),
        stretch_steps=45,
    )
    check_q_tables(tables_df, small_dir, rule)


def test_chunk_is_not_recomputed_from_same_initial_q_values(
    spark, small_dir, monkeypatch
):
    original_run = tabular._run_stretches
    chunk_inputs = []

    def record_and_run(initial_q_df, *args):
        chunk_inputs.extend(
            (row.agent_id, row.stretch, tuple(row.q)) for row in initial_q_df.collect()
        )
        return original_run(initial_q_df, *args)

    monkeypatch.setattr(tabular, "_run_stretches", record_and_run)
    q_tables.train_agents(
        read_input(spark, small_dir, "grid_steps"),
        UpdateRule("q_learning", 0.1),
        stretch_steps=150,
    )
    assert (
        len({chunk_input[:2] for chunk_input in chunk_inputs})
        < len(chunk_inputs)
        == len(set(chunk_inputs))
    )


def test_resumes_from_saved_q_tables(spark, data_dir):
    check_resumed_q_tables(q_tables.q_learning_resume(spark, data_dir), data_dir)


@pytest.mark.usefixtures("large_table_plans")
def test_reruns_train_only_on_new_episodes(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(q_tables, "STRETCH_STEPS", 25)
    write_input(
        tmp_path,
        "saved_models",
        [tuple(row.values()) for row in read_rows(awkward_dir, "saved_models")],
    )
    steps = [tuple(row.values()) for row in read_rows(awkward_dir, "grid_steps")]
    for batch in ([step for step in steps if step[1] == 0], steps):
        result_df = q_tables.q_learning_resume(
            spark, write_input(tmp_path, "grid_steps", batch), tmp_path, saves=1
        )
        check_resumed_q_tables(result_df, str(tmp_path))


def test_rejects_saved_q_table_with_wrong_shape(spark, tmp_path):
    write_input(tmp_path, "saved_models", [("narrow", None, None, [[0.0] * 3] * 48)])
    with pytest.raises(ValueError, match="narrow"):
        q_tables.restore_q_tables(spark, str(tmp_path))


@pytest.mark.parametrize("long_logs", [False, True])
def test_batch_sweeps_use_frozen_targets(spark, data_dir, request, long_logs):
    if long_logs:
        request.getfixturevalue("large_table_plans")
    expected = []
    for rule in UPDATE_RULES:
        for agent, transitions in read_training_transitions_by_agent(data_dir).items():
            q, pairs = np.zeros((48, 4)), [
                (step["state"], step["action"]) for step, _ in transitions
            ]
            for _ in range(5):
                for pair, target in zip(
                    pairs,
                    [td_target(q, *transition, rule) for transition in transitions],
                ):
                    q[pair] += 0.01 * (target - q[pair])
            expected += [
                (rule, agent, *pair, pytest.approx(q[pair], abs=1e-10))
                for pair in sorted(set(pairs))
            ]
    assert to_sorted_tuples(q_tables.td_replay_sweeps(spark, data_dir)) == expected


@parametrize_rules
def test_pooled_q_values_equal_mean_td_targets(spark, data_dir, tmp_path, rule):
    rows = records(POOLED_FIT_JOBS[rule](spark, data_dir, tmp_path))
    q = to_q_table(rows)
    transitions = sum(read_training_transitions_by_agent(data_dir).values(), [])
    targets = [
        {**step, "target": td_target(q, step, next_step, rule)}
        for step, next_step in transitions
    ]
    assert (
        len(rows) == 192 and (to_q_table(rows, "visits") == to_q_table(targets)).all()
    )
    assert q == pytest.approx(
        to_q_table(targets, "target") / to_q_table(targets).clip(min=1), abs=1e-9
    )
    assert read_output_rows(spark, tmp_path, "model")[0]["q_table"] == q.tolist()


@pytest.mark.parametrize(
    "job", [q_tables.sarsa_train, q_tables.q_learning_resume, q_tables.td_replay_sweeps]
)
def test_empty_input_returns_no_q_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_empty_input_returns_all_zero_pooled_q_table(spark, empty_dir):
    assert [
        row[2:] for row in to_sorted_tuples(q_tables.sarsa_pooled_fit(spark, empty_dir))
    ] == [(0, 0)] * 192


def test_actions_follow_epsilon_greedy_distribution(spark, medium_dir):
    (table,) = saved_models(medium_dir, "q_table").values()
    choices = records(
        epsilon_greedy_assign(spark, medium_dir).orderBy(
            "agent_id", "episode", "step_no"
        )
    )
    rows = [
        {**step, **choice}
        for step, choice in zip(
            read_ordered_steps(medium_dir, "grid_steps"), choices, strict=True
        )
    ]
    for row in rows:
        q_values = table[row["state"]]
        assert row["best_actions"] == [
            action for action in range(4) if q_values[action] == max(q_values)
        ]
        assert (
            not row["is_test"]
            if row["explored"]
            else row["chosen_action"] in row["best_actions"]
        )
    assert_proportion((row["explored"] for row in rows if not row["is_test"]), 0.1)
    for action in range(4):
        assert_proportion(
            (row["chosen_action"] == action for row in rows if row["explored"]), 0.25
        )
    greedy_rows = [
        {**row, "ties": len(row["best_actions"])} for row in rows if not row["explored"]
    ]
    for tie_count, tied_rows in group_rows(greedy_rows, "ties").items():
        assert_proportion(
            (row["chosen_action"] == row["best_actions"][0] for row in tied_rows),
            1 / tie_count,
        )
