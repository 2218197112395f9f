"""Sequential reference implementations of the learning algorithms, used to validate the Spark jobs."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.support import group_rows


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def saved_models(data_dir: str, model_type: str) -> dict:
    return {
        row["model_name"]: row[model_type]
        for row in read_rows(data_dir, "saved_models")
        if row[model_type]
    }


def read_valid_examples(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDs, features and labels of the valid radar examples, ordered by ID."""
    rows = sorted(
        (row["example_id"], row["features"], 1 if row["label"] == "g" else -1)
        for row in read_rows(data_dir, "radar_returns")
        if row["label"] is not None
        and len(row["features"] or []) == 34
        and all(value is not None and math.isfinite(value) for value in row["features"])
    )
    return tuple(map(np.array, zip(*rows)))


def nearest_opposite_class_distances(features: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.linalg.norm(features[y != label] - point, axis=1).min()
            for point, label in zip(features, y)
        ]
    )


def svm_scores(svm: dict, features: np.ndarray) -> np.ndarray:
    scores = np.full(len(features), svm["bias"])
    for coef, vector in zip(svm["coefs"], svm["vectors"]):
        scores += coef * np.exp(-svm["gamma"] * ((features - vector) ** 2).sum(axis=1))
    return scores


def compute_pac_bayes_bound(losses: list[float], n: int) -> dict:
    trade_off, rho = 0.5, [0.0] * len(losses)
    while True:
        raw_weights, prev_rho = [
            math.exp(-trade_off * n * (loss - min(losses))) for loss in losses
        ], rho
        rho = [weight / sum(raw_weights) for weight in raw_weights]
        expected_loss = sum(weight * loss for weight, loss in zip(rho, losses))
        kl = sum(weight * math.log(weight * len(rho)) for weight in rho if weight)
        complexity = kl + math.log(2 * math.sqrt(n) / 0.05)
        trade_off = 2 / (math.sqrt(2 * n * expected_loss / complexity + 1) + 1)
        if math.dist(rho, prev_rho) <= 1e-10:
            bound = (expected_loss + complexity / (trade_off * n)) / (1 - trade_off / 2)
            return {
                "rho": rho,
                "expected_loss": expected_loss,
                "kl": kl,
                "lambda": trade_off,
                "bound": bound,
            }


def logistic_loss(features: np.ndarray, y: np.ndarray, beta: np.ndarray) -> float:
    return np.log1p(np.exp(-y * (features @ beta))).mean() + 0.1 * np.dot(beta, beta)


def logistic_optimum(features: np.ndarray, y: np.ndarray) -> np.ndarray:
    beta = np.zeros(features.shape[1])
    for _ in range(2_000):
        beta -= 0.1 * (
            0.2 * beta - (y / (1 + np.exp(y * (features @ beta)))) @ features / len(y)
        )
    return beta


def read_ordered_steps(data_dir: str, table_name: str) -> list[dict]:
    """Return the logged steps, deduplicated and sorted by agent, episode and step number."""
    steps = {
        (row["agent_id"], row["episode"], row["step_no"]): row
        for row in read_rows(data_dir, table_name)
    }
    return [steps[key] for key in sorted(steps)]


def read_training_transitions_by_agent(
    data_dir: str,
) -> dict[int, list[tuple[dict, dict | None]]]:
    """Return the valid (step, next_step) training pairs by agent. `next_step` is None for terminal steps."""
    training_steps = [
        step
        for step in read_ordered_steps(data_dir, "grid_steps")
        if not step["is_test"]
    ]
    transitions = {}
    for agent, steps in group_rows(training_steps, "agent_id").items():
        steps_by_key = {(step["episode"], step["step_no"]): step for step in steps}
        pairs = [
            (
                s,
                (
                    None
                    if s["done"]
                    else steps_by_key.get((s["episode"], s["step_no"] + 1))
                ),
            )
            for s in steps
        ]
        transitions[agent] = [
            (s, next_step)
            for s, next_step in pairs
            if s["reward"] is not None and (s["done"] or next_step)
        ]
    return transitions


def td_target(q: np.ndarray, step: dict, next_step: dict | None, rule: str) -> float:
    if next_step is None:
        return step["reward"]
    values = q[next_step["state"]]
    return step["reward"] + 0.9 * (
        values[next_step["action"]] if rule == "sarsa" else max(values)
    )


def train_q_table(
    transitions: list[tuple], rule: str, initial_q: list | None = None
) -> np.ndarray:
    q = np.zeros((48, 4)) if initial_q is None else np.array(initial_q)
    for step, next_step in transitions:
        state_action = step["state"], step["action"]
        q[state_action] = 0.9 * q[state_action] + 0.1 * td_target(
            q, step, next_step, rule
        )
    return q


def read_complete_transitions(data_dir: str) -> list[dict]:
    steps = read_ordered_steps(data_dir, "pole_transitions")
    return [
        step
        for step in steps
        if not step["is_test"] and step["obs"] and step["next_obs"]
    ]


def predict_q_values(network: list[dict], observations: list) -> np.ndarray:
    activations = np.array(observations)
    for layer in network[:-1]:
        activations = (
            activations @ np.transpose(layer["weights"]) + layer["bias"]
        ).clip(min=0)
    return activations @ np.transpose(network[-1]["weights"]) + network[-1]["bias"]


def compute_q_values_and_targets(
    dqn: dict, steps: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    q_values = predict_q_values(dqn["online"], [step["obs"] for step in steps])
    max_next_q = predict_q_values(
        dqn["target"], [step["next_obs"] for step in steps]
    ).max(axis=1)
    targets = [
        step["reward"] + (0 if step["done"] else 0.99 * next_q)
        for step, next_q in zip(steps, max_next_q)
    ]
    return np.array(
        [values[step["action"]] for step, values in zip(steps, q_values)]
    ), np.array(targets)
