"""Trains one Q-network per agent in a fixed number of rounds, regardless of log length.

An agent's minibatches are split into equal passes, which are assigned to rounds in round-robin order. Each round
syncs the target network, runs its passes from the same initial weights, and averages their results. A longer log
therefore adds parallel passes rather than sequential ones.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_contiguous_array, to_vector
from tallyfold.functions.numeric import floor_div
from tallyfold.learning.deep_q import AgentTraining
from tallyfold.learning.q_network import LEARNER_STATE_SCHEMA, Learner, QNetwork
from tallyfold.learning.replay import BATCH_COLUMNS
from tallyfold.learning.steps import step_ordering
from tallyfold.operators.joins import apply_to_cogroups, join_lookup
from tallyfold.operators.running import with_row_numbers
from tallyfold.operators.sizing import group_across_tasks
from tallyfold.operators.skew import HotKeys, replicate_rows
from tallyfold.results import arrow_schema
from tallyfold.workspace import stage

_AVERAGED_AT_ONCE = 64
# `made` is the total update count across all passes; the learner's `updates` counts only sequential updates.
_PARTIAL_MODEL_SCHEMA = (
    f"agent_id bigint, task bigint, passes bigint, made bigint, {LEARNER_STATE_SCHEMA}"
)


class ParallelTraining(NamedTuple):
    """Parallel training with at most `rounds` rounds per agent and `task_passes` passes per task in each round."""

    training: AgentTraining
    rounds: int = 10
    task_passes: int = 2

    def schedule(self, transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `rounds`, `width` (passes per round) and `tasks` per agent; `round`, `pass` and `task` per batch."""
        replay = self.training.replay
        min_passes = F.ceil(F.col("updates") / self.training.sync_every)
        agents = transitions.groupBy("agent_id").agg(
            F.count_if(replay.is_drawing()).alias("updates")
        )
        num_rounds = F.least(min_passes, F.lit(self.rounds))
        passes_per_round = F.ceil(min_passes / self.rounds)
        num_tasks = F.ceil(passes_per_round / self.task_passes)
        agents = stage(
            agents.withColumns(
                {"rounds": num_rounds, "width": passes_per_round, "tasks": num_tasks}
            )
        )

        updates = transitions.filter(replay.is_drawing()).select(
            "agent_id", "episode", "step_no", "position"
        )
        numbered = with_row_numbers(
            updates,
            ["agent_id"],
            step_ordering(),
            "number",
            HotKeys(updates, ["agent_id"]),
        )
        passes = join_lookup(numbered, agents, ["agent_id"]).selectExpr(
            "agent_id",
            "position",
            "(number - 1) * rounds * width div updates AS pass",
            "pass % rounds AS round",
            f"pass div rounds div {self.task_passes} AS task",
        )
        batches = replay.minibatches(transitions).select(
            "agent_id", "position", *(f"{name}_batch" for name in BATCH_COLUMNS)
        )
        return agents, stage(batches.join(passes, ["agent_id", "position"]), "round")

    def run(self, transitions: DataFrame) -> DataFrame:
        """Train on staged `number_transitions` output and return each agent's total `updates` and final `dqn`."""
        agents, batches = self.schedule(transitions)
        max_rounds, max_tasks = agents.agg(F.max("rounds"), F.max("tasks")).first()
        learners, finished = (
            _compute_partial_models(
                agents.filter("rounds = 0"), self._untrained, "agent_id"
            ),
            [],
        )
        for round_index in range(max_rounds or 0):
            states = learners.drop("task").join(
                agents.select("agent_id", "rounds", "tasks"), "agent_id"
            )
            finished.append(states.filter(F.col("rounds") == round_index))
            replicas = replicate_rows(
                states.filter(F.col("rounds") > round_index),
                F.col("tasks"),
                max_tasks,
                "task",
            )
            round_batches = batches.filter(F.col("round") == round_index)
            partials = apply_to_cogroups(
                round_batches,
                replicas,
                ["agent_id", "task"],
                self._make_passes,
                _PARTIAL_MODEL_SCHEMA,
                keep_unmatched=True,
            )
            for _ in range(
                math.ceil(math.log2(max_tasks) / math.log2(_AVERAGED_AT_ONCE))
            ):
                regrouped = partials.withColumn(
                    "task", floor_div("task", _AVERAGED_AT_ONCE)
                )
                partials = _compute_partial_models(
                    regrouped, _average_partial_models, "agent_id", "task"
                )
            learners = stage(partials)
        networks = [
            df.select("agent_id", F.col("made").alias("updates"), "dqn")
            for df in (*finished, learners)
        ]
        return reduce(DataFrame.union, networks)

    def _untrained(self, agent: pa.Table) -> pa.Table:
        agent_id = agent["agent_id"][0].as_py()
        return _build_partial_model(
            agent_id, 0, [self.training.start(agent_id)], [1], 0
        )

    def _make_passes(self, batches: pa.Table, state: pa.Table) -> pa.Table:
        agent_id = batches["agent_id"][0].as_py()
        task = batches["task"][0].as_py()
        learners = []
        for pass_index in np.unique(to_vector(batches["pass"])):
            pass_batches = batches.filter(
                to_vector(batches["pass"]) == pass_index
            ).sort_by("position")
            rows = pa.table(
                {
                    c: to_contiguous_array(pass_batches[f"{c}_batch"]).flatten()
                    for c in BATCH_COLUMNS
                }
            )
            learner = self.training.restore(state, agent_id)
            learner.renew_target()
            self.training.learn(
                learner, rows, np.arange(len(rows)).reshape(len(pass_batches), -1)
            )
            learners.append(learner)
        previous_updates = (
            state["made"][0].as_py() if state.num_rows and task == 0 else 0
        )
        return _build_partial_model(
            agent_id,
            task,
            learners,
            [1] * len(learners),
            previous_updates + len(batches),
        )


def _compute_partial_models(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], *keys: str
) -> DataFrame:
    schema = arrow_schema(_PARTIAL_MODEL_SCHEMA)
    return group_across_tasks(df, *keys).applyInArrow(
        lambda group: func(group).cast(schema), _PARTIAL_MODEL_SCHEMA
    )


def _average_partial_models(shares: pa.Table) -> pa.Table:
    """Average the partial models in `shares`, sorted by their parameters so the sum is independent of input order."""
    pairs = [
        (Learner.from_arrow(shares.slice(i, 1)), shares["passes"][i].as_py())
        for i in range(len(shares))
    ]
    learners, passes = zip(
        *sorted(pairs, key=lambda pair: pair[0].online.parameters.tobytes())
    )
    num_updates = to_vector(shares["made"]).sum()
    return _build_partial_model(
        shares["agent_id"][0].as_py(),
        shares["task"][0].as_py(),
        learners,
        passes,
        num_updates,
    )


def _build_partial_model(
    agent_id: int,
    task: int,
    learners: Sequence[Learner],
    passes: Sequence[int],
    made: int,
) -> pa.Table:
    """Average learners that share a target network into one partial model row, weighted by pass count."""
    first = learners[0]
    parameters = np.average(
        [learner.online.parameters for learner in learners], axis=0, weights=passes
    )
    moments = np.average(
        [learner.moments for learner in learners], axis=0, weights=passes
    )
    max_updates = max(learner.updates for learner in learners)
    averaged = Learner(
        QNetwork(first.online.sizes, parameters), first.target, moments, max_updates
    )
    metadata = {
        "agent_id": [agent_id],
        "task": [task],
        "passes": [sum(passes)],
        "made": [made],
    }
    return pa.table({**metadata, **averaged.to_arrow()})
