"""Q-network training on logged transitions: one network per agent in log order, or one shared across all agents."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_matrix, to_vector
from tallyfold.functions.draws import create_rng
from tallyfold.learning.q_network import (
    ADAM_LEARNING_RATE,
    DISCOUNT,
    LAYER_SIZES,
    LEARNER_STATE_SCHEMA,
    Learner,
    QNetwork,
    unpack_networks,
    taken_values_and_targets,
)
from tallyfold.learning.replay import BATCH_COLUMNS, ReplayBuffer
from tallyfold.learning.steps import STEP_KEYS
from tallyfold.operators.joins import apply_to_cogroups, apply_with_lookup, join_lookup
from tallyfold.operators.reduction import RowBlocks
from tallyfold.operators.skew import HotKeys
from tallyfold.sources.tables import Table
from tallyfold.workspace import ScratchDirectory, stage

SEGMENT_ROWS = 500_000
TARGET_SYNC_INTERVAL = 200
_GRADIENT_TILE_ROWS = 512


class AgentTraining(NamedTuple):
    """Per-agent DQN training: one Adam update per minibatch, and a target network sync every `sync_every` updates."""

    replay: ReplayBuffer
    rate: float = ADAM_LEARNING_RATE
    discount: float = DISCOUNT
    sync_every: int = TARGET_SYNC_INTERVAL
    layer_sizes: Sequence[int] = LAYER_SIZES

    def run(
        self, transitions_df: DataFrame, stretch_rows: int = SEGMENT_ROWS
    ) -> DataFrame:
        """Train on materialised `number_transitions` output and return each agent's final state (`LEARNER_STATE_SCHEMA`).

        Agents train in parallel, but each agent's updates are sequential. Each job processes one bounded log
        segment and checkpoints the learner, so no task loads a full log and an executor failure only loses one
        segment of work. The segment size, `stretch_rows`, does not affect the result.
        """
        spark = transitions_df.sparkSession
        schema = f"agent_id bigint, {LEARNER_STATE_SCHEMA}"
        state_table = Table(
            spark, f"{ScratchDirectory(spark).path}/learners", schema, ["agent_id"]
        )
        lengths_df = stage(
            transitions_df.groupBy("agent_id").agg(F.max("position").alias("length"))
        )
        joined_df = join_lookup(
            self.replay.stretches(transitions_df, stretch_rows),
            lengths_df,
            ["agent_id"],
        )
        segments_df = stage(
            joined_df.filter(F.col("stretch") * stretch_rows < F.col("length")),
            "stretch",
        )
        for segment in range(
            math.ceil((lengths_df.agg(F.max("length")).first()[0] or 0) / stretch_rows)
        ):
            inputs = segments_df.filter(F.col("stretch") == segment), state_table.read()
            state_table.upsert(
                apply_to_cogroups(
                    *inputs,
                    ["agent_id"],
                    self._train_stretch,
                    schema,
                    keep_unmatched=True,
                )
            )
        return state_table.read()

    def start(self, agent_id: int) -> Learner:
        """Initialise an untrained learner for the agent."""
        online = QNetwork.random(
            self.layer_sizes, create_rng(self.replay.seed, "weights", agent_id)
        )
        return Learner(online, QNetwork(online.sizes, online.parameters.copy()))

    def restore(self, checkpoint: pa.Table, agent_id: int) -> Learner:
        """Restore the learner from a checkpoint, or initialise a new one if the checkpoint is empty."""
        return (
            Learner.from_arrow(checkpoint, np.float32)
            if checkpoint.num_rows
            else self.start(agent_id)
        )

    def learn(
        self, learner: Learner, transitions: pa.Table, batches: np.ndarray
    ) -> None:
        """Apply one update per batch of row indexes. The target network is frozen, so all targets are precomputed."""
        sampled = transitions.select(BATCH_COLUMNS).take(batches.ravel())
        online = learner.online
        outcomes = (
            to_vector(sampled["reward"]),
            to_matrix(sampled["next_obs"]),
            to_vector(sampled["done"]),
        )
        targets = learner.target.targets(*outcomes, self.discount)
        columns = to_matrix(sampled["obs"]), to_vector(sampled["action"]), targets
        gradient = QNetwork(online.sizes, np.empty_like(online.parameters))
        for batch in zip(
            *(column.reshape(*batches.shape, *column.shape[1:]) for column in columns)
        ):
            online.error_gradient(*batch, gradient)
            learner.update(gradient.parameters, self.rate)

    def _train_stretch(self, transitions: pa.Table, checkpoint: pa.Table) -> pa.Table:
        transitions = transitions.sort_by("position")
        learner = self.restore(checkpoint, transitions["agent_id"][0].as_py())
        _, _, batches = self.replay.draw(transitions)
        while len(batches):
            if learner.updates % self.sync_every == 0:
                learner.renew_target()
            batches_before_sync, batches = np.split(
                batches, [self.sync_every - learner.updates % self.sync_every]
            )
            self.learn(learner, transitions, batches_before_sync)
        return pa.table({"agent_id": transitions["agent_id"][:1], **learner.to_arrow()})


def score_with_agent_networks(
    transitions_df: DataFrame, networks_df: DataFrame, discount: float
) -> DataFrame:
    """Compute each transition's `q` and `target` using its agent's networks, and include the agent's `updates`."""

    def score_transitions(transitions: pa.Table, agent_state: pa.Table) -> pa.Table:
        scores = taken_values_and_targets(
            *unpack_networks(agent_state["dqn"][0]), transitions, discount
        )
        key_columns = {name: transitions[name] for name in STEP_KEYS}
        return pa.table(
            {
                **key_columns,
                "updates": pa.repeat(agent_state["updates"][0], transitions.num_rows),
                **scores,
            }
        )

    schema = "agent_id bigint, episode int, step_no int, updates bigint, q double, target double"
    hot_keys = HotKeys(transitions_df, ["agent_id"])
    return apply_with_lookup(
        transitions_df,
        networks_df,
        "agent_id",
        hot_keys,
        STEP_KEYS,
        score_transitions,
        schema,
    )


def compute_mse_and_gradient(
    blocks: RowBlocks, online: QNetwork
) -> tuple[float, np.ndarray]:
    """Compute the mean squared error and its exact gradient over blocks of [observation, action, target] rows."""
    layer_sizes = online.sizes
    parameters = online.parameters

    def compute_partial_sums(_: int, block: np.ndarray) -> np.ndarray:
        network = QNetwork(layer_sizes, parameters)
        gradient = QNetwork(layer_sizes, np.empty_like(parameters))
        sums = np.zeros(2 + len(parameters))
        for tile in np.array_split(block, len(block) // _GRADIENT_TILE_ROWS + 1):
            loss = network.error_gradient(
                tile[:, :-2], tile[:, -2].astype(int), tile[:, -1], gradient
            )
            sums += len(tile) * np.concatenate([[1, loss], gradient.parameters])
        return sums

    sums = blocks.total(compute_partial_sums)
    return float(sums[1] / sums[0]), sums[2:] / sums[0]
