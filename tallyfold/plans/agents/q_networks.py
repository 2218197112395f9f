"""Scores and trains deep Q-networks on the logged transitions of the pole task."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_matrix
from tallyfold.functions.draws import SEED
from tallyfold.learning.deep_q import (
    TARGET_SYNC_INTERVAL,
    AgentTraining,
    compute_mse_and_gradient,
    score_with_agent_networks,
)
from tallyfold.learning.parallel_q import ParallelTraining
from tallyfold.learning.q_network import (
    ADAM_LEARNING_RATE,
    DISCOUNT,
    LAYER_SIZES,
    LEARNER_STATE_SCHEMA,
    Learner,
    QNetwork,
    apply_networks,
    unpack_networks,
    taken_values_and_targets,
)
from tallyfold.learning.replay import (
    BATCH_SIZE,
    CAPACITY,
    SAMPLE_INTERVAL,
    WARMUP,
    ReplayBuffer,
    number_transitions,
)
from tallyfold.learning.steps import (
    STEP_KEYS,
    get_complete_transitions,
    deduplicate_steps,
    has_observations,
    filter_training_steps,
)
from tallyfold.operators.reduction import RowBlocks
from tallyfold.results import create_df_from_columns, create_df_from_rows
from tallyfold.sources.inputs import read_input, read_saved_models
from tallyfold.sources.schemas import INPUT_SCHEMAS
from tallyfold.sources.tables import (
    Output,
    Table,
    compute_fingerprint,
    make_write_label,
)
from tallyfold.workspace import stage

__all__ = [
    "dqn_pooled_finetune",
    "dqn_td_loss",
    "dqn_train",
    "dqn_train_parallel",
    "q_network_score",
    "replay_minibatches",
]

_CHECKPOINT_SCHEMA = (
    f"run string, model_name string, loss double, {LEARNER_STATE_SCHEMA}"
)


def get_action_count(models: DataFrame) -> int:
    """Return the number of actions in the saved networks' output layer, which must be the same for all."""
    n_actions = F.size(F.try_element_at("dqn.online", F.lit(-1))["bias"])
    min_actions, max_actions = models.agg(F.min(n_actions), F.max(n_actions)).first()
    if min_actions != max_actions:
        raise ValueError(
            f"the saved networks have from {min_actions} to {max_actions} actions"
        )
    return max_actions or LAYER_SIZES[-1]


def predict_action_values(steps: DataFrame, models: DataFrame) -> DataFrame:
    """Replace `obs` with each model's Q-values (`q0`, `q1`, ...) and `best_action` (lowest index on ties)."""
    q_columns = [f"q{action}" for action in range(get_action_count(models))]

    def predict_batch(
        online: QNetwork, _: QNetwork, batch: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        q_values = online.values(to_matrix(batch["obs"]))
        return {
            **dict(zip(q_columns, q_values.T)),
            "best_action": q_values.argmax(axis=1).astype(np.int32),
        }

    schema = ", ".join([*(f"{name} double" for name in q_columns), "best_action int"])
    return apply_networks(
        steps, steps.drop("obs").columns, models, predict_batch, schema
    )


def _compute_values_and_targets(
    transitions: DataFrame,
    passthrough_columns: list[str],
    models: DataFrame,
    discount: float,
) -> DataFrame:
    score_batch = partial(taken_values_and_targets, discount=discount)
    return apply_networks(
        transitions, passthrough_columns, models, score_batch, "q double, target double"
    )


def q_network_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Q-values and greedy action for every logged observation under every saved network."""
    observations = read_input(spark, data_dir, "pole_transitions").filter(
        F.col("obs").isNotNull()
    )
    return predict_action_values(
        deduplicate_steps(observations.select(*STEP_KEYS, "obs")),
        read_saved_models(spark, data_dir, "dqn"),
    )


def dqn_td_loss(
    spark: SparkSession, data_dir: str, discount: float = DISCOUNT
) -> DataFrame:
    """Compute each saved network's mean squared temporal-difference error on each agent's training transitions."""
    transitions = get_complete_transitions(
        read_input(spark, data_dir, "pole_transitions")
    )
    td_error = F.col("q") - F.col("target")
    return (
        _compute_values_and_targets(
            transitions,
            ["agent_id"],
            read_saved_models(spark, data_dir, "dqn"),
            discount,
        )
        .groupBy("model_name", "agent_id")
        .agg(
            F.count("*").alias("n_transitions"),
            F.avg(td_error * td_error).alias("loss"),
        )
    )


def replay_minibatches(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    capacity: int = CAPACITY,
    warmup: int = WARMUP,
    every: int = SAMPLE_INTERVAL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the minibatches sampled from each agent's replay buffer, the same ones that `dqn_train` uses."""
    numbered = number_transitions(read_input(spark, data_dir, "pole_transitions"))
    return ReplayBuffer(seed, capacity, warmup, every, batch_size).minibatches(numbered)


def dqn_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    rate: float = ADAM_LEARNING_RATE,
    discount: float = DISCOUNT,
    sync_every: int = TARGET_SYNC_INTERVAL,
    layer_sizes: Sequence[int] = LAYER_SIZES,
    capacity: int = CAPACITY,
    warmup: int = WARMUP,
    every: int = SAMPLE_INTERVAL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Train one network per agent and return each transition's Q-value and TD target under the saved network.

    Writes every agent's online and target weights to `networks`, and training rows with a missing observation
    to `incomplete_transitions`. `layer_sizes` starts with the observation dimension and ends with the
    number of actions. Each agent's updates run sequentially; `dqn_train_parallel` parallelises them.
    """
    trainer = AgentTraining(
        ReplayBuffer(seed, capacity, warmup, every, batch_size),
        rate,
        discount,
        sync_every,
        layer_sizes,
    )
    return _train_and_score(Output(spark, output_dir), data_dir, trainer.run, discount)


def dqn_train_parallel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    rate: float = ADAM_LEARNING_RATE,
    discount: float = DISCOUNT,
    sync_every: int = TARGET_SYNC_INTERVAL,
    max_rounds: int = 10,
    obs_width: int = LAYER_SIZES[0],
    hidden_sizes: Sequence[int] = LAYER_SIZES[1:-1],
    n_actions: int = LAYER_SIZES[-1],
    capacity: int = CAPACITY,
    warmup: int = WARMUP,
    every: int = SAMPLE_INTERVAL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Like `dqn_train`, but run each agent's updates in parallel passes, averaged in at most `max_rounds` rounds.

    The minibatches are the same, and no pass makes more than `sync_every` updates against one target network.
    """
    replay = ReplayBuffer(seed, capacity, warmup, every, batch_size)
    layer_sizes = (obs_width, *hidden_sizes, n_actions)
    trainer = ParallelTraining(
        AgentTraining(replay, rate, discount, sync_every, layer_sizes), max_rounds
    )
    return _train_and_score(Output(spark, output_dir), data_dir, trainer.run, discount)


def _train_and_score(
    output: Output,
    data_dir: str,
    train: Callable[[DataFrame], DataFrame],
    discount: float,
) -> DataFrame:
    log = read_input(output.spark, data_dir, "pole_transitions")
    output.replace(
        "incomplete_transitions", filter_training_steps(log).filter(~has_observations())
    )
    numbered = stage(number_transitions(log))
    return score_with_agent_networks(
        numbered, output.replace("networks", train(numbered).drop("moments")), discount
    )


def _finetune(
    model: DataFrame,
    blocks: RowBlocks,
    checkpoints: Table,
    run_id: str,
    updates: int,
    rate: float,
) -> None:
    """Resume from the run's latest checkpoint, if any, appending a checkpoint and loss for each new update count."""
    latest = (
        checkpoints.read()
        .filter(F.col("run") == run_id)
        .orderBy(F.desc("updates"))
        .limit(1)
        .toArrow()
    )
    base_model = model.toArrow()
    learner = (
        Learner.from_arrow(latest)
        if latest.num_rows
        else Learner(*unpack_networks(base_model["dqn"][0]))
    )
    while learner.updates <= updates:
        loss, gradient = compute_mse_and_gradient(blocks, learner.online)
        columns = [
            [run_id],
            base_model["model_name"].to_pylist(),
            [loss],
            *learner.to_arrow().values(),
        ]
        checkpoints.append(
            create_df_from_columns(model.sparkSession, columns, _CHECKPOINT_SCHEMA),
            f"{run_id}_{learner.updates}",
        )
        learner.update(gradient, rate)


def dqn_pooled_finetune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    updates: int = 10,
    rate: float = ADAM_LEARNING_RATE,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Fine-tune each saved network on all agents' transitions and return its loss after every update.

    Each update computes the full-batch gradient in one pass. The target network is frozen, so targets are computed
    once. Weights and optimiser state are written to `checkpoints`, from which a rerun on the same data resumes.
    The final networks are written to `models` using the `saved_models` schema.
    """
    output = Output(spark, output_dir)
    checkpoints = output.table("checkpoints", _CHECKPOINT_SCHEMA)
    models = read_saved_models(spark, data_dir, "dqn")
    log = read_input(spark, data_dir, "pole_transitions")
    transitions = get_complete_transitions(log)
    n_rows, checksum = compute_fingerprint(
        filter_training_steps(log).filter(has_observations())
    )

    run_ids = []
    for name, weights_hash in (
        models.select("model_name", F.xxhash64("dqn")).collect() if n_rows else []
    ):
        run_ids.append(
            make_write_label(name, weights_hash, n_rows, checksum, rate, discount)
        )
        model = models.filter(F.col("model_name") == name)
        training_df = _compute_values_and_targets(
            transitions, [*STEP_KEYS, "obs", "action"], model, discount
        )
        row_vector = F.concat(
            F.col("obs").cast("array<double>"), F.array("action", "target")
        )
        with RowBlocks.across_cores(
            training_df, STEP_KEYS, row_vector, n_rows
        ) as blocks:
            _finetune(model, blocks, checkpoints, run_ids[-1], updates, rate)

    history = checkpoints.read().filter(
        F.col("run").isin(run_ids) & (F.col("updates") <= updates)
    )
    final_models = history.filter(F.col("updates") == updates).select(
        "model_name", "dqn"
    )
    empty_models = create_df_from_rows(spark, [], INPUT_SCHEMAS["saved_models"])
    output.replace(
        "models", empty_models.unionByName(final_models, allowMissingColumns=True)
    )
    return history.select("model_name", F.col("updates").cast("int"), "loss")
