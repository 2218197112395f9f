"""Trains Q-tables on the logged steps of the grid task.

Every job takes the Q-table `shape` as (number of states, number of actions). Both are zero-indexed in the log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.learning.steps import get_learnable_transitions, filter_training_steps
from tallyfold.learning.tabular import (
    DISCOUNT,
    STRETCH_STEPS,
    UpdateRule,
    QTableShape,
    train_sequentially,
)
from tallyfold.learning.tabular_batch import fit_pooled_q_table, fit_replay_q_tables
from tallyfold.operators.joins import join_group_aggregates
from tallyfold.operators.scoring import cross_join_models
from tallyfold.operators.skew import HotKeys
from tallyfold.results import create_df_from_rows
from tallyfold.sources.inputs import read_input, read_saved_models
from tallyfold.sources.tables import Output, Table
from tallyfold.workspace import stage

__all__ = [
    "q_learning_pooled_fit",
    "q_learning_resume",
    "q_learning_train",
    "sarsa_pooled_fit",
    "sarsa_train",
    "td_replay_sweeps",
]

LEARNING_RATE = 0.1
LEARNER_KEYS = ["model_name", "agent_id"]
_GREEDY_TOLERANCE = 1e-9
_MIN_EPISODE = -(2**31)


def train_agents(
    log: DataFrame, rule: UpdateRule, stretch_steps: int = STRETCH_STEPS
) -> DataFrame:
    """Train a zero-initialised Q-table per agent and return `q`, `visits` and `is_greedy` per state and action."""
    log = filter_training_steps(log)
    n_actions = rule.shape.actions
    initial_tables = (
        log.select("agent_id")
        .distinct()
        .withColumn("q", F.array_repeat(F.lit(0.0), rule.shape.pairs))
    )
    tables = train_sequentially(
        get_learnable_transitions(log),
        initial_tables,
        ["agent_id"],
        rule,
        HotKeys(log, ["agent_id"], stretch_steps),
    )
    is_greedy = F.transform(
        "q",
        lambda q, i: q
        >= F.array_max(F.slice("q", i - i % n_actions + 1, n_actions))
        - _GREEDY_TOLERANCE,
    )
    return rule.shape.spelled_out(
        tables.withColumn("is_greedy", is_greedy),
        ["agent_id"],
        "q",
        "visits",
        "is_greedy",
    )


def q_learning_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = LEARNING_RATE,
    discount: float = DISCOUNT,
    shape: tuple[int, int] = QTableShape(),
) -> DataFrame:
    """Train each agent's Q-table with Q-learning (off-policy), write the result to `q_tables` and return it."""
    rule = UpdateRule("q_learning", rate, discount, QTableShape(*shape))
    return Output(spark, output_dir).replace(
        "q_tables", train_agents(read_input(spark, data_dir, "grid_steps"), rule)
    )


def sarsa_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = LEARNING_RATE,
    discount: float = DISCOUNT,
    shape: tuple[int, int] = QTableShape(),
) -> DataFrame:
    """Train each agent's Q-table with SARSA (on-policy), write the result to `q_tables` and return it."""
    rule = UpdateRule("sarsa", rate, discount, QTableShape(*shape))
    return Output(spark, output_dir).replace(
        "q_tables", train_agents(read_input(spark, data_dir, "grid_steps"), rule)
    )


def restore_q_tables(
    spark: SparkSession, data_dir: str, shape: QTableShape = QTableShape()
) -> DataFrame:
    """Load saved Q-tables as `model_name` and flattened `q`. Raise ValueError on a shape mismatch or null values."""
    models = read_saved_models(spark, data_dir, "q_table")
    has_all_actions = F.forall(
        "q_table", lambda values: F.size(F.array_compact(values)) == shape.actions
    )
    is_valid = (
        (F.size("q_table") == shape.states)
        & (F.size(F.flatten("q_table")) == shape.pairs)
        & has_all_actions
    )
    invalid_model = (
        models.filter(~F.coalesce(is_valid, F.lit(False))).select("model_name").first()
    )
    if invalid_model:
        raise ValueError(
            f"the saved table {invalid_model.model_name} is not {shape.states} x {shape.actions}"
        )
    return models.select("model_name", F.flatten("q_table").alias("q"))


def resume_training(
    learners: Table,
    log: DataFrame,
    target_episodes: DataFrame,
    rule: UpdateRule,
    hot_keys: HotKeys,
) -> None:
    """Train each stored learner on the episodes after `last_episode` through its agent's `goal`, in one upsert.

    The Q-table and progress are committed together, so an interrupted run never applies a step twice.
    """
    next_episode = F.coalesce(
        F.col("last_episode").cast("bigint") + 1, F.lit(_MIN_EPISODE)
    )
    restored = learners.read().withColumn("next_episode", next_episode)
    pending_learners = restored.join(target_episodes, "agent_id").filter(
        F.col("next_episode") <= F.col("goal")
    )
    episode_ranges = stage(
        pending_learners.select(*LEARNER_KEYS, "next_episode", "goal")
    )
    in_range = F.col("episode").between(F.col("next_episode"), F.col("goal"))

    # Filter the log to the episodes that any learner needs before matching steps with their successors.
    agent_ranges = episode_ranges.groupBy("agent_id", "goal").agg(
        F.min("next_episode").alias("next_episode")
    )
    pending_steps = (
        join_group_aggregates(log, agent_ranges, ["agent_id"])
        .filter(in_range)
        .select(log.columns)
    )
    transitions = join_group_aggregates(
        get_learnable_transitions(pending_steps), episode_ranges, ["agent_id"]
    ).filter(in_range)
    trained = train_sequentially(
        transitions, pending_learners, LEARNER_KEYS, rule, hot_keys
    ).join(target_episodes, "agent_id")
    learners.upsert(
        trained.select(*LEARNER_KEYS, F.col("goal").alias("last_episode"), "q")
    )


def q_learning_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = LEARNING_RATE,
    discount: float = DISCOUNT,
    saves: int = 2,
    shape: tuple[int, int] = QTableShape(),
) -> DataFrame:
    """Resume Q-learning from each saved Q-table for every agent, checkpointing to `learners`.

    Each agent's episodes are processed in `saves` chunks, each starting from the previous checkpoint. A rerun
    with the same output directory processes only the episodes after the last checkpoint, including new ones.
    """
    log = filter_training_steps(read_input(spark, data_dir, "grid_steps"))
    schema = "model_name string, agent_id bigint, last_episode int, q array<double>"
    learners = Output(spark, output_dir).table("learners", schema, LEARNER_KEYS)
    agents = stage(
        log.groupBy("agent_id").agg(
            F.min("episode").alias("first"), F.max("episode").alias("last")
        )
    )

    shape = QTableShape(*shape)
    saved_tables = restore_q_tables(spark, data_dir, shape)
    initial_tables = cross_join_models(
        agents.select("agent_id"), saved_tables, F.lit(8 * shape.pairs)
    )
    new_learners = initial_tables.join(learners.read(), LEARNER_KEYS, "left_anti")
    learners.upsert(
        new_learners.select(
            *LEARNER_KEYS, F.lit(None).cast("int").alias("last_episode"), "q"
        )
    )

    rule = UpdateRule("q_learning", rate, discount, shape)
    hot_keys = HotKeys(log, ["agent_id"], STRETCH_STEPS)
    for remaining_saves in reversed(range(saves)):
        target_episode = F.col("last") - F.ceil(
            (F.col("last").cast("bigint") - F.col("first")) * remaining_saves / saves
        )
        resume_training(
            learners,
            log,
            agents.select("agent_id", target_episode.cast("int").alias("goal")),
            rule,
            hot_keys,
        )
    return shape.spelled_out(learners.read(), LEARNER_KEYS, "q")


def td_replay_sweeps(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.01,
    discount: float = DISCOUNT,
    sweeps: int = 5,
    shape: tuple[int, int] = QTableShape(),
) -> DataFrame:
    """Replay each agent's log in batch sweeps with Q-learning and SARSA, returning only the updated Q-values."""
    log = filter_training_steps(read_input(spark, data_dir, "grid_steps"))
    shape = QTableShape(*shape)
    tables = fit_replay_q_tables(
        get_learnable_transitions(log),
        rate,
        discount,
        sweeps,
        HotKeys(log, ["agent_id"]),
        shape,
    )
    return (
        shape.spelled_out(tables, ["rule", "agent_id"], "q", "taught")
        .filter("taught")
        .drop("taught")
    )


def _fit_pooled_q_table(
    output: Output, data_dir: str, rule: str, discount: float, shape: QTableShape
) -> DataFrame:
    q, visits = fit_pooled_q_table(
        get_learnable_transitions(read_input(output.spark, data_dir, "grid_steps")),
        rule,
        discount,
        shape,
    )
    row = (
        f"pooled_{rule}",
        *(values.reshape(shape).tolist() for values in (q, visits)),
    )
    schema = (
        "model_name string, q_table array<array<double>>, visits array<array<bigint>>"
    )
    saved_model = output.replace(
        "model", create_df_from_rows(output.spark, [row], schema)
    )
    flattened = saved_model.select(
        F.flatten("q_table").alias("q"), F.flatten("visits").alias("visits")
    )
    return shape.spelled_out(flattened, [], "q", "visits")


def q_learning_pooled_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount: float = DISCOUNT,
    shape: tuple[int, int] = QTableShape(),
) -> DataFrame:
    """Fit one Q-learning table to convergence on all agents' logs and write it to `model` in saved-model format."""
    return _fit_pooled_q_table(
        Output(spark, output_dir), data_dir, "q_learning", discount, QTableShape(*shape)
    )


def sarsa_pooled_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount: float = DISCOUNT,
    shape: tuple[int, int] = QTableShape(),
) -> DataFrame:
    """Fit one Q-table to convergence for the agents' behaviour policy, exploration included, and write it to `model`."""
    return _fit_pooled_q_table(
        Output(spark, output_dir), data_dir, "sarsa", discount, QTableShape(*shape)
    )
