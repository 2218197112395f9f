"""Greedy and epsilon-greedy action selection from saved models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.draws import SEED, random_index, uniform
from tallyfold.learning.steps import (
    STEP_KEYS,
    step_ordering,
    deduplicate_steps,
    filter_training_steps,
)
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.running import with_row_numbers
from tallyfold.operators.skew import HotKeys
from tallyfold.plans.agents.q_networks import get_action_count, predict_action_values
from tallyfold.sources.inputs import read_input, read_saved_models

__all__ = ["epsilon_decay_assign", "epsilon_greedy_assign", "greedy_agreement"]

EPSILON = 0.1
_CHOICE_KEYS = ["model_name", *STEP_KEYS]


def _choose(
    df: DataFrame, epsilon: Column, greedy_action: Column, n_actions: Column, seed: int
) -> DataFrame:
    """Add `explored` (true with probability `epsilon`) and `chosen_action` (random if explored, otherwise greedy)."""
    random_action = random_index(n_actions, seed, "action", *_CHOICE_KEYS)
    flagged = df.withColumn(
        "explored", uniform(seed, "explore", *_CHOICE_KEYS) < epsilon
    )
    chosen_action = F.when(F.col("explored"), random_action).otherwise(greedy_action)
    return flagged.withColumn("chosen_action", chosen_action.cast("int"))


def greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum Q-value and all actions tied for it, per saved Q-table and state."""
    states = read_saved_models(spark, data_dir, "q_table").select(
        "model_name", F.posexplode("q_table").alias("state", "values")
    )
    max_q = F.array_max("values")
    n_actions = F.size("values").alias("n_actions")
    best_actions = F.array_compact(
        F.transform("values", lambda value, action: F.when(value == max_q, action))
    )
    return states.select(
        "model_name",
        "state",
        n_actions,
        max_q.alias("best_value"),
        best_actions.alias("best_actions"),
    )


def epsilon_greedy_assign(
    spark: SparkSession, data_dir: str, seed: int = SEED, epsilon: float = EPSILON
) -> DataFrame:
    """Select an action per logged step and saved Q-table. Ties are broken randomly, and test steps never explore."""
    steps = deduplicate_steps(
        read_input(spark, data_dir, "grid_steps").select(*STEP_KEYS, "is_test", "state")
    )
    steps_with_policy = join_lookup(steps, greedy_policy(spark, data_dir), ["state"])
    tie_break = random_index(F.size("best_actions"), seed, "tie", *_CHOICE_KEYS).cast(
        "int"
    )
    step_epsilon = F.when(F.col("is_test"), 0.0).otherwise(epsilon)
    assignments = _choose(
        steps_with_policy,
        step_epsilon,
        F.get("best_actions", tie_break),
        F.col("n_actions"),
        seed,
    )
    return assignments.select(
        *_CHOICE_KEYS, "best_actions", "explored", "chosen_action"
    )


def greedy_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each agent's action was greedy under each saved Q-table, in training and test episodes."""
    steps = deduplicate_steps(read_input(spark, data_dir, "grid_steps"))
    action_counts = steps.groupBy("agent_id", "is_test", "state", "action").count()
    is_greedy = F.array_contains("best_actions", F.col("action"))
    return (
        join_lookup(action_counts, greedy_policy(spark, data_dir), ["state"])
        .groupBy("model_name", "agent_id", "is_test")
        .agg(
            F.sum("count").alias("n_steps"),
            F.sum(F.when(is_greedy, F.col("count")).otherwise(0)).alias("n_greedy"),
        )
        .withColumn("greedy_share", F.col("n_greedy") / F.col("n_steps"))
    )


def epsilon_decay_assign(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    epsilon: float = EPSILON,
    decay: float = 0.000001,
    least_epsilon: float = 0.01,
) -> DataFrame:
    """Select an action per training observation and saved network, decaying each agent's epsilon linearly."""
    log = filter_training_steps(read_input(spark, data_dir, "pole_transitions"))
    observations = deduplicate_steps(
        log.filter(F.col("obs").isNotNull()).select(*STEP_KEYS, "obs")
    )
    numbered = with_row_numbers(
        observations, ["agent_id"], step_ordering(), "call", HotKeys(log, ["agent_id"])
    )
    step_epsilon = F.greatest(
        F.lit(least_epsilon), epsilon - (F.col("call") - 1) * decay
    )
    models = read_saved_models(spark, data_dir, "dqn")
    predictions = predict_action_values(numbered, models).withColumn(
        "epsilon", step_epsilon
    )
    assignments = _choose(
        predictions,
        F.col("epsilon"),
        F.col("best_action"),
        F.lit(get_action_count(models)),
        seed,
    )
    return assignments.select(
        *_CHOICE_KEYS, "epsilon", "best_action", "explored", "chosen_action"
    )
