"""Agent behaviour and performance reports: transitions, returns and learning curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.learning.steps import (
    EPISODE_KEYS,
    STEP_KEYS,
    deduplicate_steps,
    with_successors,
)
from tallyfold.operators.running import order_by_counter, with_running_sums
from tallyfold.operators.stacking import union_with_source
from tallyfold.sources.inputs import read_input
from tallyfold.workspace import stage

__all__ = ["episode_returns", "evaluation_returns", "transitions_from_log"]

TASK_LOGS = {"grid": "grid_steps", "pole": "pole_transitions"}


def transitions_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grid step with its next state and next action."""
    steps = with_successors(read_input(spark, data_dir, "grid_steps"))
    return steps.select(
        *STEP_KEYS, "state", "action", "reward", "next_state", "next_action", "done"
    )


def compute_episode_returns(log: DataFrame) -> DataFrame:
    """Return each episode's step count, undiscounted sum of non-null rewards, and whether it finished."""
    return (
        deduplicate_steps(log)
        .groupBy(*EPISODE_KEYS, "is_test")
        .agg(
            F.count("*").alias("n_steps"),
            F.coalesce(F.sum("reward"), F.lit(0.0)).alias("total_reward"),
            F.bool_or("done").alias("finished"),
        )
    )


def episode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return of every training and test episode of the grid and pole tasks."""
    returns = {
        task: compute_episode_returns(read_input(spark, data_dir, table))
        for task, table in TASK_LOGS.items()
    }
    return union_with_source(returns, "task")


def evaluation_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's learning curve: mean test return by number of preceding training episodes."""
    agent_keys = ["task", "agent_id"]
    increments = {"checkpoint": (~F.col("is_test")).cast("int")}
    return (
        with_running_sums(
            stage(episode_returns(spark, data_dir)),
            agent_keys,
            order_by_counter("episode"),
            increments,
        )
        .filter(F.col("is_test"))
        .groupBy(*agent_keys, "checkpoint")
        .agg(
            F.count("*").alias("n_episodes"), F.avg("total_reward").alias("mean_return")
        )
    )
