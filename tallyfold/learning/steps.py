"""Deduplicate agent step logs and extract training transitions.

Rows with the same agent, episode and step number are duplicates. Steps may be missing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.running import Ordering

EPISODE_KEYS = ["agent_id", "episode"]
STEP_KEYS = [*EPISODE_KEYS, "step_no"]
# Process episodes in buckets of 2 ** RUN_BITS steps to bound partition size, even for a very long episode.
RUN_BITS = 14


def step_ordering() -> Ordering:
    """Return the ordering of an agent's log: by episode, then step number."""
    bucket = F.shiftleft(F.col("episode").cast("bigint"), 32) + F.shiftright(
        "step_no", RUN_BITS
    )
    return Ordering(["episode", "step_no"], [F.shiftright("episode", 12), bucket])


def deduplicate_steps(log: DataFrame) -> DataFrame:
    """Keep one row per agent, episode and step number."""
    return log.dropDuplicates(STEP_KEYS)


def filter_training_steps(log: DataFrame) -> DataFrame:
    """Exclude steps from test episodes."""
    return log.filter(~F.col("is_test"))


def with_successors(log: DataFrame) -> DataFrame:
    """Deduplicate steps and add `next_state` and `next_action` from the next step in the same episode.

    Both are null if the step is terminal or the next step is missing; steps are never linked across a gap.
    """
    step_no = F.col("step_no").cast("bigint")
    bucket = F.shiftright(step_no, RUN_BITS)
    previous_bucket = F.shiftright(step_no - 1, RUN_BITS)
    # Replicate each bucket's first step to the previous bucket, whose last step needs it for `lead`.
    buckets = F.when(bucket == previous_bucket, F.array(bucket)).otherwise(
        F.array(bucket, previous_bucket)
    )
    window = Window.partitionBy(*EPISODE_KEYS, "run").orderBy("step_no")
    has_successor = ~F.col("done") & (F.lead("step_no").over(window) == step_no + 1)
    next_columns = {
        f"next_{name}": F.when(has_successor, F.lead(name).over(window))
        for name in ("state", "action")
    }
    steps = (
        deduplicate_steps(log)
        .withColumn("run", F.explode(buckets))
        .withColumns(next_columns)
    )
    return steps.filter(F.col("run") == bucket).drop("run")


def get_learnable_transitions(log: DataFrame) -> DataFrame:
    """Return the training steps that have a non-null reward and either are terminal or have a successor."""
    steps = with_successors(filter_training_steps(log))
    is_learnable = F.col("reward").isNotNull() & (
        F.col("done") | F.col("next_state").isNotNull()
    )
    return steps.filter(is_learnable).select(
        *STEP_KEYS, "state", "action", "reward", "next_state", "next_action"
    )


def has_observations() -> Column:
    """Return whether both `obs` and `next_obs` are non-null."""
    return F.col("obs").isNotNull() & F.col("next_obs").isNotNull()


def get_complete_transitions(log: DataFrame) -> DataFrame:
    """Return the deduplicated training transitions that have both observations."""
    return deduplicate_steps(
        filter_training_steps(log).filter(has_observations())
    ).drop("is_test")
