"""Streaming jobs over agent step logs that tolerate out-of-order and duplicate delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.learning.replay import CAPACITY, WARMUP
from tallyfold.learning.steps import (
    EPISODE_KEYS,
    RUN_BITS,
    STEP_KEYS,
    step_ordering,
    get_complete_transitions,
    deduplicate_steps,
)
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.running import with_row_numbers
from tallyfold.operators.skew import HotKeys
from tallyfold.sources.inputs import stream_input
from tallyfold.sources.tables import Output
from tallyfold.streaming.runner import consume
from tallyfold.workspace import cached

__all__ = ["episode_returns_stream", "replay_memory_stream"]

_RETURNS_SCHEMA = "agent_id bigint, episode int, n_steps int, total_reward double"


def get_complete_episodes(steps_df: DataFrame) -> DataFrame:
    """Return the length and total reward of episodes with no missing steps up to their first terminal step.

    `steps_df` must already be deduplicated.
    """
    step_no = F.col("step_no")
    run_window = Window.partitionBy(*EPISODE_KEYS, "run")
    run_totals_df = (
        steps_df.withColumn("run", F.shiftright(step_no, RUN_BITS))
        .withColumn("end", F.min(F.when(F.col("done"), step_no)).over(run_window))
        .filter(F.col("end").isNull() | (step_no <= F.col("end")))
        .groupBy(*EPISODE_KEYS, "run")
        .agg(
            F.min("end").alias("end"),
            F.count("*").alias("count"),
            F.sum("reward").alias("reward"),
        )
    )
    return (
        run_totals_df.withColumn(
            "n_steps", F.min("end").over(Window.partitionBy(EPISODE_KEYS))
        )
        .filter(F.col("run") <= F.shiftright("n_steps", RUN_BITS))
        .groupBy(*EPISODE_KEYS, "n_steps")
        .agg(
            F.sum("count").alias("count"),
            F.coalesce(F.sum("reward"), F.lit(0.0)).alias("total_reward"),
        )
        .filter(F.col("count") == F.col("n_steps"))
        .drop("count")
    )


def episode_returns_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each gridworld episode to `returns` exactly once, in the batch that delivers its last missing step.

    The `open_steps` table buffers steps for incomplete episodes only.
    """
    stream_df = stream_input(spark, data_dir, "grid_steps", files_per_batch).select(
        *STEP_KEYS, "reward", "done"
    )
    output = Output(spark, output_dir)
    returns_table = output.table("returns", _RETURNS_SCHEMA, bucket_by=EPISODE_KEYS)
    open_steps_table = output.table(
        "open_steps", stream_df.schema, STEP_KEYS, bucket_by=EPISODE_KEYS
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with (
            cached(open_steps_table.matching(batch_df, EPISODE_KEYS)) as buffered_df,
            cached(returns_table.matching(batch_df, EPISODE_KEYS)) as emitted_df,
            cached(deduplicate_steps(batch_df.unionByName(buffered_df))) as steps_df,
            cached(
                get_complete_episodes(steps_df).join(
                    emitted_df, EPISODE_KEYS, "left_anti"
                )
            ) as completed_df,
        ):
            returns_table.append(completed_df, label)
            closed_df = emitted_df.unionByName(completed_df).select(EPISODE_KEYS)
            open_df = join_lookup(steps_df, closed_df, EPISODE_KEYS, "left_anti")
            open_steps_table.upsert(
                open_df,
                label,
                removed=join_lookup(buffered_df, closed_df, EPISODE_KEYS, "left_semi"),
            )

    consume(stream_df, output, process_batch, every)
    return returns_table.read()


def replay_memory_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: int = CAPACITY,
    warmup: int = WARMUP,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each agent's latest `capacity` transitions in `memory` and return them with their `slot`.

    Each batch writes only inserts and evictions. An agent's replay memory is `ready` once it exceeds `warmup` rows.
    """
    transitions_df = stream_input(spark, data_dir, "pole_transitions", files_per_batch)
    output = Output(spark, output_dir)
    memory_table = output.table(
        "memory",
        transitions_df.drop("is_test").schema,
        STEP_KEYS,
        bucket_by=["agent_id"],
    )

    def update_replay_memory(batch_df: DataFrame, label: str) -> None:
        with cached(get_complete_transitions(batch_df)) as incoming_df:
            existing_keys_df = memory_table.matching(incoming_df, ["agent_id"]).select(
                STEP_KEYS
            )
            new_df = incoming_df.join(existing_keys_df, STEP_KEYS, "left_anti")
            steps_df = existing_keys_df.union(new_df.select(STEP_KEYS))
            hot_keys = HotKeys(incoming_df, ["agent_id"])
            ranked_df = with_row_numbers(
                steps_df, ["agent_id"], step_ordering().reversed(), "age", hot_keys
            )
            evicted_df = ranked_df.filter(F.col("age") > capacity)
            memory_table.upsert(
                new_df.join(evicted_df, STEP_KEYS, "left_anti"),
                label,
                removed=evicted_df,
            )

    consume(transitions_df, output, update_replay_memory, every)
    # Each window partition has at most `capacity` rows.
    agent_window = Window.partitionBy("agent_id")
    slot = F.row_number().over(agent_window.orderBy("episode", "step_no")).alias("slot")
    is_ready = (F.count("*").over(agent_window) > warmup).alias("ready")
    return memory_table.read().select(
        *STEP_KEYS, slot, "obs", "action", "reward", "next_obs", "done", is_ready
    )
