"""Experience replay over a transition log: buffer contents at each step, and minibatch sampling.

Each agent's rows are numbered, so its buffer at any step is a range of positions. The log is processed in
segments (`stretch`) of consecutive positions, each with a copy of the preceding rows still in its buffer.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import (
    to_contiguous_array,
    split_into_lists,
    to_list_array,
    to_vector,
)
from tallyfold.functions.draws import sample_distinct_indexes, random_bits
from tallyfold.functions.numeric import floor_div
from tallyfold.learning.steps import STEP_KEYS, step_ordering, get_complete_transitions
from tallyfold.operators.running import with_row_numbers
from tallyfold.operators.sizing import group_across_tasks
from tallyfold.operators.skew import HotKeys

CAPACITY = 20_000
WARMUP = 200
SAMPLE_INTERVAL = 5
BATCH_SIZE = 32
_BATCH_SEGMENT_ROWS = 65_536
BATCH_COLUMNS = ("obs", "action", "reward", "next_obs", "done")


def number_transitions(log: DataFrame) -> DataFrame:
    """Return the complete training transitions with their 1-based `position` in each agent's log."""
    return with_row_numbers(
        get_complete_transitions(log),
        ["agent_id"],
        step_ordering(),
        "position",
        HotKeys(log, ["agent_id"]),
    )


class ReplayBuffer(NamedTuple):
    """A buffer of the latest `capacity` rows, sampled at intervals of `every` episode steps after `warmup` rows."""

    seed: int
    capacity: int = CAPACITY
    warmup: int = WARMUP
    every: int = SAMPLE_INTERVAL
    batch_size: int = BATCH_SIZE

    def is_drawing(self) -> Column:
        """Return whether a numbered row triggers minibatch sampling."""
        return (F.col("position") > self.warmup) & (F.col("step_no") % self.every == 0)

    def stretches(self, numbered_df: DataFrame, stretch_rows: int) -> DataFrame:
        """Replicate each row to its own segment (`stretch`) and every later segment whose buffer includes it."""
        if self.batch_size > min(self.capacity, self.warmup + 1):
            raise ValueError(
                "the memory must hold a whole batch when the first one is drawn"
            )
        index = F.col("position") - 1
        segment_ids = F.sequence(
            floor_div(index, stretch_rows),
            floor_div(index + self.capacity - 1, stretch_rows),
        )
        bits = random_bits(self.seed, "minibatch", "agent_id", "position")
        replicated_df = numbered_df.withColumns(
            {"bits": bits, "stretch": F.explode(segment_ids)}
        )
        is_original = F.col("stretch") == floor_div(index, stretch_rows)
        return replicated_df.withColumn("draws", is_original & self.is_drawing())

    def draw(self, segment: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the trigger row indexes, buffer sizes and sampled row indexes for a segment sorted by position."""
        trigger_indexes = np.flatnonzero(to_vector(segment["draws"]))
        buffer_sizes = np.minimum(
            to_vector(segment["position"])[trigger_indexes], self.capacity
        )
        offsets = sample_distinct_indexes(
            to_vector(segment["bits"])[trigger_indexes], buffer_sizes, self.batch_size
        )
        return trigger_indexes, buffer_sizes, trigger_indexes[:, None] - offsets

    def minibatches(
        self, numbered_df: DataFrame, stretch_rows: int = _BATCH_SEGMENT_ROWS
    ) -> DataFrame:
        """Return one row per sampling step, with the sampled positions (`picks`) and an array per batch column.

        Samples are gathered within each segment's task, which avoids shuffling a row every time it is sampled.
        """

        def build_minibatches(segment: pa.Table) -> pa.Table:
            segment = segment.sort_by("position")
            trigger_indexes, buffer_sizes, sample_indexes = self.draw(segment)
            lengths = np.full(len(trigger_indexes), self.batch_size)
            samples = segment.take(sample_indexes.ravel())
            return pa.table(
                {
                    **{
                        name: segment[name].take(trigger_indexes)
                        for name in (*STEP_KEYS, "position")
                    },
                    "memory_size": buffer_sizes.astype(np.int32),
                    "picks": to_list_array(
                        to_vector(segment["position"])[sample_indexes]
                    ),
                    **{
                        f"{name}_batch": split_into_lists(
                            to_contiguous_array(samples[name]), lengths
                        )
                        for name in BATCH_COLUMNS
                    },
                }
            )

        column_types = dict(numbered_df.dtypes)
        batch_fields = ", ".join(
            f"{name}_batch array<{column_types[name]}>" for name in BATCH_COLUMNS
        )
        schema = f"""agent_id bigint, episode int, step_no int, position bigint,
            memory_size int, picks array<bigint>, {batch_fields}"""
        segments = self.stretches(numbered_df, stretch_rows)
        return group_across_tasks(segments, "agent_id", "stretch").applyInArrow(
            build_minibatches, schema
        )
