"""Reduces a DataFrame to a fixed-size array, such as a gradient, for each step of an iterative fit."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_matrix, to_vector
from tallyfold.operators.sizing import prepare_for_short_tasks, get_parallelism

Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]

BLOCK_ROWS = 32_768
# Maximum number of partial results collected to the driver, regardless of the task count.
MAX_COLLECTED = 64
_PARTIAL_SCHEMA = "task int, partial binary"


def reduce_batches(
    df: DataFrame,
    aggregate: Callable[[pa.RecordBatch], np.ndarray],
    combine: Combine = np.add,
    tasks: int | None = None,
) -> np.ndarray | None:
    """Aggregate each Arrow batch and combine the results into a flat array of doubles, or None for empty input.

    Each task combines its own batches. Unless `tasks` is given and at most `MAX_COLLECTED`, a second stage combines
    the partial results. The combine order is fixed, so results are bitwise reproducible.
    """

    def fold(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        prepare_for_short_tasks()
        acc = None
        for array in arrays:
            acc = array if acc is None else combine(acc, array)
        if acc is not None:
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {
                    "task": partition_id,
                    "partial": [np.asarray(acc, np.float64).tobytes()],
                }
            )

    partials = df.mapInArrow(
        lambda batches: fold(aggregate(b) for b in batches if b.num_rows),
        _PARTIAL_SCHEMA,
    )
    if tasks is None or tasks > MAX_COLLECTED:
        repartitioned = partials.repartition(
            F.col("task") % MAX_COLLECTED
        ).sortWithinPartitions("task")
        partials = repartitioned.mapInArrow(
            lambda batches: fold(
                _decode_doubles(blob) for batch in batches for blob in batch["partial"]
            ),
            _PARTIAL_SCHEMA,
        )
    collected = [np.frombuffer(row.partial) for row in partials.collect()]
    return reduce(combine, collected) if collected else None


def _decode_doubles(blob: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(blob.as_buffer())


class RowBlocks:
    """Rows of doubles, packed once into cached matrices to minimise the overhead of later passes.

    The hash of `id_columns` determines a row's block and its position in it. Each block is therefore a random sample
    and is recomputed deterministically after executor loss. Use as a context manager to unpersist on exit.
    """

    def __init__(
        self, df: DataFrame, id_columns: list[Column | str], values: Column, blocks: int
    ):
        def pack_block(group: pa.Table) -> pa.Table:
            matrix = to_matrix(group["values"])[
                np.argsort(to_vector(group["hash"]), kind="stable")
            ]
            return pa.table(
                {
                    "block": group["block"][:1],
                    "width": [matrix.shape[1]],
                    "matrix": [matrix.tobytes()],
                }
            )

        self.blocks = blocks
        self.tasks = min(blocks, get_parallelism(df.sparkSession))
        self.packed = (
            df.select(
                F.xxhash64(*id_columns).alias("hash"),
                values.cast("array<double>").alias("values"),
            )
            .withColumn("block", F.pmod("hash", F.lit(blocks)).cast("int"))
            .repartitionById(self.tasks, F.col("block"))
            .groupBy("block")
            .applyInArrow(pack_block, "block int, width bigint, matrix binary")
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )

    @classmethod
    def across_cores(
        cls, df: DataFrame, id_columns: list[str], values: Column, row_count: int
    ) -> "RowBlocks":
        """Pack `row_count` rows into an equal number of blocks per core, each with up to about `BLOCK_ROWS` rows."""
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return cls(
            df,
            id_columns,
            values,
            num_cores * max(1, math.ceil(row_count / (num_cores * BLOCK_ROWS))),
        )

    def __enter__(self) -> "RowBlocks":
        return self

    def __exit__(self, *exc_info) -> None:
        self.packed.unpersist()

    def total(
        self, aggregate: Callable[[int, np.ndarray], np.ndarray]
    ) -> np.ndarray | None:
        """Sum `aggregate(block_id, matrix)` over all blocks into a flat array, using a single Spark job."""

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                aggregate(block_id, matrix) for block_id, matrix in unpack_blocks(batch)
            )

        return reduce_batches(self.packed, aggregate_batch, tasks=self.tasks)


def unpack_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the block id and matrix of each row in a batch of `RowBlocks.packed`."""
    for block_id, width, blob in zip(
        batch["block"].to_pylist(), batch["width"].to_pylist(), batch["matrix"]
    ):
        yield block_id, _decode_doubles(blob).reshape(-1, width)
