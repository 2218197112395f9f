"""Size estimation, parallelism and partitioning helpers."""

import gc

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

# Parquet is read in whole row groups, which are about this large by default.
_ROW_GROUP_BYTES = 128 * 2**20
# A Python process starts with fewer frozen objects than this, and its imported modules hold far more.
_GC_FREEZE_THRESHOLD = 10_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_vector_length(df: DataFrame, column: str) -> int:
    """Return the length of an arbitrary non-null vector in `column`, or 1 if there are none."""
    sample = df.filter(F.col(column).isNotNull()).select(F.size(column)).first()
    return sample[0] if sample else 1


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def prepare_for_short_tasks() -> None:
    """Exclude imported modules from garbage collection, once per worker. Call this inside a task.

    A worker runs GC after every task, and scanning its modules would take longer than a short task itself.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive work uses every core despite having few input splits."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * _ROW_GROUP_BYTES // 2
        else df
    )


def limit_to_parallelism(df: DataFrame) -> DataFrame:
    """Coalesce to at most the target parallelism, for aggregations that merge one sketch per task."""
    return df.coalesce(get_parallelism(df.sparkSession))


def group_across_tasks(
    df: DataFrame, *keys: str, number: Column | None = None
) -> GroupedData:
    """Repartition and group for an expensive function. AQE would coalesce partitions by size, not compute cost.

    Hash partitioning is uneven with few groups. Pass a sequential group index as `number` to assign them round-robin.
    """
    if number is None:
        return df.repartition(get_parallelism(df.sparkSession), *keys).groupBy(*keys)
    return repartition_round_robin(df, number).groupBy("_task", *keys)


def repartition_round_robin(df: DataFrame, number: Column) -> DataFrame:
    """Partition rows by `number` modulo the target parallelism, adding the partition ID as `_task`."""
    n_tasks = get_parallelism(df.sparkSession)
    return df.withColumn(
        "_task", F.pmod(number, F.lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, F.col("_task"))
