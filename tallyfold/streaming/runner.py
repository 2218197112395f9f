"""Run streaming queries that write micro-batches to tables with exactly-once semantics."""

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.sources.tables import Output
from tallyfold.workspace import cached, session_setting

BatchHandler = Callable[[DataFrame, str], None]

_MIN_STATE_PARTITIONS = 16


def consume(
    stream_df: DataFrame, output: Output, handler: BatchHandler, every: str | None
) -> None:
    """Call `handler(batch_df, label)` for each micro-batch, checkpointing progress in the output directory.

    On restart, Spark replays the uncommitted batch with the same rows and the same label. Any writes
    already committed under that label are skipped.
    """
    _await_termination(_start(stream_df, output, handler, every, "append"))


def consume_backlogs(
    stream_df: DataFrame,
    output: Output,
    handler: BatchHandler,
    every: str | None,
    on_caught_up: Callable[[], None],
) -> None:
    """Like `consume`, but call `on_caught_up()` each time the backlog is drained, which may take several batches."""
    while True:
        consume(stream_df, output, handler, None)
        on_caught_up()
        if not every:
            return
        time.sleep(_interval_to_seconds(stream_df.sparkSession, every))


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    epoch_plus_interval = F.timestamp_micros(F.lit(0)) + F.lit(interval).cast(
        "interval"
    )
    return spark.range(1).select(F.unix_micros(epoch_plus_interval) / 1e6).first()[0]


def consume_aggregate(
    stream_df: DataFrame, output: Output, handler: BatchHandler, every: str | None
) -> None:
    """Like `consume`, but run a stateful aggregation in update mode, passing only changed rows to `handler`."""

    def materialize_and_handle(batch_df: DataFrame, label: str) -> None:
        # The state store only advances when the batch is computed, so materialize it even if the write is skipped.
        with cached(batch_df):
            handler(batch_df, label)

    # Cap state partitions: rows are pre-aggregated before the shuffle, and each partition writes files in every batch.
    spark = stream_df.sparkSession
    config_key = "spark.sql.shuffle.partitions"
    state_partitions = min(
        int(spark.conf.get(config_key)),
        max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS),
    )
    with session_setting(spark, config_key, str(state_partitions)):
        query = _start(stream_df, output, materialize_and_handle, every, "update")
    _await_termination(query)


def _start(
    stream_df: DataFrame,
    output: Output,
    handler: BatchHandler,
    every: str | None,
    mode: str,
) -> StreamingQuery:
    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, f"batch{batch_id}")
        )
        .outputMode(mode)
        .option("checkpointLocation", f"{output.folder}/_progress")
        .trigger(**trigger_options)
        .start()
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_time_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate for the batch's timestamp range so that table scans can skip older files."""
    bounds = batch_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return F.col(column).between(
        *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    )
