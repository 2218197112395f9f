"""Backfills price history from a feed into a table."""

import json
import math
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.sizing import get_parallelism
from tallyfold.sources.price_feed import (
    FORMAT_NAME,
    RETRIES,
    RETRY_WAIT_SECONDS,
    SLICE_MINUTES,
    TICK_SCHEMA,
    Transport,
    register_price_feed,
)
from tallyfold.sources.tables import Output, make_write_label
from tallyfold.workspace import stage

COINS_PER_GROUP = 10_000
_MILLISECOND = timedelta(milliseconds=1)


def _iter_coin_groups(
    coins: DataFrame, group_size: int
) -> Iterator[dict[str, float | None]]:
    """Yield hash-partitioned groups of about `group_size` coins, mapping each coin to its slice length override."""
    override = (
        F.col("slice_minutes") if "slice_minutes" in coins.columns else F.lit(None)
    )
    coins = stage(
        coins.filter(F.col("coin").isNotNull())
        .groupBy("coin")
        .agg(F.min(override.cast("double")).alias("own"))
    )
    num_groups = math.ceil(coins.count() / group_size)
    for group_id in range(num_groups):
        yield dict(
            coins.filter(
                F.pmod(F.xxhash64("coin"), F.lit(num_groups)) == group_id
            ).collect()
        )


def backfill_history(
    spark: SparkSession,
    transport: Transport,
    coins: DataFrame,
    start: datetime,
    end: datetime,
    output_dir: str | None = None,
    slice_minutes: float = SLICE_MINUTES,
    slices_per_write: int = 32,
    coins_per_group: int = COINS_PER_GROUP,
    retries: int = RETRIES,
    retry_wait_seconds: float = RETRY_WAIT_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch the coins' ticks from `start` to `end` (UTC, inclusive) into the `history` table and return it.

    `coins` has a `coin` column and an optional `slice_minutes` column to set shorter slices for high-volume coins.
    Coins are processed in groups of about `coins_per_group`, and each group's time range is written in batches of
    `slices_per_write` slices. The job fails if a slice cannot be fetched, and a rerun resumes after the last
    committed batch. Existing ticks are never appended again, even if the rerun uses different coins, times or
    slices. `tasks` limits the number of concurrent requests to the feed.
    """
    register_price_feed(spark, transport)
    history = Output(spark, output_dir).table("history", TICK_SCHEMA)
    batch_duration = timedelta(minutes=slice_minutes * slices_per_write)
    options = {
        "retries": retries,
        "retry_wait_seconds": retry_wait_seconds,
        "tasks": tasks or get_parallelism(spark),
    }

    for group in _iter_coin_groups(coins, coins_per_group):
        coins_json = json.dumps(sorted(group))
        overrides_json = json.dumps(
            {coin: minutes for coin, minutes in group.items() if minutes}
        )
        for batch_index in range((end - start) // batch_duration + 1):
            batch_start = start + batch_index * batch_duration
            batch_end = batch_start + min(
                batch_duration - _MILLISECOND, end - batch_start
            )
            bounds = [
                ts.isoformat(timespec="milliseconds") for ts in (batch_start, batch_end)
            ]
            label = make_write_label(coins_json, bounds)
            if history.has(label):
                continue
            fetched = spark.read.format(FORMAT_NAME).load(
                coins=coins_json,
                start=bounds[0],
                end=bounds[1],
                slice_minutes=slice_minutes,
                busy_coins=overrides_json,
                **options,
            )
            existing = history.read().filter(
                F.col("ts").between(*(F.lit(b).cast("timestamp_ntz") for b in bounds))
            )
            history.append(fetched.join(existing, fetched.columns, "left_anti"), label)
    return history.read()
