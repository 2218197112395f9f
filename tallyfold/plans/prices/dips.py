"""Detects price dips in the stored ticks, by day and by sliding window.

Ticks are pre-aggregated to the minimum and maximum price per slot (the interval between two window starts), and
windows are built from slots. Shuffle size therefore scales with coins and time range, not with ticks per coin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.numeric import floor_div, is_finite
from tallyfold.functions.prices import DIP_THRESHOLD, dip_pct, is_dip
from tallyfold.functions.times import (
    MICROS_PER_MINUTE,
    to_epoch_micros,
    from_epoch_micros,
    minute_interval,
)
from tallyfold.sources.inputs import read_input

__all__ = [
    "dip_by_coin_day",
    "dip_poll_replay",
    "dip_sliding_windows",
    "dip_threshold_backtest",
]

WINDOW_MINUTES = 15
SLIDE_MINUTES = 5
WINDOW_KEYS = ["coin", "window_start"]


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a non-null timestamp and a finite price."""
    return ticks.filter(F.col("ts").isNotNull() & is_finite("price"))


def aggregate_extremes(
    df: DataFrame, *keys: Column | str, high: str = "peak", low: str = "bottom"
) -> DataFrame:
    """Compute the maximum of `high` as `peak` and the minimum of `low` as `bottom` for each group."""
    return df.groupBy(*keys).agg(F.max(high).alias("peak"), F.min(low).alias("bottom"))


def with_dip_flag(df: DataFrame, threshold: float = DIP_THRESHOLD) -> DataFrame:
    """Add `dip_pct` and `is_dip`, computed from the `peak` and `bottom` columns."""
    return df.withColumn("dip_pct", dip_pct("peak", "bottom")).withColumn(
        "is_dip", is_dip("dip_pct", threshold)
    )


def _slots_per_window(window_minutes: int, slide_minutes: int) -> int:
    if slide_minutes <= 0 or window_minutes <= 0 or window_minutes % slide_minutes:
        raise ValueError("a window must last a positive whole number of slides")
    return window_minutes // slide_minutes


def compute_window_extremes(
    ticks: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    slide_minutes: int = SLIDE_MINUTES,
) -> DataFrame:
    """Compute the maximum and minimum price per coin and sliding window (start inclusive, end exclusive)."""
    slots_per_window = _slots_per_window(window_minutes, slide_minutes)
    slide_micros = slide_minutes * MICROS_PER_MINUTE
    slots = aggregate_extremes(
        ticks,
        "coin",
        floor_div(to_epoch_micros("ts"), slide_micros).alias("slot"),
        high="price",
        low="price",
    )
    first_slot = F.explode(F.sequence(F.col("slot") - (slots_per_window - 1), "slot"))
    windows = aggregate_extremes(slots.withColumn("slot", first_slot), "coin", "slot")
    return windows.select(
        "coin",
        from_epoch_micros(F.col("slot") * slide_micros).alias("window_start"),
        "peak",
        "bottom",
    )


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ticks(read_input(spark, data_dir, "price_ticks"))


def dip_by_coin_day(
    spark: SparkSession, data_dir: str, threshold: float = DIP_THRESHOLD
) -> DataFrame:
    """Flag dips for each coin and calendar day."""
    day = F.col("ts").cast("date").alias("day")
    return with_dip_flag(
        aggregate_extremes(
            _read_ticks(spark, data_dir), "coin", day, high="price", low="price"
        ),
        threshold,
    )


def dip_sliding_windows(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DIP_THRESHOLD,
    window_minutes: int = WINDOW_MINUTES,
    slide_minutes: int = SLIDE_MINUTES,
) -> DataFrame:
    """Flag dips for each coin and non-empty sliding window, including all late-arriving ticks."""
    windows = compute_window_extremes(
        _read_ticks(spark, data_dir), window_minutes, slide_minutes
    )
    window_end = (F.col("window_start") + minute_interval(window_minutes)).alias(
        "window_end"
    )
    return with_dip_flag(
        windows.select(*WINDOW_KEYS, window_end, "peak", "bottom"), threshold
    )


def dip_threshold_backtest(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (2, 5, 10, 20)
) -> DataFrame:
    """Count the sliding windows that would have alerted and find the earliest, per coin and candidate threshold."""
    windows = compute_window_extremes(_read_ticks(spark, data_dir))
    is_alert = is_dip(dip_pct("peak", "bottom"), F.col("threshold"))
    return (
        windows.withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("coin", "threshold")
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if(is_alert).alias("n_alerts"),
            F.min(F.when(is_alert, F.col("window_start"))).alias("first_alert"),
        )
    )


def dip_poll_replay(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DIP_THRESHOLD,
    window_minutes: int = WINDOW_MINUTES,
    slide_minutes: int = SLIDE_MINUTES,
) -> DataFrame:
    """Replay a polling monitor over the tick history to find dips missed because of late-arriving ticks.

    Each poll covers the window ending at the poll time, both bounds inclusive, but sees only ticks received by then.
    """
    slide_micros = slide_minutes * MICROS_PER_MINUTE

    def next_poll_index(time_column: str) -> Column:
        return floor_div(
            to_epoch_micros(time_column) + (slide_micros - 1), slide_micros
        )

    last_poll = floor_div(to_epoch_micros("ts"), slide_micros) + _slots_per_window(
        window_minutes, slide_minutes
    )
    poll_bounds = [
        next_poll_index("ts").alias("first"),
        last_poll.alias("last"),
        next_poll_index("received_at").alias("seen_from"),
    ]
    preaggregated = aggregate_extremes(
        _read_ticks(spark, data_dir), "coin", *poll_bounds, high="price", low="price"
    )

    is_received = F.col("poll") >= F.col("seen_from")
    seen_dip_pct = dip_pct(
        F.max(F.when(is_received, F.col("peak"))),
        F.min(F.when(is_received, F.col("bottom"))),
    )
    polls = (
        preaggregated.withColumn("poll", F.explode(F.sequence("first", "last")))
        .groupBy("coin", "poll")
        .agg(
            seen_dip_pct.alias("seen_dip_pct"),
            dip_pct(F.max("peak"), F.min("bottom")).alias("full_dip_pct"),
        )
    )
    return polls.select(
        "coin",
        from_epoch_micros(F.col("poll") * slide_micros).alias("poll_time"),
        "seen_dip_pct",
        "full_dip_pct",
        (is_dip("full_dip_pct", threshold) & ~is_dip("seen_dip_pct", threshold)).alias(
            "missed"
        ),
    )
