"""Streaming jobs that build price history and detect dips from feed responses and ticks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.prices import DIP_THRESHOLD, alert_message
from tallyfold.functions.times import minute_interval
from tallyfold.plans.prices.dips import (
    WINDOW_KEYS,
    WINDOW_MINUTES,
    aggregate_extremes,
    filter_valid_ticks,
    compute_window_extremes,
    with_dip_flag,
)
from tallyfold.plans.prices.polls import (
    RESPONSE_KEYS,
    validate_responses,
    filter_invalid_responses,
    filter_valid_responses,
    extract_ticks,
    detect_response_dips,
)
from tallyfold.sources.inputs import stream_input
from tallyfold.sources.tables import Output
from tallyfold.streaming.runner import (
    consume,
    consume_backlogs,
    build_time_range_filter,
)
from tallyfold.workspace import cached

__all__ = [
    "dip_alert_stream",
    "dip_closed_windows_stream",
    "price_dip_monitor",
    "price_history_upsert",
]

WATERMARK_DELAY_MINUTES = 10
_TICK_KEYS = ["coin", "ts"]
_WINDOW_SCHEMA = "coin string, window_start timestamp_ntz, peak double, bottom double"
_DIP_CHECK_SCHEMA = """coin string, polled_at timestamp_ntz, attempt int,
    peak double, bottom double, dip_pct double, is_dip boolean"""
_HISTORY_SCHEMA = """coin string, ts timestamp_ntz, price double,
    first_polled_at timestamp_ntz, last_polled_at timestamp_ntz, attempt int, entry_no int"""


def price_dip_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DIP_THRESHOLD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append dip check results for valid responses to `verdicts`, and invalid responses to `quarantine`.

    Redelivered responses are deduplicated against those tables, no matter how late they arrive.
    """
    responses_df = stream_input(spark, data_dir, "price_polls", files_per_batch)
    output = Output(spark, output_dir)
    dip_checks_table = output.table("verdicts", _DIP_CHECK_SCHEMA)
    quarantine_table = output.table(
        "quarantine", f"{responses_df.schema.toDDL()}, fault string"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            validate_responses(batch_df.dropDuplicates(RESPONSE_KEYS))
        ) as validated_df:
            time_filter = build_time_range_filter(validated_df, "polled_at")
            dip_checks_df = detect_response_dips(
                filter_valid_responses(validated_df), threshold
            )
            for table, df in (
                (quarantine_table, filter_invalid_responses(validated_df)),
                (dip_checks_table, dip_checks_df),
            ):
                table.append(
                    df.join(
                        table.read().filter(time_filter), RESPONSE_KEYS, "left_anti"
                    ),
                    label,
                )

    consume(responses_df, output, process_batch, every)
    return dip_checks_table.read()


def get_latest_prices(observations_df: DataFrame) -> DataFrame:
    """Return each tick's latest price by poll time, attempt and entry number, regardless of input order."""
    versioned_price = F.struct("last_polled_at", "attempt", "entry_no", "price")
    latest_df = observations_df.groupBy(_TICK_KEYS).agg(
        F.min("first_polled_at").alias("first_polled_at"),
        F.max(versioned_price).alias("newest"),
    )
    return latest_df.select(*_TICK_KEYS, "first_polled_at", "newest.*")


def price_history_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert overlapping polls into `history`. A late-arriving older poll never overwrites a newer price."""
    output = Output(spark, output_dir)
    history_table = output.table("history", _HISTORY_SCHEMA, _TICK_KEYS)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        ticks_df = extract_ticks(
            filter_valid_responses(
                validate_responses(batch_df.dropDuplicates(RESPONSE_KEYS))
            )
        )
        poll_time_columns = {
            "first_polled_at": F.col("polled_at"),
            "last_polled_at": F.col("polled_at"),
        }
        with cached(
            ticks_df.withColumns(poll_time_columns).drop("polled_at")
        ) as observations_df:
            existing_df = history_table.matching(observations_df).filter(
                build_time_range_filter(observations_df, "ts")
            )
            history_table.upsert(
                get_latest_prices(observations_df.unionByName(existing_df)), label
            )

    consume(
        stream_input(spark, data_dir, "price_polls", files_per_batch),
        output,
        upsert_batch,
        every,
    )
    return history_table.read().drop("attempt", "entry_no")


def _read_on_time_ticks(
    spark: SparkSession,
    data_dir: str,
    lateness_minutes: float,
    files_per_batch: int | None,
) -> DataFrame:
    ticks_df = filter_valid_ticks(
        stream_input(spark, data_dir, "price_ticks", files_per_batch)
    )
    return ticks_df.filter(
        F.col("received_at") <= F.col("ts") + minute_interval(lateness_minutes)
    ).drop("received_at")


def dip_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DIP_THRESHOLD,
    lateness_minutes: float = WATERMARK_DELAY_MINUTES,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert one row into `alerts` per coin and sliding window as soon as a dip is detected.

    Lateness is based on a tick's `received_at` rather than processing time, and window extremes are persisted
    in the `windows` table. Files can therefore be processed in any order, as in a backfill, without data loss.
    """
    if not 0 <= threshold < 100:
        raise ValueError(
            "the threshold must be from 0 to below 100, so that a dip stays one as ticks arrive"
        )
    output = Output(spark, output_dir)
    windows_table = output.table("windows", _WINDOW_SCHEMA, WINDOW_KEYS)
    alerts_table = output.table(
        "alerts", f"{_WINDOW_SCHEMA}, dip_pct double, message string", WINDOW_KEYS
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with cached(compute_window_extremes(batch_df)) as extremes_df:
            existing_df = windows_table.matching(extremes_df).filter(
                build_time_range_filter(extremes_df, "window_start")
            )
            merged_df = aggregate_extremes(
                extremes_df.unionByName(existing_df), *WINDOW_KEYS
            )
            dips_df = (
                with_dip_flag(merged_df, threshold).filter("is_dip").drop("is_dip")
            )
            alerts_table.upsert(
                dips_df.withColumn("message", alert_message("coin")), label
            )
            windows_table.upsert(merged_df, label)

    consume(
        _read_on_time_ticks(spark, data_dir, lateness_minutes, files_per_batch),
        output,
        upsert_batch,
        every,
    )
    return alerts_table.read()


def dip_closed_windows_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DIP_THRESHOLD,
    lateness_minutes: int = WATERMARK_DELAY_MINUTES,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each sliding window's final dip check to `closed_windows` once the watermark reaches the window's end.

    The watermark trails the latest tick by `lateness_minutes`. Windows close only after all available files are
    processed, so batch order and size do not affect the result. Until then they are buffered in `open_windows`,
    where the most recent ones remain until later ticks arrive. An on-time tick processed after one of its windows
    has closed is recorded in `refused_ticks` and contributes only to its remaining open windows.
    """
    ticks_df = _read_on_time_ticks(spark, data_dir, lateness_minutes, files_per_batch)
    output, window_start = Output(spark, output_dir), F.col("window_start")
    open_table = output.table(
        "open_windows", f"{_WINDOW_SCHEMA}, newest_tick timestamp_ntz"
    )
    closed_table = output.table(
        "closed_windows", f"{_WINDOW_SCHEMA}, dip_pct double, is_dip boolean"
    )
    rejected_table = output.table("refused_ticks", ticks_df.schema)
    last_closed_start = _max_timestamp_literal(closed_table.read(), window_start)

    def is_open() -> Column:
        return last_closed_start.isNull() | (window_start > last_closed_start)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            rejected_table.append(
                batch_df.filter(
                    F.col("ts") < last_closed_start + minute_interval(WINDOW_MINUTES)
                ),
                label,
            )
            extremes_df = compute_window_extremes(batch_df).withColumn(
                "newest_tick", _max_timestamp_literal(batch_df, F.col("ts"))
            )
            open_table.append(extremes_df.filter(is_open()), label)

    def close_expired_windows() -> None:
        nonlocal last_closed_start
        windows_df = open_table.read().filter(is_open())
        is_expired = window_start + minute_interval(
            WINDOW_MINUTES + lateness_minutes
        ) <= _max_timestamp_literal(windows_df, F.col("newest_tick"))
        if not windows_df.filter(is_expired).isEmpty():
            closed_table.append(
                with_dip_flag(
                    aggregate_extremes(windows_df.filter(is_expired), *WINDOW_KEYS),
                    threshold,
                )
            )
            open_table.replace(windows_df.filter(~is_expired))
            last_closed_start = _max_timestamp_literal(
                windows_df.filter(is_expired), window_start
            )

    consume_backlogs(ticks_df, output, process_batch, every, close_expired_windows)
    return closed_table.read()


def _max_timestamp_literal(df: DataFrame, timestamp_col: Column) -> Column:
    """Return the maximum timestamp as a literal column, which is null if `df` is empty."""
    return F.lit(df.agg(F.max(timestamp_col).cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
