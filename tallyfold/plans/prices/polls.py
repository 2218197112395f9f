"""Processes price feed polls: builds requests, parses responses into ticks, and raises dip alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.prices import (
    DIP_THRESHOLD,
    REQUEST_FORMAT,
    alert_message,
    is_well_formed,
    parse_payload,
    get_payload_entries,
)
from tallyfold.functions.times import (
    from_epoch_micros,
    format_iso_minute,
    minute_interval,
)
from tallyfold.operators.sizing import spread
from tallyfold.plans.prices.dips import WINDOW_MINUTES, with_dip_flag
from tallyfold.sources.inputs import read_input
from tallyfold.sources.tables import Output
from tallyfold.workspace import stage

__all__ = ["price_alert_flow", "price_payload_parse", "price_request_windows"]

POLL_KEYS = ["coin", "polled_at"]
RESPONSE_KEYS = [*POLL_KEYS, "attempt"]
FEED_URL = "https://prices.example/values/"
_HTTP_OK = 200
_YEAR_10000_MILLIS = 253_402_300_800_000


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's parsed `entries` and a `fault` column with the failure reason, or null if it is valid."""
    body_to_parse = F.when(
        (F.col("http_status") == _HTTP_OK) & (F.col("body") != ""), F.col("body")
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the body.
    parsed = responses.select(
        "*", F.explode_outer(F.array(parse_payload(body_to_parse))).alias("_parsed")
    )
    entries = get_payload_entries(F.col("_parsed"))
    failure_reason = (
        F.when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") != _HTTP_OK, "http_error")
        .when(F.col("body").isNull() | (F.col("body") == ""), "empty_body")
        .when(~is_well_formed(F.col("_parsed"), "body"), "malformed_body")
        .when(entries.isNull(), "no_entries")
        .when(F.exists(entries, F.isnull), "null_entry")
    )
    return parsed.withColumns({"entries": entries, "fault": failure_reason}).drop(
        "_parsed"
    )


def filter_valid_responses(validated: DataFrame) -> DataFrame:
    """Return the valid responses with their entries."""
    return validated.filter(F.col("fault").isNull()).select(*RESPONSE_KEYS, "entries")


def filter_invalid_responses(validated: DataFrame) -> DataFrame:
    """Return the invalid responses as received, with the failure reason in `fault`."""
    return validated.filter(F.col("fault").isNotNull()).drop("entries")


def _is_tick(entry: Column) -> Column:
    return (
        (F.size(entry) == 2) & F.get(entry, 0).isNotNull() & F.get(entry, 1).isNotNull()
    )


def extract_ticks(valid_responses: DataFrame) -> DataFrame:
    """Explode `entries` into one row per (timestamp, price) pair, keeping timestamps in the years 1970 to 9999."""
    entry = F.col("entry")
    millis = F.get(entry, 0)
    return (
        valid_responses.select(
            *RESPONSE_KEYS, F.posexplode("entries").alias("index", "entry")
        )
        .filter(_is_tick(entry) & (millis >= 0) & (millis < _YEAR_10000_MILLIS))
        .select(
            *RESPONSE_KEYS,
            (F.col("index") + 1).alias("entry_no"),
            from_epoch_micros(F.try_multiply(F.floor(millis), F.lit(1000))).alias("ts"),
            F.get(entry, 1).alias("price"),
        )
    )


def detect_response_dips(responses: DataFrame, threshold: float) -> DataFrame:
    """Replace `entries` with `peak`, `bottom`, `dip_pct` and `is_dip`, computed per row without a shuffle."""
    prices = F.transform(
        "entries", lambda entry: F.when(_is_tick(entry), F.get(entry, 1))
    )
    extremes = responses.withColumn("entries", prices).withColumns(
        {"peak": F.array_max("entries"), "bottom": F.array_min("entries")}
    )
    return with_dip_flag(extremes.drop("entries"), threshold)


def price_request_windows(
    spark: SparkSession,
    data_dir: str,
    base_address: str = FEED_URL,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Build the feed request URL for each poll's lookback window. No requests are sent."""
    polls = read_input(spark, data_dir, "price_polls").select(POLL_KEYS).distinct()
    request_url = F.format_string(
        REQUEST_FORMAT, F.lit(base_address), "coin", "start_minute", "end_minute"
    )
    return polls.withColumns(
        {
            "start_minute": format_iso_minute(
                F.col("polled_at") - minute_interval(window_minutes)
            ),
            "end_minute": format_iso_minute("polled_at"),
        }
    ).withColumn("request", request_url)


def price_payload_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw responses into one row per tick. Write invalid responses to `quarantine` with their `fault`."""
    responses = read_input(spark, data_dir, "price_polls").dropDuplicates(RESPONSE_KEYS)
    # Stage so both outputs share a single parse; only invalid responses still need the raw body.
    validated = stage(
        validate_responses(responses).withColumn(
            "body", F.when(F.col("fault").isNotNull(), F.col("body"))
        )
    )
    Output(spark, output_dir).replace("quarantine", filter_invalid_responses(validated))
    return extract_ticks(filter_valid_responses(validated))


def classify_polls(responses: DataFrame, threshold: float = DIP_THRESHOLD) -> DataFrame:
    """Classify each poll as 'dip' or 'calm' from its first valid attempt, or as 'failed' if it has none."""
    attempts = detect_response_dips(validate_responses(responses), threshold)
    valid_attempt = F.when(F.col("fault").isNull(), F.col("attempt"))
    polls = attempts.groupBy(POLL_KEYS).agg(
        F.min(valid_attempt).alias("used_attempt"),
        F.min_by("dip_pct", valid_attempt).alias("dip_pct"),
        F.min_by("is_dip", valid_attempt).alias("is_dip"),
    )
    outcome = (
        F.when(F.col("used_attempt").isNull(), "failed")
        .when(F.col("is_dip"), "dip")
        .otherwise("calm")
    )
    message = F.when(F.col("is_dip"), alert_message("coin"))
    return polls.withColumns({"outcome": outcome, "message": message}).drop("is_dip")


def price_alert_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coins: list[str] | str | None = None,
    threshold: float = DIP_THRESHOLD,
) -> DataFrame:
    """Classify every poll of the given coins (all coins by default) and issue an alert for each dip.

    Overwrites `outcomes` and `failed_polls`, and returns `outcomes`. The `alerts` table is append-only and
    skips polls it already contains, so reruns do not produce duplicate alerts.
    """
    output = Output(spark, output_dir)
    responses = read_input(spark, data_dir, "price_polls")
    if coins is not None:
        responses = responses.filter(F.col("coin").isin(coins))
    outcomes = output.replace("outcomes", classify_polls(spread(responses), threshold))
    output.replace(
        "failed_polls", outcomes.filter(F.col("outcome") == "failed").select(POLL_KEYS)
    )

    dips = outcomes.filter(F.col("outcome") == "dip").select(
        *POLL_KEYS, "dip_pct", "message"
    )
    alerts = output.table("alerts", dips.schema)
    alerts.append(dips.join(alerts.read(), POLL_KEYS, "left_anti"))
    return outcomes
