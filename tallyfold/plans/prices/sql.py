"""DuckDB reference queries that compute the expected output of the price jobs from the input tables."""

_DIP_PCT = "100 - min(price) / nullif(max(price), 0) * 100"
DIP_COLUMNS = f"""max(price) AS peak, min(price) AS bottom, {_DIP_PCT} AS dip_pct,
    coalesce({_DIP_PCT} > 10, false) AS is_dip"""
ALERT_TEXT = "'There has been a dip in ' || coin || ' price'"

_TICKS = "(SELECT * FROM price_ticks WHERE ts IS NOT NULL AND isfinite(price))"

WINDOWED_TICKS = f"""(
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start FROM {_TICKS})"""

_VALID_RESPONSES = """(
    SELECT coin, polled_at, attempt, TRY_CAST(entries AS DOUBLE[][]) AS entries
    FROM (SELECT DISTINCT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.entries') AS entries
          FROM price_polls WHERE http_status = 200)
    WHERE regexp_full_match(CAST(entries AS VARCHAR), '\\[(\\[((-?[0-9][-+.eE0-9]*|null),?)*\\],?)*\\]'))"""

_ENTRIES = f"""(
    SELECT coin, polled_at, attempt, CAST(entry_no AS INTEGER) AS entry_no, entry[1] AS ms, entry[2] AS price
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM {_VALID_RESPONSES})
    WHERE len(entry) = 2 AND entry[1] IS NOT NULL AND entry[2] IS NOT NULL)"""

PRICE_REQUEST_WINDOWS = """
SELECT coin, polled_at,
       strftime(polled_at - INTERVAL 15 MINUTE, '%Y-%m-%dT%H:%M') AS start_minute,
       strftime(polled_at, '%Y-%m-%dT%H:%M') AS end_minute,
       'https://prices.example/values/' || coin || '?start_date=' || start_minute
           || '&end_date=' || end_minute || '&ohlc=false' AS request
FROM (SELECT DISTINCT coin, polled_at FROM price_polls)"""

PRICE_PAYLOAD_PARSE = f"""
SELECT coin, polled_at, attempt, entry_no, make_timestamp(CAST(floor(ms) AS BIGINT) * 1000) AS ts, price
FROM {_ENTRIES} WHERE ms >= 0 AND ms < 253402300800000"""

RESPONSE_VERDICTS = f"""
SELECT coin, polled_at, attempt, {DIP_COLUMNS}
FROM {_VALID_RESPONSES} LEFT JOIN {_ENTRIES} USING (coin, polled_at, attempt)
GROUP BY coin, polled_at, attempt"""

PRICE_ALERT_FLOW = f"""
WITH used AS (
    SELECT * FROM ({RESPONSE_VERDICTS})
    QUALIFY row_number() OVER (PARTITION BY coin, polled_at ORDER BY attempt) = 1)
SELECT coin, polled_at, attempt AS used_attempt, dip_pct,
       CASE WHEN attempt IS NULL THEN 'failed' WHEN is_dip THEN 'dip' ELSE 'calm' END AS outcome,
       CASE WHEN is_dip THEN {ALERT_TEXT} END AS message
FROM (SELECT DISTINCT coin, polled_at FROM price_polls) LEFT JOIN used USING (coin, polled_at)"""

DIP_BY_COIN_DAY = f"SELECT coin, CAST(ts AS DATE) AS day, {DIP_COLUMNS} FROM {_TICKS} GROUP BY coin, day"

DIP_SLIDING_WINDOWS = f"""
SELECT coin, window_start, window_start + INTERVAL 15 MINUTE AS window_end, {DIP_COLUMNS}
FROM {WINDOWED_TICKS} GROUP BY coin, window_start"""

DIP_THRESHOLD_BACKTEST = f"""
SELECT coin, threshold, count(*) AS n_windows, count(*) FILTER (dip_pct > threshold) AS n_alerts,
       min(window_start) FILTER (dip_pct > threshold) AS first_alert
FROM (SELECT *, unnest([2, 5, 10, 20]) AS threshold FROM ({DIP_SLIDING_WINDOWS})) GROUP BY coin, threshold"""

DIP_POLL_REPLAY = f"""
WITH covered AS (
    SELECT *, CASE WHEN received_at <= poll_time THEN price END AS seen
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(unnest([0, 5, 10, 15])) AS poll_time
          FROM {_TICKS})
    WHERE ts BETWEEN poll_time - INTERVAL 15 MINUTE AND poll_time)
SELECT coin, poll_time, 100 - min(seen) / nullif(max(seen), 0) * 100 AS seen_dip_pct,
       {_DIP_PCT} AS full_dip_pct,
       coalesce(full_dip_pct > 10, false) AND NOT coalesce(seen_dip_pct > 10, false) AS missed
FROM covered GROUP BY coin, poll_time"""
