"""Price feed request format, response parsing and dip detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.numeric import as_column, percent

DIP_THRESHOLD = 10
# Alert message template. The placeholder is the coin.
ALERT_MESSAGE = "There has been a dip in %s price"
# Request URL template. The placeholders are base URL, coin, start minute and end minute.
REQUEST_FORMAT = "%s%s?start_date=%s&end_date=%s&ohlc=false"
# Response schema. Each entry is a timestamp in epoch milliseconds and a price.
PAYLOAD_SCHEMA = "struct<data: struct<entries: array<array<double>>>>"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def dip_pct(max_price: Column | str, min_price: Column | str) -> Column:
    """Return the percentage by which `min_price` is below `max_price`, or null if `max_price` is zero.

    Chronological order is ignored, so a sharp rise also counts as a dip.
    """
    return 100 - percent(min_price, max_price)


def is_dip(drop_pct: Column | str, threshold: Column | float = DIP_THRESHOLD) -> Column:
    """Check whether a `dip_pct` value strictly exceeds the threshold. Return false for null or NaN."""
    return F.coalesce(
        (as_column(drop_pct) > threshold) & ~F.isnan(drop_pct), F.lit(False)
    )


def alert_message(coin: Column | str) -> Column:
    """Format the dip alert message for a coin."""
    return F.format_string(ALERT_MESSAGE, coin)


def parse_payload(body: Column | str) -> Column:
    """Parse a response body for use with `is_well_formed` and `get_payload_entries`.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect such content, the
    body is wrapped in an envelope that is only valid if the body is exactly one JSON value.
    """
    envelope = F.concat(
        F.lit('{"values":['),
        body,
        F.lit('],"length":'),
        F.octet_length(body),
        F.lit("}"),
    )
    return F.from_json(
        envelope,
        f"values array<{PAYLOAD_SCHEMA}>, length int, malformed string",
        _STRICT_JSON,
    )


def is_well_formed(parsed: Column, body: Column | str) -> Column:
    """Check whether the body is a single JSON value compatible with the payload schema."""
    is_single_value = (F.size(parsed["values"]) == 1) & (
        parsed["length"] == F.octet_length(body)
    )
    return F.coalesce(is_single_value & parsed["malformed"].isNull(), F.lit(False))


def get_payload_entries(parsed: Column) -> Column:
    """Return the response's `entries` array, or null if it is missing."""
    return F.get(parsed["values"], 0)["data"]["entries"]
