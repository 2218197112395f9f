"""Tests for the price feed source and backfill, using an archive of synthetic ticks."""

import io
import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfold.plans.prices.backfill import backfill_history
from tallyfold.results import create_df_from_rows
from tallyfold.sources import price_feed
from tallyfold.sources.price_feed import (
    ArchiveTransport,
    FeedError,
    HttpTransport,
    PriceFeedReader,
)
from tests.support import read_output_rows, to_sorted_tuples

HOUR_MS = 3_600_000
START = datetime(1970, 1, 1)
END = datetime(1970, 1, 1, 4)
TICKS = [
    ("A", 0, 1.0),
    ("A", HOUR_MS - 1, 2.0),
    ("A", HOUR_MS, 0.1),
    ("A", HOUR_MS, 0.1),
    ("A", HOUR_MS, 4.0),
]
TICKS += [("a/", 4 * HOUR_MS, 0.0), ("a/", 4 * HOUR_MS, -0.0)]
EXPECTED = sorted(
    {(coin, START + timedelta(milliseconds=ms), price) for coin, ms, price in TICKS}
)
COINS_SCHEMA = "coin string, slice_minutes double"
SINGLE_SLICE_OPTIONS = {
    "coins": '["A"]',
    "start": "1970-01-01",
    "end": "1970-01-01T00:00:01",
}


@pytest.fixture
def archive(tmp_path) -> ArchiveTransport:
    rows = sorted([*TICKS, ("A", 4 * HOUR_MS + 1, 9.0), ("unwanted", 5, 9.0)])
    table = pa.table(list(zip(*rows)), ["coin", "epoch_ms", "price"])
    (tmp_path / "archive").mkdir()
    for offset in range(0, len(rows), 4):
        pq.write_table(
            table[offset : offset + 4],
            tmp_path / "archive" / f"{offset}.parquet",
            row_group_size=3,
        )
    return ArchiveTransport(str(tmp_path / "archive"))


def test_backfill_is_idempotent_across_slice_sizes(spark, archive, tmp_path):
    for default_minutes, override_minutes, group_size in ((60, None, 1), (17, 0.7, 10)):
        coins_df = create_df_from_rows(
            spark,
            [
                ("A", override_minutes),
                ("a/", None),
                ("a/", None),
                ("none", None),
                (None, None),
            ],
            COINS_SCHEMA,
        )
        history_df = backfill_history(
            spark,
            archive,
            coins_df,
            START,
            END,
            tmp_path,
            default_minutes,
            coins_per_group=group_size,
        )
        assert to_sorted_tuples(history_df) == EXPECTED


def test_backfill_fails_on_outage_and_rerun_fetches_only_remaining_slices(
    spark, archive, tmp_path
):
    def make_partial_transport(available_start_ms: int, available_end_ms: int):
        def transport(coin: str, start_ms: int, end_ms: int) -> str:
            return (
                archive(coin, start_ms, end_ms)
                if available_start_ms <= start_ms < available_end_ms
                else "<html>Back soon</html>"
            )

        return transport

    coins_df = create_df_from_rows(spark, [("A",), ("a/",)], "coin string")
    settings = {"slice_minutes": 60, "slices_per_write": 3, "retry_wait_seconds": 0}
    with pytest.raises(Exception, match="failed 4 times"):
        backfill_history(
            spark,
            make_partial_transport(0, 3 * HOUR_MS),
            coins_df,
            START,
            END,
            tmp_path,
            **settings,
        )
    assert len(read_output_rows(spark, tmp_path, "history")) == 4
    history_df = backfill_history(
        spark,
        make_partial_transport(3 * HOUR_MS, 9 * HOUR_MS),
        coins_df,
        START,
        END,
        tmp_path,
        **settings,
    )
    assert to_sorted_tuples(history_df) == EXPECTED


@pytest.mark.parametrize("failures", [0, 3, 4])
def test_reader_retries_up_to_three_times_with_one_minute_delay(monkeypatch, failures):
    delays = []
    monkeypatch.setattr(price_feed.time, "sleep", delays.append)
    entries = [[5.9, 2], [5, 2], [6, None], [7], [2_000, 3]]
    responses = iter(
        ['{"data":null}'] * failures + [json.dumps({"data": {"entries": entries}})]
    )
    reader = PriceFeedReader(SINGLE_SLICE_OPTIONS, lambda *request: next(responses))
    batches = reader.read(*reader.partitions())
    if failures > 3:
        with pytest.raises(FeedError):
            next(batches)
    else:
        assert next(batches).to_pylist() == [
            {"coin": "A", "ts": START + timedelta(milliseconds=5), "price": 2.0}
        ]
    assert delays == [60] * min(failures, 3)


def test_http_request_expands_range_to_whole_minutes(monkeypatch):
    monkeypatch.setattr(
        price_feed, "urlopen", lambda url, timeout: io.BytesIO(url.encode())
    )
    request_url = HttpTransport("https://prices.example/values/")(
        "a/", 61_000, HOUR_MS - 1
    )
    assert request_url.endswith(
        "/values/a%2F?start_date=1970-01-01T00:01&end_date=1970-01-01T01:00&ohlc=false"
    )
