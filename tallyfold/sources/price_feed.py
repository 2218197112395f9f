"""A Spark data source that fetches price history from a feed, one request per coin and time slice.

    register_price_feed(spark, HttpTransport("https://prices.example/values/"))
    spark.read.format("price_feed").options(coins='["ABC"]', start="2024-03-01", end="2024-03-08").load()

Options: `coins` (a JSON list), `start` and `end` (ISO timestamps in UTC, both inclusive), `slice_minutes`,
`busy_coins` (a JSON object mapping high-volume coins to shorter slice lengths in minutes), `retries`,
`retry_wait_seconds`, and `tasks` (the maximum number of concurrent requests).
"""

import json
import math
import time
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import accumulate, chain
from urllib.parse import quote
from urllib.request import urlopen

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tallyfold.functions.arrow import to_vector
from tallyfold.functions.prices import REQUEST_FORMAT

# Takes a coin and an inclusive range of epoch milliseconds, and returns the feed's JSON response body.
Transport = Callable[[str, int, int], str]

FORMAT_NAME = "price_feed"
TICK_SCHEMA = "coin string, ts timestamp_ntz, price double"
SLICE_MINUTES = 24 * 60
RETRIES = 3
RETRY_WAIT_SECONDS = 60
_DEFAULT_TASKS = 8
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MILLISECOND = timedelta(milliseconds=1)
_MILLIS_PER_MINUTE = 60_000


class FeedError(RuntimeError):
    """Raised when a time slice cannot be fetched after all retries."""


class HttpTransport:
    """Fetches prices over HTTP. The feed has minute granularity, so ranges are widened to whole minutes."""

    def __init__(self, base_address: str, timeout_seconds: float = 30):
        self.base_address = base_address
        self.timeout_seconds = timeout_seconds

    def address(self, coin: str, start_ms: int, end_ms: int) -> str:
        """Build the request URL for a coin and time range."""
        bounds = (
            _EPOCH + millis * _MILLISECOND
            for millis in (start_ms, end_ms + _MILLIS_PER_MINUTE - 1)
        )
        return REQUEST_FORMAT % (
            self.base_address,
            quote(coin, safe=""),
            *(f"{t:%Y-%m-%dT%H:%M}" for t in bounds),
        )

    def __call__(self, coin: str, start_ms: int, end_ms: int) -> str:
        with urlopen(
            self.address(coin, start_ms, end_ms), timeout=self.timeout_seconds
        ) as response:
            return response.read().decode()


class ArchiveTransport:
    """Serves feed responses offline from Parquet files with `coin`, `epoch_ms` and `price` columns.

    The data must be globally sorted by coin and time, as written by `orderBy`. Each request locates its files
    and row groups by binary search, and reads only the footers that the search visits.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._files = None
        self._groups = {}
        self._loaded = (None, None)

    def __reduce__(self):
        return type(self), (self.folder,)

    def _groups_of(
        self, file: pyarrow.dataset.Fragment
    ) -> list[tuple[dict, pyarrow.dataset.Fragment]]:
        if file.path not in self._groups:
            row_groups = (
                row_group
                for row_group in file.split_by_row_group()
                if row_group.row_groups[0].num_rows
            )
            self._groups[file.path] = [
                (row_group.row_groups[0].statistics, row_group)
                for row_group in row_groups
            ]
        return self._groups[file.path]

    def _groups_with(
        self, coin: str
    ) -> Iterator[tuple[dict, pyarrow.dataset.Fragment]]:
        if self._files is None:
            self._files = list(
                pyarrow.dataset.dataset(self.folder, format="parquet").get_fragments()
            )

        def get_min_coin(file: pyarrow.dataset.Fragment) -> str:
            return next(
                (stats["coin"]["min"] for stats, _ in self._groups_of(file)), ""
            )

        left, right = (
            search(self._files, coin, key=get_min_coin)
            for search in (bisect_left, bisect_right)
        )
        for row_groups in map(self._groups_of, self._files[max(left - 1, 0) : right]):
            start = bisect_left(
                row_groups, coin, key=lambda entry: entry[0]["coin"]["max"]
            )
            yield from row_groups[
                start : bisect_right(
                    row_groups, coin, key=lambda entry: entry[0]["coin"]["min"]
                )
            ]

    def __call__(self, coin: str, start_ms: int, end_ms: int) -> str:
        entries = []
        for stats, row_group in self._groups_with(coin):
            if (
                stats["epoch_ms"]["min"] <= end_ms
                and stats["epoch_ms"]["max"] >= start_ms
            ):
                coins, millis, prices = self._columns(row_group)
                coin_bounds = bisect_left(coins, coin), bisect_right(coins, coin)
                row_slice = slice(
                    bisect_left(millis, start_ms, *coin_bounds),
                    bisect_right(millis, end_ms, *coin_bounds),
                )
                entries += zip(millis[row_slice].tolist(), prices[row_slice].tolist())
        return json.dumps(
            {"result": "ok", "data": {"symbol": coin, "entries": entries}}
        )

    def _columns(self, row_group: pyarrow.dataset.Fragment) -> list[np.ndarray]:
        if self._loaded[0] is not row_group:
            table = row_group.to_table(
                columns=["coin", "epoch_ms", "price"], use_threads=False
            )
            self._loaded = row_group, [to_vector(column) for column in table.columns]
        return self._loaded[1]


class PriceFeedReader(DataSourceReader):
    """Assigns requests to tasks round-robin by index, so the full request list is never materialized."""

    def __init__(self, options: dict[str, str], transport: Transport):
        self.transport = transport
        self.coins = sorted(set(json.loads(options["coins"])))
        self.start_ms = _parse_epoch_millis(options["start"])
        self.end_ms = _parse_epoch_millis(options["end"])
        self.retries = int(options.get("retries", RETRIES))
        self.retry_wait_seconds = float(
            options.get("retry_wait_seconds", RETRY_WAIT_SECONDS)
        )

        default_minutes = float(options.get("slice_minutes", SLICE_MINUTES))
        minutes_by_coin = json.loads(options.get("busy_coins", "{}"))
        self.slice_ms = [
            math.ceil(minutes_by_coin.get(coin, default_minutes) * _MILLIS_PER_MINUTE)
            for coin in self.coins
        ]
        if min(self.slice_ms, default=1) <= 0 or self.end_ms < self.start_ms:
            raise ValueError(
                "slices must have a positive length, and start must not lie after end"
            )
        slice_counts = (
            (self.end_ms - self.start_ms) // duration_ms + 1
            for duration_ms in self.slice_ms
        )
        self.first_request = list(accumulate(slice_counts, initial=0))
        self.tasks = max(
            1, min(int(options.get("tasks", _DEFAULT_TASKS)), self.first_request[-1])
        )

    def partitions(self) -> list[InputPartition]:
        """Return one input partition per task."""
        return [InputPartition(task) for task in range(self.tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Fetch this partition's slices. Consecutive slices go to different tasks, so high-volume coins cause less skew."""
        for request_index in range(partition.value, self.first_request[-1], self.tasks):
            coin_index = bisect_right(self.first_request, request_index) - 1
            coin = self.coins[coin_index]
            duration_ms = self.slice_ms[coin_index]
            start_ms = (
                self.start_ms
                + (request_index - self.first_request[coin_index]) * duration_ms
            )
            timestamps, prices = self._fetch(
                coin, start_ms, min(start_ms + duration_ms - 1, self.end_ms)
            )
            if len(timestamps):
                yield pa.record_batch(
                    {
                        "coin": pa.repeat(coin, len(timestamps)),
                        "ts": timestamps,
                        "price": prices,
                    }
                )

    def _fetch(
        self, coin: str, start_ms: int, end_ms: int
    ) -> tuple[np.ndarray, np.ndarray]:
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.retry_wait_seconds)
            try:
                return _parse_distinct_ticks(
                    self.transport(coin, start_ms, end_ms), start_ms, end_ms
                )
            except Exception as error:
                last_error = error
        raise FeedError(
            f"{coin} from {start_ms} to {end_ms} ms failed {self.retries + 1} times"
        ) from last_error


def _parse_distinct_ticks(
    body: str, start_ms: int, end_ms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Parse a response into the timestamps and prices of the distinct ticks within the slice.

    Slices do not overlap, so there are no duplicates across slices.
    """
    pairs = (
        entry
        for entry in json.loads(body)["data"]["entries"]
        if len(entry) == 2 and None not in entry
    )
    millis, prices = np.fromiter(chain.from_iterable(pairs), float).reshape(-1, 2).T
    millis = np.floor(millis)
    sort_indices = np.lexsort((prices, millis))
    millis = millis[sort_indices]
    prices = prices[sort_indices]
    keep_mask = (millis >= start_ms) & (millis <= end_ms)
    keep_mask[1:] &= (millis[1:] != millis[:-1]) | (prices[1:] != prices[:-1])
    return (millis[keep_mask].astype(np.int64) * 1000).astype("datetime64[us]"), prices[
        keep_mask
    ]


def _parse_epoch_millis(text: str) -> int:
    timestamp = datetime.fromisoformat(text)
    return (timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH) // _MILLISECOND


def register_price_feed(spark: SparkSession, transport: Transport) -> None:
    """Register the `price_feed` data source using `transport`, which is serialized and sent to the executors."""

    class PriceFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT_NAME

        def schema(self) -> str:
            return TICK_SCHEMA

        def reader(self, schema) -> PriceFeedReader:
            return PriceFeedReader(self.options, transport)

    spark.dataSource.register(PriceFeed)
