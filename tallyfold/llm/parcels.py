"""Shuffles large numbers of small records as compressed columnar messages.

One Spark row per token or anchor would take several times the size of the text. Instead, each task emits one row
(a message) per destination bucket, and Spark shuffles and groups those. A record's bucket depends only on the
record, so a retried task sends the same records to the same buckets.

With very many buckets, messages hold too few records to compress. They are then encoded and decoded with
vectorised operations, so a record never costs much more than its own Spark row would.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_contiguous_array, to_vector
from tallyfold.llm.arrays import (
    find_equal_runs,
    offsets,
    concat_ranges,
    configure_allocator,
)
from tallyfold.llm.corpus import to_record_batch
from tallyfold.llm.staging import Staging
from tallyfold.llm.texts import to_binary
from tallyfold.operators.sizing import (
    group_across_tasks,
    prepare_for_short_tasks,
    get_parallelism,
)
from tallyfold.results import arrow_schema

# `sender` is the reply-to bucket, `tally` a counter for `sum_tallies_by_kind`, and `packed` flags a compressed payload.
_MESSAGE_SCHEMA = "bucket long, sender long, tally long, records long, packed boolean, payload binary, kind string"
_MIN_PACKED_RECORDS = 64
# Candidate partition keys per task: enough that one almost surely hashes to each. A task without one just stays idle.
_PLACEMENT_CANDIDATES = 32

MessageBatch = pa.RecordBatch


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _min_byte_width(column: np.ndarray) -> int:
    return (
        int(column.view(f"u{column.itemsize}").max(initial=1)).bit_length() + 7
    ) // 8


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Return a view whose row `i` holds byte `i` of every value, least significant byte first."""
    return column.view(np.uint8).reshape(-1, column.itemsize).T


class MessageLayout:
    """The column types and encoding of one kind of message.

    The first column is delta-encoded if it holds integers. All columns are stored as byte planes without leading
    zero bytes, so sorted keys and small values take little space.
    """

    def __init__(self, kind: str, **dtypes: type):
        self.kind = kind
        self._record = np.dtype(list(dtypes.items()))
        self._keyed = self._record[0].kind in "iu"

    def parcel(self, bucket: int, *columns: np.ndarray, tally: int = 0) -> MessageBatch:
        """Build a single message from a bucket to itself. Its columns may differ in length."""
        return self._parcels(
            [bucket],
            [len(columns[0])],
            pa.array([self._pack(columns)]),
            True,
            bucket,
            tally,
        )

    def scatter(
        self, buckets: np.ndarray, *columns: np.ndarray, sender: int = 0
    ) -> MessageBatch:
        """Partition records into one message per non-empty bucket, preserving their order within each bucket."""
        if (buckets[1:] < buckets[:-1]).any():
            order = np.argsort(buckets, kind="stable")
            buckets, columns = buckets[order], [column[order] for column in columns]
        starts, sizes = find_equal_runs(buckets)
        packed = len(buckets) >= _MIN_PACKED_RECORDS * len(starts)
        if packed:
            slices = (
                [column[start:end] for column in columns]
                for start, end in zip(starts, starts + sizes)
            )
            payloads = pa.array(map(self._pack, slices))
        else:
            records = np.asarray(np.rec.fromarrays(columns, self._record))
            payloads = to_binary(
                records.view(np.uint8), offsets(sizes) * self._record.itemsize
            )
        return self._parcels(buckets[starts], sizes, payloads, packed, sender)

    def _parcels(
        self,
        buckets,
        records,
        payloads: pa.Array,
        packed: bool,
        sender: int = 0,
        tally: int = 0,
    ) -> MessageBatch:
        header = {
            "bucket": buckets,
            "sender": sender,
            "tally": tally,
            "records": records,
        }
        columns = {
            name: np.full(len(payloads), values, np.int64)
            for name, values in header.items()
        }
        body = {
            "packed": pa.repeat(packed, len(payloads)),
            "payload": payloads.cast(pa.binary()),
        }
        return pa.record_batch(
            {**columns, **body, "kind": pa.repeat(self.kind, len(payloads))}
        )

    def _pack(self, columns: Sequence[np.ndarray]) -> bytes:
        arrays = [
            np.ascontiguousarray(column, self._record[i])
            for i, column in enumerate(columns)
        ]
        if self._keyed:
            arrays[0] = np.concatenate((arrays[0][:1], arrays[0][1:] - arrays[0][:-1]))
        shapes = [(len(column), _min_byte_width(column)) for column in arrays]
        planes = np.concatenate(
            [
                plane
                for column, (_, width) in zip(arrays, shapes)
                for plane in _byte_planes(column)[:width]
            ]
        )
        return np.array(shapes, "<u4").tobytes() + pa.compress(
            planes, "zstd", asbytes=True
        )

    def unpack(self, parcels: pa.Table) -> list[np.ndarray]:
        """Decode the messages into columns, concatenated in message order."""
        n_columns = len(self._record)
        packed = to_vector(parcels["packed"])
        payloads = parcels["payload"].filter(packed).to_pylist()
        shapes = np.frombuffer(
            b"".join(payload[: 8 * n_columns] for payload in payloads), "<u4"
        ).reshape(-1, n_columns, 2)
        lengths = np.repeat(to_vector(parcels["records"])[:, None], n_columns, axis=1)
        lengths[packed] = shapes[:, :, 0]
        starts = lengths.cumsum(axis=0) - lengths
        columns = [
            np.zeros(total, self._record[i])
            for i, total in enumerate(lengths.sum(axis=0))
        ]

        uncompressed = (
            to_contiguous_array(parcels["payload"]).filter(~packed).buffers()[2] or b""
        )
        records = np.frombuffer(uncompressed, self._record, lengths[~packed, 0].sum())
        for i, name in enumerate(self._record.names):
            columns[i][concat_ranges(starts[~packed, i], lengths[~packed, i])] = (
                records[name]
            )

        for payload, column_starts, counts, widths in zip(
            payloads, starts[packed], lengths[packed], shapes[:, :, 1]
        ):
            data = np.frombuffer(
                pa.decompress(payload[8 * n_columns :], int(counts @ widths), "zstd"),
                np.uint8,
            )
            views = [
                column[start : start + count]
                for column, start, count in zip(columns, column_starts, counts)
            ]
            for plane in (
                plane
                for view, width in zip(views, widths)
                for plane in _byte_planes(view)[:width]
            ):
                plane[:], data = data[: len(plane)], data[len(plane) :]
            if self._keyed:
                views[0].cumsum(dtype=views[0].dtype, out=views[0])
        return columns

    def among(self, parcels: DataFrame) -> DataFrame:
        """Filter to the messages of this kind."""
        return parcels.filter(F.col("kind") == self.kind)


class Inbox:
    """The messages received by one bucket, read in sender order."""

    def __init__(self, messages: pa.Table):
        self.bucket: int = messages["bucket"][0].as_py()
        self._rows = messages

    def _of_kind(self, layout: MessageLayout) -> pa.Table:
        indices = np.flatnonzero(to_vector(pc.equal(self._rows["kind"], layout.kind)))
        return self._rows.take(
            indices[np.argsort(to_vector(self._rows["sender"])[indices], kind="stable")]
        )

    def read(self, layout: MessageLayout) -> list[np.ndarray]:
        """Decode all messages of one kind into columns."""
        return layout.unpack(self._of_kind(layout))

    def senders(self, layout: MessageLayout) -> np.ndarray:
        """Return the sender bucket of each record of one kind."""
        messages = self._of_kind(layout)
        return np.repeat(to_vector(messages["sender"]), to_vector(messages["records"]))

    def answer(
        self,
        request_layout: MessageLayout,
        response_layout: MessageLayout,
        *columns: np.ndarray,
    ) -> MessageBatch:
        """Reply with one record per request record. Requests sent in key order get their responses in that order."""
        return response_layout.scatter(
            self.senders(request_layout), *columns, sender=self.bucket
        )


@dataclass(frozen=True)
class Depot:
    """Staged messages partitioned by sender, so a bucket can read its self-addressed messages without a shuffle.

    Spark hash-partitions stored rows, which would give some tasks several times their share of the buckets.
    To avoid this skew, `homes` holds one partition key that hashes to each task, assigned to buckets round-robin.
    """

    table: DataFrame
    tasks: int
    homes: Column

    @classmethod
    def write(cls, staging: Staging, parcels: DataFrame, keep: bool = False) -> "Depot":
        """Write the messages to a bucketed staging table."""
        n_tasks = get_parallelism(parcels.sparkSession)
        candidates = parcels.sparkSession.range(
            _PLACEMENT_CANDIDATES * n_tasks, numPartitions=1
        )
        task_keys = (
            candidates.groupBy(F.pmod(F.hash("id"), F.lit(n_tasks))).min("id").collect()
        )
        partition_keys = F.expr(
            f"array({', '.join(f'{key}L' for _, key in sorted(task_keys))})"
        )
        keyed = parcels.withColumn(
            "home", partition_keys[F.col("sender") % F.size(partition_keys)]
        )
        return cls(
            staging.write_bucketed(keyed, "home", n_tasks, "kind", keep),
            n_tasks,
            partition_keys,
        )

    @property
    def parcels(self) -> DataFrame:
        """All stored messages without the partition key, ready to read or forward."""
        return self.table.drop("home")

    def only(self, *layouts: MessageLayout) -> "Depot":
        """Filter to the given kinds, which are expected to be self-addressed messages."""
        return replace(
            self,
            table=self.table.filter(
                F.col("kind").isin([layout.kind for layout in layouts])
            ),
        )

    def grouped_with(self, incoming: DataFrame) -> GroupedData:
        """Group the stored and incoming messages by bucket, shuffling only the incoming ones."""
        keyed = incoming.withColumn(
            "home", self.homes[F.col("bucket") % F.size(self.homes)]
        )
        return self.table.unionByName(keyed.repartition(self.tasks, "home")).groupBy(
            "home", "bucket"
        )


def send_messages(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[MessageBatch]],
) -> DataFrame:
    """Apply `function` to each partition and return the messages it emits."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[MessageBatch]:
        configure_allocator()
        return function(batches)

    return df.mapInArrow(map_partition, _MESSAGE_SCHEMA)


def _by_bucket(
    function: Callable[[Inbox], Iterable[pa.RecordBatch]],
    schema: str,
    *parcels: DataFrame,
    held: Depot | None = None,
) -> DataFrame:
    def process_bucket(messages: pa.Table) -> pa.Table:
        prepare_for_short_tasks()
        configure_allocator()
        return pa.Table.from_batches(function(Inbox(messages)))

    incoming = reduce(DataFrame.unionByName, parcels)
    groups = (
        held.grouped_with(incoming)
        if held
        else group_across_tasks(incoming, "bucket", number=F.col("bucket"))
    )
    return groups.applyInArrow(process_bucket, schema)


def receive_messages(
    function: Callable[[Inbox], Sequence], schema: str, *parcels: DataFrame
) -> DataFrame:
    """Group messages by bucket and return the columns that `function` computes for each group."""
    output_schema = arrow_schema(schema)
    return _by_bucket(
        lambda inbox: [to_record_batch(function(inbox), output_schema)],
        schema,
        *parcels,
    )


def relay_messages(
    function: Callable[[Inbox], Iterable[MessageBatch]],
    *parcels: DataFrame,
    held: Depot | None = None,
) -> DataFrame:
    """Group messages by bucket, including any in `held`, and return the messages `function` emits for each group."""
    return _by_bucket(function, _MESSAGE_SCHEMA, *parcels, held=held)


def sum_tallies_by_kind(parcels: DataFrame) -> dict[str, int]:
    """Sum `tally` by message kind. Kinds with no messages default to 0."""
    return defaultdict(int, parcels.groupBy("kind").sum("tally").collect())
