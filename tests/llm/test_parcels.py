"""Test that records round-trip through messages, with or without compression."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold.llm.parcels import (
    Depot,
    Inbox,
    MessageLayout,
    hash_to_bucket,
    relay_messages,
)
from tallyfold.llm.staging import Staging
from tallyfold.operators.sizing import get_parallelism

RECORD_LAYOUT = MessageLayout(
    "records", key=np.uint64, doc_id=np.int64, weight=np.float32
)
RESPONSE_LAYOUT = MessageLayout("answers", weight=np.float32)


@given(
    st.lists(st.sampled_from([0, 1, 20, 900]), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_responses_return_to_each_sender_in_request_order(sizes, n_buckets):
    rng = np.random.default_rng(n_buckets)
    keys = [np.sort(rng.integers(2**64, size=size, dtype=np.uint64)) for size in sizes]
    weights = [rng.normal(size=size).astype(np.float32) for size in sizes]
    requests = pa.Table.from_batches(
        RECORD_LAYOUT.scatter(
            hash_to_bucket(sender_keys, n_buckets),
            sender_keys,
            ~sender_keys.view(np.int64),
            weights[sender],
            sender=sender,
        )
        for sender, sender_keys in reversed(list(enumerate(keys)))
    )
    response_batches = []
    for bucket in reversed(requests["bucket"].unique().to_pylist()):
        inbox = Inbox(requests.filter(requests["bucket"].to_numpy() == bucket))
        key, doc_id, weight = inbox.read(RECORD_LAYOUT)
        assert (hash_to_bucket(key, n_buckets) == bucket).all() and (
            doc_id == ~key.view(np.int64)
        ).all()
        assert not len(inbox.read(RESPONSE_LAYOUT)[0])
        response_batches.append(inbox.answer(RECORD_LAYOUT, RESPONSE_LAYOUT, weight))
    responses = pa.Table.from_batches(response_batches, requests.schema)
    for sender in np.flatnonzero(sizes):
        inbox = Inbox(responses.filter(responses["bucket"].to_numpy() == sender))
        assert (inbox.read(RESPONSE_LAYOUT)[0] == weights[sender]).all()


def test_message_columns_can_differ_in_length():
    columns = [
        np.array([5, 2**64 - 1, 0], np.uint64),
        np.array([], np.int64),
        np.array([-0.5], np.float32),
    ]
    assert all(
        map(
            np.array_equal,
            Inbox(pa.table(RECORD_LAYOUT.parcel(0, *columns))).read(RECORD_LAYOUT),
            columns,
        )
    )


def test_relay_balances_partitions_without_shuffling_stored_messages(spark):
    n_tasks = get_parallelism(spark)
    initial_tables = spark.catalog.listTables()
    messages = pa.Table.from_batches(
        RESPONSE_LAYOUT.parcel(bucket, np.full(3, bucket))
        for bucket in range(3 * n_tasks)
    )
    messages_df = spark.createDataFrame(messages)

    def sum_weights(inbox):
        yield RESPONSE_LAYOUT.parcel(
            inbox.bucket, np.zeros(1), tally=inbox.read(RESPONSE_LAYOUT)[0].sum()
        )

    with Staging(spark) as staging:
        result_df = relay_messages(
            sum_weights,
            messages_df.filter("bucket != 5"),
            held=Depot.write(staging, messages_df).only(RESPONSE_LAYOUT),
        )
        result_df = result_df.select(
            "bucket", "tally", F.spark_partition_id().alias("task")
        )
        rows = sorted(result_df.collect())
    assert [row.tally for row in rows] == [
        bucket * (3 if bucket == 5 else 6) for bucket in range(3 * n_tasks)
    ]
    assert Counter(row.task for row in rows) == dict.fromkeys(range(n_tasks), 3)
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert spark.catalog.listTables() == initial_tables
