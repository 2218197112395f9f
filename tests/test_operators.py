"""Tests that operators match their native Spark equivalents and split hot keys."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_vector
from tallyfold.operators import joins
from tallyfold.operators.groups import find_frequent_values, compute_histogram
from tallyfold.operators.joins import join_lookup, join_many_to_many, join_on
from tallyfold.operators.ranking import (
    exact_median,
    find_kth_smallest,
    rank_sorted_files,
)
from tallyfold.operators.reduction import RowBlocks, reduce_batches
from tallyfold.operators.running import order_by_id, with_running_sums
from tallyfold.operators.sampling import (
    collect_sample,
    in_exact_sample,
    with_random_positions,
)
from tallyfold.operators.scoring import cross_join_models
from tallyfold.operators.skew import HotKeys, replicate_rows
from tallyfold.results import create_df_from_rows
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return 900 rows, of which a third are duplicates of one row and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 10 > 0, (F.col("id") % 40).cast("string")
    )
    return spark.range(0, 900, 1, 5).select(
        key.alias("key"), (F.col("id") * (F.col("id") % 3)).alias("value")
    )


def test_salting_distributes_duplicate_rows_for_hot_keys_only(skewed):
    salt_counts = to_sorted_tuples(
        HotKeys(skewed, ["key"], 75)
        .deal(skewed, "_salt")
        .groupBy("key", "_salt")
        .count()
    )
    hot_counts = [count for key, _, count in salt_counts if key == "hot"]
    assert len(hot_counts) == 4 and max(hot_counts) < 110
    assert {salt for key, salt, _ in salt_counts if key != "hot"} == {0}


def test_sampling_detects_only_the_hot_key(spark):
    df = spark.range(900_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("key")
    )
    assert to_sorted_tuples(
        df.filter(HotKeys(df, ["key"]).may_be_hot()).distinct()
    ) == [(None,)]
    assert not HotKeys(df.dropna(), ["key"])


def test_replicate_rows_emits_each_replica_once(spark):
    replicated_df = replicate_rows(
        create_df_from_rows(spark, [(1,), (700,)], "n int"), F.col("n"), 700, "number"
    )
    assert to_sorted_tuples(replicated_df) == [
        (n, replica_id) for n in (1, 700) for replica_id in range(n)
    ]


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how, null_safe):
    lookup_df = create_df_from_rows(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("absent", 5)],
        "key string, extra int",
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, null_safe)
    assert_same_rows(joined_df, join_on(skewed, lookup_df, ["key"], how, null_safe))


@pytest.mark.usefixtures("large_table_plans")
def test_many_to_many_join_matches_plain_join_and_distributes_hot_key(skewed):
    right_df = skewed.withColumnRenamed("value", "other")
    joined_df = join_many_to_many(skewed, right_df, ["key"])
    assert_same_rows(joined_df, skewed.join(right_df, "key"))
    partition_sizes = [
        count
        for _, count in to_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


@pytest.mark.parametrize("descending", [False, True])
def test_blockwise_running_sums_match_window_functions(spark, descending):
    ids = [
        -(2**63),
        -70_000,
        -1,
        0,
        1,
        65_535,
        65_536,
        200_000,
        2**40,
        2**40 + 1,
        2**41,
        2**63 - 1,
    ]
    values_by_key = {
        "a": range(12),
        "b": [None] * 6 + [5] + [None] * 5,
        "c": [None] * 12,
    }
    rows = [
        (key, *row) for key, values in values_by_key.items() for row in zip(ids, values)
    ]
    df = create_df_from_rows(spark, rows, "key string, id bigint, value int")
    window = Window.partitionBy("key").orderBy(
        F.desc("id") if descending else F.asc("id")
    )
    ordering = order_by_id("id").reversed() if descending else order_by_id("id")
    sums_df = with_running_sums(
        df, ["key"], ordering, {"total": F.col("value"), "number": F.lit(1)}
    )
    assert_same_rows(
        sums_df,
        df.select("*", F.sum("value").over(window), F.row_number().over(window)),
    )


def test_rank_sorted_files_handles_ties_across_files(spark, skewed, tmp_path):
    sorted_dir = str(tmp_path / "sorted")
    skewed.orderBy("key", "value").write.option("maxRecordsPerFile", 70).parquet(
        sorted_dir
    )
    ranked_df = rank_sorted_files(spark.read.parquet(sorted_dir), ["key"], "rank")
    assert_same_rows(
        ranked_df, skewed.select("*", F.rank().over(Window.orderBy("key")))
    )


@pytest.mark.parametrize("k", [1, 150, 300, 301, 555, 900])
def test_find_kth_smallest_returns_exact_order_statistic(skewed, k):
    assert (
        find_kth_smallest(skewed, "value", k, 900, sortable=2)
        == to_sorted_tuples(skewed.select("value"))[k - 1][0]
    )


@pytest.mark.parametrize(
    "values", [[3.0], [3.0, 2.0, 2.0, 4.0], [0.0, 0.0, 0.0, 9.0], [5.0, 1.0, 7.0]]
)
def test_exact_median(spark, values):
    assert exact_median(
        create_df_from_rows(spark, zip(values), "v double"), "v", len(values)
    ) == np.median(values)


@pytest.mark.parametrize("ranks", [[300, 301], [450, 451], [900, 1, 555]])
def test_find_kth_smallest_handles_multiple_ranks_and_ties(skewed, ranks):
    ordered = to_sorted_tuples(skewed.select("value"))
    assert find_kth_smallest(skewed, "value", ranks, 900, sortable=20) == [
        ordered[rank - 1][0] for rank in ranks
    ]


@pytest.mark.parametrize(("sortable", "passes"), [(1_000, 1), (50, 3)])
def test_exact_median_shares_scans_for_both_middle_values(spark, sortable, passes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(1_000).select(
        F.when(F.col("id") < 900, F.col("id") ** 2).alias("v")
    )
    assert (
        exact_median(df.mapInArrow(count_rows, df.schema), "v", 900, sortable)
        == (449**2 + 450**2) / 2
    )
    assert rows_read.value == passes * 1_000


def test_find_frequent_values_when_cardinality_far_exceeds_counters(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 3 == 0, "third")
        .when(row_id % 600 % 199 == 1, "edge")
        .when(row_id % 1500 == 2, "rare")
    )
    df = spark.range(0, 300_000, 1, 6).select(
        value.otherwise(row_id.cast("string")).alias("v")
    )
    exact_counts = dict(
        to_sorted_tuples(df.groupBy("v").count().filter("count >= 750"))
    )
    assert exact_counts["edge"] == 1_500
    assert dict(
        to_sorted_tuples(find_frequent_values(df, "v", 0.005, "n"))
    ) == pytest.approx(exact_counts, abs=375)


def test_histogram_bins_include_their_upper_edge(spark):
    values = [("a", v) for v in (0, 1, 1.5, 2, None)] + [(None, 7), (None, 7)]
    bins_df = compute_histogram(
        create_df_from_rows(spark, values, "key string, v double"), ["key"], "v", 2
    )
    assert to_sorted_tuples(bins_df) == [
        (None, 1, 7, 2, 7),
        (None, 2, 7, 0, 7),
        ("a", 1, 1, 2, 1.125),
        ("a", 2, 2, 2, 1.125),
    ]


@pytest.mark.parametrize("size", [0, 1, 142_451, 250_000])
def test_exact_sample_has_requested_size(spark, size):
    df = spark.range(250_000)
    assert df.filter(in_exact_sample(df, "id", size, 250_000, seed=3)).count() == size


def test_collect_sample_is_partition_invariant(spark):
    samples = [
        collect_sample(spark.range(0, 9_000, 1, partitions), "id", 50, 9_000, 1, "test")
        for partitions in (1, 6)
    ]
    assert samples[0].num_rows == 50 and samples[0].equals(samples[1])


def test_random_positions_are_independent_of_block_count(spark):
    few_blocks, many_blocks = (
        to_sorted_tuples(with_random_positions(spark.range(500), [], "id", count, 1))
        for count in (500, 2**40)
    )
    assert few_blocks == many_blocks and sorted(
        position for _, position in few_blocks
    ) == list(range(1, 501))


def test_reduce_batches_handles_many_partitions_and_empty_input(spark):
    def summarise(batch):
        return np.array([batch.num_rows, to_vector(batch["id"]).sum()])

    assert reduce_batches(spark.range(0, 1_000, 1, 70), summarise).tolist() == [
        1_000,
        499_500,
    ]
    assert reduce_batches(spark.range(0), summarise) is None


def test_unpersisted_blocks_are_recomputed_deterministically(spark):
    def order_sensitive_checksum(block_id, matrix):
        return np.array(
            [len(matrix), (block_id + 1) * np.arange(len(matrix)) @ matrix[:, 0]]
        )

    with RowBlocks(
        spark.range(1_000).repartition(7), ["id"], F.array("id"), blocks=9
    ) as blocks:
        before = blocks.total(order_sensitive_checksum)
        blocks.packed.unpersist(blocking=True)
        assert (
            before[0] == 1_000
            and (blocks.total(order_sensitive_checksum) == before).all()
        )


@pytest.mark.parametrize(
    "part_bytes", [64, 16, 8], ids=["broadcast", "broadcast_in_parts", "tiles"]
)
def test_cross_join_models_emits_each_pair_once(spark, monkeypatch, part_bytes):
    monkeypatch.setattr("tallyfold.operators.scoring.BROADCAST_BYTES", part_bytes)
    joined_df = cross_join_models(
        spark.range(30), spark.range(7).toDF("model"), F.lit(8)
    )
    assert to_sorted_tuples(joined_df) == [
        (model, row) for model in range(7) for row in range(30)
    ]
    assert (
        "CoGroups" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == (part_bytes == 8)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("filter_words", [1, 2**22])
def test_bloom_filter_join_matches_plain_join(spark, monkeypatch, how, filter_words):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    large_df = spark.range(300).selectExpr("nullif(id, 7) AS key", "id AS own")
    small_df = spark.range(0, 400, 7).selectExpr(
        "int(nullif(id, 14)) AS key", "id AS other"
    )
    assert_same_rows(
        joins.bloom_filter_join(large_df, small_df, "key", how),
        large_df.join(small_df, "key", how),
    )
    assert (
        filter_words == 1
        or joins.split_by_bloom_filter(large_df, small_df, "key")[0].count() < 50
    )
