"""Group aggregates and row-to-group comparisons. Null keys form their own group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import join_group_aggregates
from tallyfold.operators.sizing import limit_to_parallelism


def filter_top_ranked(
    df: DataFrame, keys: Sequence[str], value_column: str, lowest: bool = False
) -> DataFrame:
    """Return the rows with the highest (or lowest) value in each group, including ties.

    Nulls rank last, so a group with only null values returns all its rows.
    """
    top_values = df.groupBy(*keys).agg(
        (F.min if lowest else F.max)(value_column).alias(value_column)
    )
    return join_group_aggregates(df, top_values, [*keys, value_column], "left_semi")


def with_group_share(
    df: DataFrame, keys: Sequence[str], value_column: str, total: str, share: str
) -> DataFrame:
    """Add the group's `total` of a column and each row's `share` of it. The share is null if the total is zero."""
    with_total = join_group_aggregates(
        df, df.groupBy(*keys).agg(F.sum(value_column).alias(total)), keys
    )
    numerator = F.col(value_column).cast("double")
    denominator = F.col(total).cast("double")
    return with_total.withColumn(share, F.try_divide(numerator, denominator))


def value_counts(df: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count the rows for each distinct value of a column."""
    return df.groupBy(column).agg(F.count("*").alias(count_column))


def compute_mode(df: DataFrame, value: Column) -> object:
    """Return the most frequent value, choosing the largest on a tie, or None for empty input."""
    counts = df.groupBy(value.alias("value")).count()
    return counts.agg(F.max(F.struct("count", "value"))["value"]).first()[0]


def find_frequent_values(
    df: DataFrame, column: str, share: float, count_column: str
) -> DataFrame:
    """Find the values that account for at least `share` of the non-null rows, in one pass with fixed memory.

    Tasks exchange frequent-items sketches instead of values. Counts are off by less than a quarter of
    `share`, so no frequent value is missed and none below half that share is reported.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    # With m counters, the sketch's error is at most 3.5 / m of the row count. At most 2 / share values can qualify.
    max_items = math.ceil(2 / share)
    num_counters = math.ceil(32 / share)
    sketch = F.call_function(
        "approx_top_k", F.col(column), F.lit(max_items), F.lit(num_counters)
    )
    return (
        limit_to_parallelism(df.filter(F.col(column).isNotNull()))
        .agg(sketch.alias("top"), F.count("*").alias("n_rows"))
        .select("n_rows", F.inline("top"))
        .filter(F.col("count") >= 0.75 * share * F.col("n_rows"))
        .select(F.col("item").alias(column), F.col("count").alias(count_column))
    )


def mean_plus_stddev(value: Column | str) -> Column:
    """Return an aggregate for the mean plus the sample standard deviation, a conservative estimate over runs."""
    return F.avg(value) + F.stddev_samp(value)


def slope_through_origin(x: Column, y: Column) -> Column:
    """Return an aggregate for the least-squares slope of a line with no intercept."""
    return F.try_divide(F.sum(x * y), F.sum(x * x))


def compute_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, num_bins: int
) -> DataFrame:
    """Compute a histogram per group with `num_bins` equal-width bins from its min to its max, including empty bins.

    Each bin includes its upper edge, and the first also includes the minimum. The output columns are the keys,
    `bin` (1-based), `upper_edge`, `count` and `group_mean`. The input is scanned twice.
    """
    df = df.filter(F.col(value_column).isNotNull()).select(*keys, value_column)
    group_stats = df.groupBy(*keys).agg(
        F.min(value_column).alias("_low"),
        F.max(value_column).alias("_high"),
        F.avg(value_column).alias("group_mean"),
    )
    width = (F.col("_high") - F.col("_low")) / num_bins
    edges = [F.col("_low") + width * i for i in range(1, num_bins)] + [F.col("_high")]
    bin_index = sum(
        ((F.col(value_column) > edge).cast("int") for edge in edges[:-1]), F.lit(1)
    )
    counts = F.array(*(F.count_if(F.col("_bin") == i) for i in range(1, num_bins + 1)))
    return (
        join_group_aggregates(df, group_stats, keys)
        .withColumn("_bin", bin_index)
        .groupBy(*keys, "_low", "_high", "group_mean")
        .agg(counts.alias("_counts"))
        .select("*", F.posexplode("_counts").alias("_index", "count"))
        .select(
            *keys,
            (F.col("_index") + 1).alias("bin"),
            F.array(*edges)[F.col("_index")].alias("upper_edge"),
            "count",
            "group_mean",
        )
    )
