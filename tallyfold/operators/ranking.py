"""Exact global ranks and order statistics, computed without shuffling the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.numeric import as_column
from tallyfold.operators.joins import join_lookup
from tallyfold.operators.sizing import limit_to_parallelism
from tallyfold.workspace import stage

MAX_SORT_VALUES = 100_000
_QUANTILE_ACCURACY = 10_000


def rank_sorted_files(
    sorted_df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global rank (1 plus the number of strictly smaller rows) to a scan of Parquet files sorted ascending.

    A row's position is its index in its file plus the row counts of the preceding files, and its rank is the first
    position of its value. Only a value that ends a file can span multiple files.
    """
    df = sorted_df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_index": F.col("_metadata.row_index"),
            "_value": F.struct(*order_by),
        }
    )
    file_stats = df.groupBy("_file").agg(
        F.count("*").alias("size"),
        F.min("_value").alias("first"),
        F.max(F.struct("_value", (-F.col("_index")).alias("back"))).alias("last"),
    )
    # An unpartitioned window is safe here because there is only one row per file.
    preceding_files = Window.orderBy("first", "last._value", "_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_stats = stage(
        file_stats.withColumn(
            "_offset", F.coalesce(F.sum("size").over(preceding_files), F.lit(0))
        )
    )
    boundaries = file_stats.groupBy("last._value").agg(
        F.min(F.col("_offset") - F.col("last.back")).alias("_start")
    )

    df = join_lookup(df, file_stats.select("_file", "_offset"), ["_file"]).drop("_file")
    df = join_lookup(df, boundaries, ["_value"], "left")
    start_in_file = F.col("_offset") + F.min("_index").over(
        Window.partitionBy("_offset", *order_by)
    )
    return df.select(
        *sorted_df.columns,
        (F.coalesce("_start", start_in_file) + 1).alias(output_column),
    )


def find_kth_smallest(
    df: DataFrame,
    value: Column | str,
    k: int | list[int],
    count: int,
    sortable: int = MAX_SORT_VALUES,
):
    """Return the exact `k`-th smallest (1-based) of a column's `count` non-null values, or a list if `k` is a list.

    Each iteration brackets the result with approximate quantiles and locates it with exact counts, narrowing the
    search about 2,000-fold. Once at most `sortable` values remain, a top-k query finishes the search.
    Nearby ranks share all of these passes.
    """
    ranks = k if isinstance(k, list) else [k]
    if not 1 <= min(ranks) <= max(ranks) <= count:
        raise ValueError(f"there is no value number {k} among {count}")
    values_df = limit_to_parallelism(
        df.select(as_column(value).alias("number")).filter(F.col("number").isNotNull())
    )
    values_by_rank = _find_values_at_ranks(values_df, ranks, count, sortable)
    return (
        [values_by_rank[rank] for rank in k]
        if isinstance(k, list)
        else values_by_rank[k]
    )


def _find_values_at_ranks(
    df: DataFrame, ranks: list[int], count: int, sortable: int
) -> dict:
    """Map each rank to its value. The pivots bracket the first rank, with enough margin to cover adjacent ranks."""
    column = F.col("number")
    if count <= sortable:
        smallest_rows = df.orderBy(column).take(max(ranks))
        return {rank: smallest_rows[:rank][-1].number for rank in ranks}

    margin = 2 / _QUANTILE_ACCURACY + 2 / count
    quantiles = [
        max(ranks[0] / count - margin, 0.0),
        min(ranks[0] / count + margin, 1.0),
    ]
    low, high = df.agg(
        F.percentile_approx(column, quantiles, _QUANTILE_ACCURACY)
    ).first()[0]
    range_filters = [
        column < low,
        column == low,
        (column > low) & (column < high),
        (column > low) & (column >= high),
    ]
    range_sizes = df.agg(*map(F.count_if, range_filters)).first()
    values_by_rank, offset = {}, 0
    for range_index, size in enumerate(range_sizes):
        local_ranks = [
            rank - offset for rank in ranks if offset < rank <= offset + size
        ]
        if range_index == 1 or not local_ranks:
            values = dict.fromkeys(local_ranks, low)
        else:
            values = _find_values_at_ranks(
                df.filter(range_filters[range_index]), local_ranks, size, sortable
            )
        values_by_rank |= {offset + rank: value for rank, value in values.items()}
        offset += size
    return values_by_rank


def exact_median(
    df: DataFrame, value_column: str, count: int, sortable: int = MAX_SORT_VALUES
) -> float | None:
    """Return the median of a column's `count` non-null values. Spark's `median` would collect them in one task."""
    if count == 0:
        return None
    middle_ranks = sorted({(count + 1) // 2, count // 2 + 1})
    return sum(
        find_kth_smallest(df, value_column, middle_ranks, count, sortable)
    ) / len(middle_ranks)
