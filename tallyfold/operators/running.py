"""Running sums and row numbers per key, computed in blocks to distribute hot keys across tasks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfold.functions.numeric import add_ignore_nulls
from tallyfold.functions.times import to_epoch_micros
from tallyfold.operators.skew import HotKeys


class Ordering(NamedTuple):
    """The sort columns for a key's rows, and the expressions that partition that order into blocks.

    `blocks` are listed from coarsest to finest, and each must be non-decreasing in the sort columns. A window
    partition then holds either the rows of one finest block or the block totals within one coarser block.
    """

    columns: Sequence[str]
    blocks: Sequence[Column]
    descending: bool = False

    def reversed(self) -> "Ordering":
        """Return this ordering with the sort direction reversed."""
        return self._replace(descending=not self.descending)


def order_by_counter(column: str) -> Ordering:
    """Order by an int, in blocks of 4,096 values."""
    return Ordering([column], [F.shiftright(column, 12)])


def order_by_id(column: str) -> Ordering:
    """Order by a dense or sparse bigint, in blocks of 65,536 values."""
    return Ordering([column], [F.shiftright(column, 40), F.shiftright(column, 16)])


def order_by_date(column: str) -> Ordering:
    """Order by a timestamp, in blocks of about seven weeks."""
    return Ordering([column], [F.shiftright(to_epoch_micros(column), 42)])


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    ordering: Ordering,
    sums: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a running sum per key, including the current row, for each name and expression in `sums`.

    Key and sort columns must be non-null and together identify a row. Null values are skipped, so a sum is null
    until the first non-null value. Block totals require a second pass; if `hot_keys` is given, only those keys
    are split into blocks.
    """
    no_hot_keys = hot_keys is not None and not hot_keys
    levels = [] if no_hot_keys else ordering.blocks
    is_split = F.lit(True) if hot_keys is None else hot_keys.may_be_hot()
    blocks = {
        f"_block{level}": F.coalesce(F.when(is_split, block), F.lit(0))
        for level, block in enumerate(levels)
    }
    partition_keys = [*keys, *blocks]
    blocked = df.withColumns(blocks)

    window = _build_running_window(
        partition_keys, ordering.columns, ordering.descending, last=Window.currentRow
    )
    local_sums = blocked.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sums.items()}
    )
    if not blocks:
        return local_sums

    exprs = {**sums, "_rows": F.lit(1)}
    totals = (
        blocked.filter(is_split)
        .groupBy(partition_keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
    )
    offsets = _compute_block_offsets(
        totals, list(keys), list(blocks), list(exprs), ordering.descending
    )
    return _add_block_offsets(local_sums, offsets, partition_keys, list(sums)).select(
        *df.columns, *sums
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    ordering: Ordering,
    output_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    return with_running_sums(df, keys, ordering, {output_column: F.lit(1)}, hot_keys)


def _compute_block_offsets(
    totals: DataFrame,
    keys: list[str],
    block_columns: list[str],
    sum_columns: list[str],
    descending: bool,
) -> DataFrame:
    """Compute the exclusive prefix sums of the block totals within each key."""
    *coarser, finest = block_columns
    parent_keys = keys + coarser
    window = _build_running_window(parent_keys, [finest], descending, last=-1)
    offsets = totals.select(
        *parent_keys,
        finest,
        *(F.sum(name).over(window).alias(name) for name in sum_columns),
    )
    if not coarser:
        return offsets
    parent_totals = totals.groupBy(parent_keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    return _add_block_offsets(
        offsets,
        _compute_block_offsets(parent_totals, keys, coarser, sum_columns, descending),
        parent_keys,
        sum_columns,
    )


def _add_block_offsets(
    df: DataFrame, offsets: DataFrame, keys: list[str], sum_columns: list[str]
) -> DataFrame:
    # Most keys have a single block and need no offset, so this side of the join is small or empty.
    lookup = offsets.filter(F.col("_rows") > 0).select(
        *keys, *(F.col(c).alias(f"_earlier{c}") for c in sum_columns)
    )
    adjusted_sums = {
        name: add_ignore_nulls(F.col(name), F.col(f"_earlier{name}"))
        for name in sum_columns
    }
    return df.join(lookup, keys, "left").withColumns(adjusted_sums).select(df.columns)


def _build_running_window(
    partition_by: list[str], order_by: Sequence[str], descending: bool, last: int
) -> WindowSpec:
    direction = F.desc if descending else F.asc
    window = Window.partitionBy(partition_by).orderBy(
        [direction(column) for column in order_by]
    )
    return window.rowsBetween(Window.unboundedPreceding, last)
