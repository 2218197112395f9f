"""Equi-joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_vector
from tallyfold.operators.sizing import (
    repartition_round_robin,
    estimate_size_bytes,
    fits_broadcast,
    group_across_tasks,
    spread,
    get_parallelism,
)
from tallyfold.operators.skew import HotKeys, tile_hot_keys, get_hot_key_threshold
from tallyfold.results import arrow_schema
from tallyfold.workspace import stage

_DEFAULT_TILE_ROWS = 4_000
# Filter sizing for `bloom_filter_join`: bytes of the materialised table per 64-bit word, and the maximum word count.
_BYTES_PER_FILTER_WORD, _FILTER_WORDS = 32, 2**21


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike `dropna`, this filter is pushed down to a Parquet scan."""
    return rows.filter(reduce(and_, (F.col(key).isNotNull() for key in keys)))


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on identically named keys, keeping the left side's key columns and column order.

    With `null_safe`, null keys match each other, as they do in `groupBy`.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(right_key)) for key, right_key in aliases.items()]
    condition = [
        key.eqNullSafe(right_key) if null_safe else key == right_key
        for key, right_key in key_pairs
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join to a lookup table with few rows per key, broadcasting it if it fits and salting hot keys otherwise."""
    if fits_broadcast(lookup):
        return join_on(rows, F.broadcast(lookup), keys, how, null_safe)
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return join_on(rows, lookup, keys, how, null_safe)
    salted = hot_keys.deal(rows, "_salt"), hot_keys.copy(lookup, "_salt")
    return join_on(*salted, [*keys, "_salt"], how, null_safe).drop("_salt")


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, using null-safe key equality.

    A window would shuffle a whole group to one task. Aggregates are usually far smaller than their size estimate,
    so they are materialised first; if they can then be broadcast, `rows` is not shuffled at all.
    """
    lookup = aggregates if fits_broadcast(aggregates) else stage(aggregates)
    return join_lookup(rows, lookup, keys, how, null_safe=True)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose key may be in `lookup` and definite non-matches.

    The Bloom filter has a bounded size. Exceeding its capacity only increases the false positive rate.
    """
    key_hash = F.xxhash64(F.col(key).cast(rows.schema[key].dataType))
    num_words = min(
        _FILTER_WORDS, 1 + estimate_size_bytes(lookup) // _BYTES_PER_FILTER_WORD
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words)).alias("_word")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    probed = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a materialised table that contains few of their keys, shuffling only candidate matches.

    A shuffle hash join avoids sorting the wide rows. `lookup` grows with the input, so it is never broadcast and
    the query plan is the same at every scale.
    """
    candidates, unmatched = split_by_bloom_filter(rows, lookup, key)
    joined = candidates.join(lookup.hint("shuffle_hash"), key, how)
    return (
        unmatched.unionByName(joined, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def get_max_tile_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a task should receive from each side of a many-to-many join."""
    return min(_DEFAULT_TILE_ROWS, get_hot_key_threshold(spark))


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that can repeat on both sides, where the output can be far larger than the inputs.

    Hot keys are split into tiles of about `get_max_tile_rows` rows per side, which are joined in separate tasks.
    """
    spark = left.sparkSession
    left, right = drop_null_keys(left, keys), drop_null_keys(right, keys)
    if fits_broadcast(right):
        return join_on(spread(left), F.broadcast(right), keys)
    hot_keys = (HotKeys(side, keys, get_max_tile_rows(spark)) for side in (left, right))
    *sides, tile_columns = tile_hot_keys(left, right, *hot_keys)
    left, right = (
        side.repartition(get_parallelism(spark), *keys, *tile_columns) for side in sides
    )
    return join_on(left, right.hint("merge"), [*keys, *tile_columns]).drop(
        *tile_columns
    )


def apply_with_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: HotKeys,
    id_columns: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each key's rows and its lookup row, salting hot keys to bound the group size.

    A wide lookup row, such as a matrix, is sent once per salted group, whereas a join would copy it to every row.
    """
    salted = hot_keys.deal(rows, "_salt", id_columns), hot_keys.copy(lookup, "_salt")
    return apply_to_cogroups(*salted, [key, "_salt"], func, schema)


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    keep_unmatched: bool = False,
    number: Column | None = None,
) -> DataFrame:
    """Apply `func` to the cogrouped rows of each key present on both sides. The keys must bound the group size.

    With `keep_unmatched`, `func` is also called for keys present only on the left. For `number`, see
    `group_across_tasks`.
    """
    out_schema = arrow_schema(schema)

    def apply_if_matched(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        should_apply = left_rows.num_rows and (right_rows.num_rows or keep_unmatched)
        return (
            func(left_rows, right_rows).cast(out_schema)
            if should_apply
            else out_schema.empty_table()
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    right = right.select([F.col(name).alias(name) for name in right.columns])
    left_groups, right_groups = (
        group_across_tasks(side, *keys, number=number) for side in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(apply_if_matched, schema)


def apply_to_cogroup_batches(
    rows: DataFrame,
    held: DataFrame,
    keys: Sequence[str],
    build_state: Callable[[pa.Table], object],
    func: Callable[[pa.Table, object], pa.Table],
    schema: str,
    number: Column,
    batch_size: int,
) -> DataFrame:
    """Stream each key's rows through `func(batch, state)` in batches of at most `batch_size` rows.

    The state is the result of `build_state` on the key's `held` (build-side) rows, or None if there are none.
    A task buffers only one key's `held` rows, regardless of the key's input or output size. Keys must be non-null
    and must determine `number`, which is passed to `repartition_round_robin`.
    """
    out_schema = arrow_schema(schema)
    row_columns = rows.columns
    build_columns = held.columns
    sort_columns = [*keys, "_streams"]

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            columns = [to_vector(batch[name]) for name in sort_columns]
            boundaries = (
                np.flatnonzero(
                    np.any([column[1:] != column[:-1] for column in columns], axis=0)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                for offset in range(start, end, batch_size):
                    yield [column[offset] for column in columns], batch[
                        offset : min(offset + batch_size, end)
                    ]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key = state = None
        for (*key, is_stream_side), chunks in groupby(
            split_by_key(batches), itemgetter(0)
        ):
            if key != last_key:
                last_key, state = key, None
            if is_stream_side:
                for _, chunk in chunks:
                    yield from func(pa.table(chunk.select(row_columns)), state).cast(
                        out_schema
                    ).to_batches()
            else:
                state = build_state(
                    pa.Table.from_batches(
                        [chunk.select(build_columns) for _, chunk in chunks]
                    )
                )

    tagged = held.withColumn("_streams", F.lit(False)), rows.withColumn(
        "_streams", F.lit(True)
    )
    combined = DataFrame.unionByName(*tagged, allowMissingColumns=True)
    return (
        repartition_round_robin(combined, number)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(process_partition, schema)
    )
