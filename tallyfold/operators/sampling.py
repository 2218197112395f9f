"""Seeded samples and permutations of rows with a unique bigint id. Callers supply the row count."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.draws import random_bits, uniform
from tallyfold.operators.ranking import find_kth_smallest
from tallyfold.operators.running import Ordering, with_row_numbers

_BLOCK_BITS = 16


def in_exact_sample(
    df: DataFrame, id_column: str, size: int, row_count: int, seed: int
) -> Column:
    """Return a predicate that selects exactly `size` random rows.

    The sample consists of the rows with the smallest random keys. Only the cutoff key is computed, so filtering
    on the predicate or its negation needs neither a sort nor a join.
    """
    if size == 0:
        return F.lit(False)
    random_key = random_bits(seed, "sample", id_column)
    return random_key <= find_kth_smallest(df, random_key, size, row_count)


def oversample(
    df: DataFrame, id_column: str, size: int, row_count: int, seed: int, rng_stream: str
) -> DataFrame:
    """Sample slightly more than `size` rows using only a filter, with a margin of six standard deviations."""
    return df.filter(
        uniform(seed, rng_stream, id_column)
        < (size + 6 * math.sqrt(size) + 36) / max(row_count, 1)
    )


def collect_sample(
    df: DataFrame, id_column: str, size: int, row_count: int, seed: int, rng_stream: str
) -> pa.Table:
    """Collect `size` random rows to the driver in random order, or all rows if there are fewer."""
    candidates = oversample(df, id_column, size, row_count, seed, rng_stream)
    return (
        candidates.orderBy(uniform(seed, rng_stream, id_column), id_column)
        .limit(size)
        .toArrow()
    )


def with_random_positions(
    df: DataFrame, keys: Sequence[str], id_column: str, row_count: int, seed: int
) -> DataFrame:
    """Add a 1-based `position` from an independent, uniformly random permutation of each key's `row_count` rows."""
    leading_bits = max(3, row_count.bit_length() - _BLOCK_BITS)
    levels = (
        [leading_bits // 2, leading_bits]
        if leading_bits > _BLOCK_BITS
        else [leading_bits]
    )
    ordering = Ordering(
        ["_draw"], [F.shiftright("_draw", 64 - bits) for bits in levels]
    )
    with_random_key = df.withColumn(
        "_draw", random_bits(seed, "shuffle", *keys, id_column)
    )
    return with_row_numbers(with_random_key, keys, ordering, "position").drop("_draw")
