"""Detects hot keys that are too large for one task and salts them, so that only those keys incur the overhead."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.sizing import get_parallelism

HOT_KEY_SETTING = "spark.tallyfold.hotKeyRows"
# Caps the number of hot keys collected and broadcast. Any omitted key holds under a millionth of the rows.
MAX_HOT_KEYS = 1_000_000
_DEFAULT_HOT_KEY_ROWS = 100_000
# Expected sample size for a key at the threshold, large enough to reliably detect a key of twice that size.
_SAMPLED_ROWS = 200
_MAX_INLINE_KEYS = 500
_COPIES_PER_TASK = 256


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


class HotKeys:
    """Keys with more than `threshold` rows, estimated from a sample of the key columns. Falsy if there are none.

    Hot key detection affects only how work is distributed, never the results. `df` can therefore be any
    cheap DataFrame with a similar key distribution, such as the raw input of the data being salted.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], threshold: int | None = None
    ):
        self.limit = threshold = threshold or get_hot_key_threshold(df.sparkSession)
        sample_fraction = min(1.0, _SAMPLED_ROWS / threshold)
        self._hash = F.xxhash64(
            *(F.col(key).cast(df.schema[key].dataType) for key in keys)
        )
        self._sizes = (
            df.select(self._hash.alias("_hot_key"))
            .sample(sample_fraction, seed=0)
            .groupBy("_hot_key")
            .agg(F.ceil(F.count("*") / (threshold * sample_fraction)).alias("_parts"))
            .filter(F.col("_parts") > 1)
            .orderBy(F.desc("_parts"), "_hot_key")
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )

    def __bool__(self) -> bool:
        return self._sizes.num_rows > 0

    def may_be_hot(self) -> Column:
        """Return a key-level predicate matching all hot keys, or every key if there are too many to inline."""
        if self._sizes.num_rows > _MAX_INLINE_KEYS:
            return F.lit(True)
        return self._hash.isin(self._sizes["_hot_key"].to_pylist())

    def deal(
        self, df: DataFrame, salt_column: str, id_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Add `salt_column`, which splits each hot key into buckets of about `self.limit` rows.

        The salt is derived from `id_columns` if given, which must uniquely identify a row. Other keys get salt 0.
        """
        if not self:
            return df.withColumn(salt_column, F.lit(0).cast("bigint"))
        if id_columns:
            df = df.withColumn(salt_column, F.xxhash64(F.lit(salt_column), *id_columns))
        else:
            # Duplicate rows differ only by position. Sorting keeps positions deterministic across task retries.
            sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns), *df.columns)
            df = sorted_df.withColumn(
                salt_column, F.xxhash64(F.monotonically_increasing_id())
            )
        return (
            self._with_parts(df)
            .withColumn(salt_column, F.pmod(salt_column, "_parts"))
            .drop("_parts")
        )

    def copy(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row for every salt value of its key, so that it joins each salted row exactly once."""
        if not self:
            return self.deal(df, salt_column)
        max_copies = self._sizes["_parts"][0].as_py()
        return replicate_rows(
            self._with_parts(df), F.col("_parts"), max_copies, salt_column
        ).drop("_parts")

    def _with_parts(self, df: DataFrame) -> DataFrame:
        bucket_counts = F.broadcast(df.sparkSession.createDataFrame(self._sizes))
        joined = df.join(bucket_counts, self._hash == F.col("_hot_key"), "left").drop(
            "_hot_key"
        )
        return joined.withColumn("_parts", F.coalesce("_parts", F.lit(1)))


def replicate_rows(
    df: DataFrame, n_copies: Column, max_copies: int, index_column: str
) -> DataFrame:
    """Replicate each row `n_copies` times with a zero-based `index_column`. `max_copies` is the largest `n_copies`.

    Large fan-outs are exploded in two steps with a shuffle in between, so that no single task writes every copy.
    """
    stride = 1 if max_copies <= _COPIES_PER_TASK else math.isqrt(max_copies)
    last_index = n_copies.cast("bigint") - 1
    coarse_df = df.withColumn(
        index_column, F.explode(F.sequence(F.lit(0), last_index, F.lit(stride)))
    )
    if stride == 1:
        return coarse_df
    fine_index = F.explode(
        F.sequence(
            index_column, F.least(F.col(index_column) + (stride - 1), last_index)
        )
    )
    return coarse_df.repartition(get_parallelism(df.sparkSession)).withColumn(
        index_column, fine_index
    )


def tile_hot_keys(
    left: DataFrame,
    right: DataFrame,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    id_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each side's hot keys and replicate the other side to match. Return both sides and the salt column names."""
    left_salt, right_salt = salt_columns = ["_left_part", "_right_part"]
    return (
        right_hot_keys.copy(
            left_hot_keys.deal(left, left_salt, id_columns), right_salt
        ),
        left_hot_keys.copy(
            right_hot_keys.deal(right, right_salt, id_columns), left_salt
        ),
        salt_columns,
    )
