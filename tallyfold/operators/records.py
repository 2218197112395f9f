"""Null imputation and deduplication for records with a unique bigint id. Siblings are records that share a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import (
    join_many_to_many,
    join_group_aggregates,
    drop_null_keys,
)
from tallyfold.operators.running import order_by_id, with_row_numbers
from tallyfold.operators.skew import HotKeys


def join_siblings(
    df: DataFrame, records: DataFrame, key: str, id_column: str, value_column: str
) -> DataFrame:
    """Join each row of `df` to every other record with the same key, adding `sibling_id` and `sibling_value`."""
    siblings = records.select(
        key,
        F.col(id_column).alias("sibling_id"),
        F.col(value_column).alias("sibling_value"),
    )
    return join_many_to_many(df, siblings, [key]).filter(
        F.col(id_column) != F.col("sibling_id")
    )


def fill_from_siblings(
    df: DataFrame, key: str, id_column: str, value_column: str
) -> DataFrame:
    """Fill nulls from the lowest-id record with the same key and a non-null value, adding its id as `donor_id`.

    Each key is first aggregated to a single donor, which avoids a many-to-many self-join, and only rows with a
    missing value are joined. Rows with a null key are not filled.
    """
    needs_fill = F.col(key).isNotNull() & F.col(value_column).isNull()
    donor_id = F.when(F.col(value_column).isNotNull(), F.col(id_column))
    donor_aggs = F.min_by(value_column, donor_id).alias(value_column), F.min(
        donor_id
    ).alias("donor_id")
    donors = (
        drop_null_keys(df, [key])
        .groupBy(key)
        .agg(*donor_aggs, F.bool_or(needs_fill).alias("_needed"))
    )
    filled = join_group_aggregates(
        df.filter(needs_fill).drop(value_column),
        donors.filter("_needed").drop("_needed"),
        [key],
        "left",
    )
    return df.filter(~needs_fill).unionByName(filled, allowMissingColumns=True)


def deduplicate_records(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Deduplicate on `keys`, keeping the record with the lowest id. Null keys compare as equal."""
    payload = F.struct(*(column for column in df.columns if column not in keys))
    deduplicated = df.groupBy(*keys).agg(F.min_by(payload, id_column).alias("_first"))
    return deduplicated.select(*keys, "_first.*").select(df.columns)


def find_duplicates(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return the records that `deduplicate_records` drops, adding the id of the retained record as `first_id`."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(id_column).alias("first_id"), F.count("*").alias("_entries"))
        .filter(F.col("_entries") > 1)
        .drop("_entries")
    )
    return join_group_aggregates(df, duplicate_keys, keys).filter(
        F.col(id_column) != F.col("first_id")
    )


def number_duplicates(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Number the rows of `find_duplicates` per key in id order, starting at 2 since the retained record is 1."""
    duplicates = find_duplicates(df, keys, id_column)
    numbered = with_row_numbers(
        duplicates,
        ["first_id"],
        order_by_id(id_column),
        output_column,
        HotKeys(df, keys),
    )
    return numbered.withColumn(output_column, F.col(output_column) + 1)
