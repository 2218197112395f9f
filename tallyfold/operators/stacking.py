"""Unions multiple DataFrames into one."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union DataFrames by column name, tagging each row with its source. Missing columns are filled with nulls."""
    tagged_dfs = [
        df.select(F.lit(source).alias(source_column), "*")
        for source, df in dfs_by_source.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
