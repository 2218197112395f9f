"""Build DataFrames from the small driver-side results of a distributed fit."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def create_df_from_columns(
    spark: SparkSession, columns: Sequence, schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from lists, NumPy arrays or Arrow arrays.

    Reading the result does not require a Python worker.
    """
    target_schema = arrow_schema(schema)
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, target_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=target_schema), schema
    ).coalesce(1)


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from zero or more row tuples. See `create_df_from_columns`."""
    return create_df_from_columns(
        spark, list(zip(*rows)) or [[]] * len(arrow_schema(schema)), schema
    )
