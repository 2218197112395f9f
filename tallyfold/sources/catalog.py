"""Register tables and views in the session catalog for downstream SQL queries."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rebuild_table(
    df: DataFrame, table_name: str, schema: str, base_dir: str
) -> DataFrame:
    """Drop and recreate an external table with the declared schema, insert `df` and return the table.

    Each build writes to a new location under `base_dir`, so files from a previous or interrupted build are
    never read. Only the catalog entry is dropped. Raises ValueError if the existing table is not external,
    because dropping a managed table would also delete its files.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table_name} exists and is not an external table; drop it or choose another name"
        )
    declared_schema = StructType.fromDDL(schema)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema}) USING parquet LOCATION :location",
        {"name": table_name, "location": f"{base_dir}/{table_name}/{uuid4().hex}"},
    )
    df.select(
        [F.col(field.name).cast(field.dataType) for field in declared_schema]
    ).write.insertInto(table_name)
    return spark.table(table_name)


def create_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads it. No data is materialized."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
