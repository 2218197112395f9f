"""Streaming deduplication of property sale records."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.records import deduplicate_records
from tallyfold.plans.housing.cleaning import SALE_KEYS
from tallyfold.sources.inputs import stream_input
from tallyfold.sources.tables import Output
from tallyfold.streaming.runner import consume

__all__ = ["housing_dedup_stream"]


def housing_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate records into `sales`, keeping the lowest `unique_id` per sale regardless of arrival order.

    Spark's streaming deduplication would keep the first record to arrive and hold every sale in the state store.
    """
    stream_df = stream_input(spark, data_dir, "housing", files_per_batch)
    output = Output(spark, output_dir)
    sales_table = output.table(
        "sales", stream_df.schema, SALE_KEYS, bucket_by=SALE_KEYS
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        sales_table.upsert(
            deduplicate_records(
                batch_df.unionByName(sales_table.matching(batch_df)),
                SALE_KEYS,
                "unique_id",
            ),
            label,
        )

    consume(stream_df, output, upsert_batch, every)
    return sales_table.read()
