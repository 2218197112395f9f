"""Streaming jobs that update epidemic totals from daily reports, including arbitrarily late ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.numeric import percent
from tallyfold.operators.running import order_by_date, with_running_sums
from tallyfold.operators.skew import HotKeys
from tallyfold.plans.epidemic.panels import (
    DAY_KEYS,
    DEATH_COUNT_DIGITS,
    DOSE_COUNT_DIGITS,
    detail_rows,
    cast_counts,
)
from tallyfold.plans.epidemic.vaccination import sum_daily_doses, count_daily_reports
from tallyfold.sources.inputs import read_input, stream_input
from tallyfold.sources.tables import Output, Table
from tallyfold.streaming.runner import (
    consume,
    consume_aggregate,
    build_time_range_filter,
)
from tallyfold.workspace import cached, stage

__all__ = ["epidemic_totals_stream", "vaccination_total_stream"]

_DAILY_TOTALS_SCHEMA = "location string, date timestamp_ntz, day_vaccinations bigint, cumulative_vaccinations bigint"


def epidemic_totals_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain case and death counts per detail-level location in `totals`. Streaming state is one row per location."""
    reports_df = cast_counts(
        stream_input(spark, data_dir, "covid_deaths", files_per_batch),
        DEATH_COUNT_DIGITS,
    )
    totals_df = (
        detail_rows(reports_df)
        .groupBy("location")
        .agg(
            F.sum("new_cases").alias("cases"),
            F.sum("new_deaths").alias("deaths"),
            F.max("date").alias("last_date"),
        )
        .withColumn("death_pct", percent("deaths", "cases"))
    )
    output = Output(spark, output_dir)
    totals_table = output.table("totals", totals_df.schema, ["location"])
    consume_aggregate(totals_df, output, totals_table.upsert, every)
    return totals_table.read()


def recompute_affected_days(totals_table: Table, new_doses_df: DataFrame) -> DataFrame:
    """Recompute the totals for each location in `new_doses_df`, from its earliest affected date onward."""
    existing_df = totals_table.matching(new_doses_df, ["location"]).select(
        new_doses_df.columns
    )
    combined_df = existing_df.withColumn("is_new", F.lit(0)).union(
        new_doses_df.withColumn("is_new", F.lit(1))
    )
    daily_df = combined_df.groupBy(DAY_KEYS).agg(
        F.sum("day_vaccinations").alias("day_vaccinations"),
        F.max("is_new").alias("is_new"),
    )
    sums = {
        "cumulative_vaccinations": F.col("day_vaccinations"),
        "new_so_far": F.col("is_new"),
    }
    totals_df = with_running_sums(
        daily_df,
        ["location"],
        order_by_date("date"),
        sums,
        HotKeys(combined_df, ["location"]),
    )
    return totals_df.filter(F.col("new_so_far") > 0).drop("is_new", "new_so_far")


def vaccination_total_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain cumulative vaccinations in `totals` per location and date, limited to dates in the deaths panel."""
    output = Output(spark, output_dir)
    totals_table = output.table(
        "totals", _DAILY_TOTALS_SCHEMA, DAY_KEYS, bucket_by=["location"]
    )
    reports_df = stage(
        count_daily_reports(read_input(spark, data_dir, "covid_deaths")).orderBy(
            "date", "location"
        )
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            sum_daily_doses(
                batch_df, reports_df.filter(build_time_range_filter(batch_df, "date"))
            )
        ) as doses_df:
            totals_table.upsert(recompute_affected_days(totals_table, doses_df), label)

    stream_df = stream_input(spark, data_dir, "covid_vaccinations", files_per_batch)
    consume(
        cast_counts(stream_df, DOSE_COUNT_DIGITS).select(*DAY_KEYS, "new_vaccinations"),
        output,
        upsert_batch,
        every,
    )
    return totals_table.read()
