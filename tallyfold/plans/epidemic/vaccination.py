"""Compute cumulative vaccinations and population coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions.numeric import percent, rounded_percent
from tallyfold.operators.joins import (
    join_lookup,
    join_many_to_many,
    get_max_tile_rows,
    drop_null_keys,
)
from tallyfold.operators.running import order_by_date, with_running_sums
from tallyfold.operators.skew import HotKeys
from tallyfold.plans.epidemic.panels import (
    DAY_KEYS,
    detail_rows,
    filter_by_location,
    read_deaths,
    read_vaccinations,
)
from tallyfold.sources.catalog import create_temp_view, rebuild_table
from tallyfold.sources.tables import Output

__all__ = ["vaccination_rate_table", "vaccination_rate_view"]

STORED_TOTALS_SCHEMA = """
    continent string, location string, date timestamp_ntz, population decimal(18,0),
    new_vaccinations decimal(18,0), cumulative_vaccinations decimal(18,0)"""


def count_daily_reports(deaths: DataFrame) -> DataFrame:
    """Count the rows in the deaths panel for each location and date."""
    return (
        drop_null_keys(deaths, DAY_KEYS)
        .groupBy(DAY_KEYS)
        .agg(F.count("*").alias("n_reports"))
    )


def sum_daily_doses(vaccinations: DataFrame, report_counts: DataFrame) -> DataFrame:
    """Sum doses for each location and date present in both panels, multiplied by the deaths panel's row count.

    Equivalent to summing over the joined panels, but pre-aggregates each side to one row per join key.
    """
    doses = vaccinations.groupBy(DAY_KEYS).agg(F.sum("new_vaccinations").alias("doses"))
    daily_total = (F.col("doses") * F.col("n_reports")).alias("day_vaccinations")
    return doses.join(report_counts, DAY_KEYS).select(*DAY_KEYS, daily_total)


def cumulative_vaccinations(vaccinations: DataFrame, deaths: DataFrame) -> DataFrame:
    """Join the panels on location and date and add each location's running total of doses.

    Rows with the same location and date get the same total, which is null until the first reported count.
    """
    vaccinations = drop_null_keys(vaccinations, DAY_KEYS).select(
        "continent", *DAY_KEYS, "new_vaccinations"
    )
    deaths = drop_null_keys(deaths, DAY_KEYS).select(*DAY_KEYS, "population")
    locations = vaccinations.select("location").union(deaths.select("location"))
    hot_keys = HotKeys(locations, ["location"], get_max_tile_rows(deaths.sparkSession))
    is_hot = hot_keys.may_be_hot()

    running_total = F.sum("new_vaccinations").over(
        Window.partitionBy("location").orderBy("date")
    )
    joined = vaccinations.filter(~is_hot).join(deaths.filter(~is_hot), DAY_KEYS)
    totals = joined.withColumn("cumulative_vaccinations", running_total)
    if hot_keys:
        totals = totals.unionByName(
            _compute_hot_location_totals(
                vaccinations.filter(is_hot), deaths.filter(is_hot)
            )
        )
    return totals.select(
        "continent",
        *DAY_KEYS,
        "population",
        "new_vaccinations",
        "cumulative_vaccinations"
    )


def _compute_hot_location_totals(
    vaccinations: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Compute running totals for locations too large for one task by pre-aggregating per day and joining back."""
    daily_doses = sum_daily_doses(vaccinations, count_daily_reports(deaths))
    totals = with_running_sums(
        daily_doses,
        ["location"],
        order_by_date("date"),
        {"cumulative_vaccinations": F.col("day_vaccinations")},
    )
    return join_many_to_many(
        join_lookup(deaths, totals.drop("day_vaccinations"), DAY_KEYS),
        vaccinations,
        DAY_KEYS,
    )


def vaccination_rate_view(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    view: str = "vaccination_totals_view",
) -> DataFrame:
    """Create a temp view of running totals for detail locations, and return its rows with the percentage vaccinated."""
    vaccinations = filter_by_location(
        detail_rows(read_vaccinations(spark, data_dir)), location
    )
    totals = cumulative_vaccinations(
        vaccinations, filter_by_location(read_deaths(spark, data_dir), location)
    )
    vaccinated_pct = percent("cumulative_vaccinations", "population", places=2)
    return create_temp_view(totals, view).withColumn("vaccinated_pct", vaccinated_pct)


def vaccination_rate_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    location: str | None = None,
    table: str = "vaccination_totals",
) -> DataFrame:
    """Rebuild the catalog table of running totals, including roll-ups, and return its rows with integer percentages.

    The table always contains every location; `location` filters only the returned DataFrame.
    """
    totals = cumulative_vaccinations(
        read_vaccinations(spark, data_dir), read_deaths(spark, data_dir)
    )
    stored = rebuild_table(
        totals, table, STORED_TOTALS_SCHEMA, Output(spark, output_dir).folder
    )
    vaccinated_pct = rounded_percent("cumulative_vaccinations", "population")
    return filter_by_location(stored, location).withColumn(
        "vaccinated_pct", vaccinated_pct
    )
