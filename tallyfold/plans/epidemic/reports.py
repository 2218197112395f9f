"""Compute rates, peaks and totals from the cases and deaths panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.numeric import percent
from tallyfold.operators.groups import filter_top_ranked
from tallyfold.operators.joins import join_group_aggregates
from tallyfold.operators.stacking import union_with_source
from tallyfold.plans.epidemic.panels import (
    DAY_KEYS,
    detail_rows,
    filter_by_location,
    read_deaths,
    filter_rollups,
)
from tallyfold.sources.tables import Output

__all__ = [
    "case_fatality_daily",
    "continent_summary",
    "deadliest_rows_per_continent",
    "epidemic_dashboard_export",
    "epidemic_exploration_report",
    "global_totals_reconcile",
    "negative_corrections",
    "peak_infection_rows",
    "population_infected_daily",
    "rollup_death_rate",
    "rollup_lowest_population_rows",
    "rollup_peaks",
    "rollup_populations",
]

WORLD = "World"
# Roll-ups that are not continents and would distort a comparison of continents.
NON_CONTINENT_ROLLUPS = ("World", "European Union", "International")


def _infected_pct() -> Column:
    return percent("total_cases", "population", places=2)


def _read_rollups_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_rollups(read_deaths(spark, data_dir)).filter(
        F.col("population").isNotNull()
    )


def case_fatality_daily(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute the case fatality rate, as a percentage, for each detail location and date."""
    death_pct = percent("total_deaths", "total_cases", places=2).alias("death_pct")
    daily_df = filter_by_location(detail_rows(read_deaths(spark, data_dir)), location)
    return daily_df.select(*DAY_KEYS, "total_deaths", "total_cases", death_pct)


def population_infected_daily(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute cumulative cases as a percentage of population for each detail location and date."""
    daily_df = filter_by_location(detail_rows(read_deaths(spark, data_dir)), location)
    return daily_df.select(*DAY_KEYS, _infected_pct().alias("infected_pct"))


def continent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continent's sum of new cases and the highest death count among its locations."""
    return (
        detail_rows(read_deaths(spark, data_dir))
        .groupBy("continent")
        .agg(
            F.sum("new_cases").alias("cases"),
            F.max("total_deaths").alias("highest_deaths"),
        )
    )


def global_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global cases and deaths in three ways to reconcile detail rows with the published `World` series."""
    panel = read_deaths(spark, data_dir)
    is_detail = F.col("continent").isNotNull()
    is_world = F.col("location") == WORLD
    agg_specs = [
        ("detail_sum", is_detail, F.sum, "new_cases", "new_deaths"),
        ("world_sum", is_world, F.sum, "new_cases", "new_deaths"),
        ("world_max", is_world, F.max, "total_cases", "total_deaths"),
    ]
    totals = [
        F.struct(
            F.lit(basis).alias("basis"),
            agg_func(F.when(condition, F.col(cases_col))).alias("cases"),
            agg_func(F.when(condition, F.col(deaths_col)))
            .cast("bigint")
            .alias("deaths"),
        )
        for basis, condition, agg_func, cases_col, deaths_col in agg_specs
    ]
    return panel.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cases retracted through negative daily counts for each detail location."""
    corrections = detail_rows(read_deaths(spark, data_dir)).filter(
        F.col("new_cases") < 0
    )
    return corrections.groupBy("location").agg(
        (-F.sum("new_cases")).alias("corrected_cases")
    )


def peak_infection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with each location's highest case count or highest rounded infection rate.

    The two peaks can differ if the population was revised. All ties are included.
    """
    daily_df = read_deaths(spark, data_dir).select(
        *DAY_KEYS, "total_cases", _infected_pct().alias("infected_pct")
    )
    peaks = daily_df.groupBy("location").agg(
        F.max("total_cases").alias("peak_cases"),
        F.max("infected_pct").alias("peak_pct"),
    )
    flagged = join_group_aggregates(daily_df, peaks, ["location"]).select(
        *daily_df.columns,
        F.col("total_cases").eqNullSafe(F.col("peak_cases")).alias("top_count"),
        F.col("infected_pct").eqNullSafe(F.col("peak_pct")).alias("top_rate"),
    )
    return flagged.filter(F.col("top_count") | F.col("top_rate"))


def deadliest_rows_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows with the highest death count in each continent, including ties."""
    details = detail_rows(read_deaths(spark, data_dir))
    death_counts = details.select(
        "continent", "location", F.col("total_deaths").alias("death_count")
    )
    return filter_top_ranked(death_counts, ["continent"], "death_count")


def rollup_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest cumulative cases and deaths published for each roll-up."""
    return (
        filter_rollups(read_deaths(spark, data_dir))
        .groupBy("location")
        .agg(
            F.max("total_cases").alias("highest_cases"),
            F.max("total_deaths").alias("highest_deaths"),
        )
    )


def rollup_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roll-up's distinct population values; revisions produce multiple rows."""
    return (
        _read_rollups_with_population(spark, data_dir)
        .select("location", "population")
        .distinct()
    )


def rollup_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each roll-up's highest death count as a percentage of its highest population."""
    return (
        _read_rollups_with_population(spark, data_dir)
        .groupBy("location")
        .agg(
            F.max("total_deaths").alias("total_deaths"),
            F.max("population").alias("total_population"),
        )
        .withColumn("death_rate", percent("total_deaths", "total_population", places=4))
    )


def rollup_lowest_population_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with each roll-up's lowest published population."""
    populations = _read_rollups_with_population(spark, data_dir).select(
        *DAY_KEYS, "population"
    )
    return filter_top_ranked(populations, ["location"], "population", lowest=True)


def location_peaks(panel: DataFrame) -> DataFrame:
    """Compute each location's peak cases and infection rate, with separate peak deaths for detail and roll-up rows."""
    is_detail = F.col("continent").isNotNull()
    deaths = F.col("total_deaths")
    return panel.groupBy("location").agg(
        F.max("total_cases").alias("highest_cases"),
        F.max(_infected_pct()).alias("highest_infected_pct"),
        F.max(F.when(is_detail, deaths)).alias("detail_deaths"),
        F.max(F.when(~is_detail, deaths)).alias("rollup_deaths"),
        F.bool_or(is_detail).alias("is_detail"),
        F.bool_or(~is_detail).alias("is_rollup"),
    )


def epidemic_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all locations by peak infection rate and by deaths, and return each location's peaks.

    The panel is scanned once to build `location_peaks`. The sorted tables `infection_ranking`,
    `detail_death_ranking` and `rollup_death_ranking` are derived from that table.
    """
    output = Output(spark, output_dir)
    peaks = output.replace(
        "location_peaks", location_peaks(read_deaths(spark, data_dir))
    )

    def rank_locations(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("location", *columns).orderBy(F.desc(columns[-1]), "location")

    output.replace_all(
        {
            "infection_ranking": rank_locations(
                peaks, "highest_cases", "highest_infected_pct"
            ),
            "detail_death_ranking": rank_locations(
                peaks.filter("is_detail"), "detail_deaths"
            ),
            "rollup_death_ranking": rank_locations(
                peaks.filter("is_rollup"), "rollup_deaths"
            ),
        }
    )
    return peaks.drop("is_detail", "is_rollup")


def compute_global_death_pct(panel: DataFrame) -> DataFrame:
    """Sum new cases and deaths across all detail rows, and add deaths as a percentage of cases."""
    totals = detail_rows(panel).agg(
        F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")
    )
    return totals.withColumn("pct", percent("deaths", "cases"))


def sum_deaths_by_rollup(
    panel: DataFrame, excluded: Sequence[str] = NON_CONTINENT_ROLLUPS
) -> DataFrame:
    """Sum new deaths per roll-up, skipping null and excluded locations."""
    location = F.col("location")
    included_rollups = filter_rollups(panel).filter(
        location.isNotNull() & ~location.isin(*excluded)
    )
    return included_rollups.groupBy("location").agg(F.sum("new_deaths").alias("deaths"))


def compute_peak_infection(panel: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the highest case count and highest unrounded infection percentage per group."""
    return panel.groupBy(*group_keys).agg(
        F.max("total_cases").alias("cases"),
        F.max(percent("total_cases", "population")).alias("pct"),
    )


def epidemic_dashboard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `global`, `rollup`, `location` and `daily` dashboard extracts, and return their union."""
    panel = read_deaths(spark, data_dir)
    location_keys = ["location", "population"]
    daily_keys = ["location", "population", "date"]
    extracts = Output(spark, output_dir).replace_all(
        {
            "global": compute_global_death_pct(panel),
            "rollup": sum_deaths_by_rollup(panel).orderBy(F.desc("deaths"), "location"),
            "location": compute_peak_infection(panel, location_keys).orderBy(
                F.desc("pct"), *location_keys
            ),
            "daily": compute_peak_infection(panel, daily_keys).orderBy(
                F.desc("pct"), *daily_keys
            ),
        }
    )
    return union_with_source(extracts, "extract_name").select(
        "extract_name", *daily_keys, "cases", "deaths", "pct"
    )
