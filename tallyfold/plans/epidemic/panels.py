"""Read the two daily panels, cast their count columns, and split them into detail and roll-up rows.

Each panel mixes individual locations with published roll-ups such as continents and `World`. Only roll-ups
have a null continent. Summing both kinds of row together counts the same values several times.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.text import parse_count
from tallyfold.operators.ranking import rank_sorted_files
from tallyfold.operators.stacking import union_with_source
from tallyfold.sources.inputs import read_input
from tallyfold.sources.tables import Output

__all__ = ["epidemic_panel_load", "panel_detail_export"]

DAY_KEYS = ["location", "date"]
# Count columns that arrive as strings, mapped to their maximum number of digits.
DEATH_COUNT_DIGITS = {"total_deaths": 9, "new_deaths": 9}
DOSE_COUNT_DIGITS = {"new_vaccinations": 12, "total_vaccinations": 12}


def cast_counts(panel: DataFrame, digit_limits: Mapping[str, int]) -> DataFrame:
    """Cast string count columns to integers; unparseable values become null."""
    return panel.withColumns(
        {name: parse_count(name, digits) for name, digits in digit_limits.items()}
    )


def count_cast_failures(digit_limits: Mapping[str, int]) -> Column:
    """Return the number of non-null count values in a raw row that fail to parse."""
    flags = (
        F.col(name).isNotNull() & parse_count(name, digits).isNull()
        for name, digits in digit_limits.items()
    )
    return sum((flag.cast("int") for flag in flags), F.lit(0))


def read_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cases and deaths panel, casting death counts to integers."""
    return cast_counts(read_input(spark, data_dir, "covid_deaths"), DEATH_COUNT_DIGITS)


def read_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vaccinations panel, casting dose counts to integers."""
    return cast_counts(
        read_input(spark, data_dir, "covid_vaccinations"), DOSE_COUNT_DIGITS
    )


def detail_rows(panel: DataFrame) -> DataFrame:
    """Return the rows for individual locations, excluding roll-ups."""
    return panel.filter(F.col("continent").isNotNull())


def filter_rollups(panel: DataFrame) -> DataFrame:
    """Return the published roll-up rows."""
    return panel.filter(F.col("continent").isNull())


def filter_by_location(df: DataFrame, location: str | None) -> DataFrame:
    """Return the rows for `location`, or all rows if it is None."""
    return df if location is None else df.filter(F.col("location") == location)


def epidemic_panel_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both raw panels into typed tables and return their union.

    Writes `deaths` and `vaccinations`. No rows are dropped: an unparseable count is loaded as null,
    and the raw row is copied to `deaths_unreadable` or `vaccinations_unreadable`.
    """
    panels = {
        "deaths": (read_input(spark, data_dir, "covid_deaths"), DEATH_COUNT_DIGITS),
        "vaccinations": (
            read_input(spark, data_dir, "covid_vaccinations"),
            DOSE_COUNT_DIGITS,
        ),
    }
    tables = {}
    for name, (raw, digit_limits) in panels.items():
        flagged = raw.withColumn("bad_counts", count_cast_failures(digit_limits))
        tables[name] = cast_counts(flagged, digit_limits)
        tables[f"{name}_unreadable"] = flagged.filter(F.col("bad_counts") > 0)
    stored = Output(spark, output_dir).replace_all(tables)
    combined = union_with_source({name: stored[name] for name in panels}, "panel")
    return combined.select(*combined.drop("bad_counts").columns, "bad_counts")


def panel_detail_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the detail rows sorted by location and date, and return them with their sort rank.

    Writes `detail_rows`, whose files preserve the sort order when read in filename order.
    """
    details = detail_rows(read_input(spark, data_dir, "covid_deaths"))
    export_df = details.select(
        *DAY_KEYS, "population", "total_cases", "new_cases", "total_deaths"
    )
    # Break ties by scan position so that even a heavily skewed key is spread across multiple files.
    stored = Output(spark, output_dir).replace(
        "detail_rows", export_df.orderBy(*DAY_KEYS, F.monotonically_increasing_id())
    )
    return rank_sorted_files(stored, DAY_KEYS, "sort_rank")
