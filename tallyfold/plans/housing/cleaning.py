"""Cleans the property sales: dates, missing and compound addresses, the vacancy flag and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.text import split_last_parts, recode, split_at_first
from tallyfold.operators.records import fill_from_siblings, find_duplicates
from tallyfold.sources.inputs import read_input
from tallyfold.sources.tables import Output, Table
from tallyfold.workspace import stage

__all__ = ["address_fill_merge", "housing_clean"]

# Deduplication key: records that match on these columns describe the same sale.
SALE_KEYS = [
    "parcel_id",
    "property_address",
    "sale_date",
    "sale_price",
    "legal_reference",
]
# Maps abbreviated vacancy flags to their full labels.
VACANCY_LABELS = {"Y": "Yes", "N": "No"}


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Fill missing property addresses from the parcel's earliest record that has one, adding `donor_id`."""
    return fill_from_siblings(sales, "parcel_id", "unique_id", "property_address")


def standardise(sales: DataFrame) -> DataFrame:
    """Normalise the vacancy flag, add `sale_day`, and split the property and owner addresses into components."""
    street, city = split_at_first("property_address", ",")
    owner_street, owner_city, owner_state = split_last_parts(
        "owner_address", 3, cut_pattern="[,.]", max_pieces=4
    )
    return sales.withColumns(
        {
            "sold_as_vacant": recode("sold_as_vacant", VACANCY_LABELS),
            "sale_day": F.col("sale_date").cast("date"),
            "property_street": street,
            "property_city": city,
            "owner_street": owner_street,
            "owner_city": owner_city,
            "owner_state": owner_state,
        }
    )


def housing_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "sales",
) -> DataFrame:
    """Run the full sales cleaning pipeline, write the result to `table` and return it.

    Addresses are filled before deduplication, since a duplicate often differs only by a missing address.
    Removed records are written to `<table>_duplicates`, each with the id of the retained record.
    """
    output = Output(spark, output_dir)
    sales = stage(
        fill_addresses(read_input(spark, data_dir, "housing")).drop("donor_id")
    )
    duplicates = output.replace(
        f"{table}_duplicates", find_duplicates(sales, SALE_KEYS, "unique_id")
    )
    deduplicated = sales.join(duplicates.select("unique_id"), "unique_id", "left_anti")
    return output.replace(table, standardise(deduplicated))


def merge_filled_addresses(sales: Table) -> None:
    """Fill the missing addresses of a stored sales table in one atomic upsert of the changed rows."""
    filled = fill_addresses(sales.read().drop("donor_id"))
    sales.upsert(filled.filter(F.col("donor_id").isNotNull()))


def address_fill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales to `working_copy`, fill its missing addresses, and return each address with its `donor_id`."""
    sales = Output(spark, output_dir).table("working_copy", keys=["unique_id"])
    sales.replace(
        read_input(spark, data_dir, "housing").withColumn(
            "donor_id", F.lit(None).cast("bigint")
        )
    )
    merge_filled_addresses(sales)
    return sales.read().select("unique_id", "parcel_id", "property_address", "donor_id")
