"""Profiles the raw property sales to determine what cleaning they need."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.text import recode
from tallyfold.operators.groups import find_frequent_values, value_counts
from tallyfold.operators.joins import join_group_aggregates
from tallyfold.operators.records import number_duplicates, join_siblings
from tallyfold.operators.stacking import union_with_source
from tallyfold.plans.housing.cleaning import SALE_KEYS, VACANCY_LABELS
from tallyfold.sources.inputs import read_input
from tallyfold.workspace import stage

__all__ = [
    "address_fill_offers",
    "address_fill_preview",
    "duplicate_sales",
    "frequent_owner_addresses_approx",
    "parcel_lookup",
    "parcel_owner_agreement",
    "parcel_sibling_pairs",
    "repeated_owner_addresses",
    "vacancy_value_counts",
]

PLACEHOLDER_PARCEL = "00000 00 0 000.00"


def parcel_lookup(
    spark: SparkSession, data_dir: str, parcel_id: str = PLACEHOLDER_PARCEL
) -> DataFrame:
    """Return all sales of the given parcel."""
    return read_input(spark, data_dir, "housing").filter(
        F.col("parcel_id") == parcel_id
    )


def parcel_sibling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to every other sale of the same parcel, returning both owner addresses.

    A parcel with k sales produces k(k-1) rows. `parcel_owner_agreement` summarises the comparison in one row.
    """
    sales = read_input(spark, data_dir, "housing").select(
        "parcel_id", "unique_id", "owner_address"
    )
    pairs = join_siblings(sales, sales, "parcel_id", "unique_id", "owner_address")
    sibling_owner = F.col("sibling_value").alias("sibling_owner_address")
    return pairs.select(
        "parcel_id", "unique_id", "sibling_id", "owner_address", sibling_owner
    )


def parcel_owner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs of sales with matching and differing owner addresses for each parcel sold more than once.

    Pair counts are derived from per-owner counts, avoiding a self-join. Pairs exclude null owner addresses.
    """
    sales = read_input(spark, data_dir, "housing").filter(
        F.col("parcel_id").isNotNull()
    )
    owner_counts = sales.groupBy("parcel_id", "owner_address").agg(
        F.count("*").alias("n_sales"), F.count("owner_address").alias("n_known")
    )
    non_null_count = F.col("n_known")
    parcel_stats = owner_counts.groupBy("parcel_id").agg(
        F.sum("n_sales").alias("n_sales"),
        F.count("owner_address").alias("n_owners"),
        F.sum(_count_pairs(non_null_count)).alias("agreeing_pairs"),
        (
            _count_pairs(F.sum(non_null_count)) - F.sum(_count_pairs(non_null_count))
        ).alias("differing_pairs"),
    )
    return parcel_stats.filter(F.col("n_sales") > 1)


def _count_pairs(count: Column) -> Column:
    return (count.cast("decimal(15,0)") * (count.cast("decimal(15,0)") - 1) / 2).cast(
        "decimal(28,0)"
    )


def address_fill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale missing a property address, return a candidate from every other sale of the same parcel."""
    sales = read_input(spark, data_dir, "housing")
    sales_missing_address = sales.filter(F.col("property_address").isNull()).select(
        "parcel_id", "unique_id"
    )
    candidates = join_siblings(
        sales_missing_address, sales, "parcel_id", "unique_id", "property_address"
    )
    return candidates.withColumnRenamed("sibling_value", "proposed_address")


def address_fill_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each parcel with missing property addresses, count each candidate address among its other sales.

    A parcel with no candidates gets one row with a null address. Unlike `address_fill_preview`, this aggregates
    sales instead of pairing them, so the output has at most as many rows as the input.
    """
    sales = read_input(spark, data_dir, "housing").filter(
        F.col("parcel_id").isNotNull()
    )
    address = F.col("proposed_address")
    count = F.col("count")
    counts = stage(
        sales.groupBy(
            "parcel_id", F.col("property_address").alias("proposed_address")
        ).count()
    )
    parcel_stats = counts.groupBy("parcel_id").agg(
        F.sum(F.when(address.isNull(), count)).alias("n_missing"),
        F.count(address).alias("n_addresses"),
    )
    return (
        join_group_aggregates(
            counts, parcel_stats.filter(F.col("n_missing") > 0), ["parcel_id"]
        )
        .filter(address.isNotNull() | (F.col("n_addresses") == 0))
        .select(
            "parcel_id",
            address,
            F.when(address.isNull(), 0).otherwise(count).alias("n_offers"),
            "n_missing",
        )
    )


def repeated_owner_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner addresses that appear on more than one sale, treating null as a value."""
    counts = value_counts(
        read_input(spark, data_dir, "housing"), "owner_address", "n_sales"
    )
    return counts.filter(F.col("n_sales") > 1)


def frequent_owner_addresses_approx(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the owner addresses on at least `share` of the sales with an owner, without counting every address."""
    return find_frequent_values(
        read_input(spark, data_dir, "housing"), "owner_address", share, "n_sales"
    )


def vacancy_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vacancy flag values before and after recoding. After recoding, null has a count of 0."""
    raw_counts = value_counts(
        read_input(spark, data_dir, "housing"), "sold_as_vacant", "n_sales"
    )
    non_null_count = F.when(
        F.col("sold_as_vacant").isNotNull(), F.col("n_sales")
    ).otherwise(0)
    recoded_counts = (
        raw_counts.withColumn(
            "sold_as_vacant", recode("sold_as_vacant", VACANCY_LABELS)
        )
        .groupBy("sold_as_vacant")
        .agg(F.sum(non_null_count).alias("n_sales"))
    )
    return union_with_source({"raw": raw_counts, "recoded": recoded_counts}, "stage")


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate records, numbered from 2 within each sale, for review before removal."""
    sales = read_input(spark, data_dir, "housing")
    return number_duplicates(sales, SALE_KEYS, "unique_id", "row_num").drop("first_id")
