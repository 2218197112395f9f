"""Top earner and salary share reports. The three top earner jobs differ only in their null handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.groups import filter_top_ranked, with_group_share
from tallyfold.sources.catalog import rebuild_table
from tallyfold.sources.inputs import read_input
from tallyfold.sources.schemas import INPUT_SCHEMAS
from tallyfold.sources.tables import Output

__all__ = [
    "salary_share_report",
    "top_earners_known_department",
    "top_earners_known_salary",
    "top_earners_ranked",
]


def top_earners_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid employees per department, including departments where every salary is null."""
    return filter_top_ranked(
        read_input(spark, data_dir, "employee"), ["department"], "salary"
    )


def top_earners_known_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid employees per department, excluding null salaries."""
    valid_df = read_input(spark, data_dir, "employee").filter(
        F.col("salary").isNotNull()
    )
    return filter_top_ranked(valid_df, ["department"], "salary").withColumn(
        "max_salary", F.col("salary")
    )


def top_earners_known_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid employees per department, excluding null departments and null salaries."""
    employees_df = read_input(spark, data_dir, "employee")
    valid_df = employees_df.filter(
        F.col("department").isNotNull() & F.col("salary").isNotNull()
    )
    return filter_top_ranked(valid_df, ["department"], "salary")


def salary_share_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "staff",
) -> DataFrame:
    """Rebuild the staff table in the catalog, and report each salary as a share of its department's budget."""
    base_dir = Output(spark, output_dir).folder
    employees_df = rebuild_table(
        read_input(spark, data_dir, "employee"),
        table,
        INPUT_SCHEMAS["employee"],
        base_dir,
    )
    return with_group_share(
        employees_df,
        ["department"],
        "salary",
        total="department_budget",
        share="salary_share",
    )
