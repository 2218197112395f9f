"""Read labelled vectors from headerless CSV records: an optional id, features V1 to Vn, then the label.

Lines are read as text and then parsed, so that rejected records retain their raw input. Empty lines are
skipped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions.vectors import is_finite_vector
from tallyfold.operators.groups import compute_mode
from tallyfold.operators.joins import join_group_aggregates
from tallyfold.workspace import stage

_CORRUPT_RECORD_COLUMN = "malformed"


def _parsed(lines_df: DataFrame, n_features: int, leading_id: bool) -> DataFrame:
    feature_cols = [f"V{i}" for i in range(1, n_features + 1)]
    fields = ["example_id bigint"] * leading_id + [
        *(f"{name} double" for name in feature_cols),
        "label string",
    ]
    schema = ", ".join([*fields, f"{_CORRUPT_RECORD_COLUMN} string"])
    record = F.from_csv(
        "raw",
        schema,
        {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    records_df = lines_df.select("*", F.inline_outer(F.array(record))).select(
        "example_id",
        F.array(*feature_cols).cast("array<double>").alias("features"),
        "label",
        "raw",
        _CORRUPT_RECORD_COLUMN,
    )
    rejection_reason = (
        F.when(
            F.col(_CORRUPT_RECORD_COLUMN).isNotNull() | F.col("example_id").isNull(),
            "malformed_record",
        )
        .when(~is_finite_vector("features", n_features), "bad_features")
        .when(F.col("label").isNull() | (F.col("label") == ""), "no_label")
    )
    return records_df.withColumn("fault", rejection_reason).drop(_CORRUPT_RECORD_COLUMN)


def read_labelled_csv(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Read CSV records that start with an id.

    Returns `example_id`, `features`, `label`, the `raw` line and `fault` (the rejection reason, or null if valid).
    """
    return _parsed(
        spark.read.text(path).toDF("raw").filter(F.col("raw") != ""),
        n_features,
        leading_id=True,
    )


def read_csv_without_ids(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Read CSV records that have no id, and return them with the inferred feature count.

    The columns match `read_labelled_csv`. The feature count is the mode across records (the larger on a tie).
    Each id is the record's zero-based position across the files sorted by path, regardless of input splits.
    """
    split_exprs = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("block")
    lines_df = spark.read.text(path).filter(F.col("value") != "")
    lines_df = stage(
        lines_df.select(
            F.col("value").alias("raw"),
            *split_exprs,
            F.monotonically_increasing_id().alias("number"),
        )
    )

    # The unpartitioned window stays small because it holds only one row per file block.
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.max("number").alias("last")
    )
    id_offset = F.sum("lines").over(Window.orderBy("file", "block")) - 1 - F.col("last")
    joined_df = join_group_aggregates(
        lines_df,
        blocks_df.select("file", "block", id_offset.alias("shift")),
        ["file", "block"],
    )
    indexed_df = joined_df.select(
        "raw", (F.col("number") + F.col("shift")).alias("example_id")
    )

    n_features = (
        compute_mode(
            lines_df, F.regexp_count(F.regexp_replace("raw", '"[^"]*"', ""), F.lit(","))
        )
        or 0
    )
    return _parsed(indexed_df, n_features, leading_id=False), n_features
