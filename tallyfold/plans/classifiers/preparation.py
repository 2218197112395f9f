"""Load labelled feature vectors and split them into training and holdout sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.draws import SEED
from tallyfold.functions.text import to_signed_label
from tallyfold.learning.examples import N_FEATURES, POSITIVE_LABEL, split_examples
from tallyfold.sources.inputs import read_input
from tallyfold.sources.labelled_csv import read_labelled_csv, read_csv_without_ids
from tallyfold.sources.tables import Output

__all__ = ["ingest_csv_examples", "load_csv_examples", "train_test_split"]


def ingest_csv_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Load the headerless CSV files in `data_dir`, and return each record with an `accepted` flag.

    The first field is the record id. Valid records overwrite the `examples` table. Invalid records are written to
    `rejected` with their raw text and rejection reason.
    """
    return _store(
        read_labelled_csv(spark, data_dir, n_features),
        POSITIVE_LABEL,
        Output(spark, output_dir),
    )


def load_csv_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    positive_label: str = POSITIVE_LABEL,
) -> DataFrame:
    """Load headerless CSV files without ids, inferring the feature count from the most common record length.

    Ids are assigned by position in the files, so they are deterministic for the same input. Writes the same tables
    as `ingest_csv_examples`.
    """
    records, n_features = read_csv_without_ids(spark, data_dir)
    return _store(records, str(positive_label), Output(spark, output_dir)).select(
        F.col("example_id").alias("record_id"),
        F.lit(n_features).alias("n_features"),
        "accepted",
        "features",
        "y",
    )


def _store(records: DataFrame, positive_label: str, output: Output) -> DataFrame:
    is_valid = F.col("fault").isNull()
    y = to_signed_label("label", positive_label).alias("y")
    stored = output.replace_all(
        {
            "examples": records.filter(is_valid).select("example_id", "features", y),
            "rejected": records.filter(~is_valid).select("example_id", "raw", "fault"),
        }
    )
    rejected = stored["rejected"].select("example_id", F.lit(False).alias("accepted"))
    examples = stored["examples"].select(
        "example_id", F.lit(True).alias("accepted"), "features", "y"
    )
    return examples.unionByName(rejected, allowMissingColumns=True)


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Sample an exact-size training set from all rows, write `train` and `holdout`, and return each row's split."""
    split = split_examples(read_input(spark, data_dir, "radar_returns"), seed)
    stored = Output(spark, output_dir).replace_all(
        {"train": split.train, "holdout": split.test}
    )

    def select_split(name: str) -> DataFrame:
        return stored[name].select(
            "example_id",
            to_signed_label("label", POSITIVE_LABEL).alias("y"),
            F.lit(split.n_train).cast("bigint").alias("n_train"),
            F.lit(name == "train").alias("is_train"),
        )

    return select_split("train").union(select_split("holdout"))
