"""Validation and train/test splitting of labelled feature vectors."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.draws import SEED
from tallyfold.functions.text import to_signed_label
from tallyfold.functions.vectors import is_finite_vector
from tallyfold.operators.sampling import in_exact_sample
from tallyfold.sources.inputs import read_input
from tallyfold.sources.tables import Output
from tallyfold.workspace import cached, stage

N_FEATURES = 34
POSITIVE_LABEL = "g"
TRAIN_SHARE = Fraction(200, 351)


def has_valid_features(n_features: int = N_FEATURES) -> Column:
    """Check whether `features` consists of exactly `n_features` finite, non-null values."""
    return is_finite_vector("features", n_features)


def read_examples(
    spark: SparkSession,
    data_dir: str,
    output: Output | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Read the valid labelled rows as `example_id`, `features` and `y` (+1 or -1).

    If `output` is given, invalid rows are quarantined in its `unusable_examples` table.
    """
    raw_df = read_input(spark, data_dir, "radar_returns")
    is_valid = F.col("label").isNotNull() & has_valid_features(n_features)
    if output is not None:
        reason = F.when(F.col("label").isNull(), "no_label").otherwise("bad_features")
        output.replace(
            "unusable_examples", raw_df.filter(~is_valid).withColumn("reason", reason)
        )
    return raw_df.filter(is_valid).select(
        "example_id", "features", to_signed_label("label", POSITIVE_LABEL).alias("y")
    )


class TrainTestSplit(NamedTuple):
    """A DataFrame with an `is_train` flag, plus the training and test row counts."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(F.col("is_train")).drop("is_train")

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.filter(~F.col("is_train")).drop("is_train")


def split_examples(
    df: DataFrame, seed: int = SEED, train_fraction: Fraction | float = TRAIN_SHARE
) -> TrainTestSplit:
    """Randomly split on `example_id`, assigning exactly `round(n_rows * train_fraction)` rows to the training set."""
    with cached(df.select("example_id")) as ids_df:
        n_rows = ids_df.count()
        n_train = round(n_rows * train_fraction)
        is_train = in_exact_sample(ids_df, "example_id", n_train, n_rows, seed)
    return TrainTestSplit(
        df.withColumn("is_train", is_train), n_train, n_rows - n_train
    )


def read_and_split_examples(
    output: Output, data_dir: str, seed: int, n_features: int
) -> TrainTestSplit:
    """Validate the examples once, materialise the valid rows for reuse across training passes, and split them."""
    return split_examples(
        stage(read_examples(output.spark, data_dir, output, n_features)), seed
    )
