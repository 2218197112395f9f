"""Deterministic, size-limited sampling of labelled documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.draws import SEED
from tallyfold.llm.staging import Staging
from tallyfold.operators.sampling import collect_sample


def resolve_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping labels other than 0 and 1 and resolving conflicts to 1."""
    typed_df = labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
    valid_df = typed_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_training_rows(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` rows, sampled and ordered by a hash of `doc_id`. Tasks emit few rows beyond that."""
    with Staging(df.sparkSession) as staging:
        df = staging.write(df)
        return collect_sample(df, "doc_id", max_rows, df.count(), SEED, "training")
