"""Five-stage pipeline that turns raw documents into a training sequence layout.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
All stages except the last preserve the input columns, regardless of their names. Null text is treated as empty
but remains null in the output, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.corpus import read_table
from tallyfold.llm.decontamination import find_contamination
from tallyfold.llm.near_dedup import drop_near_duplicates
from tallyfold.llm.queries import build_sequence_layout
from tallyfold.llm.secret_scan import redact_secrets
from tallyfold.llm.staging import Staging
from tallyfold.llm.toxicity import fit_toxicity_model, score_toxicity


def _wrap_document(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a `document` struct so operators cannot overwrite input columns."""
    return docs.select(F.col("text").cast("string"), F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(_wrap_document(docs), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (at least 80% similarity on five-word shingles).

    Rows with a null ID are dropped. Rows that share an ID are deduplicated by keeping the maximum `text` value.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, verbatim or lightly edited."""
    flagged_df = find_contamination(
        _wrap_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("not contaminated").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars` where the text changed. No rows are dropped."""
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        redact_secrets(_wrap_document(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2,048-token sequence."""
    return build_sequence_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is written as Parquet and deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    with Staging(spark) as staging:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            previous_df, docs = docs, staging.write(
                stage(spark, docs, sf_dir), keep=stage_number == len(STAGES)
            )
            staging.release(previous_df)
    return docs
