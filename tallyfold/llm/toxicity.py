"""Trains a toxicity classifier on a bounded sample of labelled documents and scores a corpus with it."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_contiguous_array, to_vector
from tallyfold.llm.corpus import (
    CachedBroadcast,
    repartition_if_small,
    with_text_columns,
)
from tallyfold.llm.labels import resolve_labels, sample_training_rows
from tallyfold.llm.subword_model import SubwordModel, TrainingConfig, fit_subword_model

# Subwords are extracted once per distinct word in a slice, so larger slices than usual amortise the cost.
_SLICE_BYTES = 2**21


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 10 * 2**20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Fit a classifier for `labels.toxic` on up to `sample_rows` full documents totalling at most `sample_bytes`.

    Documents are sampled by a hash of their ids. Null labels are ignored. If there are no labels, the model
    classifies every document as non-toxic.
    """
    sizes = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    )
    labelled = (
        sizes.groupBy("doc_id")
        .agg(F.max("size").alias("size"))
        .join(resolve_labels(labels, "toxic"), "doc_id")
    )
    candidates = sample_training_rows(labelled, sample_rows)
    remaining_bytes = sample_bytes
    fits_budget = []
    for size in candidates["size"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    selected = documents.sparkSession.createDataFrame(
        candidates.filter(pa.array(fits_budget, pa.bool_()))
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(selected), "doc_id")
    sample = (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_subword_model(
        to_contiguous_array(sample["text"]), to_vector(sample["label"]), config
    )


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, which is 1 when `score` >= 0.5.

    Scores depend only on the text. Null texts and texts with no words are scored from the model's bias alone.
    Scoring itself requires no shuffle.
    """
    scorer = CachedBroadcast(documents.sparkSession, model.scorer())
    df = repartition_if_small(documents)
    scored = with_text_columns(
        df,
        lambda texts: [scorer.value(texts)],
        "score double",
        slice_bytes=_SLICE_BYTES,
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
