"""One report job per operator. Each reads a data directory and processes every document with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.corpus import in_fold, read_table
from tallyfold.llm.decontamination import find_contamination
from tallyfold.llm.language_model import fit_language_model
from tallyfold.llm.near_dedup import find_near_duplicates
from tallyfold.llm.packing import cut_pieces, pack_pieces
from tallyfold.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    with_statistics,
)
from tallyfold.llm.secret_scan import PATTERN_KINDS, find_secrets
from tallyfold.llm.substring_dedup import remove_repeated_words
from tallyfold.llm.suffix_dedup import remove_repeated_bytes
from tallyfold.llm.token_counts import compute_length_histogram
from tallyfold.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyfold.workspace import stage

__all__ = [
    "contamination_report",
    "near_duplicate_report",
    "packing_report",
    "perplexity_report",
    "quality_report",
    "repeated_bytes_report",
    "repeated_words_report",
    "secret_report",
    "token_length_report",
    "toxicity_report",
]


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", F.col("text").cast("string")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and each match's id and distance."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    matches = F.transform(
        "matches", lambda match: F.concat_ws(":", match.item_id, match.distance)
    )
    formatted_matches = F.array_join(matches, ",").alias("matches")
    return contamination.select(
        "doc_id", "contaminated", "n_items", "min_distance", formatted_matches
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics, train a quality model on the labelled documents and flag the documents to keep."""
    statistics = stage(with_statistics(_read_texts(spark, data_dir)).drop("text"))
    scored = score_quality(
        statistics, fit_quality_model(statistics, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", *STATISTICS[:5], "base_failed", "kept", "quality_score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of those found by pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def build_sequence_layout(documents: DataFrame) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, replacing each chunk's token ids with a checksum."""
    return pack_pieces(
        cut_pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences and report each chunk's position and how close its partition is to optimal."""
    return build_sequence_layout(_read_texts(spark, data_dir))


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the tokens left when truncating at each length."""
    return compute_length_histogram(_read_texts(spark, data_dir))


def perplexity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and score all documents with it."""
    documents = _read_texts(spark, data_dir)
    held_out = in_fold(1)
    scores = fit_language_model(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows seen in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_words(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte windows seen in an earlier document, and hash the remaining bytes."""
    digest = F.sha2("kept", 256).alias("kept_sha256")
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets are at least 80% similar, keeping the first of each cluster."""
    return find_near_duplicates(_read_texts(spark, data_dir), shingle_words=2)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of 80% of the documents and score all documents with it."""
    documents = _read_texts(spark, data_dir)
    held_out = in_fold(0)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
