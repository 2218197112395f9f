"""Exact token statistics from a histogram of encoded lengths.

A corpus of `T` tokens has fewer than `sqrt(2 T) + 1` distinct lengths. With their suffix sums stored, any total,
quantile or context limit query can be answered from a single row, without rescanning the text.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.corpus import repartition_if_small, with_text_columns
from tallyfold.llm.tokens import broadcast_encoder
from tallyfold.workspace import stage

_LENGTHS_PER_BLOCK = 4096


def with_token_counts(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add `n_tokens`, the token count excluding special tokens. Null or empty text has a count of 0."""
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    return with_text_columns(
        repartition_if_small(documents),
        lambda texts: encoder.value.encode(texts)[1:],
        "n_tokens long",
    )


def compute_length_histogram(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per encoded length `n_tokens`. All input rows are counted, including duplicates.

    - `n_docs` is the number of documents of this length; `next_shorter` is the previous length (-1 for the first).
    - `docs_at_least` and `tokens_at_least` are the suffix sums over this and all greater lengths.
    - `total_docs` and `total_tokens` are the corpus totals.
    - `quantile` is the fraction of documents of this length or shorter.
    - `truncated_tokens` is the total token count after truncating every document to this length.
    """
    lengths_df = with_token_counts(documents.select("text"), tokenizer_path)
    counts_df = stage(lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    return _with_suffix_sums(counts_df).withColumns(
        {
            "quantile": cumulative_docs / F.col("total_docs"),
            "truncated_tokens": _tokens_after_truncation(F.col("n_tokens")),
        }
    )


def _with_suffix_sums(counts_df: DataFrame) -> DataFrame:
    """Compute suffix sums within each block of lengths, then add the totals of all higher blocks.

    The unpartitioned window runs in a single task, but processes only one row per block.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    counts_df = counts_df.withColumn(
        "block", F.floor(F.col("n_tokens") / _LENGTHS_PER_BLOCK)
    )
    block_totals_df = counts_df.groupBy("block").agg(
        F.sum("n_docs").alias("docs"),
        F.sum(tokens).alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    descending_window = Window.orderBy(F.desc("block"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets_df = block_totals_df.select(
        "block",
        (F.sum("docs").over(descending_window) - F.col("docs")).alias("docs_above"),
        (F.sum("tokens").over(descending_window) - F.col("tokens")).alias(
            "tokens_above"
        ),
        F.lead("longest", 1, -1).over(descending_window).alias("longest_below"),
        F.sum("docs").over(unbounded_window).alias("total_docs"),
        F.sum("tokens").over(unbounded_window).alias("total_tokens"),
    )
    block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return counts_df.join(block_offsets_df, "block").select(
        "n_tokens",
        "n_docs",
        F.coalesce(F.lead("n_tokens").over(block_window), "longest_below").alias(
            "next_shorter"
        ),
        (F.sum("n_docs").over(block_window) + F.col("docs_above")).alias(
            "docs_at_least"
        ),
        (F.sum(tokens).over(block_window) + F.col("tokens_above")).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )


def _tokens_after_truncation(limit: Column) -> Column:
    """Return the token total after truncation. Valid only on the row with the smallest `n_tokens` >= `limit`."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `truncated_tokens` (tokens remaining), `lost_tokens` and `docs_cut` for each `context_limit`."""
    limit = F.col("context_limit")
    length = F.col("n_tokens")
    is_longest = F.col("docs_at_least") == F.col("n_docs")
    remaining_tokens = _tokens_after_truncation(F.least(limit, length))
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
        )
        .filter((limit > F.col("next_shorter")) & ((limit <= length) | is_longest))
        .select(
            limit,
            remaining_tokens.alias("truncated_tokens"),
            (F.col("total_tokens") - remaining_tokens).alias("lost_tokens"),
            (
                F.col("docs_at_least")
                - F.when(limit >= length, F.col("n_docs")).otherwise(0)
            ).alias("docs_cut"),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability `share` in [0, 1], return the smallest `n_tokens` with at least that cumulative frequency."""
    total_docs = histogram.agg(F.max("total_docs")).first()[0] or 0
    ranks = [
        F.struct(
            F.lit(float(p)).alias("share"),
            F.lit(max(1, ceil(Fraction(str(p)) * total_docs))).alias("rank"),
        )
        for p in sorted(set(probabilities))
    ]
    n_shorter_docs = F.col("total_docs") - F.col("docs_at_least")
    ranks_df = histogram.select(
        "*", F.inline(F.array(*ranks).cast("array<struct<share: double, rank: long>>"))
    )
    return ranks_df.filter(
        F.col("rank").between(n_shorter_docs + 1, n_shorter_docs + F.col("n_docs"))
    ).select("share", "n_tokens")
