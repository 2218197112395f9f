"""Scores document quality from text statistics, using two fixed rules and boosted trees trained on quality labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_contiguous_array, to_vector
from tallyfold.llm.arrays import spans_to_mask, distinct, mix64, rolling_hashes
from tallyfold.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from tallyfold.llm.corpus import repartition_if_small, with_text_columns
from tallyfold.llm.labels import resolve_labels, sample_training_rows
from tallyfold.llm.texts import NEWLINE, SPACE, Texts, Words, hash_spans

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_digits",
    "n_capitals",
    "n_sentences",
)
# Each feature is (numerator, denominator, monotonic constraint on quality), where 0 means unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_digits", "word_chars", -1),
    ("n_capitals", "word_chars", 0),
    ("n_sentences", "n_words", 0),
)


def _factorise_within_texts(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return distinct(hashes + mix64(rows))


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(texts.data == NEWLINE)
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    rows = texts.rows_at(starts[has_words])
    distinct_lines, _ = _factorise_within_texts(
        hash_spans(texts.data, starts[has_words], ends[has_words]), rows
    )
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[distinct_lines], minlength=len(texts)
    )


def _mark_repeated_trigrams(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    _, trigram_ids = _factorise_within_texts(
        rolling_hashes(hashes, 3)[starts], rows[starts]
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    return spans_to_mask(repeat_starts, repeat_starts + 3, len(hashes))


def _compute_statistics(column: pa.Array) -> list[np.ndarray]:
    texts = Texts(column)
    words = texts.words()
    hashes, rows = words.hashes(), words.rows()
    n_lines, n_distinct_lines = _count_lines(texts, words)
    is_space_or_continuation = (
        (texts.data == SPACE)
        | texts.between("\t", "\r")
        | texts.between("\x80", "\xbf")
    )

    def count_per_text(selected_words: np.ndarray) -> np.ndarray:
        return np.bincount(rows[selected_words], minlength=len(texts))

    return [
        words.counts(),
        np.diff(texts.bounds) - texts.count(is_space_or_continuation),
        texts.count(texts.among("#*$%&|<>")),
        n_lines - n_distinct_lines,
        count_per_text(_mark_repeated_trigrams(hashes, rows)),
        n_lines,
        count_per_text(_factorise_within_texts(hashes, rows)[0]),
        texts.count(texts.between("0", "9")),
        texts.count(texts.between("A", "Z")),
        count_per_text(texts.among(".!?")[words.ends - 1]),
    ]


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, which are all 0 for null or empty text. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words, `n_symbols` the characters `#*$%&|<>`, `n_lines` the non-blank
    lines and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words in trigrams
    that occur more than once in the text, and `n_sentences` the words that end in one of `.!?`.
    """
    return with_text_columns(
        repartition_if_small(documents),
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )


def _build_feature_vector() -> Column:
    return F.array(
        *(
            F.col(name) / (F.greatest(denominator, F.lit(1)) if denominator else 1)
            for name, denominator, _ in FEATURES
        )
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return to_vector(features.flatten()).reshape(-1, len(FEATURES))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a model to predict `labels.quality` from the statistics of at most `sample_rows` labelled documents.

    Null labels are ignored. With no labels the model always scores 0.5, which passes the default threshold.
    """
    features = statistics.select("doc_id", _build_feature_vector().alias("features"))
    sample = sample_training_rows(
        features.join(resolve_labels(labels, "quality"), "doc_id"), sample_rows
    )
    constraints = np.array([constraint for *_, constraint in FEATURES])
    return fit_forest(
        _to_feature_matrix(to_contiguous_array(sample["features"])),
        to_vector(sample["label"]),
        constraints,
        config,
    )


def score_quality(
    statistics: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the model's `quality_score` and the flags `base_failed` (too short or too repetitive) and `kept`.

    A document is kept if it passes both rules and scores at least `min_score`. Empty documents count as too short.
    """

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    n_words = F.col("n_words")
    fails_rules = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = statistics.withColumns(
        {"base_failed": fails_rules, "quality_score": score(_build_feature_vector())}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score)
    )
