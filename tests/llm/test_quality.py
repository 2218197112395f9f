"""Tests for document statistics, gradient-boosted trees and the quality scoring built on them."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyfold.llm.boosted_trees import BoostingConfig, fit_forest
from tallyfold.llm.corpus import in_fold, read_table
from tallyfold.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    with_statistics,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    table,
    split_words,
)


def reference_statistics(text: str | None) -> tuple[int, ...]:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        len(lines),
        len(set(words)),
        sum("0" <= character <= "9" for character in text),
        sum("A" <= character <= "Z" for character in text),
        sum(word[-1] in ".!?" for word in words),
    )


def test_statistics_match_reference(spark):
    rng = np.random.default_rng(0)
    rows = [
        (doc_id, "".join(rng.choice(list("aa  \n\rB7#é."), doc_id)))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    actual = (
        with_statistics(documents(spark, rows)).select("text", *STATISTICS).collect()
    )
    assert len(actual) == len(rows)
    assert all(row[1:] == reference_statistics(row.text) for row in actual)


def test_forest_learns_interaction_and_vectorised_scores_match_tree_traversal():
    features = np.random.default_rng(1).random((3000, 3))
    labels = ((features[:, 0] > 0.3) & (abs(features[:, 1] - 0.5) < 0.25)).astype(int)
    forest = fit_forest(
        features[:2000], labels[:2000], np.array([1, 0, 0]), BoostingConfig()
    )
    scores = forest.probabilities(features[2000:])
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.97
    for row, score in zip(features[2000:2020], scores):
        margin = forest.prior
        for node in forest.roots:
            while forest.left[node] != node:
                node = forest.left[node] + (
                    row[forest.feature[node]] > forest.threshold[node]
                )
            margin += forest.value[node]
        assert np.isclose(score, 1 / (1 + np.exp(-margin)))


def test_monotonic_constraints_hold_on_non_monotonic_labels():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 3))
    signal = (
        np.sin(9 * features[:, 0])
        + np.cos(9 * features[:, 1] * features[:, 2])
        + features[:, 0]
    )
    labels = (signal + rng.normal(0, 0.3, 3000) > 0.5).astype(int)

    def compute_score_deltas(constraints: list[int], feature_index: int) -> np.ndarray:
        sweeps = np.repeat(features[:100, None], 80, axis=1)
        sweeps[:, :, feature_index] = np.linspace(0, 1, 80)
        forest = fit_forest(
            features, labels, np.array(constraints), BoostingConfig(trees=25)
        )
        return np.diff(forest.probabilities(sweeps.reshape(-1, 3)).reshape(100, 80))

    assert compute_score_deltas([0, 0, 0], 0).min() < -0.01
    increasing_deltas = compute_score_deltas([1, -1, 0], 0)
    decreasing_deltas = compute_score_deltas([1, -1, 0], 1)
    assert increasing_deltas.min() >= -1e-12 and increasing_deltas.max() > 0.01
    assert decreasing_deltas.max() <= 1e-12 and decreasing_deltas.min() < -0.01


def test_held_out_accuracy(spark, medium_dir):
    statistics_df = with_statistics(read_table(spark, medium_dir, "documents"))
    labels_df = read_table(spark, medium_dir, "labels")
    scored_df = score_quality(
        statistics_df, fit_quality_model(statistics_df, labels_df.filter(~in_fold(0)))
    )
    is_correct = (F.col("quality_score") >= 0.5) == (F.col("quality") == 1)
    assert (
        scored_df.join(labels_df.filter(in_fold(0)), "doc_id")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        >= 0.95
    )


def test_falls_back_to_rules_without_valid_labels(spark):
    half_repeated = (
        f"{make_random_text(3, 25)} {make_random_text(4, 50)} {make_random_text(3, 25)}"
    )
    rows = [
        (1, make_random_text(1, 50)),
        (2, make_random_text(2, 49)),
        (3, half_repeated),
        (4, "a b c " * 30),
        (5, None),
    ]
    rows.append((None, make_random_text(5, 60)))
    statistics_df = with_statistics(documents(spark, rows))
    labels_df = table(
        spark, [(1, None), (None, 0), (77, 0)], doc_id="int64", quality="int32"
    )
    model = fit_quality_model(statistics_df, labels_df)
    assert {
        row.doc_id
        for row in score_quality(statistics_df, model).filter("kept").collect()
    } == {1, 3, None}
    assert not score_quality(with_statistics(documents(spark, [])), model).collect()


def test_forest_handles_single_class_and_constant_features():
    for n_rows in (1, 5):
        forest = fit_forest(
            np.ones((n_rows, 2)),
            np.zeros(n_rows, int),
            np.array([1, 0]),
            BoostingConfig(),
        )
        assert forest.probabilities(np.zeros((1, 2)))[0] < 0.5
