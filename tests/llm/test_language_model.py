"""Test that sampled table counts follow the Chinese restaurant process (CRP) and the fitted model is normalized."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from tallyfold.llm import parcels, seating, weight_tables
from tallyfold.llm.language_model import fit_language_model
from tallyfold.llm.queries import perplexity_report
from tallyfold.llm.seating import Prior
from tallyfold.workspace import session_setting
from tests.llm.support import (
    ascii_lower,
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support import assert_same_rows


def tokenize(text: str) -> list[str | None]:
    return [*split_words(ascii_lower(text)), None]


def enumerate_table_count_weights(
    customers: int, discount: float, rate: float, tables: tuple[int, ...] = ()
) -> Counter:
    """Return the unnormalized weight of each table count by enumerating all CRP seating arrangements."""
    if not customers:
        return Counter({len(tables): 1.0})
    choices = [
        ((*tables[:i], size + 1, *tables[i + 1 :]), size - discount)
        for i, size in enumerate(tables)
    ]
    weights = Counter()
    for next_tables, weight in [*choices, ((*tables, 1), rate)]:
        for count, remaining_weight in enumerate_table_count_weights(
            customers - 1, discount, rate, next_tables
        ).items():
            weights[count] += weight * remaining_weight
    return weights


@pytest.mark.parametrize(
    ("customers", "rate"), [(1, 2.0), (2, 0.3), (7, 0.1), (7, 4.0)]
)
def test_table_counts_match_crp_distribution(customers, rate):
    weights = enumerate_table_count_weights(customers, 0.7, rate)
    samples = Prior(0.7, 1).draw_tables(
        np.full(100_000, customers), np.full(100_000, rate), np.random.default_rng(0)
    )
    for count, weight in weights.items():
        assert np.mean(samples == count) == pytest.approx(
            weight / weights.total(), abs=0.006
        )


@pytest.mark.parametrize("rate", [0.01, 3.0, 60.0, 2000.0])
def test_approximate_sampling_matches_exact_sampling_at_threshold(rate):
    exact, approximate = (
        Prior(0.8, 1).draw_tables(
            np.full(4000, customers), np.full(4000, rate), np.random.default_rng(1)
        )
        for customers in (seating.EXACT_CUSTOMERS, seating.EXACT_CUSTOMERS + 1)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.04)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.15, abs=0.03)


def test_probabilities_sum_to_one_and_depend_on_context(spark, monkeypatch):
    monkeypatch.setattr(weight_tables, "_FREQUENT_ONE_IN", 8)
    monkeypatch.setattr(weight_tables, "BUCKET_BYTES", 50)
    rng = np.random.default_rng(0)
    training_rows = [
        (doc_id, " ".join(rng.choice(["a b", "c", "a b", "d c"], 6)))
        for doc_id in range(40)
    ]
    model = fit_language_model(
        documents(spark, training_rows), burn_in=1, samples=2, bucket_bytes=300
    )
    words = ["a", "b", "c", "d", "unknown"]
    texts = ["", *words, *(f"{context} {word}" for context in words for word in words)]
    scores = sorted(
        model.score(documents(spark, enumerate(texts)))
        .select("doc_id", "score")
        .collect()
    )
    probs = {texts[doc_id]: 10**score for doc_id, score in scores}
    # The probabilities of all texts sum to one. Ratios between these short texts give the sum over all lengths.
    transition_matrix = np.array(
        [
            [probs[f"{context} {word}"] / probs[context] for word in words]
            for context in words
        ]
    )
    single_word_probs = np.array([probs[word] for word in words])
    assert probs[""] + (
        single_word_probs @ np.linalg.inv(np.eye(5) - transition_matrix)
    ).sum() == pytest.approx(1, abs=1e-5)
    assert probs["a b"] > 20 * probs["b a"] > 0


def test_singleton_bigram_scores_match_closed_form(spark):
    prior = Prior(0.5, 2.0)
    model = fit_language_model(
        documents(spark, [(1, "a b c")]), prior, prior, burn_in=0, samples=1
    )
    oov_prob = (2 + 0.5 * 4) / (2 + 4) / 5
    unigram_prob = 0.5 / (2 + 4) + oov_prob
    bigram_prob = (0.5 + 2.5 * unigram_prob) / 3
    backoff_weight = 2.5 / 3
    expected = [
        bigram_prob**4,
        (backoff_weight * unigram_prob) ** 2,
        bigram_prob * backoff_weight * oov_prob * unigram_prob,
    ]
    scores = sorted(
        model.score(documents(spark, enumerate(["A b c", "b", "a z"]))).collect()
    )
    assert [row.score for row in scores] == pytest.approx(np.log10(expected))


def test_counts_and_base_scores_on_edge_case_rows(spark):
    training_rows = make_edge_case_rows()[2:-2] + [(1, "one one Two " * 700)]
    counts = Counter(
        token
        for text in index_documents_by_id(training_rows).values()
        for token in tokenize(text)
    )
    model = fit_language_model(documents(spark, training_rows), burn_in=0, samples=1)
    actual = sorted(model.score(documents(spark, make_edge_case_rows())).collect())
    for row, (doc_id, text) in zip(
        actual, index_documents_by_id(make_edge_case_rows()).items(), strict=True
    ):
        tokens = tokenize(text)
        assert row[:4] == (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        base_score = sum(
            log10((counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert (
            row.perplexity == pytest.approx(10 ** (-row.score / len(tokens)))
            and row.score < 0
        )


@pytest.fixture
def sent_bytes(monkeypatch) -> dict[str, list[int]]:
    """Record the payload bytes sent in each shuffle, keyed by message kind."""
    original_by_bucket = parcels._by_bucket
    sizes = defaultdict(list)

    def spy_by_bucket(function, schema, *message_dfs, **kwargs):
        for df in message_dfs:
            for kind, size in (
                df.selectExpr("kind", "length(payload)").groupBy("kind").sum().collect()
            ):
                sizes[kind].append(size)
        return original_by_bucket(function, schema, *message_dfs, **kwargs)

    monkeypatch.setattr(parcels, "_by_bucket", spy_by_bucket)
    return sizes


def test_bigrams_vocabulary_and_weights_are_not_shuffled(spark, sent_bytes):
    documents_df = documents(
        spark, [(doc_id, make_random_text(doc_id % 3, 200)) for doc_id in range(5)]
    )
    fit_language_model(documents_df, burn_in=0, samples=1, bucket_bytes=2_000).score(
        documents_df
    )
    assert sent_bytes["factors"] and not sent_bytes.keys() & {
        "pairs",
        "seating",
        "vocabulary",
        "rare",
    }


def test_words_are_shuffled_once_and_sweeps_send_only_table_counts(spark, sent_bytes):
    documents_df = documents(
        spark, [(1, make_random_text(1, 3_000)), (2, make_random_text(1, 3_000))]
    )
    model = fit_language_model(documents_df, burn_in=0, samples=1, bucket_bytes=30_000)
    assert len(sent_bytes["uses"]) == 1
    assert max(sent_bytes["further_tables"]) < 4 * model.n_words


def test_edge_case_scores_are_independent_of_partitioning_and_bucketing(
    spark, monkeypatch
):
    monkeypatch.setattr(weight_tables, "_FREQUENT_ONE_IN", 100)
    documents_df = documents(spark, make_edge_case_rows())

    def fit_and_score():
        return (
            fit_language_model(documents_df, burn_in=0, samples=2, bucket_bytes=150_000)
            .score(documents_df)
            .toArrow()
        )

    with (
        session_setting(spark, "spark.sql.sources.bucketing.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", "5"),
    ):
        unbucketed_scores = fit_and_score()
    assert_same_rows(fit_and_score(), unbucketed_scores)


def test_outperforms_base_model_on_held_out_documents(spark, small_dir):
    score, base_score = (
        perplexity_report(spark, small_dir)
        .filter("held_out")
        .groupBy()
        .sum("score", "base_score")
        .first()
    )
    assert score > base_score


def test_handles_empty_inputs(spark):
    model = fit_language_model(documents(spark, []), burn_in=0, samples=1)
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0, 0, 0, 1)
    ]
    assert not model.score(documents(spark, [])).collect()
