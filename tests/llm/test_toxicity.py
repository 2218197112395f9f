"""Test that the subword classifier learns from labels and generalises to unseen spellings."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.llm.corpus import read_table
from tallyfold.llm.queries import toxicity_report
from tallyfold.llm.subword_model import SubwordBags, TrainingConfig, fit_subword_model
from tallyfold.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import documents, make_edge_case_rows, make_random_text, table

# Fictional insults used only for testing.
INSULTS = ["blorgwit", "snarfhead", "gruntleby"]
MISSPELT_INSULTS = ["bloorgwit", "SNARFHED!", "gruntlebyyy"]


def make_text_with_words(seed: int, words: list[str]) -> str:
    return f"{make_random_text(seed, 40)} {' '.join(random.Random(seed).choices(words, k=4) if words else [])} {make_random_text(-seed, 40)}"


@pytest.fixture(scope="module")
def model():
    labels = np.arange(200) % 4 == 0
    texts = pa.array(
        make_text_with_words(seed, INSULTS if is_toxic else [])
        for seed, is_toxic in enumerate(labels)
    )
    return fit_subword_model(texts, labels.astype(int))


def test_detects_unseen_misspellings(model):
    for words, is_toxic in (
        (INSULTS, True),
        (MISSPELT_INSULTS, True),
        ([], False),
        (["harmless", "newcomer"], False),
    ):
        assert (
            (
                model.scorer()(
                    pa.array(
                        make_text_with_words(seed, words) for seed in range(500, 530)
                    )
                )
                >= 0.5
            )
            == is_toxic
        ).all()


def test_scores_match_softmax_of_mean_embedding(model):
    texts = pa.array([make_text_with_words(1000, MISSPELT_INSULTS), "", "語"])
    embeddings = np.zeros((2**20, model.embeddings.shape[1]))
    embeddings[model.buckets] = model.embeddings
    mean_embeddings = np.column_stack(
        [SubwordBags(texts).average(column) for column in embeddings.T]
    )
    exp_logits = np.exp(mean_embeddings @ model.weights + model.bias)
    assert model.scorer()(texts) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), rel=1e-5
    )
    assert not np.allclose(
        model.weights,
        fit_subword_model(texts, np.array([1, 0, 0]), TrainingConfig(epochs=0)).weights,
    )


def test_spread_is_transpose_of_average():
    bags = SubwordBags(
        pa.array([make_random_text(1, 30), None, make_random_text(2, 5)])
    )
    rng = np.random.default_rng(0)
    ngram_values = rng.normal(size=2**20)
    text_values = rng.normal(size=3)
    assert bags.average(ngram_values) @ text_values == pytest.approx(
        bags.spread(text_values, 2**20) @ ngram_values
    )


def test_held_out_accuracy(spark, medium_dir):
    held_out_df = toxicity_report(spark, medium_dir).filter("held_out")
    rows = held_out_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.75
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.05


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert len(rows) == len(make_edge_case_rows()) and not any(
        row.predicted for row in rows
    )
    assert all(
        row.score == pytest.approx(model.scorer()(pa.array([row.text or ""]))[0])
        for row in rows
    )
    assert not score_toxicity(documents(spark, []), model).collect()


@pytest.mark.parametrize(
    "labels", [[], [(9001, 0), (9008, 0), (9013, 0), (9009, None), (None, 1), (5, 1)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    labels_df = table(spark, labels, doc_id="int64", toxic="int32")
    fitted_model = fit_toxicity_model(
        documents(spark, make_edge_case_rows()),
        labels_df,
        sample_rows=10,
        sample_bytes=5000,
    )
    assert (fitted_model.scorer()(pa.array(["", make_random_text(1, 50)])) < 0.5).all()
