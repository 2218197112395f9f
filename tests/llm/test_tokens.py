"""Test the caching encoder against the tokenizer, and histogram statistics against raw token counts."""

import os
import random
from fractions import Fraction
from math import ceil
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyfold.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tallyfold.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, load_encoder
from tests.llm.support import documents, make_edge_case_rows, make_random_text

TEXT_FRAGMENTS = [
    *"ab'sé語😀.,19  \n\t\r\x00\x1c\x7f\x85\xa0 ᠎   　",
    "<|endoftext|>",
    " the",
    "'ll",
]


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_same_ids(encoder, name: str = DEFAULT_TOKENIZER) -> None:
    rng = random.Random(0)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30)))
            for _ in range(3000)
        ),
    ]
    expected = reference_token_ids(texts, name)
    for start in range(0, len(texts), 100):
        ids, counts = encoder.encode(pa.array(texts[start : start + 100], pa.string()))
        assert counts.tolist() == list(map(len, expected[start : start + 100]))
        assert ids.tolist() == sum(expected[start : start + 100], [])


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_ids_match_tokenizer(name):
    encoder = load_encoder(str(get_tokenizer_path(name)))
    assert isinstance(encoder, CachingEncoder) == (name == DEFAULT_TOKENIZER)
    assert_same_ids(encoder, name)


def test_cache_overflow_does_not_change_ids():
    assert_same_ids(
        CachingEncoder(get_tokenizer_path().read_text("utf-8"), slots=16, ids=50)
    )


def test_totals_quantiles_and_truncation(spark):
    rows = [
        (doc_id, make_random_text(doc_id % 40, doc_id % 40 * 60))
        for doc_id in range(100)
    ] + make_edge_case_rows()
    lengths = sorted(map(len, reference_token_ids([text for _, text in rows])))
    histogram_df = compute_length_histogram(documents(spark, rows))
    histogram_rows = sorted(histogram_df.collect())
    assert [
        row.n_tokens for row in histogram_rows for _ in range(row.n_docs)
    ] == lengths
    for row in histogram_rows:
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.quantile == sum(length <= row.n_tokens for length in lengths) / len(
            lengths
        )

    limits = sorted({0, 1, 2048, 4095, 4096, 50_000, lengths[60], lengths[-1], 10**12})
    retained_totals = [
        sum(min(length, limit) for length in lengths) for limit in limits
    ]
    assert sorted(compute_truncation_totals(histogram_df, limits).collect()) == [
        (
            limit,
            n_retained,
            sum(lengths) - n_retained,
            sum(length > limit for length in lengths),
        )
        for limit, n_retained in zip(limits, retained_totals)
    ]
    quantiles = ["0", "0.1", "0.5", "0.99", "1"]
    expected = [
        (float(quantile), lengths[max(ceil(Fraction(quantile) * len(lengths)), 1) - 1])
        for quantile in quantiles
    ]
    assert (
        sorted(
            compute_length_quantiles(
                histogram_df, list(map(float, quantiles))
            ).collect()
        )
        == expected
    )


def test_empty_input_produces_empty_histogram(spark):
    histogram_df = compute_length_histogram(documents(spark, []))
    for result_df in (
        histogram_df,
        compute_truncation_totals(histogram_df, [5]),
        compute_length_quantiles(histogram_df, [0.5]),
    ):
        assert not result_df.collect()
