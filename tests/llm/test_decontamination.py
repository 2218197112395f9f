"""Test that pigeonhole matching returns the same matches as brute-force edit distance."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm.decontamination import (
    PieceIndex,
    find_contamination,
    min_substring_edit_distance,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    table,
)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("error_percent", [0, 20, 45])
def test_finds_all_matches_within_error_threshold(error_percent):
    rng = random.Random(error_percent)
    items = [rng.choices("abc", k=rng.randint(3, 14)) for _ in range(40)]
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(60)]
    index = PieceIndex(
        pa.table({"item_id": range(40), "text": list(map(" ".join, items))}),
        error_percent,
        4,
    )
    for text, actual in zip(texts, index.matches(pa.array(map(" ".join, texts)))):
        distances = [
            (reference_edit_distance(item, text), item_id)
            for item_id, item in enumerate(items)
            if len(item) >= 4
        ]
        expected = [
            pair
            for pair in distances
            if 100 * pair[0] <= error_percent * len(items[pair[1]])
        ]
        assert sorted(actual) == sorted(expected)


def test_memory_is_bounded_when_text_repeats_shared_prompt():
    prompt = make_random_text(0, 10)
    items = [f"{prompt} {make_random_text(seed, 40)}" for seed in range(1, 1001)] + [
        "la " * 500
    ]
    index = PieceIndex(pa.table({"item_id": range(1001), "text": items}), 20, 6)
    texts = pa.array(
        [
            f"{prompt} " * 3000 + replace_random_words(items[7], 1, 10),
            prompt,
            "la " * 10_000,
        ]
    )
    tracemalloc.start()
    try:
        assert index.matches(texts) == [[(10, 7)], [], [(0, 1000)]]
        assert tracemalloc.get_traced_memory()[1] < 16 * 2**20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("shard_bytes", [2**24, 400])
def test_detects_injected_items_among_edge_case_rows(spark, shard_bytes):
    short_item = make_random_text(1, 30)
    long_item = make_random_text(2, 100)
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, make_random_text(3, 9)),
    ]
    cases = {
        1: (
            f"{make_random_text(10, 40)} {short_item} {make_random_text(11, 40)}",
            [(0, 1)],
        ),
        2: (re.sub("k", "K", short_item).replace(" ", ",\n"), [(0, 1)]),
        3: (replace_random_words(short_item, 1, 6), [(6, 1)]),
        4: (replace_random_words(short_item, 1, 7), []),
        5: (
            f"{make_random_text(12, 90_000)} {replace_random_words(long_item, 2, 3)} {short_item}",
            [(0, 1), (3, 2)],
        ),
        6: (" ".join(short_item.split()[:15]), []),
        7: (" ".join(short_item.split()[15:]), []),
        8: (make_random_text(3, 9), [(0, None)]),
    }
    rows = [
        (doc_id, text) for doc_id, (text, _) in cases.items()
    ] + make_edge_case_rows()
    benchmark_df = table(spark, items, item_id="int64", text="string")
    actual = find_contamination(
        documents(spark, rows), benchmark_df, shard_bytes=shard_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = cases.get(row.doc_id, ("", []))[1]
        assert (row.matches, row.contaminated, row.n_items) == (
            expected,
            bool(expected),
            len(expected),
        )
        assert (row.min_distance, row["odd.name"]) == (
            expected[0][0] if expected else None,
            "extra",
        )


def test_handles_empty_inputs(spark):
    empty_df, single_item_df = (
        table(spark, rows, item_id="int64", text="string")
        for rows in ([], [(1, make_random_text(1, 20))])
    )
    assert not find_contamination(documents(spark, []), single_item_df).collect()
    assert [
        row.contaminated
        for row in find_contamination(documents(spark, [(1, "a")]), empty_df).collect()
    ] == [False]
