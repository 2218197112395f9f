"""Test both exact substring deduplicators against a reference that tracks every window from earlier documents in a set."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm.arrays import spans_to_mask
from tallyfold.llm.substring_dedup import SeedAndExtend, remove_repeated_words
from tallyfold.llm.suffix_array import build_lyndon_groups, build_suffix_array
from tallyfold.llm.suffix_dedup import SuffixSearch, remove_repeated_bytes
from tallyfold.llm.texts import Texts
from tallyfold.operators.skew import HOT_KEY_SETTING
from tallyfold.workspace import session_setting
from tests.llm.support import (
    index_documents_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    split_words,
)


def reference_removal_masks(sequences: list, window_size: int) -> list[list[bool]]:
    seen, masks = set(), []
    for sequence in sequences:
        hashable_sequence = sequence if isinstance(sequence, bytes) else tuple(sequence)
        windows = [
            hashable_sequence[start : start + window_size]
            for start in range(len(sequence) - window_size + 1)
        ]
        masks.append([False] * len(sequence))
        for start, window in enumerate(windows):
            if window in seen:
                masks[-1][start : start + window_size] = [True] * window_size
        seen.update(windows)
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    boundaries = [
        index
        for index, pair in enumerate(zip([False, *mask], [*mask, False]))
        if pair[0] != pair[1]
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def make_corpus_rows() -> list:
    passage = make_random_text(1, 60)
    long_text = make_random_text(2, 3000)
    words = passage.split()
    rows = [
        (
            doc_id,
            f"{make_random_text(doc_id, doc_id % 7)} {passage}\n{make_random_text(-doc_id, 9)}",
        )
        for doc_id in range(100, 160)
    ]
    rows += [
        (1, " ".join(words[:49])),
        (2, "\t".join(words[5:55])),
        (3, long_text),
        (4, replace_random_words(long_text, 1, 30)),
    ]
    rows += [
        (5, f"{make_random_text(3, 70)} {make_random_text(3, 70)}"),
        (6, "la " * 3000),
        (7, "la " * 51),
    ]
    rows += [(8, "x" * 49 + "é"), (9, "x" * 49 + "è")]
    return rows + make_edge_case_rows()


@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.integers(1, 4),
    st.lists(st.integers(0, 3), max_size=4),
)
def test_suffix_array_and_lyndon_groups_match_reference(pattern, n_repeats, tail):
    symbols = pattern * n_repeats + tail
    suffix_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == suffix_order

    def find_lyndon_prefix(start: int) -> list[int]:
        end = next(
            end
            for end in range(start + 1, len(symbols) + 1)
            if symbols[end:] < symbols[start:]
        )
        return symbols[start:end]

    groups = build_lyndon_groups(np.array(symbols, np.int64))[0].of
    assert all(
        find_lyndon_prefix(start) == find_lyndon_prefix(suffix_order[group])
        for start, group in enumerate(groups)
    )


@pytest.mark.parametrize(
    ("window", "anchor"), [(1, 1), (4, 4), (6, 2), (9, 1), (12, 3)]
)
def test_local_deduplicators_handle_many_partial_matches(window, anchor):
    rng = random.Random(window)
    for _ in range(30):
        sequences = [rng.choices("ab", [3, 1], k=rng.randint(0, 40)) for _ in range(12)]
        expected, doc_ids, partition_ids = (
            reference_removal_masks(sequences, window),
            np.arange(12),
            np.zeros(12, int),
        )
        texts = Texts(pa.array(map(" ".join, sequences)))
        mask = spans_to_mask(
            *SeedAndExtend(window, anchor).repeats(texts, partition_ids, doc_ids),
            len(texts.data),
        )
        assert mask[texts.words().starts].tolist() == sum(expected, [])
        texts = Texts(pa.array(map("".join, sequences)))
        mask = spans_to_mask(
            *SuffixSearch(window, anchor).repeats(texts, partition_ids, doc_ids),
            len(texts.data),
        )
        assert mask.tolist() == [
            is_removed for doc_mask in expected for is_removed in (*doc_mask, False)
        ]


@pytest.fixture(params=["default", "crowded"])
def limits(spark, request):
    """Yield size limit overrides. With "crowded", the shared passage has hot anchor keys and overflows its partition."""
    with session_setting(
        spark, HOT_KEY_SETTING, "20" if request.param == "crowded" else "100000"
    ):
        yield {"home_bytes": 3000} if request.param == "crowded" else {}


def test_removes_repeated_words(spark, limits):
    words_by_id = {
        doc_id: split_words(text)
        for doc_id, text in index_documents_by_id(make_corpus_rows()).items()
    }
    actual = sorted(
        remove_repeated_words(documents(spark, make_corpus_rows()), **limits).collect()
    )
    for row, (doc_id, words), mask in zip(
        actual,
        words_by_id.items(),
        reference_removal_masks(list(words_by_id.values()), 50),
        strict=True,
    ):
        assert (row.doc_id, row.n_words, row.n_removed, row.spans) == (
            doc_id,
            len(words),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row.text == " ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )


def test_removes_repeated_bytes(spark, limits):
    bytes_by_id = {
        doc_id: text.encode()
        for doc_id, text in index_documents_by_id(make_corpus_rows()).items()
    }
    actual = sorted(
        remove_repeated_bytes(documents(spark, make_corpus_rows()), **limits).collect()
    )
    for row, (doc_id, data), mask in zip(
        actual,
        bytes_by_id.items(),
        reference_removal_masks(list(bytes_by_id.values()), 50),
        strict=True,
    ):
        assert (row.doc_id, row.n_bytes, row.n_removed, row.spans) == (
            doc_id,
            len(data),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row.kept == bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "ab")]])
def test_removes_nothing_when_input_is_shorter_than_window(spark, remove, rows):
    assert [row.n_removed for row in remove(documents(spark, rows)).collect()] == [
        0
    ] * len(rows)
