"""Test the text and array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm.arrays import (
    KeySet,
    spans_to_mask,
    mix64,
    sort_keys,
    rolling_hashes,
    rolling_min,
)
from tallyfold.llm.corpus import Corpus
from tallyfold.llm.staging import Staging
from tallyfold.llm.texts import Texts, extract_normalised_words
from tallyfold.workspace import list_directory
from tests.llm.support import (
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    split_words,
)

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00é語", max_size=40), max_size=6)


def decode_words(words) -> list[str]:
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@given(TEXTS)
def test_word_splitting_and_hashing(texts):
    words = Texts(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [word for text in texts for word in split_words(text)]
    assert decode_words(words) == expected
    assert words.counts().tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_normalised_words_ignore_case_and_punctuation():
    assert decode_words(
        extract_normalised_words(pa.array(["¿QUÉ—tal? “Ja”, 語。x2", None]))
    ) == ["qué", "tal", "ja", "語", "x2"]


@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 9))
def test_rolling_hashes_and_rolling_min(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(mix64(np.array(values, np.int64) + 1), width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )
    assert rolling_min(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5))))
def test_spans_to_mask(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    expected = {
        position for start, size in spans for position in range(start, start + size)
    }
    assert set(np.flatnonzero(spans_to_mask(starts, starts + sizes, 25))) == expected


@given(st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)))
def test_sort_keys(values):
    for keys in (
        np.array(values, np.int64),
        np.array(values, np.int64).view(np.uint64),
    ):
        assert all(
            map(
                np.array_equal,
                sort_keys(keys),
                (np.sort(keys), np.argsort(keys, kind="stable")),
            )
        )


@given(st.sets(st.integers(0, 50)), st.lists(st.integers(0, 50)))
def test_key_set_lookup(members, queries):
    key_set = KeySet(np.sort(mix64(np.array(list(members), np.int64))))
    query_hashes = mix64(np.array(queries, np.int64))
    query_indices, key_indices = key_set.find(query_hashes)
    assert sorted(query_indices) == [
        index for index, value in enumerate(queries) if value in members
    ]
    assert (key_set.keys[key_indices] == query_hashes[query_indices]).all()


def test_corpus_has_one_text_per_id(spark):
    corpus = Corpus.of(documents(spark, make_edge_case_rows()))
    assert sorted(corpus.rows.collect()) == list(
        index_documents_by_id(make_edge_case_rows()).items()
    )
    assert corpus.n_documents == len(index_documents_by_id(make_edge_case_rows()))


def test_staging_cleans_up_only_temporary_tables(spark):
    with Staging(spark) as staging:
        temp_df = staging.write(spark.range(5))
        retained_df = staging.write(temp_df, keep=True)
        staging_dir = temp_df.inputFiles()[0].rsplit("/", 2)[0]
        assert list_directory(spark, staging_dir)
    assert not list_directory(spark, staging_dir)
    assert retained_df.count() == 5
