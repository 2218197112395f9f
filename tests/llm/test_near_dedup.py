"""Test near-duplicate grouping against a brute-force comparison of all document pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.llm.components import find_connected_components
from tallyfold.llm.minhash import (
    CirculantMinHash,
    cluster_by_jaccard,
    build_shingle_sets,
)
from tallyfold.llm.near_dedup import find_near_duplicates
from tallyfold.llm.staging import Staging
from tests.llm.support import (
    ascii_lower,
    index_documents_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    table,
    split_words,
)


def reference_shingles(text: str, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def reference_duplicate_groups(
    shingle_sets: dict[int, set], threshold_percent: int
) -> dict[int, int]:
    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    return reference_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )


def make_corpus_rows() -> list:
    base_text = make_random_text(1, 200)
    footer = make_random_text(2, 80)
    unique_words = [f"w{i}" for i in range(101)]
    rows = [(0, replace_random_words(base_text, 0, 28))] + [
        (doc_id, replace_random_words(base_text, doc_id, doc_id % 9))
        for doc_id in range(10, 60)
    ]
    rows += [
        (doc_id, f"{make_random_text(doc_id, doc_id % 30)} {footer}")
        for doc_id in range(100, 160)
    ]
    mutated_text = make_random_text(3, 200)
    for doc_id in random.Random(0).sample(range(200, 230), 30):
        rows.append(
            (doc_id, mutated_text := replace_random_words(mutated_text, doc_id, 3))
        )
    rows += [
        (300, " ".join(unique_words)),
        (301, " ".join(unique_words[:81])),
        (302, " ".join(unique_words[-80:])),
    ]
    return (
        rows
        + [(303, base_text.upper()), (304, "É b"), (305, "é B")]
        + make_edge_case_rows()
    )


def test_signatures_estimate_jaccard_similarity():
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 900))
        for start in (0, 100, 300, 2000)
    ]
    signatures = CirculantMinHash(100, 10).signatures(
        build_shingle_sets(pa.array(texts), 1)
    )
    assert np.allclose(
        (signatures[0] == signatures).mean(axis=1), [1, 0.8, 0.5, 0], atol=0.05
    )


def test_single_shingle_has_distinct_hash_per_shift():
    assert (
        len(
            set(
                CirculantMinHash(48, 6).signatures(
                    build_shingle_sets(pa.array(["alone"]), 5)
                )[0]
            )
        )
        == 48 * 6
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_jaccard_clustering_matches_brute_force(percent):
    rng = random.Random(percent)
    for _ in range(50):
        texts = [
            " ".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(15)
        ]
        expected = reference_duplicate_groups(
            {i: reference_shingles(text, 1) for i, text in enumerate(texts)}, percent
        )
        assert cluster_by_jaccard(
            build_shingle_sets(pa.array(texts), 1), percent
        ).tolist() == list(expected.values())


def test_connected_components_of_shuffled_chain_star_and_loops(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (300, 300),
        (302, 301),
        (301, 302),
    ]
    with Staging(spark) as staging:
        actual = find_connected_components(
            table(spark, edges, doc_id="int64", component_id="int64"), staging
        ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    ("width", "tile_bytes"), [(2, 2**22), (2, 12_000), (5, 12_000)]
)
def test_near_duplicate_groups_match_brute_force(spark, width, tile_bytes):
    shingle_sets = {
        doc_id: reference_shingles(text, width)
        for doc_id, text in index_documents_by_id(make_corpus_rows()).items()
    }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_duplicate_groups(shingle_sets, 80).items()
    ]
    assert (
        sorted(
            find_near_duplicates(
                documents(spark, make_corpus_rows()), width, tile_bytes=tile_bytes
            ).collect()
        )
        == expected
    )


def test_empty_input_produces_no_groups(spark):
    assert not find_near_duplicates(documents(spark, [])).collect()
