"""Test that packed sequences contain every token exactly once and that the bin count lower bounds are valid."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from tallyfold.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from tests.llm.support import (
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    make_random_text,
    table,
)
from tests.llm.test_tokens import reference_token_ids


def optimal_bin_count(
    sizes: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(bin_loads)
    size, rest = sizes[0], sizes[1:]
    options = [
        (*bin_loads[:i], load + size, *bin_loads[i + 1 :])
        for i, load in enumerate(bin_loads)
        if load + size <= capacity
    ]
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in [*options, (*bin_loads, size)]
    )


def collect_validated_sequences(packed_pieces: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence, validating contiguity, capacity, and each partition's sequence count and lower bound."""
    sequences = defaultdict(list)
    partitions = defaultdict(set)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
        partitions[piece.partition_id].add(piece.sequence_id)
    for piece in packed_pieces:
        assert (
            piece.sequence_length
            == sum(other.length for other in sequences[piece.sequence_id])
            <= capacity
        )
        assert (
            piece.partition_bound
            <= piece.partition_sequences
            == len(partitions[piece.partition_id])
        )
    return sequences


@given(
    st.integers(1, 21).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=8)
        )
    )
)
def test_lower_bound_is_valid_and_best_fit_matches_reference(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        feasible_loads = [load for load in bin_loads if load + size <= capacity]
        bin_loads.append(
            size
            + (
                bin_loads.pop(bin_loads.index(max(feasible_loads)))
                if feasible_loads
                else 0
            )
        )
    size_array = np.array(sizes, np.int64)
    assert sorted(
        np.bincount(best_fit_decreasing(size_array, capacity), size_array)
    ) == sorted(bin_loads)
    assert (
        sum(sizes) / capacity
        <= bin_count_lower_bound(size_array, capacity)
        <= optimal_bin_count(sizes, capacity)
    )


@pytest.mark.parametrize(
    ("sizes", "bins"), [([35] * 30, 15), ([51] * 10, 10), ([80] * 9 + [30] * 9, 12)]
)
def test_lower_bound_is_tighter_than_total_size_bound(sizes, bins):
    assert bin_count_lower_bound(np.array(sizes), 100) == bins > -(-sum(sizes) // 100)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        (doc_id, make_random_text(doc_id, doc_id * 3)) for doc_id in range(60)
    ] + make_edge_case_rows()
    rows += [(100 + extra, " a" * (126 + extra)) for extra in range(3)]
    packed_df = pack_pieces(
        cut_pieces(documents(spark, rows), capacity=128), capacity=128
    )
    pieces = sorted(packed_df.drop("ids").collect())
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert sequences.keys() == collect_validated_sequences(pieces, 128).keys()
    restored_tokens = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored_tokens[piece.doc_id]) and (
            piece.length == 128 or piece.piece == 0
        )
        restored_tokens[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    texts = index_documents_by_id(rows)
    assert restored_tokens == {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(texts, reference_token_ids(list(texts.values())))
    }


def test_exchanges_reduce_sequence_count_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(0).integers(15, 80, 1500).tolist()
    pieces_df = table(
        spark, enumerate(sizes), doc_id="int64", length="int64"
    ).selectExpr("*", "0 as piece")
    baseline = pack_pieces(pieces_df, 100, partition_pieces=60, exchanges=0).collect()
    with_exchanges, repartitioned = (
        sorted(pack_pieces(df, 100, 60).collect())
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert (
        with_exchanges == repartitioned
        and [piece.length for piece in with_exchanges] == sizes
    )
    assert len(collect_validated_sequences(with_exchanges, 100)) < len(
        collect_validated_sequences(baseline, 100)
    )


def test_empty_input_produces_no_sequences(spark):
    assert not pack_pieces(cut_pieces(documents(spark, []))).collect()
