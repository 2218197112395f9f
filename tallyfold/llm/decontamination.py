"""Detects benchmark contamination in documents, including lightly edited copies of benchmark items.

If an item with an edit budget of k is split into k + 1 pieces, any match contains at least one piece unchanged.
Exact piece hits therefore locate every candidate, and Myers' bit-parallel algorithm verifies only those spans.
Verification is skipped if a text lacks too many of the item's bigrams, e.g. after a hit on a widely shared prompt.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    GOLDEN_RATIO_64,
    KeySet,
    find_equal_runs,
    find,
    merge_spans,
    group_ids_from_sizes,
    concat_ranges,
    rolling_hashes,
)
from tallyfold.llm.corpus import (
    CachedBroadcast,
    repartition_if_small,
    with_text_columns,
)
from tallyfold.llm.texts import extract_normalised_words

_MATCHES_TYPE = "array<struct<distance: int, item_id: long>>"


def min_substring_edit_distance(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text (Myers, 1999).

    Each column of the distance matrix is encoded as two bit vectors of positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        min_distance = min(min_distance, distance)
        v_pos = ((h_neg << 1) | ~(diag_zero | (h_pos << 1))) & full_mask
        v_neg = (h_pos << 1) & diag_zero & full_mask
    return min_distance


class PieceIndex:
    """An inverted index from each distinct piece to the benchmark items that contain it.

    Memory per text scales with the sum of the text's and the items' word counts, not their product, regardless
    of how often the text repeats a piece or how many items share it.
    """

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        words = extract_normalised_words(items["text"])
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._bounds = words.bounds
        self._sizes = words.counts()
        self._budgets = self._sizes * error_percent // 100
        piece_counts = np.where(self._sizes >= min_words, self._budgets + 1, 0)
        item_idx = group_ids_from_sizes(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        starts, ends = (
            (piece_idx + offset) * self._sizes[item_idx] // piece_counts[item_idx]
            for offset in (0, 1)
        )
        self._lengths = np.unique(ends - starts).tolist()
        piece_hashes = np.empty(len(item_idx), np.uint64)
        for length in self._lengths:
            mask = ends - starts == length
            piece_hashes[mask] = rolling_hashes(self._words, length)[
                self._bounds[item_idx[mask]] + starts[mask]
            ]

        # Merge an item's duplicate pieces into one entry that records how far a match can extend on each side of a hit.
        order = np.argsort(piece_hashes, kind="stable")
        run_starts, run_lengths = find_equal_runs(piece_hashes[order], item_idx[order])
        first_idx = order[run_starts]
        last_idx = order[run_starts + run_lengths - 1]
        self._items = item_idx[first_idx]
        self._before = starts[last_idx] + self._budgets[self._items]
        self._after = (self._sizes + self._budgets)[self._items] - starts[first_idx]
        self._first_entries, self._entry_counts = find_equal_runs(
            piece_hashes[first_idx]
        )
        self._pieces = KeySet(piece_hashes[first_idx[self._first_entries]])

    def matches(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Return, for each text, the (distance, item id) of every item that matches within its edit budget."""
        words = extract_normalised_words(texts)
        hashes = words.hashes()
        hits = (
            self._pieces.find(rolling_hashes(hashes, length))
            for length in self._lengths
        )
        positions, pieces = np.hstack([np.empty((2, 0), np.int64), *hits])
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        order = np.lexsort((pieces, rows))
        matches_by_row = [[] for _ in range(len(texts))]
        for run_start, run_length in zip(*find_equal_runs(rows[order])):
            row_hits = order[run_start : run_start + run_length]
            row = rows[order[run_start]]
            start, end = words.bounds[row : row + 2]
            matches_by_row[row].extend(
                self._verified(
                    hashes[start:end], positions[row_hits] - start, pieces[row_hits]
                )
            )
        return matches_by_row

    def _verified(
        self, text: np.ndarray, positions: np.ndarray, pieces: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the verified matches around one text's hits, which must be sorted by piece."""
        first_hits, hit_counts = find_equal_runs(pieces)
        n_entries = self._entry_counts[pieces[first_hits]]
        entries = concat_ranges(self._first_entries[pieces[first_hits]], n_entries)
        hit_runs = group_ids_from_sizes(n_entries)
        order = np.argsort(self._items[entries])
        run_starts, run_lengths = find_equal_runs(self._items[entries[order]])
        items = self._items[entries[order[run_starts]]]
        is_candidate = self._has_enough_pairs(text, items)
        for item, run_start, run_length in zip(
            items[is_candidate], run_starts[is_candidate], run_lengths[is_candidate]
        ):
            entry_idx = order[run_start : run_start + run_length]
            hits = positions[
                concat_ranges(
                    first_hits[hit_runs[entry_idx]], hit_counts[hit_runs[entry_idx]]
                )
            ]
            hit_entries = np.repeat(entries[entry_idx], hit_counts[hit_runs[entry_idx]])
            spans = zip(
                *merge_spans(
                    np.maximum(hits - self._before[hit_entries], 0),
                    hits + self._after[hit_entries],
                )
            )
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            distance = min(
                min_substring_edit_distance(pattern, text[start:end].tolist())
                for start, end in spans
            )
            if distance <= self._budgets[item]:
                yield distance, self._ids[item]

    def _has_enough_pairs(self, text: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return a mask of items with enough bigrams in the text to match. Each edit breaks at most two bigrams."""
        n_bigrams = self._sizes[items] - 1
        indices = concat_ranges(self._bounds[items], n_bigrams)
        present, _ = find(
            np.sort(rolling_hashes(text, 2)),
            self._words[indices] * GOLDEN_RATIO_64 + self._words[indices + 1],
        )
        return (
            np.bincount(group_ids_from_sizes(n_bigrams)[~present], minlength=len(items))
            <= 2 * self._budgets[items]
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 6,
    shard_bytes: int = 2**24,
) -> DataFrame:
    """Annotate each document with the `benchmark` items (item_id, text) it contains.

    Edit distance counts word insertions, deletions and substitutions, ignoring case and punctuation. An item's edit
    budget is `error_percent` of its word count, rounded down. Adds `contaminated`, `n_items`, `min_distance` (null
    if nothing matches) and `matches`, a sorted list of (distance, item_id). Empty texts are never contaminated. Items
    with null text or fewer than `min_words` words are skipped to avoid chance matches. Benchmark rows are
    deduplicated, and null item ids are reported as null.

    Matching does not shuffle the documents. The benchmark is sized and broadcast in shards of about `shard_bytes`,
    and each document is checked against every shard in turn.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError("error_percent must be from 0 to 99, and min_words at least 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    n_shards = ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / shard_bytes
    )
    annotated = repartition_if_small(documents).withColumn(
        "matches", F.array().cast(_MATCHES_TYPE)
    )
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).distinct()
        annotated = _append_matches(
            annotated, PieceIndex(shard_items.toArrow(), error_percent, min_words)
        )
    return annotated.withColumn("matches", F.sort_array("matches")).withColumns(
        {
            "contaminated": F.size("matches") > 0,
            "n_items": F.size("matches").cast("long"),
            "min_distance": F.array_min("matches.distance"),
        }
    )


def _append_matches(documents: DataFrame, index: PieceIndex) -> DataFrame:
    broadcast_index = CachedBroadcast(documents.sparkSession, index)

    def extend_matches(texts: pa.Array, existing_matches: pa.Array) -> list[list]:
        new_matches = (
            [{"distance": d, "item_id": item_id} for d, item_id in row]
            for row in broadcast_index.value.matches(texts)
        )
        return [
            [old + new for old, new in zip(existing_matches.to_pylist(), new_matches)]
        ]

    return with_text_columns(
        documents, extend_matches, f"matches {_MATCHES_TYPE}", ("text", "matches")
    )
