"""Byte-level substring deduplication across documents, using suffix arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.llm.arrays import (
    GOLDEN_RATIO_64,
    spans_to_mask,
    groups_from_start_mask,
    merge_spans,
    mix64,
    offsets,
    sums,
)
from tallyfold.llm.corpus import Columns, with_text_columns
from tallyfold.llm.repeats import (
    SPANS_TYPE,
    to_span_lists,
    to_batch_spans,
    winnow,
    with_repeated_spans,
)
from tallyfold.llm.suffix_array import build_suffix_array
from tallyfold.llm.texts import Texts, load_uint64_windows, mask_to_prefix, to_binary


@dataclass(frozen=True)
class SuffixSearch:
    """Repeat detector that sorts the suffixes of each bucket's excerpts so that identical windows are adjacent."""

    window: int
    anchor: int
    unit_bytes: int = 1

    def anchors(self, texts: Texts, anchor_size: int) -> Columns:
        """See `repeats.RepeatDetector`."""
        chunk_hashes = mix64(
            mask_to_prefix(load_uint64_windows(texts.data), anchor_size)
        )
        hashes = np.zeros(max(len(texts.data) - anchor_size + 1, 0), np.uint64)
        for offset in _get_load_offsets(anchor_size):
            hashes += chunk_hashes[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        window_counts = texts.lengths() - self.window + 1
        hashes, rows, first_windows, last_windows = winnow(
            hashes, self.window - anchor_size + 1, texts.bounds[:-1], window_counts
        )
        return hashes, rows, first_windows, last_windows + self.window

    def repeats(
        self, texts: Texts, bucket_ids: np.ndarray, doc_ids: np.ndarray
    ) -> Columns:
        """See `repeats.RepeatDetector`."""
        sizes = np.diff(texts.bounds)
        ends = texts.bounds[1:] - 1
        # Give each bucket a disjoint alphabet, and end each excerpt with a unique sentinel that sorts below all of them.
        symbols = np.repeat(256 * bucket_ids + len(texts), sizes) + texts.data
        symbols[ends] = np.arange(len(texts))[::-1]
        suffix_array = build_suffix_array(symbols)
        suffix_array = suffix_array[
            suffix_array + self.window <= np.repeat(ends, sizes)[suffix_array]
        ]

        chunks = mask_to_prefix(load_uint64_windows(texts.data), self.window)
        is_group_start = np.arange(len(suffix_array)) == 0
        for offset in _get_load_offsets(self.window):
            chunk = chunks[suffix_array + offset]
            is_group_start[1:] |= chunk[1:] != chunk[:-1]
        suffix_doc_ids, (group_starts, counts) = np.repeat(doc_ids, sizes)[
            suffix_array
        ], groups_from_start_mask(is_group_start)
        repeat_starts = suffix_array[
            suffix_doc_ids
            > np.repeat(np.minimum.reduceat(suffix_doc_ids, group_starts), counts)
        ]
        return merge_spans(repeat_starts, repeat_starts + self.window)


def _get_load_offsets(n_bytes: int) -> list[int]:
    """Return the offsets of the 8-byte loads needed to cover `n_bytes` bytes."""
    return [*range(0, n_bytes - 8, 8), max(n_bytes - 8, 0)]


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> list:
    texts = Texts(column)
    starts, ends = merge_spans(*to_batch_spans(texts, spans))
    n_removed = sums(texts.rows_at(starts), ends - starts, len(texts))
    keep_mask = ~spans_to_mask(starts, ends, len(texts.data))
    keep_mask[texts.bounds[1:] - 1] = False
    deduplicated = to_binary(
        texts.data[keep_mask], offsets(texts.lengths() - n_removed)
    )
    return [
        deduplicated,
        texts.lengths(),
        n_removed,
        to_span_lists(starts, ends, texts.bounds),
    ]


def remove_repeated_bytes(
    documents: DataFrame,
    window_bytes: int = 50,
    anchor_bytes: int = 28,
    home_bytes: int = 2**20,
) -> DataFrame:
    """Remove every sequence of `window_bytes` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns doc_id, `kept` (the remaining bytes), `n_bytes`, `n_removed` and `spans` (the maximal removed ranges).
    `kept` is binary because a span boundary can split a multi-byte character. Matching uses the original input and
    never crosses document boundaries, repeats within a single document are kept, and null text is treated as empty.
    `anchor_bytes` and `home_bytes` (see `repeats`) affect only performance.
    """
    spans_df = with_repeated_spans(
        documents,
        SuffixSearch(window_bytes, min(anchor_bytes, window_bytes)),
        home_bytes,
    )
    schema = f"kept binary, n_bytes long, n_removed long, spans {SPANS_TYPE}"
    return with_text_columns(
        spans_df, _remove_byte_spans, schema, ("text", "spans")
    ).drop("text")
