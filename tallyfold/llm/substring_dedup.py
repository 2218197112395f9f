"""Word-level substring deduplication across documents, using seed-and-extend matching."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.llm.arrays import (
    spans_to_mask,
    distinct,
    find_equal_runs,
    merge_spans,
    mix64,
    offsets,
    concat_ranges,
    sums,
    rolling_hashes,
)
from tallyfold.llm.corpus import Columns, with_text_columns
from tallyfold.llm.repeats import (
    SPANS_TYPE,
    to_span_lists,
    to_batch_spans,
    winnow,
    with_repeated_spans,
)
from tallyfold.llm.texts import SPACE, Texts, Words, to_binary


@dataclass(frozen=True)
class SeedAndExtend:
    """Repeat detector that matches each anchor occurrence against the earliest one and extends in both directions.

    A window that spans a mismatch may still match another occurrence, but only one that differs from the earliest
    at the same offset by the same word. That offset and word are hashed into the seed key, and matching is repeated
    among seeds with the same key. This finds every repeat without an all-pairs comparison.
    """

    window: int
    anchor: int
    unit_bytes: int = 6

    def _winnow(self, words: Words, hashes: np.ndarray, anchor_size: int) -> Columns:
        return winnow(
            hashes,
            self.window - anchor_size + 1,
            words.bounds[:-1],
            words.counts() - self.window + 1,
        )

    def anchors(self, texts: Texts, anchor_size: int) -> Columns:
        """See `repeats.RepeatDetector`."""
        words = texts.words()
        hashes, rows, first_windows, last_windows = self._winnow(
            words, mix64(rolling_hashes(words.hashes(), anchor_size)), anchor_size
        )
        return (
            hashes,
            rows,
            words.starts[first_windows],
            words.ends[last_windows + self.window - 1],
        )

    def repeats(
        self, texts: Texts, bucket_ids: np.ndarray, doc_ids: np.ndarray
    ) -> Columns:
        """See `repeats.RepeatDetector`. Matches across buckets are valid repeats too, so `bucket_ids` is ignored."""
        words = texts.words()
        word_hashes = words.hashes()
        _, ranks = distinct(mix64(rolling_hashes(word_hashes, self.anchor)))
        minimizers, rows, first_windows, last_windows = self._winnow(
            words, (ranks << 32) + np.arange(len(ranks)), self.anchor
        )
        # Each seed is (key, excerpt row, anchor position, first covered window, last covered window).
        seeds = np.stack(
            (minimizers >> 32, rows, minimizers % 2**32, first_windows, last_windows)
        )
        matches = [np.empty((2, 0), np.int64)]
        while seeds.size:
            seeds, earliest = _find_shared_seeds(seeds, doc_ids)
            keys, rows, anchor_positions, first_windows, last_windows = seeds
            left, right = self._mismatches(word_hashes, words.bounds, seeds, earliest)
            is_repeat = (right - left > self.window) & (
                doc_ids[rows] > doc_ids[rows[earliest]]
            )
            matches.append(np.stack((left + 1, right - 1))[:, is_repeat])

            first_right_windows = np.maximum(left, right - self.window) + 1
            next_seeds = []
            for mismatch_pos, low, high in (
                (left, first_windows, np.minimum(last_windows, left)),
                (right, first_right_windows, last_windows),
            ):
                key, row, anchor_pos, mismatch_pos, low, high = np.stack(
                    (keys, rows, anchor_positions, mismatch_pos, low, high)
                )[:, low <= high]
                extended_key = (
                    mix64(mix64(key) + (mismatch_pos - anchor_pos).view(np.uint64))
                    + word_hashes[mismatch_pos]
                )
                next_seeds.append(
                    np.stack((extended_key.view(np.int64), row, anchor_pos, low, high))
                )
            seeds = np.hstack(next_seeds)
        # From here on, these hold the first and last word position of each match.
        first_windows, last_windows = np.hstack(matches)
        return merge_spans(words.starts[first_windows], words.ends[last_windows])

    def _mismatches(
        self,
        word_hashes: np.ndarray,
        bounds: np.ndarray,
        seeds: np.ndarray,
        earliest: np.ndarray,
    ) -> Columns:
        """Find each seed's nearest left and right mismatch with the earliest occurrence, bounded by its windows."""
        _, rows, anchor_positions, first_windows, last_windows = seeds
        shift = anchor_positions[earliest] - anchor_positions
        left = np.maximum(first_windows, bounds[rows[earliest]] - shift) - 1
        right = np.minimum(
            last_windows + self.window, bounds[rows[earliest] + 1] - shift
        )
        sizes = right - left - 1
        positions = concat_ranges(left + 1, sizes)
        mismatches = np.flatnonzero(
            word_hashes[positions] != word_hashes[positions + np.repeat(shift, sizes)]
        )
        seed_ids = np.searchsorted(offsets(sizes), mismatches, "right") - 1
        positions = positions[mismatches]
        is_left = positions < anchor_positions[seed_ids]
        np.maximum.at(left, seed_ids[is_left], positions[is_left])
        np.minimum.at(right, seed_ids[~is_left], positions[~is_left])
        return left, right


def _find_shared_seeds(
    seeds: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return seeds whose key occurs in multiple documents and, for each, the index of the earliest document's seed."""
    seeds = seeds[:, np.lexsort((doc_ids[seeds[1]], seeds[0]))]
    seed_doc_ids, (run_starts, counts) = doc_ids[seeds[1]], find_equal_runs(seeds[0])
    is_shared = seed_doc_ids[run_starts] < seed_doc_ids[run_starts + counts - 1]
    return seeds[:, np.repeat(is_shared, counts)], np.repeat(
        offsets(counts[is_shared])[:-1], counts[is_shared]
    )


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> list:
    texts = Texts(column)
    words = texts.words()
    rows = words.rows()
    is_removed = spans_to_mask(*to_batch_spans(texts, spans), len(texts.data))[
        words.starts
    ]
    run_starts, counts = find_equal_runs(rows, is_removed)
    removed_spans = to_span_lists(
        run_starts[is_removed[run_starts]],
        (run_starts + counts)[is_removed[run_starts]],
        words.bounds,
    )

    starts = words.starts[~is_removed]
    ends = words.ends[~is_removed]
    kept_rows = rows[~is_removed]
    buffer = texts.data.copy()
    buffer[ends] = SPACE
    ends[:-1] += kept_rows[:-1] == kept_rows[1:]
    deduplicated = to_binary(
        buffer[spans_to_mask(starts, ends, len(buffer))],
        offsets(sums(kept_rows, ends - starts, len(texts))),
    )
    return [
        deduplicated,
        words.counts(),
        np.bincount(rows[is_removed], minlength=len(texts)),
        removed_spans,
    ]


def remove_repeated_words(
    documents: DataFrame,
    window_words: int = 50,
    anchor_words: int = 10,
    home_bytes: int = 2**22,
) -> DataFrame:
    """Remove every sequence of `window_words` words that also occurs in a document with a smaller id.

    Returns doc_id, `text` (the remaining words joined by single spaces), `n_words`, `n_removed` and `spans` (the
    maximal removed ranges, as word positions). Words are compared exactly, ignoring the whitespace between them.
    Matching uses the original input, repeats within a single document are kept, and null text becomes an empty
    string. `anchor_words` and `home_bytes` (see `repeats`) affect only performance.
    """
    spans_df = with_repeated_spans(
        documents,
        SeedAndExtend(window_words, min(anchor_words, window_words)),
        home_bytes,
    )
    schema = f"text string, n_words long, n_removed long, spans {SPANS_TYPE}"
    return with_text_columns(spans_df, _remove_word_spans, schema, ("text", "spans"))
