"""Text batches stored as a single byte array, for vectorised word splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.functions.arrow import ArrowColumn, to_contiguous_array, to_vector
from tallyfold.llm.arrays import (
    GOLDEN_RATIO_64,
    find_equal_runs,
    mix64,
    offsets,
    group_ids_from_sizes,
    concat_ranges,
    find_true_runs,
)

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**19
NEWLINE, SPACE = 10, 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start row, row count) for slices of about `target_bytes` bytes, without splitting any text."""
    lengths = to_vector(pc.binary_length(texts).fill_null(0)) + 1
    return zip(
        *(
            column.tolist()
            for column in find_equal_runs(offsets(lengths)[:-1] // target_bytes)
        )
    )


def load_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8 bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_to_prefix(chunks: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Keep at most the first `n_bytes` bytes of each value from `load_uint64_windows`."""
    return chunks & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    chunks = load_uint64_windows(data)
    lengths = ends - starts
    hashes = (
        mix64(mask_to_prefix(chunks[starts], lengths))
        + (lengths + 1).astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunk_hashes = mix64(
        mask_to_prefix(
            chunks[starts[span_ids] + chunk_offsets], lengths[span_ids] - chunk_offsets
        )
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunk_hashes + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        offsets(n_extra_chunks)[:-1],
    )
    return mix64(hashes)


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data`, using `bounds` as the value offsets."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Ordered byte spans of the words in a batch. Text `i` has the word indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return group_ids_from_sizes(self.counts())

    def hashes(self) -> np.ndarray:
        """Return a hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


class Texts:
    """A batch of newline-terminated texts in one UTF-8 buffer. Text `i` starts at offset `bounds[i]`."""

    def __init__(self, column: ArrowColumn):
        values = to_contiguous_array(column).cast(pa.binary()).fill_null(b"")
        terminated = pc.binary_join_element_wise(values, b"", b"\n")
        self.bounds = offsets(to_vector(pc.binary_length(terminated)))
        self.data = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, self.bounds[-1]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lengths(self) -> np.ndarray:
        """Return the length of each text in bytes."""
        return np.diff(self.bounds) - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes between `low` and `high`, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes matching any of the given ASCII characters."""
        return np.logical_or.reduce(
            [self.data == ord(character) for character in characters]
        )

    def runs(self, mask: np.ndarray) -> Words:
        """Return the contiguous spans of bytes selected by `mask`."""
        starts, ends = find_true_runs(mask)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        return self.runs((self.data != SPACE) & ~self.between("\t", "\r"))


def extract_normalised_words(column: ArrowColumn) -> Words:
    """Lowercase the texts and split them on whitespace and on ASCII, Latin-1, general and CJK punctuation."""
    texts = Texts(pc.utf8_lower(column))
    data = texts.data
    is_word_byte = texts.between("a", "z") | texts.between("0", "9") | (data >= 0x80)
    lead_positions = np.flatnonzero(data >= 0xC2)
    latin_punct_starts = lead_positions[data[lead_positions] == 0xC2]
    wide_punct_starts = lead_positions[
        ((data[lead_positions] == 0xE2) | (data[lead_positions] == 0xE3))
        & (data[lead_positions + 1] == 0x80)
    ]
    is_word_byte[latin_punct_starts[:, None] + np.arange(2)] = False
    is_word_byte[wide_punct_starts[:, None] + np.arange(3)] = False
    return texts.runs(is_word_byte)
