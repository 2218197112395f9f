"""Encodes texts with a Hugging Face tokenizer file, caching token ids per word on each worker."""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyfold.llm.arrays import distinct, offsets, concat_ranges
from tallyfold.llm.corpus import CachedBroadcast
from tallyfold.llm.texts import SPACE, Texts, Words

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_CACHE_SLOTS, _CACHE_IDS = 2**22, 2**24


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where no token spans a word and the space after it."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens") or []
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


def _split_into_chunks(texts: Texts) -> tuple[Words, np.ndarray]:
    """Split texts before each space that follows a non-whitespace character.

    Returns the chunks and a mask of the inner chunks, which are neither first nor last in their text.
    """
    data = texts.data
    spaces = np.flatnonzero(data == SPACE)
    prev_bytes = data[spaces - 1]
    is_split = prev_bytes > SPACE
    multibyte = np.flatnonzero(prev_bytes >= 0x80)
    prev2 = data[spaces[multibyte] - 2]
    prev3 = data[spaces[multibyte] - 3]
    # Non-ASCII whitespace only occurs in the 64-code-point ranges at U+0080, U+1680, U+1800, U+2000, U+2040 and U+3000.
    maybe_whitespace = (prev2 == 0xC2) | (
        (prev3 - np.uint8(0xE1) <= 2) & np.isin(prev2, (0x80, 0x81, 0x9A, 0xA0))
    )
    is_split[multibyte[maybe_whitespace]] = False
    splits = spaces[is_split]
    splits_before = np.searchsorted(splits, texts.bounds)
    starts = np.insert(splits, splits_before[:-1], texts.bounds[:-1])
    ends = np.insert(splits, splits_before[1:], texts.bounds[1:] - 1)
    bounds = splits_before + np.arange(len(texts) + 1)
    is_inner = np.ones(len(starts), bool)
    is_inner[bounds[:-1]] = is_inner[bounds[1:] - 1] = False
    return Words(data, starts, ends, bounds), is_inner


class Encoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`.

    Only the tokenizer definition is pickled.
    """

    def __init__(self, definition: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __reduce__(self):
        return type(self), (self._definition,)

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        counts = np.fromiter(map(len, id_lists), np.int64)
        return (
            np.fromiter(chain.from_iterable(id_lists), np.uint32, counts.sum()),
            counts,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        return self._encode_strings(texts.fill_null("").to_pylist())


class CachingEncoder(Encoder):
    """Byte-level BPE encoder with a fixed-size, direct-mapped word cache."""

    def __init__(
        self, definition: str, slots: int = _CACHE_SLOTS, ids: int = _CACHE_IDS
    ):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._slots = np.zeros(
            slots, [("key", np.uint64), ("start", np.int32), ("count", np.int32)]
        )
        self._pool = np.empty(ids, np.min_scalar_type(len(self._token_bytes)))
        self._used = 0

    def _encode_inner(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated inner chunks, then recover the chunk boundaries from the tokens' byte lengths.

        This is safe because tokens never merge across inner chunks.
        """
        joined = data[concat_ranges(starts, sizes)].tobytes()
        bounds = offsets(sizes)
        splits = [*bounds[:-1:128].tolist(), len(joined)]
        ids, _ = self._encode_strings(
            [joined[start:end].decode() for start, end in zip(splits, splits[1:])]
        )
        return ids, np.diff(np.searchsorted(offsets(self._token_bytes[ids]), bounds))

    def _encode_outer(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_strings(
            [
                data[start:end].tobytes().decode()
                for start, end in zip(starts, starts + sizes)
            ]
        )

    def _store(
        self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        entries = np.empty(len(keys), self._slots.dtype)
        entries["key"], entries["start"], entries["count"] = (
            keys,
            self._used + offsets(counts)[:-1],
            counts,
        )
        if self._used + len(ids) > len(self._pool):
            self._pool = np.resize(self._pool, self._used + len(ids))
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._slots[self._slot_of(keys)] = entries
        return entries

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._slots) - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        if self._used > 0.9 * len(self._pool):
            self._slots[:], self._used = 0, 0
        chunks, is_inner = _split_into_chunks(Texts(texts))
        keys = chunks.hashes()
        entries = self._slots.take(self._slot_of(keys))
        misses = np.flatnonzero(entries["key"] != keys)
        for mask, encode in (
            (is_inner[misses], self._encode_inner),
            (~is_inner[misses], self._encode_outer),
        ):
            miss_indices = misses[mask]
            unique_indices, inverse = distinct(keys[miss_indices])
            to_encode = miss_indices[unique_indices]
            encoded = encode(
                chunks.data,
                chunks.starts[to_encode],
                chunks.ends[to_encode] - chunks.starts[to_encode],
            )
            entries[miss_indices] = self._store(keys[to_encode], *encoded).take(inverse)
        counts = entries["count"].astype(np.int64)
        ids = self._pool.take(concat_ranges(entries["start"], counts)).astype(np.uint32)
        return ids, np.add.reduceat(counts, chunks.bounds[:-1])


def load_encoder(path: str | None = None) -> Encoder:
    """Load an encoder from a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    return (
        CachingEncoder if _is_plain_byte_level_bpe(json.loads(definition)) else Encoder
    )(definition)


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> CachedBroadcast[Encoder]:
    """Broadcast an encoder. Workers need no access to the tokenizer file and reuse the cache across tasks."""
    return CachedBroadcast(spark, load_encoder(path))
