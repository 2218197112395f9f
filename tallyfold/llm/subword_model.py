"""A text classifier that averages embeddings of character n-grams and feeds them to a linear softmax.

This is the model of Joulin et al. (2017) with the subwords of Bojanowski et al. (2017). A misspelt or unseen word
shares most of its n-grams, and therefore their embeddings, with similarly spelt words.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyfold.llm.arrays import (
    distinct,
    find_equal_runs,
    mix64,
    offsets,
    concat_ranges,
    sums,
    rolling_hashes,
)
from tallyfold.llm.texts import extract_normalised_words, iter_slice_bounds, to_binary

_BUCKET_BITS = 20
_NGRAM_SIZES = (3, 4, 5, 6)
# Pad every average with zero vectors (about 50 words' worth) so that one n-gram cannot dominate a short text.
_PADDING_NGRAMS = 800
# Relative frequency of a single n-gram in a text of about 200 words.
_TYPICAL_FREQUENCY = 3e-4
# Once all gradients fall below this threshold, steps shrink instead of being normalised to full length.
_FLAT_SLOPE = 0.02
_MOMENTUM = 0.5
_LAYER_STEP = 0.05
_BIAS_STEP = 3.0
# Word counting and n-gram extraction are chunked to keep intermediate arrays small.
_WORDS_PER_CHUNK = 2**14
_CONTRAST = np.array([-1.0, 1.0])


class _WordCounts(NamedTuple):
    """Sparse document-term counts for a batch of texts, in coordinate (COO) format."""

    n_texts: int
    texts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def _count_words(texts: pa.Array) -> tuple[_WordCounts, np.ndarray, pa.Array]:
    """Return per-text word counts, the hashes of the distinct words, and those words wrapped in `<` and `>`."""
    words = extract_normalised_words(texts)
    hashes = words.hashes()
    unique_indices, word_ids = distinct(hashes)
    pairs = np.sort((words.rows() << 32) + word_ids)
    run_starts, counts = find_equal_runs(pairs)
    columns = (
        column.astype(np.int32)
        for column in (pairs[run_starts] >> 32, pairs[run_starts], counts)
    )

    sizes = words.ends[unique_indices] - words.starts[unique_indices] + 2
    vocab_bytes = words.data[concat_ranges(words.starts[unique_indices] - 1, sizes)]
    bounds = offsets(sizes)
    vocab_bytes[bounds[:-1]], vocab_bytes[bounds[1:] - 1] = ord("<"), ord(">")
    return (
        _WordCounts(len(texts), *columns),
        hashes[unique_indices],
        to_binary(vocab_bytes, bounds),
    )


def _hash_ngrams(hashes: np.ndarray, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every n-gram in `vocab`."""
    characters = np.frombuffer(
        b"".join(vocab.to_pylist()).decode().encode("utf-32-le"), "<u4"
    )
    char_to_word = np.cumsum(characters == ord("<")) - 1
    characters = mix64(characters)
    word_ids = [np.arange(len(hashes))]
    buckets = [_hash_to_bucket(hashes)]
    for size in _NGRAM_SIZES:
        starts = np.flatnonzero(char_to_word[: 1 - size] == char_to_word[size - 1 :])
        word_ids.append(char_to_word[starts])
        buckets.append(_hash_to_bucket(rolling_hashes(characters, size)[starts]))
    return np.concatenate(word_ids).astype(np.int16), np.concatenate(buckets)


class SubwordBags:
    """Relative frequencies of hashed n-grams per text, stored as two sparse factors: text by word and word by n-gram.

    A word's n-grams include its boundary markers, and the whole word counts as an additional n-gram.
    """

    def __init__(self, texts: pa.Array):
        batches = [texts.slice(*bounds) for bounds in iter_slice_bounds(texts)] or [
            texts
        ]
        word_counts, hashes, vocab = zip(*map(_count_words, batches))
        vocab_offsets, hashes, vocab = (
            offsets(list(map(len, hashes))),
            np.concatenate(hashes),
            pa.concat_arrays(vocab),
        )
        unique_indices, word_ids = distinct(hashes)
        word_ids = word_ids.astype(np.int32)
        self._uses = [
            batch._replace(words=word_ids[batch.words + offset])
            for batch, offset in zip(word_counts, vocab_offsets)
        ]
        self._n_words = len(unique_indices)
        self._part_starts = range(
            _WORDS_PER_CHUNK, len(unique_indices), _WORDS_PER_CHUNK
        )
        self._parts = [
            _hash_ngrams(hashes[chunk], vocab.take(chunk))
            for chunk in np.split(unique_indices, self._part_starts)
        ]
        ngrams_per_word = np.concatenate(
            [np.bincount(chunk_word_ids) for chunk_word_ids, _ in self._parts]
        )
        self._sizes = self._totals(ngrams_per_word) + _PADDING_NGRAMS

    def _totals(self, per_word: np.ndarray) -> np.ndarray:
        totals = [
            sums(batch.texts, per_word.take(batch.words) * batch.counts, batch.n_texts)
            for batch in self._uses
        ]
        return np.concatenate(totals)

    def renumber(self) -> np.ndarray:
        """Remap the used buckets to contiguous indices in place and return their original ids."""
        is_used = np.zeros(2**_BUCKET_BITS, bool)
        for _, buckets in self._parts:
            is_used[buckets] = True
        dense_ids = np.cumsum(is_used, dtype=np.int32) - 1
        for _, buckets in self._parts:
            buckets[:] = dense_ids[buckets]
        return np.flatnonzero(is_used)

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the mean n-gram value of each text, or 0 for a text with no words."""
        per_word = [
            np.bincount(word_ids, values.take(buckets))
            for word_ids, buckets in self._parts
        ]
        return self._totals(np.concatenate(per_word)) / self._sizes

    def spread(self, values: np.ndarray, n_buckets: int) -> np.ndarray:
        """Apply the transpose of `average`: sum the per-text values for each n-gram, weighted by relative frequency."""
        per_word = np.zeros(self._n_words)
        per_bucket = np.zeros(n_buckets)
        batch_ends = np.cumsum([batch.n_texts for batch in self._uses])
        for batch, per_text in zip(
            self._uses, np.split(values / self._sizes, batch_ends)
        ):
            np.add.at(per_word, batch.words, per_text.take(batch.texts) * batch.counts)
        for (word_ids, buckets), chunk in zip(
            self._parts, np.split(per_word, self._part_starts)
        ):
            np.add.at(per_bucket, buckets, chunk.take(word_ids))
        return per_bucket


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SubwordModel:
    """An embedding for each n-gram bucket seen in training, and the softmax layer over the labels 0 and 1."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scorer(self) -> "SubwordScorer":
        """Build a scorer with precomputed margins. The output layer is linear, so it can be applied before averaging."""
        margins = np.zeros(2**_BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (self.weights @ _CONTRAST).astype(
            np.float32
        )
        return SubwordScorer(margins, self.bias)


class SubwordScorer(NamedTuple):
    """Inference-only model holding each bucket's logit margin for label 1, and the bias."""

    margins: np.ndarray
    bias: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _positive_probability(
            SubwordBags(texts).average(self.margins), self.bias
        )


def _positive_probability(margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return _softmax(np.outer(margins, _CONTRAST / 2) + bias)[:, 1]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Label 1 is usually rare, so its rows are weighted by `positive_weight`.

    Embeddings are updated by steepest descent in a norm close to L1: each update scales with the ratio of its
    gradient to the largest gradient, raised to the power `sharpness`. This favours the few predictive n-grams over
    the many that would only overfit the training texts.
    """

    dimensions: int = 8
    epochs: int = 50
    step: float = 0.015
    sharpness: int = 4
    positive_weight: float = 2.0
    seed: int = 0


def fit_subword_model(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with full-batch cross-entropy loss.

    The bias is initialised from the label counts plus an extra count for label 0, so empty training data predicts 0.
    """
    bags = SubwordBags(texts)
    rng = np.random.default_rng(config.seed)
    used_buckets = bags.renumber()
    embeddings, velocity = (
        np.zeros((len(used_buckets), config.dimensions), np.float32) for _ in range(2)
    )
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [1.5, 0.5])
    if not len(used_buckets):
        return SubwordModel(used_buckets, embeddings, weights, bias)

    row_weights = np.where(labels == 1, config.positive_weight, 1.0)
    # Centre n-gram frequencies and scale them by their typical deviation; both are folded into the model at the end.
    means = bags.spread(np.full(len(labels), 1 / len(labels)), len(used_buckets))
    scales = (_TYPICAL_FREQUENCY * (means + _TYPICAL_FREQUENCY / 50)).astype(
        np.float32
    ) ** -0.5
    for _ in range(config.epochs):
        contrast = (weights @ _CONTRAST).astype(np.float32)
        margins = embeddings @ contrast * scales
        errors = (
            (
                _positive_probability(bags.average(margins) - means @ margins, bias)
                - labels
            )
            * row_weights
            / row_weights.sum()
        )
        gradients = (
            bags.spread(errors, len(used_buckets)) - means * errors.sum()
        ).astype(np.float32) * scales
        updates = (
            np.sign(gradients)
            * (abs(gradients) / max(abs(gradients).max(), _FLAT_SLOPE))
            ** config.sharpness
        )
        velocity *= _MOMENTUM
        velocity += np.outer(updates, contrast / (contrast @ contrast))
        weights -= _LAYER_STEP * np.outer(gradients @ embeddings, _CONTRAST)
        bias -= _BIAS_STEP * errors.sum() * _CONTRAST
        embeddings -= config.step * velocity
    embeddings *= scales[:, None]
    return SubwordModel(
        used_buckets,
        embeddings,
        weights,
        bias - means.astype(np.float32) @ embeddings @ weights,
    )
