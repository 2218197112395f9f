"""A hierarchical Pitman-Yor bigram language model (Teh, 2006), fitted and applied without truncation.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow
it. Each of its tables is a customer of a shared parent restaurant, whose base distribution is uniform over the
vocabulary plus one unknown word. A single boundary token ends every text and is the context of its first word.

Word pairs (bigrams) are bucketed by pair hash, so frequent words cause no skew. Words are bucketed by word hash.
In each Gibbs sweep, the pair buckets sample table counts and send per-word totals to the word buckets, which
aggregate them, sample the parent's table counts and reply with the rates for the next sweep. Singleton pairs
always have one table and are skipped. Pairs and words are written once and never reshuffled. A pair bucket sends
its word hashes only once; later messages in both directions carry only values, in the same order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_vector
from tallyfold.llm.arrays import GOLDEN_RATIO_64, distinct, sums
from tallyfold.llm.corpus import (
    Columns,
    Corpus,
    CachedBroadcast,
    coalesce_blocks,
    slice_text_batches,
)
from tallyfold.llm.parcels import (
    Depot,
    Inbox,
    MessageLayout,
    MessageBatch,
    hash_to_bucket,
    relay_messages,
    send_messages,
    sum_tallies_by_kind,
)
from tallyfold.llm.seating import Prior
from tallyfold.llm.staging import Staging
from tallyfold.llm.texts import Texts
from tallyfold.llm.weight_tables import (
    BLOCK_FEATURES,
    BUCKET_BYTES,
    WeightColumns,
    WeightTable,
)

_BOUNDARY_HASH = GOLDEN_RATIO_64
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))

_COUNTS = MessageLayout("counts", pair=np.uint64, word=np.uint64, count=np.int64)
# In the next two layouts, `context` and `dish` (the predicted word) are indices into the bucket's sorted `words`.
_PAIRS = MessageLayout(
    "pairs", words=np.uint64, context=np.int32, dish=np.int32, count=np.int64
)
_SEATING = MessageLayout(
    "seating", words=np.uint64, context=np.int32, dish=np.int32, count=np.int64
)
# In the next three, `as_context` counts the tables in a word's restaurant and `as_dish` those labelled with the word.
_USES = MessageLayout(
    "uses",
    word=np.uint64,
    count=np.int64,
    as_context=np.int64,
    as_dish=np.int64,
    seated=np.bool_,
)
_FURTHER_TABLES = MessageLayout("further_tables", as_context=np.int64, as_dish=np.int64)
_VOCABULARY = MessageLayout(
    "vocabulary", word=np.uint64, count=np.int64, as_context=np.int64, as_dish=np.int64
)
# Indices into a bucket's vocabulary: for all words sent by the pair buckets, and for those in repeated pairs.
_NAMED = MessageLayout("named", place=np.int32, sender=np.int32)
_REPORTED = MessageLayout("reported", place=np.int32)
# Running sums over the Gibbs samples, aligned with a bucket's repeated pairs and its vocabulary respectively.
_PAIR_SAMPLES = MessageLayout("pair_samples", tables=np.int64)
_WORD_SAMPLES = MessageLayout("word_samples", probability=np.float64, tables=np.int64)
_FACTORS = MessageLayout("factors", as_context=np.float32, as_dish=np.float32)
_WORD_WEIGHTS = WeightColumns(
    known=np.uint8, unigram=np.float64, word_weight=np.float64
)
_PAIR_WEIGHTS = WeightColumns(pair_weight=np.float32)


def _hash_tokens(batch: pa.RecordBatch) -> Columns:
    """Return the bigram hash, token hash and document ID of every token."""
    words = Texts(pc.ascii_lower(batch["text"])).words()
    tokens = np.insert(words.hashes(), words.bounds[1:], _BOUNDARY_HASH)
    return (
        np.roll(tokens, 1) * GOLDEN_RATIO_64 + tokens,
        tokens,
        np.repeat(to_vector(batch["doc_id"]), words.counts() + 1),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, stored in back-off form as weights that sum to a text's log probability.

    Each token contributes the unknown-word weight, plus its word and pair weights if those were seen in training.
    """

    n_tokens: int
    n_words: int
    unknown_probability: float
    words: WeightTable
    pairs: WeightTable

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `n_tokens`, `n_known`, the log10 probability `score` and the `perplexity` of each document.

        `base_score` is a unigram baseline with add-0.5 smoothing, and `train_tokens` is the size of the training
        set. A null or empty text has only the boundary token.
        """
        corpus = Corpus.of(documents)
        with Staging(documents.sparkSession) as staging:
            word_totals = staging.write(
                self.words.totals(corpus, lambda batch: _hash_tokens(batch)[1:]),
                keep=True,
            )
            pair_totals = staging.write(
                self.pairs.totals(corpus, lambda batch: _hash_tokens(batch)[::2]),
                keep=True,
            )
        n_tokens = F.col("n_features")
        score = (
            n_tokens * log10(self.unknown_probability)
            + F.col("word_weight")
            + F.col("pair_weight")
        )
        return word_totals.join(pair_totals.drop("n_features"), "doc_id").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            F.col("known").cast("long").alias("n_known"),
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            (
                F.col("unigram")
                - n_tokens * log10(2 * self.n_tokens + self.n_words + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )


@dataclass
class _Sampler:
    """The per-bucket steps of the Gibbs sampler and the corpus-wide statistics they need."""

    priors: CachedBroadcast[tuple[Prior, Prior]]
    burn_in: int
    samples: int
    seed: int
    buckets: int
    sweep: int = 0
    n_tokens: int = 0
    n_words: int = 0
    parent_customers: int = 0
    parent_tables: int = 0
    unknown_probability: float = 0.0

    @property
    def context_prior(self) -> Prior:
        """The prior of the context restaurants. It is broadcast, so its Stirling numbers stay cached across tasks."""
        return self.priors.value[0]

    @property
    def parent_prior(self) -> Prior:
        """The prior of the shared parent restaurant."""
        return self.priors.value[1]

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.sweep, *stream_key])

    def unseated_weight(self) -> float:
        """Return the uniform share of the parent's new-table weight for each word, known or unknown."""
        return self.parent_prior.parent_weight(self.parent_tables) / (self.n_words + 1)

    def parent_total(self) -> float:
        """Return the normalising constant of the parent's weights."""
        return self.parent_prior.strength + self.parent_customers

    def count_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[MessageBatch]:
        """Count the pairs in a partition, one block at a time."""
        for pairs, words in coalesce_blocks(
            (_hash_tokens(batch)[:2] for batch in slice_text_batches(batches)),
            BLOCK_FEATURES,
        ):
            unique_idx, inverse = distinct(pairs)
            pairs = pairs[unique_idx]
            yield _COUNTS.scatter(
                hash_to_bucket(pairs, self.buckets),
                pairs,
                words[unique_idx],
                np.bincount(inverse),
            )

    def gather_pairs(self, inbox: Inbox) -> Iterator[MessageBatch]:
        """Aggregate a bucket's pair counts and initialise each pair with one table."""
        pairs, dishes, counts = inbox.read(_COUNTS)
        unique_idx, inverse = distinct(pairs)
        pairs = pairs[unique_idx]
        dishes = dishes[unique_idx]
        counts = sums(inverse, counts, 0)
        contexts = (pairs - dishes) * _GOLDEN_RATIO_64_INVERSE
        is_repeated = counts > 1

        words, context, dish = _dictionary_encode_words(contexts, dishes)
        yield _PAIRS.parcel(
            inbox.bucket, words, context, dish, counts, tally=counts.sum()
        )
        stats = sums(dish, counts, len(words)), *(
            np.bincount(idx, minlength=len(words)) for idx in (context, dish)
        )
        in_repeated_pair = np.zeros(len(words), bool)
        in_repeated_pair[context[is_repeated]] = in_repeated_pair[dish[is_repeated]] = (
            True
        )
        yield _USES.scatter(
            hash_to_bucket(words, self.buckets),
            words,
            *stats,
            in_repeated_pair,
            sender=inbox.bucket,
        )

        words, context, dish = _dictionary_encode_words(
            contexts[is_repeated], dishes[is_repeated]
        )
        yield _SEATING.parcel(
            inbox.bucket, words, context, dish, counts[is_repeated], tally=len(pairs)
        )
        yield _PAIR_SAMPLES.parcel(inbox.bucket, 0 * dish)
        yield self._report(inbox, words, context, dish, 0 * dish)

    def _report(
        self, inbox: Inbox, words, context, dish, extra_tables: np.ndarray
    ) -> MessageBatch:
        totals = (sums(idx, extra_tables, len(words)) for idx in (context, dish))
        return _FURTHER_TABLES.scatter(
            hash_to_bucket(words, self.buckets), *totals, sender=inbox.bucket
        )

    def gather_words(self, inbox: Inbox) -> Iterator[MessageBatch]:
        """Aggregate a bucket's word counts and initialise each word with one table in the parent."""
        words, *stats, in_repeated_pair = inbox.read(_USES)
        unique_idx, inverse = distinct(words)
        words, (counts, as_context, as_dish) = words[unique_idx], (
            sums(inverse, stat, 0) for stat in stats
        )
        yield _VOCABULARY.parcel(
            inbox.bucket, words, counts, as_context, as_dish, tally=len(words)
        )
        yield _NAMED.parcel(inbox.bucket, inverse, inbox.senders(_USES))
        yield _REPORTED.parcel(inbox.bucket, inverse[in_repeated_pair])
        yield _WORD_SAMPLES.parcel(
            inbox.bucket, np.zeros(len(words)), np.zeros(len(words))
        )
        yield self._draw_rates(
            inbox,
            inverse[in_repeated_pair],
            as_context,
            as_dish,
            self._random(1, inbox.bucket),
        )

    def _draw_rates(
        self, inbox: Inbox, word_idx, tables, parent_weights, rng: np.random.Generator
    ) -> MessageBatch:
        """Sample each context's auxiliary variable, and each word's probability around the parent's prediction."""
        factors = (
            self.context_prior.draw_openness(tables, rng),
            rng.gamma(parent_weights) / self.parent_total(),
        )
        return inbox.answer(
            _FURTHER_TABLES, _FACTORS, *(factor[word_idx] for factor in factors)
        )

    def seat_contexts(self, inbox: Inbox) -> Iterator[MessageBatch]:
        """Sample the table counts of a bucket's repeated pairs."""
        (words, context, dish, counts), (auxiliary, probability) = inbox.read(
            _SEATING
        ), inbox.read(_FACTORS)
        rates = auxiliary[context].astype(float) * probability[dish]
        tables = self.context_prior.draw_tables(
            counts, rates, self._random(2, inbox.bucket)
        )
        table_sums = inbox.read(_PAIR_SAMPLES)[0] + tables * (self.sweep > self.burn_in)
        yield _PAIR_SAMPLES.parcel(inbox.bucket, table_sums, tally=(tables - 1).sum())
        yield self._report(inbox, words, context, dish, tables - 1)

    def seat_parent(self, inbox: Inbox) -> Iterator[MessageBatch]:
        """Sample the parent's table counts for a bucket's words."""
        words, _, as_context, as_dish = inbox.read(_VOCABULARY)
        probability_sums, table_sums = inbox.read(_WORD_SAMPLES)
        extra_as_context, extra_as_dish = inbox.read(_FURTHER_TABLES)
        (word_idx,), rng = inbox.read(_REPORTED), self._random(1, inbox.bucket)
        tables = as_context + sums(word_idx, extra_as_context, len(words))
        customers = as_dish + sums(word_idx, extra_as_dish, len(words))
        rate = self.parent_prior.draw_openness(self.parent_tables, self._random(3)) / (
            self.n_words + 1
        )
        parent_tables = self.parent_prior.draw_tables(
            customers, np.full(len(words), rate), rng
        )
        weights = customers - self.parent_prior.discount * parent_tables
        if self.sweep > self.burn_in:
            table_sums += tables
            probability_sums += weights / self.parent_total()
        yield _WORD_SAMPLES.parcel(
            inbox.bucket, probability_sums, table_sums, tally=parent_tables.sum()
        )
        yield self._draw_rates(
            inbox, word_idx, tables, weights + self.unseated_weight(), rng
        )

    def weigh_words(self, inbox: Inbox) -> Iterator[MessageBatch]:
        """Compute word weights from each word's parent probability and back-off mass, averaged over the samples."""
        words, counts, _, _ = inbox.read(_VOCABULARY)
        probability_sums, table_sums = inbox.read(_WORD_SAMPLES)
        backoff = self.context_prior.parent_weight(table_sums / self.samples)
        probability = probability_sums / self.samples + self.unknown_probability
        weight = np.log10(
            probability
            / self.unknown_probability
            * backoff
            / (self.context_prior.strength + counts)
        )
        unigram = np.log10(2 * counts + 1)
        yield from _WORD_WEIGHTS.parcels(
            inbox.bucket, words, counts / self.n_tokens, counts > 0, unigram, weight
        )
        word_idx, senders = inbox.read(_NAMED)
        yield _FACTORS.scatter(
            senders, backoff[word_idx], probability[word_idx], sender=inbox.bucket
        )

    def weigh_pairs(self, inbox: Inbox) -> Iterator[MessageBatch]:
        """Compute each pair's log10 gain over its back-off probability, using the mean sampled table counts."""
        (words, context, dish, counts), (backoff, probability) = inbox.read(
            _PAIRS
        ), inbox.read(_FACTORS)
        tables = np.ones(len(counts))
        tables[counts > 1] = inbox.read(_PAIR_SAMPLES)[0] / self.samples
        weight = np.log10(
            1
            + (counts - self.context_prior.discount * tables)
            / backoff[context]
            / probability[dish]
        )
        pairs = words[context] * GOLDEN_RATIO_64 + words[dish]
        return _PAIR_WEIGHTS.parcels(
            inbox.bucket, pairs, counts / self.n_tokens, weight
        )


def _dictionary_encode_words(contexts: np.ndarray, dishes: np.ndarray) -> Columns:
    words = np.concatenate((contexts, dishes))
    unique_idx, inverse = distinct(words)
    return words[unique_idx], *np.split(inverse, 2)


def fit_language_model(
    documents: DataFrame,
    context_prior: Prior = Prior(0.85, 10.0),
    parent_prior: Prior = Prior(0.7, 10.0),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> LanguageModel:
    """Fit the model to all words in the documents, after ASCII lowercasing.

    After `burn_in` sweeps, each restaurant's predictive distribution is averaged over the next `samples` sweeps.
    The result depends on the seed, but not on the input partitioning. With no documents, the vocabulary contains
    only the unknown word and every text scores 0.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("burn_in must be at least 0, and samples at least 1")
    corpus = Corpus.of(documents)
    priors = CachedBroadcast(documents.sparkSession, (context_prior, parent_prior))
    sampler = _Sampler(priors, burn_in, samples, seed, corpus.parts(bucket_bytes))
    with Staging(documents.sparkSession) as staging:

        def run_step(handler, store: Depot, *messages: DataFrame) -> DataFrame:
            return staging.write(relay_messages(handler, *messages, held=store), "kind")

        pair_store = Depot.write(
            staging,
            relay_messages(
                sampler.gather_pairs, send_messages(corpus.rows, sampler.count_pairs)
            ),
        )
        counts_df = pair_df = pair_store.parcels
        totals = sum_tallies_by_kind(counts_df)
        sampler.n_tokens, n_pairs = totals[_PAIRS.kind], totals[_SEATING.kind]
        sampler.parent_customers = n_pairs
        word_store = Depot.write(
            staging,
            relay_messages(
                sampler.gather_words,
                _USES.among(counts_df),
                _FURTHER_TABLES.among(counts_df),
            ),
        )
        staging.release_partitions(
            pair_store.table, "kind", _USES.kind, _FURTHER_TABLES.kind
        )
        word_df, seating, vocab = (
            word_store.parcels,
            pair_store.only(_SEATING),
            word_store.only(_VOCABULARY, _REPORTED),
        )
        sampler.n_words = sampler.parent_tables = sum_tallies_by_kind(word_df)[
            _VOCABULARY.kind
        ]

        for sampler.sweep in range(1, burn_in + samples + 1):
            previous_dfs = [pair_df, word_df] if sampler.sweep > 1 else []
            pair_df = run_step(
                sampler.seat_contexts,
                seating,
                _PAIR_SAMPLES.among(pair_df),
                _FACTORS.among(word_df),
            )
            sampler.parent_customers = (
                n_pairs + sum_tallies_by_kind(pair_df)[_PAIR_SAMPLES.kind]
            )
            word_df = run_step(
                sampler.seat_parent,
                vocab,
                _WORD_SAMPLES.among(word_df),
                _FURTHER_TABLES.among(pair_df),
            )
            sampler.parent_tables = sum_tallies_by_kind(word_df)[_WORD_SAMPLES.kind]
            if sampler.sweep > burn_in:
                sampler.unknown_probability += (
                    sampler.unseated_weight() / sampler.parent_total() / samples
                )
            staging.release(*previous_dfs)

        weights_df = run_step(
            sampler.weigh_words,
            word_store.only(_VOCABULARY, _NAMED),
            _WORD_SAMPLES.among(word_df),
        )
        staging.release(word_df, word_store.table)
        staging.release_partitions(pair_store.table, "kind", _SEATING.kind)
        pair_inputs = _PAIR_SAMPLES.among(pair_df), _FACTORS.among(weights_df)
        pairs = Depot.write(
            staging,
            relay_messages(
                sampler.weigh_pairs, *pair_inputs, held=pair_store.only(_PAIRS)
            ),
            keep=True,
        )
        words = Depot.write(
            staging, weights_df.filter(F.col("kind") != _FACTORS.kind), keep=True
        )
    tables = WeightTable(_WORD_WEIGHTS, words, sampler.buckets), WeightTable(
        _PAIR_WEIGHTS, pairs, sampler.buckets
    )
    return LanguageModel(
        sampler.n_tokens, sampler.n_words, sampler.unknown_probability, *tables
    )
