"""Sums feature weights per document, using a distributed weight table that can be as large as a corpus."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.llm.arrays import (
    distinct,
    find_equal_runs,
    find,
    mix64,
    group_ids_from_sizes,
    sort_keys,
    sums,
)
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
    receive_messages,
    relay_messages,
    send_messages,
)

# Approximate bytes of text per bucket, and the number of features a task sorts at a time.
BUCKET_BYTES, BLOCK_FEATURES = 2**23, 2**20
# A feature is frequent if it accounts for at least 1/N of all occurrences, so at most N features qualify.
_FREQUENT_ONE_IN = 2**19


class WeightColumns:
    """Schema of the per-feature weights: their column names and types."""

    def __init__(self, **dtypes: type):
        self.names = list(dtypes)
        self.rare, self.frequent = (
            MessageLayout(kind, key=np.uint64, **dtypes)
            for kind in ("rare", "frequent")
        )
        self.sums = MessageLayout(
            "sums",
            doc_id=np.int64,
            n_features=np.int64,
            **dict.fromkeys(dtypes, np.float64),
        )

    def parcels(
        self, bucket: int, keys: np.ndarray, freqs: np.ndarray, *weights: np.ndarray
    ) -> Iterator[MessageBatch]:
        """Split one bucket's sorted keys and weights into frequent and rare batches by relative frequency."""
        is_frequent = freqs * _FREQUENT_ONE_IN >= 1
        for layout, mask in ((self.frequent, is_frequent), (self.rare, ~is_frequent)):
            yield layout.parcel(
                bucket, keys[mask], *(column[mask] for column in weights)
            )


@dataclass(frozen=True)
class WeightTable:
    """Weights keyed by feature hash and partitioned into `buckets` buckets."""

    columns: WeightColumns
    depot: Depot
    buckets: int

    def totals(
        self, corpus: Corpus, extract_features: Callable[[pa.RecordBatch], Columns]
    ) -> DataFrame:
        """Return `n_features` and the sum of each weight per document. Unknown features have zero weight.

        `extract_features` returns the feature hashes and document ids of a batch, with each document's features
        contiguous. Frequent features are broadcast and summed map-side to avoid hot buckets. The rest are shuffled
        to their bucket, which is replicated if the corpus is far larger than the one the table was sized for.
        """
        columns = self.columns
        buckets = self.buckets
        postings = MessageLayout("postings", key=np.uint64, doc_id=np.int64)
        replicas = corpus.parts(2 * BUCKET_BYTES * buckets)
        collected = (
            columns.frequent.among(self.depot.parcels)
            .filter("records > 0")
            .toArrow()
            .sort_by("bucket")
        )
        frequent_weights = CachedBroadcast(
            corpus.rows.sparkSession, columns.frequent.unpack(collected)
        )

        def scatter_sums(doc_ids: np.ndarray, *totals: np.ndarray) -> MessageBatch:
            return columns.sums.scatter(
                hash_to_bucket(mix64(doc_ids), buckets * replicas), doc_ids, *totals
            )

        def map_features(batches: Iterator[pa.RecordBatch]) -> Iterator[MessageBatch]:
            frequent_keys, *weights = frequent_weights.value
            for keys, doc_ids in coalesce_blocks(
                map(extract_features, slice_text_batches(batches)), BLOCK_FEATURES
            ):
                (run_starts, sizes), (keys, order) = find_equal_runs(
                    doc_ids
                ), sort_keys(keys)
                doc_rows = group_ids_from_sizes(sizes)[order]
                doc_ids = doc_ids[run_starts]
                found, indices = find(frequent_keys, keys)
                hit_rows, keys, doc_rows = (
                    doc_rows.compress(found),
                    keys.compress(~found),
                    doc_rows.compress(~found),
                )
                yield scatter_sums(
                    doc_ids,
                    sizes,
                    *(
                        sums(hit_rows, column[indices], len(sizes))
                        for column in weights
                    ),
                )
                targets = (
                    hash_to_bucket(keys, buckets) * replicas
                    + hash_to_bucket(mix64(doc_ids), replicas)[doc_rows]
                )
                yield postings.scatter(targets, keys, doc_ids[doc_rows])

        def look_up_rare_weights(inbox: Inbox) -> Iterator[MessageBatch]:
            (rare_keys, *weights), (keys, doc_ids) = inbox.read(
                columns.rare
            ), inbox.read(postings)
            found, indices = find(rare_keys, keys)
            doc_ids, *totals = _sum_by_document(
                doc_ids.compress(found), [column[indices] for column in weights]
            )
            yield scatter_sums(doc_ids, np.zeros(len(doc_ids)), *totals)
            yield columns.sums.parcel(inbox.bucket, *inbox.read(columns.sums))

        def merge_partial_sums(inbox: Inbox) -> Columns:
            doc_ids, *totals = inbox.read(columns.sums)
            return _sum_by_document(doc_ids, totals)

        messages = send_messages(corpus.rows, map_features)
        if replicas == 1:
            partial_sums = relay_messages(
                look_up_rare_weights, messages, held=self.depot.only(columns.rare)
            )
        else:
            replicated = columns.rare.among(self.depot.parcels).selectExpr(
                "* except (bucket)",
                f"explode(sequence(bucket * {replicas}, (bucket + 1) * {replicas} - 1)) as bucket",
            )
            partial_sums = relay_messages(look_up_rare_weights, messages, replicated)
        schema = ", ".join(
            [
                "doc_id long",
                "n_features long",
                *(f"{name} double" for name in columns.names),
            ]
        )
        return receive_messages(merge_partial_sums, schema, partial_sums)


def _sum_by_document(doc_ids: np.ndarray, values: Sequence[np.ndarray]) -> Columns:
    unique_indices, inverse = distinct(doc_ids)
    return [
        doc_ids[unique_indices],
        *(sums(inverse, column, len(unique_indices)) for column in values),
    ]
