"""Packs documents into training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_vector
from tallyfold.llm.arrays import (
    distinct,
    find_equal_runs,
    offsets,
    group_ids_from_sizes,
    concat_ranges,
    sums,
)
from tallyfold.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from tallyfold.llm.corpus import Corpus, to_record_batch, slice_text_batches
from tallyfold.llm.staging import Staging
from tallyfold.llm.texts import to_binary
from tallyfold.llm.tokens import broadcast_encoder
from tallyfold.operators.sizing import group_across_tasks
from tallyfold.results import arrow_schema

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, length long, sequence_id long, offset long, sequence_length long,"
    " partition_id long, partition_sequences long, partition_bound long"
)
_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "sequence_length",
    "partition_id",
    "partition_sequences",
    "partition_bound",
)


def cut_pieces(
    documents: DataFrame,
    capacity: int = 2048,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into pieces of `capacity` tokens; the first may be shorter.

    Returns doc_id, piece (zero-based), start, length and `ids`, the token IDs as little-endian uint32. A null or
    empty text yields one piece containing only the EOS token.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    output_schema = arrow_schema(_PIECE_SCHEMA)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, token_counts = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_id)
            doc_lengths = token_counts + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx = group_ids_from_sizes(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            encoded = to_binary(
                token_ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets(lengths)
            )
            yield to_record_batch(
                [
                    batch["doc_id"].take(row_idx),
                    piece_idx,
                    ends - lengths,
                    lengths,
                    encoded,
                ],
                output_schema,
            )

    return Corpus.of(documents).rows.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 50_000,
    exchanges: int = 2,
) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a `sequence_id`, an `offset` within it and the `sequence_length`.

    Pieces are hash-partitioned into groups of about `partition_pieces`, and each partition is packed by best-fit
    decreasing, with ties broken by ID. A partition is provably optimal if `partition_sequences` equals the lower
    bound `partition_bound`. For up to `exchanges` rounds, partitions above their bound reshuffle their underfilled
    sequences for repacking, which is accepted only if it reduces the sequence count. The sequences they retain are
    full and therefore optimal. Packing uses only IDs and lengths; other columns are joined back at the end.
    """
    with Staging(pieces.sparkSession) as staging:
        pieces = staging.write(pieces.drop(*_PLACEMENT_COLUMNS), keep=True)
        pending = pieces.select(
            "doc_id", "piece", "length", F.lit(None).cast("long").alias("sequence_id")
        )
        n_pending, partition_hash, first_partition, finalised_dfs = (
            pieces.count(),
            F.xxhash64("doc_id", "piece"),
            0,
            [],
        )
        for round_idx in range(exchanges + 1):
            n_partitions = max(1, ceil(n_pending / partition_pieces))
            allow_repack = round_idx < exchanges and n_partitions > 1
            partition_id = first_partition + F.pmod(partition_hash, F.lit(n_partitions))
            placements = staging.write(
                _pack_partitions(pending, partition_id, capacity, allow_repack),
                keep=True,
            )
            finalised_dfs.append(placements.filter(F.col("partition_id").isNotNull()))
            pending = placements.filter(F.col("partition_id").isNull()).select(
                pending.columns
            )
            partition_hash, first_partition = (
                F.xxhash64("sequence_id"),
                first_partition + n_partitions,
            )
            if not (allow_repack and (n_pending := pending.count())):
                break
    return pieces.join(
        reduce(DataFrame.union, finalised_dfs).drop("length"), ["doc_id", "piece"]
    )


def _pack_partitions(
    pieces: DataFrame, partition_id: Column, capacity: int, allow_repack: bool
) -> DataFrame:
    """Pack each partition and compute its lower bound. Sequences to be repacked get a null `partition_id`."""
    output_schema = arrow_schema(_PLACEMENT_SCHEMA)

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        doc_ids, piece_idx, sizes, partition_ids = (
            to_vector(table[name])
            for name in ("doc_id", "piece", "length", "partition_id")
        )
        if not 0 < sizes[-1] <= sizes[0] <= capacity:
            raise ValueError(f"every piece must have 1 to {capacity} tokens")
        bins = best_fit_decreasing(sizes, capacity)
        if not table["sequence_id"].null_count:
            bins = min(distinct(to_vector(table["sequence_id"]))[1], bins, key=np.max)
        bin_loads = sums(bins, sizes, 0)
        n_bins = len(bin_loads)
        bound = bin_count_lower_bound(sizes, capacity)
        to_repack = np.zeros(len(sizes), bool)
        if allow_repack and n_bins > bound:
            to_repack = bin_loads[bins] < capacity
            n_bins = np.count_nonzero(bin_loads == capacity)
            bound = bin_count_lower_bound(sizes[~to_repack], capacity)
        placements = [
            (partition_ids << 32) + bins,
            _offsets_in_bins(bins, sizes),
            bin_loads[bins],
        ]
        stats = [
            pa.array(partition_ids, mask=to_repack),
            np.full(len(sizes), n_bins),
            np.full(len(sizes), bound),
        ]
        return pa.table(
            to_record_batch(
                [doc_ids, piece_idx, sizes, *placements, *stats], output_schema
            )
        )

    partitioned = pieces.withColumn("partition_id", partition_id.cast("long"))
    return group_across_tasks(
        partitioned, "partition_id", number=F.col("partition_id")
    ).applyInArrow(pack_partition, _PLACEMENT_SCHEMA)


def _offsets_in_bins(bins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    global_offsets, (run_starts, run_lengths) = offsets(sizes[order])[
        :-1
    ], find_equal_runs(bins[order])
    local_offsets = np.empty(len(bins), np.int64)
    local_offsets[order] = global_offsets - np.repeat(
        global_offsets[run_starts], run_lengths
    )
    return local_offsets


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus the `doc_ids` and `offsets` for an attention mask."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
