"""Co-locates identical text windows in one task, so an exact local detector can find repeats across a whole corpus.

A window's anchor is the minimum hash of its short substrings (winnowing), so identical windows have the same anchor.
Documents are joined on their anchors. A window whose anchor appears in no other document cannot repeat and is not
shuffled. The rest are grouped by a key (the `home` column) that identifies the block of the first document in which
the anchor occurs. Adjacent windows of a copied passage share a group key and are shuffled as one excerpt. Identical
excerpts are deduplicated, so only the first is shuffled.

If a group is still too large, for example around a widely quoted passage, its windows are repartitioned with the
whole window as the anchor. Each group then receives only substrings of its own block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_contiguous_array, split_into_lists, to_vector
from tallyfold.llm.arrays import (
    mark_run_starts,
    find_equal_runs,
    find,
    groups_from_start_mask,
    mix64,
    group_ids_from_sizes,
    concat_ranges,
    rolling_min,
)
from tallyfold.llm.corpus import (
    Columns,
    Corpus,
    CachedBroadcast,
    coalesce_blocks,
    to_record_batch,
    slice_text_batches,
)
from tallyfold.llm.parcels import (
    Inbox,
    MessageLayout,
    MessageBatch,
    hash_to_bucket,
    receive_messages,
    relay_messages,
    send_messages,
)
from tallyfold.llm.staging import Staging
from tallyfold.llm.texts import Texts
from tallyfold.operators.joins import bloom_filter_join, join_lookup
from tallyfold.operators.sizing import group_across_tasks
from tallyfold.operators.skew import get_hot_key_threshold
from tallyfold.results import arrow_schema

SPANS_TYPE = "array<struct<start: long, end: long>>"
_HOME_BYTES = 2**11
_EXCERPT_BYTES = 2**12
_RUN_WINDOWS = 2**10
_ANCHORS_PER_BUCKET = 2**19
_BYTES_PER_CALL = 2**19
# Target number of sampled rows per hot anchor, and the maximum number of hot anchors to broadcast (hottest first).
_HOT_SAMPLE_ROWS, _MOST_HOT_ANCHORS = 50, 2**20

_ANCHORS = MessageLayout(
    "anchors", anchor=np.uint64, doc_id=np.int64, start=np.int32, size=np.int32
)
_ASSIGNED_RUNS = MessageLayout(
    "homed", doc_id=np.int64, start=np.int32, size=np.int32, home=np.int64
)


class RepeatDetector(Protocol):
    """Finds windows that also occur in an earlier document. A window has `window` units of about `unit_bytes` each."""

    window: int
    anchor: int
    unit_bytes: int

    def anchors(self, texts: Texts, anchor_size: int) -> Columns:
        """Return the hash, text row and batch span of each run of windows sharing an anchor of `anchor_size` units."""

    def repeats(
        self, texts: Texts, group_ids: np.ndarray, doc_ids: np.ndarray
    ) -> Columns:
        """Return the batch spans of windows that also occur in an excerpt of the same group with a smaller doc id."""


def winnow(
    hashes: np.ndarray,
    hashes_per_window: int,
    starts: np.ndarray,
    n_windows: np.ndarray,
) -> Columns:
    """Return the hash, text row, and first and last position of each run of windows with the same minimum hash.

    A window covers `hashes_per_window` hashes. Text `i` has `n_windows[i]` windows, beginning at `starts[i]`.
    """
    minima = rolling_min(hashes, hashes_per_window)
    rows = np.flatnonzero(n_windows > 0)
    starts, stops, n_chunks = (
        starts[rows],
        starts[rows] + n_windows[rows],
        -(-n_windows[rows] // _RUN_WINDOWS),
    )
    is_boundary = np.append(mark_run_starts(minima), True)
    is_boundary[stops] = is_boundary[
        np.repeat(starts, n_chunks) + _RUN_WINDOWS * concat_ranges(0, n_chunks)
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(boundaries, starts)
    counts = np.searchsorted(boundaries, stops) - first_runs
    runs = concat_ranges(first_runs, counts)
    return (
        minima[boundaries[runs]],
        np.repeat(rows, counts),
        boundaries[runs],
        boundaries[runs + 1] - 1,
    )


def to_batch_spans(texts: Texts, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text span lists into start and end byte offsets within the batch."""
    shift = np.repeat(texts.bounds[:-1], to_vector(spans.value_lengths().fill_null(0)))
    starts, ends = (to_vector(column) + shift for column in spans.flatten().flatten())
    return starts, ends


def to_span_lists(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split sorted spans into one list per interval of `bounds`, with offsets relative to the interval's start."""
    counts = np.diff(np.searchsorted(starts, bounds))
    shift = np.repeat(bounds[:-1], counts)
    return split_into_lists(
        pa.StructArray.from_arrays([starts - shift, ends - shift], ["start", "end"]),
        counts,
    )


def with_repeated_spans(
    documents: DataFrame, detector: RepeatDetector, max_group_bytes: int
) -> DataFrame:
    """Return doc_id, text and `spans`: byte spans that cover exactly the windows seen in earlier documents.

    Spans may overlap. Groups with over `max_group_bytes` of distinct excerpts are split without changing the result.
    """
    if not 1 <= detector.anchor <= detector.window:
        raise ValueError(
            "an anchor must have at least one unit and fit into the window"
        )
    corpus = Corpus.of(documents)
    with Staging(documents.sparkSession) as staging:
        search = _RepeatSearch(corpus, detector, staging)
        full_documents = corpus.rows.withColumn("start", F.lit(0))
        spans = search.spans(
            full_documents, corpus.n_bytes, detector.anchor, max_group_bytes
        )
        spans_by_doc = spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        return bloom_filter_join(
            corpus.rows, staging.write(spans_by_doc, keep=True), "doc_id", "left"
        )


def _extract_anchors(
    batch: pa.RecordBatch, detector: RepeatDetector, anchor_size: int
) -> Columns:
    texts = Texts(batch["text"])
    hashes, rows, starts, ends = detector.anchors(texts, anchor_size)
    doc_offsets = starts + (to_vector(batch["start"]) - texts.bounds[:-1])[rows]
    return (
        mix64(hashes),
        to_vector(batch["doc_id"])[rows],
        doc_offsets.astype(np.int32),
        (ends - starts).astype(np.int32),
    )


def _compute_group_key(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a key for each document block. Collisions are harmless: the blocks just share a group."""
    return doc_ids + ((starts // _HOME_BYTES).astype(np.int64) << 40)


def _merge_runs(inbox: Inbox) -> list:
    """Merge overlapping runs with the same document and group key into excerpt regions."""
    doc_ids, starts, sizes, group_keys = inbox.read(_ASSIGNED_RUNS)
    order = np.lexsort((starts, group_keys, doc_ids))
    doc_ids, starts, ends, group_keys = (
        doc_ids[order],
        starts[order],
        (starts + sizes)[order],
        group_keys[order],
    )
    is_new_region = mark_run_starts(doc_ids, group_keys)
    is_new_region[1:] |= starts[1:] > ends[:-1]
    first_runs, counts = groups_from_start_mask(is_new_region)
    first_runs = np.flatnonzero(
        is_new_region
        | mark_run_starts(
            (starts - np.repeat(starts[first_runs], counts)) // _EXCERPT_BYTES
        )
    )
    regions = [
        starts[first_runs],
        np.maximum.reduceat(ends, first_runs),
        group_keys[first_runs],
    ]
    first_regions, counts = find_equal_runs(doc_ids[first_runs])
    region_lists = split_into_lists(
        pa.StructArray.from_arrays(regions, ["start", "end", "home"]), counts
    )
    return [doc_ids[first_runs[first_regions]], region_lists]


def _extract_excerpts(segments: DataFrame, regions: DataFrame) -> DataFrame:
    """Extract each segment's overlap with each region of its document, with a digest of the text and group key."""
    binary_segments = segments.select(
        "doc_id",
        F.col("start").alias("origin"),
        F.col("text").cast("binary").alias("bytes"),
    )
    segment_start = F.col("origin")
    segment_end = F.col("limit")

    def build_excerpt(region: Column) -> Column:
        start = F.greatest(region.start, segment_start)
        end = F.least(region.end, segment_end)
        text = F.substring(
            "bytes", (start - segment_start + 1).cast("int"), (end - start).cast("int")
        )
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            region.home.alias("home"),
            text.alias("text"),
        )

    overlapping = F.filter(
        "regions",
        lambda region: (region.start < segment_end) & (region.end > segment_start),
    )
    joined = bloom_filter_join(
        binary_segments.withColumn("limit", segment_start + F.length("bytes")),
        regions,
        "doc_id",
    )
    excerpts = joined.select(
        "doc_id", F.inline(F.transform(overlapping, build_excerpt))
    )
    digest_input = F.concat(
        F.col("home").cast("string").cast("binary"), F.lit(b":"), "text"
    )
    return excerpts.withColumn(
        "digest", F.unhex(F.substring(F.sha2(digest_input, 256), 1, 32))
    )


@dataclass(frozen=True)
class _RepeatSearch:
    corpus: Corpus
    method: RepeatDetector
    staging: Staging

    def spans(
        self,
        segments: DataFrame,
        n_bytes: int,
        anchor_size: int,
        max_group_bytes: int | None,
    ) -> DataFrame:
        """Find repeated spans (doc_id, start, end) in document segments (doc_id, start, text) totalling `n_bytes`."""
        excerpts = self.staging.write(
            _extract_excerpts(
                segments,
                self.staging.write(self._regions(segments, n_bytes, anchor_size)),
            )
        )
        doc_id_ranges = excerpts.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicate_digests = self.staging.write(
            doc_id_ranges.filter("first < last").drop("last")
        )
        is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
        flagged = join_lookup(excerpts, duplicate_digests, ["digest"], "left").select(
            "doc_id",
            "start",
            "end",
            "home",
            F.when(~is_copy, F.col("text")).alias("text"),
            is_copy.alias("is_copy"),
        )
        flagged = self.staging.write(flagged)
        self.staging.release(excerpts, duplicate_digests)

        deduplicated = flagged.filter(~F.col("is_copy"))
        group_sizes = deduplicated.groupBy("home").agg(
            F.sum(F.col("end") - F.col("start")).alias("load")
        )
        is_oversized = (
            F.col("load") > max_group_bytes if max_group_bytes else F.lit(False)
        )
        total_bytes, oversized_bytes = group_sizes.agg(
            F.sum("load"), F.sum(F.when(is_oversized, F.col("load")))
        ).first()
        repeated_spans = flagged.filter("is_copy").select("doc_id", "start", "end")
        if oversized_bytes:
            with_sizes = join_lookup(
                deduplicated,
                self.staging.write(group_sizes.filter(is_oversized)),
                ["home"],
                "left",
            )
            oversized = with_sizes.filter("load is not null")
            deduplicated = with_sizes.filter("load is null")
            repeated_spans = repeated_spans.union(
                self.spans(oversized, oversized_bytes, self.method.window, None)
            )
        return repeated_spans.union(self._compare(deduplicated, total_bytes or 0))

    def _hot_anchors(self, segments: DataFrame, anchor_size: int) -> Columns:
        """Detect hot anchors by sampling. Return their sorted hashes and a group key for each from the sample."""
        detector = self.method
        schema = "anchor long, home long"
        output_schema = arrow_schema(schema)
        hot_threshold = get_hot_key_threshold(segments.sparkSession)
        sample_modulus = max(1, hot_threshold // _HOT_SAMPLE_ROWS)

        def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                hashes, doc_ids, starts, _ = _extract_anchors(
                    batch, detector, anchor_size
                )
                yield to_record_batch(
                    [hashes.view(np.int64), _compute_group_key(doc_ids, starts)],
                    output_schema,
                )

        sample = segments.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0
        ).mapInArrow(emit_anchors, schema)
        counts = sample.groupBy("anchor").agg(
            F.count("*").alias("rows"), F.min("home").alias("home")
        )
        hot_anchors = counts.filter(
            F.col("rows") * sample_modulus > hot_threshold
        ).orderBy(F.desc("rows"), "anchor")
        hot_anchors = hot_anchors.limit(_MOST_HOT_ANCHORS).toArrow()
        hashes = to_vector(hot_anchors["anchor"]).view(np.uint64)
        return np.sort(hashes), to_vector(hot_anchors["home"])[np.argsort(hashes)]

    def _regions(
        self, segments: DataFrame, n_bytes: int, anchor_size: int
    ) -> DataFrame:
        """Join documents on their anchors and list each document's regions to shuffle, with their group keys."""
        detector = self.method
        segments = segments.select("doc_id", "start", "text")
        bytes_per_anchor = (
            detector.unit_bytes * (detector.window - anchor_size + 2) // 2
        )
        n_buckets = 1 + n_bytes // (bytes_per_anchor * _ANCHORS_PER_BUCKET)
        hot_anchors = CachedBroadcast(
            segments.sparkSession, self._hot_anchors(segments, anchor_size)
        )

        def partition_by_doc(doc_ids: np.ndarray, *columns: np.ndarray) -> MessageBatch:
            order = np.argsort(doc_ids)
            return _ASSIGNED_RUNS.scatter(
                hash_to_bucket(mix64(doc_ids[order]), n_buckets),
                *(c[order] for c in (doc_ids, *columns))
            )

        def route_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[MessageBatch]:
            hot_hashes, hot_group_keys = hot_anchors.value
            anchors = (
                _extract_anchors(batch, detector, anchor_size)
                for batch in slice_text_batches(batches, detector.unit_bytes * 2**16)
            )
            for block in coalesce_blocks(anchors, 2 * _ANCHORS_PER_BUCKET):
                order = np.argsort(block[0])
                is_hot, hot_indices = find(hot_hashes, block[0][order])
                yield partition_by_doc(
                    *(column[order[is_hot]] for column in block[1:]),
                    hot_group_keys[hot_indices]
                )
                block = [column[order[~is_hot]] for column in block]
                yield _ANCHORS.scatter(hash_to_bucket(block[0], n_buckets), *block)

        def assign_group_keys(inbox: Inbox) -> Iterator[MessageBatch]:
            hashes, *columns = inbox.read(_ANCHORS)
            order = np.argsort(hashes)
            (run_starts, counts), (doc_ids, starts, sizes) = find_equal_runs(
                hashes[order]
            ), (c[order] for c in columns)
            first_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
            first_doc_offsets = np.where(
                doc_ids == np.repeat(first_doc_ids, counts),
                starts,
                np.iinfo(np.int32).max,
            )
            group_keys = np.repeat(
                _compute_group_key(
                    first_doc_ids, np.minimum.reduceat(first_doc_offsets, run_starts)
                ),
                counts,
            )
            is_shared = np.repeat(
                first_doc_ids < np.maximum.reduceat(doc_ids, run_starts), counts
            )
            yield partition_by_doc(
                doc_ids[is_shared],
                starts[is_shared],
                sizes[is_shared],
                group_keys[is_shared],
            )
            yield _ASSIGNED_RUNS.parcel(inbox.bucket, *inbox.read(_ASSIGNED_RUNS))

        schema = (
            "doc_id long, regions array<struct<start: long, end: long, home: long>>"
        )
        return receive_messages(
            _merge_runs,
            schema,
            relay_messages(assign_group_keys, send_messages(segments, route_anchors)),
        )

    def _compare(self, excerpts: DataFrame, n_bytes: int) -> DataFrame:
        """Run the detector on each group with excerpts from multiple documents, batching small groups into one call."""
        detector = self.method
        schema = "doc_id long, start long, end long"
        output_schema = arrow_schema(schema)

        def detect_repeats(table: pa.Table) -> pa.Table:
            table = table.sort_by([("home", "ascending"), ("doc_id", "ascending")])
            doc_ids, (group_starts, counts) = to_vector(
                table["doc_id"]
            ), find_equal_runs(to_vector(table["home"]))
            is_shared = doc_ids[group_starts] < doc_ids[group_starts + counts - 1]
            table = table.filter(np.repeat(is_shared, counts))
            texts = Texts(to_contiguous_array(table["text"]))
            doc_ids = to_vector(table["doc_id"])
            starts, ends = detector.repeats(
                texts, group_ids_from_sizes(counts[is_shared]), doc_ids
            )
            rows = texts.rows_at(starts)
            shift = (to_vector(table["start"]) - texts.bounds[:-1])[rows]
            return pa.table(
                to_record_batch(
                    [doc_ids[rows], starts + shift, ends + shift], output_schema
                )
            )

        call_id = F.pmod(F.xxhash64("home"), F.lit(1 + n_bytes // _BYTES_PER_CALL))
        batched = excerpts.select(
            "home", "doc_id", "start", "text", call_id.alias("call")
        )
        return group_across_tasks(batched, "call", number=F.col("call")).applyInArrow(
            detect_repeats, schema
        )
