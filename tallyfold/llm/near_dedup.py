"""Clusters near-duplicate documents using MinHash LSH and exact Jaccard similarity of their shingle sets.

1. Documents with identical sets are deduplicated, keeping the smallest ID.
2. Documents that share an LSH band form a candidate group, keyed by the band's smallest ID (`host`). A document is
   therefore shuffled once per host rather than once per band or candidate pair.
3. Each group is split into tiles of bounded size, all of which include the host. A task compares the full sets and
   returns a spanning forest rather than all matching pairs.
4. In a group with several tiles, documents outside its largest component are compared against every tile.

Every join on a potentially skewed key has a materialised table on its other side, so adaptive query execution can
split the hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_contiguous_array, to_list_array, to_vector
from tallyfold.llm.arrays import find_equal_runs
from tallyfold.llm.components import find_connected_components
from tallyfold.llm.corpus import (
    Corpus,
    CachedBroadcast,
    deduplicate_by_id,
    to_record_batch,
    slice_text_batches,
)
from tallyfold.llm.minhash import (
    CirculantMinHash,
    cluster_by_jaccard,
    build_shingle_sets,
)
from tallyfold.llm.staging import Staging
from tallyfold.llm.texts import Texts
from tallyfold.operators.joins import bloom_filter_join
from tallyfold.operators.sizing import group_across_tasks
from tallyfold.results import arrow_schema

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, size long, digest binary, bands array<long>"
)
_LINK_SCHEMA = "doc_id long, component_id long"
# Overhead added to each text's size, which bounds the documents per tile even when they are very short.
_BYTES_PER_DOCUMENT = 1000
_BYTES_PER_CALL = 2**20


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    n_bands: int = 48,
    rows_per_band: int = 6,
    tile_bytes: int = 2**22,
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (smallest linked ID) and `kept` (whether it has that ID).

    Documents are linked, directly or transitively, if their full shingle sets have a Jaccard similarity of at least
    `percent`. With the default `n_bands` and `rows_per_band`, a pair at exactly 80% has a one in two million chance
    of sharing no band. A text that is null or has no words has no shingles and is never linked.
    """
    if not 0 < percent <= 100 or min(shingle_words, n_bands, rows_per_band) < 1:
        raise ValueError(
            "percent must be from 1 to 100, and the other parameters at least 1"
        )
    corpus = Corpus.of(documents)
    with Staging(documents.sparkSession) as staging:
        search = _NearDuplicateSearch(
            corpus, staging, shingle_words, percent, tile_bytes
        )
        sketches = staging.write(
            search.sketches(CirculantMinHash(n_bands, rows_per_band))
        )
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        duplicates = non_empty.join(search.hosts(non_empty, "digest"), "digest").filter(
            "doc_id != host"
        )
        duplicates = staging.write(duplicates.select("doc_id", "host"))
        bands = non_empty.join(duplicates, "doc_id", "left_anti").select(
            "doc_id", "size", F.explode("bands").alias("band")
        )
        candidates = (
            bloom_filter_join(bands, search.hosts(bands, "band"), "band")
            .drop("band")
            .distinct()
        )
        components = search.components(staging.write(candidates))

        doc_hosts = sketches.select("doc_id", "n_shingles").join(
            duplicates, "doc_id", "left"
        )
        doc_hosts = doc_hosts.withColumn("host", F.coalesce("host", "doc_id"))
        result = doc_hosts.join(
            components.withColumnRenamed("doc_id", "host"), "host", "left"
        )
        result = result.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "host").alias("component_id"),
        )
        return staging.write(
            result.withColumn("kept", F.col("doc_id") == F.col("component_id")),
            keep=True,
        )


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all their columns, deduplicated by `doc_id`."""
    duplicate_ids = (
        find_near_duplicates(documents, **kwargs)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    unique_docs = deduplicate_by_id(documents).select(
        "doc_id", F.struct("*").alias("row")
    )
    return bloom_filter_join(unique_docs, duplicate_ids, "doc_id", "left_anti").select(
        "row.*"
    )


def _assign_hashed_tile(count_column: str) -> Column:
    return F.array(F.pmod(F.xxhash64("host", "doc_id"), F.col(count_column)))


def _assign_all_tiles(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


@dataclass(frozen=True)
class _NearDuplicateSearch:
    corpus: Corpus
    staging: Staging
    shingle_words: int
    percent: int
    tile_bytes: int

    def sketches(self, hasher: CirculantMinHash) -> DataFrame:
        broadcast_hasher = CachedBroadcast(self.corpus.rows.sparkSession, hasher)
        shingle_words = self.shingle_words
        output_schema = arrow_schema(_SKETCH_SCHEMA)

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                sets, sizes = (
                    build_shingle_sets(batch["text"], shingle_words),
                    Texts(batch["text"]).lengths() + _BYTES_PER_DOCUMENT,
                )
                digests = [
                    blake2b(shingles, digest_size=16).digest() for shingles in sets
                ]
                band_keys = to_list_array(broadcast_hasher.value.band_keys(sets))
                yield to_record_batch(
                    [batch["doc_id"], list(map(len, sets)), sizes, digests, band_keys],
                    output_schema,
                )

        return self.corpus.rows.mapInArrow(compute_sketches, _SKETCH_SCHEMA)

    def hosts(self, df: DataFrame, key: str) -> DataFrame:
        """Return each key shared by multiple documents, with their smallest `doc_id` as `host`."""
        key_counts = df.groupBy(key).agg(
            F.min("doc_id").alias("host"), F.count("*").alias("count")
        )
        return self.staging.write(key_counts.filter("count > 1").drop("count"))

    def components(self, candidates: DataFrame) -> DataFrame:
        """Compute connected components from the candidate groups (host, doc_id, size)."""
        groups = candidates.groupBy("host").agg(
            F.sum("size").alias("load"), self._tiles(F.sum("size")).alias("tiles")
        )
        total_bytes, max_tiles = groups.agg(F.sum("load"), F.max("tiles")).first()
        candidates = candidates.withColumn("node", F.col("doc_id"))
        n_calls = 1 + (total_bytes or 0) // _BYTES_PER_CALL
        if max_tiles in (None, 1):
            return find_connected_components(
                self._links(candidates, n_calls, "host"), self.staging
            )

        large_groups = self.staging.write(groups.filter("tiles > 1").drop("load"))
        tiles = F.when(
            F.col("doc_id") == F.col("host"), _assign_all_tiles("tiles")
        ).otherwise(_assign_hashed_tile("tiles"))
        tiled = (
            candidates.join(large_groups, "host", "left")
            .fillna(1, "tiles")
            .withColumn("tile", F.explode(tiles))
        )
        components = find_connected_components(
            self._links(tiled, n_calls, "host", "tile"), self.staging
        )

        labelled = candidates.join(large_groups, "host", "left_semi").join(
            components, "doc_id", "left"
        )
        cross_tile_links = self._links_across_tiles(
            labelled.withColumn("node", F.coalesce("component_id", "node"))
        )
        if cross_tile_links is None or not cross_tile_links.count():
            return components
        return find_connected_components(
            components.union(cross_tile_links), self.staging
        )

    def _tiles(self, size: Column) -> Column:
        return F.ceil(size / self.tile_bytes)

    def _links_across_tiles(
        self, candidates: DataFrame, sifted: bool = False
    ) -> DataFrame | None:
        """Find links between the components, identified by `node`, within each multi-tile candidate group."""
        component_sizes = candidates.groupBy("host", "node").agg(
            F.sum("size").alias("size")
        )
        groups = component_sizes.groupBy("host").agg(
            F.max(F.struct("size", "node"))["node"].alias("largest"),
            self._tiles(F.sum("size")).alias("tiles"),
            self._tiles(F.sum("size") - F.max("size")).alias("stray_tiles"),
        )
        groups = self.staging.write(groups.filter("stray_tiles > 0"))
        n_calls, max_probe_tiles = groups.selectExpr(
            "sum(tiles * stray_tiles)", "max(stray_tiles)"
        ).first()
        if not n_calls:
            return None
        if max_probe_tiles > 1 and not sifted:
            linkable = candidates.join(
                self._unlinkable(candidates), "doc_id", "left_anti"
            )
            return self._links_across_tiles(self.staging.write(linkable), sifted=True)

        def explode_tiles(
            df: DataFrame, tiles: Column, probe_tiles: Column
        ) -> DataFrame:
            return df.withColumn("tile", F.explode(tiles)).withColumn(
                "stray_tile", F.explode(probe_tiles)
            )

        candidates = candidates.join(groups, "host")
        other_tiles = F.array_except(
            _assign_all_tiles("tiles"), _assign_hashed_tile("tiles")
        )
        base_df = explode_tiles(
            candidates, _assign_hashed_tile("tiles"), _assign_all_tiles("stray_tiles")
        )
        probe_df = explode_tiles(
            candidates.filter("node != largest"),
            other_tiles,
            _assign_hashed_tile("stray_tiles"),
        )
        return self.staging.write(
            self._links(base_df.union(probe_df), n_calls, "host", "tile", "stray_tile")
        )

    def _unlinkable(self, candidates: DataFrame) -> DataFrame:
        """Return the IDs of candidates with too many unique shingles to match, e.g. those sharing only a footer."""
        shingle_words = self.shingle_words
        schema = "shingle long, doc_id long, n_shingles long"
        output_schema = arrow_schema(schema)

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                sets = build_shingle_sets(batch["text"], shingle_words)
                sizes = list(map(len, sets))
                repeated_columns = (
                    np.repeat(column, sizes)
                    for column in (to_vector(batch["doc_id"]), sizes)
                )
                yield to_record_batch(
                    [np.concatenate(sets).view(np.int64), *repeated_columns],
                    output_schema,
                )

        shingles = bloom_filter_join(
            self.corpus.rows, candidates, "doc_id", "left_semi"
        ).mapInArrow(explode_shingles, schema)
        doc_frequencies = shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
        )
        unique_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("doc_id", "n_shingles")
            .count()
        )
        return unique_counts.filter(
            100 * F.col("count") > (100 - self.percent) * F.col("n_shingles")
        ).select("doc_id")

    def _links(
        self, candidates: DataFrame, n_calls: int, *tile_columns: str
    ) -> DataFrame:
        """Link the nodes of similar documents within each tile, distributing the tiles over `n_calls` UDF calls."""
        shingle_words = self.shingle_words
        percent = self.percent
        output_schema = arrow_schema(_LINK_SCHEMA)

        def cluster_tiles(table: pa.Table) -> pa.Table:
            table = table.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
            nodes = to_vector(table["node"])
            roots = np.empty(len(table), np.int64)
            for start, size in zip(*find_equal_runs(to_vector(table["tile"]))):
                sets = build_shingle_sets(
                    to_contiguous_array(table["text"].slice(start, size)), shingle_words
                )
                roots[start : start + size] = nodes[
                    start + cluster_by_jaccard(sets, percent)
                ]
            return pa.table(
                to_record_batch([nodes, roots], output_schema).filter(nodes != roots)
            )

        candidates = candidates.select(
            "doc_id", "node", F.xxhash64(*tile_columns).alias("tile")
        )
        texts = bloom_filter_join(self.corpus.rows, candidates, "doc_id").withColumn(
            "call", F.pmod("tile", F.lit(n_calls))
        )
        return group_across_tasks(texts, "call", number=F.col("call")).applyInArrow(
            cluster_tiles, _LINK_SCHEMA
        )
