"""Versioned Parquet tables with atomic replace, append and upsert operations.

Each write is a regular Spark write to a new subdirectory, and is committed once Spark writes its success marker.
Files are never overwritten or deleted, so existing readers are unaffected. Only one writer at a time is supported.
"""

import hashlib
import json
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.operators.joins import join_lookup, join_on
from tallyfold.operators.sizing import estimate_size_bytes, get_parallelism
from tallyfold.results import create_df_from_rows
from tallyfold.workspace import (
    make_unique_path,
    is_complete,
    list_directory,
    read_text_file,
    write_text_file,
)

_VERSION_NAME_PATTERN = re.compile(
    r"(table_write=)?(?P<number>\d{8})-(?P<kind>full|append|upsert)-(?P<label>\w*)-[0-9a-f]{8}"
)
# Compact incremental writes into a new full version once they reach both this count and this fraction of the base size.
# This limits the file count while rewriting each row only a few times, even in a long-running stream.
_FOLD_COUNT = 16
_COMPACTION_RATIO = 0.25
_DESCRIPTION_FILE = "_description.json"
_BUCKET_COLUMN = "key_bucket"


def make_write_label(*settings) -> str:
    """Return a deterministic write label that identifies the given settings."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:20]


def compute_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent checksum, used to identify the input when a job resumes."""
    count, checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)"))
    ).first()
    return count, int(checksum or 0)


class _Version(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str


class _TableMetadata(NamedTuple):
    """Metadata for a full version and its incremental writes. `labels` identifies the writes compacted into it."""

    schema: dict | None = None
    keys: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    labels: Sequence[str] = ()

    def bucket(self) -> Column:
        """Return an expression for each row's hash bucket ID."""
        schema = StructType.fromJson(self.schema)
        columns = (F.col(name).cast(schema[name].dataType) for name in self.bucket_by)
        return F.pmod(F.xxhash64(*columns), F.lit(self.buckets)).cast("int")


class _Snapshot(NamedTuple):
    """A point-in-time view of a table.

    `current` holds the committed versions from the latest full one onward. `older` holds all earlier versions,
    committed or not.
    """

    current: list[_Version]
    older: list[_Version]
    description: _TableMetadata

    def next_number(self) -> int:
        """Return the version number for the next write."""
        return self.current[-1].number + 1 if self.current else 1


class Table:
    """A versioned Parquet table. `keys` identify a row for `upsert`; `schema` allows reads before the first write.

    If `bucket_by` is set, rows are partitioned by a hash of those columns so that `matching` scans only the
    buckets a batch touches. All three settings are stored in the table metadata, so readers can omit them.
    Writes with a `label` are idempotent: repeating one, for example after a job restart, is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.bucket_by = list(bucket_by)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._has(self._state(), label)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self._state())

    def matching(
        self, batch_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match `batch_df` on `columns`, which default to the table keys."""
        columns = list(columns or self.keys)
        snapshot = self._state()
        buckets = None
        if not snapshot.current:
            return self._read(snapshot)
        if snapshot.description.bucket_by and set(
            snapshot.description.bucket_by
        ) <= set(columns):
            buckets = [
                bucket
                for (bucket,) in batch_df.select(snapshot.description.bucket())
                .distinct()
                .collect()
            ]
        join = join_on if columns == self.keys else join_lookup
        return join(
            self._read(snapshot, buckets),
            batch_df.select(columns).distinct(),
            columns,
            "left_semi",
            null_safe=True,
        )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table contents with `df` and return the stored rows. Unbucketed tables preserve sort order."""
        snapshot = self._state()
        if not self._has(snapshot, label):
            snapshot = self._write_version(snapshot, df, "full", label)
        self.schema = df.schema
        return self._read(snapshot)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError("a table with keys takes new rows through upsert")
        snapshot = self._state()
        if not self._has(snapshot, label):
            self._fold(
                self._write_version(
                    snapshot, df, "append" if snapshot.current else "full", label
                )
            )

    def upsert(
        self, df: DataFrame, label: str = "", removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key and delete the keys in `removed`, writing only those changes."""
        if not self.keys:
            raise ValueError("upsert needs a table with keys")
        snapshot = self._state()
        if self._has(snapshot, label):
            return
        if not snapshot.current:
            self._write_version(snapshot, df, "full", label)
            return
        if list(snapshot.description.keys) != self.keys:
            snapshot = self._rewrite(snapshot)
        changes_df = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", F.lit(snapshot.next_number()))
        self._fold(self._write_version(snapshot, changes_df, "upsert", label))

    def superseded(self) -> list[str]:
        """Return the version directories that `read` no longer needs, for cleanup by a retention policy."""
        return [version.folder for version in self._state().older]

    def _state(self) -> _Snapshot:
        """Load a snapshot from one directory listing, checking success markers only back to the latest full version."""
        matches = filter(
            None,
            map(_VERSION_NAME_PATTERN.fullmatch, list_directory(self.spark, self.path)),
        )
        older = sorted(
            _Version(int(m["number"]), m["kind"], m["label"], f"{self.path}/{m[0]}")
            for m in matches
        )
        current = []
        while older and not (current and current[0].kind == "full"):
            version = older.pop()
            if is_complete(self.spark, version.folder):
                current.insert(0, version)
        metadata_json = (
            read_text_file(self.spark, f"{current[0].folder}/{_DESCRIPTION_FILE}")
            if current
            else None
        )
        return _Snapshot(
            current, older, _TableMetadata(**json.loads(metadata_json or "{}"))
        )

    def _has(self, snapshot: _Snapshot, label: str) -> bool:
        return bool(label) and (
            label in snapshot.description.labels
            or any(version.label == label for version in snapshot.current)
            or any(
                version.label == label and is_complete(self.spark, version.folder)
                for version in snapshot.older
            )
        )

    def _read(self, snapshot: _Snapshot, buckets: list[int] | None = None) -> DataFrame:
        if not snapshot.current:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return create_df_from_rows(self.spark, [], self.schema)
        metadata = snapshot.description
        schema = self.schema or metadata.schema and StructType.fromJson(metadata.schema)
        upserts = [v for v in snapshot.current if v.kind == "upsert"]
        base_df = self._scan(
            snapshot,
            [v for v in snapshot.current if v.kind != "upsert"],
            schema,
            buckets,
        )
        if not upserts:
            return base_df
        keys = list(metadata.keys or self.keys)
        change_schema = (
            StructType(list(base_df.schema.fields))
            .add("_removed", "boolean")
            .add("_version", "integer")
        )
        changes_df = self._scan(snapshot, upserts, change_schema, buckets)
        unchanged_df = join_on(
            base_df, changes_df.select(keys), keys, "left_anti", null_safe=True
        )
        if len(upserts) > 1:
            latest_version = F.max("_version").over(Window.partitionBy(keys))
            changes_df = changes_df.withColumn("_newest", latest_version).filter(
                F.col("_version") == F.col("_newest")
            )
        return unchanged_df.unionByName(
            changes_df.filter(~F.col("_removed")).select(base_df.columns)
        )

    def _scan(
        self,
        snapshot: _Snapshot,
        versions: list[_Version],
        schema: StructType | None,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        paths = [version.folder for version in versions]
        if not snapshot.description.bucket_by:
            return (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            ).parquet(*paths)
        bucketed_schema = StructType(list(schema.fields)).add(_BUCKET_COLUMN, "integer")
        df = (
            self.spark.read.schema(bucketed_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return (
            df if buckets is None else df.filter(F.col(_BUCKET_COLUMN).isin(buckets))
        ).select(schema.names)

    def _fold(self, snapshot: _Snapshot) -> None:
        base, *deltas = snapshot.current
        if len(deltas) < _FOLD_COUNT:
            return
        schema = self._read(snapshot).schema
        base_bytes, delta_bytes = (
            estimate_size_bytes(self._scan(snapshot, versions, schema))
            for versions in ([base], deltas)
        )
        if delta_bytes >= _COMPACTION_RATIO * base_bytes:
            self._rewrite(snapshot)

    def _rewrite(self, snapshot: _Snapshot) -> _Snapshot:
        """Compact the snapshot into one full version, recording write labels so they survive retention cleanup."""
        labels = [
            *snapshot.description.labels,
            *(version.label for version in snapshot.current if version.label),
        ]
        return self._write_version(snapshot, self._read(snapshot), "full", "", labels)

    def _write_version(
        self,
        snapshot: _Snapshot,
        df: DataFrame,
        kind: str,
        label: str,
        compacted_labels: Sequence[str] = (),
    ) -> _Snapshot:
        version_number = snapshot.next_number()
        if kind == "full":
            layout = (
                df.schema.jsonValue(),
                self.keys,
                self.bucket_by,
                get_parallelism(self.spark),
            )
            snapshot = _Snapshot(
                [],
                snapshot.older + snapshot.current,
                _TableMetadata(*layout, compacted_labels),
            )
        is_bucketed = bool(snapshot.description.bucket_by)
        # Partition discovery across version directories only works if they also use key=value names.
        name = f"{'table_write=' * is_bucketed}{version_number:08d}-{kind}-{label}-{uuid4().hex[:8]}"
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits and underscores: {label!r}"
            )
        folder = f"{self.path}/{name}"
        if kind == "full":
            write_text_file(
                self.spark,
                f"{folder}/{_DESCRIPTION_FILE}",
                json.dumps(snapshot.description._asdict()),
            )
        if is_bucketed:
            df = df.withColumn(_BUCKET_COLUMN, snapshot.description.bucket()).hint(
                "rebalance", _BUCKET_COLUMN
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            folder, mode="append", partitionBy=_BUCKET_COLUMN if is_bucketed else None
        )
        return snapshot._replace(
            current=[*snapshot.current, _Version(version_number, kind, label, folder)]
        )


class Output:
    """The output directory for a job's tables. Defaults to a unique path under the checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else make_unique_path(spark, "output")

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> Table:
        """Return the named table in this directory."""
        return Table(self.spark, f"{self.folder}/{name}", schema, keys, bucket_by)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table and return the stored rows."""
        return self.table(name).replace(df)

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple tables using concurrent Spark jobs and return the stored rows by table name."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(self.replace), name, df
                )
                for name, df in tables.items()
            }
        return {name: future.result() for name, future in futures.items()}
