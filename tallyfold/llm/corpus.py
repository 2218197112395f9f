"""Helpers for reading document tables and applying batch functions to their text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.llm.texts import SLICE_BYTES, iter_slice_bounds
from tallyfold.operators.sizing import spread
from tallyfold.results import arrow_schema

Columns = Sequence[np.ndarray]
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition a small input with fewer files than the cluster has cores. Other inputs keep their partitioning."""
    has_few_files = (
        len(documents.inputFiles())
        < documents.sparkSession.sparkContext.defaultParallelism
    )
    return spread(documents) if has_few_files else documents


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already configured.

    The default batch has 10,000 texts, and each task holds several copies of it outside the JVM heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


class CachedBroadcast[T]:
    """A broadcast object of bounded size, serialised with its class and deserialised once per worker."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        """This worker's cached copy, deserialised on first access."""
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, casting them to the schema's types."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_text_columns(
    documents: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `batch_fn` computes from slices of `input_cols`, the first of which must be the text.

    Only the input columns are sent to Python. Output columns replace existing columns of the same name.
    """
    use_small_batches(documents.sparkSession)
    batch_schema = arrow_schema(schema)

    def compute(*columns: pa.Array) -> pa.Array:
        slices = (
            [column.slice(*bounds) for column in columns]
            for bounds in iter_slice_bounds(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                to_record_batch(batch_fn(*args), batch_schema).to_struct_array()
                for args in slices
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not duplicate the call in every filter on its result.
    text_udf = F.arrow_udf(compute, StructType.fromDDL(schema)).asNondeterministic()
    passthrough_cols = documents.drop(*batch_schema.names).columns
    passthrough = F.struct(
        *(documents[f"`{name.replace('`', '``')}`"] for name in passthrough_cols)
    )
    return documents.select(
        passthrough.alias("old"), text_udf(*input_cols).alias("new")
    ).select("old.*", "new.*")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `slice_bytes` bytes of `text` each."""
    return (
        batch.slice(*bounds)
        for batch in batches
        for bounds in iter_slice_bounds(batch["text"], slice_bytes)
    )


def coalesce_blocks(blocks: Iterable[Columns], min_rows: int) -> Iterator[Columns]:
    """Concatenate consecutive column blocks until they reach `min_rows` rows. The last block may be smaller."""
    buffer, n_rows = [], 0
    for block in blocks:
        buffer.append(block)
        n_rows += len(block[0])
        if n_rows >= min_rows:
            merged, buffer, n_rows = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield merged
    if n_rows:
        yield [np.concatenate(column) for column in zip(*buffer)]


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and keep the row with the maximum text per id. Full rows are shuffled only if ids repeat."""
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    if (
        valid_df.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return valid_df
    max_row = F.max_by(F.struct("*"), F.struct("text", F.md5(F.to_json(F.struct("*")))))
    return valid_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


@dataclass(frozen=True)
class Corpus:
    """Documents with unique ids and no nulls, along with their count and total size in bytes."""

    rows: DataFrame
    n_documents: int
    n_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Drop null ids and keep the maximum text per id. Deduplication shuffles texts only if ids repeat."""
        use_small_batches(documents.sparkSession)
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        df = documents.select(F.col("doc_id").cast("long"), text.alias("text")).filter(
            F.col("doc_id").isNotNull()
        )
        id_stats = df.groupBy("doc_id").agg(
            F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("bytes")
        )
        n_documents, max_rows_per_id, n_bytes = id_stats.agg(
            F.count("*"), F.max("rows"), F.sum("bytes")
        ).first()
        if n_documents and max_rows_per_id > 1:
            df = df.groupBy("doc_id").agg(F.max("text").alias("text"))
        return cls(repartition_if_small(df), n_documents, n_bytes or 0)

    def parts(self, partition_bytes: int) -> int:
        """Return the number of partitions of this size needed, counting one terminator byte per document."""
        return max(1, ceil((self.n_bytes + self.n_documents) / partition_bytes))
