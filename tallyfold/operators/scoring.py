"""Applies every model in one DataFrame to every row of another without materialising the cross join."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import apply_to_cogroups
from tallyfold.operators.sizing import estimate_size_bytes, spread
from tallyfold.operators.skew import replicate_rows
from tallyfold.results import arrow_schema, create_df_from_rows

Scorer = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

BROADCAST_BYTES = 32 * 2**20
BROADCAST_PARTS = 4
TILE_ROWS = 65_536
_MIN_TILES_PER_CORE = 2


def apply_models(
    df: DataFrame,
    row_keys: Sequence[str],
    models: DataFrame,
    model_bytes: Column,
    scorer: Scorer,
    schema: str,
) -> DataFrame:
    """Call `scorer(model_chunk, row_batches)` so that each (model, row) pair is scored exactly once.

    The strategy depends on the total model size. Up to `BROADCAST_PARTS` chunks of `BROADCAST_BYTES` are broadcast,
    and `df` is scanned once per chunk so that a task holds only one. If there are more chunks, or several that
    together exceed the size of `df`, both sides are split into bounded chunks and cogrouped with a shuffle.
    """
    total_bytes = models.agg(F.sum(model_bytes)).first()[0]
    if total_bytes is None:
        return create_df_from_rows(df.sparkSession, [], schema)
    n_chunks = max(1, math.ceil(total_bytes / BROADCAST_BYTES))
    if n_chunks > (BROADCAST_PARTS if estimate_size_bytes(df) > total_bytes else 1):
        return _apply_in_tiles(df, row_keys, models, n_chunks, scorer, schema)
    df, model_table = spread(df), models.toArrow()

    def score_chunk(index: int) -> DataFrame:
        broadcast = df.sparkSession.sparkContext.broadcast(
            model_table.take(np.arange(index, model_table.num_rows, n_chunks))
        )
        return df.mapInArrow(
            lambda batches: scorer(broadcast.value, filter(len, batches)), schema
        )

    return reduce(
        DataFrame.union, map(score_chunk, range(min(n_chunks, model_table.num_rows)))
    )


def cross_join_models(
    keys_df: DataFrame, models: DataFrame, model_bytes: Column
) -> DataFrame:
    """Cross join `keys_df` with `models`, for example to initialise per-key training from each model."""

    def cross_join_batches(
        model_chunk: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(model_chunk.num_rows):
                copies = [
                    pa.repeat(column[index], batch.num_rows)
                    for column in model_chunk.columns
                ]
                yield pa.record_batch(
                    [*copies, *batch.columns],
                    [*model_chunk.column_names, *batch.column_names],
                )

    schema = f"{models.schema.toDDL()}, {keys_df.schema.toDDL()}"
    return apply_models(
        keys_df, keys_df.columns, models, model_bytes, cross_join_batches, schema
    )


def _apply_in_tiles(
    df: DataFrame,
    row_keys: Sequence[str],
    models: DataFrame,
    n_model_chunks: int,
    scorer: Scorer,
    schema: str,
) -> DataFrame:
    n_row_chunks = max(1, math.ceil(df.count() / TILE_ROWS))
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_model_chunks = max(n_model_chunks, _MIN_TILES_PER_CORE * n_cores // n_row_chunks)

    def assign_tiles(
        side: DataFrame,
        keys: Sequence[str],
        chunk_column: str,
        n_chunks: int,
        replica_column: str,
        n_replicas: int,
    ) -> DataFrame:
        chunked = side.withColumn(
            chunk_column, F.pmod(F.xxhash64(*keys), F.lit(n_chunks))
        )
        return replicate_rows(chunked, F.lit(n_replicas), n_replicas, replica_column)

    tile_keys = ["_row_part", "_model_part"]
    row_columns = df.columns
    model_columns = models.columns
    result_schema = arrow_schema(schema)

    def score_tile(row_chunk: pa.Table, model_chunk: pa.Table) -> pa.Table:
        scored = scorer(
            model_chunk.select(model_columns),
            row_chunk.select(row_columns).to_batches(),
        )
        return pa.Table.from_batches(
            [batch.cast(result_schema) for batch in scored], result_schema
        )

    return apply_to_cogroups(
        assign_tiles(
            df, row_keys, tile_keys[0], n_row_chunks, tile_keys[1], n_model_chunks
        ),
        assign_tiles(
            models,
            models.columns,
            tile_keys[1],
            n_model_chunks,
            tile_keys[0],
            n_row_chunks,
        ),
        tile_keys,
        score_tile,
        schema,
        number=F.col(tile_keys[0]) * n_model_chunks + F.col(tile_keys[1]),
    )
