"""Helpers for comparing Spark results with DuckDB and for building small input tables."""

import math
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyfold.results import arrow_schema
from tallyfold.sources.schemas import INPUT_SCHEMAS
from tallyfold.sources.tables import Output


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in the data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def write_input(data_dir: Path, name: str, rows: Iterable[tuple] | pa.Table) -> str:
    """Append the rows to an input table as a new Parquet part file and return the data directory."""
    schema = arrow_schema(INPUT_SCHEMAS[name])
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(data_dir)


def write_examples(data_dir: Path, features: np.ndarray, y: Iterable[int]) -> str:
    """Write labelled feature vectors, using the row index as the example ID."""
    labels = ["g" if sign > 0 else "b" for sign in y]
    return write_input(
        data_dir, "radar_returns", zip(range(len(labels)), features.tolist(), labels)
    )


def assert_proportion(flags: Iterable[bool], probability: float) -> None:
    """Assert that the proportion of true flags is within five standard errors of the expected probability."""
    flags = list(flags)
    assert abs(np.mean(flags) - probability) <= 5 * math.sqrt(
        probability * (1 - probability) / len(flags)
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def read_output_rows(spark: SparkSession, output_dir: Path, table: str) -> list[dict]:
    """Read a job's output table as a list of dictionaries."""
    return records(Output(spark, output_dir).table(table).read())


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, rounding floats in the sort key to tolerate small numerical differences."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_types = list(enumerate(table.schema.types))
    float_indices = [
        index for index, dtype in column_types if pa.types.is_floating(dtype)
    ]
    exact_indices = [
        index
        for index, dtype in column_types
        if index not in float_indices and not pa.types.is_nested(dtype)
    ]

    def sort_key(row: tuple) -> tuple:
        rounded = [
            "" if row[index] is None else f"{row[index] + 0.0:.6e}"
            for index in float_indices
        ]
        return [
            (row[index] is not None, row[index]) for index in exact_indices
        ], rounded

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    """Group rows by a single column's value, or by a tuple of values for multiple columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def _approx_equal(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same rows, ignoring order and comparing floats to nine significant digits."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a job's result matches the reference query's column names, scalar types and rows."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    scalar_types = [
        [t for t in table.schema.types if not pa.types.is_nested(t)]
        for table in (actual, expected)
    ]
    assert (
        scalar_types[0] == scalar_types[1]
    ), f"{scalar_types[0]} instead of {scalar_types[1]}"
    assert_same_rows(actual, expected)
