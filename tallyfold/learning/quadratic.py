"""Exact minimisers and optimality gaps for problems whose objective is a sum of terms `x'Ax + q'x + r`."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_list_array, to_matrix
from tallyfold.functions.numeric import to_decibels
from tallyfold.functions.vectors import require_length
from tallyfold.operators.groups import compute_histogram
from tallyfold.operators.joins import apply_with_lookup
from tallyfold.operators.sizing import get_vector_length
from tallyfold.operators.skew import HotKeys


def solve_problems(terms: DataFrame) -> DataFrame:
    """Return each problem's `n_terms`, summed `a`, `q` and `r`, minimiser `x_opt` and `minimum`.

    Terms are pre-aggregated by matrix row, so each task shuffles only one matrix per problem in its partition.
    All problems must have the same dimension, which is inferred from the data.
    """

    @F.arrow_udf("array<double>")
    def compute_minimiser(a: pa.Array, q: pa.Array) -> pa.Array:
        linear_coefs = to_matrix(q)
        matrices = to_matrix(a).reshape(*linear_coefs.shape, -1)
        return to_list_array(
            np.linalg.solve(2 * matrices, -linear_coefs[:, :, None])[:, :, 0]
        )

    dimension = get_vector_length(terms, "q")
    entry_sums = (
        F.expr(f"sum(get(a, pos * {dimension} + {column}))")
        for column in range(dimension)
    )
    matrix_rows = (
        terms.select(
            "problem_id",
            "a",
            "r",
            F.posexplode(require_length("q", dimension)).alias("pos", "q"),
        )
        .groupBy("problem_id", "pos")
        .agg(
            F.count("*").alias("n_terms"),
            F.array(*entry_sums).alias("a"),
            F.sum("q").alias("q"),
            F.sum("r").alias("r"),
        )
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("pos", "a", "q")))
    totals_df = matrix_rows.groupBy("problem_id").agg(
        F.max("n_terms").alias("n_terms"),
        F.flatten(sorted_rows["a"]).alias("a"),
        sorted_rows["q"].alias("q"),
        F.max("r").alias("r"),
    )
    products = F.zip_with("q", "x_opt", lambda q, x: q * x)
    minimum = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) / 2 + F.col("r")
    return totals_df.withColumn("x_opt", compute_minimiser("a", "q")).withColumn(
        "minimum", minimum
    )


def compute_deviations(points: np.ndarray, problem: pa.Table) -> dict[str, np.ndarray]:
    """Return each point's squared distance to the problem's minimiser and its optimality `gap`.

    The gap is computed as `d'Ad` for the offset d, avoiding the cancellation error of subtracting two objectives.
    """
    offsets = points - to_matrix(problem["x_opt"])
    matrix = to_matrix(problem["a"]).reshape(offsets.shape[1], -1)
    return {
        "sq_distance": np.vecdot(offsets, offsets),
        "gap": np.vecdot(offsets @ matrix, offsets),
    }


def with_deviations(
    df: DataFrame, point_col: str, problems: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace `point_col` with its `sq_distance` and `gap`, and add the problem's `n_terms` and `minimum`.

    `df` must be unique on `run_id` and `epoch`, and `hot_keys` identifies its skewed problem IDs. Rows with no
    matching problem are dropped.
    """

    def compute_metrics(points: pa.Table, problem: pa.Table) -> pa.Table:
        problem_columns = {
            name: pa.repeat(problem[name][0], points.num_rows)
            for name in ("n_terms", "minimum")
        }
        input_columns = {name: points[name] for name in passthrough_schema.names}
        return pa.table(
            {
                **input_columns,
                **compute_deviations(to_matrix(points[point_col]), problem),
                **problem_columns,
            }
        )

    passthrough_schema = df.drop(point_col).schema
    schema = f"{passthrough_schema.toDDL()}, sq_distance double, gap double, n_terms bigint, minimum double"
    return apply_with_lookup(
        df,
        problems.drop("q", "r"),
        "problem_id",
        hot_keys,
        ["run_id", "epoch"],
        compute_metrics,
        schema,
    )


def compute_mean_deviations_db(
    deviations_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Average `sq_distance` and `gap` in decibels for each group of runs; a zero deviation has no decibel value."""
    return deviations_df.groupBy(*keys).agg(
        F.count("*").alias("n_runs"),
        F.avg(to_decibels("sq_distance")).alias("mean_distance_db"),
        F.avg(to_decibels("gap")).alias("mean_gap_db"),
    )


def compute_deviation_histograms(
    deviations_df: DataFrame, keys: Sequence[str], bins: int
) -> DataFrame:
    """Compute a histogram per group of runs for each `metric`: the squared distance and the squared gap."""
    squared_df = deviations_df.withColumn("sq_gap", F.col("gap") * F.col("gap"))
    metrics = squared_df.unpivot(
        list(keys), ["sq_distance", "sq_gap"], "metric", "value"
    )
    return compute_histogram(
        metrics, [*keys, "metric"], "value", bins
    ).withColumnRenamed("count", "n_runs")
