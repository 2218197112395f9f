"""Convergence analysis of logged solver runs. Rows are deduplicated, and missing epochs are not imputed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.numeric import to_decibels, from_decibels
from tallyfold.functions.vectors import require_length
from tallyfold.learning.quadratic import (
    compute_deviation_histograms,
    compute_mean_deviations_db,
    solve_problems,
    with_deviations,
)
from tallyfold.operators.groups import mean_plus_stddev, slope_through_origin
from tallyfold.operators.joins import join_group_aggregates
from tallyfold.operators.running import order_by_counter, with_running_sums
from tallyfold.operators.sizing import get_vector_length
from tallyfold.operators.skew import HotKeys
from tallyfold.sources.inputs import read_input
from tallyfold.workspace import stage

__all__ = [
    "convergence_metrics",
    "final_deviation_histogram",
    "iterate_running_average",
    "iterate_suffix_average",
    "mean_convergence_curve",
    "quadratic_objective",
    "run_time_summary",
    "step_size_slope",
]

ROW_KEYS = ["run_id", "epoch"]
RUN_CONFIG_KEYS = ["problem_id", "method", "schedule"]


def _read_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the solver trace rows that have a non-null iterate."""
    return read_input(spark, data_dir, "solver_traces").filter(F.col("x").isNotNull())


def _read_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_problems(read_input(spark, data_dir, "quadratic_terms"))


def _deduplicate_iterates(
    traces_df: DataFrame, dimension: int
) -> tuple[DataFrame, list[str]]:
    """Return deduplicated iterates with one column per coordinate, and the names of those columns.

    Scalar double columns keep aggregations and windows eligible for code generation.
    """
    coordinate_cols = [f"x{index}" for index in range(dimension)]
    validated_df = traces_df.withColumn("x", require_length("x", dimension))
    flattened_df = validated_df.selectExpr(
        *ROW_KEYS,
        *RUN_CONFIG_KEYS,
        "step_size",
        *(f"get(x, {i}) AS {name}" for i, name in enumerate(coordinate_cols)),
    )
    return flattened_df.dropDuplicates([*ROW_KEYS, *RUN_CONFIG_KEYS]), coordinate_cols


def _mean_iterate(coordinate_cols: list[str]) -> Column:
    return F.array(*map(F.avg, coordinate_cols)).alias("mean_x")


def _explode_coordinates(averages_df: DataFrame, *keys: str) -> DataFrame:
    exploded_df = averages_df.select(
        *keys, "n_epochs", "mean_step", F.posexplode("mean_x").alias("index", "mean_x")
    )
    return exploded_df.select(
        *keys, (F.col("index") + 1).alias("pos"), "n_epochs", "mean_x", "mean_step"
    )


def compute_running_averages(traces_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute each run's cumulative `n_epochs`, mean iterate `mean_x` and `mean_step`, including the current epoch."""
    iterates_df, coordinate_cols = _deduplicate_iterates(
        traces_df, get_vector_length(traces_df, "x")
    )
    sum_exprs = {
        "n_epochs": F.lit(1),
        **{f"sum_{name}": F.col(name) for name in ("step_size", *coordinate_cols)},
    }
    running_sums_df = with_running_sums(
        iterates_df, ["run_id"], order_by_counter("epoch"), sum_exprs, hot_keys
    )
    mean_step, *mean_x = (
        F.col(f"sum_{name}") / F.col("n_epochs")
        for name in ("step_size", *coordinate_cols)
    )
    mean_exprs = F.array(*mean_x).alias("mean_x"), mean_step.alias("mean_step")
    return running_sums_df.select(
        *ROW_KEYS, *RUN_CONFIG_KEYS, "step_size", "n_epochs", *mean_exprs
    )


def _compute_mean_iterate_deviations(
    traces_df: DataFrame, problems_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    # Each run belongs to one problem, so the hot keys on problem_id also cover every long run.
    hot_keys = HotKeys(traces_df, ["problem_id"])
    averages_df = compute_running_averages(traces_df, hot_keys).select(
        *ROW_KEYS, "problem_id", *passthrough_cols, "mean_x"
    )
    return with_deviations(averages_df, "mean_x", problems_df, hot_keys)


def iterate_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean of each run's iterates and step sizes, with one row per epoch and position."""
    traces_df = _read_traces(spark, data_dir)
    return _explode_coordinates(
        compute_running_averages(traces_df, HotKeys(traces_df, ["run_id"])), *ROW_KEYS
    )


def iterate_suffix_average(
    spark: SparkSession, data_dir: str, fraction: float = 0.5
) -> DataFrame:
    """Average the iterate and step size over the last `fraction` of each run's epochs, with one row per position."""
    traces_df = _read_traces(spark, data_dir)
    cutoff_epoch = F.floor(F.max("epoch") * (1 - F.lit(fraction).cast("decimal(10,9)")))
    cutoffs_df = traces_df.groupBy("run_id").agg(cutoff_epoch.alias("skipped"))
    suffix_df = join_group_aggregates(traces_df, cutoffs_df, ["run_id"]).filter(
        F.col("epoch") > F.col("skipped")
    )
    iterates_df, coordinate_cols = _deduplicate_iterates(
        suffix_df, get_vector_length(traces_df, "x")
    )
    mean_exprs = _mean_iterate(coordinate_cols), F.avg("step_size").alias("mean_step")
    averages_df = iterates_df.groupBy("run_id").agg(
        F.count("*").alias("n_epochs"), *mean_exprs
    )
    return _explode_coordinates(averages_df, "run_id")


def quadratic_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each problem's full objective at each of its logged iterates."""
    traces_df = _read_traces(spark, data_dir)
    iterates_df = traces_df.select(*ROW_KEYS, "problem_id", "x").dropDuplicates(
        ROW_KEYS
    )
    deviations_df = with_deviations(
        iterates_df,
        "x",
        _read_problems(spark, data_dir),
        HotKeys(traces_df, ["problem_id"]),
    )
    return deviations_df.select(
        *ROW_KEYS,
        "problem_id",
        "n_terms",
        (F.col("minimum") + F.col("gap")).alias("objective"),
    )


def convergence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance-to-optimum and optimality gap metrics for each run's averaged iterate at every epoch."""
    return _compute_mean_iterate_deviations(
        _read_traces(spark, data_dir), _read_problems(spark, data_dir)
    ).select(
        *ROW_KEYS,
        "sq_distance",
        (F.col("gap") * F.col("gap")).alias("sq_gap"),
        to_decibels("sq_distance").alias("distance_db"),
        to_decibels("gap").alias("gap_db"),
    )


def mean_convergence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the decibel deviations across runs, per problem, method, schedule, step size and epoch."""
    traces_df = _read_traces(spark, data_dir)
    problems_df = _read_problems(spark, data_dir)
    deviations_df = _compute_mean_iterate_deviations(
        traces_df, problems_df, "method", "schedule", "step_size"
    )
    return compute_mean_deviations_db(
        deviations_df, [*RUN_CONFIG_KEYS, "step_size", "epoch"]
    )


def final_deviation_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Build histograms of the runs' final squared distance and squared gap, per problem, method and schedule."""
    traces_df = _read_traces(spark, data_dir)
    iterates_df, coordinate_cols = _deduplicate_iterates(
        traces_df, get_vector_length(traces_df, "x")
    )
    runs_df = iterates_df.groupBy("run_id", *RUN_CONFIG_KEYS).agg(
        F.max("epoch").alias("epoch"), _mean_iterate(coordinate_cols)
    )
    deviations_df = with_deviations(
        runs_df,
        "mean_x",
        _read_problems(spark, data_dir),
        HotKeys(traces_df, ["problem_id"]),
    )
    return compute_deviation_histograms(
        stage(deviations_df.select(*RUN_CONFIG_KEYS, "sq_distance", "gap")),
        RUN_CONFIG_KEYS,
        bins,
    )


def step_size_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the slope of mean-square deviation against step size for constant-step runs, per problem and method."""
    traces_df = _read_traces(spark, data_dir).filter(F.col("schedule") == "constant")
    slope = slope_through_origin(F.col("step_size"), F.col("deviation"))
    return (
        _compute_mean_iterate_deviations(
            traces_df, _read_problems(spark, data_dir), "method", "step_size"
        )
        .filter(F.col("sq_distance") > 0)
        .groupBy("problem_id", "method", "step_size")
        .agg(from_decibels(F.avg(to_decibels("sq_distance"))).alias("deviation"))
        .groupBy("problem_id", "method")
        .agg(F.count("*").alias("n_steps"), slope.alias("slope"))
    )


def run_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of total run time, per problem and method."""
    timings_df = read_input(spark, data_dir, "solver_traces").filter(
        F.col("elapsed_s").isNotNull()
    )
    return (
        timings_df.dropDuplicates([*ROW_KEYS, "problem_id", "method"])
        .groupBy("problem_id", "method", "run_id")
        .agg(F.sum("elapsed_s").alias("seconds"))
        .groupBy("problem_id", "method")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("seconds").alias("mean_s"),
            F.stddev_samp("seconds").alias("sd_s"),
            mean_plus_stddev("seconds").alias("upper_s"),
        )
    )
