"""Sum-of-quadratics problems: derivatives, exact minimisers and stochastic-gradient training."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.draws import SEED
from tallyfold.functions.numeric import to_decibels
from tallyfold.functions.vectors import dot, require_length
from tallyfold.learning.epochs import (
    DECAYING_STEP,
    METHODS,
    SCHEMES,
    Step,
    runs_of,
    step_sizes,
)
from tallyfold.learning.quadratic import (
    compute_deviation_histograms,
    compute_mean_deviations_db,
    solve_problems,
)
from tallyfold.learning.quadratic_sgd import (
    TrainingConfig,
    train_problems,
    train_with_orders,
    train_with_visits,
)
from tallyfold.operators.sizing import get_vector_length
from tallyfold.sources.inputs import read_input
from tallyfold.sources.tables import Output

__all__ = [
    "quadratic_debiased_train",
    "quadratic_derivatives",
    "quadratic_method_comparison",
    "quadratic_minimizer",
    "quadratic_repeated_runs",
    "quadratic_sgd_train",
    "quadratic_visit_trace",
]

_VISIT_KEYS = ["problem_id", "method", "epoch", "position"]


def quadratic_derivatives(
    spark: SparkSession, data_dir: str, x: float | Sequence[float] = 0.01
) -> DataFrame:
    """Compute each term's gradient `2Ax + q` and Hessian `2A` at `x`, one row per coordinate."""
    terms = read_input(spark, data_dir, "quadratic_terms")
    dimension = get_vector_length(terms, "q")
    matrix_row = F.slice("a", F.col("index") * dimension + 1, dimension)
    return (
        terms.select(
            "term_id",
            "a",
            F.posexplode(require_length("q", dimension)).alias("index", "linear"),
        )
        .withColumn("row", matrix_row)
        .select(
            "term_id",
            (F.col("index") + 1).alias("pos"),
            (2 * dot("row", np.broadcast_to(x, dimension)) + F.col("linear")).alias(
                "gradient"
            ),
            F.array(*(2 * F.get("row", column) for column in range(dimension))).alias(
                "hessian_row"
            ),
        )
    )


def quadratic_minimizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem's exact minimiser, one row per coordinate, with its minimum and number of terms."""
    return (
        solve_problems(read_input(spark, data_dir, "quadratic_terms"))
        .select(
            "problem_id",
            F.posexplode_outer("x_opt").alias("pos", "x"),
            "minimum",
            "n_terms",
        )
        .withColumn("pos", F.col("pos") + 1)
    )


def _train(
    output: Output,
    data_dir: str,
    training: TrainingConfig,
    train_fn: Callable = train_problems,
) -> DataFrame:
    terms = read_input(output.spark, data_dir, "quadratic_terms")
    return train_fn(
        terms, output.replace("minimisers", solve_problems(terms)), training
    )


def quadratic_visit_trace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    epochs: int = 200,
    step: Step = DECAYING_STEP,
) -> DataFrame:
    """Run all four methods on every problem and write a replayable `trace` with one row per sampled term.

    Row size does not grow with the number of terms. The last row of each epoch has the end-of-epoch `iterate`
    and the method's `estimate`.
    """
    output = Output(spark, output_dir)
    training = TrainingConfig(runs_of(METHODS), step_sizes(step, epochs), seed)
    visits = _train(output, data_dir, training, train_with_visits)
    step_size = F.element_at(F.lit(training.steps), F.col("epoch")).alias("step_size")
    return output.replace(
        "trace",
        visits.select(*_VISIT_KEYS, "term_id", step_size, "iterate", "estimate"),
    )


def quadratic_sgd_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    epochs: int = 200,
    step: Step = 0.0001,
) -> DataFrame:
    """Run the three sampling schemes on every problem and write a `trace` with the sampling orders for replay."""
    output = Output(spark, output_dir)
    training = TrainingConfig(runs_of(SCHEMES), step_sizes(step, epochs), seed)
    trace = _train(output, data_dir, training, train_with_orders)
    renamed = trace.withColumnsRenamed({"method": "scheme", "estimate": "average"})
    return output.replace(
        "trace",
        renamed.select(
            "problem_id", "scheme", "epoch", "visit_order", "iterate", "average"
        ),
    )


def quadratic_debiased_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    epochs: int = 100,
    fraction: float = 0.5,
    step: Step = DECAYING_STEP,
) -> DataFrame:
    """Run de-biased random reshuffling on every problem and write a replayable `trace`.

    Only the final epoch has an `estimate`: the bias-corrected mean over the last `fraction` of the epochs.
    """
    output = Output(spark, output_dir)
    training = TrainingConfig(
        runs_of(["debiased"]), step_sizes(step, epochs), seed, fraction
    )
    estimate = F.when(F.col("epoch") == epochs, F.col("estimate")).alias("estimate")
    trace = _train(output, data_dir, training, train_with_orders)
    return output.replace(
        "trace",
        trace.select(
            "problem_id", "epoch", "step_size", "visit_order", "iterate", estimate
        ),
    )


def quadratic_method_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    epochs: int = 200,
    step: Step = DECAYING_STEP,
) -> DataFrame:
    """Run all four methods on every problem, tracking distance to the minimiser and objective gap in decibels.

    Writes the exact `minimisers` and the convergence `curves`, and returns `curves`.
    """
    output = Output(spark, output_dir)
    trace = _train(
        output,
        data_dir,
        TrainingConfig(runs_of(METHODS), step_sizes(step, epochs), seed),
    )
    metrics = to_decibels("sq_distance").alias("distance_db"), to_decibels("gap").alias(
        "gap_db"
    )
    return output.replace(
        "curves",
        trace.select(
            "problem_id", "method", "epoch", "step_size", "estimate", *metrics
        ),
    )


def quadratic_repeated_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    repeats: int = 8,
    epochs: int = 200,
    step: Step = DECAYING_STEP,
    bins: int = 10,
) -> DataFrame:
    """Run all four methods repeatedly on every problem to separate method performance from run-to-run variance.

    Writes each run's per-epoch deviations to `runs`, their means to `mean_curves`, and the distribution of the
    final deviations to `histograms`. Returns `histograms`.
    """
    output = Output(spark, output_dir)
    group_keys = ["problem_id", "method"]
    trace = _train(
        output,
        data_dir,
        TrainingConfig(runs_of(METHODS, repeats), step_sizes(step, epochs), seed),
    )
    runs = output.replace(
        "runs", trace.select(*group_keys, "repeat", "epoch", "sq_distance", "gap")
    )
    summaries = {
        "mean_curves": compute_mean_deviations_db(runs, [*group_keys, "epoch"]),
        "histograms": compute_deviation_histograms(
            runs.filter(F.col("epoch") == epochs), group_keys, bins
        ),
    }
    return output.replace_all(summaries)["histograms"]
