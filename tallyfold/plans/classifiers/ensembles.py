"""Train PAC-Bayes weighted ensembles, a cheaper alternative to selecting a single SVM by grid search.

The base kernel gamma is estimated from a sample of `anchors` training rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.draws import SEED
from tallyfold.learning.ensembles import (
    ENSEMBLE_KEYS,
    SUBSAMPLE_ROWS,
    fit_members,
    validate_and_weight_members,
    compute_vote_losses,
)
from tallyfold.learning.examples import (
    N_FEATURES,
    TrainTestSplit,
    read_and_split_examples,
)
from tallyfold.learning.neighbours import ANCHORS, estimate_base_gamma
from tallyfold.learning.pac_bayes import DELTA
from tallyfold.operators.groups import mean_plus_stddev
from tallyfold.plans.classifiers.selection import GridSearch
from tallyfold.sources.tables import Output

__all__ = [
    "ensemble_baseline_report",
    "ensemble_size_sweep",
    "pac_bayes_ensemble_train",
]

ENSEMBLE_SIZE = 24


def _estimate_base_width(
    split: TrainTestSplit, seed: int, anchors: int
) -> float | None:
    """Estimate the base gamma, or return None if a class is missing or no rows would remain for validation."""
    return (
        estimate_base_gamma(split.train, split.n_train, seed, anchors)
        if split.n_train > SUBSAMPLE_ROWS
        else None
    )


def train_ensembles(
    split: TrainTestSplit,
    base_gamma: float | None,
    output: Output,
    sizes: Sequence[int],
    n_runs: int,
    seed: int,
    delta: float,
) -> tuple[DataFrame, DataFrame]:
    """Train and evaluate `n_runs` independent ensembles of each size.

    Writes `members` (with subsample ids), `weights` and `runs` (each ensemble's bound, test loss and training
    time), and returns the last two. Training time is summed across tasks, so it does not depend on how many
    ensembles train in parallel. All tables are empty if `base_gamma` is None.
    """
    fitted = fit_members(
        split.train,
        split.n_train,
        sizes,
        n_runs if base_gamma else 0,
        base_gamma or 1.0,
        seed,
    )
    members = output.replace("members", fitted)
    weights = output.replace(
        "weights", validate_and_weight_members(members, split.train, delta)
    )
    ensembles = weights.groupBy(*ENSEMBLE_KEYS, "bound").agg(
        F.sum("seconds").alias("seconds")
    )
    results = ensembles.join(
        compute_vote_losses(members, weights, split.test), ENSEMBLE_KEYS
    )
    return weights, output.replace(
        "runs", results.withColumn("n_train", F.lit(split.n_train).cast("bigint"))
    )


def pac_bayes_ensemble_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    size: int = ENSEMBLE_SIZE,
    delta: float = DELTA,
    anchors: int = ANCHORS,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train one ensemble, and return each member's loss and weight with the ensemble's bound and test loss."""
    output = Output(spark, output_dir)
    split = read_and_split_examples(output, data_dir, seed, n_features)
    weights, runs = train_ensembles(
        split,
        _estimate_base_width(split, seed, anchors),
        output,
        [size],
        1,
        seed,
        delta,
    )
    members = weights.join(runs.select(*ENSEMBLE_KEYS, "test_loss"), ENSEMBLE_KEYS)
    return members.select(
        "member", "n_valid", "gamma", "loss", "rho", "lambda", "bound", "test_loss"
    )


def ensemble_size_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    largest_size: int = ENSEMBLE_SIZE,
    repeats: int = 30,
    delta: float = DELTA,
    anchors: int = ANCHORS,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Measure test loss, bound and training time for each ensemble size, then write and return the `summary`."""
    output = Output(spark, output_dir)
    split = read_and_split_examples(output, data_dir, seed, n_features)
    sizes = range(1, largest_size + 1)
    _, runs = train_ensembles(
        split,
        _estimate_base_width(split, seed, anchors),
        output,
        sizes,
        repeats,
        seed,
        delta,
    )
    return output.replace("summary", _summarise_by_size(runs))


def ensemble_baseline_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    largest_size: int = ENSEMBLE_SIZE,
    repeats: int = 30,
    delta: float = DELTA,
    anchors: int = ANCHORS,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Compare ensembles of each size with the cross-validated SVM baseline, using the same split and base gamma.

    Writes the `train_ensembles` and `svm_model_selection` tables, then writes and returns `comparison`.
    `excess_loss` is the ensemble's mean test loss plus one standard deviation, minus the SVM's test loss.
    """
    output = Output(spark, output_dir)
    split = read_and_split_examples(output, data_dir, seed, n_features)
    base_gamma = _estimate_base_width(split, seed, anchors)
    _, runs = train_ensembles(
        split, base_gamma, output, range(1, largest_size + 1), repeats, seed, delta
    )
    baseline = GridSearch(seed).run(split, base_gamma, output).filter("chosen")
    summary = _summarise_by_size(runs)
    comparison = summary.select(
        "size",
        "n_train",
        F.lit(split.n_test).cast("bigint").alias("n_test"),
        *summary.drop("size", "n_train").columns,
        *(
            baseline.select(name).scalar().alias(name)
            for name in ("cost_exponent", "gamma_exponent")
        ),
        baseline.select("test_loss").scalar().alias("baseline_loss"),
        output.table("timing", "seconds double")
        .read()
        .scalar()
        .alias("baseline_seconds"),
    )
    excess_loss = F.col("loss_upper") - F.col("baseline_loss")
    return output.replace(
        "comparison", comparison.withColumn("excess_loss", excess_loss)
    )


def _summarise_by_size(runs: DataFrame) -> DataFrame:
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("run", "test_loss", "bound", "seconds"))
    )
    return runs.groupBy("size", "n_train").agg(
        sorted_runs["test_loss"].alias("losses"),
        sorted_runs["bound"].alias("bounds"),
        sorted_runs["seconds"].alias("seconds"),
        mean_plus_stddev("test_loss").alias("loss_upper"),
        mean_plus_stddev("bound").alias("bound_upper"),
        mean_plus_stddev("seconds").alias("seconds_upper"),
    )
