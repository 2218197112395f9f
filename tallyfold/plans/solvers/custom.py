"""Trains on user-defined objectives, for vectors of any dimension."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.draws import SEED
from tallyfold.functions.vectors import is_finite_vector
from tallyfold.learning.descent import Descent, Objective, deal_passes, mean_losses
from tallyfold.learning.epochs import Step, averaged_estimates, runs_of, step_sizes
from tallyfold.operators.groups import compute_mode
from tallyfold.results import create_df_from_rows
from tallyfold.sources.inputs import read_input
from tallyfold.sources.tables import Output

__all__ = ["custom_objective_train"]

ResidualFunction = Callable[[np.ndarray], np.ndarray]
_TRACE_SCHEMA = "loss_name string, epoch int, start array<double>, objective double, estimate array<double>"


def make_regression_objective(
    loss: ResidualFunction,
    loss_grad: ResidualFunction,
    loss_hess: ResidualFunction,
    ridge: float = 0.2,
) -> Objective:
    """Build an L2-regularised regression objective from a loss and its first and second derivatives.

    The loss is applied to the residual `dot(x, beta) - label`, and the penalty is `ridge / 2 * |beta|^2`.
    """

    def residuals(rows: np.ndarray, betas: np.ndarray) -> np.ndarray:
        return np.vecdot(rows[..., :-1], betas) - rows[..., -1]

    def hessian(rows: np.ndarray, betas: np.ndarray) -> np.ndarray:
        weighted_features = (
            loss_hess(residuals(rows, betas))[..., None] * rows[..., :-1]
        )
        return weighted_features[..., None] * rows[..., None, :-1] + ridge * np.eye(
            betas.shape[-1]
        )

    return Objective(
        lambda rows, betas: loss(residuals(rows, betas))
        + ridge / 2 * np.vecdot(betas, betas),
        lambda rows, betas: loss_grad(residuals(rows, betas))[..., None]
        * rows[..., :-1]
        + ridge * betas,
        hessian,
    )


REGRESSION_OBJECTIVES = {
    "squared": make_regression_objective(
        lambda residual: residual**2 / 2, lambda residual: residual, np.ones_like
    ),
    "robust": make_regression_objective(
        lambda residual: np.hypot(1, residual),
        lambda residual: residual / np.hypot(1, residual),
        lambda residual: np.hypot(1, residual) ** -3,
    ),
}


def custom_objective_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    objectives: Mapping[str, Objective] | None = None,
    seed: int = SEED,
    start: float | Sequence[float] = 0.0,
    epochs: int = 100,
    step: Step = 0.003,
    fraction: float = 0.5,
    before_epoch: Callable[[int, dict[str, np.ndarray]], None] | None = None,
) -> DataFrame:
    """Minimise each of the named `objectives` over the labelled embeddings using de-biased random reshuffling.

    `objectives` defaults to `REGRESSION_OBJECTIVES`. Each row is passed to an objective as `[*embedding, 1, label]`.
    The expected dimension is the most common embedding length; rows with another length, a null label or non-finite
    values go to `unusable_rows`. `before_epoch` receives the epoch number and the starting weights by objective name.
    Writes and returns `trace`, whose final epoch has the bias-corrected mean over the last `fraction` of the epochs.
    """
    output = Output(spark, output_dir)
    embeddings = read_input(spark, data_dir, "embeddings")
    objectives, steps = objectives or REGRESSION_OBJECTIVES, step_sizes(step, epochs)
    dimension = (
        compute_mode(
            embeddings.filter(F.col("embedding").isNotNull()), F.size("embedding")
        )
        or 0
    )
    is_valid = F.col("label").isNotNull() & is_finite_vector("embedding", dimension)
    output.replace("unusable_rows", embeddings.filter(~is_valid))
    num_rows = embeddings.filter(is_valid).count()
    trace = []
    if num_rows == 0:
        return output.replace("trace", create_df_from_rows(spark, trace, _TRACE_SCHEMA))

    def on_epoch_start(epoch: int, weights: np.ndarray) -> None:
        before_epoch(epoch, dict(zip(objectives, weights[:, 0])))

    initial_weights = np.broadcast_to(start, dimension + 1).astype(float)
    values = F.concat(
        F.col("embedding").cast("array<double>"),
        F.array(F.lit(1.0), F.col("label").cast("double")),
    )
    with deal_passes(
        embeddings.filter(is_valid), "vec_id", values, num_rows, seed
    ) as passes:
        optimiser = Descent(list(objectives.values()), runs_of(["debiased"]), seed)
        trajectories = optimiser.train(
            passes, initial_weights, steps, on_epoch_start if before_epoch else None
        )
        for (name, objective), (iterates,), (direction,) in zip(
            objectives.items(), *trajectories
        ):
            epoch_start_weights = np.vstack([initial_weights, iterates[:-1]])
            final_estimate = averaged_estimates(
                "debiased", iterates, steps, direction, fraction, initial_weights
            )[-1]
            losses, estimates = mean_losses(passes, objective, epoch_start_weights), [
                None
            ] * (epochs - 1) + [final_estimate]
            trace += zip(
                [name] * epochs,
                range(1, epochs + 1),
                epoch_start_weights,
                losses,
                estimates,
            )
    return output.replace("trace", create_df_from_rows(spark, trace, _TRACE_SCHEMA))
