"""Ensemble weights that minimise the PAC-Bayes-lambda risk bound.

The method is from Thiemann, Igel, Wintenberger and Seldin, "A Strongly Quasiconvex PAC-Bayesian Bound"
(2017). It needs only one validation loss per member, so it runs on already aggregated data.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.functions.arrow import to_vector

DELTA = 0.05
MAX_ALTERNATIONS = 1_000
_INITIAL_LAMBDA = 0.5
_CONVERGENCE_TOLERANCE = 1e-10
_SUMMARY_SCHEMA = (
    "expected_loss double, kl double, lambda double, bound double, converged boolean"
)


class Posterior(NamedTuple):
    """Member weights `rho`, with the risk bound for a member sampled from that distribution."""

    rho: np.ndarray
    expected_loss: float
    kl: float
    trade_off: float
    bound: float
    converged: bool

    def summary(self) -> dict[str, float | bool]:
        """Return the scalar results keyed by column name."""
        return dict(
            zip(("expected_loss", "kl", "lambda", "bound", "converged"), self[1:])
        )


def kl_divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Return the Kullback-Leibler divergence KL(p || q), skipping entries where `p` is zero."""
    support = p > 0
    return float(p[support] @ np.log(p[support] / q[support]))


def minimise_bound(
    losses: np.ndarray,
    n_valid: int,
    delta: float = DELTA,
    max_alternations: int = MAX_ALTERNATIONS,
) -> Posterior:
    """Minimise the bound by alternately optimising the weights and the trade-off parameter lambda.

    The bound holds with probability `1 - delta` when each loss is measured on `n_valid` held-out rows.
    """
    prior = np.full(len(losses), 1 / len(losses))
    excess_errors = n_valid * (losses - losses.min())
    confidence_term = np.log(2 * np.sqrt(n_valid) / delta)

    def update_posterior(previous_rho: np.ndarray, trade_off: float) -> Posterior:
        rho = np.exp(-trade_off * excess_errors)
        rho /= rho.sum()
        expected_loss = float(rho @ losses)
        kl = kl_divergence(rho, prior)
        penalty = (kl + confidence_term) / n_valid
        trade_off = 2 / (np.sqrt(2 * expected_loss / penalty + 1) + 1)
        bound = (expected_loss + penalty / trade_off) / (1 - trade_off / 2)
        converged = bool(np.linalg.norm(rho - previous_rho) <= _CONVERGENCE_TOLERANCE)
        return Posterior(
            rho, expected_loss, kl, float(trade_off), float(bound), converged
        )

    posterior = update_posterior(np.zeros(len(losses)), _INITIAL_LAMBDA)
    for _ in range(max_alternations - 1):
        if posterior.converged:
            break
        posterior = update_posterior(posterior.rho, posterior.trade_off)
    return posterior


def compute_member_weights(
    losses: DataFrame, ensemble_keys: Sequence[str], member_col: str, delta: float
) -> DataFrame:
    """Add `rho` and the ensemble's `Posterior.summary` to each member row. Requires `loss` and `n_valid` columns."""

    def add_weights(members: pa.Table) -> pa.Table:
        members = members.sort_by(member_col)
        posterior = minimise_bound(
            to_vector(members["loss"]), members["n_valid"][0].as_py(), delta
        )
        summary_cols = {
            name: np.full(members.num_rows, value)
            for name, value in posterior.summary().items()
        }
        return pa.table(
            {
                **dict(zip(members.column_names, members.columns)),
                "rho": posterior.rho,
                **summary_cols,
            }
        )

    return losses.groupBy(*ensemble_keys).applyInArrow(
        add_weights, f"{losses.schema.toDDL()}, rho double, {_SUMMARY_SCHEMA}"
    )


def compute_bounds_by_size(
    losses: DataFrame, member_col: str, delta: float
) -> DataFrame:
    """Compute `Posterior.summary` for each ensemble size, using the first `size` members ordered by `member_col`."""

    def compute_prefix_bounds(members: pa.Table) -> pa.Table:
        member_losses = to_vector(members.sort_by(member_col)["loss"])
        n_valid = members["n_valid"][0].as_py()
        sizes = np.arange(1, len(member_losses) + 1, dtype=np.int32)
        bounds = pa.Table.from_pylist(
            [minimise_bound(member_losses[:n], n_valid, delta).summary() for n in sizes]
        )
        return bounds.add_column(0, "size", pa.array(sizes))

    return losses.groupBy("n_valid").applyInArrow(
        compute_prefix_bounds, f"size int, {_SUMMARY_SCHEMA}"
    )
