"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

A seating arrangement is represented by the number of tables serving each dish. Given the restaurant's auxiliary
gamma variable and each dish's parent probability, the dishes are independent: `c` customers occupy `t` tables with
probability proportional to `S(c, t) * rate ** t`, where `S` is the generalised Stirling number that sums over their
arrangements. All table counts can therefore be resampled in parallel, on any number of machines.
"""

import numpy as np

EXACT_CUSTOMERS = 1024
_CELLS_PER_BATCH = 2**19


class Prior:
    """The Pitman-Yor discount and strength parameters shared by all restaurants at one level."""

    def __init__(self, discount: float, strength: float):
        if not (0 < discount < 1 and strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength be positive"
            )
        self.discount = discount
        self.strength = strength
        self._stirling = np.empty((0, 0))

    def parent_weight(self, n_tables: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised probability of opening a new table in a restaurant with `n_tables` tables."""
        return self.strength + self.discount * n_tables

    def draw_openness(
        self, n_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample each restaurant's auxiliary gamma variable. A dish's rate is this times its parent probability."""
        return rng.gamma(self.strength / self.discount + n_tables, self.discount)

    def log_stirling(self, max_count: int) -> np.ndarray:
        """Return `log S(c, t)` for all `c` and `t` up to at least `max_count`, caching the largest matrix so far."""
        if len(self._stirling) <= max_count:
            self._stirling = matrix = np.full((max_count + 1, max_count + 1), -np.inf)
            np.fill_diagonal(matrix, 0)
            for c in range(1, max_count):
                log_join_weights = matrix[c, 1 : c + 1] + np.log(
                    c - self.discount * np.arange(1, c + 1)
                )
                matrix[c + 1, 1 : c + 1] = np.logaddexp(matrix[c, :c], log_join_weights)
        return self._stirling

    def draw_tables(
        self, n_customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count given its customer count and rate."""
        n_tables = np.ones(len(n_customers), np.int64)
        log_rates = np.log(np.maximum(rates, np.finfo(float).tiny))
        log_stirling = self.log_stirling(
            min(n_customers.max(initial=1), EXACT_CUSTOMERS)
        )
        for power in range(1, EXACT_CUSTOMERS.bit_length()):
            bin_dishes = np.flatnonzero(
                (n_customers > 2 ** (power - 1)) & (n_customers <= 2**power)
            )
            for dishes in np.array_split(
                bin_dishes, 1 + (len(bin_dishes) << power) // _CELLS_PER_BATCH
            ):
                log_weights = log_stirling[n_customers[dishes], 1 : 2**power + 1]
                log_weights += np.arange(log_weights.shape[1]) * log_rates[dishes, None]
                cum_weights = np.exp(
                    log_weights - log_weights.max(axis=1, keepdims=True)
                ).cumsum(axis=1)
                n_tables[dishes] += (
                    cum_weights < rng.random((len(dishes), 1)) * cum_weights[:, -1:]
                ).sum(axis=1)
        is_large = n_customers > EXACT_CUSTOMERS
        n_tables[is_large] += self._draw_crowded(
            n_customers[is_large] - 1, log_rates[is_large], rng
        )
        return n_tables

    def _draw_crowded(
        self, n_remaining: np.ndarray, log_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Approximate counts beyond the Stirling matrix by a binomial with the conditional's saddle-point mean and variance.

        The saddle point `z` solves `rate * z * (1 - z) ** (discount - 1) = customers`; its logit is found by bisection.
        """
        logit = np.zeros(len(n_remaining))
        for step in 2.0 ** np.arange(8, -40, -1):
            residual = (
                log_rates
                - np.logaddexp(0, -logit)
                + (1 - self.discount) * np.logaddexp(0, logit)
                - np.log(n_remaining)
            )
            logit -= step * np.sign(residual)
        mean = (
            -np.exp(log_rates)
            * np.expm1(-self.discount * np.logaddexp(0, logit))
            / self.discount
        )
        mean_minus_variance = n_remaining / (1 + (1 - self.discount) * np.exp(logit))
        n_trials = np.clip(
            np.ceil(mean**2 / mean_minus_variance), 1, n_remaining
        ).astype(np.int64)
        return rng.binomial(n_trials, np.minimum(mean / n_trials, 1))
