"""Distributed training of soft-margin RBF SVMs.

An exact kernel solver takes time quadratic in the row count. This module approximates the kernel with a fixed
number of landmark rows (the Nystroem method), which leaves a small linear problem whose gradient is a sum over
the rows. Each iteration is one Spark job, shared across all cost, gamma and fold combinations.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_matrix
from tallyfold.functions.draws import random_index
from tallyfold.learning.lbfgs import minimise_batch
from tallyfold.learning.rbf import Points, RbfClassifier
from tallyfold.operators.reduction import RowBlocks
from tallyfold.operators.sampling import collect_sample

LANDMARKS = 256
NO_FOLD = -1
# The hinge loss is smoothed within this distance of margin 1 to make it differentiable
# (Chapelle, "Training a Support Vector Machine in the Primal", 2007).
SMOOTHING = 0.5
# Stopping threshold on relative improvement per iteration. Hyperparameter search needs less precision than a final fit.
TOLERANCE = 1e-4
SEARCH_TOLERANCE = 1e-3
MAX_PASSES = 100
_MIN_EIGENVALUE = 1e-10
_TYPICAL_CURVATURE = 0.3
# Kernel values with a lower exponent are under 1e-26, which is lost to rounding relative to a margin of 1.
_VANISHING_EXPONENT = -60


class ModelConfig(NamedTuple):
    """Hyperparameters for one model. The `held_out` fold, if any, is excluded from training."""

    gamma: float
    cost: float
    held_out: int = NO_FOLD


class FitResults(NamedTuple):
    """One row of weights (for `classifier` and `held_out_losses`) and one convergence flag per config."""

    weights: np.ndarray
    converged: np.ndarray


class _WhiteningBasis(NamedTuple):
    """Maps kernel values k to centred, uncorrelated features `k @ transform - mean`."""

    transform: np.ndarray
    mean: np.ndarray
    variances: np.ndarray


class KernelSvmTrainer:
    """Fits classifiers to `train` for the given gammas. Use as a context manager to release the cached rows."""

    def __init__(
        self,
        train: DataFrame,
        count: int,
        gammas: Sequence[float],
        seed: int,
        num_folds: int = 1,
        landmarks: int = LANDMARKS,
        smoothing: float = SMOOTHING,
        max_passes: int = MAX_PASSES,
    ):
        self.count = count
        self.smoothing = smoothing
        self.max_passes = max_passes
        self.landmarks = to_matrix(
            collect_sample(train, "example_id", landmarks, count, seed, "landmarks")[
                "features"
            ]
        )
        label_and_fold = F.array(
            "y", random_index(num_folds, seed, "fold", "example_id")
        ).cast("array<double>")
        self._blocks = RowBlocks.across_cores(
            train, ["example_id"], F.concat("features", label_and_fold), count
        )
        self._fold_sizes = self._blocks.total(
            lambda _, rows: np.bincount(rows[:, -1].astype(int), minlength=num_folds)
        )
        self._bases = self._find_bases(list(gammas))

    def __enter__(self) -> "KernelSvmTrainer":
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.__exit__(*exc_info)

    def fit(
        self,
        configs: Sequence[ModelConfig],
        start: np.ndarray | None = None,
        tolerance: float = TOLERANCE,
    ) -> FitResults:
        """Fit all configs together, in at most `max_passes` passes over the data."""
        train_sizes = np.array(
            [self.count - self._held_out_rows(config) for config in configs]
        ).clip(min=1)
        variances = np.array(
            [[*self._bases[config.gamma].variances, 1] for config in configs]
        )
        penalties = np.outer(
            1 / (train_sizes * [config.cost for config in configs]),
            np.ones(variances.shape[1]),
        )
        penalties[:, -1] = 0

        def objective(
            active: np.ndarray, weights: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            active_configs = [configs[index] for index in active]
            stats = (
                self._evaluate(active_configs, weights, _VANISHING_EXPONENT)
                / train_sizes[active, None]
            )
            gradients = [
                self._feature_gradient(config, row[2:])
                for config, row in zip(active_configs, stats)
            ]
            l2_gradients = penalties[active] * weights
            return (
                stats[:, 0] + np.vecdot(l2_gradients, weights) / 2,
                gradients + l2_gradients,
            )

        start = np.zeros_like(variances) if start is None else start
        preconditioner = 1 / (penalties + _TYPICAL_CURVATURE * variances)
        return FitResults(
            *minimise_batch(
                objective, start, preconditioner, tolerance, self.max_passes
            )
        )

    def held_out_losses(
        self, configs: Sequence[ModelConfig], weights: np.ndarray
    ) -> np.ndarray:
        """Return each model's error rate on its held-out fold, or NaN if that fold is empty."""
        fold_sizes = np.array(
            [self._held_out_rows(config) or np.nan for config in configs]
        )
        return self._evaluate(configs, weights, -np.inf)[:, 1] / fold_sizes

    def classifier(self, config: ModelConfig, weights: np.ndarray) -> RbfClassifier:
        """Build a classifier from the fitted weights, using the landmarks as support vectors."""
        basis = self._bases[config.gamma]
        bias = float(weights[-1] - basis.mean @ weights[:-1])
        return RbfClassifier(
            config.gamma, bias, basis.transform @ weights[:-1], self.landmarks
        )

    def _held_out_rows(self, config: ModelConfig) -> float:
        return 0 if config.held_out == NO_FOLD else self._fold_sizes[config.held_out]

    def _find_bases(self, gammas: list[float]) -> dict[float, _WhiteningBasis]:
        """Compute each gamma's PCA basis, in which a diagonal preconditioner makes L-BFGS converge quickly."""
        landmarks = self.landmarks
        roots = [
            _pseudo_inverse_sqrt(
                np.hstack([*Points(landmarks).kernel_tiles(gamma, landmarks)])
            )
            for gamma in gammas
        ]

        def sum_moments(_: int, rows: np.ndarray) -> np.ndarray:
            points = Points(rows[:, :-2])
            sums = np.zeros((len(gammas), len(landmarks) + 1, len(landmarks)))
            for gamma_sums, gamma, root in zip(sums, gammas, roots):
                for kernel, _, _ in _iter_kernel_tiles(
                    points, rows[:, -2:], gamma, landmarks, _VANISHING_EXPONENT
                ):
                    features = root.T @ kernel
                    gamma_sums += np.vstack(
                        [features @ features.T, features.sum(axis=1)]
                    )
            return sums

        all_moments = (
            self._blocks.total(sum_moments).reshape(len(gammas), -1, len(landmarks))
            / self.count
        )
        bases = {}
        for gamma, root, moments in zip(gammas, roots, all_moments):
            variances, components = np.linalg.eigh(
                moments[:-1] - np.outer(moments[-1], moments[-1])
            )
            bases[gamma] = _WhiteningBasis(
                root @ components, moments[-1] @ components, variances.clip(min=0)
            )
        return bases

    def _evaluate(
        self, configs: Sequence[ModelConfig], weights: np.ndarray, min_exponent: float
    ) -> np.ndarray:
        """Return each model's total loss, held-out error count, and loss gradient for the coefficients and bias."""
        models = [
            self.classifier(config, model_weights)
            for config, model_weights in zip(configs, weights)
        ]
        coefs = np.array([model.coefs for model in models])
        biases = np.array([[model.bias] for model in models])
        gammas, _, held_out = np.array(configs).T
        landmarks = self.landmarks
        smoothing = self.smoothing

        def evaluate_block(_: int, rows: np.ndarray) -> np.ndarray:
            points = Points(rows[:, :-2])
            sums = np.zeros((len(coefs), len(landmarks) + 3))
            for gamma in np.unique(gammas):
                mask = gammas == gamma
                for kernel, y, fold in _iter_kernel_tiles(
                    points, rows[:, -2:], gamma, landmarks, min_exponent
                ):
                    scores = biases[mask].repeat(len(y), axis=1)
                    is_train = fold != held_out[mask, None]
                    kernel_cols = slice(kernel.shape[1])
                    scores[:, kernel_cols] += coefs[mask] @ kernel
                    margin_violation = 1 + smoothing - y * scores
                    grads = (margin_violation / (2 * smoothing)).clip(0, 1) * is_train
                    losses = np.vecdot(grads, margin_violation - smoothing * grads)
                    errors = np.count_nonzero(
                        ((scores > 0) != (y > 0)) & ~is_train, axis=1
                    )
                    grads *= -y
                    sums[mask] += np.column_stack(
                        [
                            losses,
                            errors,
                            grads[:, kernel_cols] @ kernel.T,
                            grads.sum(axis=1),
                        ]
                    )
            return sums

        return self._blocks.total(evaluate_block).reshape(len(models), -1)

    def _feature_gradient(
        self, config: ModelConfig, gradient: np.ndarray
    ) -> np.ndarray:
        basis = self._bases[config.gamma]
        return np.append(
            gradient[:-1] @ basis.transform - gradient[-1] * basis.mean, gradient[-1]
        )


def _iter_kernel_tiles(
    points: Points,
    labels_and_folds: np.ndarray,
    gamma: float,
    landmarks: np.ndarray,
    min_exponent: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the kernel matrix (landmarks by rows), labels and folds for each tile of a block.

    With a narrow kernel most exponents are below `min_exponent`, where `exp` is slowest and is treated as zero.
    Rows with only such zeros are moved to the end of their tile and have no columns in the kernel matrix.
    """
    start = 0
    for exponents in points.exponent_tiles(gamma, landmarks):
        y, fold = labels_and_folds[start : start + exponents.shape[1]].T.copy()
        start += len(y)
        if np.mean(exponents[0] < min_exponent) < 0.5:
            yield np.exp(exponents, out=exponents), y, fold
            continue
        is_negligible = exponents.max(axis=0) < min_exponent
        exponents = exponents.compress(~is_negligible, axis=1)
        order = is_negligible.argsort(kind="stable")
        yield np.exp(
            exponents, out=np.zeros_like(exponents), where=~(exponents < min_exponent)
        ), y[order], fold[order]


def _pseudo_inverse_sqrt(kernel: np.ndarray) -> np.ndarray:
    """Return a square root of the pseudo-inverse, zeroing directions lost to duplicate landmarks or rounding."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel)
    above_cutoff = eigenvalues > _MIN_EIGENVALUE * eigenvalues.max()
    return eigenvectors * np.where(
        above_cutoff, np.where(above_cutoff, eigenvalues, 1) ** -0.5, 0
    )
