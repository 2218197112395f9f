"""Fit a single RBF SVM with fixed or cross-validated hyperparameters.

The kernel is approximated using `landmarks` rows, and the base gamma is estimated from `anchors` rows. The hinge loss
is smoothed within `smoothing` of the hinge point. A fit stopped by `max_passes` is saved with `converged` set to false.
"""

import time
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.draws import SEED
from tallyfold.learning.ensembles import GAMMA_EXPONENTS
from tallyfold.learning.examples import (
    N_FEATURES,
    TrainTestSplit,
    read_and_split_examples,
)
from tallyfold.learning.kernel_svm import (
    LANDMARKS,
    MAX_PASSES,
    SEARCH_TOLERANCE,
    SMOOTHING,
    KernelSvmTrainer,
    ModelConfig,
)
from tallyfold.learning.neighbours import ANCHORS, estimate_base_gamma
from tallyfold.learning.rbf import (
    RbfClassifier,
    count_errors,
    pack_classifiers,
    score_examples,
)
from tallyfold.results import create_df_from_columns, create_df_from_rows
from tallyfold.sources.schemas import RBF_CLASSIFIER_TYPE
from tallyfold.sources.tables import Output

__all__ = ["rbf_svm_fit", "svm_model_selection"]

# Base-10 exponents of the candidate costs.
COST_EXPONENTS = (-3, -2, -1, 0, 1, 2, 3)
_GRID_SCHEMA = """cost_exponent int, gamma_exponent int, cost double, gamma double, n_train bigint, n_test bigint,
    cv_error double, chosen boolean, test_loss double"""
_MODEL_SCHEMA = f"model_name string, svm {RBF_CLASSIFIER_TYPE}, converged boolean"
_FOLD_FITS_SCHEMA = (
    "gamma double, cost double, fold int, error double, converged boolean"
)


def _save_model(
    output: Output, name: str, classifier: RbfClassifier, converged: bool
) -> DataFrame:
    columns = [[name], pack_classifiers([classifier]), [bool(converged)]]
    return output.replace(
        "model", create_df_from_columns(output.spark, columns, _MODEL_SCHEMA)
    ).drop("converged")


def rbf_svm_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    cost: float = 1.0,
    gamma: float | None = None,
    landmarks: int = LANDMARKS,
    anchors: int = ANCHORS,
    smoothing: float = SMOOTHING,
    max_passes: int = MAX_PASSES,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit one classifier on the training set, save it as `model`, and score all examples with the saved model.

    If `gamma` is not given, it is estimated from the inter-class distances in the training set.
    """
    output = Output(spark, output_dir)
    split = read_and_split_examples(output, data_dir, seed, n_features)
    min_label, max_label = split.train.agg(F.min("y"), F.max("y")).first()
    if min_label == max_label:
        classifier = RbfClassifier.constant(min_label or 1)
        converged = True
    else:
        config = ModelConfig(
            gamma or estimate_base_gamma(split.train, split.n_train, seed, anchors),
            cost,
        )
        solver_kwargs = {
            "landmarks": landmarks,
            "smoothing": smoothing,
            "max_passes": max_passes,
        }
        with KernelSvmTrainer(
            split.train, split.n_train, [config.gamma], seed, **solver_kwargs
        ) as trainer:
            (weights,), (converged,) = trainer.fit([config])
            classifier = trainer.classifier(config, weights)
    scores = score_examples(
        split.rows, _save_model(output, "rbf_svm", classifier, converged)
    )
    return scores.drop("model_name").withColumn(
        "prediction", F.when(F.col("score") > 0, 1).otherwise(-1)
    )


class GridSearch(NamedTuple):
    """Cross-validated grid search over costs and base gamma multipliers, both given as base-10 exponents."""

    seed: int
    folds: int = 5
    cost_exponents: Sequence[int] = COST_EXPONENTS
    gamma_exponents: Sequence[int] = GAMMA_EXPONENTS
    landmarks: int = LANDMARKS
    smoothing: float = SMOOTHING
    max_passes: int = MAX_PASSES

    def run(
        self, split: TrainTestSplit, base_gamma: float | None, output: Output
    ) -> DataFrame:
        """Write `fold_fits`, the refitted `model`, `timing` and `grid`, or only an empty grid without `base_gamma`."""
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if base_gamma is None:
            return output.replace(
                "grid", create_df_from_rows(output.spark, [], _GRID_SCHEMA)
            )
        exponent_pairs = list(product(self.cost_exponents, self.gamma_exponents))
        candidates = [
            ModelConfig(gamma=base_gamma * 10.0**g, cost=10.0**c)
            for c, g in exponent_pairs
        ]
        cv_errors, best_index, model = self._choose(split, candidates, output)
        test_counts = count_errors(split.test, model).first()
        test_loss = test_counts.n_errors / test_counts.n_examples
        split_sizes = (split.n_train, split.n_test)
        grid = [
            (
                *exponents,
                config.cost,
                config.gamma,
                *split_sizes,
                cv_error,
                i == best_index,
                test_loss if i == best_index else None,
            )
            for i, (exponents, config, cv_error) in enumerate(
                zip(exponent_pairs, candidates, cv_errors)
            )
        ]
        return output.replace(
            "grid", create_df_from_rows(output.spark, grid, _GRID_SCHEMA)
        )

    def _choose(
        self, split: TrainTestSplit, candidates: list[ModelConfig], output: Output
    ) -> tuple[np.ndarray, int, DataFrame]:
        """Return the mean CV errors, the best candidate's index, and its model refitted on the full training set."""
        gammas = sorted({candidate.gamma for candidate in candidates})
        start_time = time.perf_counter()
        fold_configs = [
            candidate._replace(held_out=fold)
            for candidate in candidates
            for fold in range(self.folds)
        ]
        solver_args = (
            self.seed,
            self.folds,
            self.landmarks,
            self.smoothing,
            self.max_passes,
        )
        with KernelSvmTrainer(
            split.train, split.n_train, gammas, *solver_args
        ) as trainer:
            fits = trainer.fit(fold_configs, tolerance=SEARCH_TOLERANCE)
            losses = trainer.held_out_losses(fold_configs, fits.weights)
            cv_errors = np.nanmean(losses.reshape(-1, self.folds), axis=1)
            best_index = int(cv_errors.argmin())
            initial_weights = fits.weights.reshape(len(candidates), self.folds, -1)[
                best_index
            ].mean(axis=0, keepdims=True)
            (weights,), (converged,) = trainer.fit(
                [candidates[best_index]], initial_weights
            )
            classifier = trainer.classifier(candidates[best_index], weights)
        timing = create_df_from_rows(
            output.spark, [(time.perf_counter() - start_time,)], "seconds double"
        )
        fold_fits = [
            (*config, *metrics)
            for config, *metrics in zip(fold_configs, losses, fits.converged)
        ]
        output.replace_all(
            {
                "timing": timing,
                "fold_fits": create_df_from_rows(
                    output.spark, fold_fits, _FOLD_FITS_SCHEMA
                ),
            }
        )
        return (
            cv_errors,
            best_index,
            _save_model(output, "selected_svm", classifier, converged),
        )


def svm_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    folds: int = 5,
    cost_exponents: Sequence[int] = COST_EXPONENTS,
    gamma_exponents: Sequence[int] = GAMMA_EXPONENTS,
    landmarks: int = LANDMARKS,
    anchors: int = ANCHORS,
    smoothing: float = SMOOTHING,
    max_passes: int = MAX_PASSES,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Tune cost and gamma by cross-validated grid search, then refit the best model and evaluate it on the test set.

    Writes the selected `model`, `fold_fits` (error and convergence per fit), `timing` (search and refit time) and
    `grid`. Returns the grid, which is empty if the training set is missing a class.
    """
    output = Output(spark, output_dir)
    split = read_and_split_examples(output, data_dir, seed, n_features)
    search = GridSearch(
        seed, folds, cost_exponents, gamma_exponents, landmarks, smoothing, max_passes
    )
    return search.run(
        split, estimate_base_gamma(split.train, split.n_train, seed, anchors), output
    )
