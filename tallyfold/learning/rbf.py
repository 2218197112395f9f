"""RBF classifiers: serialisation, and distributed scoring, error counting and ensemble voting."""

import time
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import (
    coalesce_batches,
    to_contiguous_array,
    split_into_lists,
    to_list_array,
    to_matrix,
    to_vector,
)
from tallyfold.learning.cells import Sketcher
from tallyfold.operators.scoring import apply_models

# A weighted vote this close to zero is a tie.
TIE_MARGIN = 1e-9
# Classifier setup costs as much as predicting thousands of rows, so amortise it over large batches.
PREDICTION_BATCH_ROWS = 40_000
_TILE_ROWS = 2_048
_SQUARINGS = 8
# For t <= 0, (1 + t / n) ** n underestimates exp(t) by less than this value divided by n.
_MAX_SHORTFALL = 0.28
# Clamp bases to this minimum, whose power is negligible but avoids slow subnormal arithmetic.
_MIN_BASE = 0.875
_MAX_DRIFT = 10
# A kernel is nearly linear if all |exponents| are below the first, and narrow if gamma * vector variance exceeds the second.
_STRAIGHT_EXPONENT, _NARROW_EXPONENT = 2, 30
# Fall back to tighter bounds if screening leaves more than this fraction of the signs undetermined.
_MAX_UNCERTAIN_FRACTION = 0.3


class RbfClassifier(NamedTuple):
    """Scores a point x as `bias + sum(coefs[i] * exp(-gamma * |x - vectors[i]|^2))`."""

    gamma: float
    bias: float
    coefs: np.ndarray
    vectors: np.ndarray

    @classmethod
    def constant(cls, y: float, gamma: float = 1.0) -> "RbfClassifier":
        """Create a classifier that always predicts `y`."""
        return cls(gamma, float(y), np.empty(0), np.empty((0, 0)))

    def scores(self, points: "Points") -> np.ndarray:
        """Return the decision value of each point."""
        if not len(self.coefs):
            return np.full(len(points), self.bias)
        kernels = points.kernel_tiles(self.gamma, self.vectors)
        return self.bias + np.concatenate(
            [np.einsum("v,vp->p", self.coefs, kernel) for kernel in kernels]
        )

    def predictions(self, points: "Points") -> np.ndarray:
        """Return the sign of each score, computing exact scores only where cheap bounds are inconclusive."""
        exponent_bounds = (
            self.gamma * (points.radius + np.linalg.norm(self.vectors, axis=1)) ** 2
        )
        term_bounds = np.array([self.coefs, self.coefs * np.exp(-exponent_bounds)])
        min_score = self.bias + term_bounds.min(axis=0).sum()
        max_score = self.bias + term_bounds.max(axis=0).sum()
        if np.sign(min_score) == np.sign(max_score):
            return np.full(len(points), np.sign(min_score))

        coefs_by_sign = np.array([self.coefs.clip(min=0), -self.coefs.clip(max=0)])
        signs = None
        if 0 < exponent_bounds.min() and exponent_bounds.max() < _STRAIGHT_EXPONENT:
            signs = self._signs_between_lines(points, coefs_by_sign, exponent_bounds)
        elif (
            self.bias
            and np.isfinite(exponent_bounds.max())
            and self.gamma * self.vectors.var(axis=0).sum() > _NARROW_EXPONENT
        ):
            signs = self._signs_out_of_reach(points, coefs_by_sign[int(self.bias > 0)])
        if signs is None or np.count_nonzero(
            signs == 0
        ) > _MAX_UNCERTAIN_FRACTION * len(points):
            (pos_lower, neg_lower), (pos_upper, neg_upper) = points.bound_sums(
                self, coefs_by_sign, exponent_bounds.max()
            )
            signs = _signs(
                self.bias + pos_lower > neg_upper, self.bias + pos_upper < neg_lower
            )
        uncertain_indexes = np.flatnonzero(signs == 0)
        signs = signs.astype(float)
        if len(uncertain_indexes):
            signs[uncertain_indexes] = np.sign(
                self.scores(Points(points.features[uncertain_indexes]))
            )
        return signs

    def _signs_between_lines(
        self, points: "Points", coefs_by_sign: np.ndarray, exponent_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the signs implied by the tangent and chord bounds on `exp`, or 0 where undetermined.

        Both bounds are linear, so they are summed over all support vectors before being evaluated at any point.
        """
        weights = _exponent_weights(self.gamma, self.vectors)
        chord_slopes = -np.expm1(-exponent_bounds) / exponent_bounds
        positive, negative = coefs_by_sign
        linear_bounds = (
            np.array(
                [positive - negative * chord_slopes, positive * chord_slopes - negative]
            )
            @ weights
        )
        lower, upper = np.hstack([*points.rough_products(linear_bounds)])
        intercept = self.bias + self.coefs.sum()
        error = coefs_by_sign.sum() * _rounding_error_bound(
            1 + exponent_bounds.max(), weights
        )
        return _signs(
            lower > error - intercept, upper < -error - intercept
        ) * np.isfinite(lower + upper)

    def _signs_out_of_reach(
        self, points: "Points", opposing_coefs: np.ndarray
    ) -> np.ndarray:
        """Return the sign of the bias where opposite-sign support vectors are too distant to outweigh it, else 0.

        Distances are computed between low-dimensional sketches, which give a lower bound on the true distances.
        """
        sketcher, sketches = points.sketched
        vectors = sketcher(self.vectors[opposing_coefs != 0])
        weights = _exponent_weights(self.gamma, vectors)
        max_exponents = np.concatenate(
            [
                tile.max(axis=0, initial=-np.inf)
                for tile in sketches.rough_products(weights)
            ]
        )
        exponent_bound = (
            self.gamma
            * (sketches.radius + np.sqrt(np.vecdot(vectors, vectors).max(initial=0)))
            ** 2
        )
        threshold = np.log(
            abs(self.bias) / (2 * opposing_coefs.sum())
        ) - _rounding_error_bound(exponent_bound, weights)
        return np.int8(1 if self.bias > 0 else -1) * (
            (max_exponents < threshold) & np.isfinite(max_exponents)
        )


class Points:
    """Feature vectors, augmented so that one matrix product gives their kernel exponents."""

    def __init__(self, features: np.ndarray):
        sq_norms = np.einsum("ij,ij->i", features, features)
        self.features = features
        self.radius = np.sqrt(sq_norms.max())
        augmented = np.column_stack([features, sq_norms, np.ones(len(features))])
        self._tiles = [
            augmented[start : start + _TILE_ROWS].T
            for start in range(0, len(augmented), _TILE_ROWS)
        ]

    def __len__(self) -> int:
        return len(self.features)

    def kernel_tiles(self, gamma: float, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the kernel values for each cache-sized tile of points, with one row per vector."""
        return (
            np.exp(exponents, out=exponents)
            for exponents in self.exponent_tiles(gamma, vectors)
        )

    def exponent_tiles(self, gamma: float, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the kernel exponents for each tile, i.e. the logarithms of `kernel_tiles`."""
        weights = _exponent_weights(gamma, vectors)
        return (weights @ tile for tile in self._tiles)

    def bound_sums(
        self, svm: RbfClassifier, coefs: np.ndarray, exponent_bound: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on `coefs @ kernel`, given `coefs` >= 0 and exponents >= `-exponent_bound`.

        Approximates `exp(t)` with `(1 + t / n) ** n` by repeated squaring in single precision, at a third of the cost.
        """
        power = 2**_SQUARINGS
        weights = _exponent_weights(svm.gamma / power, svm.vectors)
        weights[:, -1] += 1
        log_error = (
            (exponent_bound + power)
            * (weights.shape[1] + _SQUARINGS + len(weights) / power)
            * np.finfo(np.float32).eps
        )
        if not log_error < _MAX_DRIFT:
            return np.zeros((len(coefs), len(self))), np.full(
                (len(coefs), len(self)), np.inf
            )

        tile_sums = []
        coefs_f32 = coefs.astype(np.float32)
        min_bases = np.full(_TILE_ROWS, _MIN_BASE, np.float32)
        for kernel in self.rough_products(weights):
            np.maximum(kernel, min_bases[: kernel.shape[1]], out=kernel)
            for _ in range(_SQUARINGS):
                np.square(kernel, out=kernel)
            tile_sums.append(coefs_f32 @ kernel)
        approx_sums = np.hstack(tile_sums, dtype=float)
        coef_totals = coefs.sum(axis=1, keepdims=True)
        lower = approx_sums * np.exp(-log_error) - coef_totals * _MIN_BASE**power
        return (
            lower,
            approx_sums * np.exp(log_error) + coef_totals * _MAX_SHORTFALL / power,
        )

    def rough_products(self, weights: np.ndarray) -> Iterator[np.ndarray]:
        """Yield `weights @ [x, |x|^2, 1]` in single precision for each tile of points."""
        weights_f32 = weights.astype(np.float32)
        return (weights_f32 @ tile for tile in self._single_precision_tiles)

    @cached_property
    def sketched(self) -> tuple[Sketcher, "Points"]:
        """A sketcher fitted to the principal axes of these points, and their sketches."""
        sketcher = Sketcher(self.features)
        return sketcher, Points(sketcher(self.features))

    @cached_property
    def _single_precision_tiles(self) -> list[np.ndarray]:
        return [np.ascontiguousarray(tile, np.float32) for tile in self._tiles]


def _exponent_weights(gamma: float, vectors: np.ndarray) -> np.ndarray:
    """Return the matrix that maps a point's `[x, |x|^2, 1]` to `-gamma * |x - v|^2` for each vector v."""
    return gamma * np.column_stack(
        [2 * vectors, -np.ones(len(vectors)), -np.einsum("ij,ij->i", vectors, vectors)]
    )


def _signs(is_positive: np.ndarray, is_negative: np.ndarray) -> np.ndarray:
    return is_positive.view(np.int8) - is_negative.view(np.int8)


def _rounding_error_bound(magnitude: float, weights: np.ndarray) -> float:
    """Bound the rounding error of a `rough_products` entry whose terms' absolute values sum to `magnitude`."""
    return magnitude * (weights.shape[1] + 2) * float(np.finfo(np.float32).eps)


def pack_classifiers(classifiers: Sequence[RbfClassifier]) -> pa.StructArray:
    """Serialise classifiers to the `svm` struct column of the saved models."""
    gammas, biases, coefs, vectors = zip(*classifiers)
    sizes = np.array([len(model_coefs) for model_coefs in coefs])
    stacked_vectors = np.concatenate(
        [matrix for matrix in vectors if len(matrix)] or [np.empty((0, 1))]
    )
    fields = [
        pa.array(gammas, pa.float64()),
        pa.array(biases, pa.float64()),
        split_into_lists(pa.array(np.concatenate(coefs)), sizes),
        split_into_lists(to_list_array(stacked_vectors), sizes),
    ]
    return pa.StructArray.from_arrays(fields, RbfClassifier._fields)


def unpack_classifiers(column: pa.ChunkedArray) -> list[RbfClassifier]:
    """Deserialise classifiers from a column produced by `pack_classifiers`."""
    gammas, biases, coefs, vectors = to_contiguous_array(column).flatten()
    offsets = np.cumsum(to_vector(coefs.value_lengths()))[:-1]
    stacked_vectors = (
        to_matrix(vectors.flatten()) if len(vectors.flatten()) else np.empty((0, 0))
    )
    model_arrays = np.split(to_vector(coefs.flatten()), offsets), np.split(
        stacked_vectors, offsets
    )
    return list(
        map(RbfClassifier, gammas.to_pylist(), biases.to_pylist(), *model_arrays)
    )


def classifier_bytes(svm: Column) -> Column:
    """Return the in-memory size of a stored classifier in bytes."""
    vector_size = F.coalesce(F.size(F.get(svm["vectors"], 0)), F.lit(0))
    return 8 * (F.size(svm["coefs"]).cast("bigint") * (vector_size + 1) + 2)


def score_examples(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute a `score` for every (model, example) pair, keeping their other columns with the model's first."""
    model_metadata = models.drop("svm")
    example_metadata = examples.drop("features")

    def score_batches(
        model_batch: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        classifiers = unpack_classifiers(model_batch["svm"])
        metadata = model_batch.drop_columns("svm")
        for batch in batches:
            points, rows = Points(to_matrix(batch["features"])), batch.drop_columns(
                "features"
            )
            for index, classifier in enumerate(classifiers):
                model_columns = {
                    name: pa.repeat(metadata[name][index], len(points))
                    for name in metadata.column_names
                }
                example_columns = dict(zip(rows.column_names, rows.columns))
                yield pa.record_batch(
                    {
                        **model_columns,
                        **example_columns,
                        "score": classifier.scores(points),
                    }
                )

    schema = f"{model_metadata.schema.toDDL()}, {example_metadata.schema.toDDL()}, score double"
    return apply_models(
        examples,
        ["example_id"],
        models,
        classifier_bytes(F.col("svm")),
        score_batches,
        schema,
    )


def count_errors(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Return `n_examples`, `n_errors` and prediction `seconds` per model, keyed by all model columns except `svm`.

    Errors are counted inside the scoring tasks, so the predictions are never stored or shuffled.
    """
    model_keys = models.drop("svm")

    def count_batch_errors(
        model_batch: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        classifiers = unpack_classifiers(model_batch["svm"])
        n_examples = 0
        errors = np.zeros(len(classifiers), dtype=np.int64)
        seconds = np.zeros(len(classifiers))
        for batch in coalesce_batches(batches, PREDICTION_BATCH_ROWS):
            points = Points(to_matrix(batch["features"]))
            y = to_vector(batch["y"])
            n_examples += len(points)
            for index, classifier in enumerate(classifiers):
                start_time = time.perf_counter()
                errors[index] += np.count_nonzero(classifier.predictions(points) != y)
                seconds[index] += time.perf_counter() - start_time
        if n_examples:
            keys = {
                name: to_contiguous_array(model_batch[name])
                for name in model_batch.column_names
                if name != "svm"
            }
            yield pa.record_batch(
                {
                    **keys,
                    "n_examples": np.full_like(errors, n_examples),
                    "n_errors": errors,
                    "seconds": seconds,
                }
            )

    schema = f"{model_keys.schema.toDDL()}, n_examples bigint, n_errors bigint, seconds double"
    partial_counts = apply_models(
        examples,
        ["example_id"],
        models,
        classifier_bytes(F.col("svm")),
        count_batch_errors,
        schema,
    )
    totals = (F.sum(name).alias(name) for name in ("n_examples", "n_errors", "seconds"))
    return partial_counts.groupBy(model_keys.columns).agg(*totals)


def compute_vote_sums(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Sum the models' predictions for each example, both unweighted (`plain`) and weighted by `rho` (`weighted`)."""

    def sum_votes(
        model_batch: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        members = list(
            zip(unpack_classifiers(model_batch["svm"]), to_vector(model_batch["rho"]))
        )
        for batch in batches:
            points = Points(to_matrix(batch["features"]))
            unweighted, weighted = sum(
                np.outer([1, rho], member.predictions(points))
                for member, rho in members
            )
            yield pa.record_batch(
                {
                    "example_id": batch["example_id"],
                    "y": batch["y"],
                    "plain": unweighted,
                    "weighted": weighted,
                }
            )

    schema = "example_id bigint, y int, plain double, weighted double"
    model_bytes = classifier_bytes(F.col("svm"))
    partial_sums = apply_models(
        examples,
        ["example_id"],
        models.select("svm", "rho"),
        model_bytes,
        sum_votes,
        schema,
    )
    return partial_sums.groupBy("example_id", "y").agg(
        F.sum("plain").alias("plain"), F.sum("weighted").alias("weighted")
    )
