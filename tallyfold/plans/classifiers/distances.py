"""Nearest-neighbour distances between classes, and the RBF kernel width derived from them."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.draws import SEED
from tallyfold.learning.examples import N_FEATURES, read_examples
from tallyfold.learning.neighbours import (
    ANCHORS,
    OppositeClassSearch,
    sample_opposite_class_distances,
)
from tallyfold.operators.ranking import exact_median
from tallyfold.results import create_df_from_rows
from tallyfold.workspace import stage

__all__ = [
    "kernel_width_estimate",
    "kernel_width_median",
    "nearest_opposite_class",
    "nearest_opposite_class_approx",
]


def nearest_opposite_class(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Return each example's exact distance to its nearest neighbour in the opposite class."""
    examples = read_examples(spark, data_dir, n_features=n_features)
    return OppositeClassSearch(examples, SEED).nearest().drop("neighbour_id")


def nearest_opposite_class_approx(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 1.2,
    min_fraction: float = 0.9,
    seed: int = SEED,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Find each example's approximate nearest opposite-class neighbour, far more cheaply than an exact search.

    For at least `min_fraction` of the examples, the distance is within `tolerance` times the true minimum.
    """
    return OppositeClassSearch(
        read_examples(spark, data_dir, n_features=n_features), seed
    ).near(tolerance, min_fraction)


def kernel_width_median(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute the kernel width from the exact median of all examples' nearest opposite-class distances."""
    search = OppositeClassSearch(
        read_examples(spark, data_dir, n_features=n_features), SEED
    )
    sigma = None
    if search.has_both_classes:
        sigma = exact_median(
            stage(search.nearest().select("distance")), "distance", search.count
        )
    return _build_kernel_width_result(spark, search.count, sigma)


def kernel_width_estimate(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    anchors: int = ANCHORS,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Estimate the kernel width in one pass: the median exact opposite-class distance of `anchors` random examples."""
    examples = read_examples(spark, data_dir, n_features=n_features)
    n_examples = examples.count()
    distances = sample_opposite_class_distances(examples, n_examples, seed, anchors)
    return _build_kernel_width_result(
        spark, n_examples, None if distances is None else float(np.median(distances))
    )


def _build_kernel_width_result(
    spark: SparkSession, n_examples: int, sigma: float | None
) -> DataFrame:
    gamma = 1 / (2 * sigma**2) if sigma else None
    return create_df_from_rows(
        spark,
        [(n_examples, sigma, gamma)],
        "n_examples bigint, sigma double, gamma double",
    )
