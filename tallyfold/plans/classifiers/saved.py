"""Compute scores, losses, PAC-Bayes weights and votes for the saved RBF classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.learning.examples import N_FEATURES, has_valid_features, read_examples
from tallyfold.learning.pac_bayes import (
    DELTA,
    compute_bounds_by_size,
    compute_member_weights,
)
from tallyfold.learning.rbf import (
    TIE_MARGIN,
    count_errors,
    score_examples,
    compute_vote_sums,
)
from tallyfold.sources.inputs import read_input, read_saved_models
from tallyfold.workspace import stage

__all__ = [
    "pac_bayes_bound",
    "pac_bayes_weights",
    "rbf_svm_score",
    "svm_zero_one_loss",
    "weighted_vote",
]


def rbf_svm_score(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Return each saved classifier's score and its sign for every valid feature vector, labelled or not."""
    vectors = (
        read_input(spark, data_dir, "radar_returns")
        .filter(has_valid_features(n_features))
        .drop("label")
    )
    scores = score_examples(vectors, read_saved_models(spark, data_dir, "svm"))
    return scores.withColumn("prediction", F.signum("score").cast("int"))


def svm_zero_one_loss(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute each saved classifier's error rate on all labelled examples."""
    examples = read_examples(spark, data_dir, n_features=n_features)
    error_counts = count_errors(examples, read_saved_models(spark, data_dir, "svm"))
    return error_counts.drop("seconds").withColumn(
        "loss", F.col("n_errors") / F.col("n_examples")
    )


def _compute_validation_losses(
    spark: SparkSession, data_dir: str, n_features: int
) -> DataFrame:
    """Compute validation losses on all examples, since the saved classifiers were trained on separate data."""
    losses = svm_zero_one_loss(spark, data_dir, n_features)
    return losses.select("model_name", "loss", F.col("n_examples").alias("n_valid"))


def pac_bayes_weights(
    spark: SparkSession,
    data_dir: str,
    delta: float = DELTA,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Compute the weights that minimise the PAC-Bayes bound for the saved classifiers."""
    weights = compute_member_weights(
        _compute_validation_losses(spark, data_dir, n_features),
        ["n_valid"],
        "model_name",
        delta,
    )
    return weights.select("model_name", "loss", "rho", "lambda", "converged")


def pac_bayes_bound(
    spark: SparkSession,
    data_dir: str,
    delta: float = DELTA,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Compute the minimised bound and its KL term per ensemble size, adding saved classifiers in name order."""
    return compute_bounds_by_size(
        _compute_validation_losses(spark, data_dir, n_features), "model_name", delta
    ).drop("converged")


def weighted_vote(
    spark: SparkSession,
    data_dir: str,
    delta: float = DELTA,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Return each example's PAC-Bayes weighted and unweighted majority votes. A tie is 0 and counts as an error."""
    weights = stage(pac_bayes_weights(spark, data_dir, delta, n_features))
    weighted_models = read_saved_models(spark, data_dir, "svm").join(
        weights, "model_name"
    )
    vote = F.when(F.abs("weighted") <= TIE_MARGIN, 0).otherwise(
        F.signum("weighted").cast("int")
    )
    return compute_vote_sums(
        read_examples(spark, data_dir, n_features=n_features), weighted_models
    ).select(
        "example_id",
        "y",
        vote.alias("vote"),
        (vote != F.col("y")).alias("is_error"),
        F.signum("plain").cast("int").alias("plain_vote"),
    )
