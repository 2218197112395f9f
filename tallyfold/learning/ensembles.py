"""Ensembles of small RBF SVMs, each fitted on a training subsample and validated on the out-of-bag rows.

Ensembles are keyed by `size` and `run`. The number of Spark jobs does not depend on the number of ensembles.
"""

import time
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrow import (
    coalesce_batches,
    to_contiguous_array,
    to_list_array,
    to_matrix,
    to_vector,
)
from tallyfold.functions.draws import sample_distinct_indexes, create_rng
from tallyfold.learning.pac_bayes import compute_member_weights
from tallyfold.learning.rbf import (
    PREDICTION_BATCH_ROWS,
    TIE_MARGIN,
    Points,
    classifier_bytes,
    count_errors,
    pack_classifiers,
    unpack_classifiers,
)
from tallyfold.learning.small_svm import fit_small_svms
from tallyfold.operators.sampling import oversample, with_random_positions
from tallyfold.operators.scoring import apply_models
from tallyfold.operators.sizing import group_across_tasks
from tallyfold.results import create_df_from_columns
from tallyfold.sources.schemas import RBF_CLASSIFIER_TYPE
from tallyfold.workspace import stage

ENSEMBLE_KEYS = ["size", "run"]
MEMBER_KEYS = [*ENSEMBLE_KEYS, "member"]
SUBSAMPLE_ROWS = 35
# Each member's gamma is the base gamma times 10 raised to one of these exponents.
GAMMA_EXPONENTS = (-4, -2, 0, 2, 4)
_MEMBERS_PER_FIT = 128
# Members below this weight have a negligible effect on the vote relative to the tie margin.
_NEGLIGIBLE_WEIGHT = 1e-18


def _plan_members(
    spark: SparkSession,
    n_train: int,
    sizes: Sequence[int],
    n_runs: int,
    base_gamma: float,
    seed: int,
    subsample_rows: int,
) -> tuple[DataFrame, int]:
    """Return each member's gamma and row `positions` in a random ordering, plus the number of distinct positions.

    Indexes are sampled from the full training set and then renumbered consecutively. The row order is random,
    so this preserves the sampling distribution, and only the required number of rows has to be fetched and numbered.
    """
    members = [
        (size, run, member)
        for size in sizes
        for run in range(1, n_runs + 1)
        for member in range(1, size + 1)
    ]
    rng = create_rng(seed, "members")
    gammas = base_gamma * 10.0 ** rng.choice(GAMMA_EXPONENTS, len(members))
    indexes = sample_distinct_indexes(
        rng.integers(2**63, size=len(members)), n_train, subsample_rows
    )
    unique_indexes, positions = np.unique(indexes, return_inverse=True)
    keys = np.array(members, dtype=np.int32).reshape(-1, len(MEMBER_KEYS)).T
    columns = [
        *keys,
        gammas,
        np.arange(len(members)) // _MEMBERS_PER_FIT,
        to_list_array(positions.reshape(indexes.shape) + 1),
    ]
    schema = "size int, run int, member int, gamma double, fit bigint, positions array<bigint>"
    return create_df_from_columns(spark, columns, schema), len(unique_indexes)


def fit_members(
    train_df: DataFrame,
    n_train: int,
    sizes: Sequence[int],
    n_runs: int,
    base_gamma: float,
    seed: int,
    subsample_rows: int = SUBSAMPLE_ROWS,
    cost: float = 1.0,
) -> DataFrame:
    """Fit `n_runs` ensembles of each size, giving each member a random subsample and a random gamma.

    Return one row per member with its `svm`, `subsample_ids`, `own_errors` (training error count) and `fit_seconds`.
    """

    def fit_batch(samples: pa.Table) -> pa.Table:
        start_time = time.perf_counter()
        samples = samples.sort_by(
            [(name, "ascending") for name in (*MEMBER_KEYS, "example_id")]
        )
        members = samples.take(np.arange(0, samples.num_rows, subsample_rows))
        shape = (members.num_rows, subsample_rows)
        features = to_matrix(samples["features"]).reshape(*shape, -1)
        y = to_vector(samples["y"]).reshape(shape)
        svms = fit_small_svms(features, y, to_vector(members["gamma"]), cost)
        predictions = np.array(
            [svm.predictions(Points(rows)) for svm, rows in zip(svms, features)]
        )
        return pa.table(
            {
                **{name: members[name] for name in MEMBER_KEYS},
                "svm": pack_classifiers(svms),
                "subsample_ids": to_list_array(
                    to_vector(samples["example_id"]).reshape(shape)
                ),
                "own_errors": (predictions != y).sum(axis=1),
                "fit_seconds": np.full(
                    len(svms), (time.perf_counter() - start_time) / len(svms)
                ),
            }
        )

    plan_df, n_positions = _plan_members(
        train_df.sparkSession, n_train, sizes, n_runs, base_gamma, seed, subsample_rows
    )
    pool_df = stage(
        oversample(train_df, "example_id", n_positions, n_train, seed, "subsamples")
    )
    positions_df = plan_df.withColumn("position", F.explode("positions")).drop(
        "positions"
    )
    samples_df = positions_df.join(
        with_random_positions(pool_df, [], "example_id", n_positions, seed), "position"
    )
    schema = f"""size int, run int, member int, svm {RBF_CLASSIFIER_TYPE},
        subsample_ids array<bigint>, own_errors bigint, fit_seconds double"""
    return group_across_tasks(samples_df, "fit", number=F.col("fit")).applyInArrow(
        fit_batch, schema
    )


def validate_and_weight_members(
    members_df: DataFrame, train_df: DataFrame, delta: float
) -> DataFrame:
    """Compute each member's out-of-bag `loss` and weight the members using the PAC-Bayes bound.

    Each member is scored on the full training set and its subsample is then subtracted from the counts, which avoids
    a separate validation table per member. `seconds` is the member's combined fitting and validation time.
    """
    errors_df = count_errors(train_df, members_df.select(*MEMBER_KEYS, "svm"))
    n_valid = F.col("n_examples") - F.size("subsample_ids")
    losses_df = members_df.join(errors_df, MEMBER_KEYS).select(
        *MEMBER_KEYS,
        n_valid.alias("n_valid"),
        F.col("svm.gamma").alias("gamma"),
        ((F.col("n_errors") - F.col("own_errors")) / n_valid).alias("loss"),
        (F.col("fit_seconds") + F.col("seconds")).alias("seconds"),
    )
    return compute_member_weights(losses_df, ENSEMBLE_KEYS, "member", delta)


def compute_vote_losses(
    members_df: DataFrame, weights_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compute each ensemble's `test_loss`: the error rate of its weighted vote, counting ties as errors."""
    voters_df = members_df.join(
        weights_df.filter(F.col("rho") > _NEGLIGIBLE_WEIGHT), MEMBER_KEYS
    )
    ensembles_df = voters_df.groupBy(ENSEMBLE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("rho", "svm"))).alias("voters")
    )

    def count_vote_errors(
        ensembles: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        voter_lists = to_contiguous_array(ensembles["voters"])
        rho, svms = voter_lists.flatten().flatten()
        weighted_svms = list(zip(to_vector(rho), unpack_classifiers(svms)))
        end_offsets = np.cumsum(to_vector(voter_lists.value_lengths()))
        voter_groups = [
            weighted_svms[start:end]
            for start, end in zip([0, *end_offsets], end_offsets)
        ]
        key_columns = {
            name: to_contiguous_array(ensembles[name]) for name in ENSEMBLE_KEYS
        }
        for batch in coalesce_batches(batches, PREDICTION_BATCH_ROWS):
            points, y = Points(to_matrix(batch["features"])), to_vector(batch["y"])
            votes = (
                sum(weight * svm.predictions(points) for weight, svm in group)
                for group in voter_groups
            )
            error_counts = [np.count_nonzero(vote * y <= TIE_MARGIN) for vote in votes]
            yield pa.record_batch(
                {
                    **key_columns,
                    "n_examples": [len(y)] * len(error_counts),
                    "n_errors": error_counts,
                }
            )

    zero = F.lit(0).cast("bigint")
    model_bytes = F.aggregate(
        "voters", zero, lambda acc, voter: acc + classifier_bytes(voter["svm"])
    )
    schema = "size int, run int, n_examples bigint, n_errors bigint"
    counts_df = apply_models(
        test_df, ["example_id"], ensembles_df, model_bytes, count_vote_errors, schema
    )
    return counts_df.groupBy(ENSEMBLE_KEYS).agg(
        (F.sum("n_errors") / F.sum("n_examples")).alias("test_loss")
    )
