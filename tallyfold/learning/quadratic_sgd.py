"""Stochastic gradient descent (SGD) on sum-of-quadratics problems, following the exact sequential recurrence.

In each epoch, a run visits all of a problem's terms in a uniformly random order. A problem that fits in one chunk
(`piece`) is trained by a single task. For larger problems, the order is split into consecutive chunks. Each step,
and thus each chunk, is an affine map of x, so tasks compute the chunk maps in parallel without knowing their
starting points. Composing the maps in order gives the same iterates, so chunk size affects only performance.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import (
    to_contiguous_array,
    split_into_lists,
    to_list_array,
    to_matrix,
)
from tallyfold.functions.numeric import floor_div
from tallyfold.learning.epochs import Run, averaged_estimates, visit_orders, with_visits
from tallyfold.learning.quadratic import compute_deviations
from tallyfold.operators.joins import apply_to_cogroups, join_group_aggregates
from tallyfold.operators.running import Ordering, order_by_id, with_row_numbers
from tallyfold.operators.sizing import group_across_tasks, spread
from tallyfold.operators.skew import HotKeys, replicate_rows
from tallyfold.workspace import stage

TERMS_PER_PIECE = 8_192
_MAPS_PER_PRODUCT = 1_024
# A large problem's terms are shuffled once per (run, epoch) pair. Each job handles about this many pairs.
_ORDERS_PER_JOB = 32
_ORDER_KEYS = ["problem_id", "run", "epoch"]
_EPOCH_KEYS = ["problem_id", "method", "repeat", "epoch"]
_TRACE_SCHEMA = """problem_id bigint, n_terms bigint, method string, repeat bigint, epoch int, step_size double,
    iterate array<double>, estimate array<double>, sq_distance double, gap double"""
_MAPS_SCHEMA = "problem_id bigint, run bigint, epoch int, piece bigint, end array<double>, drift array<double>"


class TrainingConfig(NamedTuple):
    """Training settings for each problem. `fraction` is the share of epochs in the final 'debiased' average."""

    runs: Sequence[Run]
    steps: np.ndarray
    seed: int
    fraction: float = 1.0
    piece_terms: int = TERMS_PER_PIECE

    @property
    def epochs(self) -> range:
        """The 1-based epoch numbers."""
        return range(1, len(self.steps) + 1)

    def visits(self, ranked_terms: DataFrame, epochs: range) -> DataFrame:
        """Return one row per term visit in `epochs`, with its run, epoch, `turn`, `piece` and term columns."""
        slots = spread(ranked_terms.select("problem_id", "n_terms", "rank"))
        visits = with_visits(
            slots, self.runs, epochs, F.col("n_terms"), self.seed, F.col("problem_id")
        )
        chunk_id = F.floor((F.shiftright("turn", 32) / 2**32 + 0.5) * self.pieces())
        return (
            visits.withColumn("piece", chunk_id)
            .drop("n_terms")
            .join(ranked_terms, ["problem_id", "rank"])
        )

    def pieces(self) -> Column:
        """Return the number of chunks for a visit order of `n_terms` terms."""
        return F.ceil(F.col("n_terms") / self.piece_terms)


def _rank_terms(terms: DataFrame, problems: DataFrame) -> DataFrame:
    """Return the terms of `problems` with `n_terms` and their `rank` by term ID within each problem."""
    joined_df = join_group_aggregates(
        terms, problems.select("problem_id", "n_terms"), ["problem_id"]
    )
    return stage(
        with_row_numbers(
            joined_df,
            ["problem_id"],
            order_by_id("term_id"),
            "rank",
            HotKeys(terms, ["problem_id"]),
        )
    )


def build_visit_log(
    terms: DataFrame, problems: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return the `term_id` that `train_problems` visits at each 1-based `position` per problem, run and epoch."""
    visits = training.visits(
        _rank_terms(terms.select("problem_id", "term_id"), problems), training.epochs
    )
    hot_keys = HotKeys(terms, ["problem_id"], training.piece_terms)
    numbered_df = with_row_numbers(
        visits, _ORDER_KEYS, Ordering(["turn"], [F.col("piece")]), "position", hot_keys
    )
    methods, repeats = (
        F.get(F.lit(list(values)), F.col("run").cast("int"))
        for values in zip(*training.runs)
    )
    run_columns = methods.alias("method"), repeats.alias("repeat")
    return numbered_df.select(
        "problem_id", *run_columns, "epoch", "position", "term_id"
    )


def train_problems(
    terms: DataFrame, problems: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Run SGD on `problems`, the stored output of `solve_problems`, returning one row per problem, run and epoch.

    Each row has the end-of-epoch `iterate`, the method's `estimate`, and the estimate's `sq_distance` and `gap`.
    """
    small_traces, large_traces = _train_by_size(
        terms, problems, training, list_orders=False
    )
    return small_traces if large_traces is None else small_traces.union(large_traces)


def train_with_orders(
    terms: DataFrame, problems: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return the `train_problems` output with a `visit_order` array of the term IDs visited in each epoch."""
    small_traces, large_traces = _train_by_size(
        terms, problems, training, list_orders=True
    )
    if large_traces is None:
        return small_traces
    order = F.sort_array(F.collect_list(F.struct("position", "term_id")))[
        "term_id"
    ].alias("visit_order")
    orders = (
        build_visit_log(terms, problems.filter(training.pieces() > 1), training)
        .groupBy(_EPOCH_KEYS)
        .agg(order)
    )
    return small_traces.unionByName(orders.join(large_traces, _EPOCH_KEYS))


def train_with_visits(
    terms: DataFrame, problems: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return the `build_visit_log` output with the trained `iterate` and `estimate` on each epoch's last visit.

    The task that trains a single-chunk problem also emits its visits, so those are never shuffled.
    """
    small_traces, large_traces = _train_by_size(
        terms, problems, training, list_orders=True
    )
    result_columns = ["iterate", "estimate"]
    position = F.col("index").cast("bigint") + 1
    exploded_df = small_traces.select(
        "*", F.posexplode("visit_order").alias("index", "term_id")
    )
    final_values = (
        F.when(position == F.col("n_terms"), F.col(name)).alias(name)
        for name in result_columns
    )
    small_visits = exploded_df.select(
        *_EPOCH_KEYS, position.alias("position"), "term_id", *final_values
    )
    if large_traces is None:
        return small_visits
    epoch_results = large_traces.select(
        *_EPOCH_KEYS, F.col("n_terms").alias("position"), *result_columns
    )
    large_visits = build_visit_log(
        terms, problems.filter(training.pieces() > 1), training
    )
    return small_visits.unionByName(
        large_visits.join(epoch_results, [*_EPOCH_KEYS, "position"], "left")
    )


def _train_by_size(
    terms: DataFrame, problems: DataFrame, training: TrainingConfig, list_orders: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return traces for single-chunk problems (with `visit_order` if requested) and for larger ones, if any."""
    problems = problems.select("problem_id", "n_terms", "a", "x_opt")
    is_large = training.pieces() > 1
    large_problems = problems.filter(is_large)
    train_fn = partial(_train_directly, training=training, list_orders=list_orders)
    schema = (
        f"{_TRACE_SCHEMA}, visit_order array<bigint>" if list_orders else _TRACE_SCHEMA
    )
    max_chunks = large_problems.agg(F.max(training.pieces())).first()[0]
    if max_chunks is None:
        return (
            apply_to_cogroups(terms, problems, ["problem_id"], train_fn, schema),
            None,
        )

    small_terms = join_group_aggregates(
        terms, large_problems.select("problem_id"), ["problem_id"], "left_anti"
    )
    small_traces = apply_to_cogroups(
        small_terms, problems, ["problem_id"], train_fn, schema
    )

    ranked_terms = _rank_terms(terms.drop("r"), large_problems)
    epochs_per_job = max(1, _ORDERS_PER_JOB // len(training.runs))
    epoch_batches = (
        training.epochs[start : start + epochs_per_job]
        for start in range(0, len(training.steps), epochs_per_job)
    )
    staged_maps = (
        stage(
            _build_epoch_maps(
                training.visits(ranked_terms, epochs), max_chunks, training.steps
            )
        )
        for epochs in epoch_batches
    )
    maps = reduce(DataFrame.union, staged_maps)
    problem_runs = replicate_rows(
        large_problems, F.lit(len(training.runs)), len(training.runs), "run"
    )
    apply_maps = partial(_apply_epoch_maps, training=training)
    return small_traces, apply_to_cogroups(
        maps, problem_runs, ["problem_id", "run"], apply_maps, _TRACE_SCHEMA
    )


def _build_gradient_maps(terms: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's A and the square matrix that maps the column vector [x, 1] to [gradient, 0]."""
    linear_coefs = to_matrix(terms["q"])
    matrices = to_matrix(terms["a"]).reshape(*linear_coefs.shape, -1)
    return matrices, np.pad(
        np.dstack([2 * matrices, linear_coefs]), [(0, 0), (0, 1), (0, 0)]
    )


def _train_directly(
    terms: pa.Table, problem: pa.Table, training: TrainingConfig, list_orders: bool
) -> pa.Table:
    """Run sequential SGD from zero for all runs and epochs. The drift is the sum of `A g` over the last epoch."""
    terms = terms.sort_by("term_id")
    matrices, gradient_maps = _build_gradient_maps(terms)
    identity = np.eye(gradient_maps.shape[1])
    problem_id = problem["problem_id"][0].as_py()
    states = np.tile(identity[:, -1:], (len(training.runs), 1, 1))
    iterates = []
    drifts, orders = np.zeros_like(states[:, :-1]), []
    for epoch, step_size in enumerate(training.steps, 1):
        step_maps = identity - step_size * gradient_maps
        order = visit_orders(
            training.runs, len(step_maps), training.seed, problem_id, epoch
        )
        if list_orders:
            orders.append(order.astype(np.min_scalar_type(len(step_maps))))
        for term_indexes in order.T.copy():
            if epoch == len(training.steps):
                drifts += matrices[term_indexes] @ (
                    gradient_maps[term_indexes, :-1] @ states
                )
            states = step_maps.take(term_indexes, axis=0) @ states
        iterates.append(states[:, :-1, 0])
    run_results = zip(training.runs, np.stack(iterates, axis=1), drifts[:, :, 0])
    trace = pa.concat_tables(
        _build_trace(problem, training, *result) for result in run_results
    )
    if not list_orders:
        return trace
    visited_ids = to_contiguous_array(terms["term_id"]).take(
        np.stack(orders, axis=1).ravel()
    )
    return trace.append_column(
        "visit_order", split_into_lists(visited_ids, np.full(len(trace), len(terms)))
    )


def _build_epoch_maps(
    visits: DataFrame, max_chunks: int, step_sizes: np.ndarray
) -> DataFrame:
    """Build the matrices that map an initial [x, 1] to the final iterate and drift per problem, run and epoch."""

    def build_chunk_map(chunk: pa.Table) -> pa.Table:
        matrices, gradient_maps = _build_gradient_maps(chunk.sort_by("turn"))
        end_maps = (
            np.eye(gradient_maps.shape[1])
            - step_sizes[chunk["epoch"][0].as_py() - 1] * gradient_maps
        )
        return _compose_maps(chunk, end_maps, matrices @ gradient_maps[:, :-1])

    maps = group_across_tasks(visits, *_ORDER_KEYS, "piece").applyInArrow(
        build_chunk_map, _MAPS_SCHEMA
    )
    # Compose adjacent maps with a tree reduction to limit the number of maps per task.
    while max_chunks > 1:
        regrouped_df = maps.withColumns(
            {"turn": F.col("piece"), "piece": floor_div("piece", _MAPS_PER_PRODUCT)}
        )
        maps = group_across_tasks(regrouped_df, *_ORDER_KEYS, "piece").applyInArrow(
            lambda group: _compose_maps(group, *_unpack_maps(group.sort_by("turn"))),
            _MAPS_SCHEMA,
        )
        max_chunks = math.ceil(max_chunks / _MAPS_PER_PRODUCT)
    return maps


def _unpack_maps(maps: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    end_maps = to_matrix(maps["end"])
    size = math.isqrt(end_maps.shape[1])
    return end_maps.reshape(-1, size, size), to_matrix(maps["drift"]).reshape(
        -1, size - 1, size
    )


def _compose_maps(
    chunk: pa.Table, end_maps: np.ndarray, drift_maps: np.ndarray
) -> pa.Table:
    """Compose a sequence of affine maps, in order, into a single map."""
    end_map, drift_map = end_maps[0], drift_maps[0]
    for next_end_map, next_drift_map in zip(end_maps[1:], drift_maps[1:]):
        end_map, drift_map = (
            next_end_map @ end_map,
            drift_map + next_drift_map @ end_map,
        )
    keys = {name: chunk[name][:1] for name in (*_ORDER_KEYS, "piece")}
    return pa.table(
        {
            **keys,
            "end": to_list_array(end_map.reshape(1, -1)),
            "drift": to_list_array(drift_map.reshape(1, -1)),
        }
    )


def _apply_epoch_maps(
    maps: pa.Table, problem: pa.Table, training: TrainingConfig
) -> pa.Table:
    """Apply the epoch maps in order, starting from zero, and return the run's trace."""
    end_maps, drift_maps = _unpack_maps(maps.sort_by("epoch"))
    states = [np.eye(len(end_maps[0]))[-1]]
    for end_map in end_maps:
        states.append(end_map @ states[-1])
    run = training.runs[maps["run"][0].as_py()]
    iterates = np.array(states)[1:, :-1]
    return _build_trace(problem, training, run, iterates, drift_maps[-1] @ states[-2])


def _build_trace(
    problem: pa.Table,
    training: TrainingConfig,
    run: Run,
    iterates: np.ndarray,
    drift: np.ndarray,
) -> pa.Table:
    hessian = 2 * to_matrix(problem["a"]).reshape(len(drift), -1)
    direction = np.linalg.solve(hessian, drift)
    estimates = averaged_estimates(
        run.method, iterates, training.steps, direction, training.fraction
    )
    return pa.table(
        {
            **{
                name: pa.repeat(problem[name][0], len(iterates))
                for name in ("problem_id", "n_terms")
            },
            "method": pa.repeat(run.method, len(iterates)),
            "repeat": pa.repeat(run.repeat, len(iterates)),
            "epoch": np.arange(1, len(iterates) + 1, dtype=np.int32),
            "step_size": training.steps,
            "iterate": to_list_array(iterates),
            "estimate": to_list_array(estimates),
            **compute_deviations(estimates, problem),
        }
    )
