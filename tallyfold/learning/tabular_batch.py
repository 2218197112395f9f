"""Batch fitting of Q-tables. Spark first aggregates transitions by current and next state-action pair.

The Q-table size bounds the number of aggregates regardless of log length, and later sweeps need only the aggregates.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_list_array, to_vector
from tallyfold.learning.steps import step_ordering
from tallyfold.learning.tabular import UPDATE_RULES, QTableShape
from tallyfold.operators.running import with_row_numbers
from tallyfold.operators.skew import HotKeys

_CONVERGENCE_TOLERANCE = 1e-13


class _Sums(NamedTuple):
    """Total weight and weighted reward for each combination of current and next state-action pair."""

    shape: QTableShape
    pair: np.ndarray
    follower: np.ndarray
    weight: np.ndarray
    reward: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, shape: QTableShape) -> "_Sums":
        table = table.sort_by([("pair", "ascending"), ("follower", "ascending")])
        return cls(shape, *(to_vector(table[name]) for name in cls._fields[1:]))

    def per_pair(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.pair, values, self.shape.pairs)

    def targets(self, q: np.ndarray, rule: str, discount: float) -> np.ndarray:
        """Return the weighted sum of TD targets for each state-action pair, given the Q-table `q`."""
        next_q = (
            q.reshape(-1, self.shape.actions).max(axis=1).repeat(self.shape.actions)
            if rule == "q_learning"
            else q
        )
        return self.per_pair(
            self.reward + discount * self.weight * np.append(next_q, 0)[self.follower]
        )


def _aggregate_transitions(
    transitions: DataFrame, weight: Column, *keys: str
) -> DataFrame:
    return transitions.groupBy(*keys, "pair", "follower").agg(
        F.sum(weight).alias("weight"), F.sum(weight * F.col("reward")).alias("reward")
    )


def fit_pooled_q_table(
    transitions: DataFrame, rule: str, discount: float, shape: QTableShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique Q-table in which each visited pair equals its mean TD target, and the visit counts."""
    if not 0 <= discount < 1:
        raise ValueError("only a discount from 0 to below 1 makes the table unique")
    sums = _Sums.of(
        _aggregate_transitions(shape.as_pairs(transitions), F.lit(1)).toArrow(), shape
    )
    visits = sums.per_pair(sums.weight)
    q = np.zeros(shape.pairs)
    while True:
        previous_q = q
        q = sums.targets(q, rule, discount) / visits.clip(min=1)
        if not np.abs(q - previous_q).max() > _CONVERGENCE_TOLERANCE * np.abs(q).max():
            return q, visits.astype(np.int64)


def fit_replay_q_tables(
    transitions: DataFrame,
    rate: float,
    discount: float,
    n_sweeps: int,
    hot_keys: HotKeys,
    shape: QTableShape,
) -> DataFrame:
    """Return the flattened Q-table `q` and visited-pair mask `taught` per agent and `rule` after replay sweeps.

    Targets are frozen before each sweep, so a pair's updates form an exponential moving average of its targets.
    A step followed by n more visits has weight `rate * (1 - rate)^n`; step order matters only through these weights.
    """

    def run_sweeps(agent_rows: pa.Table) -> pa.Table:
        sums = _Sums.of(agent_rows, shape)
        decay, tables = 1 - sums.per_pair(sums.weight), np.zeros(
            (len(UPDATE_RULES), shape.pairs)
        )
        for _ in range(n_sweeps):
            tables = np.array(
                [
                    decay * q + sums.targets(q, rule, discount)
                    for q, rule in zip(tables, UPDATE_RULES)
                ]
            )
        visited = np.tile(
            np.isin(np.arange(shape.pairs), sums.pair), (len(UPDATE_RULES), 1)
        )
        agent_ids = pa.repeat(agent_rows["agent_id"][0], len(UPDATE_RULES))
        return pa.table(
            {
                "rule": UPDATE_RULES,
                "agent_id": agent_ids,
                "q": to_list_array(tables),
                "taught": to_list_array(visited),
            }
        )

    numbered = with_row_numbers(
        shape.as_pairs(transitions),
        ["agent_id", "pair"],
        step_ordering().reversed(),
        "from_last",
        hot_keys,
    )
    weighted = numbered.withColumn(
        "weight", rate * F.pow(F.lit(1 - rate), F.col("from_last") - 1)
    )
    sums_df = _aggregate_transitions(weighted, F.col("weight"), "agent_id")
    schema = "rule string, agent_id bigint, q array<double>, taught array<boolean>"
    return sums_df.groupBy("agent_id").applyInArrow(run_sweeps, schema)
