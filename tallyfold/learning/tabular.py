"""Sequential Q-learning and SARSA over logs of any length, where each update sees all earlier updates.

A short log is processed as a single group in one task. A long log is split into segments (the `stretch` column)
that run in parallel from estimated initial Q-tables. With the greedy action at each step fixed, a segment is an
affine map of its initial table, so composing these maps corrects the estimates. For SARSA, one pass is exact.
For Q-learning, only segments whose estimate changed are rerun; each iteration makes at least one more exact.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_list_array, to_matrix, to_vector
from tallyfold.functions.numeric import floor_div
from tallyfold.learning.steps import step_ordering
from tallyfold.operators.joins import apply_to_cogroups, join_group_aggregates
from tallyfold.operators.running import with_row_numbers
from tallyfold.operators.skew import HotKeys
from tallyfold.results import arrow_schema
from tallyfold.workspace import stage

N_STATES, N_ACTIONS = 48, 4
UPDATE_RULES = ("q_learning", "sarsa")
DISCOUNT = 0.9
STRETCH_STEPS = 1_000_000
_CONVERGENCE_TOLERANCE = 1e-12
_LANES = 32


class QTableShape(NamedTuple):
    """Dimensions of a Q-table, which tasks store as a flat array with one entry per state-action pair."""

    states: int = N_STATES
    actions: int = N_ACTIONS

    @property
    def pairs(self) -> int:
        """Number of state-action pairs, i.e. the length of a flattened Q-table."""
        return self.states * self.actions

    def as_pairs(self, transitions: DataFrame) -> DataFrame:
        """Encode the current and next state-action pairs as flat indices. Out-of-range steps fail the job.

        For terminal steps, `follower` is set to `pairs`, a sentinel index whose Q-value is always zero.
        """

        def to_flat_index(state: Column, action: Column) -> Column:
            in_range = state.between(0, self.states - 1) & action.between(
                0, self.actions - 1
            )
            error = F.raise_error(
                f"a step lies outside a table of {self.states} states and {self.actions} actions"
            )
            return F.when(~in_range, error).otherwise(state * self.actions + action)

        pair, next_pair = (
            to_flat_index(F.col(f"{prefix}state"), F.col(f"{prefix}action"))
            for prefix in ("", "next_")
        )
        indexed = transitions.withColumns(
            {"pair": pair, "follower": F.coalesce(next_pair, F.lit(self.pairs))}
        )
        return indexed.drop("state", "action", "next_state", "next_action")

    def spelled_out(
        self, tables: DataFrame, keys: Sequence[str], *array_cols: str
    ) -> DataFrame:
        """Explode flattened Q-tables into one row per state and action."""
        cells = tables.select(
            *keys, F.posexplode(F.arrays_zip(*array_cols)).alias("pair", "cell")
        )
        state = floor_div("pair", self.actions).cast("int")
        action = F.col("pair") % self.actions
        return cells.select(
            *keys, state.alias("state"), action.alias("action"), "cell.*"
        )


class UpdateRule(NamedTuple):
    """Temporal-difference update that moves Q by `rate` towards the reward plus the discounted next value."""

    name: str
    rate: float
    discount: float = DISCOUNT
    shape: QTableShape = QTableShape()

    def learn(
        self,
        q: np.ndarray,
        pairs: np.ndarray,
        rewards: np.ndarray,
        next_pairs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the steps in order and return the updated Q-table and the pair each step bootstrapped from."""
        greedy = self.name == "q_learning"
        rate = self.rate
        discount = self.discount
        n_actions = self.shape.actions
        values = [*q.tolist(), *[0.0] * n_actions]
        bootstrap_pairs = []
        for pair, reward, next_pair in zip(
            pairs.tolist(), rewards.tolist(), next_pairs.tolist()
        ):
            if greedy:
                state_offset = next_pair - next_pair % n_actions
                next_pair = values.index(
                    max(values[state_offset : state_offset + n_actions]), state_offset
                )
            values[pair] += rate * (
                reward + discount * values[next_pair] - values[pair]
            )
            bootstrap_pairs.append(next_pair)
        return np.array(values[:-n_actions]), np.array(bootstrap_pairs, dtype=int)

    def sensitivity(self, pairs: np.ndarray, bootstrap_pairs: np.ndarray) -> np.ndarray:
        """Return the Jacobian of the Q-table after these steps with respect to the initial Q-table."""
        size = self.shape.pairs
        padding = np.full(-len(pairs) % _LANES, size)
        offsets = np.arange(_LANES) * (size + 1)
        targets, sources = (
            np.append(idx, padding).reshape(_LANES, -1).T + offsets
            for idx in (pairs, bootstrap_pairs)
        )
        jacobians = np.tile(np.eye(size + 1, size), (_LANES, 1))
        for target, source in zip(targets, sources):
            jacobians[target] = (1 - self.rate) * jacobians[
                target
            ] + self.rate * self.discount * jacobians[source]
        return np.linalg.multi_dot(jacobians.reshape(_LANES, -1, size)[::-1, :size])


def train_sequentially(
    transitions: DataFrame,
    initial_q: DataFrame,
    keys: Sequence[str],
    rule: UpdateRule,
    hot_keys: HotKeys,
) -> DataFrame:
    """Train each learner in `initial_q` and return its flattened Q-table `q` and `visits` per state-action pair.

    `keys` identify a learner in both inputs. Logs of `hot_keys` are split into segments of `hot_keys.limit` steps.
    """
    if rule.name not in UPDATE_RULES:
        raise ValueError(f"unknown rule {rule.name!r}; choose from {UPDATE_RULES}")
    keys = list(keys)
    segment_col = F.lit(0).cast("bigint").alias("stretch")
    steps = rule.shape.as_pairs(transitions).select(
        *keys, segment_col, "episode", "step_no", "pair", "reward", "follower"
    )
    initial_q = initial_q.select(*keys, segment_col, "q")
    is_hot = hot_keys.may_be_hot()
    short_runs = _run_stretches(
        initial_q.filter(~is_hot), steps.filter(~is_hot), keys, rule
    )
    tables = short_runs.select(*keys, F.col("end").alias("q"), "visits")
    if not hot_keys:
        return tables
    return tables.union(
        _train_in_segments(
            steps.filter(is_hot), initial_q.filter(is_hot), keys, rule, hot_keys.limit
        )
    )


def _train_in_segments(
    steps: DataFrame,
    initial_q: DataFrame,
    keys: list[str],
    rule: UpdateRule,
    length: int,
) -> DataFrame:
    numbered = with_row_numbers(steps, keys, step_ordering(), "number")
    steps = stage(
        numbered.withColumn("stretch", floor_div(F.col("number") - 1, length)).drop(
            "number"
        )
    )
    later_segments = (
        steps.filter(F.col("stretch") > 0).select(*keys, "stretch").distinct()
    )
    guesses = initial_q.unionByName(
        later_segments.join(initial_q.select(*keys, "q"), keys)
    )
    join_keys = [*keys, "stretch"]
    runs = stage(_run_stretches(guesses, steps, keys, rule))
    while True:
        chained = stage(_chain_segments(runs, keys, rule))
        changed = chained.filter(F.col("stretch").isNotNull()).drop("visits")
        if changed.isEmpty():
            return chained.drop("stretch")
        reruns = _run_stretches(
            changed,
            join_group_aggregates(
                steps, changed.select(join_keys), join_keys, "left_semi"
            ),
            keys,
            rule,
        )
        runs = stage(runs.join(changed, join_keys, "left_anti").unionByName(reruns))


def _run_stretches(
    guesses: DataFrame, steps: DataFrame, keys: list[str], rule: UpdateRule
) -> DataFrame:
    def train_segment(segment: pa.Table, segment_steps: pa.Table) -> pa.Table:
        segment_steps = segment_steps.sort_by(
            [("episode", "ascending"), ("step_no", "ascending")]
        )
        pairs, rewards, next_pairs = (
            to_vector(segment_steps[name]) for name in ("pair", "reward", "follower")
        )
        end_q, bootstrap_pairs = rule.learn(
            to_matrix(segment["q"])[0], pairs, rewards, next_pairs
        )
        is_first_segment = segment["stretch"][0].as_py() == 0
        results = {
            "end": end_q,
            "visits": np.bincount(pairs, minlength=len(end_q)),
            "sensitivity": (
                np.empty(0)
                if is_first_segment
                else rule.sensitivity(pairs, bootstrap_pairs).ravel()
            ),
        }
        for name, values in results.items():
            segment = segment.append_column(name, to_list_array(values[None]))
        return segment

    schema = f"{guesses.schema.toDDL()}, end array<double>, visits array<bigint>, sensitivity array<double>"
    return apply_to_cogroups(
        guesses, steps, [*keys, "stretch"], train_segment, schema, keep_unmatched=True
    )


def _chain_segments(runs: DataFrame, keys: list[str], rule: UpdateRule) -> DataFrame:
    """Return, per learner, the initial Q-table estimates that changed and the final table (with null `stretch`)."""
    schema = f"{runs.select(keys).schema.toDDL()}, stretch bigint, q array<double>, visits array<bigint>"
    batch_schema = arrow_schema(schema)

    def chain_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        )
        for learner_key, segments in groupby(
            rows, lambda row: row.select(keys).to_pylist()[0]
        ):
            q, visits, updated_guesses = None, 0, []
            for row in segments:
                guess, end_q, jacobian = (
                    to_matrix(row[name])[0] for name in ("q", "end", "sensitivity")
                )
                start_q = guess if q is None else q
                has_changed = np.abs(
                    start_q - guess
                ).max() > _CONVERGENCE_TOLERANCE * max(1, np.abs(start_q).max())
                if has_changed and rule.name != "sarsa":
                    updated_guesses.append(
                        {
                            **learner_key,
                            "stretch": row["stretch"][0].as_py(),
                            "q": start_q,
                        }
                    )
                q = (
                    end_q + jacobian.reshape(-1, len(end_q)) @ (start_q - guess)
                    if len(jacobian)
                    else end_q
                )
                visits = visits + to_matrix(row["visits"])[0]
            yield pa.RecordBatch.from_pylist(
                [*updated_guesses, {**learner_key, "q": q, "visits": visits}],
                batch_schema,
            )

    return (
        runs.repartition(*keys)
        .sortWithinPartitions(*keys, "stretch")
        .mapInArrow(chain_partition, schema)
    )
