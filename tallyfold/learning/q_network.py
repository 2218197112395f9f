"""A dense ReLU Q-network: serialisation, batch inference and the training step."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrow import (
    to_contiguous_array,
    split_into_lists,
    to_list_array,
    to_matrix,
    to_vector,
)
from tallyfold.learning.steps import STEP_KEYS
from tallyfold.operators.scoring import apply_models
from tallyfold.sources.schemas import NETWORK_PAIR_TYPE

LAYER_SIZES = (4, 128, 128, 2)
DISCOUNT = 0.99
ADAM_LEARNING_RATE = 0.001
LEARNER_STATE_SCHEMA = (
    f"updates bigint, dqn {NETWORK_PAIR_TYPE}, moments array<array<double>>"
)
_ADAM_BETAS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8
_TILE_ROWS = 512
# Moments that decay below this are flushed to zero, as many processors are very slow on subnormal numbers.
_NEGLIGIBLE_MOMENT = 1e-25


class QNetwork:
    """A dense network whose layer weights and biases are views into one flat `parameters` array."""

    def __init__(self, sizes: Sequence[int], parameters: np.ndarray):
        self.sizes = tuple(sizes)
        self.parameters = parameters
        param_counts = [
            count
            for inputs, units in pairwise(sizes)
            for count in (units * inputs, units)
        ]
        views = np.split(parameters, np.cumsum(param_counts)[:-1])
        self.layers = [
            (weights.reshape(len(bias), -1), bias)
            for weights, bias in zip(views[::2], views[1::2])
        ]

    @classmethod
    def random(cls, sizes: Sequence[int], rng: np.random.Generator) -> "QNetwork":
        """Initialise a float32 network with Glorot uniform weights and zero biases."""
        network = cls(
            sizes,
            np.zeros(
                sum((inputs + 1) * units for inputs, units in pairwise(sizes)),
                np.float32,
            ),
        )
        for weights, _ in network.layers:
            weights[:] = rng.uniform(-1, 1, weights.shape) * np.sqrt(
                6 / sum(weights.shape)
            )
        return network

    @classmethod
    def from_arrow(
        cls, serialised: pa.ListScalar, dtype: type = np.float64
    ) -> "QNetwork":
        """Deserialise a network from the saved model format."""
        layers = [
            (to_matrix(layer["weights"].values), to_vector(layer["bias"].values))
            for layer in serialised
        ]
        sizes = [layers[0][0].shape[1], *(len(bias) for _, bias in layers)]
        return cls(
            sizes,
            np.concatenate(
                [param.ravel() for layer in layers for param in layer]
            ).astype(dtype),
        )

    def to_arrow(self) -> pa.Array:
        """Serialise the network to a single-row column in the saved model format."""
        layers = QNetwork(self.sizes, self.parameters.astype(np.float64)).layers
        fields = [
            pa.concat_arrays([to_list_array(param[None]) for param in params])
            for params in zip(*layers)
        ]
        return split_into_lists(
            pa.StructArray.from_arrays(fields, ["weights", "bias"]), [len(layers)]
        )

    def values(self, observations: np.ndarray) -> np.ndarray:
        """Return the Q-value of every action for each observation."""
        tiles = (
            observations[start : start + _TILE_ROWS]
            for start in range(0, len(observations), _TILE_ROWS)
        )
        return np.concatenate([self._activations(tile)[-1] for tile in tiles])

    def targets(
        self,
        rewards: np.ndarray,
        next_obs: np.ndarray,
        done: np.ndarray,
        discount: float,
    ) -> np.ndarray:
        """Return the TD targets: the reward, plus the discounted maximum next Q-value unless the episode is done."""
        return rewards + discount * np.where(done, 0, self.values(next_obs).max(axis=1))

    def error_gradient(
        self,
        observations: np.ndarray,
        actions: np.ndarray,
        targets: np.ndarray,
        gradient: "QNetwork",
    ) -> float:
        """Return the mean squared error of the taken actions' Q-values and write its gradient into `gradient`."""
        *inputs, q_values = self._activations(observations)
        action_indices = np.arange(len(actions)), actions
        td_errors = q_values[action_indices] - targets
        output_grad = np.zeros_like(q_values)
        output_grad[action_indices] = td_errors * (2 / len(td_errors))
        for layer_index in reversed(range(len(self.layers))):
            weight_grad, bias_grad = gradient.layers[layer_index]
            np.matmul(output_grad.T, inputs[layer_index], out=weight_grad)
            output_grad.sum(axis=0, out=bias_grad)
            if layer_index:
                output_grad = output_grad @ self.layers[layer_index][0]
                output_grad *= inputs[layer_index] > 0
        return float(td_errors @ td_errors) / len(td_errors)

    def _activations(self, observations: np.ndarray) -> list[np.ndarray]:
        activations = [observations.astype(self.parameters.dtype, copy=False)]
        for layer_number, (weights, bias) in enumerate(self.layers, 1):
            output = activations[-1] @ weights.T
            output += bias
            activations.append(
                np.maximum(output, 0, out=output)
                if layer_number < len(self.layers)
                else output
            )
        return activations


def unpack_networks(
    dqn: pa.StructScalar, dtype: type = np.float64
) -> tuple[QNetwork, QNetwork]:
    """Deserialise the online and target networks from a `dqn` struct."""
    return QNetwork.from_arrow(dqn["online"], dtype), QNetwork.from_arrow(
        dqn["target"], dtype
    )


class Learner:
    """An online network with its target network and Adam optimiser state, stored as `LEARNER_STATE_SCHEMA`."""

    def __init__(
        self,
        online: QNetwork,
        target: QNetwork,
        moments: np.ndarray | None = None,
        updates: int = 0,
    ):
        self.online = online
        self.target = target
        self.updates = updates
        self.moments = (
            np.zeros((2, len(online.parameters)), online.parameters.dtype)
            if moments is None
            else moments
        )

    @classmethod
    def from_arrow(cls, row: pa.Table, dtype: type = np.float64) -> "Learner":
        """Restore a learner from one stored row."""
        moments = to_matrix(row["moments"][0].values).astype(dtype)
        return cls(
            *unpack_networks(row["dqn"][0], dtype), moments, row["updates"][0].as_py()
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        """Serialise the learner state to single-row Arrow columns."""
        dqn = pa.StructArray.from_arrays(
            [self.online.to_arrow(), self.target.to_arrow()], ["online", "target"]
        )
        return {
            "updates": pa.array([self.updates]),
            "dqn": dqn,
            "moments": to_list_array(self.moments[None].astype(float)),
        }

    def renew_target(self) -> None:
        """Copy the online weights into the target network and flush negligible moments to zero."""
        self.target.parameters[:] = self.online.parameters
        self.moments[np.abs(self.moments) < _NEGLIGIBLE_MOMENT] = 0

    def update(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one Adam step with bias correction. `gradient` is overwritten as a scratch buffer.

        Moments are stored as decayed sums; dividing each by its total weight gives the bias-corrected estimate.
        """
        self.updates += 1
        weight, square_weight = (
            (1 - beta**self.updates) / (1 - beta) for beta in _ADAM_BETAS
        )
        grad_sum, square_sum = self.moments
        grad_sum *= _ADAM_BETAS[0]
        grad_sum += gradient
        square_sum *= _ADAM_BETAS[1]
        square_sum += np.square(gradient, out=gradient)
        step = np.sqrt(square_sum, out=gradient)
        step += _ADAM_EPSILON * square_weight**0.5
        np.divide(grad_sum, step, out=step)
        step *= learning_rate * square_weight**0.5 / weight
        self.online.parameters -= step


def taken_values_and_targets(
    online: QNetwork,
    target: QNetwork,
    transitions: pa.Table | pa.RecordBatch,
    discount: float,
) -> dict[str, np.ndarray]:
    """Return the online Q-value `q` of the action taken and the TD `target` for each transition."""
    actions = to_vector(transitions["action"])
    q = online.values(to_matrix(transitions["obs"]))[np.arange(len(actions)), actions]
    outcome = (
        to_vector(transitions["reward"]),
        to_matrix(transitions["next_obs"]),
        to_vector(transitions["done"]),
    )
    return {"q": q, "target": target.targets(*outcome, discount)}


def apply_networks(
    steps: DataFrame,
    keep_cols: Sequence[str],
    models: DataFrame,
    compute: Callable[[QNetwork, QNetwork, pa.RecordBatch], dict[str, np.ndarray]],
    computed_schema: str,
) -> DataFrame:
    """Return `model_name`, `keep_cols` and the output of `compute(online, target, batch)` for each model and step."""

    def score(
        model_chunk: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        networks = [unpack_networks(dqn) for dqn in model_chunk["dqn"]]
        for batch in batches:
            for name, (online, target) in zip(model_chunk["model_name"], networks):
                columns = {
                    "model_name": pa.repeat(name, batch.num_rows),
                    **{c: to_contiguous_array(batch[c]) for c in keep_cols},
                }
                yield pa.record_batch({**columns, **compute(online, target, batch)})

    weights = F.flatten(F.flatten(F.concat("dqn.online.weights", "dqn.target.weights")))
    schema = f"model_name string, {steps.select(*keep_cols).schema.toDDL()}, {computed_schema}"
    return apply_models(
        steps, STEP_KEYS, models, 8 * F.size(weights).cast("bigint"), score, schema
    )
