"""Distributed network training on Spark using federated averaging.

In each round, all tasks start from the same weights and run Adam on their own shard of the
examples. Spark then averages the results, weighted by shard size, to start the next round (McMahan
et al., Communication-Efficient Learning of Deep Networks from Decentralized Data, 2017). Examples
stay on the executors, and each task holds one shard in memory at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallycast.functions.calibration import DEFAULT_SCALE, UNCALIBRATED, Calibration
from tallycast.models.network import Layer, Network
from tallycast.models.scoring import to_flow_matrix
from tallycast.workspace import cached

# Each activation's derivative, in terms of its output.
_ACTIVATION_DERIVATIVES = {
    "sigmoid": lambda y: y * (1.0 - y),
    "hard_sigmoid": lambda y: 0.2 * ((y > 0.0) & (y < 1.0)),
    "linear": lambda y: 1.0,
    "relu": lambda y: y > 0.0,
    "tanh": lambda y: 1.0 - y**2,
}


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Examples are hash-partitioned into shards of about ``shard_size`` rows and trained for
    ``averagings`` rounds. Each round runs ``passes`` epochs of ``steps_per_pass`` mini-batches per
    shard. Training minimizes the Huber loss of the calibrated forecast, which is linear beyond
    ``outlier_error`` (in scaled units) so that outliers cannot destabilize the weights.
    """

    averagings: int = 4
    passes: int = 2
    steps_per_pass: int = 40
    shard_size: int = 8192
    learning_rate: float = 0.02
    decay: float = 0.6
    outlier_error: float = 0.5
    scale: float = DEFAULT_SCALE
    calibration: Calibration = UNCALIBRATED


def init_network(width: int = 8, seed: int = 0) -> Network:
    """Create an LSTM layer and a linear output, with Glorot weights and a forget gate bias of 1."""
    rng = np.random.default_rng(seed)

    def glorot_normal(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0.0, math.sqrt(2 / (fan_in + fan_out)), (fan_in, fan_out))

    lstm_tensors = {
        "bias": np.repeat([0.0, 1.0, 0.0, 0.0], width),
        "kernel": glorot_normal(1, 4 * width),
        "recurrent": glorot_normal(width, 4 * width),
    }
    dense_tensors = {"bias": np.zeros(1), "kernel": glorot_normal(width, 1)}
    return Network(
        [
            Layer("lstm", "sigmoid", lstm_tensors),
            Layer("dense", "linear", dense_tensors),
        ]
    )


def train(
    examples: DataFrame, network: Network, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Fit the network to forecast ``observed`` from ``flows``.

    The result is deterministic regardless of row order or cluster size. The examples are read
    twice, so pass a stored or cached table.
    """
    num_examples = examples.count()
    if not num_examples:
        return network
    row_hash = xxhash64(*examples.columns)
    shard_id = pmod(row_hash, lit(math.ceil(num_examples / config.shard_size)))
    sharded = examples.select(
        "flows", "observed", row_hash.alias("lot"), shard_id.alias("shard")
    )
    # Training is CPU-heavy for its data size, so set the partition count to use every core.
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    with cached(sharded.repartition(num_partitions, "shard")) as shards:
        for round_index in range(config.averagings):
            shard_weights = _train_shards(shards, network, config, round_index)
            network = with_weights(network, _average_weights(shard_weights))
    return network


def _train_shards(
    shards: DataFrame, network: Network, config: TrainingConfig, round_index: int
) -> DataFrame:
    def train_shard(shard: pa.Table) -> pa.Table:
        weights = _run_adam(network, config, round_index, shard.sort_by("lot"))
        example_counts = np.full(len(weights), len(shard))
        return pa.table(
            {
                "position": np.arange(len(weights)),
                "weight": weights,
                "examples": example_counts,
            }
        )

    schema = "position bigint, weight double, examples bigint"
    return shards.groupBy("shard").applyInArrow(train_shard, schema)


def _average_weights(shard_weights: DataFrame) -> np.ndarray:
    # Sum as decimals for determinism, since floating-point sums depend on row order.
    weighted_sum = F.sum((col("weight") * col("examples")).cast("decimal(32,14)")).cast(
        "double"
    )
    means = shard_weights.groupBy("position").agg(weighted_sum / F.sum("examples"))
    return np.array([mean for _, mean in sorted(means.collect())])


def _run_adam(
    network: Network, config: TrainingConfig, round_index: int, shard: pa.Table
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) on one shard and return the last epoch's mean weights.

    Averaging smooths out the noise from small mini-batches.
    """
    inputs = to_flow_matrix(shard["flows"]) * config.scale
    observed = np.asarray(shard["observed"], dtype=float)
    weights = flatten_weights(network)
    rng = np.random.default_rng(round_index)
    learning_rate = config.learning_rate * config.decay**round_index
    momentum = variance = 0.0
    step = 0
    for _ in range(config.passes):
        indices = rng.permutation(len(shard))
        weight_history = []
        for batch_indices in filter(
            len, np.array_split(indices, config.steps_per_pass)
        ):
            gradient = loss_gradient(
                network, config, inputs[batch_indices], observed[batch_indices]
            )
            step += 1
            momentum = 0.9 * momentum + 0.1 * gradient
            variance = 0.999 * variance + 0.001 * gradient**2
            denominator = np.sqrt(variance / (1 - 0.999**step)) + 1e-8
            weights = weights - learning_rate * momentum / (1 - 0.9**step) / denominator
            network = with_weights(network, weights)
            weight_history.append(weights)
    return np.mean(weight_history, axis=0)


def flatten_weights(network: Network) -> np.ndarray:
    return np.concatenate(
        [t.ravel() for layer in network.layers for t in layer.tensors.values()]
    )


def with_weights(network: Network, weights: np.ndarray) -> Network:
    """Return a copy of the network with new weights, given in ``flatten_weights`` order."""
    layers, start = [], 0
    for layer in network.layers:
        tensors = {}
        for name, tensor in layer.tensors.items():
            tensors[name] = weights[start : start + tensor.size].reshape(tensor.shape)
            start += tensor.size
        layers.append(replace(layer, tensors=tensors))
    return Network(layers)


def loss_gradient(
    network: Network, config: TrainingConfig, inputs: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean loss for scaled inputs by backpropagation through time."""
    history = []
    for x in inputs.T:
        history.append(network.step(x, history[-1] if history else None))
    raw = history[-1][-1]["h"] / config.scale
    error = (config.calibration.apply_to_array(raw) - observed) * config.scale
    error = np.clip(error, -config.outlier_error, config.outlier_error)

    grad_output = np.zeros((len(history), *raw.shape))
    grad_output[-1] = error * config.calibration.slope(raw) / len(observed)
    gradients = []
    for layer, states in reversed(list(zip(network.layers, zip(*history)))):
        grad_tensors, grad_output = _backpropagate(layer, states, grad_output)
        gradients[:0] = (grad_tensors[name].ravel() for name in layer.tensors)
    return np.concatenate(gradients)


def _backpropagate(layer: Layer, states: tuple[dict, ...], grad_output: np.ndarray):
    """Return a layer's tensor and input gradients, given its output gradient at each time step."""
    derivative = _ACTIVATION_DERIVATIVES[layer.activation]
    grad_tensors = {
        name: np.zeros_like(tensor) for name, tensor in layer.tensors.items()
    }
    grad_input = np.empty((len(states), *states[0]["x"].shape))
    grad_h_next = grad_c_next = 0.0
    for t, state in reversed(list(enumerate(states))):
        grad_h = grad_output[t] + grad_h_next
        if layer.kind == "dense":
            grad_z = grad_h * derivative(state["h"])
        else:
            i = state["i"]
            f = state["f"]
            g = state["g"]
            o = state["o"]
            tanh_c = np.tanh(state["c"])
            grad_c = grad_c_next + grad_h * o * (1.0 - tanh_c**2)
            grad_f = grad_c * (states[t - 1]["c"] if t else 0.0) * derivative(f)
            grad_o = grad_h * tanh_c * derivative(o)
            grad_z = np.vstack(
                [grad_c * g * derivative(i), grad_f, grad_c * i * (1.0 - g**2), grad_o]
            )
            grad_h_next = layer.tensors["recurrent"] @ grad_z
            grad_c_next = grad_c * f
            if t:
                grad_tensors["recurrent"] += states[t - 1]["h"] @ grad_z.T
        grad_tensors["kernel"] += state["x"] @ grad_z.T
        grad_tensors["bias"] += grad_z.sum(axis=1)
        grad_input[t] = layer.tensors["kernel"] @ grad_z
    return grad_tensors, grad_input
