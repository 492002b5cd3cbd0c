"""Stacked LSTM and dense layers, evaluated for many frames at once inside a task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ACTIVATIONS = {
    # The logistic function, in a form that cannot overflow.
    "sigmoid": lambda x: 0.5 + 0.5 * np.tanh(0.5 * x),
    "hard_sigmoid": lambda x: np.clip(0.2 * x + 0.5, 0.0, 1.0),
    "linear": lambda x: x,
    "relu": lambda x: np.maximum(x, 0.0),
    "tanh": np.tanh,
}
LAYOUTS = ("sequence", "independent")

# A network takes exactly this many frames at a time, padded with zeros. They fit the processor's
# cache and fill whole tiles of a matrix product, so no frame's last digits depend on its place.
_FRAMES_PER_TILE = 1920


class ModelError(ValueError):
    """A model is missing or malformed, or gives too few outputs."""


@dataclass(frozen=True)
class Layer:
    """One layer. An LSTM layer's tensors hold four blocks of outputs: i, f, g and o."""

    kind: str
    activation: str
    tensors: dict[str, np.ndarray]

    @property
    def width(self) -> int:
        return np.size(self.tensors.get("bias", ())) // (
            4 if self.kind == "lstm" else 1
        )

    def expected_shapes(self, inputs: int) -> dict[str, tuple[int, ...]]:
        if self.kind == "dense":
            return {"kernel": (inputs, self.width), "bias": (self.width,)}
        blocks = 4 * self.width
        return {
            "kernel": (inputs, blocks),
            "recurrent": (self.width, blocks),
            "bias": (blocks,),
        }

    def step(self, x: np.ndarray, previous: dict | None) -> dict[str, np.ndarray]:
        """One time step for a (features, frames) input: the output ``h`` and what led to it."""
        activate = ACTIVATIONS[self.activation]
        terms = {"bias": np.ones(x.shape[1]), "kernel": x}
        if previous and self.kind == "lstm":
            terms["recurrent"] = previous["h"]
        z = np.vstack([self.tensors[name] for name in terms]).T @ np.vstack(
            list(terms.values())
        )
        if self.kind == "dense":
            return {"x": x, "h": activate(z)}
        i, f, g, o = z.reshape(4, self.width, -1)
        i = activate(i)
        f = activate(f)
        g = np.tanh(g)
        o = activate(o)
        c = f * previous["c"] + i * g if previous else i * g
        return {"x": x, "i": i, "f": f, "g": g, "o": o, "c": c, "h": o * np.tanh(c)}


def dense(
    activation: str, kernel: Sequence[Sequence[float]], bias: Sequence[float]
) -> Layer:
    """A dense layer whose kernel has a row per input."""
    tensors = {"bias": np.array(bias, float), "kernel": np.array(kernel, float)}
    return Layer("dense", activation, tensors)


@dataclass(frozen=True)
class Network:
    """Layers that turn one input into one output per time step."""

    layers: Sequence[Layer]

    def __post_init__(self):
        inputs = 1
        for number, layer in enumerate(self.layers):
            if (
                layer.kind not in ("lstm", "dense")
                or layer.activation not in ACTIVATIONS
            ):
                raise ModelError(
                    f"layer {number} is unsupported: {layer.kind}, {layer.activation}"
                )
            shapes = {name: tensor.shape for name, tensor in layer.tensors.items()}
            if not layer.width or shapes != layer.expected_shapes(inputs):
                raise ModelError(
                    f"layer {number} gets {inputs} inputs but has the shapes {shapes}"
                )
            if not all(np.isfinite(tensor).all() for tensor in layer.tensors.values()):
                raise ModelError(f"layer {number} has weights that are not finite")
            inputs = layer.width
        if not self.layers or inputs != 1:
            raise ModelError("a network must end in a layer with one output")

    def step(self, x: np.ndarray, previous: list[dict] | None) -> list[dict]:
        """Every layer's values for one more input per frame."""
        values, x = [], x[None, :]
        for number, layer in enumerate(self.layers):
            values.append(layer.step(x, previous and previous[number]))
            x = values[-1]["h"]
        return values

    def sequence(self, inputs: np.ndarray) -> np.ndarray:
        """The output after each step, taking a row of inputs as one sequence from zero state."""
        padded = np.pad(inputs, [(0, -len(inputs) % _FRAMES_PER_TILE), (0, 0)])
        outputs = np.empty(padded.shape)
        for first in range(0, len(padded), _FRAMES_PER_TILE):
            tile = slice(first, first + _FRAMES_PER_TILE)
            values = None
            for time, x in enumerate(np.ascontiguousarray(padded[tile].T)):
                values = self.step(x, values)
                outputs[tile, time] = values[-1]["h"][0]
        return outputs[: len(inputs)]

    def independent(self, inputs: np.ndarray) -> np.ndarray:
        """The output for each input, taking it as a one-step example of its own."""
        return np.hstack([self.sequence(column[:, None]) for column in inputs.T])

    independent.ignores_history = True

    def predictor(self, layout: str):
        if layout not in LAYOUTS:
            raise ModelError(f"the layout must be one of {LAYOUTS}, not {layout!r}")
        return getattr(self, layout)
