"""NumPy neural network kernels for a single batch: forward pass, backpropagation and SGD update."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

ACTIVATIONS = ("relu", "softmax", "linear")


@dataclass(frozen=True, eq=False)
class Layer:
    """A layer that applies ``activation(inputs @ weights + bias)`` to vectors or to kernel x kernel patches.

    Batches have shape (n, channels) or (n, height, width, channels). A softmax layer classifies whole examples,
    so it applies global average pooling to feature maps first.
    """

    name: str
    weights: np.ndarray
    bias: np.ndarray
    activation: str
    kernel: int = 1

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"Layer {self.name!r} has the unknown activation {self.activation!r}"
            )

    def astype(self, dtype: type) -> Layer:
        return replace(
            self, weights=self.weights.astype(dtype), bias=self.bias.astype(dtype)
        )

    def gather(self, batch: np.ndarray) -> np.ndarray:
        """Pool or reshape a batch so that its last axis holds the inputs for one output position."""
        if batch.ndim == 4 and self.activation == "softmax":
            batch = global_average_pool(batch)
        elif self.kernel > 1:
            n, height, width, _ = batch.shape
            n_rows = height // self.kernel
            n_cols = width // self.kernel
            batch = (
                batch.reshape(n, n_rows, self.kernel, n_cols, -1)
                .swapaxes(2, 3)
                .reshape(n, n_rows, n_cols, -1)
            )
        return batch.astype(self.weights.dtype, copy=False)

    def scatter(self, grads: np.ndarray, input_shape: tuple[int, ...]) -> np.ndarray:
        """Backpropagate gradients through :meth:`gather` to a batch of shape ``input_shape``."""
        if len(input_shape) == 2:
            return grads
        n, height, width, _ = input_shape
        if self.activation == "softmax":
            return np.broadcast_to(
                grads[:, None, None, :] / (height * width), input_shape
            )
        patches = grads.reshape(
            n, height // self.kernel, width // self.kernel, self.kernel, -1
        )
        return patches.swapaxes(2, 3).reshape(input_shape)

    def activate(self, inputs: np.ndarray) -> np.ndarray:
        outputs = inputs @ self.weights
        outputs += self.bias
        if self.activation == "relu":
            np.maximum(outputs, np.zeros_like(self.bias), out=outputs)
        elif self.activation == "softmax":
            outputs = softmax(outputs)
        return outputs


Network = Sequence[Layer]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def global_average_pool(feature_maps: np.ndarray) -> np.ndarray:
    """Average each channel over the spatial dimensions."""
    flattened = feature_maps.reshape(len(feature_maps), -1, feature_maps.shape[-1])
    return np.ones(flattened.shape[1], flattened.dtype) @ flattened / flattened.shape[1]


def forward(network: Network, batch: np.ndarray) -> np.ndarray:
    for layer in network:
        batch = layer.activate(layer.gather(batch))
    return batch


def cross_entropy_losses(
    network: Network, batch: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the per-example loss, computed from logits to stay numerically stable for unlikely labels."""
    head = network[-1]
    logits = head.gather(forward(network[:-1], batch)) @ head.weights + head.bias
    return np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]


def init_random_network(sizes: Sequence[int], seed: int) -> Network:
    """Create dense ReLU layers and a softmax head with Glorot-uniform weights; ``sizes`` runs from input to output."""
    rng = np.random.default_rng(seed)
    layers = []
    for index, (n_in, n_out) in enumerate(pairwise(sizes), 1):
        limit = np.sqrt(6 / (n_in + n_out))
        weights = rng.uniform(-limit, limit, (n_in, n_out))
        name, activation = (
            ("head", "softmax")
            if index == len(sizes) - 1
            else (f"hidden{index}", "relu")
        )
        layers.append(
            Layer(name, weights, np.zeros(n_out), activation).astype(np.float32)
        )
    return layers


def init_zero_head(n_in: int, n_classes: int, dtype: type = np.float32) -> Layer:
    """Create a zero-initialised softmax layer, which predicts a uniform distribution."""
    return Layer(
        "head",
        np.zeros((n_in, n_classes), dtype),
        np.zeros(n_classes, dtype),
        "softmax",
    )


def flatten_parameters(network: Network) -> np.ndarray:
    """Copy all weights and biases into a single flat vector."""
    return np.concatenate(
        [param.ravel() for layer in network for param in (layer.weights, layer.bias)]
    )


def with_parameters(network: Network, parameters: np.ndarray) -> Network:
    """Return a network of the same architecture whose weights and biases are views of ``parameters``."""
    layers, start = [], 0
    for layer in network:
        bias_start = start + layer.weights.size
        weights = parameters[start:bias_start].reshape(layer.weights.shape)
        start = bias_start + layer.bias.size
        layers.append(
            replace(layer, weights=weights, bias=parameters[bias_start:start])
        )
    return layers


def gradient(
    network: Network,
    batch: np.ndarray,
    labels: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> np.ndarray:
    """Return the gradient of the mean cross-entropy in :func:`flatten_parameters` order. Dropout follows each ReLU."""
    forward_cache = []
    for layer in network:
        input_shape = batch.shape
        inputs = layer.gather(batch)
        batch = layer.activate(inputs)
        if dropout and layer.activation == "relu":
            batch *= rng.random(batch.shape, np.float32) >= dropout
            batch /= 1 - dropout
        forward_cache.append((layer, input_shape, inputs, batch))

    grads = batch.copy()
    grads[np.arange(len(labels)), labels] -= 1
    grads /= len(labels)
    param_grads = []
    for layer, input_shape, inputs, outputs in reversed(forward_cache):
        if layer.activation == "relu":
            grads = grads * (outputs > 0)
            if dropout:
                grads /= 1 - dropout
        grads = grads.reshape(-1, len(layer.bias))
        param_grads += [
            grads.sum(axis=0),
            (inputs.reshape(len(grads), -1).T @ grads).ravel(),
        ]
        if layer is not network[0]:
            grads = layer.scatter(grads @ layer.weights.T, input_shape)
    return np.concatenate(param_grads[::-1])


@dataclass(frozen=True)
class Sgd:
    """SGD with momentum and a learning rate of ``rate / (1 + decay * step)``."""

    rate: float = 0.01
    decay: float = 1e-6
    momentum: float = 0.9
    nesterov: bool = True

    def step(
        self,
        parameters: np.ndarray,
        velocity: np.ndarray,
        grads: np.ndarray,
        step_index: int,
    ) -> None:
        """Update ``parameters`` and ``velocity`` in place."""
        update = grads * (-self.rate / (1 + self.decay * step_index))
        velocity *= self.momentum
        velocity += update
        if self.nesterov:
            parameters += update
            parameters += self.momentum * velocity
        else:
            parameters += velocity
