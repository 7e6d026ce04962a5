"""Image backbones for inference in Spark tasks: a stack of layers from a layer table, or any ONNX model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache
from typing import Protocol

import numpy as np

from pixelframe.kernels.layers import (
    Layer,
    Network,
    forward,
    global_average_pool,
    softmax,
)
from pixelframe.kernels.pixels import RESNET50_INPUT, InputSpec

FEATURE_MAP = "feature_map"
EMBEDDING = "embedding"
PROBABILITIES = "probabilities"
LOGITS = "logits"

_BLOCK_CHANNELS = 128


class Backbone(Protocol):
    """Model interface used by the inference operators. Implementations must be picklable."""

    spec: InputSpec

    def run(self, images: np.ndarray, outputs: Sequence[str]) -> list[np.ndarray]:
        """Return one float32 matrix per requested output for a batch of images prepared by ``spec.fit``."""

    def without_head(self) -> Backbone:
        """Return the smallest model that still produces feature maps and embeddings."""

    def split(self) -> tuple[Backbone, Network]:
        """Split into a model with a compact feature map and the pointwise layers that expand it to the full map."""


def infer_output_size(model: Backbone, output: str) -> int:
    """Infer the length of a model output by running the model on an all-zero image."""
    dummy_input = np.zeros((1, model.spec.height, model.spec.width, 3), np.uint8)
    return model.without_head().run(dummy_input, [output])[0].shape[1]


@dataclass(frozen=True, eq=False)
class LayerBackbone:
    """Convolutions over non-overlapping patches, optionally followed by a softmax head."""

    layers: Network
    spec: InputSpec = RESNET50_INPUT

    @property
    def trunk(self) -> Network:
        return [layer for layer in self.layers if layer.activation != "softmax"]

    def run(
        self, images: Iterable[np.ndarray], outputs: Sequence[str]
    ) -> list[np.ndarray]:
        """Run inference on a batch or any iterable of images, including single-channel greyscale images."""
        trunk = self._on_bytes[: len(self.trunk)]
        head = self._on_bytes[len(self.trunk) :]
        results = {FEATURE_MAP: [], EMBEDDING: []}
        # Process one image at a time to stay in the CPU cache and get bit-identical results at any batch position.
        for image in images:
            layers = self._trunk_on_grey if image.shape[2] == 1 else trunk
            if FEATURE_MAP in outputs:
                feature_map = forward(layers, image[None])
                results[EMBEDDING].append(global_average_pool(feature_map)[0])
                results[FEATURE_MAP].append(feature_map.ravel().astype(np.float32))
            else:
                results[EMBEDDING].append(
                    _compute_pooled_outputs(
                        layers[-1], forward(layers[:-1], image[None])
                    )
                )
        if PROBABILITIES in outputs:
            if not head:
                raise ValueError("The model has no softmax layer")
            results[PROBABILITIES] = forward(head, np.array(results[EMBEDDING]))
        return [np.asarray(results[name], np.float32) for name in outputs]

    def without_head(self) -> LayerBackbone:
        return replace(self, layers=self.trunk)

    def split(self) -> tuple[LayerBackbone, Network]:
        *stem, last = self.trunk
        if stem and last.kernel == 1 and len(last.bias) > len(last.weights):
            return replace(self, layers=stem), [last]
        return self.without_head(), []

    def rescaled(self, scales: tuple[float, float, float]) -> LayerBackbone:
        """Return an equivalent model with its first-layer weights adjusted for new input ``scales``."""
        first, *rest = self.layers
        ratios = np.tile(
            np.float32(self.spec.scales) / np.float32(scales), first.kernel**2
        )
        first = replace(first, weights=first.weights * ratios[:, None])
        return LayerBackbone([first, *rest], replace(self.spec, scales=scales))

    @cached_property
    def _on_bytes(self) -> Network:
        """The layers with input normalisation (means and scales) folded into the first layer.

        All run in double precision except the last convolution, which is the widest and whose errors average out.
        """
        first = self.layers[0].astype(np.float64)
        rest = [
            layer.astype(np.float32 if layer is self.trunk[-1] else np.float64)
            for layer in self.layers[1:]
        ]
        weights = first.weights * np.tile(self.spec.scales, first.kernel**2)[:, None]
        bias = first.bias - np.tile(self.spec.means, first.kernel**2) @ weights
        return [replace(first, weights=weights, bias=bias), *rest]

    @cached_property
    def _trunk_on_grey(self) -> Network:
        """The trunk for greyscale input. One channel represents three identical ones, so their weights are summed."""
        first, *rest = self._on_bytes[: len(self.trunk)]
        return [
            replace(
                first, weights=first.weights.reshape(first.kernel**2, 3, -1).sum(axis=1)
            ),
            *rest,
        ]


def _compute_pooled_outputs(layer: Layer, inputs: np.ndarray) -> np.ndarray:
    """Apply a convolution and global average pooling to one image. Used when the feature map is not needed."""
    patches = layer.gather(inputs).reshape(-1, len(layer.weights))
    ones = np.ones(len(patches), patches.dtype)
    blocks = np.column_stack([patches, ones]) @ _build_weight_blocks(layer)
    if layer.activation == "relu":
        np.maximum(blocks, np.zeros_like(blocks[0]), out=blocks)
    return (ones @ blocks).ravel() / len(patches)


@lru_cache(maxsize=2)
def _build_weight_blocks(layer: Layer) -> np.ndarray:
    """Append the bias row to the weights and split them into equal channel blocks that fit in the CPU cache."""
    n_blocks, remainder = divmod(len(layer.bias), _BLOCK_CHANNELS)
    return np.stack(
        np.hsplit(np.vstack([layer.weights, layer.bias]), 1 if remainder else n_blocks)
    )


@dataclass(frozen=True, eq=False)
class OnnxBackbone:
    """A serialized ONNX model with one float input and a dynamic batch size, such as a pretrained ResNet-50.

    ``output_names`` maps 'feature_map', 'embedding', 'probabilities' and 'logits' to graph output names, defaulting
    to the same names. A missing embedding is pooled from the feature map, and missing probabilities come from logits.
    """

    content: bytes = field(repr=False)
    spec: InputSpec = RESNET50_INPUT
    output_names: Mapping[str, str] = field(default_factory=dict)

    def run(self, images: np.ndarray, outputs: Sequence[str]) -> list[np.ndarray]:
        sources = [self._source(name) for name in outputs]
        input_feed = {
            self._session.get_inputs()[0].name: np.ascontiguousarray(
                self.spec.normalize(images)
            )
        }
        tensors = self._session.run(
            [self.output_names.get(source, source) for source in sources], input_feed
        )
        results = []
        for name, source, tensor in zip(outputs, sources, tensors):
            if source == FEATURE_MAP and self.spec.channels_first:
                tensor = np.moveaxis(tensor, 1, -1)
            if source != name:
                tensor = (
                    global_average_pool(tensor)
                    if name == EMBEDDING
                    else softmax(tensor.reshape(len(tensor), -1))
                )
            results.append(
                tensor.reshape(len(tensor), -1).astype(np.float32, copy=False)
            )
        return results

    def without_head(self) -> OnnxBackbone:
        return self

    def split(self) -> tuple[OnnxBackbone, Network]:
        return self, []

    def _source(self, output: str) -> str:
        available_outputs = {
            graph_output.name for graph_output in self._session.get_outputs()
        }
        for source in (
            output,
            {EMBEDDING: FEATURE_MAP, PROBABILITIES: LOGITS}.get(output),
        ):
            if self.output_names.get(source, source) in available_outputs:
                return source
        raise ValueError(
            f"None of the model's outputs {sorted(available_outputs)} is named as its {output}"
        )

    @cached_property
    def _session(self):
        """One single-threaded session per Python worker; Spark already runs a task on every core."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.content, options, providers=["CPUExecutionProvider"]
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.content, self.spec, self.output_names)
