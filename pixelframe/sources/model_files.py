"""Read and write model files. Their size depends only on the model, and is checked before loading them for broadcast.

A *layer table* is Parquet with one row per layer: ``layer_name, layer_no, kernel, n_in, n_out, activation, weights,
bias``. ``kernel`` may be absent for dense networks; weights are flattened with the output index varying fastest.
"""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.kernels.backbones import Backbone, LayerBackbone, OnnxBackbone
from pixelframe.kernels.layers import Layer, Network
from pixelframe.kernels.pixels import RESNET50_INPUT, InputSpec
from pixelframe.runtime import check_model_size
from pixelframe.sources.folders import Folder


def read_model_bytes(path: str) -> bytes:
    folder, key = Folder.holding(path)
    check_model_size(folder.size(key) or 0, str(path))
    return folder.read(key)


def model_exists(path: str) -> bool:
    folder, key = Folder.holding(path)
    return folder.size(key) is not None


def read_backbone(
    path: str,
    spec: InputSpec = RESNET50_INPUT,
    output_names: Mapping[str, str] | None = None,
) -> Backbone:
    """Load an image backbone from an ``.onnx`` file or a layer table."""
    if str(path).endswith(".onnx"):
        return OnnxBackbone(read_model_bytes(path), spec, dict(output_names or {}))
    return LayerBackbone(read_layers(path), spec)


def read_backbone_from_table(
    files: DataFrame, file_name: str, spec: InputSpec = RESNET50_INPUT
) -> OnnxBackbone:
    """Load an ONNX backbone from a table of binary files ``(file_name, content)``."""
    matches = files.filter(
        (F.col("file_name") == file_name) & F.col("content").isNotNull()
    )
    n_bytes = matches.agg(F.max(F.length("content"))).first()[0]
    if n_bytes is None:
        raise FileNotFoundError(f"The table holds no model file {file_name!r}")
    check_model_size(n_bytes, file_name)
    return OnnxBackbone(bytes(matches.first().content), spec)


def read_layers(path: str) -> Network:
    """Load a layer table, which may be one Parquet file or a folder of them."""
    location = Folder.at(path)
    dataset = pq.ParquetDataset(location.locate(), filesystem=location.file_system)
    check_model_size(
        4 * sum(_count_values(fragment.metadata) for fragment in dataset.fragments),
        str(path),
    )
    rows = sorted(
        dataset.read().to_struct_array(), key=lambda row: row["layer_no"].as_py()
    )
    return [_to_layer(row) for row in rows]


def write_layers(network: Network, path: str) -> None:
    """Save a network as a single-file layer table with float32 parameters."""
    table = pa.table(
        {
            "layer_name": [layer.name for layer in network],
            "layer_no": pa.array(range(1, len(network) + 1), pa.int32()),
            "kernel": pa.array([layer.kernel for layer in network], pa.int32()),
            "n_in": pa.array(
                [len(layer.weights) // layer.kernel**2 for layer in network], pa.int32()
            ),
            "n_out": pa.array([len(layer.bias) for layer in network], pa.int32()),
            "activation": [layer.activation for layer in network],
            "weights": [layer.weights.astype(np.float32).ravel() for layer in network],
            "bias": [layer.bias.astype(np.float32) for layer in network],
        }
    )
    buffer = io.BytesIO()
    pq.write_table(table, buffer, use_dictionary=False)
    write_model_bytes(buffer.getvalue(), path)


def read_arrays(path: str) -> dict[str, object]:
    arrays = np.load(io.BytesIO(read_model_bytes(path)))
    return {
        name: array if array.ndim else array.item() for name, array in arrays.items()
    }


def write_arrays(arrays: Mapping[str, object], path: str) -> None:
    """Save named arrays and scalars as one ``.npz`` file."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    write_model_bytes(buffer.getvalue(), path)


def write_model_bytes(content: bytes, path: str) -> None:
    """Create or replace a file atomically, so that readers see either the old model or the new one."""
    folder, key = Folder.holding(path)
    folder.write(key, [content])


def _count_values(metadata: pq.FileMetaData) -> int:
    row_groups = map(metadata.row_group, range(metadata.num_row_groups))
    return sum(
        group.column(index).num_values
        for group in row_groups
        for index in range(group.num_columns)
    )


def _to_layer(row: pa.StructScalar) -> Layer:
    kernel = row["kernel"].as_py() if "kernel" in row else 1
    shape = (kernel * kernel * row["n_in"].as_py(), row["n_out"].as_py())
    weights = row["weights"].values.to_numpy().reshape(shape)
    bias = row["bias"].values.to_numpy()
    return Layer(
        row["layer_name"].as_py(), weights, bias, row["activation"].as_py(), kernel
    )
