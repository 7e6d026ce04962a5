"""Export a small LayerBackbone to ONNX for tests that need a model file."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pixelframe.kernels.backbones import EMBEDDING, FEATURE_MAP, LOGITS, LayerBackbone
from pixelframe.sources.model_files import write_model_bytes

# Message field numbers and enum values from the public ONNX protobuf schema.
_PROTO_FIELD_NUMBERS = {
    "model": {"ir_version": 1, "graph": 7, "opset_import": 8},
    "opset": {"version": 2},
    "graph": {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12},
    "node": {"input": 1, "output": 2, "op_type": 4, "attribute": 5},
    "attribute": {"name": 1, "ints": 8, "type": 20},
    "tensor": {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9},
    "value": {"name": 1, "type": 2},
    "type": {"tensor_type": 1},
    "tensor_type": {"elem_type": 1},
}
_FLOAT, _INTS = 1, 7
_IR_VERSION, _OPSET = 8, 13


def write_onnx(model: LayerBackbone, path: str) -> None:
    """Write an ONNX graph mapping normalised NCHW 'images' to 'feature_map', 'embedding' and optional head 'logits'."""
    nodes, initializers, input_name = [], [], "images"
    for layer in model.trunk:
        filters = layer.weights.reshape(
            layer.kernel, layer.kernel, -1, len(layer.bias)
        ).transpose(3, 2, 0, 1)
        weights_name, bias_name, conv_output = (
            f"{layer.name}.{suffix}" for suffix in ("weights", "bias", "sums")
        )
        strides = _encode_message(
            "attribute", name="strides", ints=[layer.kernel] * 2, type=_INTS
        )
        initializers += [
            _encode_tensor(weights_name, filters),
            _encode_tensor(bias_name, layer.bias),
        ]
        nodes.append(
            _encode_node(
                "Conv", [input_name, weights_name, bias_name], conv_output, strides
            )
        )
        input_name = f"{layer.name}.output"
        nodes.append(
            _encode_node(
                "Relu" if layer.activation == "relu" else "Identity",
                [conv_output],
                input_name,
            )
        )
    nodes += [
        _encode_node("Identity", [input_name], FEATURE_MAP),
        _encode_node("GlobalAveragePool", [input_name], "pooled"),
        _encode_node("Flatten", ["pooled"], EMBEDDING),
    ]
    outputs = [FEATURE_MAP, EMBEDDING]
    for head in model.layers[len(model.trunk) :]:
        initializers += [
            _encode_tensor("head.weights", head.weights),
            _encode_tensor("head.bias", head.bias),
        ]
        nodes.append(
            _encode_node("Gemm", [EMBEDDING, "head.weights", "head.bias"], LOGITS)
        )
        outputs.append(LOGITS)
    graph_io = {
        "input": _encode_value_info("images"),
        "output": [_encode_value_info(name) for name in outputs],
    }
    graph = _encode_message(
        "graph", name="backbone", node=nodes, initializer=initializers, **graph_io
    )
    opset = _encode_message("opset", version=_OPSET)
    write_model_bytes(
        _encode_message(
            "model", ir_version=_IR_VERSION, graph=graph, opset_import=opset
        ),
        path,
    )


def _encode_node(
    op_type: str, inputs: Sequence[str], output: str, *attributes: bytes
) -> bytes:
    return _encode_message(
        "node",
        input=list(inputs),
        output=output,
        op_type=op_type,
        attribute=list(attributes),
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    raw_data = values.astype("<f4").tobytes()
    return _encode_message(
        "tensor",
        dims=list(values.shape),
        data_type=_FLOAT,
        name=name,
        raw_data=raw_data,
    )


def _encode_value_info(name: str) -> bytes:
    return _encode_message(
        "value",
        name=name,
        type=_encode_message(
            "type", tensor_type=_encode_message("tensor_type", elem_type=_FLOAT)
        ),
    )


def _encode_message(kind: str, **fields: object) -> bytes:
    """Encode a message in protobuf wire format. Fields may be integers, strings, bytes or lists of these."""
    parts = []
    for name, values in fields.items():
        tag = _PROTO_FIELD_NUMBERS[kind][name] << 3
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += [_encode_varint(tag), _encode_varint(value)]
            else:
                payload = value.encode() if isinstance(value, str) else value
                parts += [
                    _encode_varint(tag | 2),
                    _encode_varint(len(payload)),
                    payload,
                ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
