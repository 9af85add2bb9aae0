"""Minimal runnable ONNX models and their tokenizer, with a synthetic vocabulary and weights."""

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

VOCABULARY = ("[PAD]", "[UNK]", "refund", "card")
_FLOAT, _INT64 = 1, 7


def write_encoder(model_dir):
    """Write a model that one-hot encodes each token by its index in ``VOCABULARY``."""
    return _write(
        model_dir,
        np.eye(len(VOCABULARY)),
        [_encode_node("Gather", ["weights", "input_ids"], "output")],
    )


def write_cross_encoder(model_dir):
    """Write a model that scores a window by counting the 'refund' tokens in its passage segment."""
    cast_attr = _encode_message({1: "to", 3: _FLOAT, 20: 2})
    token_axis_attr = _encode_message({1: "axes", 8: 1, 20: 7})
    nodes = [
        _encode_node("Gather", ["weights", "input_ids"], "hits"),
        _encode_node("Cast", ["token_type_ids"], "in_passage", cast_attr),
        _encode_node("Mul", ["hits", "in_passage"], "counted"),
        _encode_node("ReduceSum", ["counted"], "output", token_axis_attr),
    ]
    return _write(model_dir, np.array(VOCABULARY) == "refund", nodes)


def _write(model_dir, weights, nodes):
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(VOCABULARY)}, "[UNK]"
        )
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.WhitespaceSplit(),
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    tensor = _encode_message(
        {
            1: list(weights.shape),
            2: _FLOAT,
            8: "weights",
            9: weights.astype("<f4").tobytes(),
        }
    )
    inputs = [
        _encode_value_info("input_ids", _INT64),
        _encode_value_info("token_type_ids", _INT64),
    ]
    graph = _encode_message(
        {
            1: nodes,
            2: "tiny",
            5: tensor,
            11: inputs,
            12: _encode_value_info("output", _FLOAT),
        }
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message({1: 7, 7: graph, 8: _encode_message({2: 11})})
    )
    return str(model_dir / "model.onnx")


def _encode_node(op_type, inputs, output, *attributes):
    return _encode_message({1: inputs, 2: output, 4: op_type, 5: list(attributes)})


def _encode_value_info(name, element_type):
    return _encode_message(
        {1: name, 2: _encode_message({1: _encode_message({1: element_type})})}
    )


def _encode_message(fields):
    """Serialize a protobuf message from values keyed by their ``onnx.proto`` field numbers."""
    encoded = b""
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            else:
                payload = value.encode() if isinstance(value, str) else value
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(payload))
                    + payload
                )
    return encoded


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
