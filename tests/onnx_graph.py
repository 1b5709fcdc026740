"""Writes a tiny ONNX encoder by hand (protobuf wire format), for tests only.

The graph is made up: logits are the attention-masked mean of a per-token
embedding table, ``logits[b] = sum_t mask[b,t] * E[ids[b,t]] / sum_t mask[b,t]``.
"""

from __future__ import annotations

import struct

import numpy as np


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(num: int, wire: int, payload: bytes) -> bytes:
    return _varint((num << 3) | wire) + payload


def _int(num: int, value: int) -> bytes:
    return _field(num, 0, _varint(value))


def _bytes(num: int, value: bytes) -> bytes:
    return _field(num, 2, _varint(len(value)) + value)


def _str(num: int, value: str) -> bytes:
    return _bytes(num, value.encode())


def _attr_int(name: str, value: int) -> bytes:
    return _str(1, name) + _int(20, 2) + _int(3, value)


def _attr_ints(name: str, values: list[int]) -> bytes:
    return _str(1, name) + _int(20, 7) + b"".join(_int(8, v) for v in values)


def _node(op: str, inputs: list[str], outputs: list[str], attrs: list[bytes] = ()) -> bytes:
    body = b"".join(_str(1, i) for i in inputs) + b"".join(_str(2, o) for o in outputs) + _str(4, op)
    body += b"".join(_bytes(5, a) for a in attrs)
    return body


def _value_info(name: str, elem_type: int, dims: list) -> bytes:
    shape = b"".join(_bytes(1, _int(1, d) if isinstance(d, int) else _str(2, d)) for d in dims)
    tensor = _int(1, elem_type) + _bytes(2, shape)
    return _str(1, name) + _bytes(2, _bytes(1, tensor))


def write_mean_embedding_model(path: str, embeddings: np.ndarray) -> None:
    vocab, k = embeddings.shape
    raw = struct.pack(f"<{vocab * k}f", *embeddings.astype(np.float32).ravel().tolist())
    init = _int(1, vocab) + _int(1, k) + _int(2, 1) + _str(8, "E") + _bytes(9, raw)
    nodes = [
        _node("Gather", ["E", "input_ids"], ["e"], [_attr_int("axis", 0)]),
        _node("Cast", ["attention_mask"], ["m"], [_attr_int("to", 1)]),
        _node("Unsqueeze", ["m"], ["m3"], [_attr_ints("axes", [2])]),
        _node("Mul", ["e", "m3"], ["em"]),
        _node("ReduceSum", ["em"], ["s"], [_attr_ints("axes", [1]), _attr_int("keepdims", 0)]),
        _node("ReduceSum", ["m3"], ["c"], [_attr_ints("axes", [1]), _attr_int("keepdims", 0)]),
        _node("Div", ["s", "c"], ["logits"]),
    ]
    graph = b"".join(_bytes(1, n) for n in nodes) + _str(2, "mean_embedding") + _bytes(5, init)
    graph += _bytes(11, _value_info("input_ids", 7, ["batch", "length"]))
    graph += _bytes(11, _value_info("attention_mask", 7, ["batch", "length"]))
    graph += _bytes(12, _value_info("logits", 1, ["batch", k]))
    model = _int(1, 6) + _str(2, "tests") + _bytes(7, graph) + _bytes(8, _str(1, "") + _int(2, 11))
    with open(path, "wb") as fh:
        fh.write(model)
