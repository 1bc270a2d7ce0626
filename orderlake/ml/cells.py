"""Serialize arrays and other Python objects as compressed values in a binary column."""

from __future__ import annotations

import pickle
from typing import Any

import pyarrow as pa


def serialize_cell(value: Any) -> bytes:
    return pa.compress(pickle.dumps(value), "zstd", asbytes=True)


def deserialize_cell(cell: bytes | pa.Buffer) -> Any:
    return pickle.loads(decompress_cell(cell))


def decompress_cell(cell: bytes | pa.Buffer) -> bytes:
    return pa.input_stream(pa.py_buffer(cell), compression="zstd").read()
