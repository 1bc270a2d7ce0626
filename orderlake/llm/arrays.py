"""NumPy views of Arrow columns and array utilities shared by the operators.

Variable-length values are stored as a flat array plus ``offsets``: value ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and their offsets."""
    large_values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``flat`` at ``offsets``. Elements may be wider than one byte."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``flat`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and their offsets."""
    strings = texts.to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element of the flat array within its parent value."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, assigned in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
