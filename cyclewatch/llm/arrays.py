"""Small numpy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def iter_run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal rows."""
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(*columns).tolist(), len(columns[0])])
    )


def find(sorted_array: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in a sorted array, and their positions in that array."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    matches = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return matches, positions[matches]


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each array segment as raw bytes, which Spark transfers far faster than lists of numbers."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a `to_binary` column into its flattened values and the number of values per row."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack numeric lists as the rows of a matrix, zero-padded to at least `min_width` columns."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `chunk_bytes` bytes each, to bound memory usage."""
    return iter_run_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )


def flat_map_batches(
    df: DataFrame, func: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch of the DataFrame and flatten the resulting batches."""
    return df.mapInArrow(
        lambda batches: chain.from_iterable(map(func, batches)), schema
    )
