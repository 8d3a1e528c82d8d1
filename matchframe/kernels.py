"""Helpers for the NumPy kernels that run on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of ``chunk_size`` rows; the last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows = 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        while buffered_rows >= chunk_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, chunk_size)
            buffer = table.slice(chunk_size).to_batches()
            buffered_rows = buffered_rows - chunk_size
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct integer key paired with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts)[1:], strict=True)


def column_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack numeric columns as the rows of a float64 matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in table.columns],
        dtype=np.float64,
    )


def to_fixed_size_vectors(matrix: np.ndarray) -> pa.Array:
    """Return the rows of a float64 matrix as fixed-size binary values, zero-copy if it is C-contiguous."""
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, data]
    )


def to_binary_vectors(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a float64 matrix as one binary value, which Spark copies as opaque bytes."""
    return to_fixed_size_vectors(matrix).cast(pa.binary())


def vectors_to_matrix(
    table: pa.Table | pa.RecordBatch, column: str = "vector"
) -> np.ndarray:
    """Decode a column of binary vectors into the rows of a matrix. The table must not be empty."""
    vectors = table[column]
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    byte_width = len(vectors[0].as_py())
    fixed = vectors.cast(pa.binary(byte_width))
    flat = np.frombuffer(
        fixed.buffers()[1],
        count=len(fixed) * byte_width // 8,
        offset=fixed.offset * byte_width,
    )
    return flat.reshape(len(fixed), -1)


def dictionary_encode_names(
    first: pa.ChunkedArray, second: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode two string columns, returning the shared dictionary and each column's indices."""
    encoded = pa.concat_arrays(first.chunks + second.chunks).dictionary_encode()
    return encoded.dictionary, *np.split(encoded.indices.to_numpy().astype(np.int64), 2)
