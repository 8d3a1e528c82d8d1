"""Helpers for Arrow text batches inside tasks: batching by byte size and splitting text into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

from matchframe.llm.columns import text_or_empty

BATCH_BYTES = 2 << 20
SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8, treating null as empty. Malformed bytes become U+FFFD."""
    return make_valid_utf8(text_or_empty(column)).cast("binary")


def by_bytes(
    rows: pa.RecordBatch, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split rows into batches with at most ``limit`` bytes of ``text``. An oversized text gets its own batch."""
    ends = np.cumsum(pc.binary_length(rows["text"]).to_numpy() + 1)
    start = 0
    while start < len(rows):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + limit, side="right"
                )
            ),
        )
        yield rows[start:stop]
        start = stop


def apply_text_kernel(
    kernel: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    limit: int = BATCH_BYTES,
    **extra_columns: Column
) -> Column:
    """Run ``kernel`` as an Arrow UDF on byte-limited batches of ``text`` and ``extra_columns``.

    The kernel must return one value per row.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                kernel, by_bytes(pa.RecordBatch.from_struct_array(batch), limit)
            )

    columns = {"text": text_bytes(), **extra_columns}
    return arrow_udf(apply, return_type)(
        struct(*[column.alias(name) for name, column in columns.items()])
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from field arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def list_array(row_indices: np.ndarray, values: pa.Array, rows: int) -> pa.ListArray:
    """Group ``values`` into ``rows`` lists by their ``row_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(rows + 1)).astype(np.int32), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive items to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate binary texts, each followed by ``terminator``, and return the data and byte offsets."""
    terminated = pc.binary_join_element_wise(texts, b"", terminator)
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def make_translation_table(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``data``, the concatenated normalized texts.
    The words of text ``n`` have indices from ``first[n]`` to ``first[n + 1]``, end exclusive.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, table: bytes = make_translation_table(WHITESPACE)
    ) -> "Words":
        """Split binary texts on the bytes that ``table`` maps to a space (see :func:`make_translation_table`)."""
        raw, text_starts = concat_texts(texts, b" ")
        data = raw.translate(table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.sizes)

    def spelled(self) -> pa.Array:
        """Return the words as a binary array."""
        return binary_array(
            self.data.translate(None, b" "), sizes_to_offsets(self.ends - self.starts)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the word ids and the vocabulary."""
        encoded = self.spelled().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean ``values`` for each text."""
        return np.diff(sizes_to_offsets(values)[self.first])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
