"""Split large CSV files into record-aligned chunks, without any task scanning a file from the start.

In a correctly quoted file, a line feed ends a record if an even number of quotes precedes it. Tasks count
the quotes in fixed-size byte blocks and emit the first candidate record boundary for both even and odd
quote parity. A running sum over the file's blocks then selects the correct candidate (Ge et al.,
"Speculative distributed CSV data parsing for big data analytics", 2019). Only this metadata is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matchframe.sources.manifest import FileManifest, Store, dealt_for_reading

# Column holding the number of lines that precede a chunk in its file; null for unsplit files.
LINES_BEFORE = "lines_before"
PIECE_BYTES = 8 << 20
# A record must fit in one task. If none ends within this limit, assume an unbalanced quote and split at any line feed.
MAX_PIECE_BYTES = 64 << 20

_QUOTE, _LINE_FEED = b'"\n'
_ENDS = pa.list_(pa.struct({"offset": pa.int64(), "lines": pa.int64()}))
_FIGURES = (
    "quotes bigint, lines bigint, ends array<struct<offset: bigint, lines: bigint>>"
)
_FILE = ("path", "modificationTime", "length")


def _read_byte_ranges(
    batches: Iterator[pa.RecordBatch], store: Store
) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Yield each row with the bytes of its file in the range ``[start, stop)``."""
    filesystem, root = store.open()
    for batch in batches:
        for row_index, row in enumerate(
            batch.select(["path", "start", "stop"]).to_pylist()
        ):
            with filesystem.open_input_file(root + store.inner(row["path"])) as file:
                yield batch.slice(row_index, 1), file.read_at(
                    row["stop"] - row["start"], row["start"]
                )


def _count(batches: Iterator[pa.RecordBatch], store: Store) -> Iterator[pa.RecordBatch]:
    """Append each block's ``quotes`` and ``lines`` counts, and ``ends``: its first line end for each quote parity."""
    for block, content in _read_byte_ranges(batches, store):
        data = np.frombuffer(content, np.uint8)
        start = block["start"][0].as_py()
        quote_offsets = np.flatnonzero(data == _QUOTE)
        newline_offsets = np.flatnonzero(data == _LINE_FEED)
        boundaries = [None, None]
        for parity, line_index in zip(
            *np.unique(
                np.searchsorted(quote_offsets, newline_offsets) % 2, return_index=True
            ),
            strict=True,
        ):
            boundaries[parity] = {
                "offset": start + newline_offsets[line_index] + 1,
                "lines": line_index + 1,
            }
        block_stats = block.append_column(
            "quotes", pa.array([len(quote_offsets)])
        ).append_column("lines", pa.array([len(newline_offsets)]))
        yield block_stats.append_column("ends", pa.array([boundaries], _ENDS))


def _read_chunk_batches(
    batches: Iterator[pa.RecordBatch], store: Store
) -> Iterator[pa.RecordBatch]:
    for chunk, content in _read_byte_ranges(batches, store):
        yield chunk.append_column("content", pa.array([content], pa.binary()))


def _compute_chunk_bounds(blocks: DataFrame) -> DataFrame:
    """Compute ``start``, ``stop`` and LINES_BEFORE for each chunk from the block statistics."""
    preceding_window, following_window = (
        f"OVER (PARTITION BY path ORDER BY start {direction})"
        for direction in ("ASC", "DESC")
    )
    file_start = "named_struct('offset', 0L, 'lines', 0L)"
    boundary_gap_bytes = f"nvl(min(record_end.offset) {following_window}, length) - max(record_end.offset) {preceding_window}"
    return (
        blocks.selectExpr(
            "*",
            f"sum(lines) {preceding_window} - lines AS earlier_lines",
            f"IF(start = 0, {file_start}, ends[int((sum(quotes) {preceding_window} - quotes) % 2)]) AS record_end",
        )
        .selectExpr(
            "*",
            f"IF({boundary_gap_bytes} > {MAX_PIECE_BYTES}, array_min(ends), record_end) AS cut",
        )
        .filter("cut.offset < length")
        .selectExpr(
            *_FILE,
            "cut.offset AS start",
            f"earlier_lines + cut.lines AS {LINES_BEFORE}",
        )
        .selectExpr("*", f"nvl(lead(start) {preceding_window}, length) AS stop")
    )


def _split_into_chunks(large: FileManifest) -> DataFrame:
    block_starts = f"explode(sequence(0L, length - 1, {PIECE_BYTES})) AS start"
    blocks = large.files.selectExpr(*_FILE, block_starts).selectExpr(
        "*", f"least(start + {PIECE_BYTES}, length) AS stop"
    )
    repartition = partial(
        dealt_for_reading,
        count=large.count + large.size // PIECE_BYTES,
        size=large.size,
    )
    block_stats = repartition(blocks).mapInArrow(
        partial(_count, store=large.store), f"{blocks.schema.toDDL()}, {_FIGURES}"
    )
    chunk_bounds = _compute_chunk_bounds(block_stats)
    chunks = repartition(chunk_bounds).mapInArrow(
        partial(_read_chunk_batches, store=large.store),
        f"{chunk_bounds.schema.toDDL()}, content binary",
    )
    return chunks.drop("start", "stop")


def read_in_chunks(manifest: FileManifest) -> DataFrame:
    """Read files as binary ``content`` with LINES_BEFORE, splitting those above PIECE_BYTES into multiple rows.

    Concatenating the chunks in LINES_BEFORE order reproduces the file, and all but the last end in a line feed.
    All chunks are correctly quoted if and only if the file is and its records fit in MAX_PIECE_BYTES minus one block.
    """
    small, large = manifest.split_by_length(PIECE_BYTES)
    whole_files = small.with_contents().withColumn(
        LINES_BEFORE, lit(None).cast("bigint")
    )
    return (
        whole_files.unionByName(_split_into_chunks(large))
        if large.count
        else whole_files
    )
