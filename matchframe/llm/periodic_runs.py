"""Detect and collapse periodic repetitions in text, such as spam or the output of a looping generator.

Runs are found with a suffix automaton (:mod:`matchframe.llm.squares`). Every short n-gram of a run occurs
at least twice in its text, so the automaton restarts after each n-gram that occurs only once. This misses
no runs, keeps the automata small and leaves ordinary prose on the vectorized NumPy path.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from matchframe.llm.batches import (
    Words,
    coverage_mask,
    list_array,
    apply_text_kernel,
    struct_array,
)
from matchframe.llm.columns import expand_struct
from matchframe.llm.squares import maximal_runs

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RESULT_SCHEMA = """
    n_words bigint, n_dropped bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed_text string"""


def _recurring_ngram_size(min_words: int, min_repeats: int) -> int:
    """Return a size n such that every word n-gram in any run also occurs one period earlier or later."""
    periods = range(1, math.ceil(min_words / min_repeats) + 2)
    return min(
        max(min_words, min_repeats * period) - 2 * period + 1 for period in periods
    )


def _find_candidate_spans(
    word_ids: np.ndarray, row_indices: np.ndarray, width: int, min_words: int
) -> Iterator[list[int]]:
    """Yield the start and end of each span of at least ``min_words`` words whose n-grams all recur in their text.

    N-grams have ``width`` words and are compared by hash. A collision can only make a span longer.
    """
    starts = np.flatnonzero(
        row_indices[: max(len(word_ids) - width + 1, 0)] == row_indices[width - 1 :]
    )
    hashes = row_indices[starts].astype(np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + word_ids.view(np.uint64)[starts + offset]
    ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    recurring = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    boundaries = np.flatnonzero(
        np.diff(recurring + row_indices[recurring], prepend=-2, append=-2) != 1
    )
    spans = np.column_stack(
        [recurring[boundaries[:-1]], recurring[boundaries[1:] - 1] + width]
    )
    yield from spans[spans[:, 1] - spans[:, 0] >= min_words].tolist()


def _collapse_batch(rows: pa.RecordBatch, min_words: int, min_repeats: int) -> pa.Array:
    words = Words.of(rows["text"])
    (word_ids, _), row_indices = words.numbered(), words.owners
    detected_runs = [
        (span_start + start, period, length)
        for span_start, span_end in _find_candidate_spans(
            word_ids,
            row_indices,
            _recurring_ngram_size(min_words, min_repeats),
            min_words,
        )
        for start, length, period in maximal_runs(
            memoryview(word_ids[span_start:span_end])
        )
        if length >= max(min_words, min_repeats * period)
    ]
    start, period, length = np.array(sorted(detected_runs), np.int64).reshape(-1, 3).T
    runs = struct_array(
        start=start - words.first[row_indices[start]], length=length, period=period
    )
    drop_mask = coverage_mask(start + period, start + length, len(word_ids))
    retained_words = list_array(
        row_indices[~drop_mask], words.spelled().filter(~drop_mask), len(rows)
    )
    return struct_array(
        n_words=words.sizes,
        n_dropped=words.sums(drop_mask),
        runs=list_array(row_indices[start], runs, len(rows)),
        collapsed_text=pc.binary_join(retained_words, b" ").view(pa.string()),
    )


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add each text's ``runs``, and a ``collapsed_text`` that keeps only the first period of each run.

    A run is a periodic span of at least ``min_words`` words and ``min_repeats`` times its smallest period
    that cannot be extended in either direction. Runs may overlap; they are sorted by ``start``, a zero-based
    word index, and then by ``period``. Words are split on ASCII whitespace, compared exactly and joined with
    a single space. Also adds ``n_words`` and ``n_dropped``.

    Null and empty texts have no words and no runs. A text of n words takes O(n log n) time in the worst case.
    Rows are processed independently, without a shuffle, and other columns pass through.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period, so min_repeats must be at least 2")
    return expand_struct(
        docs,
        apply_text_kernel(
            partial(_collapse_batch, min_words=min_words, min_repeats=min_repeats),
            _RESULT_SCHEMA,
        ),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length/period ratio (compared exactly), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
