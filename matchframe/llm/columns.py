"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    floor,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_REGEX = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per element in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(df: DataFrame, struct_col: Column, keep: str = "*") -> DataFrame:
    """Select the ``keep`` columns followed by a struct's fields, which replace any columns of the same name.

    The struct is computed once per row, because the optimizer cannot inline a generator into downstream filters.
    """
    expanded_df = df.select(keep, inline(array(struct_col)))
    names = expanded_df.columns
    n_input_cols = len(df.select(keep).columns)
    indices = [
        index
        for index, name in enumerate(names)
        if index >= n_input_cols or name.lower() not in names[n_input_cols:]
    ]
    positional_df = expanded_df.toDF(*[f"_{index}" for index in range(len(names))])
    return positional_df.select(
        *[col(f"_{index}").alias(names[index]) for index in indices]
    )


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array, in blocks of sqrt(n) elements to avoid O(n^2) work."""

    def scan_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        blocks = transform(
            index_range(block_size),
            lambda index: F.slice(values, index * block_size + 1, block_size),
        )
        return let(
            transform(blocks, lambda block: total(block)),
            lambda block_sums: flatten(
                transform(
                    blocks,
                    lambda block, index: _continued(
                        total(F.slice(block_sums, 1, index)), block
                    ),
                )
            ),
        )

    return let(numbers, scan_blocks)


def _continued(offset: Column, block: Column) -> Column:
    return let(
        offset,
        lambda base: transform(
            block, lambda _, index: base + total(F.slice(block, 1, index + 1))
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each contiguous region of ``text`` covered by ``spans`` with ``replacement``.

    Spans have a ``start`` and an exclusive ``end`` in code points, and may overlap or be adjacent. Text
    without spans, including null text, is returned unchanged.
    """
    # Seeking to a code point scans the string from the start, so split the text into fixed-size pages first.
    page_size = 1024

    def slice_pages(pages: Column, start: Column, end: Column) -> Column:
        first, last = (
            floor(position / page_size).cast("int") for position in (start, end)
        )
        return substring(
            array_join(F.slice(pages, first + 1, last - first + 1), ""),
            start % page_size + 1,
            end - start,
        )

    def join_gaps(parts: Column) -> Column:
        # With starts and ends sorted independently, a gap runs from the n-th end to the next start, if that is later.
        gaps = transform(
            parts["ends"],
            lambda end, index: when(
                (end < parts["starts"][index]) | index.isin(lit(0), size(spans)),
                slice_pages(parts["pages"], end, parts["starts"][index]),
            ),
        )
        return array_join(gaps, replacement)

    parts = struct(
        regexp_extract_all(text, lit(f"(?s).{{1,{page_size}}}"), 0).alias("pages"),
        array_prepend(sort_array(spans["end"].cast("array<int>")), 0).alias("ends"),
        array_append(sort_array(spans["start"].cast("array<int>")), length(text)).alias(
            "starts"
        ),
    )
    return when(size(spans) > 0, let(parts, join_gaps)).otherwise(text)
