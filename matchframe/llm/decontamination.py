"""Detect benchmark contamination in training documents by n-gram overlap.

Each task splits its documents into shards of a few megabytes, builds an FM-index per shard and
searches it for the benchmark n-grams. The corpus is never shuffled, and words are matched exactly.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    sort_array,
    struct,
)

from matchframe.llm.batches import (
    BATCH_BYTES,
    Words,
    coverage_mask,
    make_translation_table,
    list_array,
    sizes_to_offsets,
    apply_text_kernel,
    concat_ranges,
    struct_array,
    text_bytes,
)
from matchframe.llm.columns import replace_spans, expand_struct
from matchframe.llm.fm_index import NO_SYMBOL, TEXT_END, FmIndex
from matchframe.runtime import drop_scratch_tables, materialize

# Words are sequences of ASCII letters, digits and any non-ASCII characters.
_WORD_TRANSLATION = make_translation_table(
    bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode())),
    lower_case=True,
)
_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, words: bigint>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, spans {_SPANS_SCHEMA}"
)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield at least one block of benchmark items, each with at most ``block_bytes`` of text or a single item."""
    block, size = [], 0
    for item in benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).toLocalIterator():
        if block and size + len(item.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 1
    yield block


def _pad_sequences(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Stack slices of ``symbols`` as the rows of a matrix, right-padded with NO_SYMBOL."""
    columns = np.arange(lengths.max(initial=1))
    return np.where(
        columns < lengths[:, None],
        symbols.take(starts[:, None] + columns, mode="clip"),
        NO_SYMBOL,
    )


def _build_benchmark_ngrams(items: list[Row], window: int) -> dict:
    """Return the distinct n-grams of ``items`` as slices of word ids, with an inverted index from n-gram to items."""
    words = Words.of(
        pa.array([item.text for item in items], pa.binary()), _WORD_TRANSLATION
    )
    word_ids, vocabulary = words.numbered()
    ngram_counts = np.where(words.sizes > 0, np.maximum(words.sizes - window + 1, 1), 0)
    item_indices = np.repeat(np.arange(len(items)), ngram_counts)
    starts = concat_ranges(words.first[:-1], ngram_counts)
    lengths = np.minimum(words.sizes, window)[item_indices]
    ngrams = _pad_sequences(word_ids.astype(np.int32), starts, lengths)
    _, unique_indices, ngram_ids = np.unique(
        ngrams, axis=0, return_index=True, return_inverse=True
    )
    int_arrays = {
        "words": word_ids,
        "starts": starts[unique_indices],
        "lengths": lengths[unique_indices],
        "holders": item_indices[np.argsort(ngram_ids)],
        "first_holder": sizes_to_offsets(np.bincount(ngram_ids)),
    }
    lookups = {
        "vocabulary": vocabulary,
        "item_ids": pa.array([item.item_id for item in items], pa.string()),
    }
    return lookups | {
        name: values.astype(np.int32) for name, values in int_arrays.items()
    }


def _find_occurrences(
    index: FmIndex, vocabulary: pa.Array, ngrams: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id and position of each match, skipping n-grams with words outside the shard's vocabulary."""
    symbols = (
        pc.index_in(ngrams["vocabulary"], vocabulary).fill_null(-1).to_numpy() + 1
    )[ngrams["words"]]
    oov_cumsum = sizes_to_offsets(symbols == 0)
    starts = ngrams["starts"]
    lengths = ngrams["lengths"]
    candidates = np.flatnonzero(oov_cumsum[starts] == oov_cumsum[starts + lengths])
    match_indices, positions = index.find(
        _pad_sequences(symbols, starts[candidates], lengths[candidates])
    )
    return candidates[match_indices], positions


def _get_matched_items(
    text_indices: np.ndarray, ngram_ids: np.ndarray, ngrams: dict
) -> pa.RecordBatch:
    """Return the distinct (``text`` index, ``item`` id) pairs, given the text index and n-gram id of each match."""
    text_indices, ngram_ids = np.divmod(
        np.unique(text_indices << 32 | ngram_ids), 1 << 32
    )
    offsets = ngrams["first_holder"][ngram_ids]
    item_counts = ngrams["first_holder"][ngram_ids + 1] - offsets
    item_indices = ngrams["holders"][concat_ranges(offsets, item_counts)]
    text_indices, item_indices = np.divmod(
        np.unique(np.repeat(text_indices, item_counts) << 32 | item_indices), 1 << 32
    )
    return pa.record_batch(
        {"text": text_indices, "item": ngrams["item_ids"].take(item_indices)}
    )


def _merge_hit_spans(words: Words, hit_mask: np.ndarray) -> pa.Array:
    """Merge consecutive matched positions into spans per text, with both word and code point offsets."""
    text_starts = words.first + np.arange(len(words.first))
    boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False))
    text_indices = np.searchsorted(text_starts, boundaries[::2], side="right") - 1
    first = boundaries[::2] - text_indices
    last = boundaries[1::2] - text_indices - 1
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )
    origin, start, end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (
            words.text_starts[text_indices],
            words.starts[first],
            words.ends[last],
        )
    )
    spans = struct_array(
        start=start - origin,
        end=end - origin,
        first_word=first - words.first[text_indices],
        words=last - first + 1,
    )
    return list_array(text_indices, spans, len(words.sizes))


def _search_shard(shard: pa.RecordBatch, blocks: Sequence[Broadcast]) -> pa.Array:
    """Search a shard for the n-grams in ``blocks``, merging matches with the ``spans`` from previous passes."""
    words = Words.of(shard["text"], _WORD_TRANSLATION)
    word_ids, vocabulary = words.numbered()
    # Each end-of-text marker also occupies a position in the index.
    index = FmIndex(np.insert(word_ids + 1, words.first[1:], TEXT_END))
    text_starts = words.first + np.arange(len(words.first))
    hit_mask = np.zeros(text_starts[-1], bool)
    prev_spans = shard["spans"].flatten()
    prev_starts = (
        np.repeat(text_starts[:-1], shard["spans"].value_lengths())
        + prev_spans.field("first_word").to_numpy()
    )
    hit_mask[concat_ranges(prev_starts, prev_spans.field("words").to_numpy())] = True

    match_batches = []
    for block in blocks:
        ngram_ids, starts = _find_occurrences(index, vocabulary, block.value)
        hit_mask |= coverage_mask(
            starts, starts + block.value["lengths"][ngram_ids], len(hit_mask)
        )
        match_batches.append(
            _get_matched_items(
                np.searchsorted(text_starts, starts, side="right") - 1,
                ngram_ids,
                block.value,
            )
        )
    pairs = pa.concat_batches(match_batches).sort_by("text")
    return struct_array(
        n_words=words.sizes,
        n_hit=np.diff(sizes_to_offsets(hit_mask)[text_starts]),
        items=list_array(pairs["text"].to_numpy(), pairs["item"], len(shard)),
        spans=_merge_hit_spans(words, hit_mask),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = 4 << 20,
    blocks_per_pass: int = 16,
) -> DataFrame:
    """Flag the words in each text that are part of a ``window``-word n-gram from a ``benchmark`` item.

    Shorter items are matched in full. Matching ignores ASCII case and punctuation. Adds ``n_words``,
    ``n_hit``, the sorted distinct ids of the matched ``items``, the merged ``spans`` to remove, and
    ``contaminated``, which is true if ``n_hit`` is positive and at least ``min_hit_percent`` of ``n_words``.

    Items are broadcast in blocks of ``block_bytes``, each using about four times that in worker memory. Each
    pass over the documents indexes every shard once, searches up to ``blocks_per_pass`` blocks, then releases them.

    Null and empty texts have no words, in either input. Items with a null id still match but are omitted
    from ``items``. Rows are evaluated independently, and other columns are preserved.
    """
    empty_result = struct(
        array().cast("array<string>").alias("items"),
        array().cast(_SPANS_SCHEMA).alias("spans"),
    )
    flagged_df = expand_struct(docs, empty_result)
    scratch_tables = []
    prev_blocks = ()
    ngram_blocks = (
        _build_benchmark_ngrams(items, window)
        for items in _blocks(benchmark, block_bytes)
    )
    for blocks in batched(
        map(docs.sparkSession.sparkContext.broadcast, ngram_blocks), blocks_per_pass
    ):
        if prev_blocks:
            flagged_df = materialize(flagged_df)
            drop_scratch_tables(*scratch_tables)
            scratch_tables = [flagged_df]
        for block in prev_blocks:
            block.destroy()
        prev_blocks = blocks
        result = apply_text_kernel(
            partial(_search_shard, blocks=blocks),
            _RESULT_SCHEMA,
            shard_bytes,
            spans=col("spans"),
        )
        all_items = sort_array(array_compact(array_union("items", result["items"])))
        contaminated = (result["n_hit"] > 0) & (
            100 * result["n_hit"] >= min_hit_percent * result["n_words"]
        )
        flagged_df = expand_struct(
            flagged_df,
            result.withField("items", all_items).withField(
                "contaminated", contaminated
            ),
        )
    return flagged_df


def decontaminate(flagged_df: DataFrame, cut_spans: bool = True) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, and optionally remove matched spans from the rest."""
    clean_df = flagged_df.filter("NOT contaminated")
    return (
        clean_df.withColumn("text", replace_spans(col("text"), col("spans")))
        if cut_spans
        else clean_df
    )
