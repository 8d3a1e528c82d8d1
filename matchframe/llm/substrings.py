"""Exact substring deduplication: remove repeated passages from a corpus, keeping the first occurrence of each.

1. Narrow the search with anchors (minimizers). A window's anchor is its short n-gram with the lowest hash,
   so identical windows share an anchor and only about one position in seven is shuffled.
2. Group the windows around recurring anchors by hash to find an earlier source location for each repeat.
   For a long repeated passage, keep only enough windows to cover it as candidate phrases.
3. Extract the text of each candidate phrase from its source document.
4. For each shard of documents, compile the candidate phrases into Aho-Corasick automata and scan all of
   the shard's documents with them. Very long texts are scanned in segments.

Hashes only generate candidates: a word is removed only after an exact text match. All hashes are 64-bit,
and a collision may leave the words of one repeated window in the output.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from matchframe.llm.batches import (
    BATCH_BYTES,
    Words,
    by_bytes,
    coverage_mask,
    concat_texts,
    list_array,
    apply_text_kernel,
    concat_ranges,
    struct_array,
    text_bytes,
)
from matchframe.llm.columns import expand_struct
from matchframe.operators.skew import HotKeys
from matchframe.runtime import (
    drop_scratch_tables,
    shuffle_cleanup,
    materialize,
    measure,
    task_rows,
)

# Documents are ordered by id, with a text hash as the tie-breaker. A location adds the word index.
_DOCUMENT = ["doc", "tie"]
_PLACE = [*_DOCUMENT, "start"]
_SOURCE = ["source_doc", "source_tie", "source_start"]
_PLACE_TYPES = "doc bigint, tie int, start int"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An automaton uses about 80 bytes of memory per byte of phrase text.
_AUTOMATON_BYTES = 1 << 20
_STRETCH_WORDS = 1 << 19


def _word_hashes(words: Words) -> np.ndarray:
    ids, vocabulary = words.numbered()
    return np.fromiter(
        map(xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )[ids]


def _ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word n-gram at each position. Hashes that run past the end of a text are invalid."""
    hashes = word_hashes.copy()
    for shift in range(1, width):
        hashes *= _MULTIPLIER
        hashes[:-shift] += word_hashes[shift:]
    return hashes


def _window_start_mask(words: Words, window: int) -> np.ndarray:
    return (
        np.repeat(words.first[1:], words.sizes) - np.arange(len(words.starts)) >= window
    )


def _anchor_width(window: int) -> int:
    return max(1, 2 * window // 5)


def _distinct_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop consecutive duplicates from each batch of sorted documents, then split it by byte size."""
    for batch in batches:
        is_dup = pc.and_(
            *[pc.equal(batch[name][1:], batch[name][:-1]) for name in ("doc", "text")]
        )
        yield from by_bytes(
            batch.filter(np.append(True, np.invert(is_dup)))
            if is_dup.true_count
            else batch
        )


def _word_locations(
    rows: pa.RecordBatch, words: Words, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert batch-level word ``positions`` to (doc, tie, start) location columns."""
    row_indices = np.searchsorted(words.first, positions, side="right") - 1
    start = (positions - words.first[row_indices]).astype(np.int32)
    return {
        "doc": rows["doc"].to_numpy()[row_indices],
        "tie": rows["tie"].to_numpy()[row_indices],
        "start": start,
    }


def _salted_keys(
    hashes: np.ndarray, places: dict[str, np.ndarray], is_first: np.ndarray
) -> np.ndarray:
    """Build shuffle keys, salting each hash with its location except at its first occurrence in the batch.

    Later occurrences are already known to be repeats, and salting them keeps frequent hashes from causing skew.
    """
    salted = hashes
    for column in places.values():
        salted = (salted + column.astype(np.uint64) + 1) * _MULTIPLIER
    return np.where(is_first, hashes, salted).view(np.int64)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the n-grams with the minimum hash in any window, flagging those that repeat within the batch."""
    ngrams_per_window = window - _anchor_width(window) + 1
    for rows in _distinct_documents(batches):
        words = Words.of(rows["text"])
        hashes = _ngram_hashes(_word_hashes(words), _anchor_width(window))
        window_min = hashes.copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(window_min[:-shift], hashes[shift:], out=window_min[:-shift])
        window_min *= _window_start_mask(words, window)
        max_window_min = window_min.copy()
        for shift in range(1, ngrams_per_window):
            np.maximum(
                max_window_min[shift:], window_min[:-shift], out=max_window_min[shift:]
            )
        starts = np.flatnonzero(hashes == max_window_min)
        locations, (_, first, inverse, counts) = _word_locations(
            rows, words, starts
        ), np.unique_all(hashes[starts])
        keys = _salted_keys(hashes[starts], locations, starts[first[inverse]] == starts)
        yield pa.record_batch({"key": keys, **locations, "twice": counts[inverse] > 1})


def _candidate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that contain one of their document's recurring ``anchors``.

    ``setting`` is a context hash of the preceding and following words, or null at a text boundary. A window
    already seen in the batch is emitted only if it is needed as a phrase, paired with its source under a salted key.
    """
    for rows in _distinct_documents(batches):
        words = Words.of(rows["text"])
        word_hashes = _word_hashes(words)
        is_window_start = _window_start_mask(words, window)
        anchors = (
            np.repeat(words.first[:-1], rows["anchors"].value_lengths())
            + rows["anchors"].flatten().to_numpy()
        )
        anchors = anchors[anchors < len(word_hashes)]
        anchored = coverage_mask(
            np.maximum(anchors + _anchor_width(window) - window, 0),
            anchors + 1,
            len(word_hashes),
        )
        starts = np.flatnonzero(anchored & is_window_start)
        hashes = _ngram_hashes(word_hashes, window)[starts]
        locations = _word_locations(rows, words, starts)
        context = (
            word_hashes[starts - 1] * _MULTIPLIER
            + word_hashes.take(starts + window, mode="clip")
        ).view(np.int64)
        at_boundary = (locations["start"] == 0) | ~_window_start_mask(
            words, window + 1
        )[starts]
        _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        source = first[inverse]
        is_first = starts[source] == starts
        columns = {"key": _salted_keys(hashes, locations, is_first), **locations}
        candidates = pa.record_batch(
            {**columns, "setting": pa.array(context, mask=at_boundary | ~is_first)}
        )
        yield candidates.filter(is_first)

        inside_passage = (
            (context == context[source]) & ~at_boundary & ~at_boundary[source]
        )
        needed = np.flatnonzero(
            ~is_first & (~inside_passage | (locations["start"][source] % window == 0))
        )
        needed = needed[
            np.unique(
                words.owners[starts[needed]] << 32 | source[needed], return_index=True
            )[1]
        ]
        repeats = candidates.take(needed)
        yield from (
            repeats,
            candidates.take(source[needed]).set_column(0, "key", repeats["key"]),
        )


def _has_skew_risk(texts: DataFrame) -> bool:
    """Check whether a single key could exceed the per-task row limit, given at most one location per batch."""
    limit = task_rows(texts.sparkSession)
    return (
        texts.count() > limit
        and measure(texts, size="sum(length(text))")["size"] > limit * BATCH_BYTES
    )


@contextmanager
def _with_key_aggregate(
    places: DataFrame, summary: Column, crowded: bool
) -> Iterator[DataFrame]:
    """Yield ``places`` with a per-key aggregate column ``summary``, which may be null for keys that occur once.

    Set ``crowded`` if keys may be skewed. Rows are then pre-aggregated and hot keys use a salted join,
    so no single task has to hold all the rows for a key.
    """
    if not crowded:
        yield places.withColumn("summary", summary.over(Window.partitionBy("key")))
        return
    places = materialize(places)
    aggregates = places.groupBy("key").agg(
        count("*").alias("count"), summary.alias("summary")
    )
    recurring = materialize(aggregates.filter("count > 1").drop("count"))
    yield HotKeys.find(places, ["key"]).left_join(
        places, recurring, ["key"], deal_by="doc"
    )
    drop_scratch_tables(places, recurring)


def _recurring_anchors(texts: DataFrame, window: int, crowded: bool) -> DataFrame:
    """Collect each document's start positions of anchors that occur more than once in the corpus."""
    # Sort so that the batches, and therefore the keys, are deterministic across task retries.
    locations = texts.sortWithinPartitions(*_DOCUMENT).mapInArrow(
        partial(_extract_anchors, window=window),
        f"key bigint, {_PLACE_TYPES}, twice boolean",
    )
    with _with_key_aggregate(locations, count("*"), crowded) as with_counts:
        recurring = with_counts.filter("twice OR summary > 1").repartition(*_DOCUMENT)
        return materialize(
            recurring.groupBy(*_DOCUMENT).agg(collect_set("start").alias("anchors"))
        )


def _find_candidates(
    texts: DataFrame, anchors: DataFrame, window: int, crowded: bool
) -> DataFrame:
    """Pair each document with the source locations of phrases that together cover all its repeated windows.

    A window with the same context hash as its source lies inside a longer repeated passage. That passage is
    covered by its first and last windows, plus those whose source offset is a multiple of ``window``.
    """
    candidate_docs = texts.join(anchors, _DOCUMENT).sortWithinPartitions(*_DOCUMENT)
    schema = f"key bigint, {_PLACE_TYPES}, setting bigint"
    locations = candidate_docs.mapInArrow(
        partial(_candidate_windows, window=window), schema
    )
    with _with_key_aggregate(
        locations, F.min(struct(*_PLACE, "setting")), crowded
    ) as with_earliest:
        return materialize(
            with_earliest.withColumns(
                {f"source_{name}": col("summary")[name] for name in _PLACE}
            )
            .filter(col("summary").isNotNull() & (array(*_PLACE) != array(*_SOURCE)))
            .filter(
                f"nvl(setting <> summary.setting, true) OR source_start % {window} = 0"
            )
            .select(*_DOCUMENT, *_SOURCE)
            .distinct()
        )


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the windows at each text's ``wanted`` positions, with a space before and after every word."""
    for rows in chain.from_iterable(map(by_bytes, batches)):
        words = Words.of(rows["text"])
        joined_text, offsets = concat_texts(words.spelled(), b" ")
        row_indices = np.repeat(np.arange(len(rows)), rows["wanted"].value_lengths())
        starts = words.first[row_indices] + rows["wanted"].flatten().to_numpy()
        starts = starts[starts + window <= words.first[row_indices + 1]]
        bounds = zip(
            offsets[starts].tolist(), offsets[starts + window].tolist(), strict=True
        )
        phrases = pa.array(
            [b" " + joined_text[start:end] for start, end in bounds], pa.binary()
        )
        yield pa.record_batch(
            {**_word_locations(rows, words, starts), "phrase": phrases}
        )


def _lookup_source_ngrams(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Look up the ``phrase`` at each source location referenced by ``candidates``."""
    locations = (
        candidates.select(*_SOURCE).distinct().toDF(*_PLACE).repartition(*_DOCUMENT)
    )
    doc_starts = materialize(
        locations.groupBy(*_DOCUMENT).agg(collect_list("start").alias("wanted"))
    )
    extract = partial(_extract_ngrams, window=window)
    return (
        texts.join(doc_starts, _DOCUMENT)
        .mapInArrow(extract, f"{_PLACE_TYPES}, phrase binary")
        .toDF(*_SOURCE, "phrase")
    )


def _automata(
    phrases: pa.Array, numbers: np.ndarray
) -> Iterator[ahocorasick.Automaton]:
    """Build size-limited automata over the ``phrases`` at indices ``numbers``, mapping each phrase to its index."""
    for shard in by_bytes(
        pa.record_batch({"text": phrases.take(numbers), "number": numbers}),
        _AUTOMATON_BYTES,
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase, phrase_id in zip(
            shard["text"].to_pylist(), shard["number"].to_pylist(), strict=True
        ):
            automaton.add_word(phrase.decode("latin-1"), phrase_id)
        automaton.make_automaton()
        yield automaton


def _iter_search_segments(
    words: Words, phrases: pa.Array, window: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield overlapping word ranges, each with the first index of every distinct phrase that may occur in it."""
    n_words, (_, unique_ids) = len(words.starts), np.unique(
        phrases.dictionary_encode().indices, return_index=True
    )
    if n_words <= _STRETCH_WORDS or not len(unique_ids):
        yield 0, n_words, unique_ids
        return
    window_hashes = _ngram_hashes(_word_hashes(words), window)
    phrase_hashes = _ngram_hashes(
        _word_hashes(Words.of(phrases.take(unique_ids))), window
    )[::window]
    sorted_ids, phrase_hashes = unique_ids[np.argsort(phrase_hashes)], np.sort(
        phrase_hashes
    )
    for start in range(0, n_words, _STRETCH_WORDS):
        segment_hashes = np.unique(window_hashes[start : start + _STRETCH_WORDS])
        low, high = (
            np.searchsorted(phrase_hashes, segment_hashes, side)
            for side in ("left", "right")
        )
        yield start, min(start + _STRETCH_WORDS + window - 1, n_words), sorted_ids[
            concat_ranges(low, high - low)
        ]


def _remove_repeats(shard: pa.RecordBatch, window: int) -> pa.Array:
    words = Words.of(shard["text"])
    word_texts = words.spelled()
    is_window_start = _window_start_mask(words, window)
    joined_text, offsets = concat_texts(word_texts, b" ")
    phrases = pa.RecordBatch.from_struct_array(shard["phrases"].flatten())
    phrases = phrases.sort_by([(name, "ascending") for name in _SOURCE])
    source_doc, source_tie, source_start = (
        phrases[name].to_numpy() for name in _SOURCE
    )
    is_repeat = np.zeros(len(word_texts), bool)
    for segment_start, segment_end, phrase_ids in _iter_search_segments(
        words, phrases["phrase"], window
    ):
        segment = " " + joined_text[
            offsets[segment_start] : offsets[segment_end]
        ].decode("latin-1")
        for automaton in _automata(phrases["phrase"], phrase_ids):
            ends, matches = (
                np.fromiter(chain.from_iterable(automaton.iter(segment)), int)
                .reshape(-1, 2)
                .T
            )
            starts = np.searchsorted(offsets, offsets[segment_start] + ends) - window
            doc, tie, start = _word_locations(shard, words, starts).values()
            is_later = np.where(
                tie == source_tie[matches],
                start > source_start[matches],
                tie > source_tie[matches],
            )
            is_repeat[
                starts[
                    np.where(
                        doc == source_doc[matches], is_later, doc > source_doc[matches]
                    )
                ]
            ] = True
    repeat_starts = np.flatnonzero(is_repeat & is_window_start)
    is_removed = coverage_mask(repeat_starts, repeat_starts + window, len(word_texts))
    kept_words = list_array(
        words.owners[~is_removed], word_texts.filter(~is_removed), len(shard)
    )
    kept_text = pc.binary_join(kept_words, b" ").view(pa.string())
    return struct_array(
        n_words=words.sizes, n_removed=words.sums(is_removed), kept_text=kept_text
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    An earlier occurrence is one in a document with a smaller id, or at a smaller offset in the same document.
    Windows are matched against the original input. Words are split on ASCII whitespace and compared exactly.
    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces).
    Other columns pass through unchanged.

    Null and empty texts have no words. Null ids sort last. Different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and all receive the same result.
    Runtime is linear in text length. Given n windows, a repeat is missed with probability n / 2**64.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(np.iinfo(np.int64).max))
    keys = [doc_id.alias("doc"), F.hash(text_bytes()).alias("tie")]
    texts = docs.select(*keys, text_bytes().alias("text"))
    with shuffle_cleanup(docs.sparkSession):
        skew_risk = _has_skew_risk(texts)
        anchors = _recurring_anchors(texts, window, skew_risk)
        candidates = _find_candidates(texts, anchors, window, skew_risk)
        sources = materialize(
            _lookup_source_ngrams(texts, candidates, window).distinct()
        )
        hot_keys = HotKeys.find(candidates, _SOURCE) if skew_risk else HotKeys()
        with_phrases = hot_keys.left_join(
            candidates, sources, _SOURCE, deal_by="doc"
        ).filter("phrase IS NOT NULL")
        by_document = with_phrases.repartition(*_DOCUMENT).groupBy(*_DOCUMENT)
        phrases = materialize(
            by_document.agg(collect_list(struct(*_SOURCE, "phrase")).alias("phrases"))
        )
    drop_scratch_tables(anchors, candidates, sources)
    joined = docs.select(*keys, struct("*").alias("row")).join(
        phrases, _DOCUMENT, "left"
    )
    result = apply_text_kernel(
        partial(_remove_repeats, window=window),
        "n_words bigint, n_removed bigint, kept_text string",
        text=text_bytes("row.text"),
        **{name: col(name) for name in (*_DOCUMENT, "phrases")},
    )
    return expand_struct(joined, result, keep="row.*")
