"""Score document quality with a factorisation machine over word, structural and metadata features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    struct,
)
from pyspark.sql.types import NumericType
from xxhash import xxh32_intdigest

from matchframe.llm import factorisation
from matchframe.llm.batches import (
    WHITESPACE,
    Words,
    make_translation_table,
    concat_texts,
    apply_text_kernel,
)
from matchframe.llm.columns import expand_struct
from matchframe.llm.factorisation import FEATURES_TYPE, SparseRows
from matchframe.operators.sampling import bounded_sample
from matchframe.runtime import drop_scratch_tables, materialize_with_count

_LOWER_CASE_WORDS = make_translation_table(WHITESPACE, lower_case=True)
_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=@^~\\{}[]",
    "\n",
]
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
# Each statistic is interpolated between its two nearest knots, so its effect can be nonlinear.
_NUM_KNOTS = 12
_WORD_BITS = 16
_METADATA_BUCKETS = 1 << 12
# Feature index layout: words, metadata, knots, then the bias term.
_METADATA_OFFSET = 1 << _WORD_BITS
_KNOT_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
_BIAS_INDEX = _KNOT_OFFSET + _NUM_STATISTICS * _NUM_KNOTS


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine's ``weights``, about 280 kB per rank, and the ``metadata`` columns it reads."""

    weights: np.ndarray
    metadata: tuple[str, ...]


def _structural_statistics(
    texts: pa.Array,
    words: Words,
    buckets: np.ndarray,
    term_rows: np.ndarray,
    term_counts: np.ndarray,
) -> np.ndarray:
    """Compute statistics in [0, 1], one row per text: length, word length, diversity, repetition and byte classes.

    ``buckets`` holds every word's hash bucket. ``term_rows`` and ``term_counts`` hold the row index and
    frequency of each distinct (text, bucket) pair.
    """
    num_rows = len(texts)
    word_counts = np.maximum(words.sizes, 1)
    data, offsets = concat_texts(texts, b" ")
    byte_classes = np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
    byte_fractions = [
        np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == class_index + 1), offsets)
        )
        / np.diff(offsets)
        for class_index in range(len(_BYTE_CLASSES))
    ]
    row_indices = words.owners
    bigram_keys = (row_indices[1:] << _WORD_BITS | buckets[1:]) << _WORD_BITS | buckets[
        :-1
    ]
    bigrams = np.sort(bigram_keys[row_indices[1:] == row_indices[:-1]])
    repeated_bigrams = np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 2 * _WORD_BITS, minlength=num_rows
    )
    statistics = [
        1 - (1 + words.sizes) ** -0.125,
        1 - (1 + words.sums(words.ends - words.starts) / word_counts) ** -0.5,
        np.bincount(term_rows, minlength=num_rows) / word_counts,
        np.sqrt(np.bincount(term_rows, np.square(term_counts, dtype=float), num_rows))
        / word_counts,
        repeated_bigrams / word_counts,
        *np.sqrt(byte_fractions),
    ]
    return np.stack(statistics, axis=1)


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    words = Words.of(batch["text"], _LOWER_CASE_WORDS)
    word_ids, vocabulary = words.numbered()
    hashes = np.fromiter(
        map(xxh32_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.int64
    )
    buckets = (hashes % _METADATA_OFFSET)[word_ids]
    term_keys, term_counts = np.unique(
        words.owners << _WORD_BITS | buckets, return_counts=True
    )
    term_rows, word_features = np.divmod(term_keys, _METADATA_OFFSET)

    position = _structural_statistics(
        batch["text"], words, buckets, term_rows, term_counts
    ) * (_NUM_KNOTS - 1)
    lower_knot = np.minimum(position.astype(int), _NUM_KNOTS - 2)
    knot_features = _KNOT_OFFSET + _NUM_KNOTS * np.arange(_NUM_STATISTICS) + lower_knot
    flags = batch["flags"].flatten().to_numpy().reshape(len(batch), -1)
    extra_indices = np.hstack((flags, knot_features, knot_features + 1))
    extra_values = np.hstack(
        (np.ones(flags.shape), 1 + lower_knot - position, position - lower_knot)
    )

    terms_per_row = np.bincount(term_rows, minlength=len(batch))
    row_ends = np.repeat(np.cumsum(terms_per_row), extra_indices.shape[1])
    # Square roots of relative term frequencies give each text's word vector a unit L2 norm.
    values = np.insert(
        np.sqrt(term_counts / words.sizes[term_rows]), row_ends, extra_values.ravel()
    ).astype(np.float32)
    return SparseRows(
        terms_per_row + extra_indices.shape[1],
        np.insert(word_features, row_ends, extra_indices.ravel()),
        values,
    )


def _metadata_features(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Return the bias index and a hashed index per metadata column. Numbers are bucketed by sign and power of two."""
    indices = [lit(_BIAS_INDEX)]
    for field in docs.select(*metadata).schema:
        value = col(field.name)
        if isinstance(field.dataType, NumericType):
            value = signum(value) * floor(log2(1 + F.abs(value.cast("double"))))
        indices.append(
            _METADATA_OFFSET
            + pmod(F.hash(lit(field.name), value), lit(_METADATA_BUCKETS))
        )
    return array(*indices)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
    rank: int = 8,
    passes: int = 3,
) -> QualityModel:
    """Train a classifier on the text and ``metadata`` columns. ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1.

    At most ``max_examples`` labelled documents are sampled by a hash of their id; only their labels are
    broadcast. Null ids and labels are ignored, multiple labels for an id are averaged, and documents are
    deduplicated by id. With no training examples, every document scores 0.5.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels, num_labels = materialize_with_count(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample = bounded_sample(matched_labels, num_labels, max_examples, key="doc_id")
    labelled = docs.select(
        "doc_id", "text", _metadata_features(docs, metadata).alias("flags")
    ).join(broadcast(sample), "doc_id")
    features = apply_text_kernel(
        lambda batch: _extract_features(batch).to_arrow(),
        FEATURES_TYPE,
        flags=col("flags"),
    )
    with_features = labelled.select("lot", "label", features.alias("features"))
    examples, num_examples = materialize_with_count(
        with_features.groupBy("lot", "label").agg(F.min("features").alias("features"))
    )
    weights = factorisation.fit(examples, num_examples, _BIAS_INDEX + 1, rank, passes)
    drop_scratch_tables(matched_labels, examples)
    return QualityModel(weights, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, in time linear in its length.

    A null text is scored as an empty one, and null metadata is treated as a regular value. Rows are scored
    independently, without a shuffle, and other columns pass through.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(factorisation.predict(weights.value, _extract_features(batch)))

    return expand_struct(
        docs,
        struct(
            apply_text_kernel(
                score_batch, "double", flags=_metadata_features(docs, model.metadata)
            ).alias("score")
        ),
    )
