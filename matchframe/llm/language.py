"""Language identification with support for multilingual documents.

Each language has a byte n-gram model of its words. A document is modelled as a mixture of languages,
with proportions estimated by expectation-maximisation (EM). Languages are added greedily while the
log-likelihood gain exceeds a penalty (after Lui, Lau and Baldwin, 2014).
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from matchframe.llm.batches import (
    Words,
    by_bytes,
    make_translation_table,
    concat_texts,
    list_array,
    sizes_to_offsets,
    apply_text_kernel,
    struct_array,
    text_bytes,
)
from matchframe.llm.columns import expand_struct

UNDETERMINED = "und"

_LETTERS_ONLY = make_translation_table(
    bytes(set(range(128)) - set(string.ascii_letters.encode())), lower_case=True
)
_ORDER = 4
_BUCKET_BITS = 18
# Smoothing pseudo-count given to the estimate from the next lower n-gram order.
_BACKOFF = 4.0
# Text in an unknown language is modelled as bytes drawn uniformly from an alphabet of this size.
_UNKNOWN_ALPHABET_SIZE = 64
# Floor on a word's likelihood relative to its best language, since names and loanwords occur in any language.
_MIN_LIKELIHOOD = 1e-4
# A document has converged when an EM iteration changes none of its proportions by more than this.
_EM_TOLERANCE = 1e-4
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and their hashed n-gram ``counts``, with one 1 MiB row per language."""

    languages: tuple[str, ...]
    counts: np.ndarray


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return word ids, word counts per text and the lowercase vocabulary, skipping words with no letters."""
    words = Words.of(texts, _LETTERS_ONLY)
    ids, vocabulary = words.numbered()
    vocabulary = vocabulary.cast(pa.string())
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_mask = has_letter[ids]
    lowercase_vocabulary = pc.utf8_lower(vocabulary.filter(has_letter)).cast(
        pa.binary()
    )
    return (
        (np.cumsum(has_letter) - 1)[ids[word_mask]],
        words.sums(word_mask),
        lowercase_vocabulary,
    )


def _ngram_buckets(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hash buckets of the n-grams ending at each byte or word terminator, and the word offsets."""
    data, offsets = concat_texts(vocabulary, b" ")
    last_bytes = np.frombuffer(data, np.uint8)
    ngrams = np.zeros(len(data), np.uint64)
    buckets = []
    for order in range(_ORDER):
        ngrams = np.roll(ngrams, 1)
        ngrams[offsets[:-1]] = 0
        ngrams = ngrams << 8 | last_bytes
        buckets.append(
            ((ngrams * _ORDER + order) * 0x9E3779B97F4A7C15 >> 64 - _BUCKET_BITS).view(
                np.int64
            )
        )
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for chunk in by_bytes(batch.filter(pc.equal(batch["language"], language))):
                ids, _, vocabulary = _tokenize_words(chunk["text"])
                buckets, offsets = _ngram_buckets(vocabulary)
                weights = np.repeat(
                    np.bincount(ids, minlength=len(vocabulary)), np.diff(offsets)
                )
                counts[language] += sum(
                    np.bincount(bucket_ids, weights, 1 << _BUCKET_BITS)
                    for bucket_ids in buckets
                )
    for language, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch(
            {
                "language": np.full(len(nonzero), language),
                "bucket": nonzero,
                "count": row[nonzero],
            }
        )


def fit_languages(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit n-gram counts on every ``text`` labelled with a ``lang``. Languages with no words are omitted.

    The model is broadcast to every executor, so more than ``max_languages`` labels raise a ValueError.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), text_bytes().alias("text")
    ).dropna()
    labels = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(f"lang has more than max_languages = {max_languages} values")
    label_index = array_position(lit(labels).cast("array<string>"), col("lang")) - 1
    totals = (
        labelled_df.select(label_index.alias("language"), "text")
        .mapInArrow(_count_ngrams, "language bigint, bucket bigint, count double")
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(labels), 1 << _BUCKET_BITS), np.float32)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    non_empty = np.flatnonzero(counts.any(axis=1))
    return LanguageModel(tuple(labels[index] for index in non_empty), counts[non_empty])


def _word_likelihoods(counts: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    """Return word likelihoods per language, relative to each word's maximum. The last row is the unknown language."""
    buckets, offsets = _ngram_buckets(vocabulary)
    starts = offsets[:-1]
    terminator_bucket = buckets[0][-1]
    log_probs = np.empty((len(counts) + 1, len(vocabulary)), np.float32)
    for language, table in enumerate(counts):
        probability = 1 / 256
        context_counts = table.sum(dtype=np.float64) / _ORDER
        for bucket_ids in buckets:
            observed = table[bucket_ids].astype(np.float64)
            probability = (
                np.minimum(observed, context_counts) + _BACKOFF * probability
            ) / (context_counts + _BACKOFF)
            context_counts = np.roll(observed, 1)
            context_counts[starts] = table[terminator_bucket]
        log_probs[language] = np.add.reduceat(np.log(probability), starts)
    log_probs[-1] = -np.diff(offsets) * np.log(_UNKNOWN_ALPHABET_SIZE)
    return np.maximum(np.exp(log_probs - log_probs.max(axis=0)), _MIN_LIKELIHOOD)


def _run_em(
    likelihoods: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate mixture ``weights`` (languages x documents) from ``likelihoods`` (languages x words) by EM.

    Returns the updated weights and each document's log-likelihood under them. Convergence is checked per document.
    """
    weights = weights / weights.sum(axis=0)
    active = np.arange(len(sizes))
    word_probs = likelihoods
    lengths = sizes
    while len(active):
        joint = np.repeat(weights[:, active], lengths, axis=1) * word_probs
        expected = np.add.reduceat(
            joint / joint.sum(axis=0), sizes_to_offsets(lengths)[:-1], axis=1
        )
        expected /= expected.sum(axis=0)
        unconverged = np.abs(expected - weights[:, active]).max(axis=0) > _EM_TOLERANCE
        weights[:, active] = expected
        if not unconverged.all():
            word_probs = word_probs.compress(np.repeat(unconverged, lengths), axis=1)
            active = active[unconverged]
            lengths = lengths[unconverged]
    marginal = (np.repeat(weights, sizes, axis=1) * likelihoods).sum(axis=0)
    return weights, np.add.reduceat(
        np.log(marginal), sizes_to_offsets(sizes)[:-1], dtype=np.float64
    )


def infer_mixtures(
    likelihoods: np.ndarray, ids: np.ndarray, sizes: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture weights and its monolingual log-likelihood for each language.

    ``likelihoods`` is languages x vocabulary. ``ids`` are the concatenated word ids of documents of positive ``sizes``.
    """
    starts = sizes_to_offsets(sizes)[:-1]
    mono_loglik = np.stack(
        [
            np.add.reduceat(row[ids], starts, dtype=np.float64)
            for row in np.log(likelihoods)
        ],
        axis=1,
    )
    soft_counts = np.stack(
        [
            np.add.reduceat(row[ids], starts)
            for row in likelihoods / likelihoods.sum(axis=0)
        ],
        axis=1,
    )
    ranked = np.argsort(-soft_counts, axis=1, kind="stable")
    active = np.arange(len(sizes))
    weights = np.zeros(soft_counts.shape)
    weights[active, ranked[:, 0]] = 1
    best = mono_loglik[active, ranked[:, 0]]
    for num_languages in range(2, len(likelihoods) + 1):
        candidates = ranked[active, :num_languages].T
        word_probs = likelihoods.take(
            np.repeat(candidates * likelihoods.shape[1], sizes, axis=1) + ids
        )
        candidate_weights, loglik = _run_em(
            word_probs, soft_counts[active, candidates], sizes
        )
        improved = loglik - best > penalty * np.log1p(sizes)
        weights[active[improved], candidates[:, improved]] = candidate_weights[
            :, improved
        ]
        if not improved.any():
            break
        active, best, ids, sizes = (
            active[improved],
            loglik[improved],
            ids[np.repeat(improved, sizes)],
            sizes[improved],
        )
    return weights, mono_loglik


def _identify_batch(
    texts: pa.Array, languages: tuple[str, ...], counts: np.ndarray, penalty: float
) -> pa.Array:
    ids, sizes, vocabulary = _tokenize_words(texts)
    labels = pa.array([*languages, UNDETERMINED])
    predicted = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    weights = np.zeros((len(texts), len(labels)))
    if len(ids) and languages:
        nonempty = np.flatnonzero(sizes)
        weights[nonempty], loglik = infer_mixtures(
            _word_likelihoods(counts, vocabulary), ids, sizes[nonempty], penalty
        )
        known = weights[nonempty, :-1]
        predicted[nonempty] = np.where(
            known.any(axis=1), known.argmax(axis=1), loglik[:, :-1].argmax(axis=1)
        )
        odds = np.exp(loglik - loglik.max(axis=1, keepdims=True))
        confidence = (odds * (weights[nonempty] > 0)).sum(axis=1) / odds.sum(axis=1)
        score[nonempty] = weights[nonempty, predicted[nonempty]] * confidence
    rows, lang_ids = np.nonzero(weights)
    lang_ids = lang_ids[np.lexsort((-weights[rows, lang_ids], rows))]
    mixture = list_array(
        rows,
        struct_array(lang=labels.take(lang_ids), share=weights[rows, lang_ids]),
        len(texts),
    )
    return struct_array(lang_pred=labels.take(predicted), score=score, mixture=mixture)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add each text's language ``mixture`` (by descending share), primary language ``lang_pred`` and ``score``.

    Each additional language must improve the log-likelihood by more than ``penalty * log(1 + words)``. Words
    that fit no trained language count towards ``und``. The score is the primary language's share, discounted
    when a language outside the mixture is about as likely, which can happen for very short texts.

    Null texts, texts with no letters, and all texts under an empty model get ``und``, score 0 and an
    empty mixture. Ties between languages are broken alphabetically. Rows are processed independently,
    without a shuffle, and other columns are preserved.
    """
    languages = model.languages
    counts = docs.sparkSession.sparkContext.broadcast(model.counts)
    return expand_struct(
        docs,
        apply_text_kernel(
            lambda batch: _identify_batch(
                batch["text"], languages, counts.value, penalty
            ),
            _RESULT_SCHEMA,
        ),
    )
