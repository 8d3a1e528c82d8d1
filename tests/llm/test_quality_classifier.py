import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr
from xxhash import xxh32_intdigest

from matchframe.llm import factorisation, quality_classifier, queries
from matchframe.llm.factorisation import SparseRows, loss_gradient, predict
from matchframe.llm.quality_classifier import QualityModel, fit_quality, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support.compare import assert_same_rows

MODEL = np.random.default_rng(1).normal(0, 0.5, (4, 6))
ROWS = SparseRows(
    np.array([3, 1, 4]),
    np.array([0, 2, 5, 1, 0, 1, 2, 3]),
    np.array([1, 0.5, 2, 1, 0.3, 1, 1, 0.7]),
)


def test_linear_time_prediction_matches_pairwise_sum():
    logits = []
    for entry_indices in np.split(np.arange(8), np.cumsum(ROWS.sizes)[:-1]):
        terms = [MODEL[:, ROWS.index[i]] * ROWS.value[i] for i in entry_indices]
        logits.append(
            sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    assert predict(MODEL, ROWS) == pytest.approx(1 / (1 + np.exp(-np.array(logits))))


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def log_loss(model):
        return -np.log(np.abs(1 - labels - predict(model, ROWS))).sum()

    active_features, gradient = loss_gradient(MODEL, ROWS, labels)
    steps = 1e-6 * np.eye(MODEL.size).reshape(-1, *MODEL.shape)
    numerical_gradient = np.reshape(
        [(log_loss(MODEL + step) - log_loss(MODEL - step)) / 2e-6 for step in steps],
        MODEL.shape,
    )
    assert gradient == pytest.approx(numerical_gradient[:, active_features], abs=1e-5)


def plain_features(text):
    text_bytes = (text or "").encode()
    words = text_bytes.lower().split()
    buckets = [xxh32_intdigest(word) % 2**16 for word in words]
    n_words = max(len(words), 1)
    counts = Counter(buckets)
    bigrams = list(pairwise(buckets))
    statistics = [
        1 - (1 + len(words)) ** -0.125,
        1 - (1 + sum(map(len, words)) / n_words) ** -0.5,
        len(counts) / n_words,
        np.linalg.norm(list(counts.values())) / n_words,
        (len(bigrams) - len(set(bigrams))) / n_words,
        *[
            (sum(map(text_bytes.count, byte_class.encode())) / (len(text_bytes) + 1))
            ** 0.5
            for byte_class in quality_classifier._BYTE_CLASSES
        ],
    ]
    hat_basis_values = [
        max(1 - abs(11 * statistic - knot), 0)
        for statistic in statistics
        for knot in range(12)
    ]
    structural_features = dict(
        enumerate([*hat_basis_values, 1], start=quality_classifier._KNOT_OFFSET)
    )
    return {
        bucket: (count / n_words) ** 0.5 for bucket, count in counts.items()
    } | structural_features


def test_scores_match_pairwise_sum_over_reference_features(spark):
    weights = np.random.default_rng(2).normal(
        0, 0.2, (4, quality_classifier._BIAS_INDEX + 1)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300).title(),
        "a " * 70_000,
        "a " * 700_000,
    ]
    logits = []
    for features in map(plain_features, texts):
        terms = [
            weights[:, index] * value for index, value in features.items() if value
        ]
        logits.append(
            sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_quality(frame(spark, texts), QualityModel(weights, ()))
        )
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-np.array(logits))), abs=1e-6)
    assert abs(scores[-1] - scores[-2]) > 1e-3


def test_learns_word_metadata_interaction(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, rng.choice(["left", "rite"]), rng.choice(["web", None]))
        for doc_id in range(400)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, origin string")
    docs_df = docs_df.withColumn(
        "quality", expr("int((text = 'left') = (origin IS NULL))")
    )
    model = fit_quality(docs_df, docs_df.filter("doc_id < 300"), metadata=["origin"])
    assert all(
        round(row.score) == row.quality
        for row in score_quality(docs_df.filter("doc_id >= 300"), model).collect()
    )


def test_classifies_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_dir, tmp_path
):
    documents = [
        (row["doc_id"], row["text"], "other", None, row["n_chars"])
        for row in read_rows(small_dir)
    ]
    labels = [
        (row["doc_id"], row["quality"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1))
        for row in read_rows(small_dir, "labels")
    ]
    modified_dir = write_corpus(tmp_path, documents[::-1], labels=labels)
    assert_same_rows(
        queries.quality_scores(spark, modified_dir),
        queries.quality_scores(spark, small_dir),
    )


def test_sample_size_is_capped_and_shards_are_independent_of_partitioning(
    spark, monkeypatch
):
    sample_sizes, original_fit = [], factorisation.fit
    monkeypatch.setattr(factorisation, "_SHARD_ROWS", 16)
    monkeypatch.setattr(
        factorisation,
        "fit",
        lambda *args: sample_sizes.append(args[1]) or original_fit(*args),
    )
    texts = [generate_text(i, 40) if i % 2 else "BUY!! " * i for i in range(100)]
    labels_df = spark.range(-50, 100).selectExpr(
        "id AS doc_id", "abs(id % 2) AS quality"
    )
    first_model, second_model = (
        fit_quality(
            frame(spark, texts, n_partitions), labels_df, max_examples=48, passes=2
        )
        for n_partitions in (1, 5)
    )
    assert sample_sizes == [48, 48]
    np.testing.assert_allclose(first_model.weights, second_model.weights, atol=1e-6)


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs_df = frame(spark, [*EDGE_CASE_TEXTS, generate_text(1, 200_000)])
    labels_df = spark.createDataFrame(
        [(None, 1), (1, None)], "doc_id long, quality int"
    )
    assert {
        row.score
        for row in collect_sorted_by_id(
            score_quality(docs_df, fit_quality(docs_df, labels_df))
        )
    } == {0.5}
