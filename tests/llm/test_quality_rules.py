import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from matchframe.llm import queries
from matchframe.llm.columns import text_or_empty, expand_struct
from matchframe.llm.quality_rules import evaluate_quality, text_statistics
from matchframe.llm.robust import NestedMcd, chi_squared_quantile
from matchframe.operators.skew import HotKeys
from matchframe.runtime import materialize
from tests.llm.plain_mcd import reference_distances
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_shuffle,
    collect_sorted_by_id,
    frame,
    generate_text,
    read_rows,
    words_of,
)


def plain_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def counted(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(["a", "b", "é#", " ", " ", "\n", "\r\n"], k=size))
        for size in range(150)
    ]
    # Use enough distinct trigrams to cause 32-bit hash collisions.
    texts += [*EDGE_CASE_TEXTS, " ".join(map(str, range(300_000)))]
    rows = collect_sorted_by_id(
        expand_struct(frame(spark, texts), text_statistics(text_or_empty())).drop(
            "text"
        )
    )
    assert list(map(counted, rows)) == list(map(plain_statistics, texts))


def test_chi_squared_quantiles_match_reference_values():
    quantiles = [
        chi_squared_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.975, 5), (0.999, 10)]
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 12.833, 29.588], abs=1e-3)


def test_mcd_is_robust_to_20_percent_clustered_outliers(spark, limit_tasks):
    limit_tasks(1000)
    rng = np.random.default_rng(7)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([5, -2], covariance, 4000)
    groups = {
        1: np.vstack((inliers, rng.normal([9, -6], 0.2, (1000, 2)))),
        2: np.ones((30, 2)),
    }
    rows = [
        ([group], x.tolist(), [0.01, 0.01], serial)
        for group in groups
        for serial, x in enumerate(groups[group])
    ]
    schema = (
        "groups array<long>, x array<double>, resolution array<double>, serial long"
    )
    points_df = materialize(spark.createDataFrame(rows, schema))
    contaminated_fit, constant_fit = sorted(
        NestedMcd(2).fit(points_df, 1, HotKeys.find(points_df, ["groups[0]"])).collect()
    )
    assert contaminated_fit.centre == pytest.approx([5, -2], abs=0.06)
    assert np.linalg.inv(
        np.reshape(contaminated_fit.precision, (2, 2))
    ) == pytest.approx(covariance, abs=0.08)
    assert (constant_fit.centre, constant_fit.precision) == (
        [1, 1],
        pytest.approx([1e4, 0, 0, 1e4]),
    )


def table(seed):
    return generate_text(seed, 100).replace(" ", " | ")


def run_quality_rules(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return collect_sorted_by_id(
        evaluate_quality(
            spark.createDataFrame(
                rows_with_ids, "doc_id long, text string, lang string, source string"
            )
        )
    )


def test_verdicts_match_numpy_reference_for_all_group_sizes(spark):
    rows = [(generate_text(seed, 100), "aa", None) for seed in range(100)]
    rows += [(table(seed), "aa", "tables") for seed in range(20)]
    rows += [(generate_text(1, 100), "aa", "rare"), (generate_text(1, 50), None, "aa")]
    bad_rows = [
        (table(1), "aa", None),
        (generate_text(1, 100).upper(), "aa", "tables"),
        (table(1), "aa", "rare"),
    ]
    bad_rows += [
        (table(1), None, None),
        (generate_text(1, 49), "aa", None),
        ("to and fro " * 30, "aa", None),
        (None, None, None),
    ]
    actual = run_quality_rules(spark, rows + bad_rows)
    verdicts = [(row.base_failed, row.kept) for row in actual]
    assert (
        verdicts
        == [(False, True)] * len(rows) + [(False, False)] * 4 + [(True, False)] * 3
    )
    expected = reference_distances(actual[:-3])
    assert [row.distance for row in actual] == [
        *map(pytest.approx, expected),
        None,
        None,
        None,
    ]
    assert [row.kept for row in actual[:-3]] == list(
        expected**2 <= chi_squared_quantile(1 - 1e-6, 6)
    )


@pytest.mark.parametrize("documents", [49, 50])
def test_verdicts_are_stable_when_group_size_changes_by_one(spark, documents):
    texts = [
        *map(table, range(5)),
        *[generate_text(seed, 100) for seed in range(5, documents)],
    ]
    kept_flags = [
        row.kept
        for row in run_quality_rules(spark, [(text, "aa", "web") for text in texts])
    ]
    assert kept_flags == [False] * 5 + [True] * (documents - 5)


def test_rejects_multivariate_outlier_with_typical_marginal_values(spark):
    def make_text(seed, word_length, num_capitalized):
        rng = random.Random(seed)
        words = [
            "".join(rng.choices("abcdefghijklmnop", k=int(word_length + rng.random())))
            for _ in range(400)
        ]
        return " ".join(
            word.title() if i < num_capitalized else word
            for i, word in enumerate(words)
        )

    # Word length correlates positively with the number of capitalized words; only the last text breaks the trend.
    texts = [
        *[make_text(seed, 4 + seed / 50, 40 + seed) for seed in range(200)],
        make_text(0, 5, 190),
    ]
    actual = run_quality_rules(spark, [(text, "aa", "web") for text in texts])
    assert [row.kept for row in actual] == [True] * 200 + [False]
    for values in (
        [row.word_chars for row in actual],
        [row.n_marked_words for row in actual],
    ):
        assert abs(values[-1] - np.mean(values)) < np.std(values)


def test_corpus_filter_keeps_good_documents_and_rejects_bad_ones(spark, medium_dir):
    assert_no_python_or_shuffle(
        queries.load(spark, medium_dir).select(text_statistics(col("text")))
    )
    rows = queries.quality_verdicts(spark, medium_dir).collect()
    assert {row.doc_id: counted(row) for row in rows} == {
        row["doc_id"]: plain_statistics(row["text"]) for row in read_rows(medium_dir)
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    ground_truth = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    scored_rows = [row for row in rows if not row.base_failed]
    bad_kept, good_kept = (
        [row.kept for row in scored_rows if ground_truth.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(good_kept) > 0.99 and np.mean(bad_kept) < 0.05
