import re
import zlib
from collections import Counter

import numpy as np
import pytest

from matchframe.llm import queries
from matchframe.llm.language import fit_languages, identify_languages, infer_mixtures
from tests.llm.support import (
    SYLLABLES,
    collect_sorted_by_id,
    frame,
    generate_text,
    read_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled", None)]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training)


def test_fit_skips_labels_without_words(model):
    assert model.languages == ("aa", "bb", "cc")


def test_fit_rejects_too_many_labels(training):
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(training, max_languages=2)


def test_recovers_language_proportions_in_mixed_texts(spark, model):
    cases = [
        {"aa": 300},
        {"bb": 210, "aa": 90},
        {"cc": 150, "bb": 90, "aa": 60},
        {"cc": 200_000},
    ]
    texts = [
        " ".join(
            generate_text(99, n_words, lang) for lang, n_words in word_counts.items()
        ).upper()
        for word_counts in cases
    ]
    for row, word_counts in zip(
        collect_sorted_by_id(identify_languages(frame(spark, texts), model)),
        cases,
        strict=True,
    ):
        assert [component.lang for component in row.mixture] == list(word_counts)
        shares = [
            n_words / sum(word_counts.values()) for n_words in word_counts.values()
        ]
        assert [component.share for component in row.mixture] == pytest.approx(
            shares, abs=0.01
        )
        assert (row.lang_pred, row.score) == (
            row.mixture[0].lang,
            pytest.approx(shares[0], abs=0.01),
        )


def test_penalty_controls_whether_loanword_adds_mixture_component(spark, model):
    docs_df = frame(spark, [generate_text(99, 300) + " verlichung"])
    assert [
        len(identify_languages(docs_df, model, penalty).first().mixture)
        for penalty in (2.0, 0.1)
    ] == [1, 2]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    *non_alphabetic_rows, unknown_script_row = collect_sorted_by_id(
        identify_languages(
            frame(spark, [None, "", "12 + 3 — 😀 ¿", "漢字が続く 文章"]), model
        )
    )
    assert [(row.lang_pred, row.score, row.mixture) for row in non_alphabetic_rows] == [
        ("und", 0, [])
    ] * 3
    assert unknown_script_row.lang_pred in model.languages
    assert (unknown_script_row.score, unknown_script_row.mixture[0].lang) == (0, "und")


def test_em_converges_to_maximum_likelihood_proportions():
    likelihoods = np.array([[1, 0.05, 0.6], [0.02, 1, 1]], np.float32)
    word_ids = np.repeat([0, 1, 2], [140, 50, 10])
    shares, _ = infer_mixtures(likelihoods, word_ids, np.array([200]), penalty=1.0)
    grid = np.linspace(0, 1, 10_001)[:, None]
    best_share = grid[
        np.log(grid * likelihoods[0, word_ids] + (1 - grid) * likelihoods[1, word_ids])
        .sum(axis=1)
        .argmax(),
        0,
    ]
    assert shares[0] == pytest.approx([best_share, 1 - best_share], abs=1e-3)


def reference_ngrams(word):
    """Return the byte 1- to 4-grams ending at each byte of the word and its terminator, left-padded with None."""
    padded = [None] * 3 + [*word.encode(), 32]
    return [
        [tuple(padded[end - order : end]) for order in (1, 2, 3, 4)]
        for end in range(4, len(padded) + 1)
    ]


def reference_likelihoods(word, models):
    likelihoods = []
    for counts in models:
        likelihood = 1.0
        context_counts = [counts[32,]] * 3
        for ngrams in reference_ngrams(word):
            byte_prob = 1 / 256
            ngram_counts = [counts[ngram] for ngram in ngrams]
            for count, context_count in zip(
                ngram_counts, [counts.total() / 4, *context_counts], strict=True
            ):
                byte_prob = (count + 4 * byte_prob) / (context_count + 4)
            likelihood = likelihood * byte_prob
            context_counts = ngram_counts[:3]
        likelihoods.append(likelihood)
    likelihoods.append(64.0 ** -(len(word.encode()) + 1))
    return np.maximum(np.array(likelihoods) / max(likelihoods), 1e-4)


def reference_mixture(likelihoods):
    """Return the mixture proportions of the language subset with the highest penalised likelihood."""
    candidates = []
    for subset_mask in range(1, 16):
        shares = np.array([subset_mask >> bit & 1 for bit in range(4)], float)
        for _ in range(300):
            shares = (shares * likelihoods / (likelihoods @ shares)[:, None]).mean(
                axis=0
            )
        penalty = 2 * np.log1p(len(likelihoods)) * subset_mask.bit_count()
        candidates.append((np.log(likelihoods @ shares).sum() - penalty, list(shares)))
    return {
        lang: share
        for lang, share in zip([*SYLLABLES, "und"], max(candidates)[1], strict=True)
        if share
    }


def test_mixtures_match_exhaustive_search_with_reference_ngram_counts(spark, model):
    def tokenize(text):
        return re.findall(r"[^\W\d]+", text.lower())

    training_words = [
        tokenize(" ".join(generate_text(seed, 200, lang) for seed in range(10)))
        for lang in SYLLABLES
    ]
    models = [
        Counter(
            ngram
            for word in words
            for ngrams in reference_ngrams(word)
            for ngram in ngrams
        )
        for words in training_words
    ]
    cases = [(40, 0, 0), (1, 0, 0), (30, 10, 0), (60, 1, 0), (15, 20, 25), (0, 3, 50)]
    texts = [
        " ".join(
            generate_text(77, *component)
            for component in zip(word_counts, SYLLABLES, strict=True)
        )
        for word_counts in cases
    ]
    texts.append(f"{generate_text(78, 30)} {'qwxj jjqx 漢字 ' * 4}")
    for text, row in zip(
        texts,
        collect_sorted_by_id(identify_languages(frame(spark, texts), model)),
        strict=True,
    ):
        expected = reference_mixture(
            np.array([reference_likelihoods(word, models) for word in tokenize(text)])
        )
        assert dict(row.mixture) == pytest.approx(expected, abs=1e-3)
        assert row.lang_pred == max(expected, key=expected.get)


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir)}
    rows = queries.language_mixtures(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = {
        doc_id: "leaked" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "aa"
        for doc_id in range(40)
    }
    rows = [
        (doc_id, generate_text(doc_id, 30, "bb" if lang == "leaked" else "aa"), lang)
        for doc_id, lang in labels.items()
    ]
    predictions_df = queries.language_mixtures(spark, write_corpus(tmp_path, rows))
    assert {row.lang_pred for row in predictions_df.collect()} == {"aa"}
