import random

import numpy as np
import pyarrow as pa
import pytest

from matchframe.llm import queries, substrings
from matchframe.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    generate_text,
    run_sql,
    words_of,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import capture_plans


def brute_force_duplicate_spans(texts, window):
    seen, results = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                len(words),
                len(removed),
                " ".join(word for i, word in enumerate(words) if i not in removed),
            )
        )
    return results


def cleaned(spark, texts, window, partitions=3):
    rows = collect_sorted_by_id(
        remove_repeated_passages(frame(spark, texts, partitions), window)
    )
    return [(row.n_words, row.n_removed, row.kept_text) for row in rows]


@pytest.mark.parametrize("window, letters", [(1, 400), (3, 9), (7, 3), (20, 1)])
def test_dense_overlapping_repeats_match_brute_force(spark, window, letters):
    rng = random.Random(window)
    vocabulary = ["a" * (1 + i % 2) + "é" * (i // 2) for i in range(letters)]
    delimited_words = [word + delimiter for word in vocabulary for delimiter in " \n\t"]
    texts = [
        "".join(rng.choices(delimited_words, k=rng.randrange(60))) for _ in range(40)
    ]
    assert cleaned(
        spark, [*texts, *EDGE_CASE_TEXTS], window
    ) == brute_force_duplicate_spans([*texts, *EDGE_CASE_TEXTS], window)


def test_deduplication_with_many_small_automata_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_AUTOMATON_BYTES", 20_000)
    rng = random.Random(9)
    long_text = generate_text(0, 30_000)
    passage = generate_text(1, 55)
    texts = [
        f"{generate_text(seed, 30, 'bb')} {passage} {generate_text(seed, 5, 'cc')}"
        for seed in range(40)
    ]
    texts += [
        " ".join(
            word if rng.random() < 0.98 else "typo"
            for word in generate_text(2, 600).split()
        )
        for _ in range(30)
    ]
    texts += [
        long_text,
        long_text,
        f"{passage} {passage}",
        *[" ".join(passage.split()[:size]) for size in (19, 20, 21)],
    ]
    rng.shuffle(texts)
    assert cleaned(spark, texts, 20, partitions=7) == brute_force_duplicate_spans(
        texts, 20
    )


def test_spliced_texts_match_brute_force(spark):
    rng, texts = random.Random(10), [generate_text(0, 300).split()]
    for seed in range(1, 300):
        splice_points = [(rng.choice(texts), rng.randrange(60)) for _ in range(4)]
        spliced = [
            word
            for text, start in splice_points
            for word in text[start : start + rng.randrange(70)]
        ]
        texts.append(spliced + generate_text(seed, 9).split())
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    assert cleaned(spark, texts, 8, partitions=7) == brute_force_duplicate_spans(
        texts, 8
    )


def test_hot_passage_is_not_shuffled_to_a_single_task(spark, monkeypatch, limit_tasks):
    limit_tasks(20)
    monkeypatch.setattr(substrings, "BATCH_BYTES", 1)
    passage = generate_text(1, 55).split()
    texts = [
        " ".join(
            [
                generate_text(seed, 30, "bb"),
                *passage[seed % 4 :],
                generate_text(seed % 9, 25, "cc"),
            ]
        )
        for seed in range(90)
    ]
    plans = capture_plans(monkeypatch, spark)
    assert cleaned(
        spark, [*texts, *EDGE_CASE_TEXTS], 20, partitions=24
    ) == brute_force_duplicate_spans([*texts, *EDGE_CASE_TEXTS], 20)
    assert not any("Window" in plan for plan in plans)
    assert sum("_other__lane" in plan for plan in plans) == 3


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    monkeypatch.setattr(
        substrings, "_word_hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    assert [
        n_removed
        for _, n_removed, _ in cleaned(
            spark, [generate_text(seed, 40) for seed in range(5)], 20
        )
    ] == [0] * 5


def test_removes_full_passage_despite_32_bit_hash_collision_on_next_word(spark):
    passage = " ".join(f"p{i}" for i in range(39))
    for partitions in (1, 2):
        assert (
            cleaned(
                spark,
                [f"{passage} w26041 a b", f"{passage} w95849 c d"],
                20,
                partitions,
            )[1][1]
            == 39
        )


def test_long_duplicate_is_scanned_with_per_chunk_automata(monkeypatch):
    words = [f"w{i}" for i in range(40_010)]
    phrases = [
        (0, 0, start, f" {' '.join(words[start : start + 20])} ".encode())
        for start in range(7, 39_990, 20)
    ]
    phrase_records = [
        dict(zip([*substrings._SOURCE, "phrase"], phrase, strict=True))
        for phrase in phrases
    ]
    batch = pa.RecordBatch.from_pylist(
        [
            {
                "text": " ".join(words).encode(),
                "doc": 1,
                "tie": 0,
                "phrases": phrase_records,
            }
        ]
    )
    sizes = []
    original_automata = substrings._automata
    monkeypatch.setattr(substrings, "_STRETCH_WORDS", 1000)
    monkeypatch.setattr(
        substrings,
        "_automata",
        lambda all_phrases, subset: sizes.append(len(subset))
        or original_automata(all_phrases, subset),
    )
    assert (
        substrings._remove_repeats(batch, 20)[0]["kept_text"].as_py().split()
        == words[:7] + words[-3:]
    )
    assert (max(sizes), sum(sizes)) == (50, len(phrases))


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (-4, "a b c x"),
        (-4, "a b c x"),
        (2, "d e f 1"),
        (2, "d e f 2"),
    ]
    rows += [(None, "g h i"), (None, None)]
    results = remove_repeated_passages(frame(spark, rows), window=3).collect()
    removed_counts = {row.text: row.n_removed for row in results}
    assert len(results) == len(rows)
    assert sorted([removed_counts.pop("d e f 1"), removed_counts.pop("d e f 2")]) == [
        0,
        3,
    ]
    assert removed_counts == {"a b c": 3, "a b c x": 0, "g h i": 0, None: 0}


def test_corpus_deduplication_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, queries.SUBSTRING_DEDUP_SQL)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.substring_dedup(spark, medium_dir), expected)
