import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from matchframe.llm import queries
from matchframe.llm.decontamination import decontaminate, find_contamination
from matchframe.llm.fm_index import NO_SYMBOL, TEXT_END, FmIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    generate_text,
    run_sql,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan, capture_plans

WORD_PATTERN = re.compile(r"[A-Z]|[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def tokenize_with_offsets(text):
    matches = re.finditer(f"(?:{WORD_PATTERN.pattern})+", text or "")
    return [
        (match[0].encode().lower(), match.start(), match.end()) for match in matches
    ]


def brute_force_contamination(text, items, window):
    tokens = tokenize_with_offsets(text)
    words = [word for word, *_ in tokens]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [word for word, *_ in tokenize_with_offsets(item_text)]
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [(tokens[run[0]][1], tokens[run[-1]][2], run[0], len(run)) for run in runs]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        spans,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=5),
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=5), min_size=1),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(texts, phrases, sample_rate):
    symbols = [
        symbol for text in [*texts, *texts, [1, 2, 3]] for symbol in [*text, TEXT_END]
    ]
    padded = np.array([phrase + [NO_SYMBOL] * (5 - len(phrase)) for phrase in phrases])
    matches = sorted(
        zip(*FmIndex(np.array(symbols), sample_rate).find(padded), strict=True)
    )
    assert matches == [
        (phrase_idx, start)
        for phrase_idx, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "shard_bytes, block_bytes, per_pass",
    [(1 << 20, 1 << 20, 1), (150, 120, 1), (400, 30, 4)],
)
def test_hits_items_and_spans_match_brute_force(
    spark, shard_bytes, block_bytes, per_pass
):
    rng = random.Random(5)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É😀"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(3, 9))) for item_id in range(7, 13)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (None, "two words"),
        (4, "again " * 9),
        items[0],
        (100, items[0][1]),
    ]
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng.randrange(60)) for _ in range(60))]
    flagged_df = find_contamination(
        frame(spark, texts),
        make_benchmark_df(spark, items),
        4,
        5,
        shard_bytes,
        block_bytes,
        per_pass,
    )
    actual = [
        (row.n_words, row.n_hit, row["items"], row.spans, row.contaminated)
        for row in collect_sorted_by_id(flagged_df)
    ]
    assert actual == [brute_force_contamination(text, items, 4) for text in texts]


def test_blocks_in_same_pass_share_one_corpus_scan(spark, monkeypatch):
    items = [(item_id, generate_text(item_id, 15)) for item_id in range(10)]
    docs_df = frame(spark, [text for _, text in items])
    plans = capture_plans(monkeypatch, spark)
    rows = collect_sorted_by_id(
        find_contamination(docs_df, make_benchmark_df(spark, items), block_bytes=1)
    )
    assert [row["items"] for row in rows] == [[str(item_id)] for item_id in range(10)]
    assert len(plans) == 1


def test_destroys_broadcasts_from_completed_passes(spark, monkeypatch):
    destroyed = []
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroyed.append(broadcast) or original_destroy(broadcast),
    )
    items = [(item_id, generate_text(item_id, 15)) for item_id in range(5)]
    docs_df = frame(spark, [text for _, text in items])
    flagged_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), block_bytes=1, blocks_per_pass=2
    )
    assert (len(destroyed), flagged_df.filter("contaminated").count()) == (4, 5)


def test_drops_contaminated_documents_and_removes_spans_below_threshold(spark):
    item_text = " ".join(f"w{i}" for i in range(13))
    long_text = generate_text(1, 150_000, "cc")
    texts = [
        f"{generate_text(2, 247)} {item_text}",
        f"{generate_text(2, 248)} {item_text}",
        f"{long_text} ({item_text.upper()}) {long_text}",
        item_text[3:],
        None,
    ]
    clean_rows = collect_sorted_by_id(
        decontaminate(
            find_contamination(
                frame(spark, texts), make_benchmark_df(spark, [(1, item_text)])
            )
        )
    )
    assert [row.text for row in clean_rows] == [
        f"{generate_text(2, 248)} ",
        f"{long_text} () {long_text}",
        item_text[3:],
        None,
    ]


def test_contamination_query_avoids_shuffle_and_matches_sql(spark, medium_dir):
    result_df = queries.benchmark_contamination(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                get_physical_plan(result_df.filter("contaminated")),
            )
        )
        == 1
    )
    expected = run_sql(medium_dir, queries.BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(result_df, expected)
