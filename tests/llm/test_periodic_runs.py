import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm.periodic_runs import collapse_runs
from matchframe.llm.queries import periodic_run_report
from matchframe.llm.squares import SuffixAutomaton, maximal_runs
from tests.llm.plain_forms import digest, reference_collapse_runs, reference_find_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    generate_text,
    words_of,
)
from tests.support.plans import get_physical_plan

SEQUENCES = st.integers(1, 3).flatmap(
    lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=60)
)


def fibonacci_word(size):
    previous, current = ["a"], ["a", "b"]
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


def generate_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    return (
        generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
        + generate_nested_repeats(rng, depth - 1)
    )[rng.randrange(2) :]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(SEQUENCES)
def test_automaton_append_reports_previous_end_of_each_suffix(words):
    automaton = SuffixAutomaton()
    for end, word in enumerate(words, start=1):
        max_length_by_end = {}
        for length in range(1, end):
            match_ends = [
                pos
                for pos in range(length, end)
                if words[pos - length : pos] == words[end - length : end]
            ]
            max_length_by_end |= {max(match_ends): length} if match_ends else {}
        assert {
            pos: length for pos, length in automaton.append(word) if length
        } == max_length_by_end


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(SEQUENCES)
def test_finds_each_maximal_run_exactly_once(words):
    assert sorted(maximal_runs(words)) == sorted(reference_find_runs(words, 0, 2))


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (1, 2), (10, 4)])
def test_collapse_runs_matches_reference(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(fibonacci_word(400)),
        generate_text(1, 300),
        f"{generate_text(2, 50)}\n" * 3,
        "a a",
        "a a",
    ]
    texts += [" ".join(generate_nested_repeats(rng)) for _ in range(150)]
    for period in range(1, 12):
        min_length = max(min_words, min_repeats * period)
        texts += [
            f"x {' '.join(str(i % period) for i in range(length))} y"
            for length in (min_length - 1, min_length)
        ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            collapse_runs(frame(spark, texts), min_words, min_repeats)
        ),
        strict=True,
    ):
        runs = reference_find_runs(words_of(text), min_words, min_repeats)
        assert (list(map(tuple, row.runs)), row.collapsed_text) == (
            runs,
            reference_collapse_runs(words_of(text), runs),
        )
        assert (row.n_words, row.n_words - row.n_dropped) == (
            len(words_of(text)),
            len(words_of(row.collapsed_text)),
        )


def test_searches_very_long_texts_without_truncation(spark):
    passage = " ".join(f"w{i}" for i in range(40_000))
    texts = [
        "la " * 300_000,
        f"{passage} {passage} {passage} end",
        f"{passage} {'ha ' * 24}",
    ]
    runs = [
        list(map(tuple, row.runs))
        for row in collect_sorted_by_id(collapse_runs(frame(spark, texts)).drop("text"))
    ]
    assert runs == [[(0, 300_000, 1)], [(0, 120_000, 40_000)], [(40_000, 24, 1)]]


def test_report_selects_earliest_run_with_most_repeats(spark):
    tied_row, null_text_row = collect_sorted_by_id(
        periodic_run_report(
            frame(spark, ["p q r " * 9 + "a b " * 25 + "c " * 25, None])
        )
    )
    assert tied_row[1:8] == (
        3,
        27,
        50,
        2,
        25_000,
        digest("0,27,3\n27,50,2\n77,25,1\n"),
        digest("p q r a b c"),
    )
    assert null_text_row[1:8] == (0, None, None, None, None, digest(""), digest(""))


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = frame(spark, [(1, "no " * 30), (1, "no " * 30), (None, None)]).selectExpr(
        "*", "7 AS Runs", "8 AS start"
    )
    result_df = collapse_runs(docs_df)
    assert sorted(
        (row.collapsed_text, len(row.runs), row.start) for row in result_df.collect()
    ) == [
        ("", 0, 8),
        ("no", 1, 8),
        ("no", 1, 8),
    ]
    assert collapse_runs(docs_df.limit(0)).collect() == []
    assert "Exchange" not in get_physical_plan(
        collapse_runs(spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"))
    )
