import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from matchframe.llm import queries
from matchframe.llm.line_dedup import remove_duplicate_lines
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, frame, run_sql
from tests.support.compare import assert_same_rows
from tests.support.plans import capture_plans

LINES = [
    "",
    " ",
    "nine char",
    "ten chars!",
    " TEN Chars!\r",
    "\u00a0ten chars!",
    "ÉCOLE FERMÉE",
    "École fermÉe",
]
LINES += [
    "école fermée",
    "😀" * 9,
    "😀" * 10,
    "\vAccept all cookies\f",
    "accept  all cookies",
]


def reference_dedup(texts, min_documents=2, min_chars=10, keep_first=True):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        dropped_indices = [
            line_idx
            for line_idx, line_key in enumerate(map(normalize_line, lines))
            if len(line_key) >= min_chars
            and len(doc_ids_by_line[line_key]) >= min_documents
            if not keep_first or doc_id > min(doc_ids_by_line[line_key])
        ]
        yield len(lines), dropped_indices, "\n".join(
            line
            for line_idx, line in enumerate(lines)
            if line_idx not in dropped_indices
        )


def collect_results(df):
    return [
        (row.n_lines, row.dropped_lines, row.kept_text)
        for row in collect_sorted_by_id(df)
    ]


@pytest.mark.parametrize("options", [(2, 10, True), (4, 3, False)])
def test_line_dedup_matches_reference(spark, options):
    rng = random.Random(1)
    lines = LINES + [f"a rarer line {i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(60)],
    ]
    texts += ["only in this one\n" * 5]
    assert collect_results(
        remove_duplicate_lines(frame(spark, texts), *options)
    ) == list(reference_dedup(texts, *options))


def test_skewed_line_uses_salted_join(spark, limit_tasks, monkeypatch):
    texts = [f"the page number {i}\nAll rights reserved" for i in range(300)]
    limit_tasks(40)
    plans = capture_plans(monkeypatch, spark)
    assert collect_results(remove_duplicate_lines(frame(spark, texts))) == list(
        reference_dedup(texts)
    )
    assert "_lane" in "".join(plans) and not re.search("Python|Arrow", "".join(plans))


def test_preserves_line_order_in_very_long_texts(spark):
    lines = [f"this is line {i}" for i in range(200_000)]
    _, second_result = collect_results(
        remove_duplicate_lines(frame(spark, ["\n".join(lines[::2]), "\n".join(lines)]))
    )
    assert second_result == (
        200_000,
        list(range(0, 200_000, 2)),
        "\n".join(lines[1::2]),
    )


def test_duplicate_ids_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(1, "the first line")] * 2 + [
        (2, "the first line\nthe second line"),
        (2, "the second line\nx"),
    ]
    docs_df = frame(spark, [*rows, (None, "y\nthe second line")]).withColumn(
        "dropped", lit("mine")
    )
    actual = sorted(
        (row.kept_text, row.dropped)
        for row in remove_duplicate_lines(docs_df).collect()
    )
    expected_texts = [
        "the first line",
        "the first line",
        "the second line",
        "the second line\nx",
        "y",
    ]
    assert actual == [(text, "mine") for text in expected_texts]


def test_line_dedup_query_matches_sql(spark, medium_dir):
    assert_same_rows(
        queries.line_dedup(spark, medium_dir),
        run_sql(medium_dir, queries.LINE_DEDUP_SQL),
    )
