import random
from itertools import accumulate, groupby

from pyspark.sql.functions import col, struct

from matchframe.llm.columns import replace_spans, prefix_sums, expand_struct


def test_prefix_sums_handles_any_array_length(spark):
    arrays = [
        random.Random(size).choices(range(9), k=size)
        for size in (0, 1, 2, 3, 4, 15, 16, 17, 5000)
    ]
    df = spark.createDataFrame([(values,) for values in arrays], "numbers array<int>")
    assert [row[0] for row in df.select(prefix_sums(col("numbers"))).collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_replace_spans_merges_overlapping_nested_and_adjacent_spans(spark):
    rng = random.Random(1)
    cases = [
        ("abc", [(0, 3)]),
        ("abcdef", [(0, 2), (2, 3), (5, 6)]),
        ("abcdef", [(1, 5), (2, 3)]),
        ("abc", []),
    ]
    for size in (10, 1024, 2048, 5000):
        starts = [rng.randrange(size) for _ in range(size // 100 + 2)]
        spans = [(start, min(size, start + rng.randint(1, 90))) for start in starts]
        cases.append(("".join(rng.choices("ab é\n😀", k=size)), spans))

    def reference_replace_spans(text, spans):
        runs = groupby(
            range(len(text)), lambda i: any(start <= i < end for start, end in spans)
        )
        return "".join(
            "#" if is_masked else "".join(text[i] for i in run)
            for is_masked, run in runs
        )

    df = spark.createDataFrame(
        [*cases, (None, [])], "text string, spans array<struct<start: long, end: long>>"
    )
    actual = [
        row[0]
        for row in df.select(replace_spans(col("text"), col("spans"), "#")).collect()
    ]
    assert actual == [*(reference_replace_spans(*case) for case in cases), None]


def test_expand_struct_overwrites_matching_columns_and_preserves_special_names(spark):
    df = spark.range(1).selectExpr("1 AS Score", "2 AS `a.b`", "3 AS _0")
    expanded = expand_struct(df, struct((col("Score") + 10).alias("score")))
    assert expanded.first().asDict() == {"a.b": 2, "_0": 3, "score": 11}
