import csv
from decimal import Decimal

import pytest

from matchframe.sources import csv_types
from matchframe.sources.csv_files import read_csv
from tests.support.rows import collect_sorted_tuples

# Column name -> (value in most rows, value in a single row near the end of the file).
COLUMNS = {
    "small": ("-1", "+7"),
    "large": ("1", str(2**40)),
    "price": ("2", "2.5e-1"),
    "unbounded": ("1.5", "-Inf"),
    "day": ("2020-08-01", ""),
    "kick_off": ("2020-08-01 18:30:00", "2020-08-02T15:00:00.5"),
    "no.day": ("2020-08-01", "soon"),
    "played": ("true", "FALSE"),
    "odd": ("1.8", "-"),
    "either": ("1", "true"),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("note", ["one line", '1,2\n"3",4'])
def test_parallel_schema_inference_matches_single_task_inference(
    spark, tmp_path, configure, monkeypatch, note
):
    common_row, rare_row = zip(*COLUMNS.values(), (note, "x"), strict=True)
    with (tmp_path / "table.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [[*COLUMNS, "note"], *[common_row] * 400, rare_row, *[common_row] * 50]
        )
    expected = spark.read.csv(
        str(tmp_path), header=True, multiLine=True, escape='"', inferSchema=True
    )

    partition_counts = []
    original_infer_types = csv_types.infer_types

    def spy_infer_types(df, columns):
        partition_counts.append(
            df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_infer_types(df, columns)

    monkeypatch.setattr(csv_types, "infer_types", spy_infer_types)
    configure("spark.sql.files.maxPartitionBytes", 5000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual = read_csv(spark, str(tmp_path))
    assert (actual.dtypes, collect_sorted_tuples(actual)) == (
        expected.dtypes,
        collect_sorted_tuples(expected),
    )
    assert partition_counts[0] > 4


def test_type_inference_is_lossless(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        f'huge,day,quoted\n{10**30 + 1},2020-02-30,"3"\n1,2020-02-28,""\n'
    )
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path))) == [
        (1, "2020-02-28", None),
        (Decimal(10**30 + 1), "2020-02-30", 3),
    ]


def test_header_only_file_infers_string_columns(spark, tmp_path):
    (tmp_path / "table.csv").write_text("season,result\n")
    df = read_csv(spark, str(tmp_path))
    assert (df.dtypes, df.collect()) == (
        [("season", "string"), ("result", "string")],
        [],
    )
