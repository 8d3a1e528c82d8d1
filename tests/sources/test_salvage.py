"""Tests for salvaging records from rejected files. All malformed files used here are synthetic."""

import random
from datetime import datetime

import pytest

from matchframe.plans.ingest import run_cleaning, run_file_load, run_salvage
from matchframe.queries import ingest
from matchframe.schemas import RAW_FIELDS, RESULT_FILES_SCHEMA
from tests.support.plain_csv import reference_salvage_records
from tests.support.rows import read_rows, collect_sorted_tuples, write_parquet

HEADER = ",".join(RAW_FIELDS)
VALID_RECORD = "2020/2021,2020-08-01,Ash - Birch,2:0,1.8,3.4,4.5"


@pytest.mark.parametrize("task_rows", [100_000, 10])
def test_salvaging_fuzzed_files_matches_reference_parser(
    spark, tmp_path, limit_tasks, task_rows
):
    rng = random.Random(5)
    headers = [
        HEADER,
        "\ufeff\r\nresult,season,date,match_name,result",
        f'"a\nb",{HEADER}',
        f'"{HEADER}',
        "date",
    ]
    fragments = [
        '"',
        '"',
        '""',
        '"a,\n"',
        ",",
        ",",
        ",,,",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
    ]
    files = {
        file_id: f"{rng.choice(headers)}\n{''.join(rng.choices(fragments, k=file_id % 70))}"
        for file_id in range(400)
    }
    files |= {-1: None, -2: "", -3: "\n\r\n"}
    rows = [
        dict(
            zip(
                RESULT_FILES_SCHEMA.names,
                (file_id, "a.csv", datetime(2020, 1, 1), files[file_id]),
                strict=True,
            )
        )
        for file_id in files
    ]
    write_parquet(tmp_path / "result_files.parquet", rows, RESULT_FILES_SCHEMA)
    limit_tasks(task_rows)
    actual = collect_sorted_tuples(ingest.salvage_result_files(spark, str(tmp_path)))
    assert actual == reference_salvage_records(files)
    assert {row[2] for row in actual} == {"kept", "torn", "overlong"}


def test_salvages_rejected_files_from_data_directory(spark, large_dir):
    files = {
        row["file_id"]: row["content"] for row in read_rows(large_dir, "result_files")
    }
    assert (
        collect_sorted_tuples(ingest.salvage_result_files(spark, large_dir))
        == reference_salvage_records(files)
        != []
    )


def test_files_rejected_on_load_are_salvaged_and_cleaned(spark, tmp_path):
    files = {
        1: [HEADER, VALID_RECORD],
        2: [
            HEADER,
            VALID_RECORD,
            '2020,,"torn',
            "",
            VALID_RECORD + ",extra",
            VALID_RECORD.replace("2:0", '"0:3"'),
        ],
        3: ["result,match_name,date,season", "1:1,Elm - Oak,,2021"],
        4: ['"' + HEADER, VALID_RECORD],
        5: ["season,date", "2020,"],
        6: [],
    }
    (tmp_path / "in").mkdir()
    for file_id, lines in files.items():
        (tmp_path / "in" / f"file_id={file_id}.csv").write_text("\n".join(lines))
    run_file_load(spark, f"{tmp_path}/in", f"{tmp_path}/loaded", f"{tmp_path}/unloaded")
    run_salvage(spark, f"{tmp_path}/unloaded", f"{tmp_path}/raw", f"{tmp_path}/lost")
    cleaned = run_cleaning(spark, f"{tmp_path}/raw", f"{tmp_path}/cleaned")
    assert collect_sorted_tuples(cleaned, "match_id", "away_score", "h_odd") == [
        (0, 0, 1.8),
        (1, 3, 1.8),
        (2, 1, None),
    ]
    unrecoverable_records, unrecoverable_files = (
        spark.read.parquet(f"{tmp_path}/lost/{name}") for name in ("records", "files")
    )
    assert collect_sorted_tuples(unrecoverable_records) == [
        (2, 3, "torn", '2020,,"torn'),
        (2, 5, "overlong", VALID_RECORD + ",extra"),
    ]
    assert collect_sorted_tuples(unrecoverable_files, "file_id", "status") == [
        (4, "torn_header"),
        (5, "missing_column"),
        (6, "empty"),
    ]
