import random
from datetime import datetime

import pytest

from matchframe.functions.parsing import parse_date
from matchframe.plans.ingest import run_cleaning, run_file_cleaning, run_validation
from matchframe.schemas import RAW_FIELDS
from tests.support.rows import collect_sorted_tuples

DAYS = [
    "2020-02-29",
    "2019-02-29",
    "0000-01-01",
    "1582-10-10",
    "05.10.2019",
    "5.10.2019",
    "05x10x2019",
    "01/02/2020",
]
DAYS += [
    "13/02/2020",
    "02/13/2020",
    "31/04/2020",
    "2020/03/08",
    "2020/13/01",
    "٠١/٠٢/٢٠٢٠",
    " 05.10.2019",
    "Yesterday",
]
TIMES = ["", "", "", " 02:30", "T18:30:05", " 24:00", " 23:59:60", " 9:30", " ", "\n"]


def write_results(path, dates):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(
            [
                ",".join(RAW_FIELDS),
                *[f"2019,{date},Ash - Elm,1:0,2,3,4" for date in dates],
            ]
        )
    )
    return str(path)


def test_cleaning_infers_day_first_date_pattern(spark, tmp_path):
    source = write_results(
        tmp_path / "raw.csv", ["01/02/2020 18:30", "13/02/2020", "", "2020-02-14"]
    )
    cleaned = run_cleaning(spark, source, f"{tmp_path}/cleaned", f"{tmp_path}/rejected")
    assert collect_sorted_tuples(cleaned, "date") == [
        (None,),
        (datetime(2020, 2, 1, 18, 30),),
        (datetime(2020, 2, 13),),
    ]
    assert collect_sorted_tuples(
        run_validation(spark, source, f"{tmp_path}/faults"), "value"
    ) == [("2020-02-14",)]


def test_cleaning_infers_date_pattern_per_file(spark, tmp_path):
    dates_by_file = [
        ["01/02/2020", "13/02/2020"],
        ["01/02/2020", "01/13/2020", "soon"],
        ["01/02/2020"],
        ["", "never"],
        ['"'],
    ]
    for file_id, dates in enumerate(dates_by_file):
        write_results(tmp_path / "in" / f"file_id={file_id}.csv", dates)
    cleaned = run_file_cleaning(
        spark, f"{tmp_path}/in", f"{tmp_path}/cleaned", f"{tmp_path}/aside"
    )
    parsed_dates = collect_sorted_tuples(
        cleaned.selectExpr("file_id", "string(date(date))")
    )
    assert parsed_dates == [
        (0, "2020-02-01"),
        (0, "2020-02-13"),
        (1, "2020-01-02"),
        (1, "2020-01-13"),
        (3, None),
    ]

    def read_quarantine(table, *columns):
        return collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/aside/{table}"), "file_id", *columns
        )

    assert read_quarantine("records", "date") == [(1, "soon"), (3, "never")]
    assert read_quarantine("date_patterns", "status") == list(
        enumerate(["inferred", "inferred", "ambiguous", "none"])
    )
    assert read_quarantine("files", "status") == [(4, "bad_quoting")]
    reprocessed = run_cleaning(
        spark,
        f"{tmp_path}/aside/ambiguous_records",
        f"{tmp_path}/more",
        date_pattern="dd/MM/yyyy",
    )
    assert collect_sorted_tuples(reprocessed, "date") == [(datetime(2020, 2, 1),)]
