"""Test that dates without leading zeros or with month names are parsed without an explicit pattern."""

from datetime import datetime, timedelta

import pytest

from matchframe.functions.parsing import parse_date
from matchframe.plans.ingest import run_cleaning
from matchframe.runtime import small_table
from matchframe.schemas import RAW_FIELDS
from matchframe.sources.csv_files import read_csv
from tests.support.rows import collect_sorted_tuples

KICK_OFFS = [
    datetime(2019, 8, 3) + timedelta(days=9 * i, minutes=195 * i) for i in range(40)
]


def make_dates_df(spark, date_strings):
    return small_table(spark, [(text,) for text in date_strings], "date string")


def test_cleaning_parses_mixed_padded_and_unpadded_dates(spark, tmp_path):
    date_strings = [
        "13/10/2020",
        "20/11/2020 18:30",
        "25/12/2020",
        "2/1/2021 9:05",
        "30/2/2021",
        "Yesterday",
    ]
    lines = [
        ",".join(RAW_FIELDS),
        *[f"2020/2021,{text},Ash - Birch,2:0,1.8,3.4,4.5" for text in date_strings],
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    cleaned = run_cleaning(
        spark, f"{tmp_path}/raw.csv", f"{tmp_path}/cleaned", f"{tmp_path}/rejected"
    )
    expected_dates = [
        "2020-10-13",
        "2020-11-20 18:30",
        "2020-12-25",
        "2021-01-02 09:05",
    ]
    assert collect_sorted_tuples(cleaned, "date") == [
        (datetime.fromisoformat(text),) for text in expected_dates
    ]
    assert collect_sorted_tuples(read_csv(spark, f"{tmp_path}/rejected"), "date") == [
        ("30/2/2021",),
        ("Yesterday",),
    ]
