from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from matchframe.functions.outcomes import PointScheme
from matchframe.functions.parsing import split_teams
from matchframe.operators import cleaning
from matchframe.schemas import CLEANED_MATCHES_SCHEMA, RAW_MATCHES_SCHEMA
from tests.support.rows import (
    SAMPLE_RAW_MATCHES,
    collect_by_key,
    frame,
    make_raw_row,
    collect_sorted_tuples,
)

# Synthetic raw fields and their expected parsed values.
ACCEPTED_CASES = [
    ({"season": "2020/ 2021"}, {"season": 2020}),
    ({"season": " 2020 "}, {"season": 2020}),
    ({"date": "2020-03-08 02:30"}, {"date": datetime(2020, 3, 8, 2, 30)}),
    ({"date": "2020-02-29T18:30:05"}, {"date": datetime(2020, 2, 29, 18, 30, 5)}),
    ({"date": ""}, {"date": None}),
    (
        {"match_name": "Stoke-on-Ash -  Birch "},
        {"home_team": "Stoke-on-Ash", "away_team": " Birch "},
    ),
    ({"match_name": "Ash - - Birch"}, {"home_team": "Ash", "away_team": "- Birch"}),
    ({"match_name": "Ash"}, {"home_team": "Ash", "away_team": None}),
    ({"match_name": ""}, {"match_name": None, "home_team": None}),
    (
        {"result": "-:-"},
        {"home_score": 0, "winner": "DRAW", "h_match_points": 1, "a_match_points": 1},
    ),
    (
        {"result": "02 : 10"},
        {"home_score": 2, "away_score": 10, "winner": "AWAY_TEAM", "a_match_points": 2},
    ),
    (
        {"h_odd": "-150", "d_odd": "-", "a_odd": ""},
        {"h_odd": 150.0, "d_odd": 0.0, "a_odd": None},
    ),
]

# Synthetic invalid fields and their expected rejection reasons.
REJECTED_CASES = [
    ("season", None, "missing"),
    ("season", "2020-2021", "malformed"),
    ("season", "1234567890", "malformed"),
    ("date", "2019-02-29", "malformed"),
    ("date", "2019-10-05 24:00", "malformed"),
    ("date", "05.10.2019", "malformed"),
    ("match_name", "Ash - Birch - Cedar", "extra_separator"),
    ("result", "", "missing"),
    ("result", "2:", "malformed"),
    ("result", "1:1\n", "malformed"),
    ("result", "1:1:0", "extra_separator"),
    ("h_odd", "2,10", "malformed"),
    ("a_odd", "1e3", "malformed"),
]


@pytest.fixture(scope="module")
def broken(spark):
    rows = [
        make_raw_row(match_id, **{field: value})
        for match_id, (field, value, _) in enumerate(REJECTED_CASES)
    ]
    return frame(spark, [*rows, make_raw_row(99)], RAW_MATCHES_SCHEMA)


def test_parses_valid_edge_case_fields(spark):
    raw_df = frame(
        spark,
        [
            make_raw_row(match_id, **fields)
            for match_id, (fields, _) in enumerate(ACCEPTED_CASES)
        ],
        RAW_MATCHES_SCHEMA,
    )
    cleaned_df = cleaning.clean_matches(raw_df)
    assert cleaned_df.schema.simpleString() == CLEANED_MATCHES_SCHEMA.simpleString()
    rows = collect_by_key(cleaned_df, "match_id")
    for match_id, (fields, expected) in enumerate(ACCEPTED_CASES):
        assert {name: rows[match_id][name] for name in expected} == expected, fields


def test_every_row_is_either_cleaned_or_rejected_with_a_reason(broken):
    assert collect_sorted_tuples(
        cleaning.clean_matches(broken, strict=False), "match_id"
    ) == [(99,)]
    expected_errors = [
        (match_id, f"{field}: {reason}")
        for match_id, (field, _, reason) in enumerate(REJECTED_CASES)
    ]
    assert (
        collect_sorted_tuples(cleaning.get_rejected_rows(broken), "match_id", "fault")
        == expected_errors
    )


def test_validation_reports_all_invalid_fields_in_a_row(spark):
    raw_df = frame(
        spark,
        [make_raw_row(season="season", result="postponed", d_odd="evens")],
        RAW_MATCHES_SCHEMA,
    )
    actual = collect_sorted_tuples(cleaning.get_field_errors(raw_df), "field", "value")
    assert actual == [("d_odd", "evens"), ("result", "postponed"), ("season", "season")]


def test_strict_mode_error_identifies_invalid_row(broken):
    with pytest.raises(
        SparkRuntimeException, match="Cannot clean row 3, date: malformed"
    ):
        cleaning.clean_matches(broken.filter("match_id IN (3, 99)")).collect()


def test_compat_mode_compares_scores_as_strings(spark):
    legacy_df = cleaning.clean_matches(
        frame(spark, SAMPLE_RAW_MATCHES, RAW_MATCHES_SCHEMA), compat=True
    )
    mismatched_df = cleaning.flag_wrong_winners(legacy_df).filter("differs")
    assert collect_sorted_tuples(
        mismatched_df, "match_id", "home_score", "winner", "a_match_points"
    ) == [(7, 10, "AWAY_TEAM", 2)]


def test_supports_custom_date_pattern_point_scheme_and_numeric_odds(spark):
    rows = [
        make_raw_row(1, date="05.10.2019"),
        make_raw_row(2, date="31.02.2019"),
        make_raw_row(3, date="2019-10-05"),
    ]
    raw_df = frame(spark, rows, RAW_MATCHES_SCHEMA).selectExpr(
        "* EXCEPT (h_odd)", "double(h_odd) AS h_odd"
    )
    cleaned_df = cleaning.clean_matches(
        raw_df, strict=False, scheme=PointScheme(3, 1, 0), date_pattern="dd.MM.yyyy"
    )
    assert collect_sorted_tuples(cleaned_df, "date", "h_match_points", "h_odd") == [
        (datetime(2019, 10, 5), 3, 1.8)
    ]


def test_result_and_match_name_with_extra_separator_parse_to_null(spark):
    rows = [
        make_raw_row(1, result="1:2:3"),
        make_raw_row(2, result="1:0 (1:0)"),
        make_raw_row(3, match_name="Ash - Elm - Oak"),
    ]
    scored_df = cleaning.match_points(
        cleaning.match_outcome(frame(spark, rows, RAW_MATCHES_SCHEMA))
    )
    columns = ["home_score", "away_score", "winner", "h_match_points", "a_match_points"]
    assert collect_sorted_tuples(scored_df, *columns) == [
        (None,) * 5,
        (None,) * 5,
        (2, 0, "HOME_TEAM", 2, 0),
    ]
    assert scored_df.filter("match_id = 3").select(
        split_teams(scored_df.match_name)
    ).first()[0] == (None, None)
