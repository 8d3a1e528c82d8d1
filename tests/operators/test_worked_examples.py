"""Check reports against hand-computed values on small synthetic datasets."""

import hashlib
from datetime import datetime

import pytest

from matchframe.operators import (
    backtest,
    distributions,
    evaluation,
    form,
    quality,
    sampling,
)
from matchframe.operators.cleaning import clean_matches
from matchframe.operators.features import outcomes_by_rest
from matchframe.operators.profiling import feature_summary
from matchframe.runtime import materialize, small_table
from matchframe.schemas import (
    FORECASTS_SCHEMA,
    MATCH_FEATURES_SCHEMA,
    RAW_MATCHES_SCHEMA,
)
from tests.support.rows import (
    SAMPLE_RAW_MATCHES,
    frame,
    make_match,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def ten(spark):
    return materialize(
        clean_matches(frame(spark, SAMPLE_RAW_MATCHES, RAW_MATCHES_SCHEMA))
    )


def test_longest_streaks(ten):
    streaks = form.longest_streaks(ten, places=2).filter("season = 2019")
    assert collect_sorted_tuples(
        streaks.selectExpr(
            "kind", "place", "team", "length", "day(first_date)", "day(last_date)"
        )
    ) == [
        ("draw", 1, "Birch", 1, 10, 10),
        ("draw", 2, "Cedar", 1, 10, 10),
        ("loss", 1, "Birch", 1, 3, 3),
        ("loss", 2, "Cedar", 1, 17, 17),
        ("win", 1, "Ash", 3, 3, 24),
        ("win", 2, "Birch", 1, 7, 7),
    ]


def test_streak_continuation(ten):
    expected = [
        ("draw", 1, 3, 0, 0),
        ("loss", 1, 5, 0, 0),
        ("win", 1, 3, 2, 2 / 3),
        ("win", 2, 1, 1, 1),
    ]
    assert collect_sorted_tuples(form.streak_continuation(ten)) == [
        *expected,
        ("win", 3, 1, 0, 0),
    ]


def test_outcomes_by_rest(ten):
    expected = [
        (-7, 3, 0, 1, 2, 0),
        (-4, 1, 1, 0, 0, 1),
        (4, 1, 0, 1, 0, 0),
        (7, 1, 0, 0, 1, 0),
    ]
    assert collect_sorted_tuples(outcomes_by_rest(ten)) == expected


def test_baseline_returns(ten):
    assert collect_sorted_tuples(
        backtest.baseline_backtest(ten).filter("season = 2019").drop("season")
    ) == [
        ("always_away", 6, 3, 345),
        ("always_draw", 6, 2, 70),
        ("always_home", 6, 1, -420),
        ("favourite", 6, 3, -25),
    ]


def test_odds_calibration(spark):
    match_odds = [
        {"h_odd": 2.0, "d_odd": 4.0, "a_odd": 4.0},
        {"h_odd": 1.6, "d_odd": 3.2, "a_odd": 3.2},
        {"h_odd": 1.0},
    ]
    matches = frame(
        spark,
        [
            make_match(goals, None, "Ash", "Elm", goals, 0, **odds)
            for goals, odds in enumerate(match_odds)
        ],
    )
    assert collect_sorted_tuples(backtest.odds_calibration(matches)) == [
        ("AWAY_TEAM", 5, 2, 0, 0, 0.25, 1.125),
        ("DRAW", 5, 2, 1, 0.5, 0.25, 1.125),
        ("HOME_TEAM", 10, 2, 1, 0.5, 0.5, 1.125),
    ]


def test_deduplication_and_schedule_conflicts(spark):
    day = "2020-08-01"
    rows = [
        make_match(1, day, "Ash", "Elm", 1),
        make_match(2, day, "Ash", "Elm", 2),
        make_match(3, day, "Oak", "Ash"),
    ]
    rows += [
        make_match(4, None, "Ash", "Elm"),
        make_match(5, None, "Ash", "Elm"),
        make_match(6, day, "Yew", "Yew"),
    ]
    deduplicated = collect_sorted_tuples(
        quality.dedupe_matches(frame(spark, rows)),
        "match_id",
        "home_score",
        "copies",
        "scores_differ",
    )
    assert deduplicated == [
        (2, 2, 2, True),
        *[(match_id, 0, 1, False) for match_id in (3, 4, 5, 6)],
    ]
    conflicts = quality.schedule_conflicts(frame(spark, rows)).drop("season", "date")
    assert collect_sorted_tuples(conflicts) == [
        ("Ash", 2, 1, 2, 1),
        ("Elm", 0, 2, 1, 1),
        ("Yew", 1, 1, 1, 6),
    ]


def test_consensus_counts_latest_valid_prediction_per_model(spark):
    forecasts = [
        (1, "a", 0, 1),
        (1, "a", 2, 2),
        (1, "a", None, 3),
        (1, "A", 2, 1),
        (1, "b", 1, 1),
        (1, "b", 1, 1),
    ]
    forecasts += [(2, "a", 2, 1), (2, "a", 1, 1), (2, "b", 2, 1), (3, "a", 7, 1)]
    rows = [
        {
            "match_id": match_id,
            "model": model,
            "prediction": prediction,
            "issued_at": datetime(2020, 8, day),
        }
        for match_id, model, prediction, day in forecasts
    ]
    assert collect_sorted_tuples(
        evaluation.consensus_picks(frame(spark, rows, FORECASTS_SCHEMA))
    ) == [(1, 3, 0, 1, 2, 2), (2, 2, 0, 1, 1, 1)]


@pytest.mark.parametrize("rows_per_task", [100, 2])
def test_drift_between_seasons(spark, limit_tasks, rows_per_task):
    limit_tasks(rows_per_task)
    values = {2019: [1, 2, 3, 4, None], 2020: [3, 5, -33], 2022: [7]}
    df = small_table(
        spark,
        [(season, x) for season in values for x in values[season]],
        "season bigint, x bigint",
    )
    expected = [
        (2019, "x", 4, 1, 2.5, None),
        (2020, "x", 2, 1, 4, 0.5),
        (2022, "x", 1, 0, 7, None),
    ]
    assert collect_sorted_tuples(distributions.season_drift(df, ["x"])) == expected


@pytest.mark.parametrize("rows_per_task", [1000, 20])
def test_sample_keeps_lowest_hashes_per_group(spark, limit_tasks, rows_per_task):
    limit_tasks(rows_per_task)
    df = spark.range(102).selectExpr(
        "id AS match_id", "IF(id < 100, 'DRAW', NULL) AS winner"
    )
    lowest_hash_ids = sorted(
        range(100), key=lambda match_id: hashlib.md5(b"101:%d" % match_id).digest()
    )[:4]
    expected = [
        *[(match_id, "DRAW", 25) for match_id in sorted(lowest_hash_ids)],
        (100, None, 1),
        (101, None, 1),
    ]
    assert collect_sorted_tuples(sampling.sample_per_group(df, "winner", 4)) == expected


def test_empty_feature_table_has_zero_non_null_counts(spark):
    summary = feature_summary(frame(spark, [], MATCH_FEATURES_SCHEMA))
    assert collect_sorted_tuples(summary, "section", "item", "value") == sorted(
        ("non_null", name, 0) for name in MATCH_FEATURES_SCHEMA.names
    )
