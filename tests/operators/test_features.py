from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, when

from matchframe.functions.outcomes import PointScheme
from matchframe.operators import form
from matchframe.operators.cleaning import clean_matches, match_points
from matchframe.operators.features import build_features, fixture_features
from matchframe.operators.sides import team_history
from matchframe.queries.inputs import archive
from matchframe.schemas import (
    FIXTURES_SCHEMA,
    MATCH_FEATURES_SCHEMA,
    RAW_MATCHES_SCHEMA,
    TEAM_FEATURES,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    SAMPLE_RAW_MATCHES,
    collect_by_key,
    frame,
    make_match,
    collect_sorted_tuples,
)

# Hand-computed from SAMPLE_RAW_MATCHES: the 15 features and `ls_winner`, keyed by match ID and side prefix.
EXPECTED_FEATURES = {
    (1, "ht_"): (1, -33, -33, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, "-33"),
    (4, "ht_"): (2, -33, 14, 1, 1 / 3, 1, 1 / 3, 3, 1, 0, 1, 1, 0, 0, 1, "HOME_TEAM"),
    (5, "ht_"): (1, -33, 7, 6, 2, 6, 2, 1, 1 / 3, 3, 0, 0, 3, 0, 0, "AWAY_TEAM"),
    (6, "ht_"): (1, -33, 7, 7, 5 / 3, 8, 2, 3, 1, 3, 1, 0, 0, 0, 1, "AWAY_TEAM"),
    (9, "at_"): (2, 1, 7, 2, 2 / 3, 10, 10 / 3, 2, 2 / 3, 1, 0, 0, 1, 0, 0, "DRAW"),
}
EXPECTED_FEATURES_COMPAT = {
    (4, "ht_"): (
        2,
        -33,
        14,
        1,
        1 / 3,
        1,
        1 / 3,
        3,
        1 / 3,
        0,
        1,
        1,
        0,
        0,
        1,
        "HOME_TEAM",
    ),
    (5, "ht_"): (1, -33, 7, 6, 2, 6, 2, 1, 4 / 3, 3, 0, 0, 3, 0, 0, "AWAY_TEAM"),
    (6, "ht_"): (1, -33, 7, 7, 5 / 3, 8, 8 / 3, 3, 2, 3, 1, 0, 0, 0, 1, "AWAY_TEAM"),
    (9, "at_"): (4, 1, 3, 0, 0, 10, 10 / 3, 2, 2 / 3, 0, 0, 1, 0, 1, 0, "AWAY_TEAM"),
}


@pytest.fixture(scope="module")
def ten_matches(spark):
    return clean_matches(frame(spark, SAMPLE_RAW_MATCHES, RAW_MATCHES_SCHEMA))


@pytest.fixture(scope="module")
def corner_cases(spark):
    matches = [
        make_match(1, "2020-08-01", "Ash", "Birch", 1, 1),
        make_match(2, "2020-08-01", "Ash", "Cedar", 0, 0),
        make_match(3, "2020-08-02 12:00", "Ash", "Birch"),
        make_match(4, "2020-08-01", "Elm", "Fir", 1, 0),
        make_match(5, "2020-08-01", "Oak", "Elm", 1, 0),
        make_match(6, "2020-08-09", "Elm", "Fir"),
        make_match(8, "2018-08-01", "Pine", "Yew", 1, 0, season=2018),
        make_match(7, "2018-08-01", "Pine", "Yew", 0, 1, season=2018),
        make_match(9, "2020-08-01", "Yew", "Pine"),
        make_match(10, None, "Ash", None),
    ]
    return collect_by_key(build_features(frame(spark, matches)), "match_id")


@pytest.fixture(scope="module")
def odd_features(spark, odd_dir):
    return spark.createDataFrame(
        build_features(archive(spark, odd_dir)).toArrow(), MATCH_FEATURES_SCHEMA
    )


@pytest.mark.parametrize(
    "compat, expected", [(False, EXPECTED_FEATURES), (True, EXPECTED_FEATURES_COMPAT)]
)
def test_features_match_hand_computed_values(spark, compat, expected):
    features = build_features(
        clean_matches(frame(spark, SAMPLE_RAW_MATCHES, RAW_MATCHES_SCHEMA), compat),
        compat,
    )
    assert features.schema.simpleString() == MATCH_FEATURES_SCHEMA.simpleString()
    rows = collect_by_key(features, "match_id")
    for (match_id, prefix), values in expected.items():
        assert (
            *[rows[match_id][prefix + name] for name in TEAM_FEATURES],
            rows[match_id].ls_winner,
        ) == values


def test_history_excludes_matches_with_same_kickoff(corner_cases):
    assert [
        (corner_cases[match_id].ht_points, corner_cases[match_id].ht_days_ls_match)
        for match_id in (1, 2)
    ] == [(0, -33)] * 2


def test_two_home_draws_with_same_kickoff_count_as_win(corner_cases):
    assert (
        corner_cases[3].ht_wins,
        corner_cases[3].ht_draws,
        corner_cases[3].ht_days_ls_match,
    ) == (1, 0, 1.5)


def test_worst_result_on_same_date_determines_streak_type(corner_cases):
    assert (corner_cases[6].ht_win_streak, corner_cases[6].ht_loss_streak) == (0, 2)


def test_last_meeting_spans_seasons_but_last_rank_requires_previous_season(
    corner_cases,
):
    assert (corner_cases[9].ls_winner, corner_cases[9].ht_ls_rank) == ("AWAY_TEAM", -33)


def test_rank_ties_are_broken_by_team_name(corner_cases):
    assert (corner_cases[7].ht_rank, corner_cases[7].at_rank) == (1, 2)


def test_match_with_null_date_and_opponent_keeps_only_rank(corner_cases):
    row = corner_cases[10]
    assert (row.ht_rank, row.ht_points, row.away_team, row.at_rank, row.at_points) == (
        1,
        0,
        "-33",
        -33,
        0,
    )


def test_form_window_includes_date_ties_at_lower_bound(spark):
    schedule = [
        (1, "Ash", "Elm"),
        (1, "Elm", "Ash"),
        (2, "Ash", "Elm"),
        (3, "Ash", "Elm"),
        (4, "Ash", "Elm"),
    ]
    draws = frame(
        spark,
        [
            make_match(match_id, f"2020-08-0{day}", *teams)
            for match_id, (day, *teams) in enumerate(schedule)
        ],
    )
    points = collect_sorted_tuples(
        form.recent_points(draws).filter("team = 'Ash'"), "date", "l_points"
    )
    assert [value for _, value in points] == [0, 2 / 3, 1, 4 / 3]


def test_custom_form_window_and_point_scheme(ten_matches):
    scheme = PointScheme(3, 1, 0)
    states = form.prematch_states(match_points(ten_matches, scheme), n=1, scheme=scheme)
    ash_state = states.filter("team = 'Ash' AND date = '2019-08-31'")
    assert collect_sorted_tuples(
        ash_state, "points", "l_points", "wins", "win_streak"
    ) == [(9, 3, 3, 3)]


def test_compat_goal_form_spans_full_season(ten_matches):
    ash_form = form.recent_goals(ten_matches, compat=True).filter(
        "team = 'Ash' AND date = '2019-09-07'"
    )
    assert collect_sorted_tuples(ash_form, "l_goals", "l_goals_sf") == [(8 / 3, 2)]


@pytest.mark.parametrize("venue, expected", [(None, [(1,), (3,)]), ("away", [(3,)])])
def test_team_history_cutoff_is_exclusive(ten_matches, venue, expected):
    assert (
        collect_sorted_tuples(
            team_history(ten_matches, "Ash", 2019, datetime(2019, 8, 24), venue),
            "match_id",
        )
        == expected
    )


def test_all_matches_are_preserved_and_teams_with_history_have_exactly_one_streak(
    spark, odd_dir, odd_features
):
    assert collect_sorted_tuples(odd_features, "match_id") == collect_sorted_tuples(
        archive(spark, odd_dir), "match_id"
    )
    streak_count_sql = " + ".join(f"int(ht_{name} > 0)" for name in form.STREAK_COLUMNS)
    assert odd_features.filter(
        f"{streak_count_sql} <> int(ht_days_ls_match > 0)"
    ).isEmpty()


def test_future_results_do_not_leak_into_features_except_ranks(
    spark, odd_dir, odd_features
):
    is_future = expr("date > TIMESTAMP_NTZ '2022-11-01'")
    overrides = {
        name: when(is_future, 9).otherwise(col(name))
        for name in ("home_score", "h_match_points")
    }
    rebuilt = build_features(
        archive(spark, odd_dir).withColumns(overrides).repartition(3)
    )
    rank_columns = [name for name in rebuilt.columns if name.endswith("rank")]
    assert_same_rows(
        rebuilt.filter(~is_future).drop(*rank_columns),
        odd_features.filter(~is_future).drop(*rank_columns),
    )


def test_fixture_features_equal_played_match_features(spark, odd_dir, odd_features):
    matches = archive(spark, odd_dir)
    actual = fixture_features(matches.select(*FIXTURES_SCHEMA.names), matches)
    assert_same_rows(actual, odd_features.select(*actual.columns))
