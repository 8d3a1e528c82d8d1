"""Check that packed joins reduce shuffle size on large archives without changing the features."""

import re
from datetime import datetime

import pytest

from matchframe.operators import packed
from matchframe.operators.features import build_features, fixture_features
from matchframe.operators.skew import HotKeys, join_on, size_aware_join
from matchframe.runtime import materialize
from matchframe.schemas import FIXTURES_SCHEMA
from matchframe.sources.csv_files import write_csv
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan, capture_plans
from tests.support.rows import frame, make_match
from tests.support.traffic import collect_with_shuffle_bytes


def make_edge_case_matches():
    """Build synthetic matches with substring team names, null names and dates, a hot-key guest team and duplicates."""
    names = [
        "Ash",
        "Ash B",
        "Elm",
        "Elm II",
        "Oak",
        "Fir",
        "Yew",
        "",
        None,
        *[f"Club {i}" for i in range(40)],
    ]
    matches = [
        make_match(
            i,
            None,
            names[i % 49],
            names[i // 7 % 13] if i % 5 else "Guest",
            i % 4,
            i % 3,
            2020 + i % 2,
        )
        | {"date": datetime(2020 + i % 2, 1 + i % 11, 5) if i % 23 else None}
        for i in range(400)
    ]
    return matches + [matches[1] | {"match_id": 1000 + i // 2} for i in range(60)]


@pytest.mark.parametrize("how", ["left", "full", "semi", "anti"])
def test_packed_join_matches_native_join_on_null_and_duplicate_keys(
    spark, limit_tasks, monkeypatch, how
):
    monkeypatch.setattr(packed, "_JOINED_TOGETHER", 16)
    left_df = spark.range(0, 300, 1, 2).selectExpr(
        "id", "nullif(string(id % 40), '3') AS a", "nullif(id % 3, 0) AS b"
    )
    right_df = spark.range(0, 200, 1, 2).selectExpr(
        "nullif(string(id % 50 + 9), '12') a", "nullif(id % 2, 0) b", "id c"
    )
    limit_tasks(100)
    joined_df = size_aware_join(
        left_df, right_df, ["a", "b"], how, 300, null_safe=["b"]
    )
    assert "MapInArrow" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, join_on(left_df, right_df, ["a", "b"], how, null_safe=["b"])
    )


def test_packed_joins_produce_same_features(spark, limit_tasks):
    matches = frame(spark, make_edge_case_matches()).coalesce(2)
    expected = build_features(matches).toArrow()
    limit_tasks(200)
    assert_same_rows(build_features(matches), expected)


def test_packed_joins_reduce_shuffle_bytes_by_more_than_half(
    spark, configure, limit_tasks
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    column_exprs = {
        "match_id": "id",
        "date": "timestampadd(DAY, id DIV 400, TIMESTAMP_NTZ '2020-08-01')",
        "home_team": "'Club ' || id % 400",
        "away_team": "'Club ' || (id + id DIV 400 % 9 + 1) % 400",
        "home_score": "id % 7",
    }
    base_df = spark.range(0, 60_000, 1, 1).crossJoin(
        frame(spark, [make_match(0, None, "Ash", "Elm")]).hint("broadcast")
    )
    matches = base_df.selectExpr(
        *[f"{column_exprs.get(name, name)} AS {name}" for name in base_df.columns[1:]]
    )
    baseline_df = build_features(matches)
    expected, baseline_bytes = collect_with_shuffle_bytes(spark, lambda: baseline_df)
    limit_tasks(50_000)
    packed_df = build_features(matches)
    actual, packed_bytes = collect_with_shuffle_bytes(spark, lambda: packed_df)
    assert_same_rows(actual, expected)
    assert packed_bytes < baseline_bytes / 2


def test_compat_features_use_packed_substring_lookups_on_large_archive(
    spark, limit_tasks, monkeypatch
):
    matches = frame(spark, make_edge_case_matches()).coalesce(2)
    expected = build_features(matches, compat=True).toArrow()
    limit_tasks(200)
    plans = capture_plans(monkeypatch, spark)
    assert_same_rows(build_features(matches, compat=True), expected)
    # Two tables are materialized for the team name lookups: one for kickoffs and one for head-to-head meetings.
    assert sum("MapInArrow" in plan for plan in plans) == 2


def test_fixture_features_are_unchanged_when_large_history_is_partitioned_by_team_pair(
    spark, limit_tasks
):
    matches = frame(spark, make_edge_case_matches()).coalesce(2)
    fixtures = matches.filter("match_id % 9 = 1").select(*FIXTURES_SCHEMA.names)
    expected = fixture_features(fixtures, matches).toArrow()
    limit_tasks(400)
    actual = fixture_features(fixtures, matches)
    assert re.search(
        r"hashpartitioning\(team_a#\d+, team_b#\d+, \d+\), REPARTITION_BY_NUM",
        get_physical_plan(actual),
    )
    assert_same_rows(actual, expected)


def test_large_archive_and_team_states_are_packed_once_for_home_and_away_joins(
    spark, limit_tasks, monkeypatch
):
    limit_tasks(200)
    monkeypatch.setattr(HotKeys, "find", lambda *_: HotKeys())
    matches = frame(spark, make_edge_case_matches()).coalesce(2)
    features = build_features(matches)
    # Three MapInArrow nodes attach the last meetings, two pack the inputs, and two join the home and away sides.
    assert len(re.findall(r"\(\d+\) MapInArrow", get_physical_plan(features))) == 7
    limit_tasks(500)
    assert_same_rows(features, build_features(matches))
