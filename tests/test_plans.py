"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from matchframe.operators.cleaning import clean_matches
from matchframe.operators.features import build_features
from matchframe.plans.analysis import run_analysis
from matchframe.plans.ingest import run_cleaning
from matchframe.queries import analysis, form, teams
from matchframe.queries.inputs import (
    archive,
    export_table_to_csv,
    load_table,
    table_path,
)
from tests.support.plans import assert_distributed, get_physical_plan, capture_plans


def test_cleaning_runs_in_one_stage_and_parses_each_field_once(spark, small_dir):
    plan = get_physical_plan(
        clean_matches(load_table(spark, small_dir, "raw_matches"), strict=False)
    )
    assert not re.search("Exchange|Python|Arrow|Pandas|remarks", plan)
    assert plan.count("RLIKE") == 7


def test_features_use_no_python_udfs(spark, small_dir):
    features_df = build_features(archive(spark, small_dir))
    assert_distributed(features_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(features_df))


def test_features_compute_state_windows_once_and_scan_five_times(
    spark, small_dir, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plans = capture_plans(monkeypatch, spark)
    build_features(archive(spark, small_dir)).collect()
    # One scan each for the input extent, ranks, team states, head-to-head history and the matches themselves.
    assert "".join(plans).count("cleaned_matches.parquet") == 5
    assert len(re.findall(r"Window .* AS points_1_back#", "".join(plans))) == 1
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_analysis_scans_once_per_report(
    spark, small_dir, configure, monkeypatch, tmp_path
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plans = capture_plans(monkeypatch, spark)
    run_analysis(spark, table_path(small_dir, "match_features"), str(tmp_path))
    assert "".join(plans).count("match_features.parquet") == 3


def test_target_correlations_use_one_scan_and_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(analysis.target_correlations(spark, small_dir))
    assert plan.count("ReadSchema") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_cleaning_job_scans_csv_once(spark, small_dir, monkeypatch, tmp_path):
    source_path = export_table_to_csv(spark, small_dir, "raw_matches")
    plans = capture_plans(monkeypatch, spark)
    run_cleaning(spark, source_path, f"{tmp_path}/cleaned", f"{tmp_path}/rejected")
    assert "".join(plans).count("FileScan csv") == 1


def test_team_history_pushes_down_filters(spark, small_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(teams.team_history(spark, small_dir))
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(season,2022)",
            "EqualTo(away_team,Touring XI)",
            "LessThan(date",
        )
    )


def test_season_totals_use_one_column_pruned_scan_and_partial_aggregation(
    spark, small_dir
):
    plan = get_physical_plan(teams.season_totals(spark, small_dir))
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    assert not re.search("match_name|date|odd", read_schema)
    assert "partial_sum" in plan


@pytest.mark.parametrize("query", [form.longest_streaks, form.last_three_matches])
def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial",
        get_physical_plan(query(spark, small_dir)),
    )
