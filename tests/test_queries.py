"""Check each query against its reference SQL, where one exists."""

import sys

import pytest

from matchframe.queries.catalog import all_queries
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import assert_distributed

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}

# The main jobs are also checked against typical data.
MAIN_JOBS = ["clean_matches", "analyze_features", "backtest_summary"]
MAIN_JOBS += ["audit_features", "encode_new_matches"]

# Together, these queries cover every code path that splits a group too large for one task.
SPLITTING = [
    "prematch_rank",
    "infer_leagues",
    "team_networks",
    "feature_histograms",
    "audit_forecasts",
    "audit_features",
]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_edge_case_data(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    expected = run_sql(odd_dir, REFERENCE_SQL[name])
    assert len(expected)
    assert_distributed(result_df)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_reference_sql_on_typical_data(spark, small_dir, name):
    assert_same_rows(
        QUERIES[name](spark, small_dir), run_sql(small_dir, REFERENCE_SQL[name])
    )


@pytest.mark.parametrize("name", SPLITTING)
def test_matches_reference_sql_with_oversized_groups(spark, odd_dir, limit_tasks, name):
    limit_tasks(8)
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL[name])
    )
