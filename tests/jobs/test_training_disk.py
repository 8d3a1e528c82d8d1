"""Test that disk usage does not accumulate across the steps of a training run."""

import os

import pytest
from matchframe.ml.dataset import Dataset
from matchframe.runtime import session_setting


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(key)
    first_context = session_setting(spark, key, 7)
    first_context.__enter__()
    with session_setting(spark, key, 7):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == original_value


@pytest.fixture
def thirty_predictors(spark):
    feature_names = [f"x{i}" for i in range(30)]
    feature_exprs = [
        f"double(pmod(hash(id, '{name}'), 12)) AS {name}" for name in feature_names
    ]
    df = spark.range(8000).selectExpr(
        "id AS match_id", "id % 3 AS label", *feature_exprs
    )
    with Dataset(df, feature_names, part="match_id % 2") as dataset:
        yield dataset
