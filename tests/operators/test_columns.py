import pytest

from matchframe.operators.columns import (
    DEFAULT_MAX_SEASONS,
    MAX_SEASONS_SETTING,
    get_distinct_seasons,
)


def test_distinct_seasons_are_sorted_and_exclude_null(spark):
    assert get_distinct_seasons(
        spark.range(100).selectExpr("nullif(2022 - id % 3, 2021) AS season")
    ) == [2020, 2022]


def test_rejects_high_cardinality_season_column(spark):
    with pytest.raises(ValueError, match="cannot hold years"):
        get_distinct_seasons(spark.range(DEFAULT_MAX_SEASONS + 1).toDF("season"))


def test_max_seasons_is_configurable(spark, configure):
    configure(MAX_SEASONS_SETTING, 2 * DEFAULT_MAX_SEASONS)
    assert (
        len(get_distinct_seasons(spark.range(DEFAULT_MAX_SEASONS + 1).toDF("season")))
        == DEFAULT_MAX_SEASONS + 1
    )
