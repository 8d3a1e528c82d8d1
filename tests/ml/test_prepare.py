import pytest

from matchframe.ml import prepare
from matchframe.ml.scaling import Scaler
from matchframe.queries import steps
from matchframe.runtime import small_table
from tests.support.rows import read_rows, collect_sorted_tuples


def test_scaler_does_not_clip_and_handles_constant_columns(spark):
    schema = "goals double, flat double"
    scaler = Scaler.fit(
        small_table(spark, [(-2, 7), (6, 7)], schema), ["goals", "flat"]
    )
    unseen_df = small_table(spark, [(2, 7), (10, 9)], schema)
    assert collect_sorted_tuples(scaler.transform(unseen_df)) == [(0.5, 0), (1.5, 2)]
    assert collect_sorted_tuples(
        scaler.inverse(scaler.transform(unseen_df))
    ) == collect_sorted_tuples(unseen_df)


def test_one_hot_creates_one_column_per_observed_category(spark, odd_dir):
    categories = ["-33", "AWAY_TEAM", "HOME_TEAM", "VOID"]
    encoded_df = steps.one_hot(spark, odd_dir)
    assert encoded_df.columns == [
        "match_id",
        *[f"ls_winner_{category}" for category in categories],
    ]
    rows = read_rows(odd_dir, "match_features")
    assert collect_sorted_tuples(encoded_df) == sorted(
        (row["match_id"], *[row["ls_winner"] == category for category in categories])
        for row in rows
    )


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many"):
        prepare.one_hot(spark.range(5000).selectExpr("string(id) AS name"), ["name"])
