import hashlib

import pytest

from matchframe.operators import ordering, sampling
from tests.support.rows import collect_sorted_tuples


def sort_by_seeded_hash(ids, seed=101):
    return sorted(
        ids, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


@pytest.mark.parametrize(
    "rows, test_rows", [(0, 0), (1, 1), (11, 3), (15, 3), (20_000, 4000)]
)
def test_default_test_size_is_20_percent_rounded_up(
    spark, limit_tasks, rows, test_rows
):
    limit_tasks(1)
    split_df = sampling.train_test_split(spark.range(rows).toDF("match_id"))
    test_ids = [
        key
        for (key,) in collect_sorted_tuples(
            split_df.filter("split = 'test'"), "match_id"
        )
    ]
    assert test_ids == sorted(sort_by_seeded_hash(range(rows))[:test_rows])


def test_split_with_custom_seed_and_test_size(spark):
    split_df = sampling.train_test_split(
        spark.range(100), key="id", test_size=0.07, seed=5
    )
    assert {row.id for row in split_df.filter("split = 'test'").collect()} == set(
        sort_by_seeded_hash(range(100), seed=5)[:7]
    )


@pytest.mark.parametrize("rows_per_task", [500_000, 1])
def test_stratified_folds_are_assigned_round_robin_in_hash_order(
    spark, limit_tasks, monkeypatch, rows_per_task
):
    limit_tasks(rows_per_task)
    monkeypatch.setattr(ordering, "MAX_SLICES", 12)
    df = spark.range(3000).selectExpr("id AS match_id", "IF(id < 2900, 2, 0) AS label")
    strata = (range(2900), range(2900, 3000))
    expected = sorted(
        (key, rank % 4)
        for ids in strata
        for rank, key in enumerate(sort_by_seeded_hash(ids))
    )
    assert (
        collect_sorted_tuples(
            sampling.stratified_folds(df, [4]), "match_id", "fold_of_4"
        )
        == expected
    )
