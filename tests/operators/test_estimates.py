"""Check that approximations meet their error bounds and statistics are accurate to floating-point tolerance."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from matchframe.operators.correlation import (
    _compute_pairwise_moments,
    correlation_pairs,
)
from matchframe.operators.distributions import PERCENTS, feature_histograms
from matchframe.queries.analysis import approx_feature_quantiles
from matchframe.schemas import NUMERIC_FEATURES
from tests.support.plans import get_physical_plan
from tests.support.rows import collect_by_key, read_rows, collect_sorted_tuples


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    quantiles = collect_by_key(
        approx_feature_quantiles(spark, data_dir), "feature", "percent"
    )
    rows = read_rows(data_dir, "match_features")
    assert len(quantiles) == len(NUMERIC_FEATURES) * len(PERCENTS)
    for (feature, percent), estimate in quantiles.items():
        values = np.sort([row[feature] for row in rows if row[feature] is not None])
        assert estimate.n == len(values)
        if len(values):
            ranks = np.flatnonzero(values == estimate.value) + 1
            assert (
                np.abs(ranks - len(values) * percent / 100).min()
                <= 0.001 * len(values) + 1
            )
        else:
            assert estimate.value is None


def test_correlation_is_numerically_stable_across_partitions(spark):
    df = spark.range(0, 3000, 1, 7).selectExpr(
        "1e9D + id AS far",
        "id % 17 + id / 100 AS near",
        "0.1D AS flat",
        "IF(id = 5, 1, NULL) AS once",
    )
    pairs = correlation_pairs(df, df.columns)
    assert "Window" not in get_physical_plan(pairs)
    actual = collect_by_key(pairs, "feature_a", "feature_b")
    ids = np.arange(3000)
    assert actual["far", "near"].correlation == pytest.approx(
        np.corrcoef(ids, ids % 17 + ids / 100)[0, 1], abs=1e-10
    )
    assert actual["far", "flat"][2:] == (3000, None)
    assert actual["far", "once"][2:] == (1, None)


def test_histogram_with_fixed_bin_count_puts_maximum_in_last_bin(spark):
    counts = feature_histograms(
        spark.range(11).selectExpr("id", "7 AS flat"), ["id", "flat"], bins=2
    )
    assert collect_sorted_tuples(counts, "feature", "bin", "row_count") == [
        ("flat", 0, 11),
        ("id", 0, 5),
        ("id", 1, 6),
    ]


def test_pairwise_moments_use_bounded_memory_on_large_partition():
    rng = np.random.default_rng(0)
    batch = pa.record_batch({name: rng.random(10_000) for name in NUMERIC_FEATURES})
    tracemalloc.start()
    try:
        row_count = sum(
            moments["rows"][0].as_py()
            for moments in _compute_pairwise_moments([batch] * 30)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row_count == 300_000
    assert peak_bytes < 50e6
