"""Feature distribution statistics: histograms, pairwise 2D histograms, percentiles and drift between seasons."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from matchframe.operators.ordering import OrderedGroups
from matchframe.operators.skew import HotKeys
from matchframe.runtime import materialize, materialize_with_count, measure
from matchframe.schemas import MISSING_SENTINEL

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a normalized rank error of at most 0.04% with 99% confidence.
SKETCH_SIZE = 8192
# Pre-merge sketches in groups of this many partitions so that no single task has to merge them all.
_SKETCHES_PER_MERGE = 1000


def unpivot_features(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per value. ``feature`` is the column index, which is faster to group by than the name."""
    values_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return df.selectExpr(
        *id_columns, f"posexplode(array({values_sql})) AS (feature, value)"
    )


def column_name_sql(index: str, columns: Sequence[str]) -> str:
    """Return SQL that maps a column ``index`` from :func:`unpivot_features` back to the column name."""
    return f"get(array({', '.join(map(repr, columns))}), {index})"


def _bin_index_sql(value: str, lo: str, hi: str, bins: str) -> str:
    """Return SQL for a value's zero-based, equal-width bin index. The last bin includes the maximum."""
    index_sql = f"least(floor(({value} - {lo}) * {bins} / ({hi} - {lo})), {bins} - 1)"
    return f"CASE WHEN {value} < {hi} THEN {index_sql} WHEN {value} = {hi} THEN IF({lo} = {hi}, 0, {bins} - 1) END"


def feature_histograms(
    df: DataFrame, columns: Sequence[str], bins: int | str = "auto"
) -> DataFrame:
    """Count each column's values in equal-width bins between its minimum (``lo``) and maximum (``hi``).

    ``auto`` uses the larger of the Sturges and Freedman-Diaconis bin counts. The table is scanned
    once to compute value counts, from which both the exact quartiles and the bins are derived.
    """
    value_counts, distinct_count = materialize_with_count(
        unpivot_features(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(expr("count(*) AS rows"))
    )
    # These summaries have one row per column, so they are always small enough to broadcast.
    ranges = value_counts.groupBy("feature").agg(
        *map(expr, ["sum(rows) AS n", "min(value) AS lo", "max(value) AS hi"])
    )
    if bins == "auto":
        ranges = _with_interquartile_range(value_counts, distinct_count, ranges)
        sturges = "length(bin(n - 1)) + 1"
        bins = f"greatest({sturges}, ceil(try_divide((hi - lo) * pow(n, 1D / 3), 2 * quartile_range)))"
    bin_specs = ranges.selectExpr(
        "feature", f"IF(lo = hi, 1L, {bins}) AS bins", "lo", "hi"
    )
    return (
        value_counts.join(broadcast(bin_specs), "feature")
        .groupBy(
            "feature",
            expr(f"{_bin_index_sql('value', 'lo', 'hi', 'bins')} AS bin"),
            "bins",
            "lo",
            "hi",
        )
        .agg(F.sum("rows").alias("row_count"))
        .selectExpr(
            f"{column_name_sql('feature', columns)} AS feature",
            "bin",
            "row_count",
            "bins",
            "lo",
            "hi",
        )
    )


def _with_interquartile_range(
    value_counts: DataFrame, distinct_count: int, ranges: DataFrame
) -> DataFrame:
    def quantile_sql(q: float) -> str:
        position = f"(n - 1) * {q}D"
        lower, upper = (
            f"min(value) FILTER (WHERE through > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))"

    cumulative = OrderedGroups.of(
        value_counts, ["feature"], ["value"], distinct_count
    ).running(sums={"through": "rows"})
    return (
        cumulative.frame()
        .join(broadcast(ranges), "feature")
        .groupBy(*ranges.columns)
        .agg(expr(f"{quantile_sql(0.75)} - {quantile_sql(0.25)} AS quartile_range"))
    )


def pairwise_distributions(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 20,
    ranges: Mapping[str, Sequence[float | None]] | None = None,
) -> DataFrame:
    """Compute a ``bins`` by ``bins`` 2D histogram for every pair of columns.

    Pass precomputed ``ranges`` (each column's minimum and maximum) to avoid an extra scan.
    """
    ranges = ranges or measure(
        df,
        **{
            name: f"array(double(min(`{name}`)), double(max(`{name}`)))"
            for name in columns
        },
    )
    bounds = {
        name: [f"{bound or 0.0!r}D" for bound in ranges[name]] for name in columns
    }
    binned = df.selectExpr(
        *[
            _bin_index_sql(f"double(`{name}`)", *bounds[name], str(bins))
            for name in columns
        ]
    ).toDF(*columns)
    schema = "feature_x string, feature_y string, bin_x bigint, bin_y bigint, row_count bigint"
    partial_counts = binned.mapInArrow(
        partial(_compute_2d_histograms, columns=columns, bins=bins), schema
    )
    return partial_counts.groupBy("feature_x", "feature_y", "bin_x", "bin_y").agg(
        F.sum("row_count").alias("row_count")
    )


def _compute_2d_histograms(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], bins: int
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's counts for all pairs of binned columns, without exploding each row per pair."""
    x, y = np.triu_indices(len(columns), k=1)
    # Nulls are counted in an extra bin, which is dropped at the end.
    grid_size = bins + 1
    counts = np.zeros((len(x), grid_size * grid_size), dtype=np.int64)
    for batch in batches:
        binned = [column.fill_null(bins).to_numpy() for column in batch.columns]
        for pair, histogram in enumerate(counts):
            histogram += np.bincount(
                binned[x[pair]] * grid_size + binned[y[pair]], minlength=len(histogram)
            )
    histograms = counts.reshape(-1, grid_size, grid_size)[:, :bins, :bins]
    (pair, bin_x, bin_y), names = np.nonzero(histograms), np.array(columns)
    bin_keys = {
        "feature_x": names[x[pair]],
        "feature_y": names[y[pair]],
        "bin_x": bin_x,
        "bin_y": bin_y,
    }
    yield pa.record_batch({**bin_keys, "row_count": histograms[pair, bin_x, bin_y]})


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTS,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Estimate each column's percentiles with KLL sketches. Each ``value`` is one of its ``n`` observed values."""
    quantiles_sql = ", ".join(
        f"{percent}L, IF(n > 0, kll_sketch_get_quantile_double(sketch, {percent / 100}D), NULL)"
        for percent in percentiles
    )
    return (
        unpivot_features(
            df.withColumn(
                "lot", expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
            ),
            columns,
            "lot",
        )
        .groupBy("feature", "lot")
        .agg(
            expr("count(value) AS n"),
            expr(f"kll_sketch_agg_double(value, {sketch_size}) AS sketch"),
        )
        .groupBy("feature")
        .agg(
            expr("sum(n) AS n"),
            expr(f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch"),
        )
        .selectExpr(
            "feature",
            "n",
            f"stack({len(percentiles)}, {quantiles_sql}) AS (percent, value)",
        )
        .selectExpr(
            f"{column_name_sql('feature', columns)} AS feature", "percent", "n", "value"
        )
    )


def season_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics and the Kolmogorov-Smirnov distance to the prior season, per season and column."""
    value_counts, distinct_count = materialize_with_count(
        unpivot_features(df, columns, "season")
        .groupBy(
            "season", "feature", expr(f"nullif(value, {MISSING_SENTINEL}) AS value")
        )
        .agg(expr("count(*) AS rows"))
    )
    keys = ["season", "feature"]
    summary = materialize(
        value_counts.groupBy(*keys)
        .agg(
            expr("sum(IF(value IS NULL, 0, rows)) AS known"),
            expr("sum(IF(value IS NULL, rows, 0)) AS missing"),
            expr("sum(value * rows) AS total"),
        )
        .selectExpr(
            *keys,
            "known",
            "missing",
            "try_divide(total, known) AS mean",
            "sum(known) OVER (PARTITION BY feature ORDER BY season RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
            " AS known_before",
        )
    )
    # Emit each count twice: for its own season and as the baseline for the next season.
    aligned_counts = (
        value_counts.filter("value IS NOT NULL")
        .selectExpr(
            "feature",
            "value",
            "stack(2, season, rows, 0L, season + 1, 0L, rows) AS (season, now, past)",
        )
        .groupBy(*keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("past").alias("past"))
    )
    cumulative = OrderedGroups.of(
        aligned_counts, keys, ["value"], distinct_count
    ).running(sums={"now_sum": "now", "past_sum": "past"})
    cdf_diff_sql = (
        "abs(try_divide(now_sum, known) - try_divide(past_sum, known_before))"
    )
    with_totals = HotKeys.among(aligned_counts, distinct_count, keys).left_join(
        cumulative.frame(), summary, keys, deal_by="value"
    )
    drift = with_totals.groupBy(*keys).agg(expr(f"max({cdf_diff_sql}) AS drift"))
    return summary.join(drift, keys, "left").selectExpr(
        "season",
        f"{column_name_sql('feature', columns)} AS feature",
        "known",
        "missing",
        "mean",
        "drift",
    )
