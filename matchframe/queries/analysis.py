"""Feature table profiling queries: correlations, counts and distributions."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import (
    columns,
    correlation,
    distributions,
    profiling,
    sampling,
)
from matchframe.plans.analysis import run_analysis, run_audit
from matchframe.queries.inputs import export_table_to_csv, load_feature_table
from matchframe.queries.models import HOLDOUT_SPLIT_SQL
from matchframe.runtime import scratch_folder, spread
from matchframe.schemas import (
    MATCH_FEATURES_SCHEMA,
    NUMERIC_FEATURES,
    PLOTTED_FEATURES,
    SIDE_PREFIXES,
    TEAM_FEATURES,
)

SAMPLE_PER_OUTCOME = 500

_CELLS = " UNION ALL ".join(
    f"SELECT match_id, season, winner, '{name}' AS feature, {name}::DOUBLE AS x FROM match_features"
    for name in NUMERIC_FEATURES
)
_PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature column's type, non-null count, missing-value sentinel count and range."""
    return profiling.table_profile(load_feature_table(spark, data_dir))


def _profile_sql(position: int, name: str, kind: str) -> str:
    numeric_expr = name if kind in ("bigint", "double") else "NULL"
    is_sentinel = "false" if kind == "timestamp_ntz" else f"{name} = '-33'"
    return f"""
    SELECT '{name}' AS column_name, {position}::BIGINT AS position, '{kind}' AS data_type, count(*) AS row_count,
        count({name}) AS non_null, count(*) FILTER ({is_sentinel}) AS markers, min({numeric_expr})::DOUBLE AS min_value,
        max({numeric_expr})::DOUBLE AS max_value
    FROM match_features"""


TABLE_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(position, field.name, field.dataType.simpleString())
    for position, field in enumerate(MATCH_FEATURES_SCHEMA, 1)
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per outcome to show the class balance of the training data."""
    return profiling.value_counts(load_feature_table(spark, data_dir), "winner")


VALUE_COUNTS_SQL = (
    "SELECT winner, count(*) AS row_count FROM match_features GROUP BY winner"
)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the home win, away win and draw indicators."""
    with_indicators = columns.outcome_indicators(load_feature_table(spark, data_dir))
    return correlation.target_correlations(
        with_indicators, NUMERIC_FEATURES, list(columns.OUTCOME_INDICATORS)
    )


TARGET_CORRELATIONS_SQL = f"""
WITH targets AS (
    SELECT match_id, target, (winner = outcome)::DOUBLE AS y FROM match_features,
        (VALUES ('winner_h', 'HOME_TEAM'), ('winner_a', 'AWAY_TEAM'), ('winner_d', 'DRAW')) t (target, outcome))
SELECT target, feature, {_PEARSON} AS correlation FROM (
    SELECT target, feature, x, if(x IS NULL, NULL, y) AS y FROM targets JOIN ({_CELLS}) USING (match_id)
    UNION ALL SELECT target, target, y, y FROM targets)
GROUP BY ALL"""


def analyze_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job: rank features by correlation with each outcome, and report season, winner and non-null counts."""
    return run_analysis(
        spark,
        export_table_to_csv(spark, data_dir, "match_features"),
        scratch_folder(spark, "analysis"),
    )


ANALYZE_FEATURES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY section ORDER BY round(value, 9) DESC NULLS LAST, item) AS position FROM (
    SELECT target AS section, feature AS item, correlation AS value FROM ({TARGET_CORRELATIONS_SQL})
    UNION ALL SELECT 'season', season::VARCHAR, count(*) FROM match_features GROUP BY season
    UNION ALL SELECT 'winner', * FROM ({VALUE_COUNTS_SQL})
    UNION ALL SELECT 'non_null', column_name, non_null FROM ({TABLE_PROFILE_SQL}))"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return correlation.correlation_pairs(
        load_feature_table(spark, data_dir), NUMERIC_FEATURES
    )


FEATURE_CORRELATIONS_SQL = f"""
WITH cells AS ({_CELLS})
SELECT feature_a, feature_b, count(x) AS pairs, {_PEARSON} AS correlation FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM cells a JOIN cells b ON a.match_id = b.match_id AND a.feature < b.feature)
GROUP BY ALL"""


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram per feature, with the bin count derived from the data."""
    return distributions.feature_histograms(
        load_feature_table(spark, data_dir), NUMERIC_FEATURES
    )


FEATURE_HISTOGRAMS_SQL = f"""
WITH cells AS (FROM ({_CELLS}) WHERE x IS NOT NULL),
layout AS (
    SELECT feature, lo, hi, CASE WHEN lo = hi THEN 1 WHEN q = 0 THEN ceil(log2(n) + 1)
        ELSE greatest(ceil(log2(n) + 1), ceil((hi - lo) * pow(n, 1 / 3) / (2 * q))) END::BIGINT AS bins
    FROM (
        SELECT feature, count(*) AS n, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS q
        FROM cells GROUP BY feature))
SELECT feature, CASE WHEN x = hi THEN bins - 1 ELSE floor((x - lo) * bins / (hi - lo)) END::BIGINT AS bin,
    count(*) AS row_count, bins, lo, hi
FROM cells JOIN layout USING (feature) GROUP BY ALL"""


def pairwise_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each pair of plotted features."""
    return distributions.pairwise_distributions(
        load_feature_table(spark, data_dir), PLOTTED_FEATURES
    )


PAIRWISE_DISTRIBUTIONS_SQL = f"""
WITH binned AS (
    SELECT match_id, feature,
        CASE WHEN lo = hi THEN 0 ELSE least(19, floor((x - lo) * 20 / (hi - lo))) END::BIGINT AS bin
    FROM (SELECT *, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi FROM ({_CELLS}))
    WHERE x IS NOT NULL AND feature IN {PLOTTED_FEATURES})
SELECT a.feature AS feature_x, b.feature AS feature_y, a.bin AS bin_x, b.bin AS bin_y, count(*) AS row_count
FROM binned a JOIN binned b USING (match_id)
WHERE list_position({list(PLOTTED_FEATURES)}, a.feature) < list_position({list(PLOTTED_FEATURES)}, b.feature)
GROUP BY ALL"""


def season_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between consecutive seasons."""
    return distributions.season_drift(
        load_feature_table(spark, data_dir), NUMERIC_FEATURES
    )


SEASON_FEATURE_DRIFT_SQL = f"""
WITH cells AS (SELECT season, feature, nullif(x, -33) AS x FROM ({_CELLS})),
counts AS (SELECT season, feature, x, count(*) AS n FROM cells WHERE x IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT season, feature, edge, coalesce(sum(n) FILTER (x <= edge), 0) / sum(n) AS share
    FROM counts JOIN (SELECT DISTINCT feature, x AS edge FROM counts) USING (feature) GROUP BY ALL),
drifts AS (
    SELECT a.season, a.feature, max(abs(a.share - b.share)) AS drift
    FROM shares a JOIN shares b ON a.feature = b.feature AND a.edge = b.edge AND a.season = b.season + 1 GROUP BY ALL)
SELECT season, feature, count(x) AS known, count(*) - count(x) AS missing, avg(x) AS mean, drift
FROM cells LEFT JOIN drifts USING (season, feature) GROUP BY ALL"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per feature, for outlier checks and bin widths."""
    return distributions.approx_quantiles(
        spread(load_feature_table(spark, data_dir)), NUMERIC_FEATURES
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample stratified by outcome, small enough for scatter plots."""
    plot_df = load_feature_table(spark, data_dir).select(
        "match_id", "winner", *PLOTTED_FEATURES
    )
    return sampling.sample_per_group(plot_df, "winner", SAMPLE_PER_OUTCOME)


SCATTER_SAMPLE_SQL = f"""
SELECT match_id, winner, {", ".join(PLOTTED_FEATURES)},
    greatest(1, count(*) OVER (PARTITION BY winner) / {SAMPLE_PER_OUTCOME}) AS weight
FROM match_features
QUALIFY row_number() OVER (PARTITION BY winner ORDER BY md5('101:' || match_id), match_id) <= {SAMPLE_PER_OUTCOME}"""


def audit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality violations per feature row: nulls, inconsistent values, duplicates and train/test leakage."""
    return run_audit(
        spark,
        export_table_to_csv(spark, data_dir, "match_features"),
        scratch_folder(spark, "findings"),
    )


_SIDES = " UNION ALL ".join(
    f"""SELECT match_id, season, date, nullif({team}, '-33') AS team,
        {", ".join(f"{prefix}{name} AS {name}" for name in TEAM_FEATURES)} FROM match_features"""
    for team, prefix in SIDE_PREFIXES.items()
)
AUDIT_FEATURES_SQL = f"""
WITH sides AS ({_SIDES}), matches AS (
    SELECT * FROM match_features JOIN ({HOLDOUT_SPLIT_SQL}) USING (match_id) WHERE '-33' NOT IN (home_team, away_team)
), copies AS (
    SELECT one.match_id, other.match_id > one.match_id AS is_repeat,
           one.split = 'test' AND other.split = 'train' AS leaks
    FROM matches one JOIN matches other USING (season, date, home_team, away_team)
)
SELECT match_id, 'unfilled' AS rule FROM match_features
WHERE {" OR ".join(f"{name} IS NULL" for name in (*NUMERIC_FEATURES, "ls_winner"))}
UNION SELECT match_id, 'repeat' FROM copies WHERE is_repeat
UNION SELECT match_id, 'leak' FROM copies WHERE leaks
UNION SELECT match_id, 'record' FROM sides WHERE points < 2 * wins + draws
UNION SELECT match_id, 'streak' FROM sides
WHERE len([1 FOR run IN [win_streak, loss_streak, draw_streak] IF run > 0]) > 1
UNION SELECT one.match_id, 'rank' FROM sides one JOIN sides other USING (team)
WHERE other.season = one.season AND other.rank <> one.rank
   OR other.season = one.season - 1 AND other.rank <> one.ls_rank
UNION SELECT one.match_id, 'falling' FROM sides one JOIN sides other USING (team, season)
WHERE other.date < one.date AND (other.points > one.points OR other.goals > one.goals OR other.goals_sf > one.goals_sf)
"""
