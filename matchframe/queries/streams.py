"""Queries that run each streaming job until it has processed all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.ml.bundle import refit_full, save_model
from matchframe.ml.prepare import FORECAST_PREDICTORS
from matchframe.plans import streams
from matchframe.queries.archive import (
    DECIDING_EVENTS_SQL,
    MERGE_RESULT_FEED_SQL,
    USABLE_EVENTS_SQL,
)
from matchframe.queries.betting import SETTLED_BETS_SQL, cents_sql, price_sql
from matchframe.queries.form import entries_sql
from matchframe.queries.inputs import load_feature_table, table_path
from matchframe.queries.models import LABEL_SQL
from matchframe.queries.teams import standings_sql
from matchframe.runtime import scratch_folder

FIRST_LIVE_SEASON = 2023


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest result files as they arrive, and return the per-file ingestion log."""
    return streams.follow_files(
        spark,
        table_path(data_dir, "result_files"),
        scratch_folder(spark, "file-loader"),
    )


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the live feed into typed, deduplicated events."""
    return streams.follow_feed(
        spark,
        table_path(data_dir, "result_feed"),
        scratch_folder(spark, "feed-cleaner"),
    )


STREAM_CLEAN_FEED_SQL = USABLE_EVENTS_SQL


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the archive's league standings as feed events arrive."""
    feed_path = table_path(data_dir, "result_feed")
    matches_path = table_path(data_dir, "cleaned_matches")
    return streams.follow_standings(
        spark, feed_path, matches_path, scratch_folder(spark, "live-standings")
    )


STREAM_STANDINGS_SQL = (
    f"WITH merged AS ({MERGE_RESULT_FEED_SQL}) {standings_sql('merged')}"
)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each team's running totals, form and streak for its next match."""
    return streams.follow_form(
        spark,
        table_path(data_dir, "cleaned_matches"),
        scratch_folder(spark, "live-form"),
    )


STREAM_TEAM_FORM_SQL = f"""
SELECT season, team, max(date) AS last_date, sum(points)::BIGINT AS points, sum(goals)::BIGINT AS goals,
    sum(goals_sf)::BIGINT AS goals_sf, sum(points) FILTER (recency <= 3) / 3 AS l_points,
    sum(goals) FILTER (recency <= 3) / 3 AS l_goals, sum(goals_sf) FILTER (recency <= 3) / 3 AS l_goals_sf,
    CASE min(points) FILTER (recency = 1) WHEN 2 THEN 'win' WHEN 0 THEN 'loss' ELSE 'draw' END AS streak_kind,
    sum(streak_counter) FILTER (recency = 1)::BIGINT AS streak
FROM (SELECT *, rank() OVER (PARTITION BY season, team ORDER BY date DESC) AS recency FROM ({entries_sql()}))
GROUP BY season, team"""


def stream_settle_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle open bets as results arrive, and return each model's bet counts and net return."""
    forecasts_path = table_path(data_dir, "forecasts")
    feed_path = table_path(data_dir, "result_feed")
    return streams.follow_bets(
        spark, forecasts_path, feed_path, scratch_folder(spark, "bet-account")
    )


STREAM_SETTLE_BETS_SQL = f"""
SELECT model, count(*) FILTER (withdrawn IS NULL) AS pending, count(*) FILTER (withdrawn) AS voided,
    count(*) FILTER (NOT withdrawn) AS settled, count(*) FILTER (won) AS correct,
    {cents_sql("sum(if(won, 100 * price, 0)::DECIMAL(28, 8)) - 100 * settled")} AS net_return
FROM (
    SELECT model, withdrawn, price, NOT withdrawn AND prediction = {LABEL_SQL} AS won
    FROM (SELECT *, {price_sql("prediction")} AS price FROM forecasts WHERE label IS NULL AND prediction IN (0, 1, 2))
    LEFT JOIN ({DECIDING_EVENTS_SQL}) USING (match_id))
GROUP BY model"""


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's accuracy and betting return over four-week sliding windows."""
    return streams.follow_models(
        spark, table_path(data_dir, "forecasts"), scratch_folder(spark, "model-monitor")
    )


STREAM_MODEL_MONITOR_SQL = f"""
SELECT model, date_trunc('week', issued_at)::DATE - 7 * range::INT AS window_start, count(*) AS picks,
    avg((label = prediction)::INT) AS accuracy, {cents_sql("sum(net)")} AS net_return
FROM ({SETTLED_BETS_SQL}), range(4) GROUP BY 1, 2"""


def stream_score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past seasons, save the model, and score the live seasons' feature rows as they arrive."""
    scratch_dir = scratch_folder(spark, "live-scores")
    train_df = load_feature_table(spark, data_dir).filter(
        f"season < {FIRST_LIVE_SEASON}"
    )
    save_model(spark, refit_full(train_df, FORECAST_PREDICTORS), f"{scratch_dir}/model")
    features_path = table_path(data_dir, "match_features")
    return streams.follow_scores(
        spark, features_path, f"{scratch_dir}/model", scratch_dir, FIRST_LIVE_SEASON
    )
