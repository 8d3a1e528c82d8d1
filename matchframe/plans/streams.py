"""Path-based entry points for the streaming jobs.

Each job uses ``pace`` as its trigger and returns its output table once the query terminates.
Jobs that award points persist the ``scheme`` from their first run (default: two points for a win).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.outcomes import PointScheme
from matchframe.schemas import CLEANED_MATCHES_SCHEMA
from matchframe.sources.tables import read_table
from matchframe.streaming.batches import AVAILABLE_NOW, TriggerConfig
from matchframe.streaming.ingest import FeedCleaner, FileLoader
from matchframe.streaming.picks import BetSettler, LiveScorer, ModelMonitor
from matchframe.streaming.tables import TEAM_BUCKETS, LiveForm, LiveStandings


def follow_files(
    spark: SparkSession,
    source: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    scheme: PointScheme | None = None,
) -> DataFrame:
    """Ingest and clean result files as they arrive, maintaining a per-file ingestion log."""
    loader = FileLoader(spark, folder)
    loader.start(source, pace, scheme).awaitTermination()
    return loader.read()


def follow_feed(
    spark: SparkSession,
    feed: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    scheme: PointScheme | None = None,
) -> DataFrame:
    """Clean the live result feed and store it as typed, deduplicated events."""
    cleaner = FeedCleaner(spark, folder)
    cleaner.start(feed, pace, scheme).awaitTermination()
    return cleaner.read()


def follow_standings(
    spark: SparkSession,
    feed: str,
    matches: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    scheme: PointScheme | None = None,
) -> DataFrame:
    """Incrementally update the league standings for the cleaned ``matches`` from the result feed."""
    standings = LiveStandings(spark, folder)
    standings.start(
        feed, partial(read_table, spark, matches, CLEANED_MATCHES_SCHEMA), pace, scheme
    ).awaitTermination()
    return standings.read()


def follow_form(
    spark: SparkSession,
    matches: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    scheme: PointScheme | None = None,
    team_buckets: int = TEAM_BUCKETS,
) -> DataFrame:
    """Update each team's totals, form and streak for its next match as cleaned matches arrive."""
    form = LiveForm(spark, folder, team_buckets)
    form.start(matches, pace, scheme).awaitTermination()
    return form.read()


def follow_bets(
    spark: SparkSession,
    forecasts: str,
    feed: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Settle open bets as their results arrive, maintaining a balance per model."""
    settler = BetSettler(spark, folder)
    settler.start(forecasts, feed, pace).awaitTermination()
    return settler.read()


def follow_models(
    spark: SparkSession,
    forecasts: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor each model's accuracy and betting return over sliding four-week windows."""
    monitor = ModelMonitor(spark, folder)
    monitor.start(forecasts, pace).awaitTermination()
    return monitor.read()


def follow_scores(
    spark: SparkSession,
    features: str,
    model: str,
    folder: str,
    first_season: int | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score feature rows with a saved model as they arrive."""
    scorer = LiveScorer(spark, folder)
    scorer.start(features, model, first_season, pace).awaitTermination()
    return scorer.read()
