"""Streaming jobs that score matches, settle open bets and monitor model performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from matchframe.functions.betting import (
    STAKE,
    to_money_decimal,
    outcome_odds,
    round_to_cents,
)
from matchframe.functions.outcomes import outcome_label
from matchframe.ml.bundle import load_model
from matchframe.operators.backtest import bet_payouts, net_return
from matchframe.operators.corrections import deciding_events, usable_events
from matchframe.runtime import materialize, run_concurrently
from matchframe.schemas import (
    FORECASTS_SCHEMA,
    LABELS,
    MATCH_FEATURES_SCHEMA,
    PROBABILITY_COLUMNS,
    RESULT_FEED_SCHEMA,
)
from matchframe.streaming.batches import (
    AVAILABLE_NOW,
    MATCH_BUCKET_SQL,
    BatchLog,
    MatchLookup,
    TriggerConfig,
    open_live_table,
)

_COUNT_COLUMNS = ("pending", "voided", "settled", "correct")

# Spark aligns windows to 1970-01-01, a Thursday. A four-day offset makes them start on Mondays.
_SLIDING_WINDOW = {
    "windowDuration": "28 days",
    "slideDuration": "7 days",
    "startTime": "4 days",
}


def _sum_bets(bets: DataFrame) -> DataFrame:
    return bets.groupBy("match_id", "model", "prediction").agg(
        F.sum("bets").alias("bets"),
        to_money_decimal(F.sum("winnings")).alias("winnings"),
    )


class BetSettler:
    """Settles open bets as results arrive, and resettles them when a result is corrected or withdrawn."""

    def __init__(self, spark: SparkSession, folder: str, stake: float = STAKE):
        self.spark = spark
        self.folder = folder
        self.stake = stake
        self.table = open_live_table(spark, f"{folder}/account")
        self.bets = BatchLog(
            open_live_table(spark, f"{folder}/bets", MATCH_BUCKET_SQL), _sum_bets
        )
        self.decisions = BatchLog(
            open_live_table(spark, f"{folder}/decisions", MATCH_BUCKET_SQL),
            deciding_events,
        )

    def start(
        self,
        forecasts_path: str,
        feed_path: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start one query over the union of predictions and results, so they can arrive in either order."""
        predictions = trigger.read(self.spark, forecasts_path, FORECASTS_SCHEMA).filter(
            f"label IS NULL AND prediction IN {LABELS}"
        )
        events = trigger.read(self.spark, feed_path, RESULT_FEED_SCHEMA).selectExpr(
            "struct(*) AS event"
        )
        combined = predictions.selectExpr("struct(*) AS pick").unionByName(
            events, allowMissingColumns=True
        )
        return trigger.start_updates(combined, self.folder, self.update)

    def read(self) -> DataFrame:
        """Return each model's pending, voided, settled and correct bet counts and its net return."""
        return self.table.read().select(
            "model", *_COUNT_COLUMNS, round_to_cents(col("net")).alias("net_return")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Reverse the previous ledger entries for the micro-batch's matches and post their current entries."""
        predictions = batch_df.filter("pick IS NOT NULL").select("pick.*")
        bets = predictions.withColumns(
            {
                "bets": lit(1),
                "winnings": to_money_decimal(
                    outcome_odds(col("prediction")) * self.stake
                ),
            }
        )
        events = usable_events(batch_df.filter("event IS NOT NULL").select("event.*"))
        new_bets, new_events = run_concurrently(
            self.spark,
            [
                lambda: self.bets.record(bets, batch_id),
                lambda: self.decisions.record(events, batch_id),
            ],
        )
        lookup = MatchLookup(
            new_bets.select("match_id").union(new_events.select("match_id"))
        )
        ledger_entries = self._bookings(lookup, batch_id, sign=1)
        if batch_id:
            previous_totals = self.table.read(version=batch_id - 1)
            ledger_entries = ledger_entries.union(
                self._bookings(lookup, batch_id - 1, sign=-1)
            ).union(previous_totals)
        aggregations = [
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            to_money_decimal(F.sum("net")).alias("net"),
        ]
        self.table.replace(
            ledger_entries.groupBy("model").agg(*aggregations), version=batch_id
        )

    def _bookings(self, lookup: MatchLookup, batch_id: int, sign: int) -> DataFrame:
        bets = lookup.in_log(self.bets, batch_id)
        results = deciding_events(lookup.in_log(self.decisions, batch_id))
        results = results.select(
            "match_id", "withdrawn", outcome_label(col("winner")).alias("label")
        )
        conditions = (
            "withdrawn IS NULL",
            "withdrawn",
            "NOT withdrawn",
            "NOT withdrawn AND label = prediction",
        )
        count_exprs = [
            f"IF({condition}, {sign} * bets, 0) AS {name}"
            for name, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
        ]
        net = expr(f"IF(correct = 0, 0, {sign} * winnings)") - to_money_decimal(
            col("settled") * self.stake
        )
        return (
            bets.join(results, "match_id", "left")
            .selectExpr("model", "winnings", *count_exprs)
            .select("model", *_COUNT_COLUMNS, to_money_decimal(net).alias("net"))
        )


class ModelMonitor:
    """Tracks each model's accuracy and net return over four-week sliding windows that start every Monday."""

    def __init__(self, spark: SparkSession, folder: str, stake: float = STAKE):
        self.spark = spark
        self.folder = folder
        self.stake = stake
        self.table = open_live_table(spark, f"{folder}/windows")

    def start(
        self, source_path: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start aggregating incoming predictions. The streaming state holds three sums per model and week."""
        window_metrics = (
            bet_payouts(
                trigger.read(self.spark, source_path, FORECASTS_SCHEMA), self.stake
            )
            .groupBy("model", window("issued_at", **_SLIDING_WINDOW))
            .agg(
                expr("count(*) AS picks"),
                expr("count_if(label = prediction) / count(*) AS accuracy"),
                round_to_cents(net_return(self.stake)).alias("net_return"),
            )
            .selectExpr(
                "model",
                "to_date(window.start) AS window_start",
                "picks",
                "accuracy",
                "net_return",
            )
        )
        return trigger.start_updates(window_metrics, self.folder, self.update)

    def read(self) -> DataFrame:
        """Return one row of metrics per model and window."""
        return self.table.read()

    def update(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the windows that changed in the micro-batch."""
        # Spark commits a micro-batch's state only if the batch is fully consumed, even on replay.
        merged = updates = materialize(updates)
        if batch_id:
            existing = self.table.read(version=batch_id - 1)
            merged = existing.join(
                updates, ["model", "window_start"], "anti"
            ).unionByName(updates)
        self.table.replace(merged, version=batch_id)


class LiveScorer:
    """Scores incoming feature rows with a saved model. The file sink writes each row exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(
        self,
        source_path: str,
        model_path: str,
        first_season: int | None = None,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start scoring incoming feature rows, skipping seasons before ``first_season``."""
        features = trigger.read(self.spark, source_path, MATCH_FEATURES_SCHEMA)
        if first_season is not None:
            features = features.filter(col("season") >= first_season)
        scores = (
            load_model(self.spark, model_path)
            .score(features)
            .select("match_id", "prediction", *PROBABILITY_COLUMNS)
        )
        return (
            trigger.writer(scores, self.folder)
            .format("parquet")
            .start(f"{self.folder}/scores")
        )

    def read(self) -> DataFrame:
        """Return all scores written so far."""
        schema = ", ".join(
            [
                "match_id bigint",
                "prediction bigint",
                *[f"{name} double" for name in PROBABILITY_COLUMNS],
            ]
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/scores")
