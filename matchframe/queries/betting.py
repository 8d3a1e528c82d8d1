"""Prediction evaluation queries: classification metrics, model agreement and betting returns."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import backtest, evaluation, quality
from matchframe.queries.inputs import archive, load_forecasts, load_table
from matchframe.queries.models import LABEL_SQL


def cents_sql(amount: str, divisor: str = "1") -> str:
    """Build SQL that divides a decimal amount by an integer and rounds half-even to two decimal places."""
    return f"round_even((100 * ({amount}))::DOUBLE / {divisor}, 0) / 100"


def price_sql(label: str) -> str:
    """Build SQL that looks up the odds for an outcome."""
    return f"greatest([d_odd, a_odd, h_odd][{label} + 1], 0)"


_SETTLED = (
    "SELECT * FROM forecasts WHERE label IN (0, 1, 2) AND prediction IN (0, 1, 2)"
)

SETTLED_BETS_SQL = f"""
SELECT *, {price_sql("label")} AS winning_odd, if(label = prediction, 100 * winning_odd, 0) AS payout,
    payout::DECIMAL(28, 8) - 100 AS net
FROM ({_SETTLED})"""

_COUNTS = "count(*) AS bets, count(*) FILTER (label = prediction) AS correct"

_LATEST = """
SELECT match_id, model, prediction FROM forecasts WHERE prediction IN (0, 1, 2)
QUALIFY row_number() OVER (PARTITION BY match_id, model ORDER BY issued_at DESC, prediction) = 1"""


def audit_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's duplicate, missing, unmatched, late and mislabelled predictions."""
    fixtures = load_table(spark, data_dir, "fixtures")
    return quality.audit_forecasts(
        load_forecasts(spark, data_dir), archive(spark, data_dir), fixtures
    )


AUDIT_FORECASTS_SQL = f"""
SELECT model, count(*) AS picks, count(*) - count(DISTINCT p.match_id) AS repeated,
    count(*) - count(*) FILTER (prediction IN (0, 1, 2)) AS no_pick,
    count(*) FILTER (m.match_id IS NULL AND f.match_id IS NULL) AS unknown_match,
    count(*) FILTER (issued_at >= if(m.match_id IS NULL, f.date, m.date)) AS too_late,
    count(*) FILTER (m.match_id IS NOT NULL AND label <> {LABEL_SQL}) AS wrong_label
FROM forecasts p LEFT JOIN cleaned_matches m ON m.match_id = p.match_id LEFT JOIN fixtures f ON f.match_id = p.match_id
GROUP BY model"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return evaluation.confusion_matrix(load_forecasts(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
SELECT model, l.range AS label, p.range AS prediction,
    count(*) FILTER (s.label = l.range AND s.prediction = p.range) AS row_count
FROM ({_SETTLED}) s, range(3) l, range(3) p GROUP BY 1, 2, 3"""


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and outcome, plus accuracy and macro and weighted averages."""
    return evaluation.classification_report(load_forecasts(spark, data_dir))


CLASSIFICATION_SCORES_SQL = f"""
WITH classes AS (
    SELECT model, range::VARCHAR AS item,
        coalesce(avg((label = range)::INT) FILTER (prediction = range), 0) AS "precision",
        coalesce(avg((prediction = range)::INT) FILTER (label = range), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (label = range) AS support
    FROM ({_SETTLED}), range(3) WHERE range IN (label, prediction) GROUP BY model, range)
FROM classes
UNION ALL SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL SELECT model, 'accuracy', avg((label = prediction)::INT) AS share, share, share, count(*)
    FROM ({_SETTLED}) GROUP BY model"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of models agrees, and how often each model is correct when they disagree."""
    return evaluation.model_agreement(
        load_forecasts(spark, data_dir), archive(spark, data_dir)
    )


MODEL_AGREEMENT_SQL = f"""
WITH picks AS ({_LATEST})
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared,
    count(*) FILTER (a.prediction = b.prediction) AS agreed, count(truth) AS settled,
    count(*) FILTER (a.prediction = truth AND b.prediction <> truth) AS only_a_right,
    count(*) FILTER (b.prediction = truth AND a.prediction <> truth) AS only_b_right
FROM picks a JOIN picks b USING (match_id)
LEFT JOIN (SELECT match_id, {LABEL_SQL} AS truth FROM cleaned_matches) USING (match_id)
WHERE a.model < b.model GROUP BY ALL"""


def consensus_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority vote per match, using each model's latest prediction."""
    return evaluation.consensus_picks(load_forecasts(spark, data_dir))


CONSENSUS_PICKS_SQL = f"""
SELECT *, list_position([draw_votes, away_votes, home_votes], greatest(draw_votes, away_votes, home_votes))::BIGINT - 1
    AS prediction
FROM (
    SELECT match_id, count(*) AS models, count(*) FILTER (prediction = 0) AS draw_votes,
        count(*) FILTER (prediction = 1) AS away_votes, count(*) FILTER (prediction = 2) AS home_votes
    FROM ({_LATEST}) GROUP BY match_id)"""


def bet_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payout for a flat stake of 100 on each prediction."""
    settled_bets = backtest.bet_payouts(load_forecasts(spark, data_dir))
    return settled_bets.select(
        "match_id", "model", "label", "prediction", "winning_odd", "payout"
    )


BET_PAYOUTS_SQL = f"SELECT match_id, model, label, prediction, winning_odd, payout FROM ({SETTLED_BETS_SQL})"


def _summary_sql(net_column: str) -> str:
    return f"""model, {_COUNTS}, 100 * bets::DOUBLE AS investment, {cents_sql(f"sum({net_column})")} AS net_return,
    {cents_sql(f"sum({net_column})", "bets")} AS return_pct"""


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's total stake, net return and percentage return."""
    return backtest.backtest_summary(bet_payouts(spark, data_dir))


BACKTEST_SUMMARY_SQL = (
    f"SELECT {_summary_sql('net')} FROM ({SETTLED_BETS_SQL}) GROUP BY model"
)


def backtest_summary_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy backtest summary (draw and away odds swapped) and how much it overstates net return."""
    return backtest.swapped_odds_summary(load_forecasts(spark, data_dir))


BACKTEST_SUMMARY_COMPAT_SQL = f"""
SELECT {_summary_sql("swapped")}, net_return - {cents_sql("sum(net)")} AS overstated FROM (
    SELECT *, coalesce([a_odd, d_odd, h_odd][label + 1], -33) AS swapped_price,
        if(label = prediction, 100 * swapped_price, 0)::DECIMAL(28, 8) - 100 AS swapped
    FROM ({SETTLED_BETS_SQL}))
GROUP BY model"""


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four baseline betting strategies on each season in the archive."""
    return backtest.baseline_backtest(archive(spark, data_dir))


BASELINE_BACKTEST_SQL = f"""
SELECT season, model, {_COUNTS},
    {cents_sql(f"sum(if(label = prediction, 100 * {price_sql('label')}, 0)::DECIMAL(28, 8) - 100)")} AS net_return
FROM (
    SELECT *, unnest(['always_draw', 'always_away', 'always_home', 'favourite']) AS model,
        unnest([0, 1, 2, 3 - list_position(prices, list_min(prices))]) AS prediction
    FROM (
        SELECT *, {LABEL_SQL} AS label, [coalesce(h_odd, 0), coalesce(a_odd, 0), coalesce(d_odd, 0)] AS prices
        FROM cleaned_matches))
GROUP BY season, model"""


def backtest_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by model, season and odds band, with all subtotals."""
    return backtest.backtest_breakdown(
        load_forecasts(spark, data_dir), archive(spark, data_dir)
    )


BACKTEST_BREAKDOWN_SQL = f"""
SELECT coalesce(tipster, '(all)') AS model, coalesce(played_in, '(all)') AS season,
    coalesce(band, '(all)') AS price_band, {_COUNTS}, {cents_sql("sum(net)")} AS net_return
FROM (
    SELECT model AS tipster, coalesce(season::VARCHAR, 'unknown') AS played_in, {price_sql("prediction")} AS price,
        CASE WHEN price <= 1 THEN 'none' WHEN price < 2 THEN 'short' WHEN price < 4 THEN 'middle'
            ELSE 'long' END AS band,
        label, prediction, net
    FROM ({SETTLED_BETS_SQL}) LEFT JOIN (SELECT match_id, season FROM cleaned_matches) USING (match_id))
GROUP BY CUBE (tipster, played_in, band) HAVING bets > 0"""


def bankroll_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative profit and drawdown by day."""
    return backtest.bankroll_curve(
        load_forecasts(spark, data_dir), archive(spark, data_dir)
    )


BANKROLL_CURVE_SQL = f"""
SELECT model, match_day, bets, {cents_sql("gain")} AS net, {cents_sql("total")} AS balance,
    {cents_sql("greatest(0, max(total) OVER (PARTITION BY model ORDER BY match_day)) - total")} AS drawdown
FROM (
    SELECT model, match_day, count(*) AS bets, sum(net) AS gain,
        sum(sum(net)) OVER (PARTITION BY model ORDER BY match_day) AS total
    FROM ({SETTLED_BETS_SQL}) JOIN (SELECT match_id, date::DATE AS match_day FROM cleaned_matches) USING (match_id)
    WHERE match_day IS NOT NULL GROUP BY model, match_day)"""


def bootstrap_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's percentage return, to assess significance."""
    return backtest.bootstrap_returns(load_forecasts(spark, data_dir))


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bookmakers' implied probabilities with observed outcome rates, and report their margin."""
    return backtest.odds_calibration(archive(spark, data_dir))


ODDS_CALIBRATION_SQL = """
SELECT outcome, floor(round(20 * (1 / price / book), 9))::BIGINT AS band, count(*) AS offers,
    count(*) FILTER (outcome = winner) AS hits, hits / offers AS hit_rate, avg(1 / price / book) AS mean_chance,
    avg(book) AS mean_book
FROM (
    SELECT winner, 1 / h_odd + 1 / d_odd + 1 / a_odd AS book, unnest(['HOME_TEAM', 'DRAW', 'AWAY_TEAM']) AS outcome,
        unnest([h_odd, d_odd, a_odd]) AS price
    FROM cleaned_matches WHERE h_odd > 1 AND d_odd > 1 AND a_odd > 1)
GROUP BY 1, 2"""
