"""Flat-stake backtesting of predictions and calibration analysis of bookmaker odds."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    expr,
    lit,
    percentile,
    try_divide,
    when,
)

from matchframe.functions.betting import (
    STAKE,
    to_money_decimal,
    calculate_payout,
    outcome_odds,
    round_to_cents,
)
from matchframe.functions.outcomes import outcome_label
from matchframe.operators.evaluation import settled_picks
from matchframe.operators.sampling import SEED
from matchframe.runtime import materialize
from matchframe.schemas import (
    AWAY_LABEL,
    AWAY_WIN,
    DRAW,
    DRAW_LABEL,
    HOME_LABEL,
    HOME_WIN,
)

ALL = "(all)"

# Baseline betting strategies, each mapped to a SQL expression for its predicted label.
BASELINE_RULES = {
    "always_home": f"{HOME_LABEL}",
    "always_away": f"{AWAY_LABEL}",
    "always_draw": f"{DRAW_LABEL}",
    "favourite": f"""CASE WHEN nvl(h_odd, 0) <= least(nvl(d_odd, 0), nvl(a_odd, 0)) THEN {HOME_LABEL}
                          WHEN nvl(a_odd, 0) <= nvl(d_odd, 0) THEN {AWAY_LABEL} ELSE {DRAW_LABEL} END""",
}

# Approximate number of distinct payouts resampled by each bootstrap task.
_PAYOUTS_PER_TASK = 1024


def winning_odd(picks: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``winning_odd``, the odds of the actual outcome."""
    return picks.withColumn("winning_odd", outcome_odds(col("label"), compat))


def bet_payouts(
    picks: DataFrame, stake: float = STAKE, compat: bool = False
) -> DataFrame:
    """Settle a flat bet on every pick with a known outcome, adding ``winning_odd`` and the gross ``payout``."""
    payout = calculate_payout(col("label"), col("prediction"), stake, compat)
    return winning_odd(settled_picks(picks), compat).withColumn("payout", payout)


def net_return(stake: float = STAKE) -> Column:
    """Return an aggregate expression for the exact sum of ``payout`` minus the stakes."""
    return F.sum(to_money_decimal(col("payout") - stake))


def _bet_counts() -> list[Column]:
    return [expr("count(*) AS bets"), expr("count_if(label = prediction) AS correct")]


def backtest_summary(
    payouts: DataFrame, stake: float = STAKE, also: Sequence[Column] = ()
) -> DataFrame:
    """Summarise bets, investment, net return and percentage return per model, plus any aggregates in ``also``."""
    bet_count = count(lit(1))
    # Reduce operand precision so the decimal quotient keeps enough scale to distinguish rounding ties from near ties.
    return_pct = net_return(stake).cast("decimal(26, 8)") / (
        bet_count * stake / 100
    ).cast("decimal(20, 4)")
    return payouts.groupBy("model").agg(
        *_bet_counts(),
        (bet_count * float(stake)).alias("investment"),
        round_to_cents(net_return(stake)).alias("net_return"),
        round_to_cents(return_pct).alias("return_pct"),
        *also,
    )


def swapped_odds_summary(picks: DataFrame, stake: float = STAKE) -> DataFrame:
    """Summarise a backtest using the legacy swapped odds, with the error in net return as ``overstated``."""
    correct_return = F.sum(
        to_money_decimal(
            calculate_payout(col("label"), col("prediction"), stake) - stake
        )
    )
    overstated = round_to_cents(
        bround(net_return(stake), 2) - bround(correct_return, 2)
    ).alias("overstated")
    return backtest_summary(
        bet_payouts(picks, stake, compat=True), stake, also=[overstated]
    )


def baseline_picks(matches: DataFrame) -> DataFrame:
    """Return one pick per match and baseline rule, including the match columns and ``label``."""
    stack_args = ", ".join(
        f"'{name}', bigint({prediction_sql})"
        for name, prediction_sql in BASELINE_RULES.items()
    )
    labelled = matches.withColumn("label", outcome_label(col("winner")))
    return labelled.selectExpr(
        "*", f"stack({len(BASELINE_RULES)}, {stack_args}) AS (model, prediction)"
    )


def baseline_backtest(matches: DataFrame, stake: float = STAKE) -> DataFrame:
    """Compute each baseline rule's net return per season as a benchmark for trained models."""
    payouts = bet_payouts(baseline_picks(matches), stake)
    return payouts.groupBy("season", "model").agg(
        *_bet_counts(), round_to_cents(net_return(stake)).alias("net_return")
    )


def _sum_per_match(picks: DataFrame, stake: float, *extra_keys: Column) -> DataFrame:
    """Pre-aggregate bet counts and ``net`` by match and model to limit join skew from matches with many picks."""
    grouped = bet_payouts(picks, stake).groupBy("match_id", "model", *extra_keys)
    return grouped.agg(*_bet_counts(), net_return(stake).alias("net"))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def backtest_breakdown(
    picks: DataFrame, matches: DataFrame, stake: float = STAKE
) -> DataFrame:
    """Aggregate returns by model, season and the pick's price band, with subtotals labelled ``(all)``."""
    odds = outcome_odds(col("prediction"))
    price_band = (
        when(odds <= 1, "none")
        .when(odds < 2, "short")
        .when(odds < 4, "middle")
        .otherwise("long")
    )
    dimensions = ["model", "season", "price_band"]
    # The cube expands each input row into eight, so pre-aggregate the bets to its finest grain first.
    return (
        _sum_per_match(picks, stake, price_band.alias("price_band"))
        .join(matches.select("match_id", "season"), "match_id", "left")
        .groupBy(
            "model", expr("nvl(string(season), 'unknown') AS season"), "price_band"
        )
        .agg(*_sum_columns("bets", "correct", "net"))
        .cube(*dimensions)
        .agg(
            *_sum_columns("bets", "correct"),
            round_to_cents(F.sum("net")).alias("net_return"),
        )
        .fillna(ALL, subset=dimensions)
    )


def bankroll_curve(
    picks: DataFrame, matches: DataFrame, stake: float = STAKE
) -> DataFrame:
    """Compute each model's ``net`` per match day, running ``balance`` and ``drawdown`` from the peak balance."""
    match_days = matches.where("date IS NOT NULL").selectExpr(
        "match_id", "to_date(date) AS match_day"
    )
    # Bets are aggregated by day first, so each window partition has at most one row per date.
    cumulative_window = "OVER (PARTITION BY model ORDER BY match_day)"
    curve = (
        _sum_per_match(picks, stake)
        .join(match_days, "match_id")
        .groupBy("model", "match_day")
        .agg(*_sum_columns("bets", "net"))
        .selectExpr("*", f"sum(net) {cumulative_window} AS balance")
        .selectExpr(
            "*", f"greatest(max(balance) {cumulative_window}, 0) - balance AS drawdown"
        )
    )
    return curve.withColumns(
        {name: round_to_cents(col(name)) for name in ("net", "balance", "drawdown")}
    )


def bootstrap_returns(
    picks: DataFrame,
    num_replicates: int = 2000,
    confidence: float = 0.95,
    min_bets: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's percentage return and bootstrap confidence interval (null bounds below ``min_bets``).

    The Poisson bootstrap resamples each bet independently, so bets with the same payout need only
    one random draw per replicate. Cost scales with the number of distinct payouts rather than bets.
    """
    payout_counts = materialize(
        bet_payouts(picks, stake=100)
        .groupBy("model", "payout")
        .agg(expr("count(*) AS bets"))
    )
    model_stats = payout_counts.groupBy("model").agg(
        F.sum("bets").alias("bets"),
        (
            F.sum(to_money_decimal(col("payout") * col("bets"))).cast("double")
            / F.sum("bets")
            - 100
        ).alias("return_pct"),
        expr(f"ceil(count(*) / {_PAYOUTS_PER_TASK}) AS tasks"),
    )
    tail_prob = (1 - confidence) / 2
    intervals = (
        payout_counts.join(
            model_stats.where(f"bets >= {min_bets}").select("model", "tasks"), "model"
        )
        .selectExpr(
            "model",
            "payout",
            "bets",
            f"xxhash64({seed}, model, pmod(xxhash64(payout), tasks)) AS seed",
        )
        .groupBy("model", "seed")
        .applyInPandas(
            _make_bootstrap_resampler(num_replicates),
            "model string, replicate bigint, bets bigint, paid double",
        )
        .groupBy("model", "replicate")
        .agg(
            (
                try_divide(
                    F.sum(to_money_decimal(col("paid"))).cast("double"), F.sum("bets")
                )
                - 100
            ).alias("return_pct")
        )
        .groupBy("model")
        .agg(
            percentile("return_pct", tail_prob).alias("low_pct"),
            percentile("return_pct", 1 - tail_prob).alias("high_pct"),
        )
    )
    return model_stats.drop("tasks").join(intervals, "model", "left")


def _make_bootstrap_resampler(
    num_replicates: int,
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def resample(payout_counts: pd.DataFrame) -> pd.DataFrame:
        payout_counts = payout_counts.sort_values("payout")
        rng = np.random.default_rng(int(payout_counts["seed"].iloc[0]) % 2**64)
        sampled_counts = rng.poisson(
            payout_counts["bets"], size=(num_replicates, len(payout_counts))
        )
        return pd.DataFrame(
            {
                "model": payout_counts["model"].iloc[0],
                "replicate": np.arange(num_replicates),
                "bets": sampled_counts.sum(axis=1),
                "paid": sampled_counts @ payout_counts["payout"].to_numpy(),
            }
        )

    return resample


def odds_calibration(matches: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compare implied probabilities with observed frequencies, per outcome and probability bin.

    The excess of ``mean_book`` over 1 is the bookmaker's margin (overround), which a model has to beat.
    """
    unpivot_odds_sql = f"stack(3, '{HOME_WIN}', h_odd, '{DRAW}', d_odd, '{AWAY_WIN}', a_odd) AS (outcome, price)"
    agg_exprs = [
        "count(*) AS offers",
        "count_if(outcome = winner) AS hits",
        "count_if(outcome = winner) / count(*) AS hit_rate",
        "avg(chance) AS mean_chance",
        "avg(book) AS mean_book",
    ]
    return (
        matches.where("h_odd > 1 AND d_odd > 1 AND a_odd > 1")
        .selectExpr(
            "winner", "1 / h_odd + 1 / d_odd + 1 / a_odd AS book", unpivot_odds_sql
        )
        .selectExpr("*", "1 / price / book AS chance")
        .groupBy("outcome", expr(f"floor({num_bins} * chance + 5e-10) AS band"))
        .agg(*map(expr, agg_exprs))
    )
