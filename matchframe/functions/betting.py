"""Odds and payouts for flat-stake bets. Expects ``h_odd``, ``d_odd`` and ``a_odd`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, greatest, lit, when

from matchframe.schemas import AWAY_LABEL, DRAW_LABEL, HOME_LABEL, MISSING_SENTINEL

STAKE = 100


def outcome_odds(label: Column, compat: bool = False) -> Column:
    """Return the odds for an outcome, or 0 if they are null or negative.

    ``compat`` reproduces legacy backtests, which swapped the draw and away odds and used
    the missing-value sentinel in place of null odds.
    """
    draw_col, away_col = ("a_odd", "d_odd") if compat else ("d_odd", "a_odd")
    odds = (
        when(label == DRAW_LABEL, col(draw_col))
        .when(label == AWAY_LABEL, col(away_col))
        .when(label == HOME_LABEL, col("h_odd"))
    )
    return (
        coalesce(odds, lit(float(MISSING_SENTINEL)))
        if compat
        else greatest(odds, lit(0.0))
    )


def calculate_payout(
    label: Column, prediction: Column, stake: float = STAKE, compat: bool = False
) -> Column:
    """Return the payout including the stake: stake times odds for a correct prediction, otherwise 0."""
    return when(label == prediction, outcome_odds(label, compat) * stake).otherwise(0.0)


def to_money_decimal(amount: Column) -> Column:
    """Cast an amount to decimal so that sums are exact and independent of row order."""
    return amount.cast("decimal(28, 8)")


def round_to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places using half-even (banker's) rounding."""
    return bround(amount, 2).cast("double")
