"""Column expressions for match outcomes, league points and basic team metrics."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import when

from matchframe.schemas import (
    AWAY_LABEL,
    AWAY_WIN,
    DRAW,
    DRAW_LABEL,
    HOME_LABEL,
    HOME_WIN,
    LABELS,
)

SECONDS_PER_DAY = 86_400


class PointScheme(NamedTuple):
    """League points per result. Form features infer the result from the points awarded."""

    win: int
    draw: int
    loss: int


TWO_POINT_SCHEME = PointScheme(win=2, draw=1, loss=0)


def match_winner(home_score: Column, away_score: Column) -> Column:
    """Return the winning side or a draw; null if either score is null."""
    return (
        when(home_score > away_score, HOME_WIN)
        .when(home_score < away_score, AWAY_WIN)
        .when(home_score == away_score, DRAW)
    )


def points_for(
    winner: Column, side: str, scheme: PointScheme = TWO_POINT_SCHEME
) -> Column:
    """Return the points awarded to ``side`` (``HOME_TEAM`` or ``AWAY_TEAM``); null if ``winner`` is null."""
    points = (
        when(winner == side, scheme.win)
        .when(winner == DRAW, scheme.draw)
        .when(winner.isNotNull(), scheme.loss)
    )
    return points.cast("bigint")


def outcome_label(winner: Column) -> Column:
    """Encode an outcome as a class label: 2 for a home win, 1 for an away win, 0 for anything else."""
    label = (
        when(winner == HOME_WIN, HOME_LABEL)
        .when(winner == AWAY_WIN, AWAY_LABEL)
        .otherwise(DRAW_LABEL)
    )
    return label.cast("bigint")


def argmax_label_sql(*values: str) -> str:
    """Build SQL for the argmax of three values given in label order. Ties resolve to the lowest label."""
    max_expr = f"greatest({', '.join(values)})"
    when_clauses = " ".join(
        f"WHEN {value} THEN {label}L"
        for label, value in zip(LABELS, values, strict=True)
    )
    return f"CASE {max_expr} {when_clauses} END"


def goal_difference(goals: Column, conceded: Column) -> Column:
    """Return goals scored minus goals conceded."""
    return goals - conceded


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional days, independent of the session time zone."""
    seconds = (end - start).cast("interval second").cast("decimal(18, 6)")
    return seconds.cast("double") / SECONDS_PER_DAY
