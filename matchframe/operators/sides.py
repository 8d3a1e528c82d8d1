"""Unpivot matches into one row per side (home or away team) and aggregate those rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from matchframe.functions.outcomes import goal_difference
from matchframe.operators.columns import filter_season, matches_involving
from matchframe.operators.packed import Lookup
from matchframe.operators.skew import HotKeys
from matchframe.schemas import SIDE_PREFIXES

HOME, AWAY = "home", "away"
MEASURES = ("points", "goals", "goals_sf")

# The team comes first because Spark sorts fastest when the leading key has high cardinality.
TEAM_SEASON = ["team", "season"]
OPPONENT_SEASON = ["opponent", "season"]

# Placeholder name shared by all guest teams. It is not a single team, so it must not link teams or leagues.
GUEST_TEAM_NAME = "Touring XI"

# Optional flag columns in a lookup table: false if the row is definitely not needed for that side.
LOOKUP_FLAG_COLUMNS = {"home_team": "_for_home", "away_team": "_for_away"}

# Maps each side column to its (home, away) source expressions.
_SIDE_SOURCES = {
    "host": (f"'{HOME}'", f"'{AWAY}'"),
    "team": ("home_team", "away_team"),
    "opponent": ("away_team", "home_team"),
    "points": ("h_match_points", "a_match_points"),
    "goals": ("home_score", "away_score"),
    "goals_sf": ("away_score", "home_score"),
}


def both_sides(
    matches: DataFrame, columns: Sequence[str] = tuple(_SIDE_SOURCES)
) -> DataFrame:
    """Explode each match into a home row and an away row in one scan, adding the side's ``columns``."""
    side_exprs = [
        "IF(at_home, {}, {}) AS {}".format(*_SIDE_SOURCES[name], name)
        for name in columns
    ]
    return matches.selectExpr("*", "explode(array(true, false)) AS at_home").selectExpr(
        "*", *side_exprs
    )


def find_hot_team_keys(matches: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys among the combinations of home or away team and ``keys``."""
    return HotKeys.find(matches, *[[team_col, *keys] for team_col in SIDE_PREFIXES])


def attach_to_sides(
    matches: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` on ``team`` and ``keys`` for both teams, adding its values as ``ht_*`` and ``at_*``.

    Pass ``hot`` from :func:`find_hot_team_keys` if ``matches`` is too expensive to compute just for sampling.
    """
    value_cols = [
        name
        for name in lookup_df.columns
        if name not in ("team", *keys, *LOOKUP_FLAG_COLUMNS.values())
    ]
    lookups = [
        Lookup(
            {
                "team": team_col,
                **{key: key for key in keys},
                **{name: prefix + name for name in value_cols},
            },
            (
                LOOKUP_FLAG_COLUMNS[team_col]
                if LOOKUP_FLAG_COLUMNS[team_col] in lookup_df.columns
                else "true"
            ),
        )
        for team_col, prefix in SIDE_PREFIXES.items()
    ]
    return (hot or find_hot_team_keys(matches, keys)).left_joins(
        matches, lookup_df, ["team", *keys], lookups, null_safe
    )


def with_goal_difference(df: DataFrame) -> DataFrame:
    """Add ``goals_df``, goals scored minus goals conceded."""
    return df.withColumn("goals_df", goal_difference(col("goals"), col("goals_sf")))


def team_rows(matches: DataFrame) -> DataFrame:
    """Return one row per match and side, with the side's points, goals and goals conceded (``goals_sf``)."""
    columns = ["match_id", "host", "season", "date", "team", "opponent", *MEASURES]
    return with_goal_difference(both_sides(matches).select(*columns))


def sum_sides(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count matches and sum measures by ``keys``, skipping null teams. For pre-aggregated rows, sum ``played``."""
    played_sql = "sum(played)" if "played" in sides.columns else "count(*)"
    agg_exprs = [
        expr(f"{played_sql} AS played"),
        *[expr(f"sum({name}) AS {name}") for name in MEASURES],
    ]
    return sides.filter("team IS NOT NULL").groupBy(*keys).agg(*agg_exprs)


def venue_totals(sides: DataFrame) -> DataFrame:
    """Return each team's season totals by venue (home or away)."""
    return with_goal_difference(sum_sides(sides, ["season", "team", "host"]))


def season_totals(sides: DataFrame) -> DataFrame:
    """Return each team's season totals across both venues."""
    return with_goal_difference(sum_sides(sides, ["season", "team"]))


def team_date_totals(sides: DataFrame) -> DataFrame:
    """Return each team's totals by season, kick-off time and venue.

    Form is computed from these totals. Aggregating before any window also reduces a hot team key
    to at most two rows per kick-off time.
    """
    return sum_sides(sides, ["season", "team", "date", "host"])


def team_history(
    matches: DataFrame,
    team: str,
    season: int,
    before: datetime,
    venue: str | None = None,
) -> DataFrame:
    """Return a team's rows in a season dated strictly earlier than ``before``, optionally filtered by ``venue``."""
    cutoff = lit(before.isoformat()).cast("timestamp_ntz")
    prior_matches = matches_involving(filter_season(matches, season), [team]).filter(
        col("date") < cutoff
    )
    sides = team_rows(prior_matches).filter(col("team") == team)
    if venue is not None:
        sides = sides.filter(col("host") == venue)
    return sides.select("match_id", "host", "date", "opponent", *MEASURES)
