"""Projections and filters on match tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from matchframe.schemas import AWAY_WIN, DRAW, HOME_WIN, MISSING_SENTINEL

# Columns excluded from features: match identifiers, and post-match values that would leak the target.
NON_PREDICTORS = (
    "season",
    "date",
    "match_name",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "h_match_points",
    "a_match_points",
)

OUTCOME_INDICATORS = {"winner_h": HOME_WIN, "winner_a": AWAY_WIN, "winner_d": DRAW}

MAX_SEASONS_SETTING = "spark.matchframe.maxSeasons"
DEFAULT_MAX_SEASONS = 10_000


def project_columns(
    df: DataFrame, columns: Sequence[str], rename_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order and rename those in ``rename_map``."""
    return df.select(*columns).withColumnsRenamed(dict(rename_map or {}))


def prematch_columns(df: DataFrame) -> DataFrame:
    """Drop non-predictor columns, keeping ``match_id`` as the key and ``winner`` as the target."""
    return df.drop(*NON_PREDICTORS)


def numeric_columns(
    df: DataFrame, exclude: Sequence[str] = ("match_id", *NON_PREDICTORS)
) -> DataFrame:
    """Select numeric columns not in ``exclude``. For a feature table, these are the odds and team features."""
    numeric_names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.select(*[name for name in numeric_names if name not in exclude])


def fill_missing(df: DataFrame, value: int = MISSING_SENTINEL) -> DataFrame:
    """Fill nulls with ``value`` in numeric columns and ``str(value)`` in string columns. Null dates stay null."""
    return df.fillna(value).fillna(str(value))


def outcome_indicators(df: DataFrame) -> DataFrame:
    """One-hot encode ``winner`` into the columns ``winner_h``, ``winner_a`` and ``winner_d``."""
    return df.withColumns(
        {
            name: expr(f"IF(winner = '{outcome}', 1L, 0L)")
            for name, outcome in OUTCOME_INDICATORS.items()
        }
    )


def get_distinct_seasons(df: DataFrame) -> list[int]:
    """Return the sorted distinct seasons, raising rather than collecting them all if they exceed MAX_SEASONS_SETTING."""
    limit = int(df.sparkSession.conf.get(MAX_SEASONS_SETTING, str(DEFAULT_MAX_SEASONS)))
    seasons = df.select("season").dropna().distinct().orderBy("season").take(limit + 1)
    if len(seasons) > limit:
        raise ValueError(
            f"The season column has over {limit} values, so it cannot hold years ({MAX_SEASONS_SETTING})"
        )
    return [row.season for row in seasons]


def filter_season(df: DataFrame, season: int, offset: int = 0) -> DataFrame:
    """Filter to the season ``offset`` years before ``season``."""
    return df.filter(col("season") == season - offset)


def matches_involving(
    df: DataFrame, teams: Sequence[str], compat: bool = False
) -> DataFrame:
    """Filter to matches that involve all of ``teams``.

    With ``compat``, names are matched by substring, so ``Ash`` also matches ``Ash B``.
    """
    home = col("home_team")
    away = col("away_team")
    for team in teams:
        df = df.filter(
            home.contains(team) | away.contains(team)
            if compat
            else (home == team) | (away == team)
        )
    return df
