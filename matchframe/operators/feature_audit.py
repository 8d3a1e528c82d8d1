"""Data quality checks to run on a feature table before training. Comparisons with null never trigger a rule.

``unfilled``  an odds or feature value is null
``record``    a team has fewer points than its wins and draws imply
``streak``    a team has more than one active streak
``rank``      a team's rank varies within the season, or ``ls_rank`` differs from its previous season's rank
``falling``   a team's cumulative points, goals or goals conceded are lower than earlier in the season
``repeat``    the match has a duplicate with a higher id
``leak``      the match is in the test set but has a duplicate in the training set
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, nullif, struct

from matchframe.functions.outcomes import TWO_POINT_SCHEME, PointScheme
from matchframe.operators.ordering import OrderedGroups
from matchframe.operators.quality import MATCH_DEDUP_KEYS
from matchframe.operators.sampling import train_test_split
from matchframe.operators.skew import HotKeys
from matchframe.runtime import materialize, materialize_with_metrics, run_concurrently
from matchframe.schemas import MISSING_SENTINEL, NUMERIC_FEATURES, SIDE_PREFIXES

_TOTALS = ("points", "goals", "goals_sf")
_STREAKS = ("win_streak", "loss_streak", "draw_streak")
_TEAM_SEASON = ("team", "season")


def _find_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return a (``match_id``, ``rule``) row for each rule whose SQL condition is true."""
    checks_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return df.selectExpr("match_id", f"explode(array({checks_sql})) AS rule").filter(
        "rule IS NOT NULL"
    )


def _check_row_rules(features: DataFrame, scheme: PointScheme) -> DataFrame:
    def either_side_sql(condition: str) -> str:
        return " OR ".join(
            condition.format(side=prefix) for prefix in SIDE_PREFIXES.values()
        )

    min_points_sql = f"{scheme.win}BD * {{side}}wins + {scheme.draw}BD * {{side}}draws"
    active_streaks_sql = " + ".join(
        f"IF({{side}}{name} > 0, 1, 0)" for name in _STREAKS
    )
    rules = {
        "unfilled": " OR ".join(
            f"{name} IS NULL" for name in (*NUMERIC_FEATURES, "ls_winner")
        ),
        "record": either_side_sql("{side}points < " + min_points_sql),
        "streak": either_side_sql(active_streaks_sql + " > 1"),
    }
    return _find_violations(features, rules)


def _check_duplicates(features: DataFrame) -> DataFrame:
    matches = train_test_split(features.select("match_id", *MATCH_DEDUP_KEYS)).dropna()
    aggs = [
        "count(*) AS copies",
        "max(match_id) AS last_id",
        "bool_or(split = 'train') AS trained_on",
    ]
    duplicates, max_counts = materialize_with_metrics(
        matches.groupBy(*MATCH_DEDUP_KEYS).agg(*map(expr, aggs)).filter("copies > 1"),
        copies="nvl(max(copies), 0)",
    )
    joined = HotKeys.among(matches, max_counts["copies"], MATCH_DEDUP_KEYS).left_join(
        matches, duplicates, MATCH_DEDUP_KEYS
    )
    return _find_violations(
        joined,
        {"repeat": "match_id < last_id", "leak": "split = 'test' AND trained_on"},
    )


def _explode_sides(features: DataFrame) -> DataFrame:
    columns = ("rank", "ls_rank", *_TOTALS)
    side_structs = [
        struct(
            col(team).alias("team"),
            *[col(prefix + name).alias(name) for name in columns],
        )
        for team, prefix in SIDE_PREFIXES.items()
    ]
    return features.select(
        "match_id", "season", "date", inline(array(*side_structs))
    ).dropna(subset=list(_TEAM_SEASON))


def _check_season_timelines(features: DataFrame) -> DataFrame:
    """Check ranks and running totals. Pre-aggregating by kick-off limits a skewed team to one row per date."""
    sides = _explode_sides(features)
    kick_off_keys = (*_TEAM_SEASON, "date")
    date_aggs = [
        "count(*) AS sides",
        "min(rank) AS best",
        "max(rank) AS worst",
        *[f"max({n}) AS {n}" for n in _TOTALS],
    ]
    date_stats = materialize(sides.groupBy(*kick_off_keys).agg(*map(expr, date_aggs)))
    season_aggs = [
        "min(best) AS best",
        "max(worst) AS worst",
        "count(*) AS dates",
        "sum(sides) AS sides",
    ]
    season_stats, max_counts = materialize_with_metrics(
        date_stats.groupBy(*_TEAM_SEASON).agg(*map(expr, season_aggs)),
        dates="nvl(max(dates), 0)",
        sides="nvl(max(sides), 0)",
    )
    baselines = (
        OrderedGroups.of(
            date_stats.select(*kick_off_keys, *_TOTALS),
            _TEAM_SEASON,
            ["date"],
            max_counts["dates"],
        )
        .running(maxima={f"top_{name}": name for name in _TOTALS})
        .lagged({f"earlier_{name}": (f"top_{name}", 1) for name in _TOTALS})
        .frame()
        .select(*kick_off_keys, *[f"earlier_{name}" for name in _TOTALS])
    )
    hot_keys = HotKeys.among(date_stats, max_counts["dates"], _TEAM_SEASON)
    for ranks in (
        season_stats.select(*_TEAM_SEASON, "best", "worst"),
        season_stats.selectExpr(
            "team",
            "try_add(season, 1) AS season",
            "best AS ls_best",
            "worst AS ls_worst",
        ),
    ):
        baselines = hot_keys.left_join(baselines, ranks, _TEAM_SEASON, deal_by="date")
    joined = HotKeys.among(sides, max_counts["sides"], kick_off_keys).left_join(
        sides, baselines, kick_off_keys, null_safe=["date"]
    )
    rules = {
        "rank": "rank <> best OR rank <> worst OR ls_rank <> ls_best OR ls_rank <> ls_worst",
        "falling": f"date IS NOT NULL AND ({' OR '.join(f'{name} < earlier_{name}' for name in _TOTALS)})",
    }
    return _find_violations(joined, rules).distinct()


def audit_features(
    features: DataFrame, scheme: PointScheme = TWO_POINT_SCHEME
) -> DataFrame:
    """Return a (``match_id``, ``rule``) row for every rule violation in the feature table.

    Team names must match exactly, and the missing-value sentinel is treated as null. Duplicates share a season,
    kick-off and both team names. Each row is compared with its group's min and max to avoid a pairwise self-join.
    """
    cleaned = features.withColumns(
        {team: nullif(col(team), lit(str(MISSING_SENTINEL))) for team in SIDE_PREFIXES}
    )
    duplicate_violations, timeline_violations = run_concurrently(
        features.sparkSession,
        [lambda: _check_duplicates(cleaned), lambda: _check_season_timelines(cleaned)],
    )
    return (
        _check_row_rules(cleaned, scheme)
        .union(duplicate_violations)
        .union(timeline_violations)
    )
