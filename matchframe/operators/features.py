"""Build the feature table: one row per match with both teams' ranks, rest days, totals, form, record and streaks."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matchframe.functions.outcomes import TWO_POINT_SCHEME, PointScheme
from matchframe.operators import form, meetings
from matchframe.operators.columns import fill_missing, get_distinct_seasons
from matchframe.operators.names import name_mentions
from matchframe.operators.ordering import TIMELINE_BOUND
from matchframe.operators.sides import TEAM_SEASON, LOOKUP_FLAG_COLUMNS, attach_to_sides
from matchframe.operators.skew import HotKeys
from matchframe.operators.standings import both_ranks, standings
from matchframe.runtime import (
    materialize,
    measure,
    run_concurrently,
    session_setting,
    task_rows,
)
from matchframe.schemas import (
    AWAY_WIN,
    HOME_WIN,
    SIDE_FEATURES,
    SIDE_PREFIXES,
    TEAM_FEATURES,
)

# Table-level aggregates used to decide whether any group needs to be split.
SIZE_AGGREGATES = {"rows": "count(*)", "longest": TIMELINE_BOUND}

_TIME_KEYS = ("season", "date")
_LOOKUP_KEYS = [
    meetings.MEETING,
    *[
        (team, *time_keys)
        for team in SIDE_PREFIXES
        for time_keys in (_TIME_KEYS, ["season"])
    ],
]
# Partition keys that keep the rows of a large dataset co-located between steps.
_GROUP_KEYS = [
    meetings.PAIR,
    meetings.LINE_UP,
    ["team_a"],
    *[[team] for team in SIDE_PREFIXES],
]
_JOIN_ON_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def attach_team_state(
    matches: DataFrame, states: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join ``states``, keyed by season, team and date, to each match as ``ht_*`` and ``at_*`` columns."""
    return attach_to_sides(
        matches, states, _TIME_KEYS, null_safe=["date"], hot=hot_keys
    )


def _with_ranks(states: DataFrame, ranks: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join ranks to the states, which are aggregated per kick-off, rather than to a skewed team's matches."""
    return hot_keys.left_join(states, ranks, TEAM_SEASON, deal_by="date")


def _join_team_features(
    matches: DataFrame, ranked_states: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join ``ranked_states`` to matches that already have ``ls_winner``, and fill missing values."""
    flag_columns = [
        name for name in LOOKUP_FLAG_COLUMNS.values() if name in ranked_states.columns
    ]
    # The states are joined once per side, so materialize them to avoid recomputing their window functions.
    joined = attach_team_state(
        matches,
        materialize(
            ranked_states.select(*form.KICK_OFF_KEYS, *TEAM_FEATURES, *flag_columns)
        ),
        hot_keys,
    )
    zero_fill_columns = {
        prefix + name
        for prefix in SIDE_PREFIXES.values()
        for name in form.STATE_COLUMNS
    }
    feature_exprs = [
        f"nvl({name}, 0) AS {name}" if name in zero_fill_columns else name
        for name in SIDE_FEATURES
    ]
    return fill_missing(
        joined.selectExpr(
            *matches.drop("ls_winner").columns, *feature_exprs, "ls_winner"
        )
    )


def _get_season_ranks(matches: DataFrame, seasons: Collection[int] | None) -> DataFrame:
    """Return the final and previous-season ranks for ``seasons``, or for all seasons if None."""
    if seasons is not None:
        matches = _filter_seasons(
            matches, {*seasons, *(season - 1 for season in seasons)}
        )
    return materialize(both_ranks(standings(matches)))


def _filter_seasons(df: DataFrame, seasons: Collection[int] | None) -> DataFrame:
    return df if seasons is None else df.filter(col("season").isin(*seasons))


def build_features(
    matches: DataFrame,
    compat: bool = False,
    scheme: PointScheme = TWO_POINT_SCHEME,
    seasons: Collection[int] | None = None,
    size_stats: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add the 30 team features and ``ls_winner`` to cleaned matches, one row per match.

    ``compat`` reproduces legacy feature files: goal form spans the whole season, and rest days and the
    last meeting use substring matching on team names. ``seasons`` restricts the output and computation
    to the given seasons; their history still comes from the full table. Pass ``size_stats``, the
    values of SIZE_AGGREGATES, if they were collected when the matches were materialized.
    """
    mentions = name_mentions(matches) if compat else None
    target_matches = _filter_seasons(matches, seasons)
    size_stats = size_stats or measure(matches, **SIZE_AGGREGATES)
    spark = matches.sparkSession
    timeline_bound = size_stats["longest"]
    hot_keys = HotKeys.sized(
        meetings.with_pair(matches), size_stats["rows"], *_LOOKUP_KEYS, *_GROUP_KEYS
    )
    jobs = [
        lambda: _filter_seasons(
            meetings.last_meeting_winner(matches, mentions, timeline_bound, hot_keys),
            seasons,
        ),
        lambda: form.prematch_states(
            target_matches, scheme=scheme, longest=timeline_bound, hot=hot_keys
        ),
        lambda: (
            form.rest_days(target_matches, mentions, timeline_bound, hot_keys)
            if compat
            else None
        ),
        lambda: _get_season_ranks(matches, seasons),
    ]
    with_last_winner, states, rest_days, ranks = run_concurrently(spark, jobs)
    if compat:
        states = (
            form.with_season_goal_form(states)
            .drop("days_ls_match")
            .join(rest_days, ["team", *_TIME_KEYS], "left")
        )
    # When a team-season fits in one task, reuse the window partitioning to join rest days and ranks without a shuffle.
    with session_setting(spark, _JOIN_ON_ALL_KEYS, "false"):
        return _join_team_features(
            with_last_winner,
            _with_ranks(
                states,
                ranks,
                hot_keys if timeline_bound > task_rows(spark) else HotKeys(),
            ),
            hot_keys,
        )


def fixture_features(
    fixtures: DataFrame, matches: DataFrame, scheme: PointScheme = TWO_POINT_SCHEME
) -> DataFrame:
    """Add the :func:`build_features` columns to unplayed fixtures, using the ``matches`` before each kick-off."""
    seasons = get_distinct_seasons(fixtures)
    hot_keys = HotKeys.find(meetings.with_pair(fixtures), *_LOOKUP_KEYS)
    history_hot_keys = HotKeys.sized(
        meetings.with_pair(matches), matches.count(), *_LOOKUP_KEYS, meetings.PAIR
    )
    jobs = [
        lambda: meetings.last_meeting_winner_as_of(
            fixtures, matches, hot_keys, history_hot_keys
        ),
        lambda: form.states_as_of(
            fixtures,
            _filter_seasons(matches, seasons),
            scheme=scheme,
            hot_history=history_hot_keys,
        ),
        lambda: _get_season_ranks(matches, seasons),
    ]
    with_last_winner, states, ranks = run_concurrently(matches.sparkSession, jobs)
    return _join_team_features(
        with_last_winner, _with_ranks(states, ranks, hot_keys), hot_keys
    )


def outcomes_by_rest(matches: DataFrame, max_gap: int = 7) -> DataFrame:
    """Aggregate match outcomes by the difference in whole rest days (home minus away)."""
    with_rest = attach_team_state(
        matches, form.rest_days(matches).filter("days_ls_match IS NOT NULL")
    )
    gap_sql = "floor(ht_days_ls_match) - floor(at_days_ls_match)"
    aggs = [
        "count(*) AS match_count",
        f"count_if(winner = '{HOME_WIN}') AS home_wins",
        f"count_if(winner NOT IN ('{HOME_WIN}', '{AWAY_WIN}')) AS draws",
        f"count_if(winner = '{AWAY_WIN}') AS away_wins",
    ]
    return (
        with_rest.filter(
            "ht_days_ls_match IS NOT NULL AND at_days_ls_match IS NOT NULL"
        )
        .groupBy(expr(f"greatest(-{max_gap}, least({max_gap}, {gap_sql})) AS rest_gap"))
        .agg(*map(expr, aggs))
        .selectExpr("*", "home_wins / match_count AS home_win_rate")
    )
