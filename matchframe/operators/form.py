"""Time series features per team and season: running totals, record, recent form, streaks and rest days.

The series consists of entries (see :func:`matchframe.operators.sides.team_date_totals`), ordered by
kick-off with the home entry first. Sorting once per team avoids rescanning the table for each match.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from matchframe.functions.outcomes import TWO_POINT_SCHEME, PointScheme, days_between
from matchframe.operators.ordering import (
    OrderedGroups,
    as_of_join,
    streak_runs,
    estimate_timeline_bound,
)
from matchframe.operators.sides import (
    AWAY,
    HOME,
    MEASURES,
    TEAM_SEASON,
    LOOKUP_FLAG_COLUMNS,
    both_sides,
    team_date_totals,
)
from matchframe.operators.skew import HotKeys
from matchframe.runtime import task_rows

FORM_LENGTH = 3

KICK_OFF_KEYS = ("season", "team", "date")
ENTRY_ORDER = ("date", "-host")

RECORD_COLUMNS = ("wins", "draws", "losses")
FORM_COLUMNS = tuple(f"l_{name}" for name in MEASURES)
STREAK_COLUMNS = ("win_streak", "loss_streak", "draw_streak")
VENUE_SPLIT_COLUMNS = tuple(
    f"{venue}_{name}" for venue in (HOME, AWAY) for name in (*MEASURES, *RECORD_COLUMNS)
)
STATE_COLUMNS = (*MEASURES, *RECORD_COLUMNS, *FORM_COLUMNS, *STREAK_COLUMNS)


def _aggregate_entries(matches: DataFrame, hot: HotKeys | None) -> DataFrame:
    sides = both_sides(matches).selectExpr(
        *KICK_OFF_KEYS, "host", *MEASURES, "1L AS played"
    )
    return (hot or HotKeys()).summed(sides, TEAM_SEASON, team_date_totals)


def dated_entries(matches: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Aggregate matches with a non-null date into entries. Passing ``hot`` team-season keys avoids a later shuffle."""
    return _aggregate_entries(matches.filter("date IS NOT NULL"), hot)


def _result_type_sql(points: str, scheme: PointScheme) -> str:
    cases = " ".join(
        f"WHEN {value} THEN '{result_type}'"
        for result_type, value in scheme._asdict().items()
    )
    return f"CASE {points} {cases} END"


def _lag_column_name(name: str, steps: int) -> str:
    """Return the name of the column that holds ``name`` lagged by ``steps`` entries."""
    return f"{name}_{steps}_back" if steps else name


def _increments_sql(scheme: PointScheme) -> dict[str, str]:
    """Build SQL for an entry's increment to each running total, overall and per venue."""
    overall = {name: name for name in MEASURES}
    overall |= {
        name: f"IF(points = {value}, 1L, 0L)"
        for name, value in zip(RECORD_COLUMNS, scheme, strict=True)
    }
    per_venue = {
        f"{venue}_{name}": f"IF(host = '{venue}', {expr}, 0L)"
        for venue in (HOME, AWAY)
        for name, expr in overall.items()
    }
    return overall | per_venue


def _rolling_mean_sql(name: str, lag: int, n: int) -> str:
    """Build SQL for the rolling mean over the ``n`` entries ending ``lag`` rows back.

    The entry just before the window is included if it shares a date with the oldest one. The divisor stays ``n``.
    """
    last_n = [
        f"nvl({_lag_column_name(name, steps)}, 0)" for steps in range(lag, lag + n)
    ]
    same_date = (
        f"{_lag_column_name('date', lag + n)} = {_lag_column_name('date', lag + n - 1)}"
    )
    return f"({' + '.join(last_n)} + IF({same_date}, {_lag_column_name(name, lag + n)}, 0)) / {n}"


def _streak_start_sql(lag: int) -> str:
    """Build SQL whose running maximum is the streak start ordinal for the entry ``lag`` rows back."""
    return f"IF({_lag_column_name('points', lag)} <> {_lag_column_name('points', lag + 1)}, ordinal - {lag}, 1)"


def _with_states(
    entries: DataFrame, lag: int, longest: int | None, n: int, scheme: PointScheme
) -> DataFrame:
    """Add team statistics as ``state_<name>`` columns: after each entry if ``lag`` is 0, before it if 1."""
    increments = _increments_sql(scheme)
    max_lag = lag + max(n, 2)
    lag_specs = {
        _lag_column_name(name, steps): (name, steps)
        for name in ("date", *MEASURES)
        for steps in range(1, max_lag + 1)
    }
    # If the team played home and away on the latest date, the worse result sets the streak type
    # and the length is the sum of both entries' positions in their streaks.
    both_venues = (
        f"{_lag_column_name('date', lag)} = {_lag_column_name('date', lag + 1)}"
    )
    min_points = f"least({_lag_column_name('points', lag)}, IF({both_venues}, {_lag_column_name('points', lag + 1)}, NULL))"
    return (
        OrderedGroups.of(entries, TEAM_SEASON, ENTRY_ORDER, longest)
        .running(
            sums={
                "ordinal": "1L",
                **{f"total_{name}": expr for name, expr in increments.items()},
            }
        )
        .lagged(lag_specs)
        .running(
            maxima={
                "run_start": _streak_start_sql(lag),
                "run_start_before": _streak_start_sql(lag + 1),
            }
        )
        .derive(
            streak_kind=f"nvl({_result_type_sql(min_points, scheme)}, 'draw')",
            streak=f"ordinal - {lag} - run_start + 1 + IF({both_venues}, ordinal - {lag} - run_start_before, 0)",
            **{
                f"state_{name}": f"total_{name} - {expr if lag else 0}"
                for name, expr in increments.items()
            },
            **{f"state_l_{name}": _rolling_mean_sql(name, lag, n) for name in MEASURES},
        )
        .derive(
            **{
                f"state_{kind}_streak": f"IF(streak_kind = '{kind}', streak, 0)"
                for kind in scheme._fields
            }
        )
        .frame()
    )


def _with_rest_days(states: DataFrame) -> DataFrame:
    return states.withColumn(
        "days_ls_match", days_between(col("last_date"), col("date"))
    ).drop("last_date")


def prematch_states(
    matches: DataFrame,
    n: int = FORM_LENGTH,
    scheme: PointScheme = TWO_POINT_SCHEME,
    longest: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute each team's state before each kick-off from strictly earlier matches in the season.

    Returns one row per season, team and date, with STATE_COLUMNS, VENUE_SPLIT_COLUMNS and ``days_ls_match``.
    Form is the sum over the last ``n`` entries and any that share a date with them, always divided by ``n``.
    A match with a null date has no history and is excluded from the history of other matches.

    ``longest`` is a precomputed timeline bound. Passing ``hot`` team-season keys avoids a shuffle
    and, for large tables, also adds LOOKUP_FLAG_COLUMNS.
    """
    longest = longest or estimate_timeline_bound(matches)
    lookup_flags = {}
    states = _with_states(_aggregate_entries(matches, hot), 1, longest, n, scheme)
    if hot and hot.count and longest <= task_rows(matches.sparkSession):
        both_venues = "date <=> lead(date) OVER (PARTITION BY team, season ORDER BY date NULLS LAST, host DESC)"
        venue_conditions = {
            "home_team": f"host = '{HOME}'",
            "away_team": f"host = '{AWAY}' OR {both_venues}",
        }
        lookup_flags = {
            LOOKUP_FLAG_COLUMNS[team_col]: F.expr(sql)
            for team_col, sql in venue_conditions.items()
        }
    first_per_date = states.withColumns(lookup_flags).filter(
        "ordinal = 1 OR NOT (date <=> date_1_back)"
    )
    state_exprs = [
        f"IF(date IS NULL, 0, state_{name}) AS {name}"
        for name in (*STATE_COLUMNS, *VENUE_SPLIT_COLUMNS)
    ]
    return _with_rest_days(
        first_per_date.selectExpr(
            *KICK_OFF_KEYS, "date_1_back AS last_date", *state_exprs, *lookup_flags
        )
    )


def states_as_of(
    fixtures: DataFrame,
    matches: DataFrame,
    n: int = FORM_LENGTH,
    scheme: PointScheme = TWO_POINT_SCHEME,
    hot_history: HotKeys | None = None,
) -> DataFrame:
    """Return STATE_COLUMNS and ``days_ls_match`` per team and kick-off in ``fixtures``, with ``matches`` as history."""
    kick_offs = (
        both_sides(fixtures, ["team"]).filter("team IS NOT NULL").select(*KICK_OFF_KEYS)
    )
    longest = 2 * estimate_timeline_bound(
        matches.select("season", "date").union(fixtures.select("season", "date"))
    )
    history = _with_states(dated_entries(matches, hot_history), 0, longest, n, scheme)
    history = history.select(
        *KICK_OFF_KEYS, "ordinal", *[f"state_{name}" for name in STATE_COLUMNS]
    )
    state_exprs = [f"nvl(earlier.state_{name}, 0) AS {name}" for name in STATE_COLUMNS]
    joined = as_of_join(kick_offs, history, TEAM_SEASON, longest)
    return _with_rest_days(
        joined.selectExpr(*KICK_OFF_KEYS, "earlier.date AS last_date", *state_exprs)
    )


def current_form(
    entries: DataFrame,
    n: int = FORM_LENGTH,
    scheme: PointScheme = TWO_POINT_SCHEME,
    rows: int = 0,
) -> DataFrame:
    """Return each team's totals, form and streak after its latest entry of the season.

    ``entries`` may contain several partial aggregates per entry, as in a log of incremental batches.
    ``rows`` is an upper bound on its row count, used to choose the number of partitions for the aggregation.
    """
    state_exprs = [f"state_{name} AS {name}" for name in (*MEASURES, *FORM_COLUMNS)]
    state_struct = (
        f"struct(date AS last_date, {', '.join(state_exprs)}, streak_kind, streak)"
    )
    longest = estimate_timeline_bound(entries)
    num_partitions = math.ceil(rows / task_rows(entries.sparkSession))
    if num_partitions > 1:
        # Few rows share an entry key, so map-side aggregation would hold a whole file split in memory.
        num_partitions = max(
            num_partitions, entries.sparkSession.sparkContext.defaultParallelism
        )
        entries = entries.repartition(
            num_partitions,
            *(
                TEAM_SEASON
                if longest <= task_rows(entries.sparkSession)
                else KICK_OFF_KEYS
            ),
        )
    states = _with_states(team_date_totals(entries), 0, longest, n, scheme)
    latest = states.groupBy(*TEAM_SEASON).agg(
        F.expr(f"max_by({state_struct}, ordinal) AS state")
    )
    return latest.select("season", "team", "state.*")


def _dated_states(
    matches: DataFrame, n: int = FORM_LENGTH, scheme: PointScheme = TWO_POINT_SCHEME
) -> DataFrame:
    return prematch_states(matches.filter("date IS NOT NULL"), n, scheme)


def running_totals(
    matches: DataFrame, scheme: PointScheme = TWO_POINT_SCHEME
) -> DataFrame:
    """Return cumulative points, goals scored, goals conceded and record before each kick-off, split by venue."""
    return _dated_states(matches, scheme=scheme).select(
        *KICK_OFF_KEYS, *VENUE_SPLIT_COLUMNS
    )


def running_record(
    matches: DataFrame, scheme: PointScheme = TWO_POINT_SCHEME
) -> DataFrame:
    """Return cumulative wins, draws and losses before each kick-off, across both venues."""
    return _dated_states(matches, scheme=scheme).select(*KICK_OFF_KEYS, *RECORD_COLUMNS)


def current_streaks(
    matches: DataFrame, scheme: PointScheme = TWO_POINT_SCHEME
) -> DataFrame:
    """Return each team's active streak length before each kick-off; the other two streak columns are 0."""
    return _dated_states(matches, scheme=scheme).select(*KICK_OFF_KEYS, *STREAK_COLUMNS)


def recent_points(matches: DataFrame, n: int = FORM_LENGTH) -> DataFrame:
    """Return points per match over the last ``n`` entries before each kick-off."""
    return _dated_states(matches, n).select(*KICK_OFF_KEYS, "l_points")


def with_season_goal_form(states: DataFrame, n: int = FORM_LENGTH) -> DataFrame:
    """Replace goal form with the definition from legacy feature files, for models trained on them.

    The legacy definition spans the whole season and counts goals scored away as conceded.
    """
    return states.withColumns(
        {
            "l_goals": F.expr(f"goals / {n}"),
            "l_goals_sf": F.expr(f"(home_goals_sf + away_goals) / {n}"),
        }
    )


def recent_goals(
    matches: DataFrame, n: int = FORM_LENGTH, compat: bool = False
) -> DataFrame:
    """Return goals scored and conceded per match over the last ``n`` entries before each kick-off."""
    states = _dated_states(matches, n)
    return (with_season_goal_form(states, n) if compat else states).select(
        *KICK_OFF_KEYS, "l_goals", "l_goals_sf"
    )


def _mentioned_kick_offs(mentioned: DataFrame) -> DataFrame:
    return mentioned.groupBy(*KICK_OFF_KEYS).agg(F.expr("bool_or(plays) AS plays"))


def rest_days(
    matches: DataFrame,
    mentions: DataFrame | None = None,
    longest: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``days_ls_match`` per team and kick-off: days since its previous match of the season, or null.

    With ``mentions`` (see :func:`matchframe.operators.names.name_mentions`), a team's history also includes
    the matches of any team whose name contains its own, as in legacy feature files. Passing ``hot``
    team keys avoids a scan.
    """
    sides = both_sides(matches, ["team"]).dropna(subset=list(KICK_OFF_KEYS))
    kick_offs = sides.select(*KICK_OFF_KEYS).distinct()
    if mentions is None:
        kick_offs = kick_offs.selectExpr("*", "true AS plays")
    else:
        hot_teams = hot or HotKeys.find(matches, ["home_team"], ["away_team"])
        # Duplicate kick-off keys are rare, so skip the deduplication shuffle on large tables.
        team_rows, salt_col = (
            (sides.select(*KICK_OFF_KEYS, "match_id"), "match_id")
            if hot_teams.count
            else (kick_offs, "date")
        )
        mentioned = (
            hot_teams.left_join(
                team_rows.withColumnRenamed("team", "name"),
                mentions,
                ["name"],
                deal_by=salt_col,
            )
            .selectExpr(
                "season",
                "date",
                "name",
                "explode(array_append(nvl(inside, array()), name)) AS team",
            )
            .selectExpr(*KICK_OFF_KEYS, "team = name AS plays")
        )
        kick_offs = hot_teams.summed_anew(mentioned, TEAM_SEASON, _mentioned_kick_offs)
    series = OrderedGroups.of(
        kick_offs, TEAM_SEASON, ["date"], longest or estimate_timeline_bound(matches)
    )
    return (
        _with_rest_days(series.lagged({"last_date": ("date", 1)}).frame())
        .filter("plays")
        .drop("plays")
    )


def result_runs(matches: DataFrame) -> DataFrame:
    """Label each entry with its streak of equal points. Streaks never span seasons."""
    return streak_runs(
        dated_entries(matches),
        TEAM_SEASON,
        ENTRY_ORDER,
        "points",
        estimate_timeline_bound(matches),
    )


def longest_streaks(
    matches: DataFrame, places: int = 10, scheme: PointScheme = TWO_POINT_SCHEME
) -> DataFrame:
    """Rank each season's longest win, draw and loss streaks, breaking ties by earliest start, then team name."""
    streaks = (
        result_runs(matches)
        .groupBy(*TEAM_SEASON, "streak_id", "points")
        .agg(
            F.expr("count(*) AS length"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        )
        .selectExpr("*", f"{_result_type_sql('points', scheme)} AS kind")
        .filter("kind IS NOT NULL")
    )
    # Each task keeps only its local top-N streaks before the shuffle by season and kind.
    rank = row_number().over(
        Window.partitionBy("season", "kind").orderBy(
            desc("length"), "first_date", "team"
        )
    )
    return (
        streaks.withColumn("place", rank)
        .filter(f"place <= {places}")
        .selectExpr(
            "season",
            "kind",
            "CAST(place AS bigint) AS place",
            "team",
            "length",
            "first_date",
            "last_date",
        )
    )


def streak_continuation(
    matches: DataFrame, scheme: PointScheme = TWO_POINT_SCHEME
) -> DataFrame:
    """Compute how often a team's next entry extends its streak, by streak type and length."""
    series = OrderedGroups.of(
        dated_entries(matches),
        TEAM_SEASON,
        ENTRY_ORDER,
        estimate_timeline_bound(matches),
    )
    with_previous_streak = (
        series.runs("points").lagged({"length": ("streak_counter", 1)}).frame()
    )
    return (
        with_previous_streak.selectExpr(
            f"{_result_type_sql('previous', scheme)} AS kind",
            "length",
            "start_of_streak",
        )
        .filter("kind IS NOT NULL")
        .groupBy("kind", "length")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr("count_if(NOT start_of_streak) AS continued"),
        )
        .selectExpr("*", "continued / cases AS rate")
    )
