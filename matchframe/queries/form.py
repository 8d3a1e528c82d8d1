"""Team form queries: point-in-time totals, form and streaks before each kick-off, and head-to-head history."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import features, form, meetings, ordering
from matchframe.operators.sides import MEASURES, TEAM_SEASON
from matchframe.queries.inputs import archive, load_table
from matchframe.queries.teams import sides_sql, totals_sql


def entries_sql(matches: str = "cleaned_matches") -> str:
    """Build SQL for dated team entries, numbered within the season and within each streak of equal points."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY season, team, points, run ORDER BY ordinal) AS streak_counter FROM (
        SELECT *, row_number() OVER (PARTITION BY season, team ORDER BY date, host DESC) AS ordinal,
            ordinal - row_number() OVER (PARTITION BY season, team, points ORDER BY date, host DESC) AS run
        FROM ({totals_sql("season, team, date, host", matches)}) WHERE date IS NOT NULL)"""


_GAINS = {
    **{name: name for name in MEASURES},
    **{
        name: f"(points = {points})::INT"
        for name, points in [("wins", 2), ("draws", 1), ("losses", 0)]
    },
}
_SUMS = ", ".join(
    f"coalesce(sum({expr}) FILTER ({venue_filter}), 0)::BIGINT AS {prefix}{name}"
    for prefix, venue_filter in [
        ("", "true"),
        ("home_", "host = 'home'"),
        ("away_", "host = 'away'"),
    ]
    for name, expr in _GAINS.items()
)
_FORM = ", ".join(
    f"coalesce(sum({name}) FILTER (recency <= 3), 0) / 3 AS l_{name}"
    for name in MEASURES
)


def states_sql(
    fixtures: str = "cleaned_matches", matches: str = "cleaned_matches"
) -> str:
    """Build SQL for each team's state as of each kick-off in ``fixtures``, by joining its earlier entries that season."""
    return f"""
    SELECT *, if(worst = 2, streak, 0) AS win_streak, if(worst = 0, streak, 0) AS loss_streak,
        if(worst NOT IN (0, 2), streak, 0) AS draw_streak
    FROM (
        SELECT season, team, kick_off AS date, (epoch_us(kick_off) - epoch_us(max(played_at))) / 864e8 AS days_ls_match,
            {_SUMS}, {_FORM}, min(points) FILTER (recency = 1) AS worst,
            sum(streak_counter) FILTER (recency = 1)::BIGINT AS streak
        FROM (
            SELECT k.*, e.date AS played_at, e.* EXCLUDE (season, team, date),
                rank() OVER (PARTITION BY k.season, k.team, kick_off ORDER BY e.date DESC) AS recency
            FROM (SELECT DISTINCT season, unnest([home_team, away_team]) AS team, date AS kick_off FROM {fixtures}) k
            LEFT JOIN ({entries_sql(matches)}) e ON e.season = k.season AND e.team = k.team AND e.date < kick_off
            WHERE k.team IS NOT NULL AND kick_off IS NOT NULL)
        GROUP BY season, team, kick_off)"""


def _state_columns_sql(*columns: str) -> str:
    return f"SELECT season, team, date, {', '.join(columns)} FROM ({states_sql()})"


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative points, goals and record before each kick-off, split by home and away."""
    return form.running_totals(archive(spark, data_dir))


RUNNING_TOTALS_SQL = _state_columns_sql(*form.VENUE_SPLIT_COLUMNS)


def running_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative wins, draws and losses before each kick-off."""
    return form.running_record(archive(spark, data_dir))


RUNNING_RECORD_SQL = _state_columns_sql(*form.RECORD_COLUMNS)


def current_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's current streak before each kick-off."""
    return form.current_streaks(archive(spark, data_dir))


CURRENT_STREAKS_SQL = _state_columns_sql(*form.STREAK_COLUMNS)


def recent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's average points over its last three matches before each kick-off."""
    return form.recent_points(archive(spark, data_dir))


RECENT_POINTS_SQL = _state_columns_sql("l_points")


def recent_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's average goals scored and conceded over its last three matches before each kick-off."""
    return form.recent_goals(archive(spark, data_dir))


RECENT_GOALS_SQL = _state_columns_sql("l_goals", "l_goals_sf")


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rest days before each kick-off."""
    return form.rest_days(archive(spark, data_dir))


REST_DAYS_SQL = _state_columns_sql("days_ls_match")


def outcomes_by_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by the difference in rest days between the home and away teams."""
    return features.outcomes_by_rest(archive(spark, data_dir))


OUTCOMES_BY_REST_SQL = f"""
WITH rest AS (SELECT * FROM ({REST_DAYS_SQL}) WHERE days_ls_match IS NOT NULL)
SELECT greatest(-7, least(7, floor(h.days_ls_match) - floor(a.days_ls_match)))::BIGINT AS rest_gap,
    count(*) AS match_count, count(*) FILTER (winner = 'HOME_TEAM') AS home_wins,
    count(*) FILTER (winner NOT IN ('HOME_TEAM', 'AWAY_TEAM')) AS draws,
    count(*) FILTER (winner = 'AWAY_TEAM') AS away_wins, home_wins / match_count AS home_win_rate
FROM cleaned_matches m
JOIN rest h ON h.season = m.season AND h.date = m.date AND h.team = m.home_team
JOIN rest a ON a.season = m.season AND a.date = m.date AND a.team = m.away_team
GROUP BY 1"""


def streak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each team's results within a season into streaks of consecutive equal results."""
    return form.result_runs(archive(spark, data_dir))


STREAK_RUNS_SQL = f"""
SELECT * EXCLUDE (ordinal, run, streak_counter), streak_counter = 1 AS start_of_streak,
    dense_rank() OVER (PARTITION BY season, team ORDER BY ordinal - streak_counter) AS streak_id, streak_counter
FROM ({entries_sql()})"""

_KIND = "CASE points WHEN 2 THEN 'win' WHEN 1 THEN 'draw' WHEN 0 THEN 'loss' END"


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest streaks per season and streak type (win, draw or loss)."""
    return form.longest_streaks(archive(spark, data_dir))


LONGEST_STREAKS_SQL = f"""
SELECT season, kind, row_number() OVER (PARTITION BY season, kind ORDER BY length DESC, first_date, team) AS place,
    team, length, first_date, last_date
FROM (
    SELECT season, team, {_KIND} AS kind, count(*) AS length, min(date) AS first_date, max(date) AS last_date
    FROM ({entries_sql()}) WHERE points IN (0, 1, 2) GROUP BY season, team, points, run)
QUALIFY place <= 10"""


def streak_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streak continuation rate by streak type and current length."""
    return form.streak_continuation(archive(spark, data_dir))


STREAK_CONTINUATION_SQL = f"""
WITH e AS ({entries_sql()})
SELECT {_KIND} AS kind, streak_counter AS length, count(*) AS cases,
    count(*) FILTER (next_points = points) AS continued, continued / cases AS rate
FROM e JOIN (SELECT season, team, ordinal - 1 AS ordinal, points AS next_points FROM e) USING (season, team, ordinal)
WHERE points IN (0, 1, 2) GROUP BY 1, 2"""


def last_three_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last three results per season, which determine its current form."""
    latest = ordering.last_n_rows(
        form.dated_entries(archive(spark, data_dir)), TEAM_SEASON, "date"
    )
    return latest.select(*form.KICK_OFF_KEYS, "host", "recency", *MEASURES)


LAST_THREE_MATCHES_SQL = f"""
WITH e AS ({entries_sql()})
SELECT * FROM (
    SELECT season, team, date, host,
        1 + (SELECT count(*) FROM e l WHERE l.season = e.season AND l.team = e.team AND l.date > e.date) AS recency,
        points, goals, goals_sf
    FROM e)
WHERE recency <= 3"""


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest results across all seasons, showing when it was last active."""
    entries = form.dated_entries(archive(spark, data_dir))
    return ordering.latest_rows(entries, ["team"], "date")


LATEST_ROWS_SQL = f"""
SELECT e.* FROM ({totals_sql("season, team, date, host")}) e
JOIN (SELECT team, max(date) AS date FROM ({sides_sql()}) GROUP BY team) USING (team, date)"""


def fixture_past_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all previous head-to-head matches for each fixture."""
    return meetings.past_meetings(
        load_table(spark, data_dir, "fixtures"), archive(spark, data_dir)
    )


def past_meetings_sql(fixtures: str, matches: str = "cleaned_matches") -> str:
    """Build SQL that joins each row of ``fixtures`` to all previous head-to-head matches."""
    return f"""
    SELECT f.match_id AS fixture_id, m.match_id, m.date, m.winner, m.home_team = f.home_team AS same_venue,
        row_number() OVER (PARTITION BY f.match_id ORDER BY m.date DESC, m.match_id) AS recency
    FROM {fixtures} f JOIN {matches} m
        ON list_sort([m.home_team, m.away_team]) = list_sort([f.home_team, f.away_team]) AND m.date < f.date
    WHERE f.home_team IS NOT NULL AND f.away_team IS NOT NULL"""


FIXTURE_PAST_MEETINGS_SQL = past_meetings_sql("fixtures")


def last_meeting_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent head-to-head outcome before each match."""
    return meetings.last_meeting_winner(archive(spark, data_dir)).select(
        "match_id", "ls_winner"
    )


LAST_MEETING_WINNER_SQL = f"""
SELECT m.match_id, p.winner AS ls_winner
FROM cleaned_matches m LEFT JOIN (FROM ({past_meetings_sql("cleaned_matches")}) WHERE recency = 1) p
    ON fixture_id = m.match_id"""


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for each pair of teams."""
    return meetings.head_to_head_records(archive(spark, data_dir))


HEAD_TO_HEAD_RECORDS_SQL = f"""
SELECT team AS team_a, opponent AS team_b, count(*) AS meetings, count(*) FILTER (victor = team) AS a_wins,
    count(*) FILTER (victor IS NULL) AS draws, count(*) FILTER (victor = opponent) AS b_wins,
    sum(goals)::BIGINT AS a_goals, sum(goals_sf)::BIGINT AS b_goals, max(date) AS last_date,
    first(victor ORDER BY date DESC, match_id) FILTER (date IS NOT NULL) AS last_winner
FROM ({sides_sql()}) JOIN (
    SELECT match_id, CASE winner WHEN 'HOME_TEAM' THEN home_team WHEN 'AWAY_TEAM' THEN away_team END AS victor
    FROM cleaned_matches) USING (match_id)
WHERE team < opponent GROUP BY team, opponent"""
