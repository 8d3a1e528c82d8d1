"""Per-season team queries: match rows, totals, standings, leagues and ratings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import networks, outlook, ratings, sides
from matchframe.operators import standings as tables
from matchframe.queries.inputs import archive, load_table


def sides_sql(matches_table: str = "cleaned_matches") -> str:
    """Build SQL that unpivots each match into a home row and an away row."""
    return f"""
    SELECT match_id, 'home' AS host, season, date, home_team AS team, away_team AS opponent,
        h_match_points AS points, home_score AS goals, away_score AS goals_sf FROM {matches_table}
    UNION ALL
    SELECT match_id, 'away', season, date, away_team, home_team,
        a_match_points, away_score, home_score FROM {matches_table}"""


def totals_sql(keys: str, matches_table: str = "cleaned_matches") -> str:
    """Build SQL that aggregates matches played, points and goals by ``keys``, excluding null teams."""
    return f"""
    SELECT {keys}, count(*) AS played, sum(points)::BIGINT AS points, sum(goals)::BIGINT AS goals,
        sum(goals_sf)::BIGINT AS goals_sf
    FROM ({sides_sql(matches_table)}) WHERE team IS NOT NULL GROUP BY ALL"""


def standings_sql(matches_table: str = "cleaned_matches") -> str:
    """Build SQL for each season's final standings."""
    return f"""
    SELECT *, goals - goals_sf AS goals_df,
        row_number() OVER (PARTITION BY season ORDER BY points DESC, goals - goals_sf DESC, goals DESC, team) AS rank
    FROM ({totals_sql("season, team", matches_table)})"""


def team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the archive into one row per team and match."""
    return sides.team_rows(archive(spark, data_dir))


TEAM_ROWS_SQL = f"SELECT *, goals - goals_sf AS goals_df FROM ({sides_sql()})"


def team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest teams' matches in season 2022 played before 2023-01-01."""
    return sides.team_history(
        archive(spark, data_dir), sides.GUEST_TEAM_NAME, 2022, datetime(2023, 1, 1)
    )


TEAM_HISTORY_SQL = f"""
SELECT * EXCLUDE (season, team) FROM ({sides_sql()})
WHERE team = 'Touring XI' AND season = 2022 AND date < '2023-01-01'"""


def venue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's home and away totals per season."""
    return sides.venue_totals(team_rows(spark, data_dir))


VENUE_TOTALS_SQL = (
    f"SELECT *, goals - goals_sf AS goals_df FROM ({totals_sql('season, team, host')})"
)


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's totals per season."""
    return sides.season_totals(team_rows(spark, data_dir))


SEASON_TOTALS_SQL = (
    f"SELECT *, goals - goals_sf AS goals_df FROM ({totals_sql('season, team')})"
)


def team_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's totals per kick-off and venue, the grain at which form is computed."""
    return sides.team_date_totals(team_rows(spark, data_dir))


TEAM_DATE_TOTALS_SQL = totals_sql("season, team, date, host")


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's final standings."""
    return tables.standings(archive(spark, data_dir))


STANDINGS_SQL = standings_sql()


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's rank with the previous season, distinguishing new teams from returning ones."""
    return tables.rank_changes(standings(spark, data_dir))


RANK_CHANGES_SQL = f"""
WITH t AS ({STANDINGS_SQL})
SELECT t.season, t.team, t.rank, past.rank AS ls_rank, past.rank - t.rank AS places_gained,
    CASE WHEN past.rank IS NOT NULL THEN 'stayed'
         WHEN EXISTS (FROM t e WHERE e.team = t.team AND e.season < t.season) THEN 'returned' ELSE 'new' END AS status
FROM t LEFT JOIN t past ON past.team = t.team AND past.season = t.season - 1"""


def prematch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' ranks for each match as of the start of the match day."""
    return tables.prematch_rank(archive(spark, data_dir))


PREMATCH_RANK_SQL = f"""
WITH daily AS (
    SELECT season, morning, team, row_number() OVER (
        PARTITION BY season, morning
        ORDER BY sum(points) DESC, sum(goals - goals_sf) DESC, sum(goals) DESC, team) AS place
    FROM (SELECT DISTINCT season, date::DATE AS morning FROM cleaned_matches) JOIN ({sides_sql()}) USING (season)
    WHERE date < morning AND team IS NOT NULL GROUP BY season, morning, team),
sizes AS (SELECT season, morning, count(*) AS teams FROM daily GROUP BY ALL)
SELECT match_id, h.place AS ht_rank_before, a.place AS at_rank_before, coalesce(teams, 0) AS teams_ranked
FROM cleaned_matches m
LEFT JOIN daily h ON h.season = m.season AND h.morning = m.date::DATE AND h.team = m.home_team
LEFT JOIN daily a ON a.season = m.season AND a.morning = m.date::DATE AND a.team = m.away_team
LEFT JOIN sizes s ON s.season = m.season AND s.morning = m.date::DATE"""


def infer_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer league membership, which the source data omits, and rank each team within its league."""
    return networks.infer_leagues(archive(spark, data_dir))


_CLUB_SIDES = f"SELECT * FROM ({sides_sql()}) WHERE team <> 'Touring XI'"

INFER_LEAGUES_SQL = f"""
WITH RECURSIVE s AS ({_CLUB_SIDES}),
links AS (
    SELECT season, team, opponent FROM s WHERE opponent <> 'Touring XI' GROUP BY ALL HAVING count(DISTINCT host) = 2),
reach AS (
    SELECT DISTINCT season, team, team AS member FROM s
    UNION SELECT r.season, r.team, l.opponent FROM reach r JOIN links l ON l.season = r.season AND l.team = r.member),
leagues AS (SELECT season, team, min(member) AS league, count(*) AS league_size FROM reach GROUP BY ALL),
inside AS (
    SELECT s.* FROM s JOIN reach r ON r.season = s.season AND r.team = s.team AND r.member = s.opponent
    WHERE s.team <> s.opponent)
SELECT *, row_number() OVER (
    PARTITION BY season, league ORDER BY points DESC, goals_df DESC, goals DESC, team) AS league_rank
FROM (
    SELECT season, team, league, league_size, coalesce(sum(points), 0)::BIGINT AS points,
        coalesce(sum(goals - goals_sf), 0)::BIGINT AS goals_df, coalesce(sum(goals), 0)::BIGINT AS goals
    FROM leagues LEFT JOIN inside USING (season, team) GROUP BY ALL)"""


def team_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the team-opponent graph across all seasons."""
    return networks.team_networks(archive(spark, data_dir))


TEAM_NETWORKS_SQL = f"""
WITH RECURSIVE s AS ({_CLUB_SIDES}),
links AS (SELECT DISTINCT team, opponent FROM s WHERE opponent NOT IN (team, 'Touring XI')),
reach AS (
    SELECT DISTINCT team, team AS member FROM s
    UNION SELECT r.team, l.opponent FROM reach r JOIN links l ON l.team = r.member)
SELECT team, min(member) AS network, count(*) AS network_size,
    (SELECT count(*) FROM links WHERE links.team = reach.team) AS opponents
FROM reach GROUP BY team"""


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team per season based on its results and opponent strength."""
    return ratings.team_strengths(archive(spark, data_dir))


def attack_defence_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attack and defence ratings, adjusted for opponents and venue."""
    return ratings.attack_defence_ratings(archive(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's monthly Elo rating."""
    return ratings.elo_ratings(archive(spark, data_dir))


def simulate_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's final points for the current season and its probabilities of finishing first and last."""
    return outlook.season_outlook(
        archive(spark, data_dir), load_table(spark, data_dir, "fixtures")
    )
