"""Queries that apply a single pipeline step to a whole table, so its effect can be inspected in isolation."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from matchframe.functions import outcomes, parsing
from matchframe.ml import prepare
from matchframe.operators import cleaning, columns, ordering
from matchframe.operators.sides import GUEST_TEAM_NAME
from matchframe.queries.inputs import (
    archive,
    export_table_to_csv,
    load_feature_table,
    load_table,
)
from matchframe.queries.models import LABEL_SQL, MODEL_INPUT_SQL
from matchframe.queries.teams import SEASON_TOTALS_SQL, season_totals
from matchframe.schemas import (
    CLEANED_MATCHES_SCHEMA,
    NUMERIC_FEATURES,
    ODDS_COLUMNS,
    RAW_MATCHES_SCHEMA,
)
from matchframe.sources import csv_files

THREE_FOR_A_WIN = outcomes.PointScheme(win=3, draw=1, loss=0)


def _load_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_matches")


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw results from CSV by header name, preserving extra whitespace and embedded commas and quotes."""
    return csv_files.read_csv(
        spark, export_table_to_csv(spark, data_dir, "raw_matches"), RAW_MATCHES_SCHEMA
    )


READ_CSV_SQL = f"SELECT {', '.join(RAW_MATCHES_SCHEMA.names)} FROM raw_matches"


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive to CSV and read it back; the round trip is lossless."""
    return csv_files.read_written_csv(
        spark,
        export_table_to_csv(spark, data_dir, "cleaned_matches"),
        CLEANED_MATCHES_SCHEMA,
    )


WRITE_CSV_SQL = "SELECT * FROM cleaned_matches"


def parse_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw season value with its parsed year and row count."""
    year = parsing.parse_season(col("season")).alias("year")
    return (
        _load_raw_matches(spark, data_dir)
        .groupBy("season", year)
        .agg(expr("count(*) AS row_count"))
    )


PARSE_SEASON_SQL = """
SELECT season, try_cast(regexp_extract(season, '^ *([0-9]{1,9}) *(/|$)', 1) AS BIGINT) AS year, count(*) AS row_count
FROM raw_matches GROUP BY ALL"""


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date with its parsed kick-off timestamp."""
    return _load_raw_matches(spark, data_dir).select(
        "match_id", "date", parsing.parse_date(col("date")).alias("kick_off")
    )


PARSE_DATE_SQL = r"""
SELECT match_id, date, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?') AND date >= '0001'
    THEN try_strptime(replace(date, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END AS kick_off
FROM raw_matches"""


def split_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw match name into home and away teams; both are null if it has an extra separator."""
    teams = parsing.split_teams(col("match_name"))
    return (
        _load_raw_matches(spark, data_dir)
        .withColumn("teams", teams)
        .select("match_id", "match_name", "teams.*")
    )


SPLIT_TEAMS_SQL = """
SELECT match_id, match_name, if(len(pieces) > 2, NULL, nullif(pieces[1], '')) AS home_team,
    if(len(pieces) > 2, NULL, nullif(pieces[2], '')) AS away_team
FROM (SELECT *, string_split(match_name, ' - ') AS pieces FROM raw_matches)"""


def match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw result into scores and a winner; unparseable values become null."""
    return cleaning.match_outcome(
        _load_raw_matches(spark, data_dir).select("match_id", "result")
    )


def _number_sql(text: str, pattern: str, data_type: str) -> str:
    return f"try_cast(regexp_extract(replace({text}, '-', '0'), '^ *({pattern}) *$', 1) AS {data_type})"


MATCH_OUTCOME_SQL = f"""
SELECT match_id, result, {_number_sql("pieces[1]", "[0-9]{1,9}", "BIGINT")} AS home_score,
    {_number_sql("pieces[2]", "[0-9]{1,9}", "BIGINT")} AS away_score,
    ['AWAY_TEAM', 'DRAW', 'HOME_TEAM'][sign(home_score - away_score) + 2] AS winner
FROM (SELECT *, if(result LIKE '%:%:%', NULL, string_split(result, ':')) AS pieces FROM raw_matches)"""


def clean_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three raw odds columns as numbers; unparseable values become null."""
    return _load_raw_matches(spark, data_dir).select(
        "match_id",
        *[parsing.clean_odds(col(column)).alias(column) for column in ODDS_COLUMNS],
    )


CLEAN_ODDS_SQL = f"""
SELECT match_id, {", ".join(f"{_number_sql(column, '[0-9]{1,9}([.][0-9]+)?', 'DOUBLE')} AS {column}" for column in ODDS_COLUMNS)}
FROM raw_matches"""


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the archive's match points with three points for a win."""
    return cleaning.match_points(archive(spark, data_dir), THREE_FOR_A_WIN)


MATCH_POINTS_SQL = """
SELECT * REPLACE (CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END::BIGINT AS h_match_points,
    CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END::BIGINT AS a_match_points)
FROM cleaned_matches"""


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery delay of each feed event in days."""
    delay_days = outcomes.days_between(col("sent_at"), col("received_at"))
    return load_table(spark, data_dir, "result_feed").select(
        "event_id", "match_id", delay_days.alias("delay_days")
    )


DAYS_BETWEEN_SQL = """
SELECT event_id, match_id, (epoch_us(received_at) - epoch_us(sent_at)) / 864e8 AS delay_days FROM result_feed"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null names and odds in the archive with the missing-value sentinel."""
    return columns.fill_missing(archive(spark, data_dir))


FILL_MISSING_SQL = """
SELECT * REPLACE (
    coalesce(match_name, '-33') AS match_name, coalesce(home_team, '-33') AS home_team,
    coalesce(away_team, '-33') AS away_team, coalesce(h_odd, -33) AS h_odd, coalesce(d_odd, -33) AS d_odd,
    coalesce(a_odd, -33) AS a_odd)
FROM cleaned_matches"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the match ID, kick-off, team and score columns from the archive."""
    output_columns = [
        "match_id",
        "date",
        "home_team",
        "home_score",
        "away_score",
        "away_team",
    ]
    return columns.project_columns(
        archive(spark, data_dir), output_columns, {"date": "kick_off"}
    )


PROJECT_COLUMNS_SQL = """
SELECT match_id, date AS kick_off, home_team, home_score, away_score, away_team FROM cleaned_matches"""


def filter_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches of season 2022, the source of the previous-season ranks for 2023."""
    return columns.filter_season(archive(spark, data_dir), 2023, offset=1)


FILTER_SEASON_SQL = "SELECT * FROM cleaned_matches WHERE season = 2022"


def matches_involving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches involving a guest team."""
    return columns.matches_involving(archive(spark, data_dir), [GUEST_TEAM_NAME])


MATCHES_INVOLVING_SQL = (
    "SELECT * FROM cleaned_matches WHERE 'Touring XI' IN (home_team, away_team)"
)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all team season totals by points, goal difference and goals, descending."""
    sort_keys = ["points", "goals_df", "goals", "team", "season"]
    return ordering.sort_rows(
        season_totals(spark, data_dir), sort_keys, [True, True, True, False, False]
    )


SORT_ROWS_SQL = (
    f"{SEASON_TOTALS_SQL} ORDER BY points DESC, goals_df DESC, goals DESC, team, season"
)


def prematch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the feature table's identifying and result-leaking columns, except ``match_id`` and ``winner``."""
    return columns.prematch_columns(load_feature_table(spark, data_dir))


PREMATCH_COLUMNS_SQL = f"SELECT match_id, winner, {', '.join(NUMERIC_FEATURES)}, ls_winner FROM match_features"


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the odds and team feature columns by data type."""
    return columns.numeric_columns(load_feature_table(spark, data_dir))


NUMERIC_COLUMNS_SQL = f"SELECT {', '.join(NUMERIC_FEATURES)} FROM match_features"


def outcome_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each match outcome as three indicator columns and a class label."""
    return prepare.encode_label(
        columns.outcome_indicators(
            load_feature_table(spark, data_dir).select("match_id", "winner")
        )
    )


OUTCOME_INDICATORS_SQL = f"""
SELECT match_id, winner, (winner = 'HOME_TEAM')::BIGINT AS winner_h, (winner = 'AWAY_TEAM')::BIGINT AS winner_a,
    (winner = 'DRAW')::BIGINT AS winner_d, {LABEL_SQL} AS label
FROM match_features"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the last head-to-head outcome, with one indicator per distinct value."""
    return prepare.one_hot(
        load_feature_table(spark, data_dir).select("match_id", "ls_winner"),
        ["ls_winner"],
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's label and its assembled feature vector, converted to an array."""
    assembled_df = prepare.assemble_features(
        prepare.model_input(load_feature_table(spark, data_dir)), prepare.PREDICTORS
    )
    return assembled_df.select(
        "match_id", "label", vector_to_array("features").alias("features")
    )


ASSEMBLE_FEATURES_SQL = f"""
SELECT match_id, label, [{", ".join(prepare.PREDICTORS)}] AS features FROM ({MODEL_INPUT_SQL})"""
