"""Queries that clean raw results and ingest delivered files."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.parsing import ISO_DATE_FORMAT
from matchframe.operators.cleaning import flag_wrong_winners
from matchframe.plans.ingest import (
    run_assembly,
    run_cleaning,
    run_file_load,
    run_salvage,
    run_validation,
)
from matchframe.queries.inputs import export_table_to_csv, load_table, table_path
from matchframe.runtime import scratch_folder, spread
from matchframe.schemas import CLEANED_FIELDS, ODDS_COLUMNS
from matchframe.sources.deliveries import (
    UNPACKED_GLOB,
    infer_column_types,
    parse_deliveries,
    unpack_deliveries,
)

_NUMBER = " *[-0-9]{1,9} *"
_PROBLEMS = {
    "season": """CASE WHEN coalesce(season, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(split_part(season, '/', 1), ' *[0-9]{1,9} *') THEN 'malformed' END""",
    "date": r"""CASE WHEN date <> '' AND (date LIKE '0000%' OR try_cast(left(date, 10) AS DATE) IS NULL
        OR NOT regexp_full_match(date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?'))
        THEN 'malformed' END""",
    "match_name": "CASE WHEN len(string_split(match_name, ' - ')) > 2 THEN 'extra_separator' END",
    "result": f"""CASE WHEN coalesce(result, '') = '' THEN 'missing'
        WHEN len(string_split(result, ':')) > 2 THEN 'extra_separator'
        WHEN NOT regexp_full_match(result, '{_NUMBER}:{_NUMBER}') THEN 'malformed' END""",
    **{
        column: rf"""CASE WHEN {column} <> '' AND NOT regexp_full_match({column}, ' *[-0-9]{{1,9}}(\.[-0-9]+)? *')
            THEN 'malformed' END"""
        for column in ODDS_COLUMNS
    },
}
ACCEPTABLE_SQL = f"coalesce({', '.join(_PROBLEMS.values())}) IS NULL"


def cleaned_sql(source: str, keys: str = "match_id", compared: str = "score") -> str:
    """Build SQL that cleans the valid rows of ``source``.

    ``compared`` sets how scores are compared to derive the winner: as numbers (``score``) or strings (``text``).
    """
    odds_sql = ", ".join(
        f"try_cast(trim(replace({column}, '-', '0')) AS DOUBLE) AS {column}"
        for column in ODDS_COLUMNS
    )
    return f"""
    SELECT {keys}, {", ".join(CLEANED_FIELDS)} FROM (
        SELECT {keys}, try_cast(trim(split_part(season, '/', 1)) AS BIGINT) AS season,
            try_cast(CASE WHEN length(date) = 16 THEN date || ':00' ELSE date END AS TIMESTAMP) AS date,
            nullif(match_name, '') AS match_name,
            nullif(split_part(match_name, ' - ', 1), '') AS home_team,
            nullif(split_part(match_name, ' - ', 2), '') AS away_team,
            split_part(result, ':', 1) AS home_text, split_part(result, ':', 2) AS away_text,
            try_cast(trim(replace(home_text, '-', '0')) AS BIGINT) AS home_score,
            try_cast(trim(replace(away_text, '-', '0')) AS BIGINT) AS away_score,
            CASE WHEN home_{compared} > away_{compared} THEN 'HOME_TEAM'
                 WHEN home_{compared} < away_{compared} THEN 'AWAY_TEAM' ELSE 'DRAW' END AS winner,
            CASE winner WHEN 'HOME_TEAM' THEN 2 WHEN 'DRAW' THEN 1 ELSE 0 END::BIGINT AS h_match_points,
            2 - h_match_points AS a_match_points, {odds_sql}
        FROM (SELECT * FROM {source} WHERE {ACCEPTABLE_SQL}))"""


def _run_cleaning_job(spark: SparkSession, source: str, compat: bool) -> DataFrame:
    scratch_dir = scratch_folder(spark, "cleaning")
    return run_cleaning(
        spark,
        source,
        f"{scratch_dir}/cleaned",
        f"{scratch_dir}/rejected",
        compat,
        date_pattern=ISO_DATE_FORMAT,
    )


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return typed matches with teams, scores, winner, odds and points."""
    return _run_cleaning_job(
        spark, export_table_to_csv(spark, data_dir, "raw_matches"), compat=False
    )


CLEAN_MATCHES_SQL = cleaned_sql("raw_matches")


def clean_matches_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean matches using the legacy string comparison of scores, and flag the resulting incorrect winners."""
    return flag_wrong_winners(
        _run_cleaning_job(spark, table_path(data_dir, "raw_matches"), compat=True)
    )


CLEAN_MATCHES_COMPAT_SQL = f"""
SELECT old.*, old.winner <> right_one.winner AS differs
FROM ({cleaned_sql("raw_matches", compared="text")}) old JOIN ({CLEAN_MATCHES_SQL}) right_one USING (match_id)"""


def validate_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every raw field that would fail the cleaning job, so the source can be fixed in one pass."""
    return run_validation(
        spark,
        table_path(data_dir, "raw_matches"),
        scratch_folder(spark, "quarantine"),
        ISO_DATE_FORMAT,
    )


VALIDATE_RAW_MATCHES_SQL = " UNION ALL ".join(
    f"SELECT match_id, '{column}' AS field, {check_sql} AS problem, {column} AS value FROM raw_matches WHERE problem NOT NULL"
    for column, check_sql in _PROBLEMS.items()
)


def read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of delivered CSV files into one raw table, regardless of their column order."""
    scratch_dir = scratch_folder(spark, "file-load")
    unpack_deliveries(
        spread(load_table(spark, data_dir, "result_files")), f"{scratch_dir}/files"
    )
    return run_file_load(
        spark,
        f"{scratch_dir}/files",
        f"{scratch_dir}/records",
        f"{scratch_dir}/rejected",
        UNPACKED_GLOB,
    )


def salvage_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record of the files rejected on load, with its raw fields or the reason it is unrecoverable."""
    scratch_dir = scratch_folder(spark, "salvage")
    return run_salvage(
        spark,
        table_path(data_dir, "result_files"),
        f"{scratch_dir}/records",
        f"{scratch_dir}/rejected",
    )


def assemble_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned archive from the latest version of each delivered file, numbered by file name and record."""
    scratch_dir = scratch_folder(spark, "assembly")
    return run_assembly(
        spark,
        table_path(data_dir, "result_files"),
        f"{scratch_dir}/cleaned",
        f"{scratch_dir}/rejected",
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of each delivered file to detect schema drift."""
    return infer_column_types(
        parse_deliveries(spread(load_table(spark, data_dir, "result_files")))
    )
