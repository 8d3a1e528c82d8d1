"""Parse and validate raw results into typed matches. All transformations are row-wise and need no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from matchframe.functions import parsing
from matchframe.functions.outcomes import (
    TWO_POINT_SCHEME,
    PointScheme,
    points_for,
    match_winner,
)
from matchframe.schemas import (
    AWAY_WIN,
    CLEANED_FIELDS,
    HOME_WIN,
    ODDS_COLUMNS,
    RAW_FIELDS,
    UNREADABLE_LINE,
)

_SCORE_COLUMNS = ("home_score", "away_score")
_TYPED_FIELDS = ("season", "date", *_SCORE_COLUMNS, *ODDS_COLUMNS)


def _repeated_separator_sql(field: str, separator: str) -> str:
    return f"contains(substr({field}, instr({field}, '{separator}') + {len(separator)}), '{separator}')"


# Error conditions for each raw field, in order of precedence. `read_<name>` is the parsed value.
_VALIDATION_RULES = {
    "season": {"missing": "nvl(season, '') = ''", "malformed": "read_season IS NULL"},
    "date": {"malformed": "date <> '' AND read_date IS NULL"},
    "match_name": {
        "extra_separator": _repeated_separator_sql("match_name", parsing.TEAM_SEPARATOR)
    },
    "result": {
        "missing": "nvl(result, '') = ''",
        "extra_separator": _repeated_separator_sql("result", parsing.SCORE_SEPARATOR),
        "malformed": "read_home_score IS NULL OR read_away_score IS NULL",
    },
    **{
        name: {"malformed": f"{name} <> '' AND read_{name} IS NULL"}
        for name in ODDS_COLUMNS
    },
}


def validation_error_sql(field: str) -> str:
    """Build SQL for a raw field's validation error in a row from :func:`validate_rows`; null if the field is valid."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{error}'"
        for error, condition in _VALIDATION_RULES[field].items()
    )
    return f"CASE {when_clauses} END"


def _build_checks(raw_df: DataFrame) -> dict[str, tuple[str, str]]:
    """Map each field to SQL for its error and raw value. The corrupt CSV line check comes first, if available."""
    line_check = {
        "line": (f"IF({UNREADABLE_LINE} IS NULL, NULL, 'unreadable')", UNREADABLE_LINE)
    }
    field_checks = {
        field: (validation_error_sql(field), field) for field in _VALIDATION_RULES
    }
    return (
        line_check | field_checks if UNREADABLE_LINE in raw_df.columns else field_checks
    )


def _extract_score_strings() -> dict[str, Column]:
    scores = parsing.split_score(col("result"))
    return {name: scores[name] for name in _SCORE_COLUMNS}


def _with_parsed_values(
    raw_df: DataFrame, date_pattern: str | Column | None
) -> DataFrame:
    """Add ``read_<name>`` for every typed column; null where parsing fails."""
    non_string_columns = [
        name
        for name, dtype in raw_df.dtypes
        if name in RAW_FIELDS and dtype != "string"
    ]
    parsed_values = {
        "season": parsing.parse_season(col("season")),
        "date": parsing.parse_date(col("date"), date_pattern),
        **{
            name: parsing.clean_score(text)
            for name, text in _extract_score_strings().items()
        },
        **{name: parsing.clean_odds(col(name)) for name in ODDS_COLUMNS},
    }
    string_df = raw_df.withColumns(
        {name: col(name).cast("string") for name in non_string_columns}
    )
    return string_df.withColumns(
        {f"read_{name}": value for name, value in parsed_values.items()}
    )


def validate_rows(
    raw_df: DataFrame, date_pattern: str | Column | None = None
) -> DataFrame:
    """Parse raw rows for :func:`select_typed_matches` and add each row's first validation error as ``fault``.

    ``fault`` is a message such as ``date: malformed``, or null for a valid row. It is produced by a
    single-row generator to block predicate pushdown, which would duplicate the parsing in a filter.
    """
    errors_sql = ", ".join(
        f"'{field}: ' || {error_sql}"
        for field, (error_sql, _) in _build_checks(raw_df).items()
    )
    return _with_parsed_values(raw_df, date_pattern).selectExpr(
        "*", f"stack(1, coalesce({errors_sql})) AS fault"
    )


def get_rejected_rows(raw_df: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Return the raw rows that fail validation, with their first error in ``fault``."""
    return (
        validate_rows(raw_df, date_pattern)
        .filter("fault IS NOT NULL")
        .select(*raw_df.columns, "fault")
    )


def get_field_errors(
    raw_df: DataFrame,
    keys: Sequence[str] = ("match_id",),
    date_pattern: str | None = None,
) -> DataFrame:
    """Return one row per invalid field, with the key columns, ``field``, ``problem`` and the raw ``value``."""
    checks = [
        f"'{field}', {error_sql}, {value_sql}"
        for field, (error_sql, value_sql) in _build_checks(raw_df).items()
    ]
    return (
        _with_parsed_values(raw_df, date_pattern)
        .selectExpr(
            *keys,
            f"stack({len(checks)}, {', '.join(checks)}) AS (field, problem, value)",
        )
        .filter("problem IS NOT NULL")
    )


def _with_winner(scores_df: DataFrame, compat: bool) -> DataFrame:
    scores = _extract_score_strings().values() if compat else map(col, _SCORE_COLUMNS)
    return scores_df.withColumn("winner", match_winner(*scores))


def match_outcome(raw_df: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``home_score``, ``away_score`` and ``winner`` by parsing ``result``.

    ``compat`` compares the scores as strings to match legacy output, so ``10:2`` is an away win.
    """
    scores = {
        name: parsing.clean_score(text)
        for name, text in _extract_score_strings().items()
    }
    return _with_winner(raw_df.withColumns(scores), compat)


def match_points(
    matches: DataFrame, scheme: PointScheme = TWO_POINT_SCHEME
) -> DataFrame:
    """Add the home and away points based on ``winner``."""
    sides = {"h_match_points": HOME_WIN, "a_match_points": AWAY_WIN}
    return matches.withColumns(
        {name: points_for(col("winner"), side, scheme) for name, side in sides.items()}
    )


def select_typed_matches(
    validated_df: DataFrame,
    keys: Sequence[str] = ("match_id",),
    compat: bool = False,
    scheme: PointScheme = TWO_POINT_SCHEME,
) -> DataFrame:
    """Select the key columns and cleaned match columns from the output of :func:`validate_rows`."""
    teams = parsing.split_teams(col("match_name"))
    typed_df = validated_df.withColumns(
        {
            "match_name": parsing.empty_as_null(col("match_name")),
            "home_team": teams["home_team"],
            "away_team": teams["away_team"],
            **{name: col(f"read_{name}") for name in _TYPED_FIELDS},
        }
    )
    return match_points(_with_winner(typed_df, compat), scheme).select(
        *keys, *CLEANED_FIELDS
    )


def clean_matches(
    raw_df: DataFrame,
    compat: bool = False,
    strict: bool = True,
    scheme: PointScheme = TWO_POINT_SCHEME,
    date_pattern: str | None = None,
) -> DataFrame:
    """Convert raw rows to typed matches with teams, scores, winner, odds and points.

    A malformed row fails the query if ``strict``. Otherwise it is dropped and can be
    retrieved with :func:`get_rejected_rows`.
    """
    on_invalid_sql = (
        "raise_error(concat('Cannot clean row ', match_id, ', ', fault))"
        if strict
        else "false"
    )
    valid_df = validate_rows(raw_df, date_pattern).filter(
        f"IF(fault IS NULL, true, {on_invalid_sql})"
    )
    return select_typed_matches(valid_df, compat=compat, scheme=scheme)


def flag_wrong_winners(matches: DataFrame) -> DataFrame:
    """Add a ``differs`` flag that is true when the stored winner does not match the scores."""
    return matches.withColumn(
        "differs", col("winner") != match_winner(*map(col, _SCORE_COLUMNS))
    )
