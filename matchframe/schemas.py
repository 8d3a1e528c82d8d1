"""Column names, codes and declared schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()

# Outcomes as stored in `winner`, and the corresponding model class labels.
HOME_WIN = "HOME_TEAM"
AWAY_WIN = "AWAY_TEAM"
DRAW = "DRAW"
DRAW_LABEL, AWAY_LABEL, HOME_LABEL = 0, 1, 2
LABELS = (DRAW_LABEL, AWAY_LABEL, HOME_LABEL)
PROBABILITY_COLUMNS = ("p_draw", "p_away", "p_home")

# Sentinel for missing values in feature tables.
MISSING_SENTINEL = -33

ODDS_COLUMNS = ("h_odd", "d_odd", "a_odd")
ODDS_COLUMNS_BY_LABEL = ("d_odd", "a_odd", "h_odd")
RAW_FIELDS = ("season", "date", "match_name", "result", *ODDS_COLUMNS)
# Column alongside the raw fields that holds the text of a malformed CSV record.
UNREADABLE_LINE = "unreadable_line"

# Per-team features in column order, and their home and away prefixes.
TEAM_FEATURES = {
    "rank": _LONG,
    "ls_rank": _LONG,
    "days_ls_match": _DOUBLE,
    "points": _LONG,
    "l_points": _DOUBLE,
    "goals": _LONG,
    "l_goals": _DOUBLE,
    "goals_sf": _LONG,
    "l_goals_sf": _DOUBLE,
    "wins": _LONG,
    "draws": _LONG,
    "losses": _LONG,
    "win_streak": _LONG,
    "loss_streak": _LONG,
    "draw_streak": _LONG,
}
SIDE_PREFIXES = {"home_team": "ht_", "away_team": "at_"}

SIDE_FEATURES = {
    prefix + name: data_type
    for prefix in SIDE_PREFIXES.values()
    for name, data_type in TEAM_FEATURES.items()
}
NUMERIC_FEATURES = (*ODDS_COLUMNS, *SIDE_FEATURES)

# Features included in pair plots.
PLOTTED_FEATURES = (
    *ODDS_COLUMNS,
    "ht_rank",
    "ht_l_points",
    "ht_win_streak",
    "ht_draw_streak",
    "at_rank",
    "at_points",
    "at_l_points",
    "at_win_streak",
    "at_draw_streak",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RAW_TYPES = dict.fromkeys(RAW_FIELDS, _TEXT)
_ODDS_TYPES = dict.fromkeys(ODDS_COLUMNS, _DOUBLE)
_CLEANED_TYPES = dict(
    season=_LONG,
    date=_TIME,
    match_name=_TEXT,
    home_team=_TEXT,
    away_team=_TEXT,
    winner=_TEXT,
    home_score=_LONG,
    away_score=_LONG,
    **_ODDS_TYPES,
    h_match_points=_LONG,
    a_match_points=_LONG,
)
CLEANED_FIELDS = tuple(_CLEANED_TYPES)

RAW_MATCHES_SCHEMA = _build_schema(match_id=_LONG, **_RAW_TYPES)
CLEANED_MATCHES_SCHEMA = _build_schema(match_id=_LONG, **_CLEANED_TYPES)
MATCH_FEATURES_SCHEMA = _build_schema(
    match_id=_LONG, **_CLEANED_TYPES, **SIDE_FEATURES, ls_winner=_TEXT
)
FIXTURES_SCHEMA = _build_schema(
    match_id=_LONG,
    season=_LONG,
    date=_TIME,
    home_team=_TEXT,
    away_team=_TEXT,
    **_ODDS_TYPES,
)
RESULT_FILES_SCHEMA = _build_schema(
    file_id=_LONG, file_name=_TEXT, fetched_at=_TIME, content=_TEXT
)
RESULT_FEED_SCHEMA = _build_schema(
    event_id=_LONG,
    match_id=_LONG,
    sent_at=_TIME,
    received_at=_TIME,
    withdrawn=_FLAG,
    **_RAW_TYPES,
)
TYPED_EVENTS_SCHEMA = _build_schema(
    event_id=_LONG,
    match_id=_LONG,
    sent_at=_TIME,
    withdrawn=_FLAG,
    late=_FLAG,
    **_CLEANED_TYPES,
)
FORECASTS_SCHEMA = _build_schema(
    match_id=_LONG,
    model=_TEXT,
    label=_LONG,
    prediction=_LONG,
    **_ODDS_TYPES,
    issued_at=_TIME,
)

TABLE_SCHEMAS = {
    "raw_matches": RAW_MATCHES_SCHEMA,
    "result_files": RESULT_FILES_SCHEMA,
    "cleaned_matches": CLEANED_MATCHES_SCHEMA,
    "fixtures": FIXTURES_SCHEMA,
    "result_feed": RESULT_FEED_SCHEMA,
    "match_features": MATCH_FEATURES_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
}
