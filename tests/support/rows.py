"""Build small test tables from Python rows. All teams and results are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchframe.schemas import CLEANED_MATCHES_SCHEMA, RAW_MATCHES_SCHEMA

# Two short seasons covering team form, a reserve team, a two-digit score and a missing result.
SAMPLE_RAW_MATCHES = [
    dict(zip(RAW_MATCHES_SCHEMA.names, row, strict=True))
    for row in [
        (1, "2019/2020", "2019-08-03", "Ash - Birch", "2:0", "1.80", "3.40", "4.50"),
        (2, "2019/2020", "2019-08-10", "Birch - Cedar", "1:1", "2.50", "3.10", "2.90"),
        (3, "2019/2020", "2019-08-17", "Cedar - Ash", "0:1", "3.60", "3.30", "2.05"),
        (4, "2019/2020", "2019-08-24", "Birch - Ash", "1:3", "4.00", "3.50", "1.90"),
        (5, "2019/2020", "2019-08-31", "Ash - Cedar", "2:2", "1.70", "3.60", "5.00"),
        (6, "2019/2020", "2019-09-07", "Ash - Birch", "0:1", "1.60", "3.80", "5.50"),
        (7, "2020/ 2021", "2020-08-01", "Ash - Birch", "10:2", "1.50", "4.00", "6.00"),
        (8, "2020/2021", "2020-08-05", "Ash B - Cedar", "0:1", "3.90", "3.40", "1.95"),
        (9, "2020/2021", "2020-08-08", "Cedar - Ash", "1:0", "3.00", "3.20", "2.40"),
        (10, "2020/2021", "2020-08-15", "Birch - Ash B", "-:-", "-", "-", "-"),
    ]
]


def make_raw_row(match_id=1, **overrides):
    """Build a valid raw match row and apply any field overrides."""
    return {**SAMPLE_RAW_MATCHES[0], "match_id": match_id, **overrides}


def make_feed_event(event_id, match_id, sent_day, withdrawn=False, **overrides):
    """Build a feed event sent and received on the given day of March 2024."""
    sent_at = datetime(2024, 3, sent_day)
    payload = (
        {"match_id": match_id} if withdrawn else make_raw_row(match_id, **overrides)
    )
    return {
        "event_id": event_id,
        "sent_at": sent_at,
        "received_at": sent_at,
        "withdrawn": withdrawn,
        **payload,
    }


def make_match(
    match_id, date, home, away, home_score=0, away_score=0, season=2020, **columns
):
    """Build a cleaned match row, deriving the winner and points from the score."""
    home_points = 1 + (home_score > away_score) - (home_score < away_score)
    return {
        "match_id": match_id,
        "season": season,
        "date": datetime.fromisoformat(date) if isinstance(date, str) else date,
        "match_name": f"{home} - {away}",
        "home_team": home,
        "away_team": away,
        "winner": ("AWAY_TEAM", "DRAW", "HOME_TEAM")[home_points],
        "home_score": home_score,
        "away_score": away_score,
        "h_odd": 2.0,
        "d_odd": 3.0,
        "a_odd": 4.0,
        "h_match_points": home_points,
        "a_match_points": 2 - home_points,
        **columns,
    }


def frame(spark, rows, schema=CLEANED_MATCHES_SCHEMA):
    """Create a DataFrame from dict rows, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet(path, rows, schema):
    """Write dict rows to a single Parquet file and return its path as a string."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def read_rows(data_dir, table_name):
    """Read a table from ``data_dir`` as dict rows, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or "*")).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df, *keys):
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "the key repeats"
    return rows_by_key
