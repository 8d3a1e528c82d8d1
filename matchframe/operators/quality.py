"""Data quality checks on the match archive and forecasts for issues that would distort features or backtests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from matchframe.functions.outcomes import outcome_label
from matchframe.operators.meetings import with_pair
from matchframe.operators.sides import both_sides
from matchframe.operators.skew import HotKeys
from matchframe.schemas import LABELS

MATCH_DEDUP_KEYS = ("home_team", "away_team", "date", "season")

# Log2 of the number of HyperLogLog registers, chosen for a standard error below 1%.
_SKETCH_BITS = 14


def dedupe_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches, keeping the last ingested record and adding ``copies`` and ``scores_differ``.

    Duplicates have the same season, kick-off and team names. Rows with a null in any of these keys
    are never treated as duplicates.
    """
    value_cols = [name for name in matches.columns if name not in MATCH_DEDUP_KEYS]
    has_null_key = " OR ".join(f"{name} IS NULL" for name in MATCH_DEDUP_KEYS)
    return (
        matches.groupBy(
            *MATCH_DEDUP_KEYS, expr(f"IF({has_null_key}, match_id, NULL) AS alone")
        )
        .agg(
            max_by(struct(*value_cols), "match_id").alias("kept"),
            expr("count(*) AS copies"),
            expr(
                "min(home_score) < max(home_score) OR min(away_score) < max(away_score) AS scores_differ"
            ),
        )
        .select(
            *[
                f"kept.{name}" if name in value_cols else name
                for name in matches.columns
            ],
            "copies",
            "scores_differ",
        )
    )


def schedule_conflicts(matches: DataFrame) -> DataFrame:
    """Find teams listed more than once at the same kick-off. Form features merge such matches into one entry."""
    agg_exprs = [
        "count_if(at_home) AS home_listings",
        "count_if(NOT at_home) AS away_listings",
        "count(DISTINCT opponent) AS opponents",
        "min(match_id) AS first_match_id",
    ]
    return (
        both_sides(matches.filter("date IS NOT NULL"), ["team", "opponent"])
        .filter("team IS NOT NULL")
        .groupBy("season", "team", "date")
        .agg(*map(expr, agg_exprs))
        .filter("home_listings + away_listings > 1")
    )


def season_coverage(matches: DataFrame) -> DataFrame:
    """Estimate distinct team and pairing counts, both per season and cumulatively.

    One scan builds two HyperLogLog sketches per season; only the sketches are shuffled and merged.
    """
    unpivot_sql = """stack(3,
        'teams', IF(home_team IS NULL, NULL, xxhash64(home_team)),
        'teams', IF(away_team IS NULL, NULL, xxhash64(away_team)),
        'pairings', IF(team_a <> team_b, xxhash64(team_a, team_b), NULL)) AS (kind, item)"""
    sketches = (
        with_pair(matches)
        .selectExpr("season", unpivot_sql)
        .groupBy("season", "kind")
        .agg(
            expr("count(*) AS rows"),
            expr(f"hll_sketch_agg(item, {_SKETCH_BITS}) AS own"),
        )
        .selectExpr(
            "*", "hll_union_agg(own) OVER (PARTITION BY kind ORDER BY season) AS so_far"
        )
    )
    estimate_exprs = [
        f"max(hll_sketch_estimate({sketch})) FILTER (WHERE kind = '{kind}') AS {kind}{suffix}"
        for sketch, suffix in [("own", ""), ("so_far", "_so_far")]
        for kind in ("teams", "pairings")
    ]
    match_count_sql = "max(rows) FILTER (WHERE kind = 'pairings') AS match_count"
    return sketches.groupBy("season").agg(
        *map(expr, [match_count_sql, *estimate_exprs])
    )


def audit_forecasts(
    forecasts: DataFrame, matches: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Count each model's forecasts that are duplicated, empty, for an unknown match, late or mislabelled.

    Duplicates are aggregated before the join, and match IDs that remain skewed are salted by ``issued_at``.
    """
    played = matches.select(
        "match_id", "date", outcome_label(col("winner")).alias("truth")
    )
    upcoming = fixtures.select("match_id", "date").join(played, "match_id", "anti")
    known_matches = played.unionByName(upcoming, allowMissingColumns=True).withColumn(
        "known", lit(True)
    )
    forecast_counts = forecasts.groupBy("match_id", "model", "issued_at", "label").agg(
        expr("count(*) AS copies"), expr(f"count_if(prediction IN {LABELS}) AS valid")
    )
    agg_exprs = [
        "sum(copies) AS picks",
        "sum(copies) - count(DISTINCT match_id) AS repeated",
        "sum(copies - valid) AS no_pick",
        "sum(IF(known IS NULL, copies, 0)) AS unknown_match",
        "sum(IF(issued_at >= date, copies, 0)) AS too_late",
        "sum(IF(label <> truth, copies, 0)) AS wrong_label",
    ]
    joined = HotKeys.find(forecasts, ["match_id"]).left_join(
        forecast_counts, known_matches, ["match_id"], deal_by="issued_at"
    )
    return joined.groupBy("model").agg(*map(expr, agg_exprs))
