"""Monte Carlo projection of the current season's final standings from the odds on remaining fixtures."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matchframe.functions.outcomes import TWO_POINT_SCHEME, PointScheme
from matchframe.operators import endings
from matchframe.operators.networks import infer_leagues
from matchframe.operators.sampling import SEED
from matchframe.operators.sides import attach_to_sides, both_sides
from matchframe.operators.skew import HotKeys
from matchframe.runtime import materialize, materialize_with_count, measure, task_rows

_TEAM_KEYS = ["league", "league_size", "league_rank"]


def _map_sorted_partitions(
    df: DataFrame, kernel: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    return df.sortWithinPartitions("league", "league_rank").mapInArrow(kernel, schema)


def _remaining_sides(
    fixtures: DataFrame, teams: DataFrame, scheme: PointScheme
) -> DataFrame:
    """Return one row per side of each intra-league fixture, with ``home`` win and ``draw`` probabilities."""
    with_leagues = attach_to_sides(
        fixtures.filter("home_team <> away_team"), teams.select("team", *_TEAM_KEYS), []
    )
    has_valid_odds = "h_odd > 1 AND d_odd > 1 AND a_odd > 1"
    implied_prob_sum = "(1 / h_odd + 1 / d_odd + 1 / a_odd)"
    return both_sides(
        with_leagues.filter("ht_league = at_league"), ["team"]
    ).selectExpr(
        "team",
        *[f"IF(at_home, ht_{name}, at_{name}) AS {name}" for name in _TEAM_KEYS],
        "match_id",
        f"IF({has_valid_odds}, 1 / h_odd / {implied_prob_sum}, 1D / 3) AS home",
        f"IF({has_valid_odds}, 1 / d_odd / {implied_prob_sum}, 1D / 3) AS draw",
        f"IF(at_home, {scheme.win}, {scheme.loss}) AS if_home",
        f"IF(at_home, {scheme.loss}, {scheme.win}) AS if_away",
    )


def season_outlook(
    matches: DataFrame,
    fixtures: DataFrame,
    thousand_runs: int = 8,
    scheme: PointScheme = TWO_POINT_SCHEME,
) -> DataFrame:
    """Return each team's ``expected_points`` and probabilities of finishing first and last in its league.

    Only the latest season is projected. Expected points are exact. The probabilities are Monte Carlo
    estimates with a standard error of at most ``0.016 / sqrt(thousand_runs)``. Each simulated outcome
    is derived from a hash of the match and run, so results are deterministic. Teams tied on points
    keep their current order.
    """
    is_current_season = (
        col("season") == measure(matches, latest="max(season)")["latest"]
    )
    teams = materialize(infer_leagues(matches.filter(is_current_season)))
    sides, num_sides = materialize_with_count(
        _remaining_sides(fixtures.filter(is_current_season), teams, scheme)
    )
    spark = matches.sparkSession
    num_runs = thousand_runs * endings.RUNS_PER_BLOCK
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_sides // task_rows(spark) + 1
    )

    seeds_sql = f"transform(sequence(1, {thousand_runs}), block -> hash({SEED}, match_id, block)) AS seeds"
    games = sides.selectExpr(
        "*", seeds_sql, f"{scheme.draw} AS if_draw", "binary(NULL) AS gains"
    )
    if (hot_keys := HotKeys.among(sides, num_sides, ["team"])).table is not None:
        # Simulate games for skewed teams on the map side so that only partial sums are shuffled.
        games = hot_keys.marked(games, ["team"], "busy")
        partial_sums = _map_sorted_partitions(
            games.filter("busy"), endings.summed_gains, endings.SIMULATED_POINTS_SCHEMA
        )
        games = games.filter("NOT busy").unionByName(
            partial_sums, allowMissingColumns=True
        )
    # Add each team's current points as a constant contribution to every run.
    games = games.unionByName(
        teams.select(*_TEAM_KEYS, "points"), allowMissingColumns=True
    ).drop("team", "match_id")
    chunk_id = expr(
        f"(league_rank - 1) DIV {min(endings.TEAMS_PER_CHUNK, task_rows(spark))}"
    )
    partitioned = games.repartition(num_partitions, "league", chunk_id)
    finish_counts = materialize(
        _map_sorted_partitions(
            partitioned,
            partial(endings.play_leagues, runs=num_runs),
            endings.FINISH_COUNTS_SCHEMA,
        )
    )
    merged_counts = _map_sorted_partitions(
        finish_counts.filter("extremes IS NOT NULL").repartition("league"),
        endings.merge_pieces,
        endings.FINISH_COUNTS_SCHEMA,
    )
    probabilities = merged_counts.union(
        finish_counts.filter("extremes IS NULL")
    ).selectExpr(
        "league",
        "league_rank",
        f"firsts / {num_runs} AS p_first",
        f"lasts / {num_runs} AS p_last",
    )
    expected_gain_sql = f"sum(home * if_home + draw * {scheme.draw} + (1 - home - draw) * if_away) AS gain"
    return (
        teams.join(
            sides.groupBy("team").agg(
                expr("count(*) AS remaining"), expr(expected_gain_sql)
            ),
            "team",
            "left",
        )
        .join(probabilities, ["league", "league_rank"], "left")
        .fillna(0)
        .withColumn("expected_points", expr("points + gain"))
        .select(
            "season",
            "team",
            "league",
            "points",
            "remaining",
            "expected_points",
            "p_first",
            "p_last",
        )
    )
