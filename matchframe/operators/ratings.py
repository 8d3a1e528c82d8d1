"""Opponent-adjusted team ratings: Bradley-Terry strengths, attack and defence, and monthly Elo.

Matches are first aggregated by season and team pair (``ties``). Seasons are independent, so each is solved
in a single task if its aggregates fit, and otherwise in distributed blocks that exchange ratings.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, date_from_unix_date, expr

from matchframe.kernels import dictionary_encode_names
from matchframe.operators.balance import (
    RATINGS_SCHEMA,
    RatingModel,
    bradley_terry,
    poisson,
    solve_in_blocks,
    solve_in_task,
)
from matchframe.operators.blocks import Blocks, Terms
from matchframe.operators.columns import get_distinct_seasons
from matchframe.operators.sides import (
    GUEST_TEAM_NAME,
    OPPONENT_SEASON,
    TEAM_SEASON,
    both_sides,
)
from matchframe.operators.skew import HotKeys
from matchframe.runtime import materialize, materialize_with_count, task_rows
from matchframe.schemas import AWAY_WIN, HOME_WIN

ELO_START = 1500.0
ELO_STEP = 20.0
ELO_SCALE = 400.0

# A team's match score: 1 for a win, 0 for a loss and 0.5 otherwise.
_SCORE_SQL = f"CASE winner WHEN '{HOME_WIN}' THEN double(at_home) WHEN '{AWAY_WIN}' THEN double(NOT at_home) ELSE 0.5D END"


def _find_large_seasons(
    ties: DataFrame, row_count: int, terms_per_pair: int
) -> list[int]:
    """Return the seasons with too many terms for one task, given materialized ``ties`` and their ``row_count``."""
    max_pairs = task_rows(ties.sparkSession) // terms_per_pair
    return (
        get_distinct_seasons(
            ties.groupBy("season").count().filter(f"count > {max_pairs}")
        )
        if row_count > max_pairs
        else []
    )


def _partition_by_locality(
    ties: DataFrame, edges_per_pair: int = 1
) -> tuple[DataFrame, int]:
    """Evenly repartition materialized ``ties`` to co-locate opponents. Return the result and the partition count.

    Each pair is assigned to its team with the higher hash. That team is clustered by the minimum hash among its
    opponents, so a league ends up in one cluster. Hub teams (hot keys) get no hash, since they play everyone.
    """
    num_partitions = math.ceil(
        edges_per_pair * ties.count() / task_rows(ties.sparkSession)
    )
    hubs = HotKeys.find(ties, TEAM_SEASON, OPPONENT_SEASON)
    flagged = hubs.marked(
        hubs.marked(ties, TEAM_SEASON, "team_is_hub"),
        OPPONENT_SEASON,
        "opponent_is_hub",
    )
    hashes_sql = ", ".join(
        f"IF({side}_is_hub, NULL, xxhash64({side}))" for side in ("team", "opponent")
    )
    max_hash_sql = f"nvl(greatest({hashes_sql}), xxhash64(team, opponent)) AS higher"
    min_hash_sql = f"least({hashes_sql}) AS lower"
    clustered = flagged.selectExpr(
        *ties.columns, max_hash_sql, min_hash_sql
    ).selectExpr(
        *ties.columns,
        "higher",
        "min(lower) OVER (PARTITION BY higher, season) AS circle",
    )
    partitioned = clustered.repartitionByRange(
        num_partitions, "season", "circle", "higher", "team", "opponent"
    )
    return partitioned.select(*ties.columns), num_partitions


def _solve_ratings(
    ties: DataFrame,
    row_count: int,
    term_exprs: Sequence[str],
    model: RatingModel,
    means: DataFrame | None,
) -> DataFrame:
    """Solve each season's ratings in a single task, or in distributed blocks if the season is too large.

    Each of ``term_exprs`` is SQL for the node, other node, weight and observed value, computed from a
    team pair and its season's ``means``.
    """

    def build_terms(pairs: DataFrame) -> DataFrame:
        pairs = pairs if means is None else pairs.join(broadcast(means), "season")
        return pairs.selectExpr(
            "season",
            f"stack({len(term_exprs)}, {', '.join(term_exprs)}) AS (node, other, weight, seen)",
        )

    def solve_season(season_terms: pa.Table) -> pa.Table:
        return solve_in_task(season_terms, model)

    large_seasons = _find_large_seasons(ties, row_count, len(term_exprs))
    is_large = col("season").isin(large_seasons)
    ratings = (
        build_terms(ties.filter(~is_large))
        .groupBy("season")
        .applyInArrow(solve_season, RATINGS_SCHEMA)
    )
    if not large_seasons:
        return ratings
    partitioned, num_partitions = _partition_by_locality(
        ties.filter(is_large), len(term_exprs) // 2
    )
    return ratings.unionByName(
        solve_in_blocks(build_terms(partitioned), num_partitions, large_seasons, model)
    )


def _valid_match_sides(matches: DataFrame) -> DataFrame:
    return both_sides(matches.filter("home_team <> away_team"))


def _materialize_pair_totals(
    sides: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> tuple[DataFrame, int]:
    """Materialize ``played`` and ``agg_exprs`` per ``keys`` and team pair, from the side whose name sorts first."""
    pairs = sides.filter("team < opponent").groupBy(
        *map(expr, keys), "team", "opponent"
    )
    return materialize_with_count(
        pairs.agg(expr("count(*) AS played"), *map(expr, agg_exprs))
    )


def team_strengths(matches: DataFrame, prior_draws: float = 2.0) -> DataFrame:
    """Compute Bradley-Terry strengths per season, where the win probability is ``s / (s + opponent_s)``.

    Every team is regularized with ``prior_draws`` against a virtual team of strength 1, which keeps
    the strengths of unbeaten teams finite and puts disconnected leagues on the same scale.
    """
    sides = _valid_match_sides(matches)
    pair_totals, row_count = _materialize_pair_totals(
        sides, ["season"], f"sum({_SCORE_SQL}) AS score"
    )
    term_exprs = [
        "team, opponent, double(played), score",
        "opponent, team, double(played), played - score",
    ]
    strengths = _solve_ratings(
        pair_totals,
        row_count,
        term_exprs,
        RatingModel(bradley_terry, prior_draws),
        means=None,
    )
    totals = sides.groupBy("season", "team").agg(
        expr("count(*) AS played"), expr(f"sum({_SCORE_SQL}) AS score")
    )
    return totals.join(strengths.toDF("season", "team", "strength"), ["season", "team"])


def attack_defence_ratings(matches: DataFrame, prior_goals: float = 3.0) -> DataFrame:
    """Compute Poisson ratings per season, where expected goals are ``venue_mean * attack * opponent_defence``.

    ``prior_goals`` shrinks the ratings of teams with few matches towards 1. A lower defence rating is better.
    """
    sides = _valid_match_sides(matches.filter("home_score >= 0 AND away_score >= 0"))
    goal_aggs = ["sum(goals) AS goals", "sum(goals_sf) AS goals_sf"]
    pair_totals, row_count = _materialize_pair_totals(
        sides, ["season"], "count_if(at_home) AS hosted", *goal_aggs
    )
    home_by_season = sides.filter("at_home").groupBy("season")
    means = home_by_season.agg(
        expr("sum(goals) / count(*) AS home_mean"),
        expr("sum(goals_sf) / count(*) AS away_mean"),
    )
    scoring_edges = [
        (
            "'A' || team",
            "'D' || opponent",
            "hosted * home_mean + (played - hosted) * away_mean, double(goals)",
        ),
        (
            "'A' || opponent",
            "'D' || team",
            "(played - hosted) * home_mean + hosted * away_mean, double(goals_sf)",
        ),
    ]
    # Link the scoring team's attack node and the opponent's defence node in both directions.
    term_exprs = [
        f"{node}, {other}, {values}"
        for *nodes, values in scoring_edges
        for node, other in (nodes, nodes[::-1])
    ]
    ratings = (
        _solve_ratings(
            pair_totals,
            row_count,
            term_exprs,
            RatingModel(poisson, prior_goals),
            materialize(means),
        )
        .groupBy("season", expr("substr(node, 2) AS team"))
        .agg(
            expr("max(rating) FILTER (WHERE startswith(node, 'A')) AS attack"),
            expr("max(rating) FILTER (WHERE startswith(node, 'D')) AS defence"),
        )
    )
    totals = sides.groupBy("season", "team").agg(
        expr("count(*) AS played"), *map(expr, goal_aggs)
    )
    return totals.join(ratings, ["season", "team"])


def elo_ratings(
    matches: DataFrame, shared_names: Sequence[str] = (GUEST_TEAM_NAME,)
) -> DataFrame:
    """Compute each team's Elo rating before and after every calendar month in which it played.

    Ratings reset each season, and all matches in a month use the ratings from the start of that month.
    """
    has_shared_name = col("home_team").isin(*shared_names) | col("away_team").isin(
        *shared_names
    )
    sides = _valid_match_sides(
        matches.filter(col("date").isNotNull() & ~has_shared_name)
    )
    pair_totals, row_count = _materialize_pair_totals(
        sides,
        ["season", "trunc(to_date(date), 'month') AS month"],
        f"sum({_SCORE_SQL}) AS score",
    )
    large_seasons = _find_large_seasons(pair_totals, row_count, 2)
    is_large = col("season").isin(large_seasons)
    schema = "season bigint, team string, month date, played bigint, rating_before double, rating_after double"
    ratings = (
        _explode_pair_sides(pair_totals.filter(~is_large))
        .groupBy("season")
        .applyInArrow(_compute_elo_in_task, schema)
    )
    return (
        ratings.unionByName(_compute_elo_in_blocks(pair_totals.filter(is_large)))
        if large_seasons
        else ratings
    )


def _explode_pair_sides(ties: DataFrame) -> DataFrame:
    stack_sql = "stack(2, team, opponent, score, opponent, team, played - score) AS (team, opponent, score)"
    return ties.selectExpr("season", "month", "played", stack_sql)


def _elo_change(
    played: np.ndarray,
    score: np.ndarray,
    team_rating: np.ndarray,
    opponent_rating: np.ndarray,
) -> np.ndarray:
    """Return the Elo rating change from ``played`` matches against one opponent."""
    return ELO_STEP * (
        score - played / (1 + 10 ** ((opponent_rating - team_rating) / ELO_SCALE))
    )


def _compute_elo_in_task(ties: pa.Table) -> pa.Table:
    teams, team_ids, opponent_ids = dictionary_encode_names(
        ties["team"], ties["opponent"]
    )
    month, played, score = (
        ties[name].to_numpy() for name in ("month", "played", "score")
    )
    ratings = np.full(len(teams), ELO_START)
    monthly_tables = []
    for first_day in np.unique(month):
        row_idx = np.flatnonzero(month == first_day)
        change = _elo_change(
            played[row_idx],
            score[row_idx],
            ratings[team_ids[row_idx]],
            ratings[opponent_ids[row_idx]],
        )
        active_ids, first_idx, inverse_idx = np.unique(
            team_ids[row_idx], return_index=True, return_inverse=True
        )
        before = ratings[active_ids]
        ratings[active_ids] += np.bincount(inverse_idx, change)
        keys = {
            name: ties[name].take(row_idx[first_idx])
            for name in ("season", "team", "month")
        }
        match_counts = np.bincount(inverse_idx, played[row_idx]).astype(np.int64)
        monthly_tables.append(
            pa.table(
                {
                    **keys,
                    "played": match_counts,
                    "rating_before": before,
                    "rating_after": ratings[active_ids],
                }
            )
        )
    return pa.concat_tables(monthly_tables)


class _EloSeasonState(NamedTuple):
    """Current ``ratings`` for a subset of teams, plus the active teams' indices, match counts and ratings by month."""

    ratings: np.ndarray
    months: dict[int, tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class _EloMonthStep:
    """Elo update step for the month starting on ``first_day``, in days since the Unix epoch."""

    first_day: int

    def ratings(self, state: _EloSeasonState | None, num_nodes: int) -> np.ndarray:
        return state.ratings if state else np.full(num_nodes, ELO_START)

    def sums(self, terms: Terms, ratings: np.ndarray) -> np.ndarray:
        row_idx = np.flatnonzero(terms.values[0] == self.first_day)
        team_ids, (_, played, score) = terms.node[row_idx], terms.values[:, row_idx]
        change = _elo_change(
            played, score, ratings[team_ids], ratings[terms.other[row_idx]]
        )
        return np.array(
            [
                np.bincount(team_ids, values, len(ratings))
                for values in (played, change)
            ],
            np.float64,
        )

    def after(self, state: _EloSeasonState | None, sums: np.ndarray) -> _EloSeasonState:
        (played, change), before = sums, self.ratings(state, sums.shape[1])
        active_ids = np.flatnonzero(played)
        after = before + change
        month_result = {
            self.first_day: (
                active_ids,
                played[active_ids].astype(np.int64),
                before[active_ids],
                after[active_ids],
            )
        }
        return _EloSeasonState(
            after, state.months | month_result if state else month_result
        )


def _iter_elo_rows(state: _EloSeasonState, teams: pa.Array) -> Iterator[tuple]:
    for first_day, (active_ids, *metrics) in state.months.items():
        rows = zip(
            teams.take(active_ids).to_pylist(),
            *[column.tolist() for column in metrics],
            strict=True,
        )
        yield from ((first_day, *row) for row in rows)


def _compute_elo_in_blocks(ties: DataFrame) -> DataFrame:
    """Compute Elo ratings in distributed blocks, processing the nth month of every season in the same pass."""
    months_by_season = dict(
        ties.groupBy("season")
        .agg(expr("sort_array(collect_set(unix_date(month)))"))
        .collect()
    )
    partitioned, num_partitions = _partition_by_locality(ties)
    terms = _explode_pair_sides(partitioned).selectExpr(
        "*", "team AS node", "opponent AS other", "unix_date(month) AS day"
    )
    with Blocks(terms, num_partitions, ["day", "played", "score"]) as blocks:
        for step in range(max(map(len, months_by_season.values()))):
            blocks.run(
                {
                    season: _EloMonthStep(months[step])
                    for season, months in months_by_season.items()
                    if step < len(months)
                }
            )
        schema = "season bigint, month int, team string, played bigint, rating_before double, rating_after double"
        return blocks.rows(_iter_elo_rows, schema).withColumn(
            "month", date_from_unix_date("month")
        )
