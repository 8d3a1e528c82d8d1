"""Vectorized NumPy kernels for Monte Carlo simulation of the rest of a season. Input must be sorted by league and rank.

Each row contributes one of the following to its team: current ``points``, a game to simulate, or pre-aggregated ``gains``.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

RUNS_PER_BLOCK = 1000
# Larger leagues are simulated in chunks, each of which emits its best and worst standing per run for merging.
TEAMS_PER_CHUNK = 64

SIMULATED_POINTS_SCHEMA = (
    "league string, league_size bigint, league_rank bigint, gains binary"
)
FINISH_COUNTS_SCHEMA = "league string, league_size bigint, league_rank bigint, firsts bigint, lasts bigint, extremes binary"

_GAMES_PER_BATCH = 8
_LEAGUE_KEY = itemgetter("league", "league_size")


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 32 - bits


def hash_seeds_per_run(seeds: np.ndarray) -> np.ndarray:
    """Mix every run number of a block into each Murmur3 seed, matching Spark's ``hash(..., run)``."""
    mixed_runs = (
        _rotate_left(np.arange(1, RUNS_PER_BLOCK + 1, dtype=np.uint32) * 0xCC9E2D51, 15)
        * 0x1B873593
    )
    hashes = _rotate_left(seeds.astype(np.uint32), 13)[..., None] ^ _rotate_left(
        mixed_runs, 13
    )
    hashes *= 5
    hashes += 0xE6546B64
    hashes ^= 4
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 16
    return hashes.view(np.int32).reshape(len(seeds), -1)


def _simulate_games(games: list[dict]) -> np.ndarray:
    """Return the total points earned from the given games in each simulation run."""
    fields = ("seeds", "home", "draw", "if_home", "if_draw", "if_away")
    seeds, p_home, p_draw, points_if_home, points_if_draw, points_if_away = (
        np.array([game[field] for game in games]) for field in fields
    )
    samples = hash_seeds_per_run(seeds)
    total = points_if_away.sum()
    for cumulative_prob, points_delta in (
        (p_home, points_if_home - points_if_draw),
        (p_home + p_draw, points_if_draw - points_if_away),
    ):
        thresholds = (
            np.ceil(cumulative_prob * 2**32).clip(1, 2**32) - 2**31 - 1
        ).astype(np.int32)
        total = total + np.einsum(
            "g,gr->r", points_delta.astype(np.int32), samples <= thresholds[:, None]
        )
    return total


def _sum_team_points(rows: Iterable[dict]) -> np.ndarray | int:
    """Sum one team's points for each simulation run."""
    total = 0
    for batch in batched(rows, _GAMES_PER_BATCH):
        total += sum(
            (
                np.frombuffer(row["gains"], np.int64)
                if row["gains"]
                else row.get("points") or 0
            )
            for row in batch
        )
        if games := [row for row in batch if row["seeds"]]:
            total += _simulate_games(games)
    return total


def summed_gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each team's simulated points into a single ``gains`` row."""
    keys = ["league", "league_size", "league_rank"]
    for team_key, rows in groupby(_iter_records(batches), itemgetter(*keys)):
        yield pa.record_batch(
            [[value] for value in (*team_key, _sum_team_points(rows).tobytes())],
            [*keys, "gains"],
        )


def _build_finish_batch(
    league: str, size: int, extremes: np.ndarray, whole: bool
) -> pa.RecordBatch:
    """Return first- and last-place counts per team for a ``whole`` league, or one row of extremes for a chunk."""
    ranks, rank_indices = np.unique(
        (-extremes - 1) % size + 1 if whole else [[0], [0]], return_inverse=True
    )
    num_rows = len(ranks)
    counts = [np.bincount(indices, minlength=len(ranks)) for indices in rank_indices]
    serialized_extremes = pa.array(
        [None if whole else extremes.tobytes()] * num_rows, pa.binary()
    )
    names = ["league", "league_size", "league_rank", "firsts", "lasts", "extremes"]
    return pa.record_batch(
        [[league] * num_rows, [size] * num_rows, ranks, *counts, serialized_extremes],
        names,
    )


def _update_extremes(
    extremes: np.ndarray | None, best: np.ndarray, worst: np.ndarray
) -> np.ndarray:
    if extremes is None:
        return np.array([best, worst])
    np.maximum(extremes[0], best, out=extremes[0])
    np.minimum(extremes[1], worst, out=extremes[1])
    return extremes


def play_leagues(
    batches: Iterable[pa.RecordBatch], runs: int
) -> Iterator[pa.RecordBatch]:
    """Simulate each league and yield its finish counts, or a partial result if the input holds only a chunk."""
    for (league, size), rows in groupby(_iter_records(batches), _LEAGUE_KEY):
        extremes, team_count = None, 0
        for rank, team_rows in groupby(rows, itemgetter("league_rank")):
            # Encode points and current rank in a single sort key, from which the rank can be decoded.
            sort_keys = np.broadcast_to(_sum_team_points(team_rows) * size - rank, runs)
            extremes = _update_extremes(extremes, sort_keys, sort_keys)
            team_count = team_count + 1
        yield _build_finish_batch(league, size, extremes, whole=team_count == size)


def merge_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge per-chunk extremes into finish counts for each league."""
    for (league, size), chunks in groupby(_iter_records(batches), _LEAGUE_KEY):
        extremes = None
        for chunk in chunks:
            extremes = _update_extremes(
                extremes, *np.frombuffer(chunk["extremes"], np.int64).reshape(2, -1)
            )
        yield _build_finish_batch(league, size, extremes, whole=True)
