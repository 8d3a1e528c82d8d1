from collections import Counter
from random import Random

import pytest

from matchframe.operators import networks
from matchframe.runtime import small_table
from tests.support.rows import frame, make_match, collect_sorted_tuples


@pytest.mark.parametrize("rows_per_task", [100_000, 100])
def test_long_chains_and_hubs_are_single_components(spark, limit_tasks, rows_per_task):
    limit_tasks(rows_per_task)
    edges = [(f"chain {i}", f"chain {i + 1}") for i in range(2000)] + [
        ("hub", f"hub {i}") for i in range(1000)
    ]
    edges += [("pair a", "pair b")] * 2
    Random(0).shuffle(edges)
    labels = networks.connected_components(
        small_table(spark, edges, "a string, b string").repartition(4)
    ).collect()
    sizes = Counter((node.split()[0], component) for node, component in labels)
    assert sorted(sizes.values()) == [2, 1001, 2001]
    assert len({component for _, component in sizes}) == 3


def test_cup_matches_connect_networks_but_not_leagues_and_guest_teams_connect_neither(
    spark,
):
    league_matches = [
        ("Ash", "Birch"),
        ("Birch", "Ash"),
        ("Elm", "Fir"),
        ("Fir", "Elm"),
    ]
    other_matches = [
        ("Birch", "Elm"),
        ("Ash", "Touring XI"),
        ("Oak", "Touring XI"),
        ("Touring XI", "Oak"),
    ]
    matches = frame(
        spark,
        [
            make_match(i, None, *teams, i + 1, 0)
            for i, teams in enumerate(league_matches + other_matches)
        ],
    )
    assert collect_sorted_tuples(
        networks.infer_leagues(matches), "league", "league_rank", "team", "goals"
    ) == [
        ("Ash", 1, "Birch", 2),
        ("Ash", 2, "Ash", 1),
        ("Elm", 1, "Fir", 4),
        ("Elm", 2, "Elm", 3),
        ("Oak", 1, "Oak", 0),
    ]
    assert set(
        collect_sorted_tuples(
            networks.team_networks(matches), "network", "network_size"
        )
    ) == {("Ash", 4), ("Oak", 1)}
