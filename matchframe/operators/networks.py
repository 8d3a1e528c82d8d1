"""Connected components of the team-opponent graph: leagues per season and networks across seasons."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from matchframe.kernels import iter_chunks, dictionary_encode_names
from matchframe.operators.meetings import PAIR
from matchframe.operators.ordering import rank_within
from matchframe.operators.sides import (
    GUEST_TEAM_NAME,
    OPPONENT_SEASON,
    TEAM_SEASON,
    both_sides,
)
from matchframe.operators.skew import HotKeys
from matchframe.operators.standings import TABLE_ORDER
from matchframe.runtime import (
    drop_scratch_tables,
    materialize,
    materialize_with_count,
    task_rows,
)


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node ID in each node's connected component. Node IDs are zero-based."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the connected node with the lowest hash (``lot``)."""
    for edges in iter_chunks(batches, limit):
        nodes, a, b = dictionary_encode_names(edges["a"], edges["b"])
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[a], hashes[b] = edges["a_lot"], edges["b_lot"]
        hash_order = np.argsort(hashes)
        ranks = np.argsort(hash_order)
        root = hash_order[find_component_roots(ranks[a], ranks[b], len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "root": nodes.take(root),
                "lot": hashes[root],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each string node in a graph of undirected ``(a, b)`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is hashed and merged into
    its lowest-hash neighbour. Each iteration shrinks the graph by a constant factor, so even a long
    chain converges in O(log n) iterations. Each task contracts its own edges before the shuffle.
    """
    contract_edges = partial(_contract_local_edges, limit=task_rows(edges.sparkSession))
    mappings: list[tuple[DataFrame, int]] = []
    while True:
        hash_exprs = [
            f"xxhash64({len(mappings)}, {endpoint}) AS {endpoint}_lot"
            for endpoint in "ab"
        ]
        local_roots, num_links = materialize_with_count(
            edges.selectExpr("a", "b", *hash_exprs).mapInArrow(
                contract_edges, "node string, root string, lot bigint"
            )
        )
        mapping, num_nodes = materialize_with_count(
            local_roots.groupBy("node").agg(expr("min_by(root, lot) AS component"))
        )
        mappings.append((mapping, num_nodes))
        if num_links == num_nodes:
            # Converged: no node appears in more than one chunk, so every local component is complete.
            break
        # A node has one link per chunk, but `root` can be skewed: a hub can be the root of nearly all links.
        edges = materialize(
            HotKeys.among(local_roots, num_links, ["root"])
            .left_join(local_roots, mapping.toDF("root", "b"), ["root"], deal_by="node")
            .join(mapping.toDF("node", "a"), "node")
            .filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        drop_scratch_tables(local_roots)
    labels, _ = mappings.pop()
    for mapping, num_nodes in reversed(mappings):
        hot_keys = HotKeys.among(mapping, num_nodes, ["component"])
        relabelled = hot_keys.left_join(
            mapping, labels.toDF("component", "final"), ["component"], deal_by="node"
        )
        labels = relabelled.selectExpr("node", "nvl(final, component) AS component")
    return labels


def _label_components(
    teams: DataFrame, edges: DataFrame, scope: Sequence[str], label_col: str
) -> DataFrame:
    """Add each team's component label (its minimum team name) and component size within ``scope``."""

    def node_id_sql(team_col: str) -> str:
        return f"concat_ws(':', {', '.join([team_col, *scope])})"

    components = connected_components(
        edges.selectExpr(
            f"{node_id_sql('team_a')} AS a", f"{node_id_sql('team_b')} AS b"
        )
    )
    members, num_members = materialize_with_count(
        teams.selectExpr("*", f"{node_id_sql('team')} AS node")
        .join(components, "node", "left")
        .selectExpr(*teams.columns, "nvl(component, node) AS component")
    )
    labels = members.groupBy("component").agg(
        F.min("team").alias(label_col), expr(f"count(*) AS {label_col}_size")
    )
    hot_keys = HotKeys.among(members, num_members, ["component"])
    return hot_keys.left_join(
        members, materialize(labels), ["component"], deal_by="team"
    ).drop("component")


def _real_team_sides(matches: DataFrame, placeholder_names: Sequence[str]) -> DataFrame:
    """Return one row per match side, excluding null and placeholder teams.

    ``opponent`` is set to null if it is a placeholder or the team itself.
    """
    opponent = col("opponent")
    return (
        both_sides(matches)
        .filter(col("team").isNotNull() & ~col("team").isin(*placeholder_names))
        .withColumn(
            "opponent",
            when(
                (opponent != col("team")) & ~opponent.isin(*placeholder_names), opponent
            ),
        )
    )


def team_networks(
    matches: DataFrame, placeholder_names: Sequence[str] = (GUEST_TEAM_NAME,)
) -> DataFrame:
    """Group teams into networks connected by matches. Ratings are only comparable within a network."""
    pairs = materialize(
        _real_team_sides(matches, placeholder_names)
        .select("team", "opponent")
        .distinct()
    )
    teams = pairs.groupBy("team").agg(count("opponent").alias("opponents"))
    networks = _label_components(
        teams, pairs.filter("team < opponent").toDF(*PAIR), [], "network"
    )
    return networks.select("team", "network", "network_size", "opponents")


def infer_leagues(
    matches: DataFrame, placeholder_names: Sequence[str] = (GUEST_TEAM_NAME,)
) -> DataFrame:
    """Infer each season's leagues and rank teams on the matches within their own league.

    League members play each other home and away, whereas a cup tie has one leg. Two teams therefore
    share an edge if each has hosted the other, and each connected component is a league.
    """
    metrics = {"points": "points", "goals_df": "goals - goals_sf", "goals": "goals"}
    pair_stats, num_pairs = materialize_with_count(
        _real_team_sides(matches, placeholder_names)
        .groupBy("season", "team", "opponent")
        .agg(
            expr("bool_or(at_home) AND NOT bool_and(at_home) AS two_legged"),
            *[expr(f"sum({sql}) AS {name}") for name, sql in metrics.items()],
        )
    )
    edges = (
        pair_stats.filter("two_legged AND team < opponent")
        .select("season", "team", "opponent")
        .toDF("season", *PAIR)
    )
    members = _label_components(
        pair_stats.select("season", "team").distinct(), edges, ["season"], "league"
    )
    opponent_leagues = members.selectExpr(
        "season", "team AS opponent", "league AS opponent_league"
    )
    hot_keys = HotKeys.among(pair_stats, num_pairs, TEAM_SEASON, OPPONENT_SEASON)
    with_league = hot_keys.left_join(
        pair_stats, members, TEAM_SEASON, deal_by="opponent"
    )
    totals = (
        hot_keys.left_join(
            with_league, opponent_leagues, OPPONENT_SEASON, deal_by="team"
        )
        .groupBy("season", "team", "league", "league_size")
        .agg(
            *[
                expr(f"sum(IF(league = opponent_league, {name}, 0)) AS {name}")
                for name in metrics
            ]
        )
    )
    return rank_within(totals, ["season", "league"], TABLE_ORDER, "league_rank")
