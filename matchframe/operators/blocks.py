"""Distributed iterative computation over the pairings of seasons that are too large for one task.

The input has one *term* per ``(season, node, other)``. Terms are partitioned into blocks once and never
reshuffled. Each node is owned by one of the blocks that reference it. In each superstep, the owner sends the
node's rating to the other blocks, which return partial sums, so only data for shared nodes is exchanged.

Blocks are stored in RDDs because, unlike DataFrames, they can preserve partitioning across a Python function.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, spark_partition_id

from matchframe.kernels import (
    to_binary_vectors,
    column_matrix,
    group_indices,
    iter_chunks,
    dictionary_encode_names,
)
from matchframe.runtime import drop_scratch_tables, materialize

# Shuffle the states after this many supersteps to keep the lineage serialized with each task short.
_PASSES_PER_LINEAGE = 16
_ENCODING_CHUNK_SIZE = 32_768
_ENCODED_SCHEMA = "part int, season bigint, names array<string>, degrees array<bigint>, ends binary, values binary"

# Blocks are keyed by (partition ID, season).
_BlockKey = tuple[int, int]


class Terms(NamedTuple):
    """A subset of a block's terms, with block-local indices for both nodes and one matrix row per numeric column."""

    node: np.ndarray
    other: np.ndarray
    values: np.ndarray


class Superstep(Protocol):
    """One iteration for a season. ``state`` describes the nodes a block owns and is initially None."""

    def ratings(self, state: Any, num_nodes: int) -> np.ndarray:
        """Return the rating of each owned node."""

    def sums(self, terms: Terms, ratings: np.ndarray) -> np.ndarray:
        """Sum the terms by node, returning one matrix column per entry in ``ratings``."""

    def after(self, state: Any, sums: np.ndarray) -> Any:
        """Return the next state, given the owned nodes' sums across all blocks."""


class _RoutingTable(NamedTuple):
    """A block's count of owned ``nodes`` and, per peer, the indices of ratings received (``borrowed``) and sent (``lent``)."""

    nodes: int
    borrowed: dict[int, np.ndarray]
    lent: dict[int, np.ndarray]


def _get_partition_id(key: _BlockKey) -> int:
    return key[0]


def _encode_terms(
    batches: Iterator[pa.RecordBatch], values: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's terms into one row per season, dictionary-encoding the node names."""
    chunks_by_block = defaultdict(list)
    for chunk in iter_chunks(batches, _ENCODING_CHUNK_SIZE):
        for season, row_indices in group_indices(chunk["season"].to_numpy()):
            terms = chunk.take(row_indices)
            names, *endpoints = dictionary_encode_names(terms["node"], terms["other"])
            encoded_chunk = (
                names,
                np.array(endpoints, np.int32),
                column_matrix(terms.select(values)),
            )
            chunks_by_block[chunk["part"][0].as_py(), season].append(encoded_chunk)
    while chunks_by_block:
        (partition_id, season), encoded_chunks = chunks_by_block.popitem()
        names, endpoints, value_matrices = zip(*encoded_chunks, strict=True)
        merged, offsets = pa.concat_arrays(names).dictionary_encode(), np.cumsum(
            [0, *map(len, names[:-1])]
        )
        endpoints = np.hstack(
            [
                merged.indices.to_numpy()[offset + indices]
                for offset, indices in zip(offsets, endpoints, strict=True)
            ]
        )
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "season": [season],
                "names": pa.ListArray.from_arrays(
                    [0, len(merged.dictionary)], merged.dictionary
                ),
                "degrees": [
                    np.bincount(endpoints[0], minlength=len(merged.dictionary))
                ],
                "ends": to_binary_vectors(endpoints.reshape(1, -1).view(np.float64)),
                "values": to_binary_vectors(np.hstack(value_matrices).reshape(1, -1)),
            }
        )


def _find_shared_nodes(encoded_terms: DataFrame) -> DataFrame:
    """List each block's shared nodes and their ``peer`` blocks. The block with the most terms for a node owns it."""
    owner_sql = (
        "max(struct(degree, part, place)) OVER (PARTITION BY name, season) AS owner"
    )
    bidirectional_routes_sql = (
        "stack(2, part, place, owner.part, true, owner.part, owner.place, part, false)"
    )
    return (
        encoded_terms.selectExpr(
            "part", "season", "posexplode(arrays_zip(names, degrees)) AS (place, node)"
        )
        .selectExpr(
            "part", "season", "place", "node.names AS name", "node.degrees AS degree"
        )
        .selectExpr("*", owner_sql)
        .filter("part <> owner.part")
        .selectExpr(
            "season",
            "owner.place AS serial",
            f"{bidirectional_routes_sql} AS (part, place, peer, borrowed)",
        )
        .groupBy("part", "season")
        .agg(
            expr(
                "sort_array(collect_list(struct(peer, serial, place, borrowed))) AS shared"
            )
        )
        .select("part", "season", "shared.peer", "shared.place", "shared.borrowed")
    )


def _group_by_block(
    records: Iterable[tuple[_BlockKey, dict]],
) -> Iterable[tuple[_BlockKey, dict]]:
    """Merge a partition's records by block key."""
    blocks: dict[_BlockKey, dict] = defaultdict(dict)
    for key, entries in records:
        blocks[key] |= entries
    return blocks.items()


def _key_by_block(row: Row) -> tuple[_BlockKey, dict]:
    return (row.part, row.season), row.asDict()


def _build_block_layout(
    records: Iterable[tuple[_BlockKey, dict]],
) -> Iterator[tuple[_BlockKey, dict]]:
    """Reindex each block with owned nodes first, build its routing table and split its terms by node ownership."""
    for key, block in _group_by_block(records):
        peers, shared_indices, is_remote = (
            np.array(block.get(name, []), np.int64)
            for name in ("peer", "place", "borrowed")
        )
        owned = np.setdiff1d(
            np.arange(len(block["names"])), shared_indices[is_remote == 1]
        )
        index_map = np.argsort(
            np.concatenate([owned, shared_indices[is_remote == 1]])
        ).astype(np.int32)
        incoming, outgoing = (
            {
                peer: index_map[shared_indices[mask][positions]]
                for peer, positions in group_indices(peers[mask])
            }
            for mask in (is_remote == 1, is_remote == 0)
        )
        node, other = index_map[np.frombuffer(block["ends"], np.int32).reshape(2, -1)]
        values = np.frombuffer(block["values"]).reshape(-1, len(node))
        terms = [
            Terms(node[mask], other[mask], values.compress(mask, axis=1))
            for mask in (node < len(owned), node >= len(owned))
        ]
        names = pa.array(block["names"]).take(owned)
        routes = _RoutingTable(len(owned), incoming, outgoing)
        yield key, {
            "names": names,
            "routes": routes,
            "own": terms[0],
            "foreign": terms[1],
        }


def _get_block_ratings(block: dict, step: Superstep) -> np.ndarray:
    """Return the ratings of a block's owned nodes, followed by those received from its peers."""
    owned_ratings = step.ratings(block["state"], block["routes"].nodes)
    return np.concatenate(
        [owned_ratings, *[block["ratings", peer] for peer in block["routes"].borrowed]]
    )


def _send_ratings(
    records: Iterable[tuple[_BlockKey, dict]], steps: Mapping[int, Superstep]
) -> Iterator[tuple[_BlockKey, dict]]:
    for (partition_id, season), block in records:
        if season in steps:
            ratings = steps[season].ratings(block["state"], block["routes"].nodes)
            for peer, indices in block["routes"].lent.items():
                yield (peer, season), {("ratings", partition_id): ratings[indices]}


def _send_partial_sums(
    records: Iterable[tuple[_BlockKey, dict]], steps: Mapping[int, Superstep]
) -> Iterator[tuple[_BlockKey, dict]]:
    for (partition_id, season), block in _group_by_block(records):
        if season in steps:
            sums = steps[season].sums(
                block["foreign"], _get_block_ratings(block, steps[season])
            )
            for peer, indices in block["routes"].borrowed.items():
                yield (peer, season), {("sums", partition_id): sums.T[indices].copy()}


def _update_blocks(
    records: Iterable[tuple[_BlockKey, dict]], steps: Mapping[int, Superstep]
) -> Iterator[tuple[_BlockKey, dict]]:
    for (partition_id, season), block in _group_by_block(records):
        routes, state = block["routes"], block["state"]
        if season in steps:
            sums = steps[season].sums(
                block["own"], _get_block_ratings(block, steps[season])
            )[:, : routes.nodes]
            for peer, indices in routes.lent.items():
                sums[:, indices] += block["sums", peer].T
            state = steps[season].after(state, sums)
        yield (partition_id, season), {"routes": routes, "state": state}


class Blocks:
    """Terms and their numeric columns ``values``, cached as one block per partition and season.

    ``terms`` must have at most ``num_partitions`` partitions, each small enough for one task. Use this class as
    a context manager to release the cache. Lost blocks are recomputed from upstream shuffle output.
    """

    def __init__(self, terms: DataFrame, num_partitions: int, values: Sequence[str]):
        self._spark = terms.sparkSession
        self._parts = num_partitions
        self._passes = 0
        with_partition_id = terms.select(
            spark_partition_id().alias("part"), "season", "node", "other", *values
        )
        self._numbered = materialize(
            with_partition_id.mapInArrow(
                partial(_encode_terms, values=values), _ENCODED_SCHEMA
            )
        )
        block_records = (
            self._numbered.drop("degrees")
            .rdd.union(_find_shared_nodes(self._numbered).rdd)
            .map(_key_by_block)
        )
        self._terms = self._cached(self._sent(block_records), _build_block_layout)
        self._states = self._terms.mapValues(
            lambda block: {"routes": block["routes"], "state": None}
        ).cache()

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *error) -> None:
        self._states.unpersist()
        self._terms.unpersist()
        drop_scratch_tables(self._numbered)

    def run(
        self,
        steps: Mapping[int, Superstep],
        summary_fn: Callable[[Any], Any] = lambda state: None,
    ) -> dict[int, list]:
        """Run one superstep per season in ``steps`` and collect a small summary of each block's state via ``summary_fn``."""
        previous_states = self._states
        sent_ratings = self._sent(
            previous_states.mapPartitions(partial(_send_ratings, steps=steps))
        )
        partial_sums = self._sent(
            (self._terms + previous_states + sent_ratings).mapPartitions(
                partial(_send_partial_sums, steps=steps)
            )
        )
        self._passes += 1
        # Union the shuffled RDDs first, since each one unioned with a cached RDD needs its own Python worker.
        if self._passes % _PASSES_PER_LINEAGE:
            inputs = [self._terms, previous_states, sent_ratings + partial_sums]
        else:
            inputs = [
                self._terms,
                self._sent(previous_states.mapPartitions(iter))
                + sent_ratings
                + partial_sums,
            ]
        self._states = self._cached(
            self._spark.sparkContext.union(inputs), partial(_update_blocks, steps=steps)
        )
        updated_states = self._states.filter(lambda record: record[0][1] in steps)
        summaries = defaultdict(list)
        for (_, season), summary in updated_states.mapValues(
            lambda block: summary_fn(block["state"])
        ).collect():
            summaries[season].append(summary)
        previous_states.unpersist()
        return summaries

    def rows(
        self, to_rows: Callable[[Any, pa.Array], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Materialize the rows that ``to_rows`` builds from each block's state and node names, prepending the season."""

        def generate_rows(records: Iterable[tuple[_BlockKey, dict]]) -> Iterator[tuple]:
            for (_, season), block in _group_by_block(records):
                yield from (
                    (season, *row) for row in to_rows(block["state"], block["names"])
                )

        rows = (self._terms + self._states).mapPartitions(generate_rows)
        return materialize(
            self._spark.createDataFrame(rows, schema, verifySchema=False)
        )

    def _sent(self, records: RDD) -> RDD:
        return records.partitionBy(self._parts, _get_partition_id)

    @staticmethod
    def _cached(records: RDD, transform: Callable[[Iterable], Iterable]) -> RDD:
        return records.mapPartitions(transform, preservesPartitioning=True).persist(
            StorageLevel.MEMORY_AND_DISK
        )
