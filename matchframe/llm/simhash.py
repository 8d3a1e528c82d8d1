"""Near-duplicate detection with SimHash (Charikar, 2002), exact for a given Hamming distance threshold.

Each fingerprint is embedded as a vector of per-segment bit counts. Flipping a bit changes one count by one,
so the Manhattan distance between two such points is a lower bound on the Hamming distance. A grid-based
range join finds candidate pairs, whose fingerprints are then compared exactly.

Points within distance d differ in at most d coordinates, so they share a cell in at least one of d + 1
grids over disjoint coordinates. Oversized cells are split recursively on their unused coordinates, and
any that remain oversized are tiled. No matching pair is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, expr, struct
from xxhash import xxh64_intdigest

from matchframe.llm.batches import apply_text_kernel
from matchframe.operators.networks import connected_components, find_component_roots
from matchframe.operators.skew import HotKeys
from matchframe.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
# Splitting a cell replicates its points, so stop before a point would belong to more grids than this.
_MAX_GRIDS = 256


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))],
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text`` as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in batch["text"].to_pylist()],
            pa.int64(),
        )

    return apply_text_kernel(fingerprint_batch, "bigint")


def _long_literal_sql(bits: int) -> str:
    return f"{bits - (bits >> 63 << 64)}L"


def _embedding(segment_bits: int) -> Column:
    """Replace each segment with its unary-encoded bit count, so that Manhattan distance is bit_count(a ^ b)."""
    counts = {
        shift: f"bit_count(fingerprint & {_long_literal_sql((1 << segment_bits) - 1 << shift)})"
        for shift in range(0, _BITS, segment_bits)
    }
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {shift})"
            for shift, count in counts.items()
        )
    )


def _grid_levels(segment_bits: int, fanout: int) -> Iterator[list[int]]:
    """Yield the grid bitmasks for each level, coarsest first. The children of grid g start at index g * fanout."""
    grids = [
        (
            0,
            [
                (1 << segment_bits) - 1 << shift
                for shift in range(0, _BITS, segment_bits)
            ],
        )
    ]
    while len(grids) * fanout <= _MAX_GRIDS and all(
        len(unused) >= fanout for _, unused in grids
    ):
        grids = [
            (
                mask + sum(unused[child::fanout]),
                [segment for i, segment in enumerate(unused) if i % fanout != child],
            )
            for mask, unused in grids
            for child in range(fanout)
        ]
        yield [mask for mask, _ in grids]


def _cells(
    points: DataFrame, max_distance: int, segment_bits: int, cell_size: int
) -> Iterator[DataFrame]:
    """Assign points to cells of at most about ``cell_size``, so every pair within ``max_distance`` shares a ``cell``."""
    fanout = max_distance + 1
    points = points.selectExpr("*", "0 AS grid")
    for masks in list(_grid_levels(segment_bits, fanout)) or [[0]]:
        num_children = min(fanout, len(masks))
        grid_sql = f"explode(sequence(grid * {num_children}, (grid + 1) * {num_children} - 1)) AS grid"
        cell_sql = f"xxhash64(grid, point & array({', '.join(map(_long_literal_sql, masks))})[grid]) AS cell"
        assignments = points.selectExpr("fingerprint", "point", grid_sql).selectExpr(
            "*", cell_sql
        )
        oversized, count = materialize_with_count(
            assignments.groupBy("cell").count().filter(f"count > {cell_size}")
        )
        if not count:
            yield assignments
            return
        yield assignments.join(oversized, "cell", "anti")
        points = materialize(assignments.join(oversized, "cell"))
    # Hash each remaining oversized cell into blocks of about cell_size / 2. Each pair of blocks forms a tile.
    num_blocks = f"ceil(2 * count / {cell_size})"
    block = f"pmod(xxhash64(fingerprint), {num_blocks}) AS own"
    paired_block = f"explode(sequence(0, {num_blocks} - 1)) AS other"
    tile_id = expr("xxhash64(cell, least(own, other), greatest(own, other))")
    yield points.selectExpr("*", block, paired_block).filter("own <> other").withColumn(
        "cell", tile_id
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by cell (the first column) into matrices, never splitting a cell across two."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack((pending, [column.to_numpy() for column in batch.columns]))
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _link_within_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Scan cells sorted by total bit count, yielding an edge from each non-root fingerprint to its component root."""
    for rows in _rebatch_by_cell(batches):
        cells, points, fingerprints = np.ascontiguousarray(rows).view(np.uint64)
        # Total bit counts differ by at most the Manhattan distance, which bounds each point's search window.
        sort_keys = 4 * _BITS * np.cumsum(
            np.diff(cells, prepend=cells[:1]) != 0
        ) + np.bitwise_count(points)
        window_ends = np.searchsorted(
            sort_keys, sort_keys + min(max_distance, _BITS), side="right"
        )
        left = np.arange(len(cells))
        offset = 1
        edges = [np.empty((2, 0), np.uint64)]
        while len(left := left[left + offset < window_ends[left]]):
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
            ]
            pairs = np.stack(
                (fingerprints[candidates], fingerprints[candidates + offset])
            )
            edges.append(
                pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]
            )
            offset += 1
        nodes, endpoints = np.unique(
            np.hstack(edges).view(np.int64), return_inverse=True
        )
        roots = nodes[find_component_roots(*endpoints.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segment_bits: int = 2,
    cell_size: int = 512,
) -> DataFrame:
    """Assign a connected ``component`` to each distinct ``fingerprint`` that has another within ``max_distance`` bits.

    ``segment_bits`` and ``cell_size`` affect performance only, never the result. Narrower segments preserve
    more of a fingerprint's entropy, so they spread a large corpus over more cells.
    """
    if segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError("segment_bits must divide 32")
    points = fingerprints.select("fingerprint", _embedding(segment_bits).alias("point"))
    levels = _cells(points, max_distance, segment_bits, cell_size)
    edges = (
        reduce(
            DataFrame.unionByName,
            [level.select("cell", "point", "fingerprint") for level in levels],
        )
        .repartition("cell")
        .sortWithinPartitions("cell", bit_count("point"))
        .mapInArrow(
            partial(_link_within_cells, max_distance=max_distance), "a bigint, b bigint"
        )
    )
    components = connected_components(
        materialize(edges).selectExpr("string(a) AS a", "string(b) AS b")
    )
    return components.selectExpr(
        "bigint(node) AS fingerprint", "bigint(component) AS component"
    )


def _document_key() -> Column:
    """Build the key that identifies and orders documents: the id (nulls last), then a hash of the text."""
    return expr(
        "struct(doc_id IS NULL AS anonymous, doc_id AS id, xxhash64(text) AS hash)"
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``identity`` and ``fingerprint``, with its group's smallest key as ``keeper``."""
    members, num_docs = materialize_with_count(
        docs.select(
            "doc_id",
            _document_key().alias("identity"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    labelled, num_fingerprints = materialize_with_count(
        fingerprints.join(
            fingerprint_components(fingerprints, max_distance), "fingerprint", "left"
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    hot_components = HotKeys.among(labelled, num_fingerprints, ["component"])
    groups = materialize(
        hot_components.left_join(
            labelled, representatives, ["component"], deal_by="fingerprint"
        ).select("fingerprint", "keeper")
    )
    hot_fingerprints = HotKeys.among(members, num_docs, ["fingerprint"])
    return hot_fingerprints.left_join(
        members.select("*", "_metadata.row_index"),
        groups,
        ["fingerprint"],
        deal_by="row_index",
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most ``max_distance`` bits.

    Returns each row's ``doc_id``, its :func:`fingerprint`, the group's smallest id as ``component_id``,
    and that representative document's key as ``keeper``. Null and empty texts both have fingerprint 0.
    ``component_id`` is null only if every id in the group is null. Other columns are dropped.

    Fingerprints are deduplicated first, so exact duplicates add nothing to the cost of the search.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("keeper.id").alias("component_id"), "keeper"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group, the one with the smallest id, preserving all columns.

    Ties are broken by text hash, then arbitrarily. Rows are selected using narrow key columns only, so the
    text is shuffled at most once, and not at all if the duplicate keys are small enough to broadcast.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy("identity", expr("identity = keeper AS stays")).count()
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("NOT stays OR count > 1"), repeated="count_if(stays)"
    )
    keyed_docs = docs.select(
        _document_key().alias("identity"), struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(duplicate_keys, "identity", "anti")
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            keyed_docs.join(
                duplicate_keys.filter("stays"), "identity", "semi"
            ).dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")
