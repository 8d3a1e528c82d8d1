"""Merkle manifest of a dataset: a root hash that commits to every row, inclusion proofs, and tamper audits.

Each group of rows, such as a language, has its own tree, and the groups' subroots form a top-level tree.
Trees are split into tiers of a few levels, and tiers into aligned blocks that tasks hash in parallel.

Proofs propagate top-down: each block receives its single path to the root. The block's task then creates
a version of the whole tree for every changed leaf by path copying, first within the block and then along
that path. This avoids concentrating the versions at the upper nodes, which all of them share.
Permanent edits form a single new version, whose copied nodes propagate up the stored tiers block by block.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    every,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from matchframe.llm import hash_tree
from matchframe.operators.skew import join_on
from matchframe.runtime import (
    drop_scratch_tables,
    shuffle_cleanup,
    materialize,
    materialize_with_metrics,
    small_table,
)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK = ["tree", "block"]
_COPIED = ["tree", "position", "new"]
_LAYOUT = "fields array<string>, by string, fan_out int, block_levels int, tiers int, subroot_tier int"
_PROVEN = pa.schema(
    {
        "subroot": pa.string(),
        "root": pa.string(),
        "proof": pa.list_(pa.struct({"left": pa.string(), "right": pa.string()})),
        "copied": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Layout:
    """Tree configuration: the ``fields`` hashed into each leaf, the grouping column ``by``, and the fan-out.

    A task holds one block of ``fan_out ** block_levels`` nodes at a time. Block size does not affect the digests.
    """

    fields: Sequence[str] = DOCUMENT_FIELDS
    by: str = "lang"
    fan_out: int = 8
    block_levels: int = 4

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs a fan_out of at least 2, and a block at least one level"
            )

    @property
    def block_size(self) -> int:
        """The number of nodes at the bottom level of a full block."""
        return self.fan_out**self.block_levels

    def leaf(self) -> Column:
        """Return a row's digest. Each field is encoded as ``-`` if null, otherwise as ``<UTF-8 length>:<value>``."""
        values = [col(name).cast("string") for name in self.fields]
        length_prefixed = [
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        ]
        return sha2(
            concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256
        )

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``tree``, ``doc_id`` and ``digest``."""
        return docs.select(
            col(self.by).cast("string").alias("tree"),
            "doc_id",
            self.leaf().alias("digest"),
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its proof, so a row can be verified without the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["left"], digest, step["right"]), 256),
    )


def _assign_positions(
    nodes: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Materialize nodes with their ``position`` in their ``tree`` and its ``size``; also return the maximum size.

    The nodes are range-partitioned evenly, so a large tree, and even duplicates of one node, span many tasks.
    """
    unsorted = materialize(nodes.withColumn("nth", monotonically_increasing_id()))
    keys = ["tree", *order_by, "nth"]
    ordered = unsorted.repartitionByRange(*keys).sortWithinPartitions(*keys)
    indexed = materialize(
        ordered.withColumns(
            {"slice": spark_partition_id(), "nth": monotonically_increasing_id()}
        )
    )
    tree_window = Window.partitionBy("tree")
    counts = indexed.groupBy("tree", "slice").agg(
        count("*").alias("nodes"), F.max("nth").alias("last")
    )
    offset = F.sum("nodes").over(tree_window.orderBy("slice")) - col("last") - 1
    offsets = counts.select(
        "tree",
        "slice",
        offset.alias("shift"),
        F.sum("nodes").over(tree_window).alias("size"),
    )
    with_offsets = join_on(
        indexed, offsets, ["tree", "slice"], "inner", null_safe=["tree"]
    )
    positioned, metrics = materialize_with_metrics(
        with_offsets.selectExpr(*nodes.columns, "nth + shift AS position", "size"),
        size="nvl(max(size), 0)",
    )
    drop_scratch_tables(unsorted, indexed)
    return positioned, metrics["size"]


def _assign_blocks(tier: DataFrame, layout: Layout) -> DataFrame:
    return tier.withColumn("block", expr(f"position DIV {layout.block_size}"))


def _build_block_tree(nodes: pa.Table, layout: Layout) -> hash_tree.Node:
    """Build the subtree over a block's sorted nodes. It has ``block_levels`` levels unless the whole tree ends first."""
    size = nodes["size"][0].as_py()
    height = sum(layout.fan_out**level < size for level in range(layout.block_levels))
    return hash_tree.build(nodes["digest"].to_pylist(), layout.fan_out, height)


def _block_roots(tier: DataFrame, layout: Layout) -> DataFrame:
    """Compute the parent tier: one node per block, referencing that block by ``below_tree`` and ``below_block``."""

    def hash_block(nodes: pa.Table) -> pa.Table:
        digest = _build_block_tree(nodes.sort_by("position"), layout).digest
        return (
            nodes.select([*_BLOCK, "size"])
            .slice(0, 1)
            .append_column("digest", [[digest]])
        )

    blocks = _assign_blocks(
        tier.select("tree", "position", "size", "digest"), layout
    ).groupBy(*_BLOCK)
    return blocks.applyInArrow(
        hash_block, "tree string, block bigint, size bigint, digest string"
    ).selectExpr(
        "tree",
        "tree AS below_tree",
        "block AS below_block",
        "digest",
        "block AS position",
        f"(size + {layout.block_size - 1}) DIV {layout.block_size} AS size",
    )


def _build_tiers(
    nodes: DataFrame, order_by: Sequence[str], layout: Layout
) -> list[DataFrame]:
    """Materialize tiers bottom-up from ``nodes`` until every tree fits in a single block."""
    tier, max_tree_size = _assign_positions(nodes, order_by)
    tiers = [tier]
    while max_tree_size > layout.block_size ** len(tiers):
        tiers.append(materialize(_block_roots(tiers[-1], layout)))
    return tiers


def _edited_leaves(leaves: DataFrame, edits: DataFrame, layout: Layout) -> DataFrame:
    """Materialize the ``tree``, ``position`` and ``new`` digest of the leaf that each edit replaces."""
    keys = ["tree", "doc_id"]
    digest_aggs = [
        F.min("digest").alias("new"),
        (F.min("digest") == F.max("digest")).alias("agreed"),
    ]
    positions = leaves.groupBy(*keys).agg(
        expr("IF(count(*) = 1, min(position), NULL) AS position")
    )
    joined = join_on(
        layout.leaves(edits).groupBy(*keys).agg(*digest_aggs),
        positions,
        keys,
        "left",
        null_safe=keys,
    )
    updates, metrics = materialize_with_metrics(
        joined, unclear="count_if(position IS NULL OR NOT agreed)"
    )
    if metrics["unclear"]:
        raise ValueError(
            f"{metrics['unclear']} edits do not replace exactly one listed row; build a new manifest"
        )
    return updates.select(*_COPIED)


def _overlay_copied_nodes(tier: DataFrame, copied: DataFrame) -> DataFrame:
    """Return a version of a tier with the new digests of the ``copied`` nodes; other nodes are unchanged."""
    merged = join_on(tier, copied, ["tree", "position"], "left", null_safe=["tree"])
    return merged.withColumn("digest", coalesce("new", "digest")).drop("new")


def _rehash_parents(
    tier: DataFrame, copied: DataFrame, parent_tier: DataFrame, layout: Layout
) -> DataFrame:
    """Rehash the blocks that contain ``copied`` nodes, and materialize copies of their nodes in ``parent_tier``."""
    dirty_blocks = _assign_blocks(copied, layout).select(*_BLOCK).distinct()
    keys = ["below_tree", "below_block"]
    roots = _block_roots(
        join_on(
            _assign_blocks(tier, layout),
            dirty_blocks,
            _BLOCK,
            "semi",
            null_safe=["tree"],
        ),
        layout,
    )
    parents = join_on(
        parent_tier,
        roots.selectExpr(*keys, "digest AS new"),
        keys,
        "inner",
        null_safe=["below_tree"],
    )
    return materialize(parents.select(*_COPIED))


def _prove_block(nodes: pa.Table, parent: pa.Table, layout: Layout) -> pa.Table:
    """Add proofs to a block's nodes, and a path-copied tree version to each node whose ``found`` digest differs."""
    nodes = nodes.sort_by("position")
    (parent_row,) = parent.to_pylist() or [{"subroot": None, "proof": []}]
    parent_proof = tuple((step["left"], step["right"]) for step in parent_row["proof"])
    block = _build_block_tree(nodes, layout)
    root = hash_tree.graft_subtree(block, parent_proof)
    routes, proofs = zip(
        *hash_tree.iter_leaf_paths(
            block, hash_tree.grafted_route(parent_proof), parent_proof
        ),
        strict=True,
    )
    copied = [
        (
            []
            if actual in (expected, None)
            else [node.digest for node in hash_tree.replace_leaf(root, route, actual)]
        )
        for route, expected, actual in zip(
            routes, nodes["digest"].to_pylist(), nodes["found"].to_pylist(), strict=True
        )
    ]
    proof_table = pa.table(
        [
            [parent_row["subroot"]] * len(nodes),
            [root.digest] * len(nodes),
            proofs,
            copied,
        ],
        schema=_PROVEN,
    )
    return pa.table(
        nodes.columns + proof_table.columns,
        nodes.column_names + proof_table.column_names,
    )


def _attach_proofs(tier: DataFrame, parents: DataFrame, layout: Layout) -> DataFrame:
    """Add the _PROVEN columns to a tier's nodes, using each block's ``subroot`` and ``proof`` from ``parents``."""
    blocks = _assign_blocks(tier, layout)
    cogrouped = blocks.groupBy(*_BLOCK).cogroup(parents.groupBy(*_BLOCK))
    schema = StructType([*blocks.schema.toNullable(), *from_arrow_schema(_PROVEN)])
    return cogrouped.applyInArrow(
        lambda nodes, parent: _prove_block(nodes, parent, layout), schema
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as ``tiers`` of nodes, leaves first, with the subroots at index ``subroot_tier``.

    Leaves are sorted by ``doc_id`` and then by digest, and groups by their UTF-8 bytes; nulls sort first in
    both. Every row is a leaf, including duplicates, and null and empty texts have different digests.
    Texts of any length are hashed in full on the map side and are never shuffled. Columns outside the
    layout are ignored. An empty table has no leaves and no root.
    """

    layout: Layout
    tiers: Sequence[DataFrame]
    subroot_tier: int

    @classmethod
    def build(cls, docs: DataFrame, layout: Layout = Layout()) -> "Manifest":
        """Hash every row of ``docs`` and build the trees over those hashes."""
        with shuffle_cleanup(docs.sparkSession):
            group_tiers = _build_tiers(
                layout.leaves(docs), ["doc_id", "digest"], layout
            )
            subroots = _block_roots(group_tiers[-1], layout).selectExpr(
                "'' AS tree", "below_tree", "below_block", "digest"
            )
            return cls(
                layout,
                group_tiers + _build_tiers(subroots, ["below_tree"], layout),
                len(group_tiers),
            )

    def revised(self, edits: DataFrame) -> "Manifest":
        """Return a new version in which each of the ``edits`` replaces the row with the same ``doc_id`` and group.

        The result equals a manifest built from the edited dataset, but only the edited texts and their ancestor
        blocks are hashed. All other nodes are read from this version, which is not modified. Duplicate edits count
        once, and empty ``edits`` are a no-op. Edits that would move leaves raise ``ValueError``: edits of a row not
        in the manifest, edits of an id duplicated within its group, and conflicting edits of the same row.
        """
        copied = _edited_leaves(self.tiers[0], edits, self.layout)
        tiers = [_overlay_copied_nodes(self.tiers[0], copied)]
        for parent_tier in self.tiers[1:]:
            copied = _rehash_parents(tiers[-1], copied, parent_tier, self.layout)
            tiers.append(_overlay_copied_nodes(parent_tier, copied))
        return replace(self, tiers=tiers)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. Manifests are audit evidence, so they are never overwritten."""
        for index, tier in enumerate(self.tiers):
            tier.write.parquet(f"{path}/tier-{index}")
        metadata = [*asdict(self.layout).values(), len(self.tiers), self.subroot_tier]
        small_table(self.tiers[0].sparkSession, [metadata], _LAYOUT).write.parquet(
            f"{path}/layout"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by :meth:`save`."""
        fields, *settings, num_tiers, subroot_tier = spark.read.parquet(
            f"{path}/layout"
        ).first()
        tiers = [
            spark.read.parquet(f"{path}/tier-{index}") for index in range(num_tiers)
        ]
        return cls(Layout(tuple(fields), *settings), tiers, subroot_tier)

    def root(self) -> str | None:
        """Return the root hash that commits to the whole dataset, or None if the dataset is empty."""
        root_row = _block_roots(self.tiers[-1], self.layout).first()
        return root_row and root_row.digest

    def subroots(self) -> DataFrame:
        """Return each ``group`` with its ``subroot``. Compare these across manifests to find the groups that differ."""
        return self.tiers[self.subroot_tier].selectExpr(
            "below_tree AS group", "digest AS subroot"
        )

    def changes(self, docs: DataFrame) -> DataFrame:
        """Diff ``docs`` against the manifest, returning ``doc_id``, the expected ``leaf`` and the digest ``found``.

        ``leaf`` is null for an added row and ``found`` is null for a missing one. Identical rows are deduplicated.
        If several new rows share an id, the one with the smallest digest is returned.
        """
        expected = self.tiers[0].selectExpr("doc_id", "digest", "true AS listed")
        actual = docs.select(
            "doc_id", self.layout.leaf().alias("digest"), lit(False).alias("listed")
        )
        diff_flags = [every("listed").alias("gone"), every(~col("listed")).alias("new")]
        unmatched = materialize(
            expected.union(actual)
            .groupBy("doc_id", "digest")
            .agg(*diff_flags)
            .where("gone OR new")
        )
        removed = unmatched.where("gone").selectExpr(
            "doc_id AS listed_id", "digest AS leaf"
        )
        added = (
            unmatched.where("new").groupBy("doc_id").agg(F.min("digest").alias("found"))
        )
        joined = removed.join(added, expr("listed_id <=> doc_id"), "full")
        return joined.selectExpr("nvl(listed_id, doc_id) AS doc_id", "leaf", "found")

    def proofs(self) -> DataFrame:
        """Return each ``doc_id`` with its ``leaf``, ``subroot``, ``root`` and inclusion ``proof``.

        The proof has one step per level from the leaf up, holding the ``left`` and ``right`` sibling digests.
        """
        with_proofs = self._descend(self.tiers[0].withColumn("found", col("digest")))
        return with_proofs.selectExpr(
            "doc_id", "digest AS leaf", "subroot", "root", "proof"
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`proofs`, but also verify each manifest row against its current state in ``docs``.

        Each changed row gets a version of the tree in which only that row differs. ``copied`` holds that version's
        new nodes from the leaf up, and ``folded_root`` is its root. An unchanged row has the manifest's root and
        is ``verified``; a missing row has a null ``folded_root``. Use :meth:`changes` to find added rows.
        """
        changes = self.changes(docs).selectExpr(
            "doc_id", "leaf AS digest", "found", "true AS differs"
        )
        leaves = join_on(
            self.tiers[0], changes, ["doc_id", "digest"], "left", null_safe=["doc_id"]
        )
        versions = self._descend(
            leaves.withColumn("found", expr("IF(differs, found, digest)")).drop(
                "differs"
            )
        )
        return versions.selectExpr(
            "doc_id",
            "digest AS leaf",
            *_PROVEN.names,
            "IF(found = digest, root, try_element_at(copied, -1)) AS folded_root",
            "folded_root <=> root AS verified",
        )

    def _descend(self, leaves: DataFrame) -> DataFrame:
        """Propagate proofs from the top tier down to the ``leaves``."""
        parents = small_table(leaves.sparkSession, [], "tree string, block bigint")
        for index, tier in reversed(list(enumerate(self.tiers))[1:]):
            with_proofs = _attach_proofs(
                tier.withColumn("found", col("digest")), parents, self.layout
            )
            subroot_expr = (
                "digest AS subroot" if index == self.subroot_tier else "subroot"
            )
            parents = with_proofs.selectExpr(
                "below_tree AS tree", "below_block AS block", subroot_expr, "proof"
            )
        return _attach_proofs(leaves, parents, self.layout)
