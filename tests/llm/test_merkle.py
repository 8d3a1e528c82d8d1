import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from matchframe.llm import hash_tree, merkle
from matchframe.llm.merkle import Layout, Manifest, compute_root_from_proof
from matchframe.llm.queries import audit_report
from tests.llm.plain_forms import (
    digest,
    plain_leaf,
    reference_manifest,
    reference_proof_path,
)
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support.plans import assert_distributed

# Sizes cover both sides of the fan-out and block boundaries. The last two keys would sort in reverse order in UTF-16.
GROUP_SIZES = {
    None: 9,
    "": 1,
    "aa": 513,
    "Z": 64,
    "é": 8,
    "b": 65,
    "c": 2,
    "Ａ": 1,
    "😀": 7,
}


def document(doc_id, text="Text", lang="aa", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def table(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(3)


def collect_proofs(proofs_df):
    return sorted(
        ((*row[:4], list(map(tuple, row.proof))) for row in proofs_df.collect()),
        key=repr,
    )


@pytest.fixture(scope="module")
def rows():
    langs = [lang for lang, size in GROUP_SIZES.items() for _ in range(size)]
    return [
        document(i * 7919 % 1009 - 500, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)], lang)
        for i, lang in enumerate(langs)
    ]


def test_replace_leaf_copies_only_path_to_root():
    leaves = [digest(str(i)) for i in range(27)]
    original_tree = hash_tree.build(leaves, 3, 3)
    copied_path = hash_tree.replace_leaf(original_tree, (1, 0, 2), digest("new"))
    assert (len(copied_path), original_tree) == (4, hash_tree.build(leaves, 3, 3))
    assert copied_path[-1] == hash_tree.build(
        [*leaves[:11], digest("new"), *leaves[12:]], 3, 3
    )
    assert [
        new is old
        for new, old in zip(
            copied_path[-1].children, original_tree.children, strict=True
        )
    ] == [True, False, True]
    assert copied_path[2].children[1] is original_tree.children[1].children[1]


@pytest.mark.parametrize("fan_out, block_levels", [(8, 4), (8, 1), (2, 3)])
def test_proofs_match_reference_across_block_layouts(
    spark, rows, configure, fan_out, block_levels
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_rows = [
        *rows,
        rows[0],
        document(rows[0]["doc_id"], "other", None),
        document(None, None, None, None),
    ]
    manifest = Manifest.build(
        table(spark, input_rows), Layout(fan_out=fan_out, block_levels=block_levels)
    )
    expected = reference_manifest(input_rows, fan_out)
    assert collect_proofs(manifest.proofs()) == sorted(expected, key=repr)
    assert manifest.root() == expected[0][3]
    assert (
        manifest.proofs()
        .filter(compute_root_from_proof(col("leaf"), col("proof")) != col("root"))
        .isEmpty()
    )


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, rows, tmp_path):
    Manifest.build(table(spark, rows), Layout(block_levels=2)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    edits = [{"text": "edited"}, {}, {"lang": "xx"}, {}, {"source": None}]
    current_by_id = {
        row["doc_id"]: row | edits[i % 5] for i, row in enumerate(rows[1:])
    }
    docs_df = table(spark, [*current_by_id.values(), document(9999)])

    audit_df = manifest.audit(docs_df)
    assert_distributed(audit_df)
    assert collect_proofs(audit_df) == sorted(reference_manifest(rows), key=repr)
    for row in audit_df.collect():
        path = (
            reference_proof_path(plain_leaf(current_by_id[row.doc_id]), row.proof)
            if row.doc_id in current_by_id
            else [None]
        )
        assert (row.folded_root, row.verified) == (path[-1], path[0] == row.leaf)
        assert row.copied == ([] if path[0] in (row.leaf, None) else path)
    unmatched_rows = (
        manifest.changes(docs_df).filter("leaf IS NULL OR found IS NULL").collect()
    )
    assert {(row.doc_id, row.found is None) for row in unmatched_rows} == {
        (rows[0]["doc_id"], True),
        (9999, False),
    }
    assert {row.group for row in manifest.subroots().collect()} == set(GROUP_SIZES)
    with pytest.raises(Exception, match="already exists"):
        manifest.save(str(tmp_path))


def test_root_equals_leaf_hash_for_single_long_row(spark):
    row = document(1, "Long " * 2_000_000)
    changed_row = row | {"text": row["text"][:-1] + "!"}
    (result,) = audit_report(table(spark, [row]), table(spark, [changed_row])).collect()
    assert result == (
        1,
        *[plain_leaf(row)] * 3,
        digest(""),
        plain_leaf(changed_row),
        False,
    )


def test_handles_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        document(1),
        document(1),
        document(1, "Other"),
        document(None),
        document(None, "Other"),
    ]
    colliding_columns = {
        name: lit("extra")
        for name in (
            "tree",
            "block",
            "digest",
            "leaf",
            "root",
            "found",
            "size",
            "proof",
        )
    }
    docs_df = table(spark, rows).withColumns(colliding_columns)
    audit_rows = audit_report(
        docs_df, docs_df.replace("Other", "other", "text")
    ).collect()
    assert sorted((row.leaf, row.verified) for row in audit_rows) == sorted(
        (plain_leaf(row), row["text"] == "Text") for row in rows
    )
    empty_manifest = Manifest.build(docs_df.limit(0))
    assert (empty_manifest.root(), empty_manifest.audit(docs_df).collect()) == (
        None,
        [],
    )


def test_revision_matches_full_rebuild_and_preserves_original(spark, rows):
    original = Manifest.build(table(spark, rows), Layout(block_levels=2))
    updated_rows = [
        row | {"source": "edited"} if i % 97 == 0 or row["lang"] == "" else row
        for i, row in enumerate(rows)
    ]
    edits = [row for row in updated_rows if row["source"] == "edited"]
    revised = original.revised(
        table(spark, [*edits, edits[0]]).withColumn("new", lit("extra"))
    )
    assert collect_proofs(revised.proofs()) == sorted(
        reference_manifest(updated_rows), key=repr
    )
    reverted = revised.revised(table(spark, rows))
    assert reverted.root() == original.root() == reference_manifest(rows)[0][3]


def test_revision_copies_one_node_per_tier_and_rejects_invalid_edits(
    spark, monkeypatch
):
    rows = [*map(document, range(20)), document(0, "Other")]
    manifest = Manifest.build(table(spark, rows), Layout(block_levels=1))
    materialized_dfs = []
    original_materialize = merkle.materialize
    monkeypatch.setattr(
        merkle,
        "materialize",
        lambda nodes_df: materialized_dfs.append(original_materialize(nodes_df))
        or materialized_dfs[-1],
    )
    manifest.revised(table(spark, [document(7, None)]))
    assert [nodes_df.count() for nodes_df in materialized_dfs] == [1, 1]
    assert manifest.revised(table(spark, rows).limit(0)).root() == manifest.root()
    invalid_edits = [
        document(99),
        document(5, lang="xx"),
        document(0),
        document(6, "One"),
        document(6, "Two"),
    ]
    with pytest.raises(ValueError, match="4 edits"):
        manifest.revised(table(spark, [*invalid_edits, document(8)]))
