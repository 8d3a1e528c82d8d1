import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from matchframe.llm import queries
from matchframe.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_components,
    simhash_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    generate_text,
    read_rows,
    words_of,
)


def plain_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_fingerprints_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c " * 40_000, generate_text(1, 500)]
    rows = collect_sorted_by_id(
        frame(spark, texts).select("doc_id", fingerprint().alias("value"))
    )
    assert [row.value % 2**64 for row in rows] == list(map(plain_fingerprint, texts))


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    assert (
        len(
            set(
                frame(spark, ["Just\tTWO"])
                .select(fingerprint(), xxhash64(lit("just two")))
                .first()
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "max_distance, segment_bits, cell_size",
    [(3, 2, 512), (3, 2, 12), (3, 8, 20), (5, 16, 100)],
)
def test_grid_join_components_match_brute_force(
    spark, max_distance, segment_bits, cell_size
):
    rng = random.Random(2)
    values = {0, 7, 2**64 - 1, 2**63}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
            values.add(value)
    # These fingerprints have exactly one set bit per bit pair, so every grid assigns them to the same cell.
    for _ in range(40):
        values.add(
            0x5555555555555555
            ^ sum(3 << 2 * pair for pair in rng.sample(range(12), rng.randint(1, 3)))
        )
    values = sorted(values)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    components = dict(
        fingerprint_components(
            fingerprints_df, max_distance, segment_bits, cell_size
        ).collect()
    )
    labels = [components.get(value, value) for value in signed_values]
    assert [labels.index(label) for label in labels] == reference_connected_components(
        values, max_distance
    )


def test_corpus_duplicate_groups_match_brute_force(spark, medium_dir):
    documents = sorted(read_rows(medium_dir), key=lambda row: row["doc_id"])
    fingerprints = [plain_fingerprint(row["text"]) for row in documents]
    expected = [
        (row["doc_id"], f"{value:016x}", documents[root_index]["doc_id"])
        for row, value, root_index in zip(
            documents,
            fingerprints,
            reference_connected_components(fingerprints),
            strict=True,
        )
    ]
    assert (
        collect_sorted_by_id(queries.simhash_duplicates(spark, medium_dir)) == expected
    )


def test_groups_exceeding_task_limit_stay_connected(spark, limit_tasks):
    limit_tasks(40)
    texts = [generate_text(1, 300)] * 100 + [
        f"{generate_text(2, 600)} {i}" for i in range(100)
    ]
    texts += [generate_text(seed, 9) for seed in range(50)]
    groups = collect_sorted_by_id(simhash_groups(frame(spark, texts)))
    assert [row.component_id for row in groups] == reference_connected_components(
        [row.fingerprint % 2**64 for row in groups]
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third, fourth = (generate_text(seed, 80) for seed in range(4))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (9, first.upper()),
        (5, second),
        (None, third),
        (None, third),
    ]
    rows += [(8, None), (7, ""), (3, fourth), (3, fourth + " ")]
    deduplicated = drop_near_duplicates(
        frame(spark, rows).withColumn("keeper", lit("mine"))
    ).collect()
    assert sorted(
        (row.text.strip(), row.doc_id, row.keeper) for row in deduplicated
    ) == sorted(
        (text, doc_id, "mine")
        for doc_id, text in [
            (5, first),
            (5, second),
            (None, third),
            (7, ""),
            (3, fourth),
        ]
    )
