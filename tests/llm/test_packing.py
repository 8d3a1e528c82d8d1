import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchframe.llm import queries
from matchframe.llm.best_fit import best_fit_decreasing
from matchframe.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from matchframe.llm.tokenizer import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, frame, generate_text, read_rows
from tests.support.compare import assert_same_rows


def reference_best_fit_lengths(sizes, capacity):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in bin_loads if load + size <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += size
        else:
            bin_loads.append(size)
    return sorted(bin_loads)


def get_packed_lengths(placements):
    """Return sorted sequence lengths, asserting that the (sequence_id, offset, length) placements are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def assert_best_fit(rows, capacity):
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert get_packed_lengths(placements) == reference_best_fit_lengths(
        [row.length for row in rows], capacity
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_batched_best_fit_matches_per_item_reference(case):
    capacity, sizes = case[0], case[1] * 3
    placements = [
        (
            step.first_bin + i // step.per_bin,
            step.offset + i % step.per_bin * step.size,
            step.size,
        )
        for step in best_fit_decreasing(Counter(sizes), capacity)
        for i in range(step.items)
    ]
    assert get_packed_lengths(placements) == reference_best_fit_lengths(sizes, capacity)


def test_packing_plan_size_is_bounded_regardless_of_item_count():
    counts = dict(
        enumerate(np.random.default_rng(1).integers(1, 10**12, 4096).tolist(), 1)
    )
    plan = list(best_fit_decreasing(counts, 4096))
    assert sum(step.items for step in plan) == sum(counts.values())
    assert len(plan) < 4 * 4096


def test_document_tokens_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 8000),
        "a " * 63,
        "a " * 64,
        *(generate_text(seed, seed) for seed in range(30)),
    ]
    packed_df = pack_pieces(
        chunk_documents(
            frame(spark, texts), tokenizer_path(queries.PACKING_TOKENIZER), 1, 64
        ),
        64,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    rows = sorted(packed_df.collect())
    token_ids_by_doc = defaultdict(list)
    for row in rows:
        assert row.start == 64 * row.piece == len(token_ids_by_doc[row.doc_id])
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert list(token_ids_by_doc.values()) == list(map(ids_of, texts))
    assert_best_fit(rows, 64)


def test_packing_skewed_lengths_and_ids_is_independent_of_partitioning(
    spark, limit_tasks
):
    pieces_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL ELSE id END AS doc_id",
        "0 AS piece",
        "IF(id % 3 < 2, 7, id % 50 + 1) AS length",
    )
    expected = pack_pieces(pieces_df.repartition(2), 50).toArrow()
    limit_tasks(100)
    actual_df = pack_pieces(pieces_df.repartition(7), 50)
    assert_same_rows(actual_df, expected)
    assert_best_fit(actual_df.collect(), 50)


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", f"bigint({length}) AS length"
            ),
            10,
        )


def test_packed_pieces_query_matches_reference(spark, medium_dir, ids_of):
    expected = []
    for document in read_rows(medium_dir):
        token_ids = np.array(ids_of(document["text"]), "<u4")
        for piece_idx, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            expected.append(
                (document["doc_id"], piece_idx, start, len(piece), zlib.crc32(piece))
            )
    rows = queries.packed_pieces(spark, medium_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert_best_fit(rows, 4096)
