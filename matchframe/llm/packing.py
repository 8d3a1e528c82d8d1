"""Best-fit packing of tokenized documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. The corpus is packed globally rather than per shard:
the histogram of piece lengths determines the plan, and each piece's placement is derived from its rank.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    split,
    struct,
    xxhash64,
)

from matchframe.llm.batches import (
    binary_array,
    list_array,
    sizes_to_offsets,
    apply_text_kernel,
    concat_ranges,
    struct_array,
)
from matchframe.llm.best_fit import Placement, best_fit_decreasing
from matchframe.llm.tokenizer import ID_TYPE, Encoder, distribute_encoder
from matchframe.operators.ordering import OrderedGroups
from matchframe.runtime import materialize, materialize_with_metrics

SEQUENCE_TOKENS = 4096

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


def _chunk_texts(
    texts: pa.Array, encoder: Encoder, eos_id: int, capacity: int
) -> pa.Array:
    token_ids, token_counts = encoder.ids(texts)
    token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_id)
    token_counts = token_counts + 1
    piece_counts = (token_counts - 1) // capacity + 1
    row_indices = np.repeat(np.arange(len(texts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[row_indices] - piece_indices * capacity, capacity)
    id_bytes = binary_array(token_ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize)
    pieces = struct_array(
        piece=piece_indices.astype(np.int32),
        start=piece_indices * capacity,
        length=lengths,
        ids=id_bytes,
    )
    return list_array(row_indices, pieces, len(texts))


def chunk_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``, and
    its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS token,
    and duplicate rows each produce their own pieces. Other columns are dropped.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer)
    pieces = apply_text_kernel(
        lambda batch: _chunk_texts(batch["text"], get_encoder(), eos_id, capacity),
        _PIECES_SCHEMA,
    )
    return docs.select("doc_id", inline(pieces))


def _rank_within_length(
    pieces: DataFrame, length_counts: dict[int, int], capacity: int
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its length. A length with n rows is hashed into sqrt(n) buckets."""
    bucket_counts = ",".join(
        str(math.isqrt(length_counts.get(length, 1)))
        for length in range(1, capacity + 1)
    )
    num_buckets = element_at(
        split(lit(bucket_counts), ",").cast("array<int>"), col("length").cast("int")
    )
    bucketed = pieces.withColumn("lane", pmod(xxhash64("doc_id", "piece"), num_buckets))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_sizes = (
        bucketed.groupBy("length", "lane").count().withColumn("earlier", bucket_offset)
    )
    bucket_sizes, metrics = materialize_with_metrics(
        bucket_sizes, longest="nvl(max(count), 0)"
    )
    ordered_buckets = OrderedGroups.of(
        bucketed.join(bucket_sizes, ["length", "lane"]),
        ["length", "lane"],
        ["doc_id", "piece", "serial"],
        metrics["longest"],
    )
    return (
        ordered_buckets.numbered("place")
        .frame()
        .withColumn("rank", expr("earlier + place - 1"))
    )


def _locate(plan: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> pa.Array:
    """Look up each piece's sequence id and offset in ``plan``, which has one row per ``Placement`` field."""
    placements = Placement(*plan)
    item_offsets = sizes_to_offsets(placements.items)
    global_ranks = item_offsets[np.searchsorted(-placements.size, -lengths)] + ranks
    step = np.searchsorted(item_offsets, global_ranks, side="right") - 1
    bins, slots = np.divmod(global_ranks - item_offsets[step], placements.per_bin[step])
    return struct_array(
        sequence_id=placements.first_bin[step] + bins,
        offset=placements.offset[step] + slots * lengths,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, using best-fit decreasing.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ordered by a hash of
    ``doc_id`` and ``piece``, regardless of partitioning; only duplicates of both fall back to input order.
    A ``length`` that is null or outside 1 to ``capacity`` is rejected. Other columns pass through.
    """
    payload = struct(
        *[f"`{name}`" for name in pieces.drop("sequence_id", "offset").columns]
    ).alias("whole")
    length = coalesce(col("length").cast("bigint"), lit(0)).alias("length")
    staged = materialize(
        pieces.select(
            "doc_id",
            "piece",
            length,
            monotonically_increasing_id().alias("serial"),
            payload,
        )
    )
    length_counts = dict(staged.groupBy("length").count().take(capacity + 1))
    placements = np.array(
        list(best_fit_decreasing(length_counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = pieces.sparkSession.sparkContext.broadcast(placements.T)

    @arrow_udf("sequence_id bigint, offset bigint")
    def locate(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return _locate(plan.value, lengths.to_numpy(), ranks.to_numpy())

    packed = _rank_within_length(staged, length_counts, capacity).select(
        "whole", locate("length", "rank").alias("place")
    )
    return packed.select("whole.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, its ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        expr("parts.doc_id AS doc_ids"),
        expr("parts.offset AS offsets"),
    )
