"""Large-table joins that shuffle data in a compressed columnar format.

Spark's shuffle is row-based, and rows of names and small numbers take about four times as much space as in Parquet.
Here, each task serializes the rows for each hash bucket into a small Parquet *payload*. Spark shuffles the payloads,
and each bucket is hash-joined in Arrow without sorting by key.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from matchframe.kernels import iter_chunks
from matchframe.runtime import task_rows

# Optional column on either join side: a hash that determines the row's bucket. Equal keys must have equal hashes.
ADDRESS = "_address"

_BUCKET_ROWS = 1 << 18
# With more buckets than this, payloads would hold too few rows to compress well.
_MOST_BUCKETS = 1024
_JOINED_TOGETHER = 1 << 17
_BATCH_ROWS = 1 << 14
_ARROW_JOINS = {
    "left": "left outer",
    "full": "left outer",
    "semi": "left semi",
    "anti": "left anti",
}
_PARCELS = "bucket int, is_row boolean, content binary"


class Lookup(NamedTuple):
    """Specification for one of several left joins against the same lookup table.

    ``names`` maps each lookup key to a left-side column, and each value column to its output name.
    ``wanted`` is a SQL predicate that filters the lookup table for this join.
    ``address`` is the left-side column that holds the bucket hash (ADDRESS) for this join.
    """

    names: Mapping[str, str]
    wanted: str = "true"
    address: str = ADDRESS


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Return the number of hash buckets for a table with the given row count."""
    return max(math.ceil(rows / _BUCKET_ROWS), spark.sparkContext.defaultParallelism)


def should_pack(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count exceeds the per-task limit but needs few enough buckets to compress well."""
    return rows > task_rows(spark) and bucket_count(spark, rows) <= _MOST_BUCKETS


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows, sink, compression="none", write_statistics=False, store_schema=False
    )
    payload = pa.BufferOutputStream()
    # Compress the whole file to exploit names repeated across columns and to shrink the footer too.
    with pa.CompressedOutputStream(payload, "zstd") as compressed:
        compressed.write(sink.getvalue())
    return payload.getvalue().to_pybytes()


def _deserialize_payloads(
    payloads: Iterable[pa.Buffer], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for payload in payloads:
        parquet_bytes = pa.input_stream(payload, compression="zstd").read()
        rows = pq.ParquetFile(pa.BufferReader(parquet_bytes)).read(use_threads=False)
        yield from rows.rename_columns(schema.names).cast(schema).to_batches()


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    buckets: int,
    is_row: bool,
    address: str = ADDRESS,
    joins: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into per-bucket payloads. Each of the ``joins`` has its own range of bucket IDs."""
    # Chunks are slightly larger than a bucket so that the output of a previous join fits in one chunk.
    for chunk in iter_chunks(batches, joins * _BUCKET_ROWS * 5 // 4):
        bucket_ids = (chunk[address].to_numpy() % (joins * buckets)).astype(np.int32)
        rows = chunk.drop_columns([address]).take(np.argsort(bucket_ids, kind="stable"))
        unique_ids, sizes = np.unique(bucket_ids, return_counts=True)
        payloads = [
            _serialize_rows(rows.slice(end - size, size))
            for end, size in zip(sizes.cumsum(), sizes, strict=True)
        ]
        yield pa.record_batch(
            {
                "bucket": unique_ids,
                "is_row": [is_row] * len(unique_ids),
                "content": payloads,
            }
        )


def _encode_join_keys(
    rows: pa.Table,
    build_table: pa.Table,
    keys: Sequence[str],
    null_safe: Collection[str],
) -> list[pa.Table]:
    """Dictionary-encode both sides' join keys, adding the row indices ``_row`` (left) and ``_partner`` (right)."""
    left = {"_row": np.arange(len(rows))}
    right = {"_partner": np.arange(len(build_table))}
    for key in keys:
        codes = (
            pa.concat_arrays(rows[key].chunks + build_table[key].chunks)
            .dictionary_encode()
            .indices
        )
        codes = codes.fill_null(-1) if key in null_safe else codes
        left[key], right[key] = codes[: len(rows)], codes[len(rows) :]
    return [pa.table(left), pa.table(right)]


def _join_bucket(
    batches: Iterator[pa.RecordBatch],
    schemas: Sequence[pa.Schema],
    keys: Sequence[str],
    how: str,
    null_safe: Collection[str],
) -> Iterator[pa.RecordBatch]:
    """Hash-join one bucket: buffer the build side, whose payloads must come first, then stream the probe side."""
    probe_schema, build_schema, output_schema = schemas
    records = chain.from_iterable(
        zip(batch["is_row"], batch["content"], strict=True) for batch in batches
    )
    payloads = ((flag.as_py(), content.as_buffer()) for flag, content in records)
    build_payloads, probe_payloads = [], []
    for is_probe, payload in payloads:
        if is_probe:
            probe_payloads = chain(
                [payload], (next_payload for _, next_payload in payloads)
            )
            break
        build_payloads.append(payload)
    build_table = pa.Table.from_batches(
        _deserialize_payloads(build_payloads, build_schema), build_schema
    ).combine_chunks()
    value_cols = build_table.select(output_schema.names[len(probe_schema) :]).columns
    unmatched_mask = np.full(len(build_table), how == "full")
    for chunk in iter_chunks(
        _deserialize_payloads(probe_payloads, probe_schema), _JOINED_TOGETHER
    ):
        rows = chunk.combine_chunks()
        left, right = _encode_join_keys(rows, build_table, keys, null_safe)
        index_pairs = left.join(
            right, list(keys), join_type=_ARROW_JOINS[how], use_threads=False
        ).sort_by("_row")
        for indices in index_pairs.to_batches(_BATCH_ROWS):
            matched_cols = [column.take(indices["_partner"]) for column in value_cols]
            yield from pa.table(
                [*rows.take(indices["_row"]).columns, *matched_cols],
                schema=output_schema,
            ).to_batches()
        if how == "full":
            unmatched_mask[index_pairs["_partner"].drop_null().to_numpy()] = False
    if unmatched_mask.any():
        null_cols = [
            pa.nulls(unmatched_mask.sum(), field.type) for field in probe_schema
        ]
        unmatched_rows = pa.table(
            [*null_cols, *[column.filter(unmatched_mask) for column in value_cols]],
            schema=output_schema,
        )
        yield from unmatched_rows.to_batches(_BATCH_ROWS)


def _join_and_pack(
    batches: Iterator[pa.RecordBatch], join: Callable, buckets: int, address: str
) -> Iterator[pa.RecordBatch]:
    """Join a bucket and pack the result for the next join. Forward later joins' payloads without deserializing."""
    deferred_batches = []

    def iter_current_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shifted_ids = batch["bucket"].to_numpy() - buckets
            deferred_batches.append(
                batch.set_column(0, "bucket", pa.array(shifted_ids)).filter(
                    shifted_ids >= 0
                )
            )
            yield batch.filter(shifted_ids < 0)

    yield from _pack_batches(join(iter_current_batches()), buckets, True, address)
    yield from deferred_batches


def _repartition_by_bucket(payloads: DataFrame, buckets: int) -> DataFrame:
    return payloads.repartitionById(
        buckets, payloads["bucket"] % buckets
    ).sortWithinPartitions("is_row")


def packed_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: Collection[str],
    count: int,
) -> DataFrame:
    """Run a ``left``, ``full``, ``semi`` or ``anti`` join of two tables with up to about ``count`` rows each.

    ``keys`` must have the same types on both sides, and their output values come from ``rows`` (the probe
    side). Only one bucket of ``table`` (the build side) has to fit in memory.
    """
    buckets = bucket_count(rows.sparkSession, count)

    def pack_side(df: DataFrame, is_row: bool) -> DataFrame:
        if ADDRESS not in df.columns:
            df = df.selectExpr(
                "*", f"xxhash64({', '.join(f'`{key}`' for key in keys)}) AS {ADDRESS}"
            )
        return df.mapInArrow(
            partial(_pack_batches, buckets=buckets, is_row=is_row), _PARCELS
        )

    probe_schema, build_schema = (
        df.drop(ADDRESS).schema.toNullable() for df in (rows, table)
    )
    output_schema = StructType(
        [
            *probe_schema,
            *[
                field
                for field in build_schema
                if field.name not in keys and how in ("left", "full")
            ],
        ]
    )
    schemas = [
        to_arrow_schema(schema)
        for schema in (probe_schema, build_schema, output_schema)
    ]
    join = partial(
        _join_bucket, schemas=schemas, keys=keys, how=how, null_safe=null_safe
    )
    return _repartition_by_bucket(
        pack_side(rows, True).union(pack_side(table, False)), buckets
    ).mapInArrow(join, output_schema)


def packed_lookups(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    lookups: Sequence[Lookup],
    null_safe: Collection[str],
    count: int,
) -> DataFrame:
    """Apply the equivalent of one left :func:`packed_join` per lookup.

    ``table`` is computed only once, and ``rows`` stay packed between joins. ``keys`` are column names
    in ``table``, which must have an ADDRESS column.
    """
    buckets = bucket_count(rows.sparkSession, count)
    num_joins = len(lookups)
    output_schema, lookup_schema = (
        rows.schema.toNullable(),
        table.select(*lookups[0].names).schema.toNullable(),
    )
    rows = rows.withColumns(
        {lookup.address: pmod(lookup.address, lit(buckets)) for lookup in lookups}
    )
    table = (
        table.selectExpr(
            "*",
            f"posexplode(array({', '.join(lookup.wanted for lookup in lookups)})) AS (_join, _wanted)",
        )
        .where("_wanted")
        .select(
            *lookup_schema.names,
            expr(f"_join * {buckets} + pmod({ADDRESS}, {buckets}) AS {ADDRESS}"),
        )
    )
    result = rows.mapInArrow(
        partial(
            _pack_batches, buckets=buckets, is_row=True, address=lookups[0].address
        ),
        _PARCELS,
    )
    result = table.mapInArrow(
        partial(_pack_batches, buckets=buckets, is_row=False, joins=num_joins), _PARCELS
    ).union(result)
    for lookup, next_lookup in zip(lookups, [*lookups[1:], None], strict=True):
        probe_schema = StructType(
            [field for field in output_schema if field.name != lookup.address]
        )
        build_schema = StructType(
            [
                StructField(lookup.names[field.name], field.dataType)
                for field in lookup_schema
            ]
        )
        join_keys, null_safe_keys = [lookup.names[key] for key in keys], [
            lookup.names[key] for key in keys if key in null_safe
        ]
        output_schema = StructType(
            [
                *probe_schema,
                *[field for field in build_schema if field.name not in join_keys],
            ]
        )
        schemas = [
            to_arrow_schema(schema)
            for schema in (probe_schema, build_schema, output_schema)
        ]
        join = partial(
            _join_bucket,
            schemas=schemas,
            keys=join_keys,
            how="left",
            null_safe=null_safe_keys,
        )
        if next_lookup:
            join = partial(
                _join_and_pack, join=join, buckets=buckets, address=next_lookup.address
            )
        result = _repartition_by_bucket(result, buckets).mapInArrow(
            join, _PARCELS if next_lookup else output_schema
        )
    return result
