"""Labelled data cached across the cluster as small matrix blocks for iterative algorithms."""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from matchframe.kernels import column_matrix, iter_chunks
from matchframe.ml.scaling import Scaler
from matchframe.runtime import session_setting, task_rows
from matchframe.schemas import LABELS

# Sized so that one model's intermediate results for a block fit in the CPU cache.
BLOCK_ROWS = 8192

# Above this many tasks, partial results are tree-aggregated on the cluster before being collected.
FAN_IN = 32

# Each block is a single record, so a byte limit is needed to stop Spark from batching hundreds at once.
_BATCH_BYTES = 4 << 20

# Approximate size of the pilot sample, as a fraction of the per-task row limit.
_PILOT_SHARE = 0.1

# Most features are small counts, so blocks store each column in the narrowest lossless type.
_INTEGER_TYPES = (np.int8, np.int16, np.int32)

Parts = Collection[int] | None
Sums = Iterable[tuple[int, np.ndarray]]
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Block(NamedTuple):
    """A chunk of dataset rows. ``values`` has shape (features, rows)."""

    part: np.ndarray
    label: np.ndarray
    values: np.ndarray


def _downcast(values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        lossless = (
            cast
            for cast in map(values.astype, _INTEGER_TYPES)
            if np.array_equal(cast, values)
        )
        return next(lossless, values)


def _serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, BLOCK_ROWS):
        keys = [chunk[name].to_numpy() for name in ("part", "label")]
        columns = list(
            map(
                _downcast,
                [*keys, *column_matrix(chunk.drop_columns(["part", "label"]))],
            )
        )
        types = "".join(column.dtype.char for column in columns)
        content = b"".join(columns)
        yield pa.record_batch({"types": [types], "content": [content]})


def _deserialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for types, content in zip(
            batch["types"].to_pylist(), batch["content"], strict=True
        ):
            data, offsets = content.as_buffer(), np.cumsum(
                [0, *[np.dtype(code).itemsize for code in types]]
            )
            n_rows = len(data) // offsets[-1]
            part, label, *values = (
                np.frombuffer(data, code, n_rows, n_rows * offsets[i])
                for i, code in enumerate(types)
            )
            yield Block(
                part.astype(np.int64),
                label.astype(np.int64),
                np.array(values, np.float64).reshape(-1, n_rows),
            )


def _sample_blocks(
    batches: Iterator[pa.RecordBatch], share: float, names: list[str]
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for block in _deserialise_blocks(batches):
        idx = np.flatnonzero(rng.random(len(block.label)) < share)
        yield pa.record_batch(
            [block.part[idx], block.label[idx], *block.values.take(idx, axis=1)],
            names=names,
        )


def _reduce_by_key(pairs: Sums, combine: Combine) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, vector in pairs:
        totals[key] = combine(totals[key], vector) if key in totals else vector
    return totals


def _to_batch(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    vectors = [vector.astype(np.float64).tobytes() for vector in totals.values()]
    return pa.record_batch(
        {
            "key": pa.array(list(totals), pa.int64()),
            "vector": pa.array(vectors, pa.binary()),
        }
    )


def _from_batches(batches: Iterable[pa.RecordBatch]) -> Sums:
    for batch in batches:
        yield from zip(
            batch["key"].to_pylist(),
            map(np.frombuffer, batch["vector"].to_pylist()),
            strict=True,
        )


def _aggregate_blocks(
    batches, measure: Callable[[Block], Sums], combine: Combine
) -> Iterator[pa.RecordBatch]:
    yield _to_batch(
        _reduce_by_key(
            (item for block in _deserialise_blocks(batches) for item in measure(block)),
            combine,
        )
    )


def _combine_partials(batches, combine: Combine) -> Iterator[pa.RecordBatch]:
    yield _to_batch(_reduce_by_key(_from_batches(batches), combine))


def _describe_parts(block: Block) -> Sums:
    """Yield a statistics vector for each part: label counts, then feature minima, then negated feature maxima."""
    for part in np.unique(block.part):
        mask = block.part == part
        values = block.values[:, mask]
        counts = np.bincount(block.label[mask], minlength=len(LABELS))
        yield int(part), np.concatenate(
            [counts, values.min(axis=1), -values.max(axis=1)]
        )


def _combine_descriptions(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    n_labels = len(LABELS)
    return np.concatenate(
        [
            first[:n_labels] + second[:n_labels],
            np.minimum(first[n_labels:], second[n_labels:]),
        ]
    )


class Dataset:
    """Cached rows with a ``label``, numeric features and an integer ``part``, such as a fold or a season.

    Any set of parts can be used for training or testing, and None selects all of them. This lets a single
    pass serve every fold and hyperparameter setting in a model search. Use it as a context manager to
    release the cache. Lost blocks are recomputed from ``rows``. If ``rows`` is the output of a shuffle, pass
    an upper bound on its partition count as ``tasks``, since looking it up would run the shuffle again.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        part: str = "0",
        tasks: int | None = None,
    ):
        self.spark = rows.sparkSession
        self.rows = rows.withColumn("part", expr(f"bigint({part})"))
        self.columns = tuple(columns)
        self._pilot, self._pilot_lock = None, Lock()
        numeric_df = self.rows.selectExpr(
            "part", "bigint(label) AS label", *[f"`{name}`" for name in columns]
        )
        self._tasks, cores = (
            tasks or numeric_df.rdd.getNumPartitions(),
            self.spark.sparkContext.defaultParallelism,
        )
        if self._tasks < cores:
            numeric_df = numeric_df.repartition(cores)
            self._tasks = cores
        self._blocks = numeric_df.mapInArrow(
            _serialise_blocks, "types string, content binary"
        ).persist()
        self._descriptions = self.total(_describe_parts, _combine_descriptions)

    def __enter__(self) -> "Dataset":
        return self

    def __exit__(self, *error) -> None:
        if self._pilot:
            self._pilot.__exit__(*error)
        self._blocks.unpersist()

    def pilot(self) -> "Dataset | None":
        """Return a small cached sample for warm-starting fits, or None if the dataset fits in a single task."""
        with self._pilot_lock:
            if not self._pilot and self.count() > task_rows(self.spark):
                fraction = _PILOT_SHARE * task_rows(self.spark) / self.count()
                names = ["part", "label", *self.columns]
                schema = ", ".join(
                    [
                        "part bigint, label bigint",
                        *[f"`{name}` double" for name in self.columns],
                    ]
                )
                sample = self._blocks.mapInArrow(
                    partial(_sample_blocks, share=fraction, names=names), schema
                )
                cores = self.spark.sparkContext.defaultParallelism
                self._pilot = Dataset(
                    sample.repartition(cores), self.columns, part="part", tasks=cores
                )
            return self._pilot

    def subset(self, parts: Parts) -> DataFrame:
        """Return the rows in the given parts."""
        return (
            self.rows if parts is None else self.rows.filter(col("part").isin(*parts))
        )

    @property
    def parts(self) -> list[int]:
        """Sorted ids of the non-empty parts."""
        return sorted(self._descriptions)

    def label_counts(self, parts: Parts = None) -> np.ndarray:
        """Return the row count per label in the given parts."""
        return self._describe(parts)[: len(LABELS)].astype(np.int64)

    def count(self, parts: Parts = None) -> int:
        """Return the number of rows in the given parts."""
        return int(self.label_counts(parts).sum())

    def require_rows(self, parts: Parts = None) -> None:
        """Raise ValueError if the given parts have no rows to train on."""
        if not self.count(parts):
            raise ValueError("There are no rows to train on.")

    def scaler(self, columns: Sequence[str], parts: Parts = None) -> Scaler:
        """Build a min-max scaler for the given columns and parts from cached statistics, without another pass."""
        minima, negated_maxima = np.split(
            np.nan_to_num(self._describe(parts)[len(LABELS) :], posinf=0.0), 2
        )
        indices = self.places(columns)
        return Scaler.between(columns, minima[indices], -negated_maxima[indices])

    def places(self, columns: Sequence[str]) -> list[int]:
        """Return the indices of the given features in ``Block.values``."""
        return [self.columns.index(name) for name in columns]

    def total(
        self, measure: Callable[[Block], Sums], combine: Combine = np.add
    ) -> dict[int, np.ndarray]:
        """Apply ``measure`` to every block in a single pass and reduce the resulting fixed-size vectors by key."""
        n_partitions = self._tasks
        schema = "key bigint, vector binary"
        partials = self._blocks.mapInArrow(
            partial(_aggregate_blocks, measure=measure, combine=combine), schema
        )
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            # Repartition by source partition id so that a retried task sends its results to the same reducer.
            shuffled = partials.withColumn("task", spark_partition_id()).repartition(
                n_partitions, "task"
            )
            partials = shuffled.mapInArrow(
                partial(_combine_partials, combine=combine), schema
            )
        with session_setting(
            self.spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
        ):
            return _reduce_by_key(
                _from_batches(partials.toArrow().to_batches()), combine
            )

    def _describe(self, parts: Parts) -> np.ndarray:
        stats = np.concatenate(
            [np.zeros(len(LABELS)), np.full(2 * len(self.columns), np.inf)]
        )
        for part, part_stats in self._descriptions.items():
            if parts is None or part in parts:
                stats = _combine_descriptions(stats, part_stats)
        return stats
