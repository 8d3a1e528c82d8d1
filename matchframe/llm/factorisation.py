"""A binary factorisation machine classifier (Rendle, 2010), trained on Spark by iterative parameter mixing.

The model is a single matrix with one column per feature. The first row holds the linear weights, and the
remaining rows hold the latent factors whose dot products weight the pairwise feature interactions.
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from matchframe.kernels import column_matrix, iter_chunks
from matchframe.llm.batches import sizes_to_offsets, struct_array

FEATURES_TYPE = "array<struct<index: int, value: float>>"

_SHARD_ROWS = 2048
_STEP_ROWS = 32
_STEPS_PER_PASS = 128
_LEARNING_RATE = 0.1
# Initial AdaGrad accumulator value, so that a small first gradient on a rare feature gives a small update.
_INITIAL_SQUARES = 1.0
_INITIAL_SPREAD = 0.01
_RIDGE = 0.01


class SparseRows(NamedTuple):
    """Non-empty sparse rows: the row ``sizes``, and each feature's ``index`` and ``value`` in row-major order."""

    sizes: np.ndarray
    index: np.ndarray
    value: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ListArray) -> "SparseRows":
        """Build sparse rows from an Arrow column of FEATURES_TYPE."""
        return cls(
            column.value_lengths().to_numpy(),
            *(field.to_numpy() for field in column.flatten().flatten()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow column of FEATURES_TYPE."""
        entries = struct_array(
            index=self.index.astype(np.int32), value=self.value.astype(np.float32)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(self.sizes).astype(np.int32), entries
        )


def _forward(
    model: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass, returning row probabilities, per-feature terms and their per-row sums.

    Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
    """
    starts = sizes_to_offsets(rows.sizes)[:-1]
    terms = model.take(rows.index, axis=1) * rows.value
    sums = np.add.reduceat(terms, starts, axis=1)
    sum_of_squares = np.add.reduceat(np.square(terms[1:]).sum(axis=0), starts)
    logits = (
        sums[0]
        + (np.square(sums[1:], dtype=np.float64).sum(axis=0) - sum_of_squares) / 2
    )
    return (1 + np.tanh(logits / 2)) / 2, terms, sums


def predict(model: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the positive-class probability for each row."""
    return _forward(model, rows)[0]


def loss_gradient(
    model: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices present in ``rows`` and the summed log-loss gradient for those model columns."""
    probabilities, terms, sums = _forward(model, rows)
    gradients = np.repeat(sums, rows.sizes, axis=1) - terms
    gradients[0] = 1
    gradients *= np.repeat(probabilities - labels, rows.sizes) * rows.value
    active_features, inverse = np.unique(rows.index, return_inverse=True)
    return active_features, np.stack(
        [np.bincount(inverse, gradient) for gradient in gradients]
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Run mini-batch AdaGrad on one shard, cycling over it if it is small, and yield per-feature weight deltas."""
    model = shared.value.copy()
    accumulator = np.full_like(model, _INITIAL_SQUARES)
    for examples in islice(cycle(iter_chunks(batches, _STEP_ROWS)), _STEPS_PER_PASS):
        rows = SparseRows.from_arrow(examples["features"].combine_chunks())
        active_features, gradient = loss_gradient(
            model, rows, examples["label"].to_numpy()
        )
        gradient += _RIDGE * model[:, active_features]
        accumulator[:, active_features] += gradient**2
        model[:, active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(accumulator[:, active_features])
        )
    deltas = model - shared.value
    updated_features = np.flatnonzero(deltas.any(axis=0))
    yield pa.record_batch(
        [updated_features, *deltas.take(updated_features, axis=1)], ["feature", *names]
    )


def fit(
    examples: DataFrame, count: int, features: int, rank: int, passes: int
) -> np.ndarray:
    """Train on ``count`` materialised rows with ``features``, a ``label`` in [0, 1] and a random shard key ``lot``.

    Each pass trains on fixed-size shards in parallel and averages their weight deltas (McDonald, Hall and
    Mann, 2010). Rows are partitioned and sorted by ``lot``, so the result is independent of the cluster layout.
    """
    model = (
        np.random.default_rng(0)
        .normal(0, _INITIAL_SPREAD, (1 + rank, features))
        .astype(np.float32)
    )
    model[0] = 0
    num_shards = -(-count // _SHARD_ROWS)
    seen = np.zeros(features, bool)
    names = [f"row_{row}" for row in range(len(model))]
    schema = ", ".join(["feature bigint", *[f"{name} float" for name in names]])
    for _ in range(passes if count else 0):
        broadcast_model = examples.sparkSession.sparkContext.broadcast(model)
        deltas = (
            examples.repartitionById(
                num_shards, pmod("lot", lit(num_shards)).cast("int")
            )
            .sortWithinPartitions("lot")
            .mapInArrow(
                partial(_train_shard, shared=broadcast_model, names=names), schema
            )
            .groupBy("feature")
            .agg(*[F.sum(name).alias(name) for name in names])
            .toArrow()
        )
        broadcast_model.destroy()
        updated_features = deltas["feature"].to_numpy()
        model[:, updated_features] += column_matrix(deltas.select(names)) / num_shards
        seen[updated_features] = True
    # Zero out features not seen in training so that they do not affect predictions.
    return model * seen
