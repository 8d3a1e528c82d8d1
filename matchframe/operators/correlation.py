"""Pearson correlations of many columns at once, each pair over the rows where both have a value."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr

from matchframe.kernels import column_matrix, iter_chunks
from matchframe.operators.distributions import unpivot_features, column_name_sql
from matchframe.runtime import materialize

# A chunk is copied several times while it is summarised, so this sets the memory of a task.
_CHUNK_ROWS = 16_384


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Summarise each chunk of rows in one row per pair of columns, by four matrix products."""
    for chunk in iter_chunks(batches, _CHUNK_ROWS):
        values = column_matrix(chunk)
        filled = ~np.isnan(values)
        present = filled.astype(np.float64)
        centre = np.nansum(values, axis=1) / np.maximum(filled.sum(axis=1), 1)
        centred = np.where(filled, values - centre[:, None], 0.0)
        # Cell [i, j] of these matrices describes column i on the rows where column j is filled too.
        rows = present @ present.T
        shift = centred @ present.T / np.maximum(rows, 1)
        cells = {
            "mean": centre[:, None] + shift,
            "spread": centred**2 @ present.T - rows * shift**2,
            "low": _compute_pairwise_extremes(values, filled, np.fmin),
            "high": _compute_pairwise_extremes(values, filled, np.fmax),
        }
        together = centred @ centred.T - rows * shift * shift.T
        a, b = np.triu_indices(len(values), k=1)
        names = np.array(chunk.column_names)
        unseen = rows[a, b] == 0
        summary = {
            "a": names[a],
            "b": names[b],
            "rows": rows[a, b].astype(np.int64),
            "together": together[a, b],
        }
        for name, matrix in cells.items():
            summary[f"a_{name}"] = pa.array(matrix[a, b], mask=unseen)
            summary[f"b_{name}"] = pa.array(matrix[b, a], mask=unseen)
        yield pa.record_batch(summary)


def _compute_pairwise_extremes(
    values: np.ndarray, filled: np.ndarray, pick: np.ufunc
) -> np.ndarray:
    """Cell [i, j]: the extreme of column i over the rows where column j is filled."""
    overall = pick.reduce(values, axis=1)
    extremes = np.repeat(overall[:, None], len(values), axis=1)
    holder = (values == overall[:, None]).argmax(axis=1)
    for i, j in np.argwhere(~filled[:, holder].T):
        extremes[i, j] = pick.reduce(values[i, filled[j]], initial=np.nan)
    return extremes


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``pairs`` and ``correlation`` for every ``feature_a`` and ``feature_b``, in name order.

    The correlation is null unless both columns vary. Hundreds of SQL aggregates would not fit
    generated code, so tasks reduce their rows to centred moments, which SQL then pools.
    """
    sides = ", ".join(
        f"{side}_{name} double"
        for name in ("mean", "spread", "low", "high")
        for side in "ab"
    )
    values = df.selectExpr(
        *[f"double(`{name}`) AS `{name}`" for name in sorted(columns)]
    )
    moments = materialize(
        values.mapInArrow(
            _compute_pairwise_moments,
            f"a string, b string, rows long, together double, {sides}",
        )
    )
    # Chunk means are measured from a common point first, so that pooling them cancels no digits.
    # There is one such point per pair of columns, however many rows there are.
    centres = moments.groupBy("a", "b").agg(
        *[avg(f"{side}_mean").alias(f"{side}_centre") for side in "ab"]
    )
    shifts = [f"{side}_mean - {side}_centre AS {side}_shift" for side in "ab"]
    shifted = moments.join(broadcast(centres), ["a", "b"]).selectExpr("*", *shifts)

    def pooled(within: str, x: str, y: str) -> str:
        between = (
            f"try_divide(sum(rows * {x}_shift) * sum(rows * {y}_shift), sum(rows))"
        )
        return f"(sum({within} + rows * {x}_shift * {y}_shift) - {between})"

    scale = (
        f"sqrt({pooled('a_spread', 'a', 'a')}) * sqrt({pooled('b_spread', 'b', 'b')})"
    )
    ratio = (
        f"greatest(-1D, least(1D, try_divide({pooled('together', 'a', 'b')}, {scale})))"
    )
    both_vary = "min(a_low) < max(a_high) AND min(b_low) < max(b_high)"
    return shifted.groupBy(
        col("a").alias("feature_a"), col("b").alias("feature_b")
    ).agg(
        expr("sum(rows) AS pairs"),
        expr(f"IF({both_vary}, {ratio}, NULL) AS correlation"),
    )


def correlations_sql(value: str, targets: Sequence[str]) -> str:
    """An aggregate for the array of a value's correlations with some targets, each null unless both vary."""

    def varies(one: str, other: str) -> str:
        paired = f"IF({other} IS NULL, NULL, {one})"
        return f"min({paired}) < max({paired})"

    def pearson(x: str, y: str) -> str:
        ratio = f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x})))"
        return f"IF({varies(x, y)} AND {varies(y, x)}, greatest(-1D, least(1D, {ratio})), NULL)"

    return f"array({', '.join(pearson(value, f'`{target}`') for target in targets)})"


def target_correlations(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """The ``correlation`` of each ``target`` with every ``feature`` and with itself, in one scan and in the JVM."""
    columns = list(dict.fromkeys([*features, *targets]))
    return (
        unpivot_features(df, columns, *[f"`{target}`" for target in targets])
        .groupBy("feature")
        .agg(expr(f"{correlations_sql('value', targets)} AS correlations"))
        .selectExpr(
            f"{column_name_sql('feature', columns)} AS feature",
            "posexplode(correlations) AS (target, correlation)",
        )
        .selectExpr(
            f"{column_name_sql('target', targets)} AS target", "feature", "correlation"
        )
        .filter(col("feature").isin(*features) | expr("feature = target"))
    )
