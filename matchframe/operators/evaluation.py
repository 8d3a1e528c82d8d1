"""Evaluate and compare models. Input tables have one row per prediction: ``model``, ``label`` and ``prediction``."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from matchframe.functions.outcomes import argmax_label_sql, outcome_label
from matchframe.schemas import LABELS

_METRIC_COLUMNS = ("precision", "recall", "f1")
_VOTE_COLUMNS = ("draw_votes", "away_votes", "home_votes")
_AGREEMENT_COLUMNS = ("shared", "agreed", "settled", "only_a_right", "only_b_right")

# Batches with more distinct models than this are split in half to bound the matrix size.
_MODELS_PER_BATCH = 1024


def settled_picks(predictions: DataFrame) -> DataFrame:
    """Keep rows whose label and prediction are both valid outcomes."""
    return predictions.filter(f"label IN {LABELS} AND prediction IN {LABELS}")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return each model's ``row_count`` for all nine label and prediction pairs, including zero counts."""

    def cell_sql(label: int, prediction: int) -> str:
        count_sql = f"count_if(label = {label} AND prediction = {prediction})"
        return f"struct({label}L AS label, {prediction}L AS prediction, {count_sql} AS row_count)"

    cells = expr(
        f"array({', '.join(cell_sql(label, prediction) for label, prediction in product(LABELS, LABELS))}) AS cells"
    )
    return (
        settled_picks(predictions)
        .groupBy("model")
        .agg(cells)
        .selectExpr("model", "inline(cells)")
    )


def classification_report(
    predictions: DataFrame, digits: int | None = None
) -> DataFrame:
    """Compute precision, recall, F1 and support per model and ``item``, optionally rounded to ``digits``.

    Items are the observed classes, ``accuracy``, ``macro avg`` and ``weighted avg``. Metrics with
    a zero denominator are reported as 0.
    """
    class_metrics = (
        confusion_matrix(predictions)
        .selectExpr("*", f"explode(array{LABELS}) AS class")
        .groupBy("model", "class")
        .agg(
            expr("sum(row_count) FILTER (WHERE label = class) AS support"),
            expr("sum(row_count) FILTER (WHERE prediction = class) AS picked"),
            expr(
                "sum(row_count) FILTER (WHERE label = class AND prediction = class) AS hits"
            ),
        )
        .filter("support + picked > 0")
        .selectExpr(
            "*",
            "nvl(try_divide(hits, picked), 0) AS precision",
            "nvl(try_divide(hits, support), 0) AS recall",
            "2 * hits / (picked + support) AS f1",
        )
    )

    def row_sql(item: str, template: str, support: str) -> str:
        metrics_sql = ", ".join(
            f"'{name}', {template.format(name)}" for name in _METRIC_COLUMNS
        )
        return f"named_struct('item', {item}, {metrics_sql}, 'support', {support})"

    summary_templates = {
        "accuracy": "sum(hits) / sum(support)",
        "macro avg": "avg({})",
        "weighted avg": "sum({} * support) / sum(support)",
    }
    summary_sql = ", ".join(
        row_sql(repr(item), template, "sum(support)")
        for item, template in summary_templates.items()
    )
    report_rows = expr(
        f"concat(collect_list({row_sql('string(class)', '{}', 'support')}), array({summary_sql})) AS lines"
    )
    report = (
        class_metrics.groupBy("model")
        .agg(report_rows)
        .selectExpr("model", "inline(lines)")
    )
    return (
        report
        if digits is None
        else report.withColumns(
            {name: F.round(name, digits) for name in _METRIC_COLUMNS}
        )
    )


def latest_picks(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid prediction per match and model, breaking ties by the lowest prediction."""
    latest = expr("max_by(prediction, struct(issued_at, -prediction)) AS prediction")
    return (
        forecasts.filter(f"prediction IN {LABELS}")
        .groupBy("match_id", "model")
        .agg(latest)
    )


def consensus_picks(forecasts: DataFrame) -> DataFrame:
    """Return each match's majority vote over the models' latest predictions, breaking ties by the lowest label."""
    votes = [
        expr(f"count_if(prediction = {label}) AS {name}")
        for label, name in zip(LABELS, _VOTE_COLUMNS, strict=True)
    ]
    vote_counts = (
        latest_picks(forecasts)
        .groupBy("match_id")
        .agg(expr("count(*) AS models"), *votes)
    )
    return vote_counts.selectExpr(
        "*", f"{argmax_label_sql(*_VOTE_COLUMNS)} AS prediction"
    )


def model_agreement(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """For each model pair, count shared matches, agreements and played matches where only one was correct.

    To avoid a self-join, each task builds indicator matrices with one row per match and one column
    per model. Multiplying these matrices gives the counts for all pairs.
    """
    # Predictions are deduplicated first, so each match's list has at most one element per model.
    predictions_agg = expr("collect_list(struct(model, prediction)) AS picks")
    by_match = latest_picks(forecasts).groupBy("match_id").agg(predictions_agg)
    ground_truth = matches.select(
        "match_id", outcome_label(col("winner")).alias("truth")
    )
    schema = "model_a string, model_b string, " + ", ".join(
        f"{name} bigint" for name in _AGREEMENT_COLUMNS
    )
    return (
        by_match.join(ground_truth, "match_id", "left")
        .selectExpr("picks", "nvl(truth, -1) AS truth")
        .mapInArrow(_agreement_counts, schema)
        .groupBy("model_a", "model_b")
        .agg(*[F.sum(name).alias(name) for name in _AGREEMENT_COLUMNS])
    )


def _agreement_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        predictions = batch["picks"].flatten()
        models = pc.unique(predictions.field("model")).sort()
        if len(models) > _MODELS_PER_BATCH and len(batch) > 1:
            yield from _agreement_counts(
                iter([batch[: len(batch) // 2], batch[len(batch) // 2 :]])
            )
            continue
        match_indices = np.repeat(np.arange(len(batch)), batch["picks"].value_lengths())
        y_pred = np.full((len(batch), len(models)), np.nan, dtype=np.float32)
        y_pred[match_indices, pc.index_in(predictions.field("model"), models)] = (
            predictions.field("prediction")
        )
        y_true = batch["truth"].to_numpy()[:, None]
        has_prediction = ~np.isnan(y_pred)
        correct = y_pred == y_true
        settled = has_prediction & (y_true >= 0)
        shared, only_a_correct = _count_cooccurrences(
            has_prediction, has_prediction
        ), _count_cooccurrences(correct, settled & ~correct)
        agreed = sum(
            _count_cooccurrences(y_pred == label, y_pred == label) for label in LABELS
        )
        a, b = np.nonzero(np.triu(shared, k=1))
        counts = [
            matrix[a, b]
            for matrix in (
                shared,
                agreed,
                _count_cooccurrences(settled, settled),
                only_a_correct,
                only_a_correct.T,
            )
        ]
        yield pa.record_batch(
            [models.take(a), models.take(b), *counts],
            names=["model_a", "model_b", *_AGREEMENT_COLUMNS],
        )


def _count_cooccurrences(mask_a: np.ndarray, mask_b: np.ndarray) -> np.ndarray:
    """Return a matrix where [a, b] counts matches flagged for model a in ``mask_a`` and model b in ``mask_b``."""
    return (mask_a.T.astype(np.float64) @ mask_b.astype(np.float64)).astype(np.int64)
