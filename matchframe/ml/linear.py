"""Multinomial logistic regression and a one-versus-one linear support-vector classifier."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from matchframe.functions.outcomes import argmax_label_sql
from matchframe.ml.classifier import Classifier, Fold, Model
from matchframe.ml.dataset import Block, Dataset, Parts, Sums
from matchframe.ml.newton import (
    FULL_PRECISION,
    Loss,
    Problem,
    View,
    design_matrices,
    minimise,
)
from matchframe.ml.scaling import Scaler, double_sql
from matchframe.schemas import LABELS, PROBABILITY_COLUMNS

LABEL_PAIRS = tuple(combinations(LABELS, 2))

# Under an L2 penalty the three labels' weights sum to zero. They are fitted in this orthonormal
# basis of that plane, which preserves the penalty and eliminates a third of the parameters.
_CONTRASTS = np.array([[1, 1], [-1, 1], [0, -2]]) / np.sqrt([2, 6])

# The hinge loss has no curvature, so it is approximated by progressively sharper smooth losses, given
# as (width, tolerance). All but the last only warm-start the next.
_HINGE_SMOOTHING = ((0.4, 1e-3), (0.12, 1e-3), (0.04, 1e-4), (0.015, 1e-6))

# Fits that are only scored on accuracy do not need full-precision probabilities.
_FOLD_TOLERANCE = 1e-5


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def _log_loss(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    logits = _CONTRASTS @ scores
    logits -= logits.max(axis=0)
    probabilities = np.exp(logits)
    exp_sums = probabilities.sum(axis=0)
    probabilities /= exp_sums
    gradients = _CONTRASTS.T @ probabilities - _CONTRASTS.T.take(labels, axis=1)
    curvatures = np.array(
        [probabilities[first] * probabilities[second] for first, second in LABEL_PAIRS]
    )
    return (
        np.log(exp_sums) - logits.take(labels * len(labels) + np.arange(len(labels))),
        gradients,
        curvatures,
    )


# The log loss has one curvature axis per label pair: their difference, weighted by the product of their probabilities.
_LOG_LOSS = Loss(
    _log_loss,
    np.array([_CONTRASTS[first] - _CONTRASTS[second] for first, second in LABEL_PAIRS]),
)


def _smooth_hinge(
    scores: np.ndarray, labels: np.ndarray, positive: int, width: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sign = np.where(labels == positive, 1.0, -1.0)
    margin_violation = (1 - sign * scores) / width
    softplus = np.logaddexp(0, margin_violation)
    sigmoid = np.exp(margin_violation - softplus)
    return width * softplus[0], -sign * sigmoid, sigmoid * (1 - sigmoid) / width


def _hinge_loss(positive: int, width: float) -> Loss:
    return Loss(
        partial(_smooth_hinge, positive=positive, width=width), axes=np.ones((1, 1))
    )


def _votes(margins: np.ndarray) -> np.ndarray:
    votes = np.zeros((len(LABELS), margins.shape[1]))
    for (first, second), margin in zip(LABEL_PAIRS, margins, strict=True):
        votes[first] += margin >= 0
        votes[second] += margin < 0
    return votes


@dataclass(frozen=True, eq=False)
class LinearModel(Model):
    """Three linear functions of the scaled predictors; the last column of ``coefficients`` holds the intercepts."""

    coefficients: np.ndarray

    def linear_sql(
        self, names: Sequence[str], values: Sequence[str] | None = None
    ) -> str:
        """Return SQL that adds the three functions as ``names``, computed from the unscaled predictors or ``values``.

        The functions are wrapped in a single-row generator to block predicate pushdown. Otherwise a later filter
        on the prediction is rewritten in terms of the predictors, and planning time doubles with each predictor.
        """
        values = values or [f"`{name}`" for name in self.scaler.columns]
        shifted = [
            f"({value} - {double_sql(low)})"
            for value, low in zip(values, self.scaler.low, strict=True)
        ]
        linear_exprs = []
        for *weights, intercept in self.coefficients:
            raw_weights = np.array(weights) / self.scaler.span
            terms = [
                f"{double_sql(weight)} * {value}"
                for weight, value in zip(raw_weights, shifted, strict=True)
            ]
            linear_exprs.append(" + ".join([double_sql(intercept), *terms]))
        return f"stack(1, {', '.join(linear_exprs)}) AS ({', '.join(names)})"


class LogisticModel(LinearModel):
    """Predicts outcome probabilities as the softmax of one linear function per label."""

    @classmethod
    def solved(cls, scaler: Scaler, problem: Problem) -> "LogisticModel":
        """Build a model from a solved problem, with one row of coefficients per label."""
        return cls(scaler, _CONTRASTS @ problem.coefficients)

    def scoring_sql(self, values: Sequence[str] | None = None) -> list[list[str]]:
        """Return the select lists that add the probabilities and prediction when applied in order."""
        logits = [f"_logit_{label}" for label in LABELS]
        exp_terms = [
            f"exp({logit} - greatest({', '.join(logits)}))" for logit in logits
        ]
        exp_sum = " + ".join(exp_terms)
        probs = [
            f"{term} / ({exp_sum}) AS {name}"
            for term, name in zip(exp_terms, PROBABILITY_COLUMNS, strict=True)
        ]
        return [
            ["*", self.linear_sql(logits, values)],
            [f"* EXCEPT ({', '.join(logits)})", *probs],
            ["*", f"{argmax_label_sql(*PROBABILITY_COLUMNS)} AS prediction"],
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        for select_list in self.scoring_sql():
            df = df.selectExpr(*select_list)
        return df


class SvmModel(LinearModel):
    """Predicts by majority vote over one decision function per label pair. Ties go to the lowest label."""

    def transform(self, df: DataFrame) -> DataFrame:
        margins = [f"_margin_{first}_{second}" for first, second in LABEL_PAIRS]
        pair_predictions = [
            f"IF(_margin_{first}_{second} >= 0, {first}, {second})"
            for first, second in LABEL_PAIRS
        ]
        votes = [
            " + ".join(
                f"int({prediction} = {label})" for prediction in pair_predictions
            )
            for label in LABELS
        ]
        margins_df = df.selectExpr("*", self.linear_sql(margins))
        return margins_df.selectExpr(
            f"* EXCEPT ({', '.join(margins)})",
            f"{argmax_label_sql(*votes)} AS prediction",
        )


class Score(NamedTuple):
    """Evaluation metrics for a model. ``summed_loss`` is the total log loss of a logistic model."""

    rows: int
    hits: int
    summed_loss: float

    @property
    def accuracy(self) -> float | None:
        """The fraction of correct predictions, or None if there are no rows."""
        return self.hits / self.rows if self.rows else None

    @property
    def log_loss(self) -> float | None:
        """The mean negative log probability of the true label, or None if there are no rows."""
        return self.summed_loss / self.rows if self.rows else None


def _score_block(
    block: Block, views: Sequence[View], models: Sequence[tuple[np.ndarray, bool]]
) -> Sums:
    for model_ids, design, labels in design_matrices(block, views):
        for model_id in model_ids:
            coefficients, use_voting = models[model_id]
            scores = (
                _votes(coefficients @ design) if use_voting else coefficients @ design
            )
            loss = -_log_softmax(scores)[labels, np.arange(len(labels))].sum()
            yield model_id, np.array(
                [len(labels), (scores.argmax(axis=0) == labels).sum(), loss]
            )


def score_models(
    data: Dataset, models: Sequence[LinearModel], test_parts: Sequence[Parts]
) -> list[Score]:
    """Evaluate each model on its corresponding parts of the dataset, all in a single pass."""
    views = [
        View.of(data, model.scaler, parts)
        for model, parts in zip(models, test_parts, strict=True)
    ]
    model_params = [
        (model.coefficients, isinstance(model, SvmModel)) for model in models
    ]
    sums = data.total(partial(_score_block, views=views, models=model_params))
    totals = [sums.get(model_id, (0, 0, 0.0)) for model_id in range(len(models))]
    return [
        Score(int(num_rows), int(num_correct), float(loss))
        for num_rows, num_correct, loss in totals
    ]


@dataclass(frozen=True)
class LogisticRegression(Classifier):
    """Minimises ``c`` times the summed log loss plus half the squared L2 norm of all three labels' weights.

    ``class_weight`` is ``none`` or ``balanced``, which gives each label the same total weight.
    """

    c: float = 1.0
    fit_intercept: bool = True
    class_weight: str = "none"

    def problem(
        self,
        data: Dataset,
        scaler: Scaler,
        parts: Parts = None,
        coef_init: np.ndarray | None = None,
    ) -> Problem:
        """Build the problem that :func:`matchframe.ml.newton.minimise` solves for these hyperparameters."""
        counts = data.label_counts(parts)
        weights = {
            "none": np.ones(len(LABELS)),
            "balanced": counts.sum() / (len(LABELS) * np.maximum(counts, 1)),
        }
        if coef_init is None:
            coef_init = np.zeros((_CONTRASTS.shape[1], len(scaler.columns) + 1))
        view = View.of(data, scaler, parts)
        return Problem(
            view,
            _LOG_LOSS,
            self.c * weights[self.class_weight],
            coef_init,
            self.fit_intercept,
        )

    def fit(
        self, data: Dataset, columns: Sequence[str], parts: Parts = None
    ) -> LogisticModel:
        return fit_logistic_models(data, [(self, data.scaler(columns, parts), parts)])[
            0
        ]

    def fold_hits(
        self, data: Dataset, columns: Sequence[str], folds: Sequence[Fold]
    ) -> list[int]:
        return [
            score.hits
            for score in logistic_fold_scores(data, [(self, columns)], folds)[0]
        ]


def fit_logistic_models(
    data: Dataset,
    specs: Sequence[tuple[LogisticRegression, Scaler, Parts]],
    tolerance: float = FULL_PRECISION,
) -> list[LogisticModel]:
    """Fit one model per (estimator, scaler, training parts) tuple, sharing every pass over the data."""
    problems = [
        replace(estimator.problem(data, scaler, parts), tolerance=tolerance)
        for estimator, scaler, parts in specs
    ]
    minimise(data, problems)
    return [
        LogisticModel.solved(scaler, problem)
        for (_, scaler, _), problem in zip(specs, problems, strict=True)
    ]


def logistic_fold_scores(
    data: Dataset,
    candidates: Sequence[tuple[LogisticRegression, Sequence[str]]],
    folds: Sequence[Fold],
) -> list[list[Score]]:
    """Cross-validate all (estimator, predictors) candidates together. The scaler is refitted for each fold."""
    specs = [
        (estimator, data.scaler(columns, fold.train), fold.train)
        for estimator, columns in candidates
        for fold in folds
    ]
    models = fit_logistic_models(data, specs, _FOLD_TOLERANCE)
    scores = score_models(data, models, [fold.test for fold in folds] * len(candidates))
    return [
        scores[start : start + len(folds)]
        for start in range(0, len(scores), len(folds))
    ]


@dataclass(frozen=True)
class LinearSvm(Classifier):
    """Minimises ``c`` times the summed hinge loss plus half the squared L2 norm of the weights, per label pair."""

    c: float = 0.02

    def fit(
        self, data: Dataset, columns: Sequence[str], parts: Parts = None
    ) -> SvmModel:
        return self._fit_each(data, columns, [parts])[0]

    def fold_hits(
        self, data: Dataset, columns: Sequence[str], folds: Sequence[Fold]
    ) -> list[int]:
        models = self._fit_each(data, columns, [fold.train for fold in folds])
        return [
            score.hits
            for score in score_models(data, models, [fold.test for fold in folds])
        ]

    def _fit_each(
        self, data: Dataset, columns: Sequence[str], train_parts: Sequence[Parts]
    ) -> list[SvmModel]:
        scalers = [data.scaler(columns, parts) for parts in train_parts]
        views = [
            View.of(data, scaler, parts)
            for scaler, parts in zip(scalers, train_parts, strict=True)
        ]
        pair_specs = [
            (view, pair[0], self.c * np.isin(LABELS, pair))
            for view in views
            for pair in LABEL_PAIRS
        ]
        solutions = np.zeros((len(pair_specs), 1, len(columns) + 1))
        for width, tolerance in _HINGE_SMOOTHING:
            problems = [
                Problem(
                    view,
                    _hinge_loss(positive, width),
                    weights,
                    coef_init,
                    tolerance=tolerance,
                )
                for (view, positive, weights), coef_init in zip(
                    pair_specs, solutions, strict=True
                )
            ]
            minimise(data, problems)
            solutions = np.array([problem.coefficients for problem in problems])
        model_solutions = solutions.reshape(len(scalers), len(LABEL_PAIRS), -1)
        return [
            SvmModel(scaler, coefficients)
            for scaler, coefficients in zip(scalers, model_solutions, strict=True)
        ]
