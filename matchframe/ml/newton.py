"""Fit many regularised linear models in a few shared passes over a dataset.

Model selection fits hundreds of small models to the same rows. MLlib would fit them sequentially,
with about seventy passes each. With only a few dozen predictors the Hessian is cheap, so
Newton's method needs about six passes, and every pass updates all models at once.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from matchframe.ml.dataset import Block, Dataset, Parts, Sums
from matchframe.ml.scaling import Scaler
from matchframe.runtime import task_rows

MAX_PASSES = 1000
FULL_PRECISION = 1e-13

# Absolute tolerance: a fit converges once a Newton step is predicted to lower the objective by less than this.
_LAST_GAIN = 1e-4
# Added to the Hessian's diagonal to keep it invertible when an unpenalised intercept has no rows.
_RIDGE = 1e-9
# Minimum rows per label for a pilot sample to give a useful warm start. The pilot fit needs only a loose tolerance.
_LEAST_PILOT_ROWS = 200
_PILOT_TOLERANCE = 1e-3
# Minimum number of weight vectors that justifies precomputing predictor products, and the product buffer's size.
_LEAST_WEIGHTINGS = 9
_HELD_PRODUCTS = 1 << 19
# A step that lowers the objective by less than this fraction leaves the Hessian practically unchanged.
_SMALL_STEP = 1e-5


class Loss(NamedTuple):
    """A per-row loss on scores, whose curvature is a weighted sum over a few fixed ``axes``.

    ``measure`` takes scores (outputs x rows) and labels. It returns the per-row losses, gradients
    (outputs x rows) and non-negative curvatures (axes x rows). ``axes`` has shape axes x outputs.
    """

    measure: Callable[
        [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
    ]
    axes: np.ndarray


class View(NamedTuple):
    """The subset of a dataset's rows and scaled predictors used by one model."""

    parts: tuple[int, ...] | None
    places: tuple[int, ...]
    low: tuple[float, ...]
    span: tuple[float, ...]

    # Views are pickled for the executors; quoting the annotation keeps the Dataset class from being pickled too.
    @classmethod
    def of(cls, data: "Dataset", scaler: Scaler, parts: Parts) -> "View":
        """Create a view of the given parts, using the scaler's columns and ranges."""
        return cls(
            None if parts is None else tuple(parts),
            tuple(data.places(scaler.columns)),
            scaler.low,
            scaler.span,
        )

    def predictors(self) -> list[tuple[int, float, float]]:
        """Return the column index, minimum and range of each predictor."""
        return list(zip(self.places, self.low, self.span, strict=True))


def design_matrices(
    block: Block, views: Sequence[View]
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield each distinct view's indices in ``views``, scaled design matrix (ending in a row of ones) and labels."""
    indices_by_view: dict[View, list[int]] = {}
    for i, view in enumerate(views):
        indices_by_view.setdefault(view, []).append(i)
    for view, view_indices in indices_by_view.items():
        row_indices = (
            slice(None)
            if view.parts is None
            else np.flatnonzero(np.isin(block.part, view.parts))
        )
        labels = block.label[row_indices]
        design = np.ones((len(view.places) + 1, len(labels)))
        for scaled, (column_index, low, span) in zip(
            design[:-1], view.predictors(), strict=True
        ):
            np.subtract(block.values[column_index][row_indices], low, out=scaled)
            scaled /= span
        yield view_indices, design, labels


def _find_widest_views(views: Sequence[View]) -> dict[View, tuple[View, np.ndarray]]:
    """Map each view to the widest same-row view containing its scaled predictors, and their design matrix indices."""
    widest: dict[View, dict[tuple, int]] = {}
    view_mapping = {}
    for view in sorted(dict.fromkeys(views), key=lambda view: -len(view.places)):
        predictors = view.predictors()
        supersets = (
            wide
            for wide, index in widest.items()
            if wide.parts == view.parts and index.keys() >= set(predictors)
        )
        superset = next(supersets, view)
        if superset is view:
            widest[view] = {predictor: i for i, predictor in enumerate(predictors)}
        indices = (
            range(len(predictors))
            if superset is view
            else map(widest[superset].get, predictors)
        )
        view_mapping[view] = superset, np.array([*indices, len(superset.places)])
    return view_mapping


@dataclass
class Problem:
    """An optimisation problem: minimise the class-weighted total loss plus half the squared L2 norm of the weights.

    ``coefficients`` holds the initial values and is updated to the solution. It has one row per output, ending in
    the unpenalised intercept, which stays 0 unless ``fit_intercept`` is set. The fit converges once a step
    lowers the objective by less than the relative ``tolerance``.
    """

    view: View
    loss: Loss
    label_weights: np.ndarray
    coefficients: np.ndarray
    fit_intercept: bool = True
    tolerance: float = FULL_PRECISION
    hessian: np.ndarray | None = field(default=None, init=False)
    keeps_hessian: bool = field(default=False, init=False)
    _accepted: np.ndarray | None = field(default=None, init=False)
    _objective: float = field(default=np.inf, init=False)

    def advance(self, sums: np.ndarray, allow_hessian_reuse: bool = False) -> bool:
        """Take a Newton step or backtrack, given the loss, gradient and second moments. Return True on convergence.

        With ``allow_hessian_reuse``, a small step sets ``keeps_hessian``, so the next call needs no second moments.
        """
        coef, reuse_hessian, self.keeps_hessian = (
            self.coefficients,
            self.keeps_hessian,
            False,
        )
        penalty_mask = np.ones(coef.shape)
        penalty_mask[:, -1] = 0
        objective = sums[0] + (penalty_mask * coef**2).sum() / 2
        if not objective <= self._objective * (1 + 1e-12):
            self.coefficients = self._accepted + (coef - self._accepted) / 4
            return False
        self._accepted, self._objective = coef, objective
        gradient = sums[1 : 1 + coef.size] + (penalty_mask * coef).ravel()
        if not reuse_hessian:
            moments = sums[1 + coef.size :].reshape(
                len(self.loss.axes), coef.shape[1], -1
            )
            terms = (
                np.kron(np.outer(axis, axis), moment)
                for axis, moment in zip(self.loss.axes, moments, strict=True)
            )
            self.hessian = sum(terms) + np.diag(penalty_mask.ravel() + _RIDGE)
        trainable = np.flatnonzero(penalty_mask.ravel() + self.fit_intercept)
        step = np.zeros(coef.size)
        step[trainable] = solve_symmetric(
            self.hessian[np.ix_(trainable, trainable)], gradient[trainable]
        )
        self.coefficients = coef - step.reshape(coef.shape)
        decrease = gradient @ step
        self.keeps_hessian = (
            allow_hessian_reuse
            and not reuse_hessian
            and decrease < _SMALL_STEP * objective
        )
        return decrease < max(
            _LAST_GAIN * min(1.0, self.label_weights.max()), self.tolerance * objective
        )


def solve_symmetric(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a positive definite system, with diagonal jitter in case the penalty on collinear predictors rounds away."""
    return np.linalg.solve(matrix + np.diag(1e-13 * matrix.diagonal()), right)


def _second_moments(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted Gram matrix of the predictors for each row of ``weights``."""
    num_predictors, num_rows = design.shape
    moments = np.empty((len(weights), num_predictors, num_predictors))
    if len(weights) < _LEAST_WEIGHTINGS:
        for moment, sqrt_weights in zip(moments, np.sqrt(weights), strict=True):
            weighted_design = design * sqrt_weights
            moment[:] = weighted_design @ weighted_design.T
        return moments
    # Many models share these rows, so compute each pairwise product once and apply all weight vectors together.
    triu_rows, triu_cols = np.triu_indices(num_predictors)
    batch_size = max(_HELD_PRODUCTS // len(triu_rows), 1)
    products = np.empty((len(triu_rows), batch_size))
    sums = np.zeros((len(weights), len(triu_rows)))
    products_by_predictor = np.split(
        products, np.searchsorted(triu_rows, range(1, num_predictors))
    )
    for start in range(0, num_rows, batch_size):
        batch = design[:, start : start + batch_size]
        for i, buffer in enumerate(products_by_predictor):
            np.multiply(batch[i:], batch[i], out=buffer[:, : batch.shape[1]])
        sums += weights[:, start : start + batch_size] @ products[:, : batch.shape[1]].T
    moments[:, triu_rows, triu_cols] = moments[:, triu_cols, triu_rows] = sums
    return moments


def _slices(lengths: Sequence[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(lengths, initial=0))]


def _derivatives(
    block: Block,
    views: Sequence[View],
    points: Sequence[tuple],
    known: Collection[int] = (),
) -> Sums:
    """Yield each model's loss, gradient and per-axis second moments on the block, flattened into one vector.

    Moments are skipped for models in ``known``, whose Hessian is cached. A model whose predictors are a subset
    of another's shares that model's design matrix and matrix products.
    """
    view_mapping = _find_widest_views(views)
    for model_ids, design, labels in design_matrices(
        block, [view_mapping[view][0] for view in views]
    ):
        models, design_indices = [points[i] for i in model_ids], [
            view_mapping[views[i]][1] for i in model_ids
        ]
        output_slices = _slices([len(coefficients) for _, _, coefficients in models])
        axis_slices = _slices(
            [
                0 if model_id in known else len(points[model_id][0].axes)
                for model_id in model_ids
            ]
        )
        padded_coef = np.zeros((output_slices[-1].stop, len(design)))
        for i, (_, _, coefficients) in enumerate(models):
            padded_coef[output_slices[i], design_indices[i]] = coefficients
        scores = padded_coef @ design
        loss_cache = {}
        total_losses = []
        weighted_gradients = np.empty(scores.shape)
        weighted_curvatures = np.empty((axis_slices[-1].stop, len(labels)))
        for i, (loss, label_weights, _) in enumerate(models):
            # All candidates in a hyperparameter search start from the same coefficients, so cache the last evaluation.
            if (
                cache_key := (id(loss), padded_coef[output_slices[i]].tobytes())
            ) not in loss_cache:
                loss_cache = {cache_key: loss.measure(scores[output_slices[i]], labels)}
            (losses, score_gradients, curvatures), sample_weights = loss_cache[
                cache_key
            ], label_weights.take(labels)
            total_losses.append([losses @ sample_weights])
            np.multiply(
                score_gradients,
                sample_weights,
                out=weighted_gradients[output_slices[i]],
            )
            if model_ids[i] not in known:
                np.multiply(
                    curvatures, sample_weights, out=weighted_curvatures[axis_slices[i]]
                )
        gradients = weighted_gradients @ design.T
        moments = _second_moments(design, weighted_curvatures)
        for i, indices in enumerate(design_indices):
            gradient = gradients[output_slices[i], indices]
            curvature = moments[axis_slices[i], indices[:, None], indices]
            yield model_ids[i], np.concatenate(
                [total_losses[i], gradient.ravel(), curvature.ravel()]
            )


def minimise(data: Dataset, problems: Sequence[Problem]) -> None:
    """Solve all problems in place on the full data. On a large dataset, warm-start them from a fit on a sample."""
    uninitialised = [problem for problem in problems if not problem.coefficients.any()]
    if uninitialised and (sample := data.pilot()):
        eligible = [
            p
            for p in uninitialised
            if sample.label_counts(p.view.parts).min() >= _LEAST_PILOT_ROWS
        ]
        pilot_problems = [replace(p, tolerance=_PILOT_TOLERANCE) for p in eligible]
        for pilot in pilot_problems:
            pilot.label_weights = (
                pilot.label_weights
                * data.count(pilot.view.parts)
                / sample.count(pilot.view.parts)
            )
        _run_newton_steps(sample, pilot_problems)
        for problem, pilot in zip(eligible, pilot_problems, strict=True):
            problem.coefficients = pilot.coefficients
    _run_newton_steps(data, problems)


def _run_newton_steps(data: Dataset, problems: Sequence[Problem]) -> None:
    """Take Newton steps until every problem converges. Each pass updates all unconverged problems."""
    pending = [problem for problem in problems if data.count(problem.view.parts)]
    is_large = data.count() > task_rows(data.spark)
    for _ in range(MAX_PASSES):
        if not pending:
            return
        points = [
            (problem.loss, problem.label_weights, problem.coefficients)
            for problem in pending
        ]
        cached_hessian_ids = {
            i for i, problem in enumerate(pending) if problem.keeps_hessian
        }
        sums = data.total(
            partial(
                _derivatives,
                views=[p.view for p in pending],
                points=points,
                known=cached_hessian_ids,
            )
        )
        pending = [
            problem
            for i, problem in enumerate(pending)
            if not problem.advance(sums[i], is_large)
        ]
    raise ArithmeticError(f"{len(pending)} model fits did not converge.")
