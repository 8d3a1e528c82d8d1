"""Solve for the ratings at which each team's expected total equals its observed total.

The input has one *term* per ``(season, node, other)``, in both directions, with a ``weight`` and the
observed value ``seen``. A prior adds one more term per node, against a virtual opponent rated 1.

Each iteration sums the terms per node and proposes an update. Plain fixed-point iteration needs
hundreds of iterations, since all ratings in a league can drift together. Anderson acceleration (Walker
and Ni, 2011) mixes recent proposals to minimise their combined residual, and needs about twenty.

Mixing weights and convergence are determined independently for each season. A season therefore takes the
same steps and gets the same ratings whether it is solved in one task or distributed across blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.kernels import dictionary_encode_names
from matchframe.operators.blocks import Blocks, Terms

RATINGS_SCHEMA = "season bigint, node string, rating double"

# Maximum relative error allowed in a rating.
TOLERANCE = 0.004

_ANDERSON_HISTORY_SIZE = 10
# Prevents nearly collinear steps from amplifying rounding errors.
_ANDERSON_REGULARIZATION = 1e-6
_MAX_ITERATIONS = 10_000
# With this damping factor, an unaccelerated step always lowers the cost.
_DAMPING = 0.8

_VALUE_COLUMNS = ("weight", "seen")

_Parts = tuple[np.ndarray, np.ndarray, np.ndarray]


def bradley_terry(weight: np.ndarray, own: np.ndarray, other: np.ndarray) -> _Parts:
    """Return the expected win count in ``weight`` matches, with its derivative and integral in the log rating."""
    expected = weight * own / (own + other)
    return expected, expected * other / (own + other), weight * np.log(own + other)


def poisson(weight: np.ndarray, own: np.ndarray, other: np.ndarray) -> _Parts:
    """Return the expected goal count at base rate ``weight``, with its identical derivative and integral."""
    expected = weight * own * other
    return expected, expected, expected


@dataclass(frozen=True)
class RatingModel:
    """A rating model defined by a term function (:func:`bradley_terry` or :func:`poisson`) and a prior weight."""

    term: Callable[[np.ndarray, np.ndarray, np.ndarray], _Parts]
    prior: float

    def review(
        self,
        log_ratings: np.ndarray,
        observed: np.ndarray,
        sums: np.ndarray,
        iteration: int,
    ) -> dict[str, np.ndarray]:
        """Compute each node's rating, error, cost and proposed update from its log rating and summed terms."""
        expected, slope, cost = sums
        prior_expected, prior_slope, prior_cost = self.term(
            self.prior, np.exp(log_ratings), 1.0
        )
        target = observed + self.term(self.prior, 1.0, 1.0)[0]
        residual = target - expected - prior_expected
        total_slope = slope + prior_slope
        step = _DAMPING * residual / (total_slope + np.abs(residual))
        return {
            "rating": np.exp(log_ratings),
            # The system is diagonally dominant by the prior's slope. The extra terms allow for rounding error.
            "error": np.abs(residual) / (prior_slope + 1e-5 + 1e-9 * observed),
            "cost": cost / 2 + prior_cost - target * log_ratings,
            f"proposal_{iteration}": log_ratings + step,
            f"step_{iteration}": step * np.sqrt(total_slope),
        }


class _NodeState(NamedTuple):
    """Per-node ``columns`` after an iteration. ``figures`` holds the max error, total cost and step inner products."""

    columns: dict[str, np.ndarray]
    figures: np.ndarray


@dataclass(frozen=True)
class _SolverIteration:
    """One iteration over any subset of a season's nodes, starting from earlier proposals weighted by ``shares``."""

    balance: RatingModel
    number: int
    shares: Mapping[int, float]
    kept: Sequence[int]

    def ratings(self, state: _NodeState | None, num_nodes: int) -> np.ndarray:
        return np.exp(self._mixed(state, num_nodes))

    def sums(self, terms: Terms, ratings: np.ndarray) -> np.ndarray:
        weight, observed = terms.values
        components = self.balance.term(
            weight, ratings[terms.node], ratings[terms.other]
        )
        components = (*components, observed) if self.number == 1 else components
        return np.array(
            [np.bincount(terms.node, values, len(ratings)) for values in components],
            np.float64,
        )

    def after(self, state: _NodeState | None, sums: np.ndarray) -> _NodeState:
        history_columns = [
            "seen",
            *[
                f"{prefix}_{iteration}"
                for iteration in self.kept
                for prefix in ("proposal", "step")
            ],
        ]
        columns = (
            {name: state.columns[name] for name in history_columns}
            if state
            else {"seen": sums[3]}
        )
        columns |= self.balance.review(
            self._mixed(state, sums.shape[1]), columns["seen"], sums[:3], self.number
        )
        inner_products = [
            columns[f"step_{self.number}"] @ columns[f"step_{iteration}"]
            for iteration in [*self.kept, self.number]
        ]
        return _NodeState(
            columns,
            np.array(
                [
                    columns.pop("error").max(initial=0),
                    columns.pop("cost").sum(),
                    *inner_products,
                ]
            ),
        )

    def _mixed(self, state: _NodeState | None, num_nodes: int) -> np.ndarray:
        """Return log ratings as a weighted combination of proposals, bounded to within 1 of the latest proposal."""
        if not state:
            return np.zeros(num_nodes)
        proposals = {
            iteration: state.columns[f"proposal_{iteration}"]
            for iteration in self.shares
        }
        latest = proposals[max(proposals)]
        return latest + np.tanh(
            sum(
                weight * (proposals[iteration] - latest)
                for iteration, weight in self.shares.items()
            )
        )


class _AndersonAccelerator:
    """Anderson acceleration for one season, with iteration history in ``kept`` and mixing weights in ``shares``."""

    def __init__(self):
        self.shares = {0: 1.0}
        self.kept = []
        self._overlaps = np.zeros((0, 0))
        self._cost = np.inf

    def is_balanced_after(
        self, iteration: int, block_metrics: Sequence[np.ndarray]
    ) -> bool:
        """Return True if converged; otherwise update the mixing weights from the blocks' costs and inner products."""
        max_error, (cost, *inner_products) = (
            np.max(block_metrics, axis=0)[0],
            np.sum(block_metrics, axis=0)[1:],
        )
        if max_error < TOLERANCE:
            return True
        if len(self.shares) > 1 and cost > self._cost + 1e-12 * abs(self._cost):
            # The accelerated step increased the cost, so restart from the last unaccelerated proposal.
            self.shares, self.kept, self._overlaps = (
                {self.kept[-1]: 1.0},
                [],
                np.zeros((0, 0)),
            )
            return False
        gram_matrix = np.pad(self._overlaps, (0, 1))
        gram_matrix[-1] = gram_matrix[:, -1] = inner_products
        self.kept, self._cost = [*self.kept, iteration][-_ANDERSON_HISTORY_SIZE:], cost
        self._overlaps = gram_matrix = gram_matrix[
            -_ANDERSON_HISTORY_SIZE:, -_ANDERSON_HISTORY_SIZE:
        ]
        weights = np.linalg.solve(
            gram_matrix + np.diag(_ANDERSON_REGULARIZATION * gram_matrix.diagonal()),
            np.ones(len(self.kept)),
        )
        self.shares = dict(
            zip(self.kept, (weights / weights.sum()).tolist(), strict=True)
        )
        return False


def solve_in_task(terms: pa.Table, model: RatingModel) -> pa.Table:
    """Solve for each node's ``rating`` in a single season whose terms fit in memory."""
    names, node, other = dictionary_encode_names(terms["node"], terms["other"])
    encoded_terms = Terms(
        node, other, np.array([terms[name].to_numpy() for name in _VALUE_COLUMNS])
    )
    state, accelerator = None, _AndersonAccelerator()
    for iteration in range(1, _MAX_ITERATIONS):
        step = _SolverIteration(model, iteration, accelerator.shares, accelerator.kept)
        state = step.after(
            state, step.sums(encoded_terms, step.ratings(state, len(names)))
        )
        if accelerator.is_balanced_after(iteration, [state.figures]):
            return pa.table(
                {
                    "season": terms["season"][: len(names)],
                    "node": names,
                    "rating": state.columns["rating"],
                }
            )
    raise ArithmeticError("The ratings did not converge.")


def solve_in_blocks(
    terms: DataFrame, num_partitions: int, seasons: Sequence[int], model: RatingModel
) -> DataFrame:
    """Solve for each node's ``rating`` in ``seasons`` of any size, collecting about a dozen metrics per block and iteration."""
    accelerators = {season: _AndersonAccelerator() for season in seasons}
    with Blocks(terms, num_partitions, _VALUE_COLUMNS) as blocks:
        for iteration in range(1, _MAX_ITERATIONS):
            steps = {
                season: _SolverIteration(
                    model, iteration, accelerator.shares, accelerator.kept
                )
                for season, accelerator in accelerators.items()
            }
            for season, block_metrics in blocks.run(
                steps, lambda state: state.figures
            ).items():
                if accelerators[season].is_balanced_after(iteration, block_metrics):
                    del accelerators[season]
            if not accelerators:
                return blocks.rows(_get_named_ratings, RATINGS_SCHEMA)
    raise ArithmeticError("The ratings did not converge.")


def _get_named_ratings(state: _NodeState, names: pa.Array) -> list[tuple[str, float]]:
    return list(zip(names.to_pylist(), state.columns["rating"].tolist(), strict=True))
