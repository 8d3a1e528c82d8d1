"""Minimum covariance determinant (MCD) estimation for nested groups of any size, using only DataFrame operations.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999), initialised at each group's medians. A concentration
step (C-step) refits the estimate on the fraction of a group closest to the current estimate. Each step is
one pass over the points, which are pre-aggregated into narrow distance buckets before the shuffle, so a
group's points are never sorted or collected, regardless of its size.

Each estimate is regularised (Boudt et al., 2020) by pooling it with the parent group's estimate, which acts
as a prior worth a fixed number of points. The weight of a group's own data therefore grows smoothly with
its size. Groups at all levels run their C-steps in the same passes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, least, lit

from matchframe.operators.skew import HotKeys
from matchframe.runtime import (
    drop_scratch_tables,
    materialize,
    materialize_with_metrics,
)

# Log-scale buckets of squared distance, each about 3% wide.
_DISTANCE_BUCKET_SQL = "floor(32 * ln(squared + 1e-9))"
# The final, reweighted estimate uses all points within this distance quantile of the raw MCD estimate.
_REWEIGHTED_SHARE = 0.975
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# A group's position in the hierarchy and its variance floors. These stay constant across iterations.
_GROUP_CONTEXT_COLUMNS = ["level", "group", "parent", "floors"]


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the power series of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    terms = range(int(value) + 100) if value > 0 else ()
    return math.fsum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_squared_cdf` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def with_squared_distance(points: DataFrame, dimensions: int) -> DataFrame:
    """Add the ``squared`` Mahalanobis distance of the array ``x``, given an estimate's ``centre`` and ``precision``."""
    # Inlining the offsets in every term makes the generated method too large for the JVM to compile.
    offsets = {f"_offset{i}": expr(f"x[{i}] - centre[{i}]") for i in range(dimensions)}
    terms = [
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * _offset{i} * _offset{j}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return (
        points.withColumns(offsets)
        .withColumn("squared", F.abs(expr(" + ".join(terms))))
        .drop(*offsets)
    )


def _array_sql(items: Sequence[str]) -> str:
    return f"array({', '.join(items)})"


@dataclass(frozen=True)
class NestedMcd:
    """MCD estimator for points with ``dimensions`` coordinates, robust to an outlier fraction of up to ``1 - support``.

    The parent group's estimate is weighted as ``prior_points`` points. A group has converged once a C-step
    reduces its log-determinant by less than ``tolerance``.
    """

    dimensions: int
    support: float = 0.75
    prior_points: float = 30.0
    tolerance: float = 0.05

    def fit(
        self, points: DataFrame, num_levels: int, hot_keys: HotKeys = HotKeys()
    ) -> DataFrame:
        """Return a materialized table of each innermost ``group`` with its ``centre`` and row-major ``precision``.

        Each point has coordinates ``x``, their ``resolution``, and a ``groups`` array of ``num_levels`` keys,
        outermost first. Variances are floored at the mean squared resolution, since identical counts would
        otherwise give zero variance. Groups in ``hot_keys`` are spread across tasks by the ``serial`` column.
        """
        members = points.selectExpr("*", "posexplode(groups) AS (level, group)")
        raw_estimates = self._concentrated(members, hot_keys)
        threshold = chi_squared_quantile(_REWEIGHTED_SHARE, self.dimensions)
        # explode() stops the optimiser from inlining the distance expression into the filter.
        is_inlier = explode(array(col("squared") <= threshold)).alias("inside")
        inliers = (
            self._measured(members, raw_estimates, hot_keys)
            .select("group", "x", is_inlier)
            .filter("inside")
        )
        unpooled = self._summed(inliers, "group").selectExpr(
            "group", self._own(_REWEIGHTED_SHARE)
        )
        reweighted = materialize(
            raw_estimates.select(*_GROUP_CONTEXT_COLUMNS).join(
                unpooled, "group", "left"
            )
        )
        pooled = None
        for level in range(num_levels):
            pooled = self._pooled(
                reweighted.filter(col("level") == level), pooled, hot_keys
            )
        return materialize(
            self._inverted(pooled).select("group", "centre", "precision")
        )

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return list(product(range(self.dimensions), repeat=2))

    @property
    def _moments(self) -> dict[str, str]:
        products = {f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in self._cells if i <= j}
        return {
            "n": "1D",
            **{f"m{i}": f"x[{i}]" for i in range(self.dimensions)},
            **products,
        }

    def _starts(self, members: DataFrame) -> DataFrame:
        """Compute variance ``floors`` and a quartile-based initial estimate (``own``) for the groups at every level."""
        axes = range(self.dimensions)
        # Round to limit the number of distinct values the exact percentile has to track.
        quartiles = [
            f"percentile(floor(1024 * x[{i}]) / 1024, array(0.25, 0.5, 0.75)) AS q{i}"
            for i in axes
        ]
        floors_sql = (
            f"{_array_sql([f'avg(pow(resolution[{i}], 2))' for i in axes])} AS floors"
        )
        covariance = [
            f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0D"
            for i, j in self._cells
        ]
        estimate_sql = f"struct(n, {_array_sql([f'q{i}[1]' for i in axes])} AS centre, {_array_sql(covariance)} AS covariance) AS own"
        return (
            members.groupBy("level", "group", expr("get(groups, level - 1) AS parent"))
            .agg(*map(expr, ["double(count(*)) AS n", floors_sql, *quartiles]))
            .selectExpr(*_GROUP_CONTEXT_COLUMNS, estimate_sql)
        )

    def _own(self, share: float) -> str:
        """Build SQL for the unpooled estimate (``own``) from the summed moments of a group's most central ``share``."""
        # Trimming a normal distribution reduces its variance by a known factor, so correct for it.
        consistency = share / chi_squared_cdf(
            chi_squared_quantile(share, self.dimensions), self.dimensions + 2
        )
        covariance = [
            f"{consistency}D * (m{min(i, j)}_{max(i, j)} / n - m{i} / n * m{j} / n)"
            for i, j in self._cells
        ]
        centre = _array_sql([f"m{i} / n" for i in range(self.dimensions)])
        return f"struct(n, {centre} AS centre, {_array_sql(covariance)} AS covariance) AS own"

    def _pooled(
        self, groups: DataFrame, parents: DataFrame | None, hot_keys: HotKeys
    ) -> DataFrame:
        """Pool each group's nullable ``own`` estimate with its parent's estimate, if there is one."""
        prior = f"struct({self.prior_points}D AS n, centre, covariance) AS prior"
        if parents is not None:
            groups = hot_keys.left_join(
                groups,
                parents.selectExpr("group AS parent", prior),
                ["parent"],
                deal_by="group",
            )
        prior_col = lit(None) if parents is None else col("prior")
        coalesced = {
            "own": coalesce("own", prior_col),
            "prior": coalesce(prior_col, col("own").withField("n", lit(0.0))),
        }
        total_count = "(own.n + prior.n)"
        row = f"int(at DIV {self.dimensions})"
        column = f"at % {self.dimensions}"
        weight = f"(own.n / {total_count})"
        between_cov = f"(own.centre[{row}] - prior.centre[{row}]) * (own.centre[{column}] - prior.centre[{column}])"
        pooled_cov = f"({weight} * cell + (1 - {weight}) * (prior.covariance[at] + {weight} * {between_cov}))"
        # Inflate the diagonal slightly so the matrix stays invertible with fewer points than dimensions.
        entry = f"IF({row} = {column}, greatest({pooled_cov} * (1 + 1 / {total_count}), floors[{row}]), {pooled_cov})"
        return groups.withColumns(coalesced).selectExpr(
            "* EXCEPT (own, prior)",
            f"zip_with(own.centre, prior.centre, (one, other) -> other + {weight} * (one - other)) AS centre",
            f"transform(own.covariance, (cell, at) -> {entry}) AS covariance",
        )

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        """Add the inverse (``precision``) and log-determinant (``log_det``) of each ``covariance`` matrix."""
        size = self.dimensions
        row = f"int(at DIV {size})"
        column = f"at % {size}"
        # Applying the sweep operator to every pivot gives the negated inverse; the pivots' product is the determinant.
        pivot = f"done.cells[k * {size + 1}]"
        sweep_sql = f"""
            aggregate(sequence(0, {size - 1}), named_struct('cells', covariance, 'log_det', 0D),
                (done, k) -> named_struct(
                    'cells', transform(done.cells, (cell, at) -> CASE
                        WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                        WHEN {row} = k OR {column} = k THEN cell / {pivot}
                        ELSE cell - done.cells[{row} * {size} + k] * done.cells[k * {size} + {column}] / {pivot} END),
                    'log_det', done.log_det + ln({pivot})))"""
        inverted = estimates.selectExpr("*", f"inline(array({sweep_sql}))")
        return inverted.selectExpr(
            "* EXCEPT (cells)", "transform(cells, cell -> -cell) AS precision"
        )

    def _measured(
        self, members: DataFrame, estimates: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        joined = hot_keys.left_join(
            members,
            estimates.select("group", "centre", "precision"),
            ["group"],
            deal_by="serial",
        )
        return with_squared_distance(
            joined.filter("centre IS NOT NULL"), self.dimensions
        )

    def _summed(self, members: DataFrame, *keys: str | Column) -> DataFrame:
        return members.groupBy(*keys).agg(
            *[expr(f"sum({sql}) AS {name}") for name, sql in self._moments.items()]
        )

    def _nearest(self, distances: DataFrame) -> DataFrame:
        """Fit each group's ``own`` estimate on its closest ``support`` fraction, prorating the boundary bucket."""
        buckets = self._summed(
            distances, "group", expr(f"{_DISTANCE_BUCKET_SQL} AS band")
        )
        window = Window.partitionBy("group")
        remaining = (
            self.support * F.sum("n").over(window)
            - F.sum("n").over(window.orderBy("band"))
            + col("n")
        )
        weighted = buckets.withColumn(
            "weight", least(remaining / col("n"), lit(1.0))
        ).filter("weight > 0")
        sums = weighted.groupBy("group").agg(
            *[expr(f"sum(weight * {name}) AS {name}") for name in self._moments]
        )
        return sums.selectExpr("group", self._own(self.support))

    def _concentrated(self, members: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Run C-steps until every group has converged. Converged groups are skipped in later iterations."""
        initial = self._inverted(self._pooled(self._starts(members), None, hot_keys))
        estimates = materialize(
            initial.withColumns({"log_det": lit(math.inf), "moving": lit(True)})
        )
        any_active = True
        while any_active:
            previous = estimates
            active = estimates.filter("moving")
            subset_estimates = self._nearest(self._measured(members, active, hot_keys))
            unpooled = active.selectExpr(
                *_GROUP_CONTEXT_COLUMNS, "log_det AS before"
            ).join(subset_estimates, "group")
            updated = self._inverted(
                self._pooled(unpooled, previous, hot_keys)
            ).selectExpr(
                "* EXCEPT (before)", f"before - log_det >= {self.tolerance} AS moving"
            )
            all_estimates = updated.unionByName(previous.filter("NOT moving"))
            estimates, metrics = materialize_with_metrics(
                all_estimates, moving="count_if(moving)"
            )
            any_active = metrics["moving"]
            drop_scratch_tables(previous)
        return estimates
