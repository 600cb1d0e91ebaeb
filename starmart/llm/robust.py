"""Minimum covariance determinant (MCD) estimates per group, using only DataFrame operations.

The estimate is the mean and covariance of the most concentrated half of a group. It is computed with
the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): compute each point's distance
from the estimate, refit on the nearest half, and repeat while the determinant decreases. Each step is
one pre-aggregated pass: moments are summed per narrow distance bucket (``shell``), and the nearest half
is selected by bucket. No group is sorted or collected, and the estimates stay in a DataFrame regardless
of the number of groups.

Points have a non-null ``cohort`` and the coordinates ``x0``, ``x1`` and so on. An estimate has the
mean ``m<i>`` and the Cholesky factor ``l<i>_<j>`` of the covariance ``c<i>_<j>``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, sqrt, substring

from starmart.llm.frames import staged
from starmart.operators.combining import broadcast_if_small

# Number of distance buckets per doubling of the squared distance.
_SHELLS = 16


@dataclass(frozen=True)
class RobustModel:
    """Per-cohort MCD estimator and its hyperparameters.

    ``resolutions`` are the minimum standard deviations of the coordinates. They regularise the
    covariance, which is singular whenever half of a group has the same value in some coordinate. A group's
    estimate is shrunk towards the global estimate, with equal weights when it is based on ``credible`` points.
    Iteration stops when no group's log determinant decreases by more than ``tolerance``.
    """

    resolutions: Sequence[float]
    support: float = 0.5
    credible: float = 10.0
    tolerance: float = 0.01

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit one estimate per cohort, starting from a global estimate that is initialised at the median."""
        # Use a non-literal empty join key so the join with the single global estimate stays an equi-join.
        pooled = points.withColumn("cohort", substring("cohort", 1, 0))
        medians = [
            f"nvl(percentile_approx(round(x{i}, 2), 0.5), 0) AS m{i}"
            for i in self._axes
        ]
        covariances = [f"{self._ridge(i, j)}D AS c{i}_{j}" for i, j in self._cells]
        initial = staged(
            self._factorise(points.selectExpr("'' AS cohort", *medians, *covariances))
        )
        prior = self._concentrate(pooled, initial, None).first() or initial.first()
        prior_cols = [
            lit(value).alias(name)
            for name, value in prior.asDict().items()
            if name != "cohort"
        ]
        return self._concentrate(
            points,
            staged(points.select("cohort").distinct().select("*", *prior_cols)),
            prior,
        )

    def with_distance(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add the Mahalanobis ``distance``, which is null for a cohort without an estimate."""
        return self._measure(points, estimates).select(
            *points.columns, sqrt("squared").alias("distance")
        )

    @property
    def _axes(self) -> range:
        return range(len(self.resolutions))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    def _ridge(self, i: int, j: int) -> float:
        return self.resolutions[i] ** 2 if i == j else 0.0

    def _concentrate(
        self, points: DataFrame, estimates: DataFrame, prior: Row | None
    ) -> DataFrame:
        """Run C-steps until convergence. The ridge bounds each determinant from below, so the loop terminates."""
        estimates = estimates.withColumn("least_log_det", lit(math.inf))
        while True:
            moments = self._nearest_moments(self._measure(points, estimates))
            updated = staged(self._factorise(self._estimate(moments, prior)))
            estimates = updated.withColumn(
                "least_log_det", least("least_log_det", "log_det")
            )
            if not updated.filter(
                col("least_log_det") - col("log_det") > self.tolerance
            ).count():
                return estimates

    def _measure(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Join points to their estimates and add the ``squared`` Mahalanobis distance by forward substitution."""
        whitened = [
            f"(x{i} - m{i}{''.join(f' - l{i}_{k} * z{k}' for k in range(i))}) / l{i}_{i} AS z{i}"
            for i in self._axes
        ]
        squared_distance = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return points.join(broadcast_if_small(estimates), "cohort", "left").selectExpr(
            "*", *whitened, f"{squared_distance} AS squared"
        )

    def _nearest_moments(self, distances: DataFrame) -> DataFrame:
        """Aggregate the count, sums and cross-products of each cohort's nearest points, prorating the last bucket."""
        terms = {"n": "1", **{f"s{i}": f"x{i}" for i in self._axes}}
        terms |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells}
        bucket = F.expr(f"floor({_SHELLS} * log2(squared + 1e-9)) AS shell")
        buckets = distances.groupBy("cohort", "least_log_det", bucket).agg(
            *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
        )
        window = Window.partitionBy("cohort")
        n_needed = (
            F.sum("n").over(window) * self.support
            - F.sum("n").over(window.orderBy("shell"))
            + col("n")
        )
        weighted = buckets.withColumn(
            "share", least(n_needed / col("n"), lit(1.0))
        ).filter("share > 0")
        sums = [F.expr(f"sum(share * {name}) AS {name}") for name in terms]
        return weighted.groupBy("cohort", "least_log_det").agg(*sums)

    def _estimate(self, moments: DataFrame, prior: Row | None) -> DataFrame:
        factor = consistency_factor(self.support, len(self.resolutions))
        exprs = {f"m{i}": f"s{i} / n" for i in self._axes}
        for i, j in self._cells:
            exprs[f"c{i}_{j}"] = (
                f"{factor}D * (s{i}_{j} - s{i} * s{j} / n) / n + {self._ridge(i, j)}D"
            )
        if prior:
            weight = f"n * n / (n * n + {self.credible**2}D)"
            exprs = {
                name: f"{prior[name]}D + {weight} * ({expr} - {prior[name]}D)"
                for name, expr in exprs.items()
            }
        return moments.selectExpr(
            "cohort",
            "least_log_det",
            *(f"{expr} AS {name}" for name, expr in exprs.items()),
        )

    def _factorise(self, estimates: DataFrame) -> DataFrame:
        cholesky_exprs = []
        for i, j in self._cells:
            residual = f"c{i}_{j}" + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )
            cholesky_exprs.append(
                (f"sqrt({residual})" if i == j else f"({residual}) / l{j}_{j}")
                + f" AS l{i}_{j}"
            )
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return estimates.selectExpr("*", *cholesky_exprs, f"{log_det} AS log_det")


def consistency_factor(support: float, dimensions: int) -> float:
    """Return the factor that scales the covariance of a Gaussian's central ``support`` to its full covariance."""
    low, high = 0.0, 10.0 * dimensions + 50
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, dimensions) < support
            else (low, middle)
        )
    return support / _chi_squared_cdf(high, dimensions + 2)


def _chi_squared_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + k for k in range(int(value) + 50))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )
