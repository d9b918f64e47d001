"""Minimum covariance determinant (MCD) estimation for any number of strata at once, in Spark SQL.

From each of two initial estimates, concentration steps (C-steps) refit the mean and covariance to
the closest half of the points (Rousseeuw and Van Driessen, 1999). The result with the smaller
determinant is selected and refitted to all of its inliers. A variance floor regularises the
covariance, which a mostly constant coordinate would otherwise make singular.

Points are never ranked or collected. Their moments are aggregated by stratum and narrow distance
bin, so even a stratum with a third of all rows causes no task skew.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, log, row_number

from myolake.operators.skew import lookup_join
from myolake.session import materialize

_SUPPORT_FRACTION = 0.5
_REWEIGHTING_QUANTILE = 0.975
_BANDS_PER_LOG_UNIT = 16
_LOG_DETERMINANT_TOLERANCE = 0.01
_MAX_ITERATIONS = 30


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile with `dof` degrees of freedom (Wilson-Hilferty)."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


class RobustCovariance:
    """MCD estimator over a `stratum` column and coordinate columns `x0`, `x1`, etc.

    `floors` gives the minimum standard deviation of each coordinate, one entry per column.
    """

    def __init__(self, floors: Sequence[float]):
        self._floors = floors
        self._axes = range(len(floors))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._moments = (
            {"n": "1D"}
            | {f"s{i}": f"x{i}" for i in self._axes}
            | {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}
        )

    def fit(self, points: DataFrame) -> DataFrame:
        """Return each stratum's means (`m0`, ...), Cholesky factor (`l0_0`, ...) and `log_det`."""
        estimates = self._starts(points)
        for _ in range(_MAX_ITERATIONS):
            estimates = materialize(self._concentrated(points, estimates))
            if estimates.filter(
                f"abs(previous - log_det) > {_LOG_DETERMINANT_TOLERANCE}"
            ).isEmpty():
                break
        rank = row_number().over(
            Window.partitionBy("stratum").orderBy("log_det", "start")
        )
        best_estimates = estimates.withColumn("place", rank).filter("place = 1")
        threshold = chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        inliers = self.with_distance(points, best_estimates).filter(
            col("distance") <= threshold
        )
        return self._fitted(
            self._summed(inliers, "stratum"), _REWEIGHTING_QUANTILE, "stratum"
        )

    def with_distance(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis `distance`, which is null for strata without an estimate."""

        def build_whitening_expr(i: int) -> str:
            correction_terms = "".join(f" - l{k}_{i} * z{k}" for k in range(i))
            return f"(x{i} - m{i}{correction_terms}) / l{i}_{i} AS z{i}"

        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in self._axes)
        joined = lookup_join(points, estimates, ["stratum"], "left")
        return joined.selectExpr(
            "*", *map(build_whitening_expr, self._axes), f"{sum_of_squares} AS distance"
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates: classical, and median-centred with the floors as scales."""
        classical = self._fitted(
            self._summed(points, "stratum"), 1, "stratum", "0 AS start"
        )
        # Quantise the coordinates so the median aggregate has few distinct values to count.
        grid_steps = [f"{floor / 8}D" for floor in self._floors]
        medians = (
            f"median(rint(x{i} / {grid_steps[i]})) * {grid_steps[i]} AS s{i}"
            for i in self._axes
        )
        centres = points.groupBy("stratum").agg(*map(expr, medians))
        products = (f"s{i} * s{j} AS s{i}_{j}" for i, j in self._pairs)
        robust = self._fitted(
            centres.selectExpr("*", "1D AS n", *products), 1, "stratum", "1"
        )
        return classical.union(robust)

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step, weighting the distance bin at the support cutoff proportionally."""
        distance_bin = F.floor(_BANDS_PER_LOG_UNIT * log(col("distance") + 1e-3))
        binned = self.with_distance(points, estimates).withColumn("band", distance_bin)
        keys = ["stratum", "start", "previous"]
        bin_moments = self._summed(
            binned.withColumn("previous", col("log_det")), *keys, "band"
        )
        window = Window.partitionBy(*keys)
        preceding_count = F.sum("n").over(window.orderBy("band")) - col("n")
        remaining_count = (
            F.floor(_SUPPORT_FRACTION * F.sum("n").over(window)) + 1 - preceding_count
        )
        weighted = bin_moments.withColumn(
            "weight", least(lit(1), remaining_count / col("n"))
        )
        sums = (F.sum(col("weight") * col(name)).alias(name) for name in self._moments)
        return self._fitted(
            weighted.filter("weight > 0").groupBy(*keys).agg(*sums),
            _SUPPORT_FRACTION,
            *keys,
        )

    def _summed(self, points: DataFrame, *keys: str) -> DataFrame:
        sums = (f"sum({term}) AS {name}" for name, term in self._moments.items())
        return points.groupBy(*keys).agg(*map(expr, sums))

    def _fitted(
        self, moment_sums: DataFrame, support_fraction: float, *keys: str
    ) -> DataFrame:
        """Compute estimates from the moments of the closest `support_fraction` of the points."""
        consistency_factor = _consistency_factor(support_fraction, len(self._axes))

        def build_cholesky_expr(i: int, j: int) -> str:
            correction_terms = "".join(f" - l{k}_{i} * l{k}_{j}" for k in range(i))
            residual = f"{consistency_factor}D * (s{i}_{j} / n - m{i} * m{j}){correction_terms}"
            entry = (
                f"sqrt({residual} + {self._floors[i] ** 2}D)"
                if i == j
                else f"({residual}) / l{i}_{i}"
            )
            return f"{entry} AS l{i}_{j}"

        means = [f"s{i} / n AS m{i}" for i in self._axes]
        cholesky_exprs = [build_cholesky_expr(i, j) for i, j in self._pairs]
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return moment_sums.selectExpr(
            *keys, *means, *cholesky_exprs, f"{log_det} AS log_det"
        )


def _consistency_factor(support_fraction: float, dof: int) -> float:
    """Return the covariance bias correction for normal data trimmed to `support_fraction`."""
    if support_fraction == 1:
        return 1
    scaled_quantile = chi_square_quantile(support_fraction, dof) / (dof + 2)
    return support_fraction / _wilson_hilferty_normal(dof + 2).cdf(
        math.cbrt(scaled_quantile)
    )


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))
