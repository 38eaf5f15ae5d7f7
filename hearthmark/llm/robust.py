"""Minimum covariance determinant (MCD) estimation for many groups at once, using only Spark SQL functions.

A group's estimate is the mean and covariance of the half of its vectors with the smallest covariance determinant, which
makes it robust to outliers. It is fitted with concentration steps (Rousseeuw and Van Driessen, 1999) from two
deterministic initial estimates: select the half closest to the current estimate, then re-estimate. Each axis is
regularised with a minimum standard deviation (Boudt et al., 2020), because some features are constant across most clean
documents, such as a symbol count of zero.

Each step is one aggregation. Vectors are summed into narrow distance bins ("rings") with map-side partial aggregation.
A group's bins are then selected in order of distance, with a fractional weight for the last one. No task has to hold
more of a group than its bins.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    posexplode,
    sort_array,
    struct,
)

from hearthmark.operators.joins import LookupTable
from hearthmark.operators.ordered import first_row_per_group
from hearthmark.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Maximum ratio between squared distances in the same distance bin.
RING_RATIO = 1.05
MIN_RING_RADIUS = 1e-6
CELLS_PER_SPREAD = 8

# A group's distance bins are a few hundred times larger than its estimates, so each task handles tens of megabytes.
ESTIMATE_BYTES_PER_TASK = 128 << 10


def chi_square_cdf(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, degrees / 2
    terms = range(int(value) + 50)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0 + 2 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for rows ``(group, x0, x1, ...)`` that contain no nulls.

    ``least_spreads`` is the minimum standard deviation for each axis, and ``support`` is the fraction of each group
    used for its estimate. Iteration stops once no log-determinant decreases by ``tolerance`` or more, or after
    ``max_steps``, in which case non-convergence is logged and flagged in the result.
    """

    least_spreads: Sequence[float]
    support: float = 0.5
    tolerance: float = 0.01
    max_steps: int = 30

    @property
    def _axes(self) -> range:
        return range(len(self.least_spreads))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(row, column) for column in self._axes for row in self._axes[column:]]

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add ``distance2``, the squared Mahalanobis distance, to rows containing a vector and an estimate."""
        whitened_exprs = [
            f"(x{i} - mean{i}{''.join(f' - root{i}_{k} * z{k}' for k in range(i))}) / root{i}_{i} AS z{i}"
            for i in self._axes
        ]
        distance_expr = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return df.selectExpr(
            "*", *whitened_exprs, f"{distance_expr} AS distance2"
        ).drop(*(f"z{i}" for i in self._axes))

    def _starts(self, vectors: DataFrame) -> DataFrame:
        """Build two initial estimates: the median with minimum standard deviations, and the mean with observed ones.

        Both are computed from a fine-grained histogram, which unlike a quantile sketch is independent of row order.
        """
        bin_widths = [min_std / CELLS_PER_SPREAD for min_std in self.least_spreads]
        binned = array(
            *(
                expr(f"rint(x{i} / {width}D) * {width}D")
                for i, width in enumerate(bin_widths)
            )
        )
        counts = (
            vectors.select("group", posexplode(binned).alias("axis", "x"))
            .groupBy("group", "axis", "x")
            .count()
        )
        histogram = counts.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY group, axis) AS size",
            "sum(count) OVER (PARTITION BY group, axis ORDER BY x) AS reached",
        ).withColumn("share", col("count") / col("size"))
        axis_stats = histogram.groupBy("group", "axis").agg(
            expr("min(x) FILTER (WHERE 2 * reached >= size) AS median"),
            expr("sum(share * x) AS mean"),
            expr("sum(share * x * x) - pow(sum(share * x), 2) AS variance"),
        )

        def build_estimate_expr(centre: str, variance: str) -> str:
            means = [f"axes[{i}].{centre} AS mean{i}" for i in self._axes]
            stddevs = [
                f"sqrt({variance.format(i)} + {self.least_spreads[i] ** 2}D)"
                for i in self._axes
            ]
            cholesky = [
                f"{stddevs[i] if i == j else '0D'} AS root{i}_{j}"
                for i, j in self._cells
            ]
            return f"struct('{centre}' AS start, double('inf') AS log_det, {', '.join(means + cholesky)})"

        group_stats = axis_stats.groupBy("group").agg(
            sort_array(collect_list(struct("*"))).alias("axes")
        )
        initial_exprs = build_estimate_expr("median", "0D"), build_estimate_expr(
            "mean", "axes[{}].variance"
        )
        return group_stats.selectExpr(
            "group", f"inline(array({', '.join(initial_exprs)}))"
        )

    def _inner_moments(self, scored: DataFrame) -> DataFrame:
        """Compute the first and second moments over the closest ``support`` fraction of each group."""
        terms = {f"mean{i}": f"x{i}" for i in self._axes} | {
            f"product{i}_{j}": f"x{i} * x{j}" for i, j in self._cells
        }
        distance_bin = expr(
            f"floor(log({RING_RATIO}D, distance2 + {MIN_RING_RADIUS}D)) AS ring"
        )
        bin_sums = scored.groupBy("group", "start", "log_det", distance_bin).agg(
            count("*").alias("n"),
            *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
        )
        weighted = bin_sums.selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY group, start ORDER BY ring) - n AS nearer",
            "sum(n) OVER (PARTITION BY group, start) AS size",
        ).selectExpr(
            "*",
            f"greatest(ceil({self.support}D * size), (size + {len(self._axes) + 1}) DIV 2) AS wanted",
            "greatest(0D, least(1D, (wanted - nearer) / n)) AS weight",
        )
        moments = (
            expr(f"sum(weight * {name}) / sum(weight * n) AS {name}") for name in terms
        )
        return weighted.groupBy(
            "group", "start", "size", col("log_det").alias("log_det_before")
        ).agg(*moments)

    def _estimates(self, moments: DataFrame) -> DataFrame:
        """Compute the means and the Cholesky factor of the covariance, with a consistency correction for normal data."""
        degrees = len(self._axes)
        consistency_factor = self.support / chi_square_cdf(
            chi_square_quantile(self.support, degrees), degrees + 2
        )

        def build_cholesky_expr(i: int, j: int) -> str:
            residual = f"{consistency_factor}D * (product{i}_{j} - mean{i} * mean{j})"
            residual += "".join(f" - root{i}_{k} * root{j}_{k}" for k in range(j))
            return (
                f"sqrt({residual} + {self.least_spreads[i] ** 2}D)"
                if i == j
                else f"({residual}) / root{j}_{j}"
            )

        return moments.selectExpr(
            "group",
            "start",
            "size",
            *(f"mean{i}" for i in self._axes),
            *(f"{build_cholesky_expr(i, j)} AS root{i}_{j}" for i, j in self._cells),
            f"2 * ({' + '.join(f'ln(root{i}_{i})' for i in self._axes)}) AS log_det",
            f"log_det > log_det_before - {self.tolerance}D AS converged",
        )

    def fit(self, vectors: DataFrame) -> DataFrame:
        """Return one row per ``group`` with ``size``, ``mean<i>``, ``root<i>_<j>``, ``log_det`` and ``converged``."""
        vectors = materialize(vectors)
        estimates = LookupTable.of(self._starts(vectors), ["group"])
        # Every step produces two rows per group, so the initial size estimate stays valid.
        num_partitions = estimates.size // ESTIMATE_BYTES_PER_TASK + 1
        for _ in range(self.max_steps):
            moments = self._inner_moments(
                self.with_distance(estimates.join_to(vectors, "inner"))
            )
            estimates = replace(
                estimates,
                table=materialize(self._estimates(moments).coalesce(num_partitions)),
            )
            if estimates.table.agg(count_if(~col("converged"))).first()[0] == 0:
                break
        else:
            logger.warning(
                "Some robust estimates were still moving after %d steps.",
                self.max_steps,
            )
        return materialize(
            first_row_per_group(estimates.table, ["group"], ["log_det", "start"]).drop(
                "start"
            )
        )
