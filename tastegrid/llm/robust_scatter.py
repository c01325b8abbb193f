"""Per-group minimum covariance determinant (MCD) estimation using Spark aggregations.

The estimate is the mean and covariance of the most concentrated majority of a group's points. It is
computed by concentration steps (Rousseeuw and Van Driessen, Technometrics 1999), starting from the
coordinate-wise median: select the points closest to the current estimate, then refit on them.

Each step is one aggregation. Points are pre-aggregated into narrow distance buckets (shells) before
the shuffle, so a group of any size reduces to a few hundred rows, of which the closest are summed.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import exp, lgamma, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    rint,
    struct,
)

from tastegrid.llm.tables import materialize_for_join

SHELLS_PER_DOUBLING = 16
INNERMOST_SHELL = 1e-6
MEDIAN_BINS_PER_SPREAD = 4
# Inflate variances by this fraction to keep the covariance invertible for collinear features.
RIDGE = 0.01


@dataclass(frozen=True)
class RobustScatter:
    """Robust location and covariance estimator for points with columns ``group, x0, x1, ...``.

    ``coverage`` is the support fraction: the share of a group's points used for its estimate.
    ``min_spreads`` sets a minimum standard deviation per feature, so that near-constant features
    stay usable. ``half_trust`` is the group size at which an estimate and its shrinkage target are
    weighted equally.
    """

    min_spreads: tuple[float, ...]
    coverage: float = 0.6
    half_trust: int = 20
    max_steps: int = 20
    tolerance: float = 0.02

    @property
    def dimensions(self) -> int:
        """The number of features."""
        return len(self.min_spreads)

    def fit(self, points: DataFrame) -> DataFrame:
        """Return one row per group with its centre, covariance and inverse covariance.

        Iteration stops once no group's log-determinant decreases by more than ``tolerance``.
        """
        initial_estimates = self._medians(points).selectExpr(
            "* EXCEPT (n)",
            *(
                f"{int(i == j)}D AS {_entry_column_name(i, j)}"
                for i, j in self._cells()
            ),
            "double('inf') AS log_det",
        )
        estimates = materialize_for_join(initial_estimates, "scatter")
        for _ in range(self.max_steps):
            estimates = materialize_for_join(
                self._inverted(self._concentrated(points, estimates)), "scatter"
            )
            if estimates.filter(
                col("previous") - col("log_det") > self.tolerance
            ).isEmpty():
                break
        return estimates

    def shrunk(
        self, estimates: DataFrame, global_group_id: int, prior_spread: float
    ) -> DataFrame:
        """Shrink each estimate towards that of ``global_group_id``, more so for smaller groups.

        If the global group is itself small, all variances are also inflated using ``prior_spread``.
        """
        shrinkage = f"pow(0.5D, pow(n_points / {self.half_trust}, 3))"
        global_row = (
            estimates.filter(col("group") == global_group_id)
            .selectExpr("*", f"{shrinkage} doubt")
            .first()
        )
        if global_row is None:
            return estimates
        prior_variance = global_row.doubt * prior_spread**2
        deltas = [
            f"({global_row[f'center{i}']}D - center{i})" for i in range(self.dimensions)
        ]
        centers = (
            f"center{i} + {shrinkage} * {delta} AS center{i}"
            for i, delta in enumerate(deltas)
        )
        covariances = (
            f"(1 - {shrinkage}) * (c{_entry_column_name(i, j)} + {shrinkage} * {deltas[i]} * {deltas[j]})"
            f" + {shrinkage} * {global_row[f'c{_entry_column_name(i, j)}']}D + {prior_variance * (i == j)}D AS {_entry_column_name(i, j)}"
            for i, j in self._cells()
        )
        mixtures = estimates.selectExpr("group", *centers, *covariances)
        return materialize_for_join(self._inverted(mixtures), "scatter")

    def with_distances(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis ``distance``, null where the group has no estimate."""
        return self._located(points, estimates, "left").select(
            *points.columns, "distance"
        )

    def _cells(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self.dimensions), 2))

    def _medians(self, points: DataFrame) -> DataFrame:
        """Return ``n`` and the medians per group, using histograms so row order has no effect."""
        bin_width = min(self.min_spreads) / MEDIAN_BINS_PER_SPREAD
        axes = range(self.dimensions)
        bins = posexplode(
            array(*(rint(col(f"x{i}") / bin_width) * bin_width for i in axes))
        )
        binned = points.select("group", bins.alias("axis", "x"))
        window = Window.partitionBy("group", "axis")
        counts = (
            binned.groupBy(*binned.columns)
            .count()
            .withColumns(
                {
                    "n": F.sum("count").over(window),
                    "up_to": F.sum("count").over(window.orderBy("x")),
                }
            )
        )
        medians = (expr(f"min(x) FILTER (WHERE axis = {i}) AS center{i}") for i in axes)
        return counts.filter("2 * up_to >= n").groupBy("group", "n").agg(*medians)

    def _located(self, points: DataFrame, estimates: DataFrame, how: str) -> DataFrame:
        offsets = (f"x{i} - center{i} AS d{i}" for i in range(self.dimensions))
        terms = (
            f"{2 - (i == j)} * {_entry_column_name(i, j)} * d{i} * d{j}"
            for i, j in self._cells()
        )
        centered = points.join(estimates, "group", how).selectExpr("*", *offsets)
        return centered.selectExpr("*", f"abs({' + '.join(terms)}) AS distance")

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Compute the mean and covariance of the closest ``coverage`` fraction of each group."""
        moments = {f"m{i}": f"x{i}" for i in range(self.dimensions)}
        moments |= {f"m{i}_{j}": f"x{i} * x{j}" for i, j in self._cells()}
        radius = f"floor({SHELLS_PER_DOUBLING} * log2(distance + {INNERMOST_SHELL})) AS radius"
        # Group by one struct key so that the join is free to split a skewed group across partitions.
        shells = self._located(points, estimates, "inner").groupBy(
            struct("group", expr(radius)).alias("shell")
        )
        sums = (expr(f"sum({term}) AS {name}") for name, term in moments.items())
        shells = shells.agg(
            count("*").alias("n"), F.max("log_det").alias("log_det"), *sums
        )
        shells = shells.select("shell.*", "n", "log_det", *moments)

        window = Window.partitionBy("group")
        shells = shells.withColumn("n_points", F.sum("n").over(window))
        n_closer = F.sum("n").over(window.orderBy("radius")) - col("n")
        n_remaining = ceil(self.coverage * col("n_points")) - n_closer
        support = shells.withColumn(
            "part", least(n_remaining / col("n"), lit(1.0))
        ).filter("part > 0")
        means = (
            expr(f"sum(part * {name}) / sum(part * n) AS {name}") for name in moments
        )
        support_moments = support.groupBy("group", "n_points").agg(
            F.max("log_det").alias("previous"), *means
        )

        # Consistency correction: truncating a normal distribution reduces its covariance by a
        # known factor.
        cutoff = chi_square_quantile(self.coverage, self.dimensions)
        correction = self.coverage / chi_square_cdf(cutoff, self.dimensions + 2)
        entries = {
            (i, j): f"{correction}D * (m{i}_{j} - m{i} * m{j})"
            for i, j in self._cells()
        }
        for i, min_spread in enumerate(self.min_spreads):
            entries[i, i] = (
                f"greatest({1 + RIDGE}D * {entries[i, i]}, {min_spread**2}D)"
            )
        covariances = (
            f"{value} AS {_entry_column_name(*index)}"
            for index, value in entries.items()
        )
        centers = (f"m{i} AS center{i}" for i in range(self.dimensions))
        return support_moments.selectExpr(
            "group", "n_points", "previous", *centers, *covariances
        )

    def _inverted(self, scatter: DataFrame) -> DataFrame:
        """Replace each covariance with its inverse and add ``log_det``, using the sweep operator.

        The original covariance entries are retained in columns prefixed with ``c``.
        """
        entry_columns = [_entry_column_name(i, j) for i, j in self._cells()]
        scatter = scatter.selectExpr(
            "*", *(f"{entry} AS c{entry}" for entry in entry_columns)
        )
        other_columns = [name for name in scatter.columns if name not in entry_columns]
        scatter = scatter.withColumn("log_det", lit(0.0))
        for k in range(self.dimensions):
            swept = (
                f"{_sweep_expr(i, j, k)} AS {_entry_column_name(i, j)}"
                for i, j in self._cells()
            )
            scatter = scatter.selectExpr(
                *other_columns,
                f"log_det + ln({_entry_column_name(k, k)}) AS log_det",
                *swept,
            )
        return scatter.selectExpr(
            *other_columns,
            "log_det",
            *(f"-{entry} AS {entry}" for entry in entry_columns),
        )


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + n for n in range(int(2 * x) + 50))
    return sum(exp(power * log(x / 2) - x / 2 - lgamma(power + 1)) for power in powers)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, found by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _entry_column_name(i: int, j: int) -> str:
    return f"s{min(i, j)}_{max(i, j)}"


def _sweep_expr(i: int, j: int, pivot: int) -> str:
    if i == j == pivot:
        return f"-1 / {_entry_column_name(i, j)}"
    if pivot in (i, j):
        return f"{_entry_column_name(i, j)} / {_entry_column_name(pivot, pivot)}"
    return f"{_entry_column_name(i, j)} - {_entry_column_name(i, pivot)} * {_entry_column_name(pivot, j)} / {_entry_column_name(pivot, pivot)}"
