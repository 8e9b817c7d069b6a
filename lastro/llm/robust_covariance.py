"""Per-group minimum covariance determinant (MCD) estimation using DataFrame functions.

A group's MCD estimate is the mean and covariance of the most tightly clustered majority of its
points. It is computed with concentration steps (Rousseeuw and Van Driessen, 1999) from two
deterministic initial estimates. The covariance is regularized (Boudt et al., 2020), because a
feature that is constant for most points would make it singular.

Each step needs the moments of each group's nearest points. Points are pre-aggregated into narrow
distance buckets (shells) before the shuffle, so a hot group shuffles no more data than any other.
The estimates stay in a DataFrame, so the number of groups is unbounded.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log,
    median,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from lastro.operators.skew import join_lookup
from lastro.storage import materialize, scratch_space

# Squared distances within one shell differ by about 3%.
_SHELLS_PER_LOG_UNIT = 32
# A group has converged when a step lowers its log determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame,
    resolutions: Sequence[float],
    support_fraction: float = 0.5,
    max_steps: int = 30,
) -> DataFrame:
    """Estimate each group's ``centre`` and row-major ``precision`` matrix from (group, point) rows.

    ``resolutions`` sets the minimum standard deviation of each coordinate. Each estimate uses just
    over ``support_fraction`` of its group's points. Points are deduplicated first, so that heavily
    repeated points cannot dominate the estimate.
    """
    num_dims = len(resolutions)
    moments = _moment_terms(num_dims)
    # Correct for the variance lost by truncating the tails of a normal distribution.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, num_dims), num_dims + 2
    )
    estimate = _build_estimate(
        _mean_vector(num_dims),
        _scatter_matrix(resolutions, consistency_factor),
        num_dims,
    )
    with scratch_space() as store:
        points = store(points.select("group", "point").distinct(), "points")
        fits = store(_compute_initial_estimates(points, resolutions), "starts")
        for _ in range(max_steps):
            points_with_fits = join_lookup(points, fits, ["group"])
            support_moments = _compute_support_moments(
                points_with_fits, moments, num_dims, support_fraction
            )
            updated_fits = support_moments.select(
                "group", "start", "before", estimate.alias("fit")
            )
            fits = store(
                updated_fits.select("group", "start", "before", "fit.*"), "fits"
            )
            if fits.filter(
                col("before") - col("log_det") > _CONVERGENCE_TOLERANCE
            ).isEmpty():
                break
        min_det_fit = F.min(struct("log_det", "start", "centre", "precision"))
        best_fits = fits.groupBy("group").agg(min_det_fit.alias("fit"))
        return materialize(
            best_fits.select("group", "fit.centre", "fit.precision"), "mcd"
        )


def squared_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given ``centre`` and ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * num_dims + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(int(value) + 100)
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        if chi_square_cdf(mid, degrees_of_freedom) < probability:
            low = mid
        else:
            high = mid
    return high


def _compute_initial_estimates(
    points: DataFrame, resolutions: Sequence[float]
) -> DataFrame:
    """Compute two initial estimates per group: empirical, and diagonal centered on the median."""
    num_dims = len(resolutions)
    # Rounding bounds the number of distinct values that an exact median must keep in memory.
    medians = [
        median(rint(col("point")[i] / bin_width)) * bin_width
        for i, bin_width in enumerate(resolution / 8 for resolution in resolutions)
    ]
    moment_aggs = (
        avg(term).alias(name) for name, term in _moment_terms(num_dims).items()
    )
    initial_estimates = array(
        _build_estimate(
            _mean_vector(num_dims), _scatter_matrix(resolutions, 1.0), num_dims
        ),
        _build_estimate(col("median"), _scatter_matrix(resolutions, 0.0), num_dims),
    )
    return (
        points.groupBy("group")
        .agg(array(*medians).alias("median"), *moment_aggs)
        .select("group", posexplode(initial_estimates).alias("start", "fit"))
        .select(
            "group",
            "start",
            "fit.centre",
            "fit.precision",
            lit(math.inf).alias("log_det"),
        )
    )


def _compute_support_moments(
    points_with_fits: DataFrame,
    moments: dict[str, Column],
    num_dims: int,
    support_fraction: float,
) -> DataFrame:
    """Compute the moments of each fit's nearest points. The outermost shell gets partial weight."""
    shell = floor(log(squared_distance(num_dims) + 1e-6) * _SHELLS_PER_LOG_UNIT)
    shells = points_with_fits.groupBy("group", "start", shell.alias("shell")).agg(
        F.max("log_det").alias("before"),
        count("*").alias("points"),
        *(avg(term).alias(name) for name, term in moments.items()),
    )
    fit_window = Window.partitionBy("group", "start")
    support_size = floor(F.sum("points").over(fit_window) * support_fraction) + 1
    preceding_count = F.sum("points").over(fit_window.orderBy("shell")) - col("points")
    return (
        shells.withColumn("taken", least("points", support_size - preceding_count))
        .filter(col("taken") > 0)
        .groupBy("group", "start")
        .agg(
            F.max("before").alias("before"),
            *(expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments),
        )
    )


def _moment_terms(num_dims: int) -> dict[str, Column]:
    """Return the expressions to average for the first and second moments, keyed by column name."""
    axes = range(num_dims)
    return {f"m{i}": expr(f"point[{i}]") for i in axes} | {
        f"m{i}_{j}": expr(f"point[{i}] * point[{j}]")
        for i, j in combinations_with_replacement(axes, 2)
    }


def _mean_vector(num_dims: int) -> Column:
    return array(*(f"m{i}" for i in range(num_dims)))


def _scatter_matrix(resolutions: Sequence[float], factor: float) -> Column:
    """Scale the covariance by ``factor`` and add the squared resolutions to its diagonal."""
    entries = (
        f"{factor}d * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * resolutions[i] ** 2}d"
        for i, j in product(range(len(resolutions)), repeat=2)
    )
    return expr(f"array({', '.join(entries)})")


def _build_estimate(centre: Column, scatter: Column, num_dims: int) -> Column:
    """Build a (centre, precision, log_det) struct using Gauss-Jordan inversion of ``scatter``."""

    def eliminate(acc: Column, k: Column) -> Column:
        matrix = acc["precision"]
        pivot = matrix[k * (num_dims + 1)]

        def update_entry(value: Column, index: Column) -> Column:
            i = (index / num_dims).cast("int")
            j = index % num_dims
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - matrix[i * num_dims + k] * matrix[k * num_dims + j] / pivot
                )
            )

        return build_fit(transform(matrix, update_entry), acc["log_det"] + log(pivot))

    def build_fit(matrix: Column, log_det: Column) -> Column:
        return struct(
            centre.alias("centre"), matrix.alias("precision"), log_det.alias("log_det")
        )

    pivot_indices = sequence(lit(0), lit(num_dims - 1))
    return aggregate(pivot_indices, build_fit(scatter, lit(0.0)), eliminate)
