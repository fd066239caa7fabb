"""Minimum covariance determinant (MCD) estimation for many groups at once, using only built-in Spark functions.

Uses the concentration step (C-step) of Rousseeuw and Van Driessen (1999): select the fraction of a group's points
closest to the current estimate and refit on them until the determinant stops decreasing. Each covariance matrix is
regularized with a fixed diagonal (Boudt et al., 2020), because many text statistics are exactly 0 in most documents.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import SkewedKeys, skew_join
from tallyloom.operators.ranking import top_k_per_group
from tallyloom.runtime import materialize

MAX_STEPS = 30
# A run has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 1e-3


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF at a positive ``x`` using the incomplete gamma series."""
    shape, half_x = dof / 2, x / 2
    return sum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection. Assumes a small number of degrees of freedom."""
    low, high = 0.0, 400.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_distance(width: int) -> Column:
    """Return the squared Mahalanobis distance from ``point`` to ``centre``, given a flattened ``precision`` matrix."""
    terms = [
        f"(point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}]) * precision[{i * width + j}] * {1 if i == j else 2}"
        for i, j in combinations_with_replacement(range(width), 2)
    ]
    return F.expr(f"greatest({' + '.join(terms)}, 0D)")


def _moment_expressions(width: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(width), 2)
    first_moments = {f"sum_{i}": f"point[{i}]" for i in range(width)}
    return (
        {"points": "1D"}
        | first_moments
        | {f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    )


def _estimates_from_moments(moments: DataFrame, min_stds: Sequence[float]) -> DataFrame:
    """Compute the centre from moment sums and invert the scaled, regularized covariance by Gauss-Jordan elimination."""
    width = len(min_stds)
    covariance_exprs = [
        f"scale * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / points) / points + {(i == j) * min_stds[i] ** 2}D"
        for i, j in product(range(width), repeat=2)
    ]
    row = f"int(at div {width})"
    col = f"at % {width}"
    pivot = f"old.cells[k * {width + 1}]"
    inverse_expr = f"""aggregate(
        sequence(0, {width - 1}), named_struct('cells', array({", ".join(covariance_exprs)}), 'log_det', 0D),
        (old, k) -> named_struct('cells', transform(old.cells, (cell, at) -> CASE
            WHEN {row} = k AND {col} = k THEN 1 / cell
            WHEN {row} = k THEN cell / {pivot}
            WHEN {col} = k THEN -cell / {pivot}
            ELSE cell - old.cells[{row} * {width} + k] * old.cells[k * {width} + {col}] / {pivot} END),
            'log_det', old.log_det + ln({pivot})))"""
    centre_expr = (
        f"array({', '.join(f'sum_{i} / points' for i in range(width))}) AS centre"
    )
    run_cols = ["scope", "start", "radius"]
    estimates = moments.selectExpr(
        *run_cols, "log_det AS earlier", centre_expr, f"{inverse_expr} AS inverse"
    )
    return estimates.selectExpr(
        *run_cols,
        "centre",
        "inverse.cells AS precision",
        "inverse.log_det",
        "earlier - inverse.log_det AS gain",
    )


def _concentration_step(
    points_with_estimates: DataFrame, width: int, support: float
) -> DataFrame:
    """Sum the moments of the closest ``support`` fraction of each run's points, in one pass without sorting them.

    Points are aggregated into a few dozen bins by squared distance. Relative bin width is 0.2% at ``radius``, the
    previous subset's boundary, and at most 40% elsewhere. Bins are included in order of increasing distance, and the
    remaining weight is split evenly among the points in the last one.
    """
    exprs = _moment_expressions(width)
    log_ratio = F.ln((F.col("distance") + 1e-9) / (F.col("radius") + 1e-9))
    bin_id = F.round(2 * F.asinh(256 * log_ratio) + 3 * log_ratio)
    bins = (
        points_with_estimates.withColumn("distance", squared_distance(width))
        .groupBy("scope", "start", "log_det", bin_id.alias("shell"))
        .agg(
            F.avg("distance").alias("radius"),
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()],
        )
    )
    run_window = Window.partitionBy("scope", "start")
    n_closer = F.sum("points").over(run_window.orderBy("shell")) - F.col("points")
    weight = F.least(
        F.lit(1.0),
        (F.ceil(F.sum("points").over(run_window) * support) - n_closer)
        / F.col("points"),
    )
    subset = (
        bins.withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy("scope", "start", "log_det")
    )
    return subset.agg(
        F.max("radius").alias("radius"),
        *[F.expr(f"sum(weight * {name}) AS {name}") for name in exprs],
    )


def fit_robust_covariance(
    points: DataFrame, min_stds: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Fit the ``point`` arrays and return one row per ``scope`` with its ``centre``, ``precision`` and ``log_det``.

    ``min_stds`` is the minimum standard deviation of each dimension. Each scope is fitted twice starting from its mean,
    once with its empirical covariance and once with only the ``min_stds`` diagonal; the fit with the lower determinant
    is kept. Each step scans ``points`` once, so persist it first. Steps shuffle only aggregates, skip converged runs
    and collect nothing to the driver.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least one half and less than one.")
    width = len(min_stds)
    skewed_keys = SkewedKeys(points.select("scope"))
    # Consistency factor: corrects for the central subset of a normal sample having less variance than the full sample.
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, width), width + 2
    )

    totals = points.groupBy("scope").agg(
        *[
            F.expr(f"sum({v}) AS {name}")
            for name, v in _moment_expressions(width).items()
        ]
    )
    init_runs = totals.selectExpr(
        "*", "posexplode(array(1D, 0D)) AS (start, scale)", f"{width}D AS radius"
    )
    init_cols = {"log_det": F.lit(math.inf)}
    active = materialize(
        _estimates_from_moments(init_runs.withColumns(init_cols), min_stds).withColumns(
            init_cols
        )
    )
    converged = []
    while len(converged) < MAX_STEPS and not active.isEmpty():
        moments = _concentration_step(
            skew_join(points, active, ["scope"], hot=skewed_keys), width, support
        )
        updated = materialize(
            _estimates_from_moments(
                moments.withColumn("scale", F.lit(consistency)), min_stds
            )
        )
        converged.append(updated.filter(F.col("gain") < TOLERANCE))
        active = updated.filter(F.col("gain") >= TOLERANCE)
    best = top_k_per_group(
        reduce(DataFrame.union, converged, active), ["scope"], ["log_det", "start"], 1
    )
    return materialize(best.select("scope", "centre", "precision", "log_det"))
