"""Tail probabilities for hypothesis tests, and normal quantiles.

Tail probabilities use pandas UDFs. The overhead is small because they process one row per test, after Spark has
aggregated the data to a statistic. The quantile is evaluated for every input row, so it is a native Spark expression.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column, columns

_CONVERGENCE_TOLERANCE = 1e-14
_TINY = 1e-300
# Beyond this many degrees of freedom the asymptotic forms are more accurate than differences of log-gamma values.
_LARGE_DOF = 1e8

_log_gamma = np.vectorize(math.lgamma, otypes=[float])
_erfc = np.vectorize(math.erfc, otypes=[float])

# Acklam's rational approximations of the normal quantile (relative error 1.2e-9), highest power first.
_CENTRE_NUMERATOR = (
    -39.69683028665376,
    220.9460984245205,
    -275.9285104469687,
    138.3577518672690,
    -30.66479806614716,
    2.506628277459239,
)
_CENTRE_DENOMINATOR = (
    -54.47609879822406,
    161.5858368580409,
    -155.6989798598866,
    66.80131188771972,
    -13.28068155288572,
    1.0,
)
_TAIL_NUMERATOR = (
    -0.007784894002430293,
    -0.3223964580411365,
    -2.400758277161838,
    -2.549732539343734,
    4.374664141464968,
    2.938163982698783,
)
_TAIL_DENOMINATOR = (
    0.007784695709041462,
    0.3224671290700398,
    2.445134137142996,
    3.754408661907416,
    1.0,
)
_TAIL_THRESHOLD = 0.02425


def _continued_fraction(b0: np.ndarray, term: Callable[[int], tuple]) -> np.ndarray:
    """Evaluate ``1 / (b0 + a1 / (b1 + a2 / (b2 + ...)))`` by Lentz's method. ``term(n)`` returns ``(an, bn)``."""
    value = c = b0
    d = np.zeros_like(b0)
    unconverged = np.ones(b0.shape, dtype=bool)
    for n in count(1):
        if not unconverged.any():
            break
        a, b = term(n)
        d = 1 / (b + a * d + _TINY)
        c = b + a / c + _TINY
        value = np.where(unconverged, value * c * d, value)
        unconverged &= np.abs(c * d - 1) > _CONVERGENCE_TOLERANCE
    return 1 / value


def _regularised_beta(
    a: np.ndarray, b: np.ndarray, odds_against: np.ndarray
) -> np.ndarray:
    """Evaluate the regularised incomplete beta function at ``1 / (1 + odds_against)``."""
    x, y = 1 / (1 + odds_against), odds_against / (1 + odds_against)
    use_symmetry = x > (a + 1) / (a + b + 2)
    a, b, x, y = (
        np.where(use_symmetry, swapped, original)
        for original, swapped in ((a, b), (b, a), (x, y), (y, x))
    )

    def term(n: int) -> tuple:
        m = n // 2
        return (-(a + m) * (a + b + m) if n % 2 else m * (b - m)) * x / (
            (a + n - 1) * (a + n)
        ), 1.0

    prefactor = np.exp(
        a * np.log(x)
        + b * np.log(y)
        + _log_gamma(a + b)
        - _log_gamma(a)
        - _log_gamma(b)
    )
    prob = prefactor / a * _continued_fraction(np.ones_like(x), term)
    return np.where(use_symmetry, 1 - prob, prob)


def _regularised_upper_gamma(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the regularised upper incomplete gamma function using the faster-converging continued fraction."""
    use_upper = x > a + 1

    def term(n: int) -> tuple:
        lower_numerator = (-(a + n // 2) if n % 2 else n // 2) * x
        return np.where(use_upper, n * (a - n), lower_numerator), np.where(
            use_upper, x + 2 * n + 1 - a, a + n
        )

    prob = np.exp(a * np.log(x) - x - _log_gamma(a)) * _continued_fraction(
        np.where(use_upper, x + 1 - a, a), term
    )
    return np.where(use_upper, prob, 1 - prob)


def _normal_sf(z: np.ndarray) -> np.ndarray:
    return _erfc(z / math.sqrt(2)) / 2


def _f_sf(f: np.ndarray, between: np.ndarray, within: np.ndarray) -> np.ndarray:
    within = np.minimum(within, _LARGE_DOF * between)
    return _regularised_beta(within / 2, between / 2, f * between / within)


def _t_sf(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    tail = _f_sf(t * t, np.ones_like(t), dof) / 2
    return np.where(t > 0, tail, 1 - tail)


def _chi_square_sf(x: np.ndarray, dof: np.ndarray) -> np.ndarray:
    variance = 2 / (9 * dof)
    tail = _normal_sf((np.cbrt(x / dof) - 1 + variance) / np.sqrt(variance))
    use_exact = dof <= _LARGE_DOF
    tail[use_exact] = _regularised_upper_gamma(dof[use_exact] / 2, x[use_exact] / 2)
    return tail


def _tail_probability(
    survival_fn: Callable[..., np.ndarray], statistic: ColumnLike, *dofs: ColumnLike
) -> Column:
    """Apply a survival function to rows with finite inputs and positive degrees of freedom. Other rows return null."""

    @F.pandas_udf("double")
    def upper_tail(batch: pd.DataFrame) -> pd.Series:
        values = batch.to_numpy(dtype=float)
        is_valid = np.isfinite(values).all(axis=1) & (values[:, 1:] > 0).all(axis=1)
        tail = np.full(len(values), np.nan)
        with np.errstate(divide="ignore"):
            tail[is_valid] = survival_fn(*values[is_valid].T)
        return pd.Series(tail)

    input_cols = [
        value.cast("double").alias(f"a{n}")
        for n, value in enumerate(columns([statistic, *dofs]))
    ]
    return upper_tail(F.struct(*input_cols))


def normal_tail(z: ColumnLike) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return _tail_probability(_normal_sf, z)


def t_tail(t: ColumnLike, dof: ColumnLike) -> Column:
    """Return the upper-tail probability of Student's t distribution."""
    return _tail_probability(_t_sf, t, dof)


def f_tail(f: ColumnLike, dof_between: ColumnLike, dof_within: ColumnLike) -> Column:
    """Return the upper-tail probability of the F distribution."""
    return _tail_probability(_f_sf, f, dof_between, dof_within)


def chi_square_tail(statistic: ColumnLike, dof: ColumnLike) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _tail_probability(_chi_square_sf, statistic, dof)


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x`` by Horner's method. Coefficients are ordered highest power first."""
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        F.lit(coefficients[0]),
    )


def normal_quantile(probability: ColumnLike) -> Column:
    """Return the standard normal quantile (inverse CDF) for the given probability."""
    p = to_column(probability)
    offset, tail_prob = p - 0.5, F.least(p, 1 - p)
    centre = (
        offset
        * evaluate_polynomial(offset * offset, _CENTRE_NUMERATOR)
        / evaluate_polynomial(offset * offset, _CENTRE_DENOMINATOR)
    )
    q = F.sqrt(-2 * F.log(tail_prob))
    tail = (
        -F.signum(offset)
        * evaluate_polynomial(q, _TAIL_NUMERATOR)
        / evaluate_polynomial(q, _TAIL_DENOMINATOR)
    )
    return F.when(tail_prob < _TAIL_THRESHOLD, tail).otherwise(centre)
