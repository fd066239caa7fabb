"""Least squares, ridge and lasso regression in a single scan.

The row count, means and covariances are sufficient statistics for a linear model. Spark computes them once per group;
fitting any penalty, feature subset or combination of folds is then a small matrix problem.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import to_column
from tallyloom.operators.aggregates import has_variation

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Feature weights and an intercept, on the original feature scale."""

    weights: Mapping[str, float]
    intercept: float

    @property
    def terms(self) -> list[tuple[str, float]]:
        """The name and coefficient of each feature and of the intercept."""
        return [*self.weights.items(), (INTERCEPT, self.intercept)]

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        return sum(
            (to_column(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix of a set of columns. Adding two instances gives their pooled moments."""

    names: Sequence[str]
    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        count = self.rows + other.rows
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.rows * other.rows / count)
        return Moments(
            self.names,
            count,
            self.mean + delta * (other.rows / count),
            self.scatter + other.scatter + between_scatter,
        )

    def _normal_equations(
        self, features: Sequence[str], target: str
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = [self.names.index(name) for name in features]
        return (
            self.scatter[np.ix_(indices, indices)],
            self.scatter[indices, self.names.index(target)],
        )

    def _model(
        self, features: Sequence[str], target: str, weights: np.ndarray
    ) -> LinearModel:
        means = dict(zip(self.names, self.mean))
        intercept = means[target] - weights @ [means[name] for name in features]
        return LinearModel(dict(zip(features, weights.tolist())), float(intercept))

    def ridge(
        self, features: Sequence[str], target: str, alpha: float = 0.0
    ) -> LinearModel:
        """Minimise the sum of squared errors plus ``alpha`` times the weights' squared L2 norm; ``alpha=0`` is OLS."""
        gram, xty = self._normal_equations(features, target)
        gram = gram + alpha * np.eye(len(features))
        scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
        weights = (
            np.linalg.lstsq(gram / np.outer(scale, scale), xty / scale, rcond=1e-12)[0]
            / scale
        )
        return self._model(features, target, weights)

    def lasso(
        self,
        features: Sequence[str],
        target: str,
        alpha: float,
        max_iter: int = 100_000,
    ) -> LinearModel:
        """Minimise half the mean squared error plus ``alpha`` times the weights' L1 norm, using coordinate descent."""
        gram, xty = self._normal_equations(features, target)
        weights = np.zeros(len(features))
        for _ in range(max_iter):
            prev_weights = weights.copy()
            for j in np.flatnonzero(gram.diagonal() > 0):
                rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
                weights[j] = (
                    rho - np.clip(rho, -alpha * self.rows, alpha * self.rows)
                ) / gram[j, j]
            if np.allclose(weights, prev_weights, rtol=1e-12, atol=0):
                break
        return self._model(features, target, weights)


def collect_moments(
    df: DataFrame, names: Sequence[str], by: Column
) -> dict[object, Moments]:
    """Collect the moments of non-null numeric columns, grouped by a low-cardinality key such as split or fold."""
    values = [to_column(name).cast("double") for name in names]
    # Spark limits aggregate codegen to 100 buffer fields; sum and var_pop need fewer than avg and covar_pop.
    stats_df = df.groupBy(by).agg(
        F.count("*"),
        F.array(
            *[
                F.when(has_variation(value), F.sum(value) / F.count("*")).otherwise(
                    F.min(value)
                )
                for value in values
            ]
        ),
        F.array(*[has_variation(value) for value in values]),
        F.array(*[F.var_pop(value) for value in values]),
        F.array(*[F.covar_pop(x, y) for x, y in combinations(values, 2)]),
    )
    moments = {}
    upper_triangle = np.triu_indices(len(names), 1)
    for group, count, mean, is_varying, variances, covariances in stats_df.collect():
        cov_matrix = np.diag(variances)
        cov_matrix[upper_triangle] = cov_matrix.T[upper_triangle] = covariances
        moments[group] = Moments(
            list(names),
            count,
            np.array(mean),
            cov_matrix * np.outer(is_varying, is_varying) * count,
        )
    return moments
