"""Single-node reference implementations of metrics and algorithms, used to validate the distributed versions."""

import numpy as np
import pandas as pd


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return float(1 - np.mean((actual - predicted) ** 2) / np.var(actual))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels == 1].mean() - ((labels == 1).sum() + 1) / 2) / (
        labels == 0
    ).sum()


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left[:, None] - right[None]) ** 2).sum(axis=2)


def best_kmeans_cost(
    points: np.ndarray, k: int, num_starts: int = 10, iterations: int = 30
) -> float:
    """Return the lowest cost reached by Lloyd's algorithm over several random initialisations."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_starts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(iterations):
            nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
                axis=1
            )
            membership = np.eye(k)[nearest]
            centroids = (
                membership.T @ points / np.maximum(membership.sum(axis=0), 1)[:, None]
            )
        costs.append(((points - centroids[nearest]) ** 2).sum())
    return min(costs)


def isolation_depths(
    points: np.ndarray, num_trees: int = 100, sample_size: int = 256
) -> np.ndarray:
    """Return each point's mean path length in an isolation forest with no depth limit."""
    rng = np.random.default_rng(1)
    depths = np.zeros(len(points))

    def split_node(sample: np.ndarray, indices: np.ndarray) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if len(splittable_features):
            feature = rng.choice(splittable_features)
            threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
            depths[indices] += 1
            split_node(
                sample[sample[:, feature] <= threshold],
                indices[points[indices, feature] <= threshold],
            )
            split_node(
                sample[sample[:, feature] > threshold],
                indices[points[indices, feature] > threshold],
            )

    for _ in range(num_trees):
        split_node(
            rng.choice(points, sample_size, replace=False), np.arange(len(points))
        )
    return depths / num_trees


def logistic_probabilities(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with Newton's method and return the probabilities for ``test``.

    The objective is the summed log loss plus half the squared L2 norm of the weights. The intercept is not penalised.
    """
    x, x_test = (np.column_stack([rows, np.ones(len(rows))]) for rows in (train, test))
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1.0] * train.shape[1] + [0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - labels) + penalty @ weights
        )
    return 1 / (1 + np.exp(-x_test @ weights))
