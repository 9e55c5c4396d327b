"""Brute-force reference implementations for validating Spark estimates and models."""

from itertools import product
from math import ceil, floor, inf

import numpy as np
import pytest


def assert_rank_within_tolerance(
    estimate, values, quantile: float, tolerance: float
) -> None:
    """Assert that the estimate's relative rank in `values` is within `tolerance` of `quantile`."""
    sorted_values = np.sort(values)
    count = len(values)
    low = floor((quantile - tolerance) * count)
    high = ceil((quantile + tolerance) * count) + 1
    assert (
        sorted_values[max(low, 1) - 1]
        <= estimate
        <= sorted_values[min(high, count) - 1]
    )


def reference_garch(returns: np.ndarray, alpha, beta) -> tuple:
    """Compute the GARCH log-likelihood and one-step volatility forecast iteratively."""
    long_run_variance = variance = (returns**2).mean()
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (np.log(variance) + value**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def assert_optimal_garch_fit(fit: dict, returns: np.ndarray) -> None:
    """Assert that a GARCH fit reports correct metrics and maximizes likelihood over the grid."""
    grid = (
        np.array([pair for pair in product(range(50), repeat=2) if sum(pair) < 50]) / 50
    )
    max_log_likelihood = reference_garch(
        returns, grid[:, 0], grid[:, 1] + np.zeros(len(grid))
    )[0].max()
    expected = reference_garch(returns, fit["alpha"], fit["beta"])
    assert fit["returns_count"] == len(returns)
    assert (fit["log_likelihood"], fit["next_vol"]) == pytest.approx(expected, rel=1e-9)
    assert fit["log_likelihood"] == pytest.approx(max_log_likelihood, abs=1e-6)


def best_kmeans_cost(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest within-cluster sum of squares over 20 k-means runs."""
    rng, best_cost = np.random.default_rng(9), inf
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), n_clusters, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        best_cost = min(best_cost, distances.min(axis=1).sum())
    return best_cost
