"""Cluster candles into market regimes by their range, absolute return and volume."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    lit,
    log,
    rint,
    stddev_pop,
    struct,
    when,
)

from wickwork.sinks.folders import materialize

FEATURES = ("range_z", "move_z", "volume_z")

_MIN_DEVIATION = 1e-12
_GRID_STEP = 0.2
_RESTARTS = 16
_MAX_PASSES = 300
# Converged when no centroid moves more than this fraction of the minimum inter-centroid distance.
_CONVERGENCE_TOLERANCE = 0.005


def market_regimes(
    candles: DataFrame, num_regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Label each candle with its k-means cluster, numbered from 0 by ascending mean range.

    A single k-means run may converge to a poor local minimum, and restarts over all rows are
    expensive. The restarts therefore run on a grid summary of bounded size, and the best result is
    refined on the full dataset.
    """
    points = materialize(standardised_features(candles))
    cells = _grid_summary(points)
    if not len(cells):
        return points.withColumn("regime", lit(0))
    rng = np.random.default_rng(seed)
    runs = (_weighted_k_means(cells, num_regimes, rng) for _ in range(_RESTARTS))
    _, initial_centroids = min(runs, key=lambda run: run[0])
    centroids, clusters = _refine_centroids(points, initial_centroids, num_regimes)
    ids_by_range = [
        cluster[0] for cluster in sorted(clusters, key=lambda cluster: cluster[1:])
    ]
    regime = array_position(lit(ids_by_range), _nearest_cluster(centroids)) - 1
    return points.withColumn("regime", regime.cast("int"))


def standardised_features(candles: DataFrame) -> DataFrame:
    """Return per-symbol z-scores of log range, absolute log return and log volume."""
    raw = candles.select(
        "symbol",
        "window_start",
        log(col("high") / col("low")).alias("range_z"),
        F.abs(log(col("close") / col("open"))).alias("move_z"),
        log("volume").alias("volume_z"),
    )
    symbol_stats = raw.groupBy("symbol").agg(
        *(avg(name).alias(f"mean_{name}") for name in FEATURES),
        *(stddev_pop(name).alias(f"deviation_{name}") for name in FEATURES),
    )

    def z_score(name: str) -> Column:
        stddev = col(f"deviation_{name}")
        scaled = (col(name) - col(f"mean_{name}")) / stddev
        return when(stddev >= _MIN_DEVIATION, scaled).otherwise(0.0).alias(name)

    return raw.join(symbol_stats, "symbol").select(
        "symbol", "window_start", *map(z_score, FEATURES)
    )


def _grid_summary(points: DataFrame) -> np.ndarray:
    """Bin points on a fixed grid and return (count, mean point) for each non-empty cell.

    Cells widen with distance from the mean. Z-scores stay below 10,000 even for a century of minute
    data, so the grid has at most a million cells. Real data populates a few thousand.
    """
    cell_keys = (rint(asinh(name) / _GRID_STEP) for name in FEATURES)
    cells = points.groupBy(*cell_keys).agg(
        array(count("*"), *map(avg, FEATURES)).alias("summary")
    )
    return np.array(sorted(row.summary for row in cells.select("summary").collect()))


def _refine_centroids(
    points: DataFrame, means: np.ndarray, num_regimes: int
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm on all rows; return the centroids and each cluster's ID and mean."""
    for _ in range(_MAX_PASSES):
        centroids = means
        clusters = sorted(
            points.groupBy(_nearest_cluster(centroids)).avg(*FEATURES).collect()
        )
        means = np.array([cluster[1:] for cluster in clusters])
        if (
            len(means) < num_regimes
            and (split := _split_widest_cluster(points, centroids)) is not None
        ):
            means = split
        elif len(means) == len(centroids) and _has_settled(centroids, means):
            return centroids, clusters
    raise RuntimeError(f"the regimes did not settle in {_MAX_PASSES} passes")


def _split_widest_cluster(
    points: DataFrame, centroids: np.ndarray
) -> np.ndarray | None:
    """Return the cluster means, replacing the widest cluster's mean with its min and max points.

    Points are compared lexicographically. Returns None if every cluster has one distinct point.
    """
    point = array(*FEATURES)
    clusters = points.groupBy(_nearest_cluster(centroids)).agg(
        array(*map(avg, FEATURES)), F.min(point), F.max(point)
    )
    means, min_points, max_points = np.array(
        [row[1:] for row in sorted(clusters.collect())]
    ).swapaxes(0, 1)
    widths = np.linalg.norm(max_points - min_points, axis=1)
    if widths.max() <= _MIN_DEVIATION:
        return None
    widest = widths.argmax()
    return np.vstack(
        [np.delete(means, widest, axis=0), min_points[widest], max_points[widest]]
    )


def _weighted_k_means(
    cells: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation; return the inertia and centroids."""
    weights, points = cells[:, 0], cells[:, 1:]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points.T[:, None] - centroids.T[:, :, None]) ** 2).sum(axis=0)

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=0)
    for _ in range(_MAX_PASSES):
        labels = squared_distances(centroids).argmin(axis=0)
        member_weights = weights * (labels == np.unique(labels)[:, None])
        centroids, previous = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if len(centroids) == len(previous) and _has_settled(
            previous, centroids, _CONVERGENCE_TOLERANCE / 5
        ):
            break
    return float(weights @ squared_distances(centroids).min(axis=0)), centroids


def _has_settled(
    before: np.ndarray, after: np.ndarray, share: float = _CONVERGENCE_TOLERANCE
) -> bool:
    pairwise_distances = np.linalg.norm(after[:, None] - after, axis=2)[
        np.triu_indices(len(after), 1)
    ]
    return np.linalg.norm(
        after - before, axis=1
    ).max() <= share * pairwise_distances.min(initial=np.inf)


def _nearest_cluster(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        diffs = (col(name) - float(value) for name, value in zip(FEATURES, centroid))
        return sum(diff * diff for diff in diffs)

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"), lit(index).alias("cluster")
        )
        for index, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))["cluster"]
