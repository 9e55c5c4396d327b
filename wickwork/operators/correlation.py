"""Exact pairwise correlations of minute returns, without materializing a row per symbol pair.

Symbols are hash-partitioned into tiles. For each tile pair and day, six matrix products give the
moment sums needed for the correlations. Daily sums are aggregated by week before they are shuffled,
then merged over the full history. The final task emits only the reduced results.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wickwork.functions.clock import WEEK, floor_div, to_micros
from wickwork.operators.components import connected_components
from wickwork.operators.history import daily_return_series
from wickwork.sinks.folders import materialize

MIN_SHARED_MINUTES = 30
TILE_SYMBOLS = 256

# A variance this small relative to the mean square is rounding error in a constant series.
_VARIANCE_TOLERANCE = 1e-13
# Histories with more weeks than this are pre-aggregated in parallel into this many buckets.
_MAX_SHARES = 32
_MOMENT_SUMS_SCHEMA = "low long, high long, share long, left array<string>, right array<string>, sums binary"


class _MomentSums(NamedTuple):
    """The count and sums of x, y, x^2, y^2 and xy over each symbol pair's shared minutes."""

    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray


class _Tile(NamedTuple):
    """Correlation matrix of sorted `left` by sorted `right` symbols, with NaN where undefined."""

    left: np.ndarray
    right: np.ndarray
    correlation: np.ndarray
    shared_minutes: np.ndarray


def correlated_peers(
    candles: DataFrame, peers: int = 5, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Return each symbol's top peers, ranked by return correlation over their shared minutes."""
    candidates = _map_tile_pairs(
        materialize(daily_return_series(candles)),
        tile_symbols,
        partial(_top_peers, peers=peers),
        "symbol string, peer string, correlation double, shared_minutes long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("score"), "peer")
    )
    ranked = candidates.withColumn("place", rank).where(col("place") <= peers)
    return ranked.select("symbol", "place", "peer", "correlation", "shared_minutes")


def correlation_groups(
    candles: DataFrame, min_correlation: float = 0.6, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Find connected components of highly correlated symbols, each named by its minimum symbol."""
    series = materialize(daily_return_series(candles))
    local_groups = materialize(
        _map_tile_pairs(
            series,
            tile_symbols,
            partial(_local_groups, min_correlation=min_correlation),
            "node string, root string, links long",
        )
    )
    edges = local_groups.where(col("node") != col("root")).select("node", "root")
    self_loops = series.select(col("symbol").alias("node"), col("symbol").alias("root"))
    members = (
        local_groups.unionByName(
            connected_components(edges).union(self_loops), allowMissingColumns=True
        )
        .groupBy(col("node").alias("symbol"))
        .agg(
            F.min("root").alias("group_name"),
            coalesce(F.sum("links"), lit(0)).alias("links"),
        )
    )
    sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "group_name").select(
        "symbol", "group_name", "group_size", "links"
    )


def return_matrices(series: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pivot one day's series into a zero-filled symbol-by-minute return matrix and presence mask."""
    rows = np.repeat(np.arange(len(series)), series["minutes"].map(len))
    minutes, columns = np.unique(
        np.concatenate(series["minutes"].tolist()), return_inverse=True
    )
    returns, present = np.zeros((2, len(series), len(minutes)))
    returns[rows, columns] = np.concatenate(series["returns"].tolist())
    present[rows, columns] = 1
    return returns, present


def _map_tile_pairs(
    series: DataFrame,
    tile_symbols: int,
    func: Callable[[list[_Tile]], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile pair's correlation matrix, plus its transpose if the tiles differ."""
    series = series.withColumn("week", floor_div(col("day"), to_micros(WEEK)))
    num_symbols, num_weeks = series.agg(
        count_distinct("symbol"), count_distinct("week")
    ).first()
    num_tiles = max(ceil(num_symbols / tile_symbols), 1)

    def finalize_pair(
        key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        tile = _correlate(*_merge_sums(_from_rows(batches)))
        transposed = _Tile(
            tile.right, tile.left, tile.correlation.T, tile.shared_minutes.T
        )
        yield func([tile] if key[0] == key[1] else [tile, transposed])

    sums = (
        series.where(size("returns") > 0)
        .withColumn("tile", pmod(xxhash64("symbol"), lit(num_tiles)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .withColumn("share", pmod("week", lit(_MAX_SHARES)))
        .groupBy("low", "high", "share", "week")
        .applyInPandas(_week_sums, _MOMENT_SUMS_SCHEMA)
    )
    if num_weeks > _MAX_SHARES:
        sums = sums.groupBy("low", "high", "share").applyInPandas(
            _merge_weekly_sums, _MOMENT_SUMS_SCHEMA
        )
    return sums.groupBy("low", "high").applyInPandas(finalize_pair, schema)


def _week_sums(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
    low, high, bucket, _ = key
    daily_sums = (_day_sums(day, low, high) for _, day in series.groupby("day"))
    return _to_row((low, high, bucket), _merge_sums(daily_sums))


def _merge_weekly_sums(
    key: tuple, weeks: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    yield _to_row(key, _merge_sums(_from_rows(weeks)))


def _day_sums(series: pd.DataFrame, low: int, high: int) -> _MomentSums:
    in_left = (series["tile"] == low).to_numpy()
    in_right = (series["tile"] == high).to_numpy()
    returns, present = return_matrices(series)
    x, has_x = returns[in_left], present[in_left]
    y = returns[in_right].T
    has_y = present[in_right].T
    sums = np.stack(
        [has_x @ has_y, x @ has_y, has_x @ y, x**2 @ has_y, has_x @ y**2, x @ y]
    )
    symbols = series["symbol"].to_numpy()
    return _MomentSums(symbols[in_left], symbols[in_right], sums)


def _to_row(key: tuple, moments: _MomentSums) -> pd.DataFrame:
    """Serialize the sums to a single row, or no rows if either tile has no symbols."""
    row = (*key, moments.left, moments.right, moments.sums.tobytes())
    return pd.DataFrame([row] if moments.sums.size else [])


def _from_rows(batches: Iterator[pd.DataFrame]) -> Iterator[_MomentSums]:
    for row in (row for batch in batches for row in batch.itertuples()):
        yield _MomentSums(
            row.left, row.right, np.frombuffer(row.sums).reshape(6, len(row.left), -1)
        )


def _merge_sums(parts: Iterable[_MomentSums]) -> _MomentSums:
    """Merge partial sums incrementally, padding for new symbols, and sort the result by symbol."""
    rows: dict[str, int] = {}
    columns: dict[str, int] = {}
    total = np.zeros((6, 0, 0))
    for part in parts:
        indices = np.ix_(
            [rows.setdefault(symbol, len(rows)) for symbol in part.left],
            [columns.setdefault(symbol, len(columns)) for symbol in part.right],
        )
        padding = np.subtract((6, len(rows), len(columns)), total.shape)
        if padding.any():
            total = np.pad(total, [(0, width) for width in padding])
        total[:, indices[0], indices[1]] += part.sums
    left = np.array(list(rows), dtype=object)
    right = np.array(list(columns), dtype=object)
    left_order = left.argsort()
    right_order = right.argsort()
    return _MomentSums(
        left[left_order], right[right_order], total[:, left_order][:, :, right_order]
    )


def _correlate(left: np.ndarray, right: np.ndarray, sums: np.ndarray) -> _Tile:
    count, x, y, xx, yy, xy = sums
    scaled_var_x = count * xx - x**2
    scaled_var_y = count * yy - y**2
    is_defined = (
        (count >= MIN_SHARED_MINUTES)
        & (scaled_var_x > _VARIANCE_TOLERANCE * count * xx)
        & (scaled_var_y > _VARIANCE_TOLERANCE * count * yy)
        & (left[:, None] != right)
    )
    denominator = np.sqrt(np.where(is_defined, scaled_var_x * scaled_var_y, np.nan))
    correlation = np.clip((count * xy - x * y) / denominator, -1, 1)
    if np.array_equal(left, right):
        correlation = (correlation + correlation.T) / 2
    return _Tile(left, right, correlation, count.astype(np.int64))


def _top_peers(views: list[_Tile], peers: int) -> pd.DataFrame:
    """Return each symbol's top peers in the other tile as candidates for the global ranking."""
    candidates = []
    for left, right, correlation, shared_minutes in views:
        score = correlation.round(9)
        columns = np.argsort(-score, axis=1, kind="stable")[:, :peers]
        indices = np.repeat(np.arange(len(left)), columns.shape[1]), columns.ravel()
        top_k = {
            "symbol": left[indices[0]],
            "peer": right[indices[1]],
            "correlation": correlation[indices],
            "shared_minutes": shared_minutes[indices],
            "score": score[indices],
        }
        candidates.append(pd.DataFrame(top_k))
    return pd.concat(candidates).dropna()


def _local_groups(views: list[_Tile], min_correlation: float) -> pd.DataFrame:
    """Return each linked symbol's degree and minimum reachable symbol within a tile pair.

    The result has one row per symbol rather than one per edge.
    """
    symbols = np.union1d(views[0].left, views[0].right)
    adjacency = np.zeros((len(symbols), len(symbols)), dtype=bool)
    for left, right, correlation, _ in views:
        indices = np.ix_(symbols.searchsorted(left), symbols.searchsorted(right))
        adjacency[indices] = correlation >= min_correlation
    roots, previous = np.arange(len(symbols)), None
    while not np.array_equal(roots, previous):
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots, previous = min_roots[min_roots], roots
    groups = pd.DataFrame(
        {"node": symbols, "root": symbols[roots], "links": adjacency.sum(axis=1)}
    )
    return groups[groups["links"] > 0]
