"""GARCH(1,1) with variance targeting, fitted to each symbol by exhaustive grid search.

With s the mean squared return, the variance after a return r is
`s * (1 - alpha - beta) + alpha * r**2 + beta * h`. That equals `s * (1 + alpha * excess)`, where
`excess` is an exponentially decayed sum of `r**2 / s - 1` that depends on beta but not alpha.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, struct

from wickwork.operators.history import with_returns
from wickwork.sequences.scan import with_position
from wickwork.sequences.windows import with_overlapping_blocks
from wickwork.sinks.folders import materialize

# Alpha and beta are multiples of 1/50 that sum to at most 49/50.
GRID_STEPS = 50
CHUNK_RETURNS = 16_000

# When alpha is positive, beta is at most 0.96, and 0.96**1500 < 1e-26, so older returns have no
# effect at double precision. Each chunk therefore needs only this many preceding returns.
_WARMUP_RETURNS = 1_500


def fit_garch(
    candles: DataFrame, min_returns: int = 30, chunk_returns: int = CHUNK_RETURNS
) -> DataFrame:
    """Return each symbol's maximum-likelihood alpha and beta and one-step volatility forecast.

    Chunks of a symbol's history evaluate the full grid in parallel, and their log-likelihoods
    are summed.
    """
    returns = materialize(
        with_returns(candles)
        .select("symbol", "block", "window_start", "log_return")
        .dropna()
    )
    symbol_stats = (
        returns.groupBy("symbol")
        .agg(
            count("*").alias("returns_count"),
            avg(col("log_return") ** 2).alias("long_run_variance"),
        )
        .filter((col("returns_count") >= min_returns) & (col("long_run_variance") > 0))
    )
    indexed = with_position(returns, ["symbol"], ["window_start"], col("block"))
    chunks = with_overlapping_blocks(
        indexed.select("symbol", "position", "log_return").join(symbol_stats, "symbol"),
        col("position"),
        chunk_returns,
        _WARMUP_RETURNS,
    )
    scores = chunks.groupBy("block", *symbol_stats.columns).applyInArrow(
        _score_grid,
        "symbol string, returns_count long, long_run_variance double, "
        "alpha double, beta double, log_likelihood double, next_vol double",
    )
    fit = struct("alpha", "beta", "log_likelihood", "next_vol")
    ranking_key = struct("log_likelihood", -col("alpha"), -col("beta"))
    return (
        scores.groupBy(*symbol_stats.columns, "alpha", "beta")
        .agg(
            F.sum("log_likelihood").alias("log_likelihood"),
            F.max("next_vol").alias("next_vol"),
        )
        .groupBy(*symbol_stats.columns)
        .agg(max_by(fit, ranking_key).alias("fit"))
        .select(*symbol_stats.columns, "fit.*")
    )


def _score_grid(key: tuple, chunk: pa.Table) -> pa.Table:
    """Compute one chunk's contribution to the log-likelihood at every grid point.

    Only the last chunk produces a forecast; `next_vol` is 0 for the others.
    """
    _, symbol, returns_count, long_run_var = (value.as_py() for value in key)
    chunk = chunk.sort_by("position")
    shocks = chunk["log_return"].to_numpy() ** 2 / long_run_var
    scored_idx = np.flatnonzero(chunk["is_own"].to_numpy())
    is_last_chunk = (
        len(scored_idx) > 0 and chunk["position"][-1].as_py() == returns_count - 1
    )

    betas = np.arange(GRID_STEPS - 1) / GRID_STEPS
    excess = np.zeros((len(shocks) + 1, len(betas)))
    for index, shock in enumerate(shocks):
        excess[index + 1] = betas * excess[index] + (shock - 1)

    grid = []
    for step, beta in enumerate(betas):
        # Beta has no effect when alpha is 0, so score that model only once.
        alphas = np.arange(min(step, 1), GRID_STEPS - step) / GRID_STEPS
        ratio = 1 + np.outer(alphas, excess[scored_idx, step])
        deviance = (np.log(ratio) + shocks[scored_idx] / ratio).sum(axis=1) + len(
            scored_idx
        ) * np.log(long_run_var)
        next_vol = np.sqrt(long_run_var * (1 + alphas * excess[-1, step]))
        grid.append(
            [
                alphas,
                np.full_like(alphas, beta),
                -deviance / 2,
                next_vol * is_last_chunk,
            ]
        )
    scores = dict(zip(("alpha", "beta", "log_likelihood", "next_vol"), np.hstack(grid)))
    key_values = {
        "symbol": symbol,
        "returns_count": returns_count,
        "long_run_variance": long_run_var,
    }
    key_columns = {
        name: pa.repeat(value, len(scores["alpha"]))
        for name, value in key_values.items()
    }
    return pa.table({**key_columns, **scores})
