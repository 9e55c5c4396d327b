"""Detect minutes in which a symbol's mix of trading, quoting and liquidations is anomalous."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    pandas_udf,
    sqrt,
    struct,
)

from wickwork.functions.clock import MINUTE, floor_time
from wickwork.functions.measures import BASIS_POINTS
from wickwork.models.linear import outer_product_sums, to_symmetric_matrix
from wickwork.operators.candles import CANDLE_KEY
from wickwork.operators.feeds import notional, sanitized_event_time
from wickwork.operators.quotes import spread_bps
from wickwork.sequences.scan import with_rank
from wickwork.sinks.folders import materialize
from wickwork.sources.tables import union_all

FEATURES = (
    "trades",
    "turnover",
    "range_bps",
    "book_updates",
    "book_removals",
    "quotes",
    "spread_bps",
    "liquidated_notional",
)
# The range is null for minutes without trades, and the spread for minutes without quotes.
OPTIONAL_FEATURES = ("range_bps", "spread_bps")
# The 99.9th percentile of the Mahalanobis distance for an eight-dimensional normal distribution.
ANOMALY_SCORE = 5.11

# Shrinking the correlations towards 0 stabilises the estimate for symbols with few observations.
_SHRINKAGE = 0.1
# Variance floor, so that tiny changes in a near-constant feature are not flagged as anomalies.
_MIN_VARIANCE = 0.01
_BASELINE_SCHEMA = (
    "mean array<double>, deviation array<double>, whitenings array<array<double>>"
)


def minute_activity(
    trades: DataFrame, levels: DataFrame, quotes: DataFrame, liquidations: DataFrame
) -> DataFrame:
    """Compute the features for every symbol and minute with any activity.

    Missing counts and totals are filled with 0; an undefined range or spread stays null. Trades
    with an invalid event time use their recording time, to avoid creating spurious minutes.
    """

    def aggregate_by_minute(
        df: DataFrame, time_col: Column | str, **features: Column
    ) -> DataFrame:
        grouped = df.groupBy(
            floor_time(time_col, MINUTE).alias("window_start"), "symbol"
        )
        return grouped.agg(*(feature.alias(name) for name, feature in features.items()))

    aggregates = [
        aggregate_by_minute(
            trades,
            sanitized_event_time(),
            trades=count("*"),
            turnover=F.sum(notional()),
            range_bps=BASIS_POINTS * log(F.max("price") / F.min("price")),
        ),
        aggregate_by_minute(
            levels,
            "msg_ts",
            book_updates=count_if(F.col("quantity") > 0),
            book_removals=count_if(F.col("quantity") == 0),
        ),
        aggregate_by_minute(
            quotes, "msg_ts", quotes=count("*"), spread_bps=avg(spread_bps())
        ),
        aggregate_by_minute(
            liquidations, "msg_ts", liquidated_notional=F.sum(notional())
        ),
    ]
    merged = (
        union_all(aggregates)
        .groupBy(*CANDLE_KEY)
        .agg(*(F.max(n).alias(n) for n in FEATURES))
    )
    return merged.fillna(
        0, [name for name in FEATURES if name not in OPTIONAL_FEATURES]
    )


def anomaly_scores(activity: DataFrame) -> DataFrame:
    """Score each minute by its Mahalanobis distance from its symbol's mean, on log features.

    This also detects unusual combinations, such as high turnover with few order book updates.
    `rank` 1 is the symbol's most anomalous minute, and `main_cause` is the feature with the largest
    absolute z-score. Null features are excluded from both the baseline and the distance.
    """
    activity = materialize(activity)
    log_features = [log1p(name) for name in FEATURES]
    observed_flags = [F.col(name).isNotNull().cast("int") for name in OPTIONAL_FEATURES]
    filled = (coalesce(col, lit(0.0)) for col in log_features)
    fit_baselines_udf = pandas_udf(_fit_baselines, _BASELINE_SCHEMA)
    baselines = materialize(
        activity.groupBy("symbol")
        .agg(outer_product_sums([*filled, lit(1.0), *observed_flags]).alias("sums"))
        .select("symbol", fit_baselines_udf("sums").alias("norm"))
    )
    num_features = len(FEATURES)
    residuals = [F.col(f"gap_{index}") for index in range(num_features)]
    whitening = F.col("whitening")
    stddev = F.col("norm.deviation")
    observed_mask = sum(flag * 2**bit for bit, flag in enumerate(observed_flags))
    whitened = (
        sum(
            whitening[row * num_features + column]
            * coalesce(residuals[column], lit(0.0))
            for column in range(row + 1)
        )
        for row in range(num_features)
    )
    abs_z_scores = (
        struct(F.abs(residual / stddev[index]).alias("size"), lit(name).alias("name"))
        for index, (name, residual) in enumerate(zip(FEATURES, residuals))
    )
    scored = (
        activity.join(baselines, "symbol")
        .withColumn("whitening", F.col("norm.whitenings")[observed_mask])
        .withColumns(
            {
                f"gap_{i}": col - F.col("norm.mean")[i]
                for i, col in enumerate(log_features)
            }
        )
        .select(
            "symbol",
            "window_start",
            *FEATURES,
            sqrt(sum(value**2 for value in whitened)).alias("score"),
            greatest(*abs_z_scores)["name"].alias("main_cause"),
        )
        .withColumn("is_anomaly", F.col("score") >= ANOMALY_SCORE)
    )
    return with_rank(scored, ["symbol"], "score", ["window_start"])


def _fit_baselines(sums: pd.Series) -> pd.DataFrame:
    """Fit each symbol's means, standard deviations and whitening matrices from its moment sums.

    There is one triangular whitening matrix for each combination of observed optional features.
    """
    num_features = len(FEATURES)
    optional_idx = [FEATURES.index(name) for name in OPTIONAL_FEATURES]
    # The sums cover the features, a constant 1, and a non-null flag for each optional feature.
    flag_idx = np.full(num_features, num_features)
    flag_idx[optional_idx] += 1 + np.arange(len(optional_idx))
    missing_by_mask = [
        [
            feature
            for bit, feature in enumerate(optional_idx)
            if not observed_mask >> bit & 1
        ]
        for observed_mask in range(2 ** len(optional_idx))
    ]
    baselines = []
    for upper_triangle in sums:
        moments = to_symmetric_matrix(
            upper_triangle, num_features + 1 + len(optional_idx)
        )
        counts = moments[num_features, flag_idx].clip(1)
        mean = moments[num_features, :num_features] / counts
        centring = np.eye(num_features, len(moments))
        centring[np.arange(num_features), flag_idx] = -mean
        scatter_matrix = centring @ moments @ centring.T
        variance = (scatter_matrix.diagonal() / counts).clip(_MIN_VARIANCE)
        covariance = (
            (1 - _SHRINKAGE) * scatter_matrix / np.sqrt(np.outer(counts, counts))
        )
        np.fill_diagonal(covariance, variance)
        whitening_matrices = [
            _whitening_matrix(covariance, missing) for missing in missing_by_mask
        ]
        baselines.append((mean, np.sqrt(variance), whitening_matrices))
    return pd.DataFrame(baselines, columns=["mean", "deviation", "whitenings"])


def _whitening_matrix(covariance: np.ndarray, missing: list[int]) -> np.ndarray:
    observed = np.delete(np.arange(len(covariance)), missing)
    block = np.ix_(observed, observed)
    matrix = np.zeros_like(covariance)
    matrix[block] = np.linalg.inv(np.linalg.cholesky(covariance[block]))
    return matrix.ravel()
