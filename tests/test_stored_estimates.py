"""Validate queries with no SQL equivalent against exact values computed from the stored tables."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    assert_optimal_garch_fit,
    assert_rank_within_tolerance,
    best_kmeans_cost,
)
from tests.comparison import to_pandas, connect
from wickwork.models.linear import TRAINING_END
from wickwork.models.regimes import FEATURES
from wickwork.plans import book, feeds, models, trading
from wickwork.plans.catalog import prepend_shared_ctes

CANDLE_KEY = ["symbol", "window_start"]


@pytest.fixture(scope="module")
def exact(data_dir):
    def select(
        relation: str, columns: str = "*", condition: str = "true"
    ) -> pd.DataFrame:
        statement = (
            f"-- uses: {relation}\nSELECT {columns} FROM {relation} WHERE {condition}"
        )
        return connect(data_dir).sql(prepend_shared_ctes(statement)).df()

    return select


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda query: to_pandas(query(spark, data_dir))


@pytest.fixture(scope="module")
def candles(exact) -> pd.DataFrame:
    valid_candles = exact("candles").sort_values(CANDLE_KEY)
    return valid_candles.assign(
        trains=valid_candles["window_start"] < TRAINING_END.replace(tzinfo=None)
    )


def test_trade_value_percentiles(run, exact):
    notionals = dict(
        list(exact("trades", "symbol, notional").groupby("symbol")["notional"])
    )
    estimates = run(trading.approx_whale_thresholds).set_index("symbol")
    assert estimates["trades_count"].to_dict() == {
        key: len(group) for key, group in notionals.items()
    }
    for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}.items():
        for symbol, estimate in estimates[name].items():
            assert_rank_within_tolerance(estimate, notionals[symbol], quantile, 0.0005)


def test_frequent_sizes(run, exact):
    trades = exact("trades", "symbol, quantity")
    eligible_trades = trades.groupby("symbol").filter(lambda group: len(group) >= 100)
    frequencies = eligible_trades.groupby("symbol")["quantity"].value_counts(
        normalize=True
    )
    actual = run(trading.approx_frequent_sizes).set_index(["symbol", "quantity"])
    assert set(frequencies[frequencies >= 0.02].index) <= set(actual.index)
    assert (frequencies[actual.index] >= 0.01).all()
    estimated_frequencies = actual["estimated_trades"] / actual["symbol_trades"]
    assert (estimated_frequencies - frequencies[actual.index]).abs().max() <= 0.005


def test_latency_percentiles(run, exact):
    hourly_latencies = exact(
        "messages",
        """date_trunc('hour', msg_ts) AS window_start,
        epoch_ms(collector_ts) - epoch_ms(event_ts) AS exchange_to_collector,
        epoch_ms(msg_ts) - epoch_ms(collector_ts) AS collector_to_producer""",
        "topic = 'trade' AND event_ts IS NOT NULL AND collector_ts IS NOT NULL",
    ).groupby("window_start")
    estimates = run(feeds.approx_feed_latency)
    assert len(estimates) == 2 * len(hourly_latencies)
    for row in estimates.to_dict("records"):
        latencies = hourly_latencies.get_group(row["window_start"])[row["hop"]]
        assert (row["messages"], row["negative"]) == (
            len(latencies),
            (latencies < 0).sum(),
        )
        for name, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert_rank_within_tolerance(row[name], latencies, quantile, 0.002)


def test_distinct_levels(run, exact):
    estimates = (
        run(book.approx_distinct_levels)
        .set_index(["interval_name", *CANDLE_KEY])
        .sort_index()
    )
    for interval, unit in {"1d": "day", "1w": "week"}.items():
        columns = f"symbol, date_trunc('{unit}', msg_ts) AS window_start, side || price AS level"
        counts = (
            exact("levels", columns)
            .groupby(CANDLE_KEY)["level"]
            .agg(["size", "nunique"])
        )
        actual = estimates.loc[interval]
        assert actual["level_changes"].to_dict() == counts["size"].to_dict()
        expected_distinct = pytest.approx(counts["nunique"].to_dict(), rel=0.05, abs=2)
        assert actual["distinct_levels"].to_dict() == expected_distinct


def test_range_forecasts_beat_both_baselines(run, candles):
    examples = candles.dropna(subset=["log_return"])
    training_mean = (1e4 * np.log(examples["high"] / examples["low"]))[
        examples["trains"]
    ].mean()
    scored = run(models.volatility_forecast)
    model_mse, naive_mse, mean_baseline_mse = (
        ((prediction - scored["actual_bps"]) ** 2).mean()
        for prediction in (scored["forecast_bps"], scored["naive_bps"], training_mean)
    )
    assert len(scored) == (~examples["trains"]).sum()
    assert model_mse < min(0.9 * naive_mse, mean_baseline_mse)


def test_direction_classifier_converges_to_zero_training_gradient(run, candles):
    next_candles = candles.groupby("symbol")[["close", "log_return"]].shift(-1)
    examples = candles.assign(rose=next_candles["close"] > candles["close"])
    examples = examples[next_candles["log_return"].notna()]

    def build_features(df: pd.DataFrame) -> np.ndarray:
        ratios = (
            df[["close", "high", "close"]].to_numpy() / df[["open", "close", "low"]]
        )
        return np.column_stack([np.ones(len(df)), 1000 * np.log(ratios)])

    scored = run(models.direction_classifier).merge(examples, on=CANDLE_KEY)
    assert len(scored) == (~examples["trains"]).sum() and not scored["trains"].any()
    assert (scored["went_up"] == scored["rose"]).all()
    log_odds = np.log(scored["p_up"] / (1 - scored["p_up"]))
    weights = np.linalg.lstsq(build_features(scored), log_odds, rcond=None)[0]
    train_df = examples[examples["trains"]]
    errors = (
        1 / (1 + np.exp(-build_features(train_df) @ weights))
        - train_df["rose"].to_numpy()
    )
    gradient = build_features(train_df).T @ errors / len(train_df) + 0.01 * weights * [
        0,
        1,
        1,
        1,
    ]
    assert gradient == pytest.approx(0, abs=1e-9)


def test_regime_clustering_is_near_optimal(run, candles):
    result = run(models.market_regimes)
    points = result[list(FEATURES)].to_numpy()
    centroids = result.groupby("regime")[list(FEATURES)].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert len(result) == len(candles)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["range_z"].is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == result["regime"]).mean() >= 0.99
    inertia = squared_distances[np.arange(len(points)), result["regime"]].sum()
    assert inertia <= 1.03 * best_kmeans_cost(points, 4)


def test_factors_are_covariance_eigenvectors(run, candles):
    with_returns = candles.dropna(subset=["log_return"])
    returns = with_returns.pivot(
        index="window_start", columns="symbol", values="log_return"
    ).fillna(0)
    covariance = np.cov(returns.T, bias=True)
    variances = np.linalg.eigvalsh(covariance)[::-1][:3]
    result = run(models.return_factors)
    loadings = result.pivot(index="symbol", columns="factor", values="loading")
    vectors = loadings.loc[returns.columns].to_numpy()
    assert result.groupby("factor")[
        "factor_variance"
    ].max().to_numpy() == pytest.approx(variances)
    assert (
        np.linalg.norm(covariance @ vectors - vectors * variances)
        <= 1e-3 * variances[0]
    )


def test_garch_fits_are_optimal_on_parameter_grid(run, candles):
    grouped = candles.dropna(subset=["log_return"]).groupby("symbol")["log_return"]
    returns = {
        symbol: group.to_numpy()
        for symbol, group in grouped
        if len(group) >= 30 and group.any()
    }
    fits = run(models.garch_fit).to_dict("records")
    assert {fit["symbol"] for fit in fits} == set(returns)
    for fit in fits:
        assert_optimal_garch_fit(fit, returns[fit["symbol"]])
