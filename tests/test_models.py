"""Test the models against NumPy reference implementations on synthetic candles with known structure."""

from datetime import timezone
from itertools import product
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.brute_force import assert_optimal_garch_fit, best_kmeans_cost
from tests.comparison import to_pandas, to_dicts, to_sorted_tuples
from tests.market import MINUTE, timestamp_at, make_dataframe
from wickwork.models import direction, factors, garch, regimes, volatility
from wickwork.operators import correlation
from wickwork.operators.components import connected_components
from wickwork.operators.history import valid_candles
from wickwork.sinks.folders import materialize
from wickwork.sources.tables import SCHEMAS

# Each symbol's loadings on two common factors.
EXPOSURES = {
    "AAA": (2, 0),
    "aaa": (2, 0),
    "BBB": (1, 1.5),
    "CCC": (0, 2),
    "青雾": (-1, 0),
}
TRAINING_END = timestamp_at(100 * MINUTE)


@pytest.fixture(scope="module")
def plain() -> pd.DataFrame:
    """Generate valid candles spanning midnight, with gaps, volatility clustering and a constant-price symbol."""
    rng = np.random.default_rng(7)
    minutes = np.arange(-250, 350)
    factor_returns = rng.normal(size=(len(minutes), 2))
    symbol_pdfs = []
    for symbol, exposure in {**EXPOSURES, "FLAT": (0, 0), "NEW": (1, 0)}.items():
        sigma = (
            1e-3 * np.exp(np.sin(minutes / 40 + rng.uniform(0, 1))) * (symbol != "FLAT")
        )
        log_returns = sigma * (
            factor_returns @ exposure + rng.normal(size=len(minutes))
        )
        close = 100 * np.exp(log_returns.cumsum())
        open_ = close * np.exp(-log_returns)
        wick_ratios = np.exp(sigma * rng.exponential(size=(2, len(minutes))))
        candles = {
            "symbol": symbol,
            "window_start": [timestamp_at(int(minute) * MINUTE) for minute in minutes],
            "open": open_,
            "high": np.maximum(open_, close) * wick_ratios[0],
            "low": np.minimum(open_, close) / wick_ratios[1],
            "close": close,
            "volume": 1 + 1e4 * sigma * rng.exponential(size=len(minutes)),
        }
        sampled_pdf = pd.DataFrame(candles)[rng.random(len(minutes)) > 0.05]
        symbol_pdfs.append(sampled_pdf.tail(20) if symbol == "NEW" else sampled_pdf)
    candles_pdf = pd.concat(symbol_pdfs, ignore_index=True)
    previous_pdf = candles_pdf.groupby("symbol")[["window_start", "close"]].shift()
    is_consecutive = candles_pdf["window_start"] - previous_pdf[
        "window_start"
    ] == pd.Timedelta(minutes=1)
    return candles_pdf.assign(
        log_return=np.log(candles_pdf["close"] / previous_pdf["close"]).where(
            is_consecutive
        )
    )


@pytest.fixture(scope="module")
def candles(spark, plain):
    """Load the `plain` candles from a history containing duplicates, outdated versions and invalid rows."""
    current = [
        (
            2,
            row.window_start,
            row.symbol,
            row.open,
            row.high,
            row.low,
            row.close,
            row.volume,
            1,
        )
        for row in plain.itertuples()
    ]
    outdated = [(1, *row[1:3], 1.0, 2.0, 1.0, 2.0, 1.0, 1) for row in current[::5]]
    invalid = [
        (
            2,
            timestamp_at((400 + i) * MINUTE),
            "AAA",
            1.0,
            1.0,
            1.0,
            invalid_close,
            1.0,
            1,
        )
        for i, invalid_close in enumerate([None, 0.0, nan, inf])
    ]
    null_symbol = [(2, timestamp_at(0), None, 1.0, 1.0, 1.0, 1.0, 1.0, 1)]
    rows = current + current[::7] + outdated + invalid + null_symbol
    return materialize(
        valid_candles(make_dataframe(spark, SCHEMAS["candle_history"], rows))
    )


def returns_by_minute(plain: pd.DataFrame) -> pd.DataFrame:
    non_null_pdf = plain.dropna(subset=["log_return"])
    return non_null_pdf.pivot(
        index="window_start", columns="symbol", values="log_return"
    )


def in_utc(timestamp):
    return timestamp.replace(tzinfo=timezone.utc)


def test_direction_matches_regularized_logistic_regression(candles, plain):
    next_return = plain.groupby("symbol")["log_return"].shift(-1)
    examples_pdf = plain[next_return.notna()].assign(went_up=next_return > 0)
    ratios = [
        examples_pdf[numerator] / examples_pdf[denominator]
        for numerator, denominator in direction.FEATURES.values()
    ]
    features = np.column_stack([np.ones(len(examples_pdf)), *(1000 * np.log(ratios))])
    is_train = (examples_pdf["window_start"] < TRAINING_END).to_numpy()
    x = features[is_train]
    y = examples_pdf["went_up"].to_numpy()[is_train]
    weights = np.zeros(4)
    for _ in range(20_000):
        residuals = 1 / (1 + np.exp(-x @ weights)) - y
        weights -= 0.1 * (x.T @ residuals / len(y) + 0.01 * weights * [0, 1, 1, 1])
    expected_pdf = examples_pdf.assign(chance=1 / (1 + np.exp(-features @ weights)))[
        ~is_train
    ]

    evaluation = direction.classify_direction(candles, in_utc(TRAINING_END))
    joined_pdf = to_pandas(evaluation.scored).merge(
        expected_pdf, on=["symbol", "window_start", "went_up"]
    )
    assert len(joined_pdf) == len(expected_pdf) == evaluation.scored.count()
    assert joined_pdf["p_up"].to_numpy() == pytest.approx(
        joined_pdf["chance"].to_numpy(), abs=1e-9
    )
    log_loss = -np.log(
        joined_pdf["chance"].where(joined_pdf["went_up"], 1 - joined_pdf["chance"])
    ).mean()
    assert evaluation.losses["model"] == pytest.approx(log_loss)


def test_direction_probability_is_null_with_single_class(candles):
    flat_df = candles.where("symbol = 'FLAT'")
    evaluation = direction.classify_direction(flat_df, in_utc(TRAINING_END))
    assert set(to_sorted_tuples(evaluation.scored, "went_up", "p_up")) == {
        (False, None)
    }


def test_range_forecast_beats_both_baselines_out_of_sample(candles, plain):
    evaluation = volatility.forecast_range(candles, in_utc(TRAINING_END))
    scored_pdf = to_pandas(evaluation.scored)
    examples_pdf = plain.dropna(subset=["log_return"])
    train_pdf = examples_pdf[examples_pdf["window_start"] < TRAINING_END]
    train_mean = (1e4 * np.log(train_pdf["high"] / train_pdf["low"])).mean()

    def mse(prediction) -> float:
        return ((prediction - scored_pdf["actual_bps"]) ** 2).mean()

    assert len(scored_pdf) == len(examples_pdf) - len(train_pdf)
    assert (scored_pdf["forecast_bps"] >= 0).all()
    model_mse, naive_mse, mean_mse = map(
        mse, (scored_pdf["forecast_bps"], scored_pdf["naive_bps"], train_mean)
    )
    assert model_mse < min(0.9 * naive_mse, mean_mse)
    assert list(evaluation.losses.values()) == pytest.approx(
        [model_mse, naive_mse, mean_mse]
    )


def test_range_forecast_has_no_lookahead_bias(candles):
    cutoff = lit(in_utc(timestamp_at(200 * MINUTE)))
    multiplier = when(col("window_start") >= cutoff, 2).otherwise(1)

    def collect_forecasts(df) -> list[float]:
        scored_df = volatility.forecast_range(df, in_utc(TRAINING_END)).scored
        through_cutoff_df = scored_df.where(col("window_start") <= cutoff)
        return [
            row[-1]
            for row in to_sorted_tuples(
                through_cutoff_df, "symbol", "window_start", "forecast_bps"
            )
        ]

    perturbed_df = candles.withColumn("high", col("high") * multiplier)
    assert collect_forecasts(perturbed_df) == pytest.approx(collect_forecasts(candles))


def test_range_forecast_is_null_without_training_data(candles):
    scored_df = volatility.forecast_range(
        candles, in_utc(timestamp_at(-999 * MINUTE))
    ).scored
    assert set(to_sorted_tuples(scored_df, "forecast_bps")) == {(None,)}


def test_garch_finds_maximum_likelihood_parameters(candles, plain):
    fits = to_dicts(garch.fit_garch(candles))
    assert {fit["symbol"] for fit in fits} == set(EXPOSURES)
    for fit in fits:
        assert_optimal_garch_fit(
            fit, returns_by_minute(plain)[fit["symbol"]].dropna().to_numpy()
        )


def test_garch_fit_is_optimal_across_multiple_chunks(spark):
    minutes = np.arange(4_001)
    log_returns = (
        1e-3
        * np.exp(np.sin(minutes / 90))
        * np.random.default_rng(8).normal(size=len(minutes))
    )
    close = np.exp(log_returns.cumsum())
    rows = [
        ("AAA", timestamp_at(minute * MINUTE), price)
        for minute, price in enumerate(close)
    ]
    long_history_df = make_dataframe(
        spark, "symbol string, window_start timestamp, close double", rows
    )
    (fit,) = to_dicts(garch.fit_garch(long_history_df, chunk_returns=1_500))
    assert_optimal_garch_fit(fit, np.log(close[1:] / close[:-1]))


def test_factors_are_the_leading_eigenvectors(candles, plain):
    returns = returns_by_minute(plain).fillna(0)
    covariance = np.cov(returns.T, bias=True)
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1][:3]

    result_pdf = to_pandas(factors.fit_return_factors(candles))
    loadings = result_pdf.pivot(index="symbol", columns="factor", values="loading").loc[
        returns.columns
    ]
    factor_stats = result_pdf.groupby("factor").first(numeric_only=True)
    assert factor_stats["factor_variance"].to_numpy() == pytest.approx(eigenvalues)
    assert factor_stats["explained_share"].to_numpy() == pytest.approx(
        eigenvalues / covariance.trace()
    )
    assert loadings.T.to_numpy() @ loadings.to_numpy() == pytest.approx(
        np.eye(3), abs=1e-6
    )
    residuals = covariance @ loadings.to_numpy() - loadings.to_numpy() * eigenvalues
    assert np.linalg.norm(residuals, axis=0).max() <= 1e-3 * eigenvalues[0]
    assert (loadings.sum() >= 0).all()


def test_flat_prices_yield_no_factors_and_single_symbol_yields_one(candles):
    assert factors.fit_return_factors(candles.where("symbol = 'FLAT'")).isEmpty()
    factors_df = factors.fit_return_factors(candles.where("symbol = 'AAA'"))
    assert to_sorted_tuples(factors_df, "factor", "explained_share", "loading") == [
        pytest.approx((1, 1, 1))
    ]


def test_regimes_are_near_optimal_kmeans_clusters_ordered_by_range(candles, plain):
    result_pdf = to_pandas(regimes.market_regimes(candles))
    joined_pdf = plain.merge(result_pdf, on=["symbol", "window_start"])
    log_volume_by_symbol = np.log(joined_pdf["volume"]).groupby(joined_pdf["symbol"])
    z_scores = log_volume_by_symbol.transform(
        lambda x: (x - x.mean()) / (x.std(ddof=0) or inf)
    )
    assert len(joined_pdf) == len(result_pdf) == len(plain)
    assert joined_pdf["volume_z"].to_numpy() == pytest.approx(
        z_scores.to_numpy(), abs=1e-9
    )

    points = result_pdf[list(regimes.FEATURES)].to_numpy()
    centroids = result_pdf.groupby("regime")[list(regimes.FEATURES)].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["range_z"].is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == result_pdf["regime"]).mean() >= 0.99
    inertia = squared_distances[np.arange(len(points)), result_pdf["regime"]].sum()
    assert inertia <= 1.03 * best_kmeans_cost(points, 4)


def test_identical_candles_yield_one_regime(candles):
    result_df = regimes.market_regimes(candles.where("symbol = 'FLAT'"))
    assert set(to_sorted_tuples(result_df, *regimes.FEATURES, "regime")) == {
        (0, 0, 0, 0)
    }


@pytest.mark.parametrize("tile_symbols, max_shares", [(2, 1), (256, 32)])
def test_correlation_peers_and_groups_are_independent_of_tiling(
    candles, plain, monkeypatch, tile_symbols, max_shares
):
    monkeypatch.setattr(correlation, "_MAX_SHARES", max_shares)
    corr_matrix = returns_by_minute(plain).corr(min_periods=30)
    pairs = [
        (a, b, corr_matrix[a][b]) for a, b in product(EXPOSURES, repeat=2) if a != b
    ]
    expected_peers = [
        pytest.approx(pair)
        for symbol in sorted(EXPOSURES)
        for pair in sorted((p for p in pairs if p[0] == symbol), key=lambda p: -p[2])[
            :2
        ]
    ]
    peers_df = correlation.correlated_peers(candles, peers=2, tile_symbols=tile_symbols)
    actual = to_sorted_tuples(peers_df, "symbol", "place", "peer", "correlation")
    assert [
        (symbol, peer, value) for symbol, _, peer, value in actual
    ] == expected_peers

    # At this threshold CCC's only edge is to BBB, so it connects to AAA only transitively.
    groups_df = correlation.correlation_groups(candles, 0.3, tile_symbols)
    assert to_sorted_tuples(
        groups_df, "symbol", "group_name", "group_size", "links"
    ) == [
        ("AAA", "AAA", 4, 2),
        ("BBB", "AAA", 4, 3),
        ("CCC", "AAA", 4, 1),
        ("FLAT", "FLAT", 1, 0),
        ("NEW", "NEW", 1, 0),
        ("aaa", "AAA", 4, 2),
        ("青雾", "青雾", 1, 0),
    ]


def test_long_path_is_one_connected_component(spark):
    path = np.random.default_rng(10).permutation(40).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(51, 50)]
    components_df = connected_components(
        make_dataframe(spark, "node int, root int", edges)
    )
    assert to_sorted_tuples(components_df, "node", "root") == [
        (node, 0) for node in range(1, 40)
    ] + [(51, 50)]


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_regimes_separate_points_closer_than_grid_resolution(spark, distinct):
    volumes = [1e6, *(1 + step * 1e-6 for step in range(distinct - 1))] * 2
    rows = [
        ("A", timestamp_at(n * MINUTE), 1.0, 1.0, 1.0, 1.0, volume)
        for n, volume in enumerate(volumes)
    ]
    price_schema = "open double, high double, low double, close double"
    candles_df = make_dataframe(
        spark,
        f"symbol string, window_start timestamp, {price_schema}, volume double",
        rows,
    )
    actual = {
        regime
        for (regime,) in to_sorted_tuples(regimes.market_regimes(candles_df), "regime")
    }
    assert actual == set(range(min(distinct, 4)))


def test_regimes_raise_when_kmeans_does_not_converge(candles, monkeypatch):
    monkeypatch.setattr(regimes, "_MAX_PASSES", 2)
    monkeypatch.setattr(regimes, "_has_settled", lambda *_: False)
    with pytest.raises(RuntimeError, match="did not settle"):
        regimes.market_regimes(candles)
