"""Test anomaly scoring and spoofing detection on synthetic messages with injected anomalies."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.comparison import to_dicts, to_sorted_tuples
from tests.market import (
    MINUTE,
    ORIGIN_MS,
    SECOND,
    Message,
    timestamp_at,
    depth,
    make_liquidation,
    make_quote,
    records,
    trade,
)
from wickwork.models import anomalies
from wickwork.models.spoofing import detect_spoofing
from wickwork.operators import feeds


@pytest.fixture(scope="module")
def scores(spark) -> pd.DataFrame:
    """Score two stable symbols with one anomaly each: a SMALL volume spike and a LARGE liquidation."""
    rng = Random(1)
    epoch_zero_trade = trade(-ORIGIN_MS, 100, symbol="SMALL", sent=0)
    trades = [Message(b"{"), trade(0, "n/a"), epoch_zero_trade]
    depth_updates = []
    other_messages = []
    for minute in range(120):
        for symbol, size in (("SMALL", 1), ("LARGE", 5_000)):
            size = 5_000 if minute == 70 else size
            times = rng.sample(range(minute * MINUTE, (minute + 1) * MINUTE), 4)
            for ms, price, level_quantity in zip(
                times, (99, 100, 100, 101), (0, 1, 2, rng.randrange(2))
            ):
                quantity = size * rng.uniform(1, 2)
                trades.append(trade(ms, price + rng.uniform(0, 0.5), quantity, symbol))
                depth_updates.append(depth(ms, [(99, level_quantity)], symbol=symbol))
                other_messages.append(
                    make_quote(ms, 100, rng.uniform(100.1, 100.2), symbol)
                )
    other_messages += [
        make_liquidation(30 * MINUTE, 100, 900, symbol="LARGE"),
        make_quote(0, 1, 2, "ONCE"),
    ]
    other_df = records(spark, "other", *other_messages)
    activity = anomalies.minute_activity(
        feeds.trades(records(spark, "trade", *trades)),
        feeds.levels(records(spark, "depth", *depth_updates)),
        feeds.quotes(other_df),
        feeds.liquidations(other_df),
    )
    return pd.DataFrame(to_dicts(anomalies.anomaly_scores(activity)))


def test_anomalies_use_per_symbol_baseline(scores):
    flagged = scores[scores["is_anomaly"]].sort_values("symbol")
    assert flagged[
        ["symbol", "window_start", "main_cause", "rank"]
    ].values.tolist() == [
        ["LARGE", timestamp_at(30 * MINUTE), "liquidated_notional", 1],
        ["SMALL", timestamp_at(70 * MINUTE), "turnover", 1],
    ]


def test_scores_are_mahalanobis_distances(scores):
    assert len(scores) == 2 * 120 + 1
    for _, symbol_scores in scores.sort_values("rank").groupby("symbol"):
        log_features = np.log1p(
            symbol_scores[list(anomalies.FEATURES)].dropna(axis=1).to_numpy(float)
        )
        centered = log_features - log_features.mean(axis=0)
        covariance = 0.9 * centered.T @ centered / len(centered)
        np.fill_diagonal(covariance, centered.var(axis=0).clip(0.01))
        distances = np.sqrt(
            (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        )
        assert symbol_scores["score"].to_numpy() == pytest.approx(distances, abs=1e-6)
        assert symbol_scores["score"].is_monotonic_decreasing
        assert list(symbol_scores["rank"]) == list(range(1, len(symbol_scores) + 1))


def test_missing_quotes_are_not_attributed_to_spread(spark):
    trades = [trade(minute * MINUTE, 100) for minute in range(60)]
    quotes = [
        make_quote(minute * MINUTE, 100, 110) for minute in range(60) if minute % 10
    ]
    other_df = records(spark, "other", *quotes)
    activity = anomalies.minute_activity(
        feeds.trades(records(spark, "trade", *trades)),
        feeds.levels(records(spark, "depth")),
        feeds.quotes(other_df),
        feeds.liquidations(other_df),
    )
    no_quotes_df = anomalies.anomaly_scores(activity).where("quotes = 0")
    actual = to_sorted_tuples(no_quotes_df, "spread_bps", "main_cause", "score")
    assert actual == [(None, "quotes", pytest.approx(3))] * 6


def make_order_wall(
    symbol,
    side="bids",
    size=2_000,
    lifetime_ms=20 * SECOND,
    prices=(101, 100.1),
    filled=0,
):
    """Build depth updates that add and remove a level at 100, and trades moving through `prices`."""
    placed_ms = -10 * SECOND
    depth_updates = [
        depth(placed_ms, symbol=symbol, **{side: [("100.0", size)]}),
        depth(placed_ms + lifetime_ms, symbol=symbol, **{side: [("100", 0)]}),
    ]
    trades = [
        trade(placed_ms - 1, prices[0], symbol=symbol),
        trade(placed_ms + 1, 100, filled, symbol=symbol),
        trade(placed_ms + lifetime_ms - 1, prices[1], symbol=symbol),
    ]
    return depth_updates, trades


def test_flags_only_large_mostly_unfilled_walls_approached_by_price(spark):
    cases = [
        make_order_wall("BID"),
        make_order_wall("ASK", "asks", size=50_000, prices=(99, 99.9)),
        make_order_wall("NIBBLED", filled=100),
        make_order_wall("SMALL", size=10),
        make_order_wall("FILLED", filled=1_500),
        (
            make_order_wall("UNTIMED")[0],
            [
                *make_order_wall("UNTIMED")[1],
                trade(-ORIGIN_MS, 100, 900, "UNTIMED", sent=0),
            ],
        ),
        make_order_wall("RECEDING", prices=(101, 102)),
        make_order_wall("PASSED", prices=(101, 99)),
        make_order_wall("NO_MARKET", prices=("n/a", "n/a")),
    ]
    depth_updates, trades = (
        [message for case in cases for message in case[index]] for index in (0, 1)
    )
    duplicate_and_malformed = [
        *depth_updates[:2],
        Message(None),
        depth(0, [("100",)], symbol="BID"),
    ]
    suspects = detect_spoofing(
        feeds.levels(records(spark, "depth", *depth_updates, *duplicate_and_malformed)),
        feeds.trades(records(spark, "trade", *trades)),
    )
    assert to_sorted_tuples(
        suspects, "rank", "symbol", "side", "lifetime_s", "traded_quantity"
    ) == [
        (1, "ASK", "ask", 20, 0),
        (2, "BID", "bid", 20, 0),
        (3, "NIBBLED", "bid", 20, 100),
    ]


def test_detects_long_lived_resized_and_gradually_cancelled_walls(spark):
    sizes = {
        "AGAIN": {0: 2_000, 10: 0, 15: 3_000, 20: 0},
        "LASTING": {0: 2_000, 86_400: 0},
        "RESIZED": {0: 2_000, 19: 2_001, 20: 0},
        "STANDING": {0: 2_000, 20: 600},
        "STEPWISE": {0: 2_000, 10: 600, 20: 0},
    }
    depth_updates = [
        depth(second * SECOND, [(100, size)], symbol=symbol)
        for symbol, size_by_second in sizes.items()
        for second, size in size_by_second.items()
    ]
    prices = {-1: 102, 9: 101, 18: 100.1}
    trades = [
        trade(s * SECOND, prices[s], symbol=symbol) for symbol in sizes for s in prices
    ]
    suspects = detect_spoofing(
        feeds.levels(records(spark, "depth", *depth_updates)),
        feeds.trades(records(spark, "trade", *trades)),
    )
    assert to_sorted_tuples(suspects, "symbol", "quantity", "lifetime_s") == [
        ("AGAIN", 2_000, 10),
        ("AGAIN", 3_000, 5),
        ("LASTING", 2_000, 86_400),
        ("RESIZED", 2_001, 20),
        ("STEPWISE", 2_000, 20),
    ]
