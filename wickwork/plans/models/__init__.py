"""Plans that fit models to trades, order book data and candle history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickwork.models import (
    anomalies,
    direction,
    factors,
    garch,
    price_impact,
    regimes,
    spoofing,
    volatility,
)
from wickwork.models.linear import TRAINING_END
from wickwork.operators import backtest, feeds
from wickwork.operators.history import valid_candles
from wickwork.sources.history import read_history
from wickwork.sources.tables import read_each_topic, read_topic

logger = logging.getLogger(__name__)


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of 1-minute price change on taker imbalance for each symbol.

    The slope measures illiquidity: the price impact, in basis points, of buy-only flow.
    """
    return price_impact.fit_price_impact(
        feeds.trades(read_topic(spark, data_dir, "trade"))
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the predicted and actual high-low range for each minute in the test period.

    Trains only on candles before `training_end`. Logs the mean squared error of the model and of
    two simple baselines.
    """
    evaluation = volatility.forecast_range(
        _read_valid_candles(spark, data_dir), training_end
    )
    logger.info(
        "mean squared error of range forecasts on the later period: %s",
        evaluation.losses,
    )
    return evaluation.scored


def direction_classifier(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict, for each candle in the test period, the probability that the next closes higher.

    Trains only on candles before `training_end`. Logs the model's log loss alongside that of a
    base-rate baseline, which the model must beat to be useful.
    """
    evaluation = direction.classify_direction(
        _read_valid_candles(spark, data_dir), training_end
    )
    logger.info(
        "log loss of direction forecasts on the later period: %s", evaluation.losses
    )
    return evaluation.scored


def strategy_backtest(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Backtest nine moving-average crossover strategies per symbol, net of fees.

    `chosen` marks the best in-sample strategy (before `training_end`). Evaluate it on its
    out-of-sample return only.
    """
    return backtest.crossover_backtest(
        _read_valid_candles(spark, data_dir), training_end
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each candle with one of four market regimes, where 0 is the least volatile.

    Features are scaled per symbol first so that labels are comparable across symbols.
    """
    return regimes.market_regimes(_read_valid_candles(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of 1-minute returns.

    Returns one row per factor and symbol, with the loading measuring the symbol's exposure. The
    first component is usually the market factor.
    """
    return factors.fit_return_factors(_read_valid_candles(spark, data_dir))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast next-period volatility.

    Alpha measures sensitivity to shocks, and beta measures volatility persistence.
    """
    return garch.fit_garch(_read_valid_candles(spark, data_dir))


def market_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's minutes by anomaly score, relative to that symbol's normal activity.

    The score combines trades, order book updates, quotes and liquidations. `main_cause` identifies
    what to investigate first.
    """
    topics = read_each_topic(spark, data_dir)
    activity = anomalies.minute_activity(
        feeds.trades(topics["trade"]),
        feeds.levels(topics["depth"]),
        feeds.quotes(topics["other"]),
        feeds.liquidations(topics["other"]),
    )
    return anomalies.anomaly_scores(activity)


def spoofing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large orders that were cancelled unfilled just as the market price approached them.

    This pattern is typical of spoofing. Results are ranked per day for manual review.
    """
    levels = feeds.levels(read_topic(spark, data_dir, "depth"))
    return spoofing.detect_spoofing(
        levels, feeds.trades(read_topic(spark, data_dir, "trade"))
    )


def _read_valid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_candles(read_history(spark, data_dir))
