"""Trade analytics plans: whale trades, taker flow, volume profiles and trade sizes."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import feeds, flow, sketches, whales
from wickwork.sources.tables import read_topic


def whale_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portion of hourly turnover from trades with a notional of at least 100,000.

    Returns one row per symbol and hour with trades. The buy/sell breakdown shows the direction of
    whale flow.
    """
    return whales.hourly_volume(_read_trades(spark, data_dir))


def whale_relative_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades with a notional of at least 20 times the mean of the symbol's last 100 trades.

    A fixed threshold would never fire in an illiquid market and always fire in a liquid one.
    """
    return whales.relative_size(_read_trades(spark, data_dir))


def whale_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sweeps: bursts of same-side trades with a total notional of at least 100,000.

    A large order fills against many resting orders, so the individual fills may all be small.
    Returns one row per sweep. A gap of over 100 ms or an opposite-side trade ends a sweep.
    """
    return whales.detect_sweeps(_read_trades(spark, data_dir))


def whale_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each whale trade's price impact from the last price within 1, 10, 60 and 300 seconds.

    Returns one row per whale trade and horizon. `impact_bps` is positive if the price moved in the
    trade's direction, which suggests informed trading.
    """
    return whales.price_impact(_read_trades(spark, data_dir))


def taker_flow_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker buy/sell flow and VWAP, per minute and cumulatively since midnight.

    Daily VWAP is the standard benchmark for execution quality.
    """
    return flow.taker_flow(_read_trades(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily volume profile for each symbol.

    Returns the highest-volume price (point of control) and the prices at 15%, 50% and 85% of
    cumulative volume, which traders use as support and resistance levels.
    """
    return flow.volume_profile(_read_trades(spark, data_dir))


def trade_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trades, candles and turnover lost under each of eight lateness thresholds.

    Allowed lateness is a trade-off between completeness and memory. Use this to quantify the data
    loss before choosing a threshold.
    """
    return flow.lateness_profile(_read_trades(spark, data_dir))


def approx_whale_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of trade notional, one row per symbol.

    Using a high percentile as the alert threshold gives the same alert rate in every market.
    """
    return sketches.size_percentiles(_read_trades(spark, data_dir))


def approx_frequent_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade quantities that account for more than about 1.5% of a symbol's trades.

    Repeated sizes are typical of execution algorithms that slice orders evenly. Counts are
    approximate and cover only symbols with at least 100 trades.
    """
    return sketches.frequent_sizes(_read_trades(spark, data_dir))


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.trades(read_topic(spark, data_dir, "trade"))
