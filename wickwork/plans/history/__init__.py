"""Candle history plans: maintenance, technical indicators, risk and correlation."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs.warehouse import compact_history
from wickwork.operators import candles, correlation, history, indicators
from wickwork.sinks.folders import create_scratch_dir
from wickwork.sources.history import read_history


def warehouse_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest version of each candle to `output`, partitioned by date.

    Compaction saves readers from scanning old versions. Invalid candles are retained with
    `is_sound` set to false.
    """
    versions = read_history(spark, data_dir)
    return compact_history(versions, output or create_scratch_dir(spark, "compacted"))


def warehouse_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored 1-minute candles into hourly, daily, weekly and monthly candles.

    The underlying trades are past topic retention, so these candles are the only remaining source.
    """
    return candles.roll_up(
        _read_valid_candles(spark, data_dir), ["1h", "1d", "1w", "1M"]
    )


def warehouse_missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges to backfill, where a symbol has no valid candles but other symbols do.

    Returns one row per gap, bounded by the candles at `after_ts` and `before_ts`. `before_ts` is
    null if the symbol's data has not resumed.
    """
    return history.missing_ranges(_read_valid_candles(spark, data_dir))


def candle_moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-period mean close plus or minus two standard deviations.

    Returns one row per candle. A close outside the bands indicates a large move relative to recent
    volatility.
    """
    return indicators.moving_bands(_read_valid_candles(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period EMAs, the MACD and its signal line.

    Returns one row per candle. A signal line crossover suggests a trend change.
    """
    return indicators.ema_macd(_read_valid_candles(spark, data_dir))


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's 14-period relative strength index (RSI) and average true range (ATR).

    Returns one row per candle. RSI flags one-sided markets; ATR is used to size stops and positions.
    """
    return indicators.rsi_atr(_read_valid_candles(spark, data_dir))


def daily_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily risk metrics for each symbol.

    Reports realized volatility, the worst 1-minute return and the maximum intraday drawdown.
    """
    return indicators.daily_risk(_read_valid_candles(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and top five losers.

    Includes turnover for context, since illiquid markets move easily.
    """
    return indicators.top_movers(_read_valid_candles(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top five peers by correlation of 1-minute returns.

    These are hedge candidates. All pairs with at least 30 overlapping minutes are considered.
    """
    return correlation.correlated_peers(_read_valid_candles(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components linked by return correlations of at least 0.6.

    Returns one row per symbol. Positions within a cluster are effectively a single exposure.
    """
    return correlation.correlation_groups(_read_valid_candles(spark, data_dir))


def _read_valid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.valid_candles(read_history(spark, data_dir))
