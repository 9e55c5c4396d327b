"""Technical indicators and daily statistics over minute candles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from wickwork.functions.clock import DAY, utc_date
from wickwork.operators.candles import change_pct
from wickwork.operators.history import with_returns
from wickwork.sequences.scan import last_of, time_block_id, with_position
from wickwork.sequences.smoothing import with_decayed_sums
from wickwork.sequences.windows import with_overlapping_blocks

MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

# A close must cross a band by this fraction of its value, to avoid false breakouts on flat series.
_BREAKOUT_MARGIN = 1e-6
_CANDLES_PER_BLOCK = 4_000


def moving_bands(
    candles: DataFrame, period: int = 20, num_stddev: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands over the last `period` closes and flag breakouts."""
    indexed_candles = with_position(candles, ["symbol"], ["window_start"], _day())
    rolling_window = (
        Window.partitionBy("block", "symbol")
        .orderBy("position")
        .rowsBetween(1 - period, 0)
    )
    close = col("close")
    middle = col("middle")
    width = col("width")
    margin = _BREAKOUT_MARGIN * close
    breakout = (
        when(close - (middle + width) > margin, "above")
        .when((middle - width) - close > margin, "below")
        .when(middle.isNotNull(), "inside")
    )
    return (
        with_overlapping_blocks(
            indexed_candles,
            col("position"),
            max(_CANDLES_PER_BLOCK, period),
            period - 1,
        )
        .withColumns(
            {
                "middle": when(
                    col("position") >= period - 1, avg(close).over(rolling_window)
                ),
                "width": num_stddev * stddev_pop(close).over(rolling_window),
            }
        )
        .filter("is_own")
        .select(
            "symbol",
            "window_start",
            close,
            middle,
            (middle + width).alias("upper_band"),
            (middle - width).alias("lower_band"),
            breakout.alias("breakout"),
        )
    )


def ema_macd(candles: DataFrame) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    Each EMA is tracked as an offset from the close, a decayed sum of price changes. An EMA of an
    EMA is a fixed linear combination of the two single EMAs, so the signal needs no second pass.
    """
    decays = {
        period: 1 - 2 / (period + 1) for period in (MACD_FAST, MACD_SLOW, MACD_SIGNAL)
    }
    price_drop = col("previous_close") - col("close")
    terms = {
        f"gap_{period}": (decay * price_drop, decay) for period, decay in decays.items()
    }

    def ema_offset(period: int) -> Column:
        return col(f"gap_{period}")

    def smoothed_offset(period: int) -> Column:
        inner, outer = decays[period], decays[MACD_SIGNAL]
        numerator = (1 - outer) * inner * ema_offset(period) - (
            1 - inner
        ) * outer * ema_offset(MACD_SIGNAL)
        return numerator / (inner - outer)

    return with_decayed_sums(_with_previous_close(candles), "symbol", terms).select(
        "symbol",
        "window_start",
        "close",
        (col("close") + ema_offset(MACD_FAST)).alias(f"ema_{MACD_FAST}"),
        (col("close") + ema_offset(MACD_SLOW)).alias(f"ema_{MACD_SLOW}"),
        (ema_offset(MACD_FAST) - ema_offset(MACD_SLOW)).alias("macd"),
        (smoothed_offset(MACD_FAST) - smoothed_offset(MACD_SLOW)).alias("macd_signal"),
    )


def rsi_atr(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute RSI and ATR with Wilder's smoothing. Both are null during the warm-up period."""
    decay = (period - 1) / period
    close = col("close")
    previous_close = col("previous_close")
    position = col("position")
    moves = {
        "gain": greatest(close - previous_close, lit(0.0)),
        "loss": greatest(previous_close - close, lit(0.0)),
        "true_range": greatest("high", previous_close) - least("low", previous_close),
    }
    # Scale up the initial moves so their decayed sum equals their simple average at `period`.
    weight = F.pow(lit(decay), least(position - period, lit(0))) / period
    terms = {
        name: (when(position > 0, move * weight), decay) for name, move in moves.items()
    }
    rsi = try_divide(100 * col("gain"), col("gain") + col("loss"))
    return with_decayed_sums(_with_previous_close(candles), "symbol", terms).select(
        "symbol",
        "window_start",
        when(position >= period, coalesce(rsi, lit(50.0))).alias("rsi"),
        when(position >= period, col("true_range")).alias("atr"),
    )


def daily_risk(candles: DataFrame) -> DataFrame:
    """Compute realized volatility, worst minute return and max drawdown per symbol and UTC day."""
    running_day_window = (
        Window.partitionBy("block", "symbol")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    log_return = col("log_return")
    peak = col("peak")
    return (
        with_returns(candles)
        .withColumn("peak", F.max("close").over(running_day_window))
        .groupBy("symbol", "block", utc_date("window_start").alias("trade_date"))
        .agg(
            count("*").alias("candles"),
            count(log_return).alias("returns_count"),
            sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            F.min(log_return).alias("worst_return"),
            F.max((peak - col("close")) / peak).alias("max_drawdown"),
        )
        .drop("block")
    )


def top_movers(candles: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each day's top gainers and losers by percent change from first open to last close."""
    change = col("change_pct")
    rank_window = Window.partitionBy("trade_date", "board").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        candles.groupBy(utc_date("window_start").alias("trade_date"), "symbol")
        .agg(
            min_by("open", "window_start").alias("open"),
            max_by("close", "window_start").alias("close"),
            F.sum(col("close") * col("volume")).alias("turnover"),
        )
        .withColumn("change_pct", change_pct())
        .filter(change != 0)
        .withColumn("board", when(change > 0, "gainers").otherwise("losers"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "trade_date",
            "board",
            "place",
            "symbol",
            "open",
            "close",
            change,
            "turnover",
        )
    )


def _day() -> Column:
    return time_block_id("window_start", DAY)


def _with_previous_close(candles: DataFrame) -> DataFrame:
    """Add `position` and `previous_close` to each candle, regardless of time gaps."""
    aggregates = {"previous_close": last_of("close")}
    return with_position(candles, ["symbol"], ["window_start"], _day(), aggregates)
