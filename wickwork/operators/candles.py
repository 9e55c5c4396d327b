"""Aggregate trades into OHLCV candles and roll candles up to longer intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wickwork.functions.clock import (
    DAY,
    INTERVALS,
    MINUTE,
    floor_time,
    interval_start,
    to_micros,
    shift,
)
from wickwork.operators.feeds import OHLCV, TRADE_ORDER
from wickwork.sequences.windows import (
    MAX,
    MIN,
    SUM,
    aggregate_forward_window,
    with_overlapping_time_blocks,
)
from wickwork.sinks.folders import materialize

# Time comes first because Spark sorts on a leading number faster than on a leading string.
CANDLE_KEY = ("window_start", "symbol")
CANDLE_COLUMNS = ("symbol", "window_start", *OHLCV, "trades_count")


def candle_aggregates(order: Sequence[str] = TRADE_ORDER) -> list[Column]:
    """Return the OHLCV and `trades_count` aggregates. Open and close ignore null prices."""
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    priced_sort_key = when(col("price").isNotNull(), sort_key)
    return [
        min_by("price", priced_sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", priced_sort_key).alias("close"),
        F.sum("quantity").alias("volume"),
        count("*").alias("trades_count"),
    ]


def merged_candle_aggregates(
    order: str, closing_order: str | None = None
) -> list[Column]:
    """Return the OHLCV aggregates for merging candles, selecting open and close by `order`.

    For overlapping candles, pass `closing_order` to select the close by a different column.
    """
    return [
        min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", closing_order or order).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def minute_candles(trades: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Build one candle per symbol and minute with trades. Supports batch and streaming input."""
    candles = trades.groupBy(*CANDLE_KEY).agg(*candle_aggregates(), *extra_aggregates)
    return candles.select(
        "symbol", *(name for name in candles.columns if name != "symbol")
    )


def explode_intervals(df: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Emit each row once per interval with a new `window_start`; the original becomes `minute`."""
    windows = (
        struct(
            lit(interval).alias("interval_name"),
            interval_start("minute", interval).alias("window_start"),
        )
        for interval in intervals
    )
    return df.withColumnRenamed("window_start", "minute").select(
        "*", inline(array(*windows))
    )


def roll_up(candles: DataFrame, intervals: Sequence[str] = INTERVALS) -> DataFrame:
    """Roll minute candles up to each interval; `minutes` counts the source candles."""
    # Partition by symbol and day so the exploded rows are partially aggregated before the shuffle.
    by_day = candles.repartition("symbol", floor_time("window_start", DAY))
    return (
        explode_intervals(by_day, intervals)
        .groupBy("interval_name", "symbol", "window_start")
        .agg(
            *merged_candle_aggregates("minute"),
            F.sum("trades_count").alias("trades_count"),
            count("*").alias("minutes"),
        )
    )


def fill_gaps(candles: DataFrame, max_gap: timedelta = 60 * MINUTE) -> DataFrame:
    """Forward-fill gaps with flat candles at the last close, skipping gaps over `max_gap`."""
    lookback = max_gap + MINUTE
    window_spec = Window.partitionBy("block", "symbol").orderBy("window_start")
    start = unix_micros("window_start")
    previous_start = lag(start).over(window_spec)
    fill_from = when(
        start - previous_start <= to_micros(lookback),
        previous_start + to_micros(MINUTE),
    )
    is_filled = col("minute") != start

    def fill_column(name: str, fill_value: Column) -> Column:
        return when(is_filled, fill_value).otherwise(col(name)).alias(name)

    return (
        with_overlapping_time_blocks(
            candles, "window_start", max(DAY, lookback), lookback
        )
        .withColumns(
            {
                "fill_from": coalesce(fill_from, start),
                "last_close": lag("close").over(window_spec),
            }
        )
        .filter("is_own")
        .withColumn(
            "minute", explode(sequence("fill_from", start, lit(to_micros(MINUTE))))
        )
        .select(
            "symbol",
            timestamp_micros("minute").alias("window_start"),
            *(
                fill_column(name, col("last_close"))
                for name in ("open", "high", "low", "close")
            ),
            *(fill_column(name, lit(0)) for name in ("volume", "trades_count")),
            is_filled.alias("is_filled"),
        )
    )


def rolling_ticker(candles: DataFrame, span: timedelta = DAY) -> DataFrame:
    """Compute per-symbol ticker statistics over the trailing `span` at the end of each candle."""
    candles = materialize(candles)
    probes = candles.select(
        "symbol",
        shift("window_start", MINUTE).alias("as_of"),
        shift("window_start", MINUTE - span).alias("window_start"),
    )
    timestamped = candles.withColumns(
        {
            name: struct("window_start", col(name).alias("price"))
            for name in ("open", "close")
        }
    )
    aggregates = dict(
        open=MIN, high=MAX, low=MIN, close=MAX, volume=SUM, trades_count=SUM
    )
    return (
        aggregate_forward_window(
            probes, timestamped, "symbol", "window_start", span, aggregates
        )
        .withColumns({"open": col("open.price"), "close": col("close.price")})
        .select("symbol", "as_of", *aggregates, change_pct().alias("change_pct"))
    )


def change_pct() -> Column:
    """Return the percentage change from open to close."""
    return 100 * (col("close") - col("open")) / col("open")
