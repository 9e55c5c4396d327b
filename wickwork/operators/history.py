"""Deduplication, gap detection and returns for the warehouse's append-only candle history."""

from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    log,
    max_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from wickwork.functions.clock import DAY, MINUTE, to_micros
from wickwork.functions.measures import is_true
from wickwork.operators.feeds import OHLCV
from wickwork.sequences.scan import (
    last_of,
    with_running_aggregates,
    time_block_id,
    with_position,
)
from wickwork.sequences.windows import with_overlapping_time_blocks
from wickwork.sinks.folders import materialize

# Maps candle columns to their warehouse column names.
STORED_NAMES = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
    "trades_count": "trades_count",
}


def latest_candles(history: DataFrame) -> DataFrame:
    """Return the latest version of each candle with a non-null symbol, without validating it."""
    with_symbol = history.filter(col("symbol").isNotNull())
    return with_symbol.groupBy("symbol", "window_start").agg(
        *_latest_value_aggregates()
    )


def valid_candles(history: DataFrame) -> DataFrame:
    """Return the latest candle versions whose prices and volume are finite and positive.

    There is no fallback to an older version when the latest is invalid.
    """
    return latest_candles(history).filter(is_valid_candle())


def is_valid_candle() -> Column:
    """Check whether a candle's prices and volume are all finite and positive."""
    # Spark sorts NaN above infinity, so the upper bound excludes both.
    return reduce(and_, ((col(name) > 0) & (col(name) < inf) for name in OHLCV))


def compacted(history: DataFrame) -> DataFrame:
    """Compact the history to the latest row per candle, with version counts and a validity flag."""
    low, high = col("low"), col("high")
    in_range = col("open").between(low, high) & col("close").between(low, high)
    return (
        history.groupBy("symbol", "window_start")
        .agg(
            *_latest_value_aggregates(),
            F.max("batch_id").alias("batch_id"),
            count_distinct("batch_id").alias("versions"),
            count("*").alias("stored_rows"),
        )
        .withColumn(
            "is_sound",
            is_true(col("symbol").isNotNull() & is_valid_candle() & in_range),
        )
        .withColumnsRenamed(STORED_NAMES)
    )


def missing_ranges(candles: DataFrame) -> DataFrame:
    """Find gaps in each symbol's series: minutes for which only other symbols have candles.

    Minutes with no candles for any symbol are excluded, since no job was running then.
    `before_ts` is null for a gap that extends to the end of the history.
    """
    candle_keys = materialize(candles.select("symbol", "window_start"))
    day_block = time_block_id("window_start", DAY)
    active_minutes = candle_keys.select("window_start").distinct()
    indexed_minutes = materialize(
        with_position(active_minutes, [], ["window_start"], day_block)
    )
    lag_aggregates = {
        "after_ts": last_of("window_start"),
        "after_position": last_of("position"),
    }
    missing_minutes = col("position") - col("after_position") - 1
    indexed_candles = candle_keys.join(indexed_minutes, "window_start")
    trailing_gaps = indexed_candles.groupBy("symbol").agg(
        F.max("window_start").alias("after_ts"),
        (indexed_minutes.count() - 1 - F.max("position")).alias("missing_minutes"),
    )
    return (
        with_running_aggregates(
            indexed_candles, ["symbol"], ["window_start"], day_block, lag_aggregates
        )
        .select(
            "symbol",
            "after_ts",
            col("window_start").alias("before_ts"),
            missing_minutes.alias("missing_minutes"),
        )
        .unionByName(trailing_gaps, allowMissingColumns=True)
        .filter(col("missing_minutes") > 0)
    )


def with_returns(candles: DataFrame) -> DataFrame:
    """Add `log_return` relative to the candle exactly one minute earlier, or null if it is missing.

    The output is partitioned by symbol and `block`, the start of the UTC day in microseconds.
    """
    previous_minute_window = (
        Window.partitionBy("block", "symbol")
        .orderBy(unix_micros("window_start"))
        .rangeBetween(-to_micros(MINUTE), -to_micros(MINUTE))
    )
    return (
        with_overlapping_time_blocks(candles, "window_start", DAY, MINUTE)
        .withColumn(
            "log_return",
            log(col("close") / F.max("close").over(previous_minute_window)),
        )
        .filter("is_own")
        .drop("is_own")
    )


def daily_return_series(candles: DataFrame) -> DataFrame:
    """Collect log returns into one row per symbol and `day` that has candles.

    `returns` and `minutes` (minute of day) are parallel arrays of at most 1,440 elements.
    """
    minute_of_day = (unix_micros("window_start") - col("block")) / to_micros(MINUTE)
    log_return = col("log_return")
    point = struct(
        minute_of_day.cast("int").alias("minutes"), log_return.alias("returns")
    )
    points = collect_list(when(log_return.isNotNull(), point))
    return (
        with_returns(candles)
        .groupBy("block", "symbol")
        .agg(sort_array(points).alias("points"))
        .select("symbol", col("block").alias("day"), "points.minutes", "points.returns")
    )


def _latest_value_aggregates() -> list[Column]:
    # Each batch contains one version of a candle, so all columns come from the same version.
    return [
        max_by(stored_name, "batch_id").alias(name)
        for name, stored_name in STORED_NAMES.items()
    ]
