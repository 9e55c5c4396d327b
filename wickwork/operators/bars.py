"""Bars sampled by traded notional or price range instead of time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, floor, lit, when

from wickwork.operators.candles import candle_aggregates
from wickwork.operators.feeds import TRADE_ORDER, notional
from wickwork.sequences.scan import (
    with_running_aggregates,
    sum_of,
    time_block_id,
    with_position,
)
from wickwork.sequences.segments import SpreadRule, with_segments
from wickwork.sinks.folders import materialize

# Doubles at or above this value have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def notional_bars(trades: DataFrame, bar_worth: int = 1_000_000) -> DataFrame:
    """Build one bar per `bar_worth` of each symbol's traded notional.

    A very large trade can cause gaps in the bar numbers. Each trade's notional is truncated to an
    integer so that the running total is exact.
    """
    decimal_type = "decimal(38,0)"
    truncated_notional = when(
        notional() < _DOUBLE_INTEGER_THRESHOLD, floor(notional()).cast(decimal_type)
    ).otherwise(notional().try_cast(decimal_type))
    running_totals = with_running_aggregates(
        _select_trade_columns(trades),
        ["symbol"],
        TRADE_ORDER,
        time_block_id("event_ts"),
        {"before": sum_of(truncated_notional)},
        may_crowd=True,
    )
    bar_no = coalesce(call_function("div", col("before"), lit(bar_worth)), lit(0))
    return running_totals.groupBy("symbol", bar_no.alias("bar_no")).agg(
        *_time_range_aggregates(), *candle_aggregates()
    )


def range_bars(trades: DataFrame, ratio: float = 1.005) -> DataFrame:
    """Build bars that close on the first trade where the high is at least `ratio` times the low."""
    indexed = with_position(
        _select_trade_columns(trades),
        ["symbol"],
        TRADE_ORDER,
        time_block_id("event_ts"),
        may_crowd=True,
    )
    segmented = with_segments(
        materialize(
            indexed.select("symbol", "position", "event_ts", "price", "quantity")
        ),
        "symbol",
        "price",
        SpreadRule(lambda low, high: high / low >= ratio),
    )
    return segmented.groupBy("symbol", col("segment").alias("bar_no")).agg(
        *_time_range_aggregates(),
        *candle_aggregates(["position"]),
        (count("closing_spread") > 0).alias("is_complete"),
    )


def _select_trade_columns(trades: DataFrame) -> DataFrame:
    return trades.select("symbol", *TRADE_ORDER, "price", "quantity")


def _time_range_aggregates() -> list[Column]:
    return [F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts")]
