"""Fully rebuild candle tables. Each run writes a new snapshot that supersedes the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickwork.functions.clock import INTERVALS, utc_date
from wickwork.operators import candles, feeds
from wickwork.operators.history import compacted
from wickwork.sinks.tables import rebalance_for_write, publish


def backfill(
    records: DataFrame, output_path: str, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Write candles built from trade records, partitioned by interval, and read them back.

    Trades are scanned once to build minute candles, which are rolled up into longer intervals.
    """
    minute_candles = candles.minute_candles(feeds.trades(records))
    rolled_up = candles.roll_up(minute_candles, intervals).drop("minutes")
    partition_cols = ["interval_name"]
    return publish(
        rebalance_for_write(rolled_up, partition_cols), output_path, partition_cols
    )


def compact_history(history: DataFrame, output_path: str) -> DataFrame:
    """Write the latest version of each candle, partitioned by date, and read the result back."""
    partition_cols = ["trade_date"]
    latest_candles = compacted(history).withColumn(
        "trade_date", utc_date("window_start")
    )
    return publish(
        rebalance_for_write(latest_candles, partition_cols), output_path, partition_cols
    ).drop(*partition_cols)
