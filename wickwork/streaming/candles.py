"""Streaming jobs that aggregate trades into candles and reconcile them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    window,
)

from wickwork.functions.clock import (
    HOUR,
    INTERVALS,
    MINUTE,
    units_since_epoch,
    floor_time,
    to_interval_string,
    shift,
    utc_date,
)
from wickwork.functions.measures import collect_distinct_values, is_true
from wickwork.operators import feeds
from wickwork.operators.candles import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    candle_aggregates,
    explode_intervals,
    merged_candle_aggregates,
    minute_candles,
)
from wickwork.operators.feeds import MESSAGE_ORDER, TRADE_ORDER
from wickwork.operators.reconcile import ohlcv_matches, exchange_values
from wickwork.sinks.tables import DELETED_COLUMN, rebalance_for_write
from wickwork.sources.tables import union_all
from wickwork.streaming.runner import JobRunner, ResultReader, cached

ROLLUP_INTERVALS = ("1m", "5m", "15m", "1h", "1d")

_TRADE_VALUE_COLUMNS = ("price", "quantity", "msg_ts")


def live_candles(runner: JobRunner) -> ResultReader:
    """Upsert one-minute candles from every message with a trade time, even if it has no price."""
    ticks = feeds.decode(runner.read("trade"), feeds.TRADE_FIELDS).dropna(
        subset=["event_ts"]
    )
    windowed_ticks = ticks.withColumn("window_start", floor_time("event_ts", MINUTE))
    grouped_ticks = runner.expiring(windowed_ticks, "window_start", MINUTE).groupBy(
        *CANDLE_KEY
    )
    return runner.upsert("candles", grouped_ticks.agg(*candle_aggregates()), CANDLE_KEY)


def candle_rollup(
    runner: JobRunner, intervals: Sequence[str] = ROLLUP_INTERVALS
) -> ResultReader:
    """Upsert candles for several intervals of up to a day, partitioned by interval and date.

    Trades are aggregated once, into minute candles. Each batch then rebuilds only the longer
    candles that contain a changed minute: intervals up to an hour from the stored minute candles,
    and longer ones from the hourly candles.
    """
    if not set(intervals) <= set(INTERVALS[: INTERVALS.index("1d") + 1]):
        raise ValueError(
            f"streamed candles take intervals from 1m to 1d, not {intervals}"
        )
    stored_intervals = [name for name in INTERVALS if name in {"1m", "1h", *intervals}]
    trades = runner.expiring(feeds.trades(runner.read("trade")), "window_start", MINUTE)
    candles = minute_candles(trades).withColumns(
        {"interval_name": lit("1m"), "trade_date": utc_date("window_start")}
    )
    partition_cols = ["interval_name", "trade_date"]
    table = runner.keyed_table(
        "candles", candles, [*CANDLE_KEY, *partition_cols], partition_cols
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            epoch_hour = units_since_epoch("window_start", HOUR)
            dates, hours = collect_distinct_values(batch, col("trade_date"), epoch_hour)
            stored = table.read_before(
                batch_id, interval_name=["1m", "1h"], trade_date=dates
            )
            grain = when(epoch_hour.isin(hours), "1m").otherwise("1h")
            changed = _rebuild_affected_candles(
                batch, stored.filter(col("interval_name") == grain), stored_intervals
            )
            table.upsert(rebalance_for_write(changed, partition_cols), batch_id)

    runner.each_batch("candles", candles, write_batch, table.log, "update")
    is_requested = col("interval_name").isin(*intervals)
    return (
        lambda: table.read()
        .filter(is_requested)
        .select("interval_name", *CANDLE_COLUMNS)
    )


def final_candles(runner: JobRunner, max_skew: timedelta = 2 * MINUTE) -> ResultReader:
    """Append each minute candle once, when no timely trade can change it, and evict its state.

    A trade is timely if its event time is within `max_skew` of its record timestamp. Two such
    trades can be out of order by twice that, so the watermark delay is `2 * max_skew` plus a
    minute. Other trades go to the `untimely` table and are counted in the query's progress metrics.
    One query decodes and routes the trades, and a second aggregates the `timely` table.
    """
    trades = feeds.trades(runner.read("trade"))
    is_timely = col("msg_ts").between(
        shift("event_ts", -max_skew), shift("event_ts", max_skew)
    )
    observed = trades.observe("untimely_trade", count_if(~is_timely).alias("rows"))
    decoded = observed.select("symbol", *TRADE_ORDER, *_TRADE_VALUE_COLUMNS)
    untimely_sink = runner.table("untimely", decoded)
    timely_sink = runner.table("timely", decoded)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            untimely_sink.append(
                rebalance_for_write(batch.filter(~is_timely), ()), batch_id
            )
            timely_sink.append(batch.filter(is_timely), batch_id)

    runner.each_batch("trades", decoded, route_batch, timely_sink)
    watermark_delay = 2 * max_skew + MINUTE
    candles = (
        runner.follow(timely_sink)
        .withWatermark("event_ts", to_interval_string(watermark_delay))
        .groupBy(window("event_ts", "1 minute"), "symbol")
        .agg(*candle_aggregates())
        .select(
            "symbol",
            col("window.start").alias("window_start"),
            *feeds.OHLCV,
            "trades_count",
        )
    )
    return runner.append("candles", candles)


def sliding_moves(
    runner: JobRunner, length: timedelta = 5 * MINUTE, alert_ratio: float = 1.01
) -> ResultReader:
    """Upsert windows that slide by a minute, flagging high/low ratios of at least `alert_ratio`."""
    windows = (
        runner.expiring(feeds.trades(runner.read("trade")), "event_ts")
        .groupBy("symbol", window("event_ts", to_interval_string(length), "1 minute"))
        .agg(
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            (F.sum(feeds.notional()) / F.sum("quantity")).alias("vwap"),
            count("*").alias("trades_count"),
        )
        .select(
            "symbol",
            col("window.start").alias("window_start"),
            *("high", "low", "vwap", "trades_count"),
            (col("high") / col("low") >= alert_ratio).alias("is_alert"),
        )
    )
    return runner.upsert("windows", windows, CANDLE_KEY)


def reconcile_alerts(runner: JobRunner) -> ResultReader:
    """Maintain a table of the minutes where the computed candle differs from the exchange's.

    Both streams feed one aggregation, so either side may arrive first, and a message that resolves
    a mismatch deletes its alert.
    """
    trades = feeds.trades(runner.read("trade")).select(
        *CANDLE_KEY, *TRADE_ORDER, *_TRADE_VALUE_COLUMNS
    )
    exchange_candles = (
        feeds.closed_klines(runner.read("kline"))
        .filter(col("interval_name") == "1m")
        .select(*CANDLE_KEY, *MESSAGE_ORDER, exchange_values().alias("exchange"))
    )
    streams = (
        runner.expiring(df, "window_start", MINUTE, label)
        for label, df in {"trade": trades, "kline": exchange_candles}.items()
    )
    on_exchange = col("exchange").isNotNull()
    latest_exchange_candle = max_by(
        "exchange", when(on_exchange, struct(*MESSAGE_ORDER))
    )
    status = (
        when(~on_exchange, "only_computed")
        .when(
            col("volume").isNull(),
            when(~is_true(col("ex_volume") == 0), "only_exchange"),
        )
        .when(~ohlcv_matches(), "mismatch")
    )
    alerts = (
        union_all(streams)
        .groupBy(*CANDLE_KEY)
        .agg(*candle_aggregates(), latest_exchange_candle.alias("exchange"))
        .select("*", "exchange.*")
        .withColumn("status", status)
        .select(
            "symbol",
            "window_start",
            "status",
            "close",
            "volume",
            "ex_close",
            "ex_volume",
        )
        .withColumn(DELETED_COLUMN, col("status").isNull())
    )
    return runner.upsert("alerts", alerts, CANDLE_KEY)


def _rebuild_affected_candles(
    updates: DataFrame, stored: DataFrame, intervals: Sequence[str]
) -> DataFrame:
    """Fully recompute the candles of `intervals` that contain a minute candle from `updates`.

    `stored` has minute candles for the changed hours and hourly candles for the rest of those days.
    This bounds the number of rows per symbol and day, and one shuffle serves every interval.
    """
    latest_values = max_by(
        struct(*feeds.OHLCV, "trades_count", "is_changed"), "is_changed"
    )
    source_candles = (
        updates.withColumn("is_changed", lit(True))
        .unionByName(stored.withColumn("is_changed", lit(False)))
        .repartition("symbol", "trade_date")
        .groupBy(*CANDLE_KEY, "trade_date")
        .agg(latest_values.alias("newest"))
        .select(*CANDLE_KEY, "trade_date", "newest.*")
    )
    return (
        explode_intervals(source_candles, intervals)
        .groupBy(*CANDLE_KEY, "interval_name", "trade_date")
        .agg(
            *merged_candle_aggregates("minute"),
            F.sum("trades_count").alias("trades_count"),
            F.max("is_changed").alias("is_changed"),
        )
        .filter("is_changed")
    )
