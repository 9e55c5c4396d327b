"""Reconcile computed candles with exchange klines and check the klines for internal consistency."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from wickwork.functions.clock import (
    HOUR,
    INTERVALS,
    MILLISECOND,
    MINUTE,
    units_since_epoch,
    interval_end,
    shift,
    utc_date,
)
from wickwork.functions.measures import is_true, value_digest
from wickwork.operators.candles import CANDLE_KEY, merged_candle_aggregates
from wickwork.operators.feeds import MESSAGE_ORDER, OHLCV, RECORD_ID
from wickwork.sinks.folders import materialize

# Relative to the exchange value, or absolute below 1. Allows for floating-point summation order.
TOLERANCE = 1e-9

EXCHANGE_OHLCV = tuple(f"ex_{name}" for name in OHLCV)


def is_close(actual: Column, expected: Column) -> Column:
    """Return whether two values are equal within `TOLERANCE`. False if either is null."""
    return is_true(
        F.abs(actual - expected) <= TOLERANCE * greatest(lit(1.0), F.abs(expected))
    )


def ohlcv_matches(get_column: Callable[[str], Column] = col) -> Column:
    """Return whether all OHLCV values match their `ex_` counterparts within the tolerance."""
    return reduce(
        and_, (is_close(get_column(name), col(f"ex_{name}")) for name in OHLCV)
    )


def exchange_values() -> Column:
    """Return a kline's OHLCV values and trade count as a struct with `ex_`-prefixed fields."""
    return struct(*(col(name).alias(f"ex_{name}") for name in (*OHLCV, "trades")))


def exchange_minutes(closed_klines: DataFrame) -> DataFrame:
    """Return the latest version of each one-minute exchange candle, in `ex_` columns."""
    return _latest_closed_klines(
        closed_klines.filter(col("interval_name") == "1m"), *CANDLE_KEY
    )


def latest_klines(klines: DataFrame) -> DataFrame:
    """Return the latest kline per symbol and interval. Closing messages override later updates."""
    is_closed = is_true(col("is_candle_closed"))
    state = when(is_closed, "closed").otherwise("in_progress").alias("state")
    latest = max_by(
        struct("window_start", "close", "volume", state),
        struct("window_start", is_closed, *MESSAGE_ORDER),
    )
    keys = ("symbol", "interval_name")
    return klines.groupBy(*keys).agg(latest.alias("newest")).select(*keys, "newest.*")


def restatements(closed_klines: DataFrame) -> DataFrame:
    """Return closing messages that revise a candle's previous one, with the old and new values.

    Messages with the same timestamp and values are treated as retries and deduplicated.
    """
    candle_keys = (*CANDLE_KEY, "interval_name")
    candle_window = Window.partitionBy(*candle_keys).orderBy("msg_ts", "record")
    old = col("old")
    changed_fields = (when(~old[name].eqNullSafe(col(name)), name) for name in OHLCV)
    return (
        closed_klines.groupBy(*candle_keys, "msg_ts", *OHLCV)
        .agg(F.min(struct(*RECORD_ID)).alias("record"))
        .withColumn("old", lag(struct("msg_ts", *OHLCV)).over(candle_window))
        .filter(old.isNotNull())
        .select(
            "symbol",
            "interval_name",
            "window_start",
            old["msg_ts"].alias("stated_at"),
            col("msg_ts").alias("restated_at"),
            concat_ws(",", *changed_fields).alias("changed"),
            *(old[name].alias(f"old_{name}") for name in OHLCV),
            *OHLCV,
        )
        .filter(col("changed") != "")
    )


def reconcile_candles(candles: DataFrame, exchange_candles: DataFrame) -> DataFrame:
    """Compare computed and exchange candles per minute, reporting a status and mismatched fields.

    The trade count difference is reported but does not affect the status: the exchange counts
    fills, and one trade message may contain several.
    """
    status = (
        when(col("on_exchange").isNull(), "only_computed")
        .when(col("trades_count").isNull(), "only_exchange")
        .when(ohlcv_matches(), "match")
        .otherwise("mismatch")
    )
    mismatches = (when(~is_close(col(name), col(f"ex_{name}")), name) for name in OHLCV)
    return (
        _join_exchange_candles(candles, exchange_candles)
        .withColumn("status", status)
        .select(
            "symbol",
            "window_start",
            *OHLCV,
            *EXCHANGE_OHLCV,
            "status",
            when(col("status") == "mismatch", concat_ws(",", *mismatches)).alias(
                "differing"
            ),
            (col("trades_count") - col("ex_trades")).alias("trades_diff"),
        )
    )


def daily_reconciliation_summary(
    trades: DataFrame, exchange_candles: DataFrame
) -> DataFrame:
    """Count candles per symbol and day by reconciliation outcome (match or cause of mismatch)."""

    def get_deduplicated_column(name: str) -> Column:
        return col(f"single_{name}" if name in ("close", "volume") else name)

    dedup_volume = col("single_volume")
    ex_volume = col("ex_volume")
    cause = (
        when(col("on_exchange").isNull(), "only_computed")
        .when(
            col("volume").isNull(),
            when(ex_volume == 0, "quiet").otherwise("only_exchange"),
        )
        .when(ohlcv_matches(), "match")
        .when(ohlcv_matches(get_deduplicated_column), "retries")
        .when(
            (dedup_volume < ex_volume) & ~is_close(dedup_volume, ex_volume),
            "missed_trades",
        )
        .otherwise("other")
    )
    return (
        _join_exchange_candles(
            _candles_with_and_without_retries(trades), exchange_candles
        )
        .groupBy(
            "symbol", utc_date("window_start").alias("trade_date"), cause.alias("cause")
        )
        .agg(count("*").alias("candles"))
    )


def interval_consistency(closed_klines: DataFrame) -> DataFrame:
    """Validate each longer-interval exchange candle against the rollup of its minute candles.

    The range join is bucketed by hour, so each minute is only compared with nearby candles.
    """
    valid = closed_klines.dropna(subset=OHLCV).filter(
        col("interval_name").isin(*INTERVALS)
    )
    deduplicated = materialize(
        _latest_closed_klines(valid, *CANDLE_KEY, "interval_name")
    )
    is_minute = col("interval_name") == "1m"
    has_volume = col("ex_volume") > 0
    minute_candles = deduplicated.filter(is_minute).select(
        col("symbol").alias("minute_symbol"),
        col("window_start").alias("minute"),
        when(has_volume, col("window_start")).alias("traded_minute"),
        *(when(has_volume, col(f"ex_{name}")).alias(name) for name in OHLCV),
    )
    window_ends = (
        when(col("interval_name") == interval, interval_end("window_start", interval))
        for interval in INTERVALS
    )
    hour_buckets = sequence(
        units_since_epoch("window_start", HOUR),
        units_since_epoch(shift("window_end", -MILLISECOND), HOUR),
    )
    longer_candles = (
        deduplicated.filter(~is_minute)
        .withColumn("window_end", coalesce(*window_ends))
        .withColumn("hour", explode(hour_buckets))
    )
    join_condition = (
        (col("hour") == units_since_epoch("minute", HOUR))
        & (col("symbol") == col("minute_symbol"))
        & (col("minute") >= col("window_start"))
        & (col("minute") < col("window_end"))
    )
    expected = units_since_epoch("window_end", MINUTE) - units_since_epoch(
        "window_start", MINUTE
    )
    is_match = when(col("volume").isNull(), col("ex_volume") == 0).otherwise(
        ohlcv_matches()
    )
    status = when(col("minutes_found") != expected, "incomplete").when(
        is_match, "match"
    )
    return (
        longer_candles.join(minute_candles, join_condition, "left")
        .groupBy(*CANDLE_KEY, "interval_name", "window_end", *EXCHANGE_OHLCV)
        .agg(
            count("minute").alias("minutes_found"),
            *merged_candle_aggregates("traded_minute"),
        )
        .select(
            "symbol",
            "interval_name",
            "window_start",
            expected.alias("minutes_expected"),
            "minutes_found",
            status.otherwise("mismatch").alias("status"),
        )
    )


def _latest_closed_klines(closed_klines: DataFrame, *keys: str) -> DataFrame:
    latest = max_by(exchange_values(), struct(*MESSAGE_ORDER))
    return (
        closed_klines.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")
    )


def _join_exchange_candles(
    candles: DataFrame, exchange_candles: DataFrame
) -> DataFrame:
    return candles.join(
        exchange_candles.withColumn("on_exchange", lit(True)), list(CANDLE_KEY), "full"
    )


def _candles_with_and_without_retries(trades: DataFrame) -> DataFrame:
    """Build minute candles, plus their close and volume after deduplicating identical messages."""
    record_id = struct(*RECORD_ID)
    messages = trades.groupBy(
        "event_ts", *CANDLE_KEY, "price", "quantity", value_digest()
    ).agg(
        F.min(record_id).alias("first"),
        F.max(record_id).alias("last"),
        count("*").alias("copies"),
    )
    first_occurrence = struct("event_ts", "first")
    last_occurrence = struct("event_ts", "last")
    return messages.groupBy(*CANDLE_KEY).agg(
        min_by("price", first_occurrence).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", last_occurrence).alias("close"),
        F.sum(col("quantity") * col("copies")).alias("volume"),
        max_by("price", first_occurrence).alias("single_close"),
        F.sum("quantity").alias("single_volume"),
    )
