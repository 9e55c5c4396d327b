"""Futures-specific operators: funding, open interest, mark prices and liquidations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from wickwork.functions.clock import HOUR, MINUTE, SECOND, WEEK, floor_time
from wickwork.functions.measures import BASIS_POINTS, sum_if
from wickwork.operators import feeds
from wickwork.operators.feeds import MESSAGE_ORDER
from wickwork.sequences.scan import (
    last_of,
    with_running_aggregates,
    sum_of,
    time_block_id,
)
from wickwork.sequences.windows import (
    MAX,
    MIN,
    SUM,
    aggregate_forward_window,
    asof_join_with_tolerance,
)
from wickwork.sinks.folders import materialize

FUNDINGS_PER_YEAR = 3 * 365

# Maps each minute panel column to its source feed type.
_PANEL_READINGS = {
    "mark_price": "mark_price",
    "open_interest": "open_interest",
    "long_short_ratio": "long_short",
}


def with_previous_interest(readings: DataFrame) -> DataFrame:
    """Add the symbol's previous non-null open interest to each reading."""
    valid_interest = when(col("symbol").isNotNull(), col("open_interest"))
    return with_running_aggregates(
        readings,
        ["symbol"],
        MESSAGE_ORDER,
        time_block_id("msg_ts"),
        {"previous_interest": last_of(valid_interest)},
        may_crowd=True,
    )


def funding_settlements(announcements: DataFrame) -> DataFrame:
    """Return the latest announced rate per funding time, with each symbol's cumulative rate."""
    latest = F.max(struct(*MESSAGE_ORDER, "funding_rate"))
    settlements = announcements.groupBy(
        "symbol", col("next_funding_ts").alias("funding_ts")
    ).agg(
        count("*").alias("announcements"),
        latest["funding_rate"].alias("funding_rate"),
        latest["msg_ts"].alias("announced_at"),
        (latest["funding_rate"] * (100 * FUNDINGS_PER_YEAR)).alias("annual_pct"),
    )
    return with_running_aggregates(
        materialize(settlements),
        ["symbol"],
        ["funding_ts"],
        time_block_id("funding_ts", WEEK),
        {"cumulative_rate": sum_of("funding_rate")},
        inclusive=True,
    )


def with_post_liquidation_trades(
    liquidations: DataFrame, trades: DataFrame, duration: timedelta = 10 * SECOND
) -> DataFrame:
    """Add the count, volume, low and high of the symbol's trades following each liquidation.

    The window is the half-open interval `[msg_ts, msg_ts + duration)`.
    """
    join_keys = ["msg_ts", "symbol"]
    trade_stats = trades.groupBy(col("event_ts").alias("msg_ts"), "symbol").agg(
        count("*").alias("trades_count"),
        F.sum("quantity").alias("volume"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    aggregates = {"trades_count": SUM, "volume": SUM, "low": MIN, "high": MAX}
    liquidation_times = liquidations.select(*join_keys).distinct()
    window_stats = aggregate_forward_window(
        liquidation_times, trade_stats, "symbol", "msg_ts", duration, aggregates
    )
    joined = liquidations.join(window_stats, join_keys).select(
        *liquidations.columns, *aggregates
    )
    return joined.fillna(0, ["trades_count", "volume"])


def minute_panel(
    candles: DataFrame, records: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """Join minute candles to the mixed topic's latest readings and per-minute liquidation totals.

    A reading is used only if it is positive and at most `max_age` old at the end of the minute.
    """

    def last_positive(name: str) -> Column:
        return max_by(name, when(col(name) > 0, struct(*MESSAGE_ORDER))).alias(name)

    fields = {**_PANEL_READINGS, "price": "liquidation", "quantity": "liquidation"}
    readings = (
        feeds.mixed_feed_rows(records, fields)
        .groupBy(floor_time("msg_ts", MINUTE).alias("window_start"), "symbol")
        .agg(
            *map(last_positive, _PANEL_READINGS),
            sum_if(feeds.has_positive_amounts(), feeds.notional()).alias("liquidated"),
        )
    )
    closes = candles.select("symbol", "window_start", "close", "volume")
    tolerances = {
        **dict.fromkeys(_PANEL_READINGS, max_age - MINUTE),
        "liquidated": timedelta(0),
    }
    mark_price = col("mark_price")
    return asof_join_with_tolerance(
        closes, readings, "symbol", "window_start", tolerances
    ).select(
        *closes.columns,
        *_PANEL_READINGS,
        (BASIS_POINTS * (col("close") - mark_price) / mark_price).alias("basis_bps"),
        coalesce("liquidated", lit(0.0)).alias("liquidated_notional"),
    )
