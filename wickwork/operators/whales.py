"""Whale (very large) trades: alerts, share of turnover, sweeps and price impact."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    try_divide,
    try_sum,
    unix_micros,
    when,
)

from wickwork.functions.clock import HOUR, MILLISECOND, SECOND, floor_time, to_micros
from wickwork.functions.measures import BASIS_POINTS, sum_if
from wickwork.operators.feeds import RECORD_ID, TRADE_ORDER, notional, taker_side
from wickwork.sequences.scan import (
    last_of,
    numeric_block_id,
    with_running_aggregates,
    time_block_id,
    with_position,
)
from wickwork.sequences.windows import with_overlapping_blocks
from wickwork.sinks.folders import materialize

WHALE_NOTIONAL = 100_000.0
HORIZONS_S = (1, 10, 60, 300)

_TRADES_PER_BLOCK = 4_000


def whale_trades(trades: DataFrame, threshold: float = WHALE_NOTIONAL) -> DataFrame:
    """Return trades with notional >= `threshold`, with their taker side. Supports streaming."""
    return trades.filter(notional() >= threshold).select(*_alert_columns())


def thresholds_from_history(candles: DataFrame, multiplier: float = 20.0) -> DataFrame:
    """Compute each symbol's `threshold` as a multiple of the mean trade notional in its candles."""
    turnover = F.sum(col("close") * col("volume"))
    trade_count = try_sum("trades_count")
    nonempty = candles.filter(col("trades_count") > 0)
    return nonempty.groupBy("symbol").agg(
        (multiplier * turnover / trade_count).alias("threshold")
    )


def whales_per_symbol(
    trades: DataFrame, thresholds: DataFrame, default_threshold: float = WHALE_NOTIONAL
) -> DataFrame:
    """Return trades whose notional is at least their symbol's `threshold`.

    Symbols without a threshold use `default_threshold`. Supports streaming.
    """
    return (
        trades.join(materialize(thresholds), "symbol", "left")
        .fillna(float(default_threshold), ["threshold"])
        .filter(notional() >= col("threshold"))
        .select(*_alert_columns(), "threshold")
    )


def hourly_volume(trades: DataFrame, threshold: float = WHALE_NOTIONAL) -> DataFrame:
    """Aggregate whale volume per symbol and hour, by side and as a share of total turnover."""
    is_whale = notional() >= threshold
    return trades.groupBy(
        "symbol", floor_time("event_ts", HOUR).alias("window_start")
    ).agg(
        F.sum(notional()).alias("notional"),
        count_if(is_whale).alias("whale_trades"),
        sum_if(is_whale, "quantity").alias("whale_volume"),
        sum_if(is_whale & (taker_side() == "BUY"), notional()).alias(
            "whale_buy_notional"
        ),
        sum_if(is_whale & (taker_side() == "SELL"), notional()).alias(
            "whale_sell_notional"
        ),
        try_divide(sum_if(is_whale, notional()), F.sum(notional())).alias(
            "whale_share"
        ),
    )


def relative_size(
    trades: DataFrame,
    multiplier: float = 20.0,
    lookback: int = 100,
    min_history: int = 20,
) -> DataFrame:
    """Return trades whose notional is at least `multiplier` times the rolling mean.

    The mean covers the symbol's previous `lookback` trades.
    """
    notionals = trades.select("symbol", *TRADE_ORDER, notional().alias("notional"))
    numbered = with_position(
        notionals, ["symbol"], TRADE_ORDER, time_block_id("event_ts"), may_crowd=True
    )
    lookback_window = (
        Window.partitionBy("block", "symbol")
        .orderBy("position")
        .rowsBetween(-lookback, -1)
    )
    is_outlier = col("notional") >= multiplier * col("baseline")
    return (
        with_overlapping_blocks(
            numbered, col("position"), max(_TRADES_PER_BLOCK, lookback), lookback
        )
        .withColumn("baseline", avg("notional").over(lookback_window))
        .filter(col("is_own") & (col("position") >= min_history) & is_outlier)
        .select(
            *RECORD_ID,
            "symbol",
            "event_ts",
            "notional",
            "baseline",
            try_divide("notional", "baseline").alias("multiple"),
        )
    )


def detect_sweeps(
    trades: DataFrame,
    threshold: float = WHALE_NOTIONAL,
    max_gap: timedelta = 100 * MILLISECOND,
) -> DataFrame:
    """Find runs of two or more rapid same-side trades with total notional of at least `threshold`.

    Uses gaps and islands: each symbol's trades are numbered once overall, and again among those on
    the same side as the previous trade and within `max_gap` of it. The difference between the two
    numbers is constant within a run and increases between runs.
    """
    trade = struct(*TRADE_ORDER, "side", "price", "notional")
    trades_with_side = trades.select(
        "symbol",
        *TRADE_ORDER,
        taker_side().alias("side"),
        "price",
        notional().alias("notional"),
    ).dropna(subset=["side"])
    gap_micros = unix_micros("event_ts") - unix_micros("previous.event_ts")
    continuations = materialize(
        with_position(
            trades_with_side,
            ["symbol"],
            TRADE_ORDER,
            time_block_id("event_ts"),
            {"previous": last_of(trade)},
            may_crowd=True,
        )
        .filter(
            (col("previous.side") == col("side")) & (gap_micros <= to_micros(max_gap))
        )
        .select(
            "symbol",
            col("position").alias("trade_no"),
            "previous",
            trade.alias("trade"),
        )
    )
    trade_no = col("trade_no")
    return (
        with_position(
            continuations, ["symbol"], ["trade_no"], numeric_block_id(trade_no)
        )
        .groupBy((trade_no - col("position")).alias("run"), "symbol")
        .agg(
            min_by("previous", trade_no).alias("first"),
            max_by("trade", trade_no).alias("last"),
            (count("*") + 1).alias("trades_count"),
            F.sum("trade.notional").alias("after_first"),
        )
        .select(
            "first.partition_id",
            "first.msg_offset",
            "symbol",
            "first.side",
            col("first.event_ts").alias("start_ts"),
            col("last.event_ts").alias("end_ts"),
            col("first.price").alias("first_price"),
            col("last.price").alias("last_price"),
            "trades_count",
            (col("first.notional") + col("after_first")).alias("notional"),
        )
        .filter(col("notional") >= threshold)
    )


def price_impact(
    trades: DataFrame,
    threshold: float = WHALE_NOTIONAL,
    horizons_s: Sequence[int] = HORIZONS_S,
) -> DataFrame:
    """Compute each whale trade's side-adjusted price impact at the last trade within each horizon.

    Every trade is emitted at its event time with a null horizon. Whale trades also emit a probe
    row at the end of each horizon to look up the latest price.
    """
    horizon = col("horizon_s")
    null_horizon = array(lit(None).cast("int"))
    horizons = when(
        notional() >= threshold, concat(null_horizon, lit(list(horizons_s)))
    )
    horizon_micros = coalesce(horizon.cast("long") * to_micros(SECOND), lit(0))
    events = trades.select(
        *RECORD_ID,
        explode(horizons.otherwise(null_horizon)).alias("horizon_s"),
        "symbol",
        "event_ts",
        taker_side().alias("side"),
        "price",
    )
    with_last_trade = with_running_aggregates(
        events.withColumn(
            "at", timestamp_micros(unix_micros("event_ts") + horizon_micros)
        ),
        ["symbol"],
        ["at", "horizon_s", *RECORD_ID],
        time_block_id("at"),
        {"later": last_of(when(horizon.isNull(), struct("event_ts", "price")))},
        may_crowd=True,
    )
    later_price = when(col("later.event_ts") > col("event_ts"), col("later.price"))
    change_bps = BASIS_POINTS * (later_price - col("price")) / col("price")
    side = col("side")
    return with_last_trade.filter(horizon.isNotNull()).select(
        *events.columns,
        later_price.alias("later_price"),
        when(side == "BUY", change_bps)
        .when(side == "SELL", 0 - change_bps)
        .alias("impact_bps"),
    )


def _alert_columns() -> list[Column | str]:
    trade_cols = (*RECORD_ID, "symbol", "event_ts", "price", "quantity")
    return [*trade_cols, notional().alias("notional"), taker_side().alias("side")]
