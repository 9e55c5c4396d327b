"""Best bid and ask metrics, and as-of joins of trades to quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lead,
    least,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from wickwork.functions.clock import MINUTE, SECOND, floor_to, to_micros
from wickwork.functions.measures import BASIS_POINTS
from wickwork.operators.feeds import RECORD_ID, TRADE_ORDER
from wickwork.sequences.scan import numeric_block_id
from wickwork.sequences.windows import with_overlapping_time_blocks

# Quotes older than this are considered stale.
QUOTE_LIFETIME = MINUTE

_LIFETIMES_PER_BLOCK = 5


def mid_price() -> Column:
    """Return the midpoint of the bid and ask prices."""
    return (col("bid_price") + col("ask_price")) / 2


def spread_bps() -> Column:
    """Return the quoted spread in basis points of the mid price."""
    return BASIS_POINTS * (col("ask_price") - col("bid_price")) / mid_price()


def with_prevailing_quote(
    trades: DataFrame, quotes: DataFrame, lifetime: timedelta = QUOTE_LIFETIME
) -> DataFrame:
    """As-of join each trade to the latest quote at or before it and add the effective spread.

    Trades are partitioned into time blocks and salted by offset (`lane`), so even a burst of
    simultaneous trades is spread across tasks. Candidate quotes are replicated to each salt bucket.
    """
    block_size = _LIFETIMES_PER_BLOCK * lifetime
    bucket_key = ["block", "symbol", "lane"]
    trade_columns = (*RECORD_ID, "symbol", "event_ts", "price")
    # Both consumers of this DataFrame need all its columns, so they share one decode and shuffle.
    salted_trades = (
        trades.select(
            floor_to(unix_micros("event_ts"), to_micros(block_size)).alias("block"),
            "symbol",
            xxhash64("partition_id", numeric_block_id(col("msg_offset"))).alias("lane"),
            struct(*TRADE_ORDER, "price").alias("trade"),
        )
        .filter(col("block").isNotNull() & col("symbol").isNotNull())
        .repartition(*bucket_key)
    )
    buckets = salted_trades.groupBy(*bucket_key).agg(F.max("trade").alias("last_trade"))
    quote = struct(col("msg_ts").alias("quote_ts"), "bid_price", "ask_price")
    candidate_quotes = (
        with_overlapping_time_blocks(
            _deduplicate_quotes(quotes), "msg_ts", block_size, lifetime
        )
        .join(buckets, ["block", "symbol"])
        .filter(col("msg_ts") <= col("last_trade.event_ts"))
        .select(*bucket_key, quote.alias("quote"))
    )
    asof_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(coalesce("trade.event_ts", "quote.quote_ts"), col("quote").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = (
        salted_trades.unionByName(candidate_quotes, allowMissingColumns=True)
        .withColumn("quote", last("quote", ignorenulls=True).over(asof_window))
        .filter(col("trade").isNotNull())
        .select("symbol", "trade.*", "quote")
    )
    quote_age = unix_micros("event_ts") - unix_micros("quote.quote_ts")
    effective_spread = (
        2 * BASIS_POINTS * F.abs(col("price") - mid_price()) / mid_price()
    )
    return (
        matched.withColumn(
            "quote", when(quote_age <= to_micros(lifetime), col("quote"))
        )
        .select(*trade_columns, "quote.*")
        .withColumn("effective_spread_bps", effective_spread)
    )


def time_weighted_spread(
    quotes: DataFrame, lifetime: timedelta = QUOTE_LIFETIME
) -> DataFrame:
    """Compute the time-weighted average mid price and spread per minute.

    A quote is valid until the next quote, up to `lifetime`, which must not exceed one minute.
    """
    quote_time = unix_micros("msg_ts")
    minute_start = col("block")
    next_quote_time = lead(quote_time).over(
        Window.partitionBy("block", "symbol").orderBy("msg_ts")
    )
    valid_until = least(
        next_quote_time,
        quote_time + to_micros(lifetime),
        minute_start + to_micros(MINUTE),
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("stood")) / F.sum("stood")

    minute_stats = (
        with_overlapping_time_blocks(
            _deduplicate_quotes(quotes), "msg_ts", MINUTE, lifetime
        )
        .withColumn("stood", valid_until - greatest(quote_time, minute_start))
        .filter(col("stood") > 0)
        .groupBy("symbol", "block")
        .agg(
            (F.sum("stood") / to_micros(SECOND)).alias("covered_s"),
            weighted_mean(mid_price()).alias("avg_mid"),
            weighted_mean(spread_bps()).alias("avg_spread_bps"),
        )
    )
    window_start = timestamp_micros(minute_start).alias("window_start")
    return minute_stats.select(
        "symbol", window_start, "covered_s", "avg_mid", "avg_spread_bps"
    )


def _deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the last quote per symbol and timestamp, which bounds the rows in any time range."""
    return (
        quotes.groupBy("msg_ts", "symbol")
        .agg(F.max(struct(*RECORD_ID, "bid_price", "ask_price")).alias("quote"))
        .select("msg_ts", "symbol", "quote.bid_price", "quote.ask_price")
    )
