"""Order book state and metrics derived from incremental price level updates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from wickwork.functions.clock import (
    MINUTE,
    units_since_epoch,
    floor_time,
    to_micros,
    utc_date,
)
from wickwork.functions.measures import sum_if
from wickwork.operators.feeds import MESSAGE_ORDER, notional
from wickwork.sequences.spans import aggregate_covering_spans
from wickwork.sinks.folders import materialize

SIDES = ("bid", "ask")
LEVEL_KEY = ("price", "side", "symbol")
LEVEL_ORDER = (*MESSAGE_ORDER, "entry_no")


def imbalance(levels: DataFrame) -> DataFrame:
    """Aggregate updates, removals and quoted notional for each side, per symbol and minute."""
    quantity = col("quantity")
    minute_stats = levels.groupBy("symbol", "window_start").agg(
        *(
            count_if(_is_side(side) & (quantity > 0)).alias(f"{side}_updates")
            for side in SIDES
        ),
        *(
            count_if(_is_side(side) & (quantity == 0)).alias(f"{side}_removals")
            for side in SIDES
        ),
        *(
            sum_if(_is_side(side), notional()).alias(f"{side}_notional")
            for side in SIDES
        ),
    )
    total_notional = col("bid_notional") + col("ask_notional")
    return minute_stats.withColumn(
        "bid_share", try_divide("bid_notional", total_notional)
    )


def latest_levels(levels: DataFrame) -> DataFrame:
    """Return the latest update for each price level, including removals. Supports streaming."""
    last_update = F.max(struct(*LEVEL_ORDER, "quantity")).alias("last")
    updated_at = col("last.msg_ts").alias("updated_at")
    latest = levels.groupBy(*LEVEL_KEY).agg(last_update)
    return latest.select("symbol", "side", "price", "last.quantity", updated_at)


def top_of_book(levels: DataFrame) -> DataFrame:
    """Return the best bid and ask and the live level counts at the end of each active minute.

    Instead of replaying the book, each level is treated as live from one update to the next, and
    a minute's book is aggregated from the intervals that cover it.
    """
    updates = materialize(
        levels.groupBy(
            *LEVEL_KEY, units_since_epoch("window_start", MINUTE).alias("minute")
        ).agg(max_by("quantity", struct(*LEVEL_ORDER)).alias("quantity"))
    )
    first_minute, last_minute = (
        updates.agg(F.min("minute"), F.max("minute")).fillna(0).first()
    )
    origin = first_minute - 1
    updates = updates.withColumn("at", col("minute") - origin)
    books = aggregate_covering_spans(
        updates.select("symbol", "at").distinct(),
        _live_intervals(updates),
        "symbol",
        [
            F.max("best_bid").alias("best_bid"),
            max_by("best_bid_qty", "best_bid").alias("best_bid_qty"),
            F.min("best_ask").alias("best_ask"),
            min_by("best_ask_qty", "best_ask").alias("best_ask_qty"),
            coalesce(F.sum("bid_levels"), lit(0)).alias("bid_levels"),
            coalesce(F.sum("ask_levels"), lit(0)).alias("ask_levels"),
        ],
        last_point=last_minute - origin,
    )
    window_start = timestamp_micros((col("at") + origin) * to_micros(MINUTE))
    metric_cols = books.drop("symbol", "at").columns
    return books.select("symbol", window_start.alias("window_start"), *metric_cols)


def quote_agreement(book_tops: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count, per symbol and day, the minutes whose closing book matches the last exchange quote.

    The book is reconstructed without a snapshot, so missed updates leave stale levels. These appear
    as a best price that is better than the quoted one, or as a crossed book.
    """
    minute = floor_time("msg_ts", MINUTE).alias("window_start")
    last_quote = F.max(struct(*MESSAGE_ORDER, "bid_price", "ask_price")).alias("quote")
    bid, ask = col("best_bid"), col("best_ask")
    quoted_bid = col("quote.bid_price")
    quoted_ask = col("quote.ask_price")
    return (
        book_tops.join(
            quotes.groupBy(minute, "symbol").agg(last_quote), ["window_start", "symbol"]
        )
        .groupBy("symbol", utc_date("window_start").alias("trade_date"))
        .agg(
            count("*").alias("minutes"),
            count_if((bid == quoted_bid) & (ask == quoted_ask)).alias("agreeing"),
            count_if((bid > quoted_bid) | (ask < quoted_ask)).alias(
                "better_than_quoted"
            ),
            count_if(bid > ask).alias("crossed"),
        )
    )


def _live_intervals(updates: DataFrame) -> DataFrame:
    """Return each live level as a single-level book with its validity interval in minutes."""
    # Updates are already deduplicated to one row per level and minute, which bounds the window
    # partition size even for hot levels.
    next_update = lead("at").over(Window.partitionBy(*LEVEL_KEY).orderBy("at"))
    intervals = updates.withColumn("stop", next_update)
    return intervals.filter(col("quantity") > 0).select(
        "symbol",
        col("at").alias("start"),
        "stop",
        *(when(_is_side(side), col("price")).alias(f"best_{side}") for side in SIDES),
        *(
            when(_is_side(side), col("quantity")).alias(f"best_{side}_qty")
            for side in SIDES
        ),
        *(_is_side(side).cast("long").alias(f"{side}_levels") for side in SIDES),
    )


def _is_side(side: str) -> Column:
    return col("side") == side
