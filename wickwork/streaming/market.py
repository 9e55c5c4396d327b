"""Streaming jobs that track whale trades, latest prices, the order book and liquidations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, struct, when

from wickwork.functions.clock import DAY, HOUR, SECOND, units_since_epoch, shift
from wickwork.functions.measures import collect_distinct_values, min_time_literal
from wickwork.operators import feeds
from wickwork.operators.book import LEVEL_KEY, latest_levels
from wickwork.operators.feeds import MESSAGE_ORDER, RECORD_ID, TRADE_ORDER, notional
from wickwork.operators.futures import with_post_liquidation_trades
from wickwork.operators.skew import prefilter_by_keys
from wickwork.operators.whales import WHALE_NOTIONAL, whale_trades, whales_per_symbol
from wickwork.sequences.sessions import Sessionizer
from wickwork.sinks.tables import DELETED_COLUMN, rebalance_for_write
from wickwork.sources.tables import union_all
from wickwork.streaming.runner import JobRunner, ResultReader, cached


def whale_alerts(
    runner: JobRunner,
    threshold: float = WHALE_NOTIONAL,
    own_thresholds: DataFrame | None = None,
) -> ResultReader:
    """Append an alert for every trade with a notional value of at least `threshold`.

    `own_thresholds` overrides `threshold` for the symbols it lists.
    """
    trades = feeds.trades(runner.read("trade"))
    if own_thresholds is None:
        alerts = whale_trades(trades, threshold)
    else:
        alerts = whales_per_symbol(trades, own_thresholds, threshold)
    return runner.append("whales", alerts, default_trigger="1 second")


def market_state(runner: JobRunner) -> ResultReader:
    """Upsert each symbol's latest trade, quote and mark price, regardless of arrival order."""
    trades = feeds.trades(runner.read("trade")).select(
        "symbol", struct(*TRADE_ORDER, "price").alias("trade")
    )
    quote_cols = ("bid_price", "ask_price")
    mark_cols = ("mark_price", "funding_rate")
    fields = {
        **dict.fromkeys(quote_cols, "book_ticker"),
        **dict.fromkeys(mark_cols, "mark_price"),
    }
    quotes_and_marks = feeds.mixed_feed_rows(runner.read("other"), fields).select(
        "symbol",
        when(feeds.is_valid_quote(), struct(*MESSAGE_ORDER, *quote_cols)).alias(
            "quote"
        ),
        when(col("mark_price") > 0, struct(*MESSAGE_ORDER, *mark_cols)).alias("mark"),
    )
    struct_cols = ["trade", "quote", "mark"]
    state = (
        union_all(
            [trades, quotes_and_marks.dropna(how="all", subset=["quote", "mark"])]
        )
        .groupBy("symbol")
        .agg(*(F.max(name).alias(name) for name in struct_cols))
        .select(
            "symbol",
            col("trade.price").alias("last_price"),
            col("trade.event_ts").alias("trade_ts"),
            "quote.bid_price",
            "quote.ask_price",
            col("quote.msg_ts").alias("quote_ts"),
            "mark.mark_price",
            "mark.funding_rate",
        )
    )
    return runner.upsert("market_state", state, ["symbol"])


def book_levels(runner: JobRunner) -> ResultReader:
    """Maintain a table of the order book's current price levels.

    Removed levels stay in state as tombstones, so an out-of-order message cannot restore them.
    """
    levels = latest_levels(feeds.levels(runner.read("depth", default_start="earliest")))
    return runner.upsert(
        "levels", levels.withColumn(DELETED_COLUMN, col("quantity") == 0), LEVEL_KEY
    )


def liquidation_cascades(
    runner: JobRunner, max_pause: timedelta = 30 * SECOND, min_liquidations: int = 3
) -> ResultReader:
    """Sessionize liquidations into bursts, including open ones. A late record may merge two bursts.

    Bursts below `min_liquidations` are stored because they may still grow, but are excluded from
    the result.
    """
    liquidations = feeds.liquidations(runner.read("other")).select(
        "symbol",
        col("msg_ts").alias("start_ts"),
        col("msg_ts").alias("end_ts"),
        lit(1).cast("long").alias("liquidations"),
        notional().alias("notional"),
        when(col("side") == "SELL", notional()).otherwise(0.0).alias("sell_notional"),
        col("price").alias("low"),
        col("price").alias("high"),
    )
    aggregates = [
        *(
            F.sum(name).alias(name)
            for name in ("liquidations", "notional", "sell_notional")
        ),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    sessionizer = Sessionizer(["symbol"], max_pause, aggregates)
    read_bursts = runner.merge(
        "bursts",
        liquidations,
        ["end_ts", "symbol"],
        sessionizer.condense,
        lambda batch: col("end_ts")
        >= shift(min_time_literal(batch, "start_ts"), -max_pause),
        sessionizer.merge,
    )
    return lambda: read_bursts().filter(col("liquidations") >= min_liquidations)


def liquidation_trades(
    runner: JobRunner, span: timedelta = 10 * SECOND
) -> ResultReader:
    """For each liquidation, upsert a summary of its symbol's trades over the following `span`.

    A stream-stream join would hold every trade in state and emit every matching pair. Instead, both
    streams are logged by hour, and each batch recomputes only the liquidations it can affect.
    With time bucketed into slots of one `span`, these are in a new trade's slot or the one before.
    """
    if span > DAY:
        raise ValueError(f"the span must be a day or less, not {span}")
    liquidations = feeds.liquidations(runner.read("other")).select(
        *RECORD_ID, "symbol", col("msg_ts").alias("event_ts"), "price"
    )
    trades = feeds.trades(runner.read("trade")).select(
        "symbol", "event_ts", "price", "quantity"
    )
    slot = col("slot")
    is_trade = col("kind") == "trade"
    events = union_all([liquidations, trades]).withColumns(
        {
            "kind": when(col("msg_offset").isNull(), "trade").otherwise("liquidation"),
            "hour": units_since_epoch("event_ts", HOUR),
            "slot": units_since_epoch("event_ts", span),
        }
    )

    def summarize_trades(liquidations: DataFrame, trades: DataFrame) -> DataFrame:
        msg_ts = col("event_ts").alias("msg_ts")
        records = liquidations.select(*RECORD_ID, "symbol", msg_ts, "price")
        return with_post_liquidation_trades(records, trades, span)

    def get_slot_keys(df: DataFrame, neighbour: Column) -> DataFrame:
        return df.select(
            "symbol", explode(array(slot, neighbour)).alias("slot")
        ).distinct()

    def read_nearby_events(
        df: DataFrame, before: timedelta, after: timedelta
    ) -> DataFrame:
        start, end = (
            units_since_epoch(shift("event_ts", delta), HOUR)
            for delta in (-before, after)
        )
        (hours,) = collect_distinct_values(
            df.select(explode(sequence(start, end))), col("col")
        )
        return event_log.read(hours)

    event_log = runner.hourly_log("events", events, ["kind"])
    empty_events = event_log.read([])
    table = runner.keyed_table(
        "matches", summarize_trades(empty_events, empty_events), RECORD_ID
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = event_log.append(
            rebalance_for_write(batch, ["hour", "kind"]), batch_id
        )
        nearby_liquidations = read_nearby_events(new_events, span, timedelta(0)).filter(
            ~is_trade
        )
        keys = get_slot_keys(new_events, when(is_trade, slot - 1))
        with cached(
            prefilter_by_keys(nearby_liquidations, keys, keys.columns)
        ) as affected:
            nearby_trades = read_nearby_events(affected, timedelta(0), span).filter(
                is_trade
            )
            candidate_trades = prefilter_by_keys(
                nearby_trades, get_slot_keys(affected, slot + 1), keys.columns
            )
            table.upsert(summarize_trades(affected, candidate_trades), batch_id)

    runner.each_batch("matches", events, write_batch, table.log)
    return table.read
