"""Queries that parse each feed into a typed table and compute futures-specific metrics."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import feeds, futures, reconcile, sketches
from wickwork.operators.candles import minute_candles
from wickwork.sources.tables import read_topic


def trades_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every trade record into typed columns, with nulls for unparseable values.

    Keeps all records and the exchange, collector and producer timestamps, so this is the starting
    point for debugging an incorrect candle.
    """
    return feeds.ticks(read_topic(spark, data_dir, "trade"))


def depth_update_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries on each side of every order book message.

    Invalid entries are included because this measures the load that the feed puts on its
    consumers.
    """
    return feeds.depth_sizes(read_topic(spark, data_dir, "depth"))


def kline_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exchange candle per symbol and interval, as a chart would show it.

    A closed candle stays closed even if one of its earlier updates arrives out of order.
    """
    return reconcile.latest_klines(feeds.klines(read_topic(spark, data_dir, "kline")))


def feed_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last price, 24-hour volume and change, one row per ticker or mini ticker record.

    Mini tickers do not include the price change.
    """
    return _read_feed(spark, data_dir, "ticker")


def feed_book_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and ask with their quantities, one row per record.

    Rows are not validated. Use `feeds.quotes` to keep only valid quotes for analysis.
    """
    return _read_feed(spark, data_dir, "book_ticker")


def feed_mark_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mark price used to value positions, one row per record.

    Includes the current funding rate and the next funding time.
    """
    return _read_feed(spark, data_dir, "mark_price")


def feed_funding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funding rate longs pay shorts and the next funding time, one row per record."""
    return _read_feed(spark, data_dir, "funding_rate")


def feed_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side, quantity and price of liquidations, one row per record."""
    return _read_feed(spark, data_dir, "liquidation")


def feed_open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open interest with the symbol's previous value, one row per record.

    The change between the two shows whether positions were opened or closed.
    """
    return futures.with_previous_interest(_read_feed(spark, data_dir, "open_interest"))


def feed_long_short_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taker buy/sell ratio, one row per record."""
    return _read_feed(spark, data_dir, "long_short")


def funding_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settled, annualized and cumulative funding rate at each funding time.

    Rates are revised until settlement, so the last announcement before it is used. The cumulative
    rate is the cost of holding a long position for the whole period.
    """
    announcements = feeds.funding_announcements(read_topic(spark, data_dir, "other"))
    return futures.funding_settlements(announcements)


def market_minute_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table of futures market state as of the end of each minute with trades.

    Values older than an hour are considered stale and set to null. `basis_bps` is the close's
    premium over the mark price.
    """
    candles = minute_candles(feeds.trades(read_topic(spark, data_dir, "trade")))
    return futures.minute_panel(candles, read_topic(spark, data_dir, "other"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly exchange-to-collector and collector-to-producer trade latency percentiles.

    Distinguishes a slow exchange connection from a slow collector. Negative latencies caused by
    clock skew are kept and counted.
    """
    return sketches.latency_percentiles(
        feeds.ticks(read_topic(spark, data_dir, "trade"))
    )


def _read_feed(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return feeds.feed_rows(read_topic(spark, data_dir, "other"), kind)
