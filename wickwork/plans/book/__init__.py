"""Order book and best bid/ask queries."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import book, feeds, liquidity, quotes, sketches
from wickwork.sources.tables import read_topic


def depth_imbalance_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the notional added to each book side and the levels removed, per symbol and minute.

    A `bid_share` far from 0.5 indicates one-sided interest.
    """
    return book.imbalance(_levels(spark, data_dir))


def book_top_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconstructed book's best prices and depth at the end of each minute with updates.

    Messages are incremental, so the best price may come from a much earlier update. Books start
    empty.
    """
    return book.top_of_book(_levels(spark, data_dir))


def book_fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-minute fill costs for market orders of 10,000, 100,000 and 1,000,000.

    Each order walks the reconstructed book from the best price. The spread alone is a poor measure
    of the cost of a large order, and a thin book may not be able to fill it.
    """
    return liquidity.fill_costs(_levels(spark, data_dir))


def book_quote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the accuracy of the reconstructed books against the exchange's quotes.

    Returns one row per symbol and day, covering minutes that have both book updates and a quote.
    """
    return book.quote_agreement(
        book_top_1m(spark, data_dir), _read_quotes(spark, data_dir)
    )


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct price levels updated per symbol, by day and by week.

    Useful for sizing the streaming order book job, which keeps state for every level it has seen.
    """
    return sketches.distinct_levels(_levels(spark, data_dir))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its prevailing quote, if that quote is at most a minute old.

    The effective spread, twice the distance from the mid price, measures the actual trading cost.
    """
    trades = feeds.trades(read_topic(spark, data_dir, "trade"))
    return quotes.with_prevailing_quote(trades, _read_quotes(spark, data_dir))


def quote_spread_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mid price and spread per symbol and minute.

    An unweighted mean would let a burst of short-lived quotes dominate the minute.
    """
    return quotes.time_weighted_spread(_read_quotes(spark, data_dir))


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.levels(read_topic(spark, data_dir, "depth"))


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.quotes(read_topic(spark, data_dir, "other"))
