"""Repair a table of computed candles with the exchange's closed candles."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from wickwork.operators import feeds
from wickwork.operators.candles import CANDLE_KEY, minute_candles
from wickwork.operators.feeds import OHLCV
from wickwork.operators.reconcile import EXCHANGE_OHLCV, ohlcv_matches, exchange_minutes
from wickwork.sinks.tables import BatchLog, KeyedTable


def repair_candles(
    trade_records: DataFrame, kline_records: DataFrame, output_path: str
) -> DataFrame:
    """Upsert minute candles built from trades, merge in exchange candles and return the table."""
    table = upsert_unverified_candles(
        minute_candles(feeds.trades(trade_records)), output_path
    )
    merge_exchange_candles(table, exchange_minutes(feeds.closed_klines(kline_records)))
    return table.read()


def upsert_unverified_candles(candles: DataFrame, path: str) -> KeyedTable:
    """Upsert computed candles into the table at `path`, marked as unverified.

    Reconciled candles are not overwritten, because the exchange's messages may have since expired.
    """
    unverified = candles.select(
        "symbol", "window_start", *OHLCV, lit("unverified").alias("outcome")
    )
    table = KeyedTable(
        BatchLog(unverified.sparkSession, path, unverified.schema), CANDLE_KEY
    )
    reconciled = table.read().filter(col("outcome") != "unverified")
    table.upsert(unverified.join(reconciled, list(CANDLE_KEY), "left_anti"))
    return table


def merge_exchange_candles(table: KeyedTable, exchange_candles: DataFrame) -> None:
    """Insert missing candles and confirm or correct existing ones using the exchange's values.

    Exchange candles with no volume or with invalid values are ignored. Rows already reconciled to
    the exchange's values are skipped, so the merge is idempotent.
    """
    outcome = col("outcome")
    is_valid = reduce(and_, (col(name) > 0 for name in EXCHANGE_OHLCV))
    is_merged = (outcome != "unverified") & (array(*OHLCV) == array(*EXCHANGE_OHLCV))
    new_outcome = when(outcome.isNull(), "inserted").when(ohlcv_matches(), "confirmed")
    changes = (
        exchange_candles.filter(is_valid)
        .join(table.read(), list(CANDLE_KEY), "left")
        .filter(outcome.isNull() | ~is_merged)
        .select(
            *CANDLE_KEY,
            *(
                col(exchange_col).alias(target_col)
                for target_col, exchange_col in zip(OHLCV, EXCHANGE_OHLCV)
            ),
            new_outcome.otherwise("corrected").alias("outcome"),
        )
    )
    table.upsert(changes)
