"""Streaming jobs that load the candle warehouse and keep a database and a report in sync."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from wickwork.functions.clock import HOUR, units_since_epoch, utc_date
from wickwork.functions.measures import collect_distinct_values
from wickwork.operators import feeds
from wickwork.operators.candles import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    candle_aggregates,
    merged_candle_aggregates,
    minute_candles,
)
from wickwork.operators.daily_report import (
    REPORT_COLUMNS,
    REPORT_KEY,
    with_cross_day_metrics,
    day_summaries,
)
from wickwork.operators.feeds import MESSAGE_ORDER, TRADE_ORDER
from wickwork.operators.history import latest_candles
from wickwork.operators.quality import rejection_reason
from wickwork.sinks import folders
from wickwork.sinks.tables import (
    DELETED_COLUMN,
    SEED_BATCH_ID,
    KeyedTable,
    rebalance_for_write,
    create_empty_df,
)
from wickwork.sinks.versions import VersionTable
from wickwork.sources.tables import RECORD_COLUMNS, union_all
from wickwork.streaming.ingest import publish_frames
from wickwork.streaming.runner import JobRunner, ResultReader, cached

WAREHOUSE_COLUMNS = (
    "symbol",
    "window_start",
    "trade_date",
    *feeds.OHLCV,
    "trades_count",
    "origin",
)

_PARTITION_COLUMNS = ("trade_date",)
_KEY_COLUMNS = (*CANDLE_KEY, *_PARTITION_COLUMNS)
_HISTORY_LOAD_ID = 0


def warehouse(
    runner: JobRunner,
    history: DataFrame | None = None,
    database: VersionTable | None = None,
    report: bool = False,
) -> ResultReader:
    """Upsert minute candles into a date-partitioned table seeded from `history`.

    A streamed candle fully replaces the stored one. Invalid trade records are quarantined.
    The table is the job's only state, so late trades are kept and no state accumulates in memory.

    If given, `database` also receives the history and every streamed version of a candle. With
    `report`, a daily report is updated after each batch and becomes the job's result.
    """
    records_df = feeds.decode(runner.read("trade"), feeds.TRADE_FIELDS)
    flagged_df = records_df.withColumn("reason", rejection_reason("trade")).withColumn(
        "msg_value", when(col("reason").isNotNull(), col("msg_value"))
    )
    template_df = _aggregate_batch_candles(
        create_empty_df(runner.spark, flagged_df.schema)
    )
    quarantine_table = runner.table(
        "quarantine", flagged_df.select(*RECORD_COLUMNS, "reason")
    )
    candle_table = runner.keyed_table(
        "candles", template_df, _KEY_COLUMNS, _PARTITION_COLUMNS
    )
    report_table = _open_report_table(runner, template_df) if report else None

    seed_df = template_df
    if history is not None:
        seed_df = _seed_table(
            candle_table,
            template_df.unionByName(
                _with_trade_date_and_origin(latest_candles(history), "history"), True
            ),
        )
    if report_table:
        _update_report(report_table, candle_table, SEED_BATCH_ID)
    write_to_database = database and _create_load_writer(runner, database, seed_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_table.append(
                rebalance_for_write(batch_df.dropna(subset=["reason"]), ()), batch_id
            )
            candle_table.upsert(
                rebalance_for_write(
                    _merge_with_stored_candles(batch_df, candle_table, batch_id),
                    _PARTITION_COLUMNS,
                ),
                batch_id,
            )
        if write_to_database:
            write_to_database(candle_table.log.versions([batch_id]), batch_id)
        if report_table:
            _update_report(report_table, candle_table, batch_id)

    runner.start("candles", flagged_df.writeStream.foreachBatch(write_batch))
    if report_table:
        return lambda: report_table.read().select(*REPORT_COLUMNS)
    return lambda: candle_table.read().select(*WAREHOUSE_COLUMNS)


def collected_candles(runner: JobRunner) -> ResultReader:
    """Publish socket frames to topics, then upsert minute candles with the exchange's close added.

    Each stage resumes from its own checkpoint, and the second reads only what the first published.
    """
    published_log = publish_frames(runner)
    trades_df = feeds.trades(runner.follow(published_log, topic="trade"))
    kline_update = struct(*MESSAGE_ORDER, "close", "is_candle_closed").alias(
        "statement"
    )
    klines_df = feeds.klines(runner.follow(published_log, topic="kline")).filter(
        "interval_name = '1m'"
    )
    input_dfs = [
        trades_df.select(*CANDLE_KEY, *TRADE_ORDER, "price", "quantity"),
        klines_df.select(*CANDLE_KEY, kline_update),
    ]
    *ohlcv_aggs, _ = candle_aggregates()
    candles_df = (
        union_all(input_dfs)
        .groupBy(*CANDLE_KEY)
        .agg(
            *ohlcv_aggs,
            count("price").alias("trades_count"),
            F.max("statement").alias("last"),
        )
        .filter(col("trades_count") > 0)
        .select(
            *CANDLE_COLUMNS,
            col("last.close").alias("ex_close"),
            col("last.is_candle_closed").alias("ex_closed"),
            utc_date("window_start").alias("trade_date"),
        )
    )
    return runner.upsert("candles", candles_df, _KEY_COLUMNS, _PARTITION_COLUMNS)


def _with_trade_date_and_origin(candles_df: DataFrame, origin: str) -> DataFrame:
    return candles_df.withColumns(
        {"trade_date": utc_date("window_start"), "origin": lit(origin)}
    )


def _seed_table(table: KeyedTable, candles_df: DataFrame) -> DataFrame:
    """Seed a new table with the candles and read them back to avoid recomputing them."""
    if table.log.has(SEED_BATCH_ID):
        return candles_df
    table.upsert(rebalance_for_write(candles_df, _PARTITION_COLUMNS), SEED_BATCH_ID)
    return table.log.versions([SEED_BATCH_ID])


def _aggregate_batch_candles(batch_df: DataFrame) -> DataFrame:
    """Aggregate valid trades into candles, with the sort keys of their first and last trades."""
    sort_key = struct(*TRADE_ORDER)
    boundary_aggs = (
        F.min(sort_key).alias("first_trade"),
        F.max(sort_key).alias("last_trade"),
    )
    return _with_trade_date_and_origin(
        minute_candles(feeds.filter_valid_trades(batch_df), *boundary_aggs), "stream"
    )


def _merge_with_stored_candles(
    batch_df: DataFrame, table: KeyedTable, batch_id: int
) -> DataFrame:
    """Merge a batch's candles with previously streamed candles for the same minutes."""
    if batch_id == 0:
        return _aggregate_batch_candles(batch_df)
    epoch_hour = units_since_epoch("window_start", HOUR)
    dates, hours = collect_distinct_values(
        feeds.filter_valid_trades(batch_df), utc_date("window_start"), epoch_hour
    )
    # Only key predicates are pushed down. Making origin a key lets the scan skip history files.
    stored_df = replace(table, keys=(*_KEY_COLUMNS, "origin")).read_before(
        batch_id, trade_date=dates
    )
    candidates_df = stored_df.filter(
        epoch_hour.isin(hours) & (col("origin") == "stream")
    )
    merged_df = (
        union_all(
            [
                _aggregate_batch_candles(batch_df).withColumn("is_fresh", lit(True)),
                candidates_df,
            ]
        )
        .groupBy(*CANDLE_KEY)
        .agg(
            *merged_candle_aggregates("first_trade", "last_trade"),
            F.sum("trades_count").alias("trades_count"),
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            F.max("is_fresh").alias("is_fresh"),
        )
    )
    return _with_trade_date_and_origin(merged_df.filter("is_fresh"), "stream")


def _create_load_writer(
    runner: JobRunner, database: VersionTable, history: DataFrame
) -> Callable[[DataFrame, int], None]:
    """Return a function that inserts this run's candles with a load ID above all existing ones.

    The ID is derived from the database, so it stays correct even if all checkpoints are lost. The
    history is inserted unless a later load shows that it was already fully loaded.
    """
    spark = runner.spark
    progress_dir = runner.settings.progress

    def with_load_id(candles_df: DataFrame, load_id: int) -> DataFrame:
        return candles_df.select(*CANDLE_COLUMNS, lit(load_id).alias("load_no"))

    if (saved_load_id := folders.read_text(spark, progress_dir, "load_no")) is None:
        database.append(with_load_id(history.limit(0), _HISTORY_LOAD_ID), SEED_BATCH_ID)
        stored_df = database.read(spark)
        is_history = col("load_no") == _HISTORY_LOAD_ID
        (load_ids,) = collect_distinct_values(
            stored_df.filter(~is_history), col("load_no")
        )
        if not load_ids or stored_df.filter(is_history).isEmpty():
            database.append(with_load_id(history, _HISTORY_LOAD_ID), SEED_BATCH_ID)
        saved_load_id = str(max(load_ids, default=_HISTORY_LOAD_ID) + 1)
        folders.write_text_atomic(spark, progress_dir, "load_no", saved_load_id)
    return lambda candles_df, batch_id: database.append(
        with_load_id(candles_df, int(saved_load_id)), batch_id
    )


def _open_report_table(runner: JobRunner, candles_df: DataFrame) -> KeyedTable:
    template_df = with_cross_day_metrics(day_summaries(candles_df)).withColumn(
        DELETED_COLUMN, lit(False)
    )
    return runner.keyed_table("daily_report", template_df, REPORT_KEY)


def _update_report(report: KeyedTable, candle_table: KeyedTable, batch_id: int) -> None:
    """Recompute the daily summaries affected by a batch and refresh the cross-day metrics.

    If the report is missing the previous batch, it is rebuilt from all candles.
    """
    if report.log.has(batch_id):
        return
    if report.log.has(batch_id - 1):
        changed_df, report_df = candle_table.log.versions(
            [batch_id]
        ), report.read_before(batch_id)
    else:
        changed_df, report_df = candle_table.read_before(batch_id + 1), report.read()
    (dates,) = collect_distinct_values(changed_df, col("trade_date"))
    symbols_df = changed_df.select("symbol").distinct()
    summaries_df = day_summaries(
        candle_table.read_before(batch_id + 1, trade_date=dates)
    )
    new_df, stored_df = (
        df.join(symbols_df, "symbol", "left_semi") for df in (summaries_df, report_df)
    )
    unchanged_df = stored_df.filter(~col("trade_date").isin(dates)).select(
        new_df.columns
    )
    report.replace(
        stored_df, with_cross_day_metrics(new_df.union(unchanged_df)), batch_id
    )
