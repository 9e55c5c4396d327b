"""Plans that replay stored topics through the streaming jobs and return the final output."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.history import valid_candles
from wickwork.operators.whales import thresholds_from_history
from wickwork.sinks.folders import create_scratch_dir
from wickwork.sinks.tables import is_batch_table, read_output
from wickwork.sinks.versions import FileTable, VersionTable
from wickwork.sources.tables import read_table
from wickwork.streaming import candles, drills, health, ingest, market, warehouse
from wickwork.streaming.replay import (
    replay,
    replay_in_time_order,
    build_replay_settings,
)

logger = logging.getLogger(__name__)

_MAIN_JOB_TOPICS = {"depth": "depth", "kline": "kline", "preprocess": "trade"}


def stream_depth_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first bid and ask from each order book message, one row per record.

    This is a lightweight liveness check for the feed. For the best bid and ask, see `book_top_1m`.
    """
    return replay(spark, data_dir, ingest.depth_top, batches=1)


def stream_exchange_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exchange kline update, one row per record.

    Includes in-progress candles so they can be monitored alongside ours.
    """
    return replay(spark, data_dir, ingest.exchange_klines, batches=1)


def stream_closed_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only closed exchange klines, one row per record.

    Only closed candles can be reconciled with ours. Restated candles appear as additional rows.
    """
    return replay(spark, data_dir, ingest.closed_klines, batches=1)


def stream_feed_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the mixed topic into typed tables and return their daily row counts.

    Consumers of one feed can then skip parsing the others. Records from unknown feeds retain their
    raw payloads.
    """
    return replay(spark, data_dir, ingest.feed_fanout, batches=1)


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trade messages.

    Trades have no ID, so only byte-identical messages can safely be treated as retries.
    """
    return replay(spark, data_dir, ingest.distinct_trades)


def stream_candles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live 1-minute candles as of the last micro-batch.

    Every message with a trade timestamp is included, however late it arrives. Each batch writes
    only the candles it changed.
    """
    return replay(spark, data_dir, candles.live_candles)


def stream_candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live candles for five intervals, up to one day, as of the last micro-batch.

    All intervals are computed in a single pass over the trades, which keeps them consistent.
    """
    return replay(spark, data_dir, candles.candle_rollup)


def stream_candles_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized 1-minute candles, each written once.

    Intended for consumers that cannot handle updates. Trades whose event time differs from the
    record timestamp by more than two minutes are quarantined, and their count is logged.
    """
    settings = build_replay_settings(spark, data_dir)
    final_df = replay_in_time_order(
        spark, data_dir, candles.final_candles, "trade", settings
    )
    if is_batch_table(spark, quarantine_dir := f"{settings.output}/untimely"):
        logger.info(
            "%d untimely trades were set aside",
            read_output(spark, quarantine_dir).count(),
        )
    return final_df


def candle_warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candles from the trade stream into the stored history and return the result.

    Returns one row per symbol and minute; `origin` identifies the source of each row.
    """
    history = read_table(spark, data_dir, "candle_history")
    return replay(spark, data_dir, warehouse.warehouse, history=history)


def warehouse_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily close, volume, volatility and trend per symbol from stored and streamed candles.

    The report is updated as the stream loads the warehouse. A late trade updates its own day and,
    through the 26-period moving average, subsequent days.
    """
    history = read_table(spark, data_dir, "candle_history")
    return replay(spark, data_dir, warehouse.warehouse, history=history, report=True)


def collect_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-minute candles end to end, from socket frames through topics to the warehouse.

    As a sanity check, each row includes the close from the exchange's last message for that minute.
    """
    return replay(spark, data_dir, warehouse.collected_candles).drop("trade_date")


def stream_sliding_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high, low and average price over 5-minute windows that slide every minute.

    `is_alert` flags windows whose price range reaches 1%. Overlapping windows catch moves that
    cross candle boundaries.
    """
    return replay(spark, data_dir, candles.sliding_moves)


def stream_reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved mismatches between our candles and the exchange's after the last batch.

    Either side may arrive first. An alert is cleared once a later message resolves the mismatch.
    """
    return replay(spark, data_dir, candles.reconcile_alerts)


def stream_whale_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert, including the taker side, for each trade with a notional of at least 100,000.

    The job is stateless, so each alert is emitted in the same micro-batch as its trade.
    """
    return replay(spark, data_dir, market.whale_alerts, batches=1)


def stream_whales_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each trade whose notional reaches 20 times its symbol's historical mean.

    A single fixed threshold fires too often in liquid markets and misses illiquid ones. Symbols
    without history fall back to the default threshold of 100,000.
    """
    history = valid_candles(read_table(spark, data_dir, "candle_history"))
    thresholds = thresholds_from_history(history)
    return replay(
        spark, data_dir, market.whale_alerts, batches=1, own_thresholds=thresholds
    )


def stream_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trade, quote and mark price per symbol, for use in dashboards.

    Messages are compared by event time, so out-of-order data cannot overwrite newer state.
    """
    return replay(spark, data_dir, market.market_state)


def stream_book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order book as of the last micro-batch, one row per non-empty price level.

    Updates carry absolute quantities, and a quantity of 0 deletes the level.
    """
    return replay(spark, data_dir, market.book_levels)


def stream_liquidation_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cascades of three or more consecutive liquidations at most 30 seconds apart.

    Liquidations move the price, triggering further liquidations. Returns one row per cascade,
    including those still in progress.
    """
    return replay(spark, data_dir, market.liquidation_cascades)


def stream_liquidation_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the same symbol's trades in the 10 seconds after each liquidation.

    Shows how the market absorbed the order. Returns one row per liquidation, regardless of which
    stream arrives first.
    """
    return replay(spark, data_dir, market.liquidation_trades)


def stream_message_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's throughput in records and bytes per second, omitting idle seconds.

    Useful for sizing brokers and jobs. `total_messages` is the topic's cumulative count.
    """
    return replay(spark, data_dir, health.message_rates, decodes=False)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages where a topic has no messages for a symbol for more than three minutes.

    A disconnected collector fails silently and would otherwise go unnoticed. `resumed_at` is null
    while the outage is ongoing.
    """
    return replay(spark, data_dir, health.feed_outages)


def launch_and_restart_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a restart drill on the three main jobs, reporting records read and rows stored per phase.

    Each job is stopped halfway and resumed, restarted with no new input, and restarted from
    scratch. All three phases must result in the same output rows.
    """
    return drills.run_restart_drill(spark, data_dir, _MAIN_JOB_TOPICS)


def stream_job_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag for the three main jobs while stopped and after resuming.

    The jobs commit offsets like consumer groups, so lag can be measured when they are not running.
    Returns one row per phase, job and partition.
    """
    return drills.run_lag_drill(spark, data_dir, _MAIN_JOB_TOPICS)


def candle_sink_across_runs(
    spark: SparkSession, data_dir: str, target: VersionTable | None = None
) -> DataFrame:
    """Load the history and two streaming runs into an append-only table and return current candles.

    Between runs, the topic is recreated and the job restarts from scratch with batch IDs reset to
    0. Readers must still see the newer run's candle; `load_no` identifies the load that wrote it.
    """
    target = target or FileTable(f"{create_scratch_dir(spark, 'versions')}/candles")
    return drills.run_recreated_topic_drill(spark, data_dir, target)
