"""Queries that build candles from retained trades and reconcile them with the exchange."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs.catch_up import catch_up
from wickwork.jobs.repair import repair_candles
from wickwork.jobs.warehouse import backfill
from wickwork.operators import bars, candles, feeds, reconcile
from wickwork.sinks.folders import create_scratch_dir
from wickwork.sources.tables import read_table, read_topic


def candles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLCV candles for every symbol in a single batch pass.

    Only valid trades are included. The other batch candle queries build on this one.
    """
    return candles.minute_candles(_read_trades(spark, data_dir))


def candles_all_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill candles for every exchange interval, partitioned by interval under `output`.

    Provides chart history from before the streaming jobs were started. Each rerun writes a new
    version that supersedes the previous one.
    """
    records = read_topic(spark, data_dir, "trade")
    return backfill(records, output or create_scratch_dir(spark, "candles"))


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute candles with gaps of up to an hour forward-filled from the previous close.

    Charts and models expect evenly spaced data. Longer gaps are left unfilled because they are
    more likely to be an outage than a quiet market.
    """
    return candles.fill_gaps(candles_1m(spark, data_dir))


def candles_resume_from_commits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fully recompute the minute candles that the candle job has not finished processing.

    After an outage this rewrites far less data than a backfill. The new offsets are saved under
    `output`, and the next run resumes from them.
    """
    return catch_up(
        read_topic(spark, data_dir, "trade"),
        read_table(spark, data_dir, "group_commits"),
        output or create_scratch_dir(spark, "catch-up"),
    )


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour statistics per symbol at the end of every minute with trades.

    Mirrors the exchange's ticker and also covers periods when that feed was not collected.
    """
    return candles.rolling_ticker(candles_1m(spark, data_dir))


def notional_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of about one million in notional each, regardless of duration.

    The sampling rate follows market activity, which makes the bars' statistics more stable.
    """
    return bars.notional_bars(_read_trades(spark, data_dir))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close once their high is 0.5 percent above their low.

    Flat periods produce no new bars. Only a symbol's last bar can be incomplete.
    """
    return bars.range_bars(_read_trades(spark, data_dir))


def candle_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each computed minute candle with the exchange's and assign a status.

    Returns one row per symbol and minute present on either side. This validates both collection
    and aggregation; `differing` lists the mismatched fields.
    """
    return reconcile.reconcile_candles(
        candles_1m(spark, data_dir), _read_exchange_minute_candles(spark, data_dir)
    )


def reconcile_daily_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candles per symbol and day by reconciliation outcome (match or cause of mismatch).

    Retries and missed trades are reported separately: retries need deduplication, while missed
    trades need a collector fix.
    """
    return reconcile.daily_reconciliation_summary(
        _read_trades(spark, data_dir), _read_exchange_minute_candles(spark, data_dir)
    )


def candles_repair_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write computed minute candles under `output`, then merge in the exchange's candles.

    The exchange sees every trade, so its values take precedence when valid. `outcome` records the
    merge action for each row.
    """
    return repair_candles(
        read_topic(spark, data_dir, "trade"),
        read_topic(spark, data_dir, "kline"),
        output or create_scratch_dir(spark, "repaired"),
    )


def kline_interval_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the exchange's longer-interval candles match the rollup of its minute candles.

    Returns one row per closed candle longer than a minute. Exchange candles are the source of
    truth, so they are validated too.
    """
    return reconcile.interval_consistency(
        feeds.closed_klines(read_topic(spark, data_dir, "kline"))
    )


def kline_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candles that the exchange revised after closing, and the fields that changed.

    Each revision is one row with all old and new values. Results based on the old values are stale.
    """
    return reconcile.restatements(
        feeds.closed_klines(read_topic(spark, data_dir, "kline"))
    )


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.trades(read_topic(spark, data_dir, "trade"))


def _read_exchange_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.exchange_minutes(
        feeds.closed_klines(read_topic(spark, data_dir, "kline"))
    )
