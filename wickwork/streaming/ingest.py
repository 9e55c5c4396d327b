"""Streaming jobs that publish, decode, split and deduplicate records."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    crc32,
    current_timestamp,
    lit,
    when,
)

from wickwork.functions.clock import utc_date
from wickwork.functions.measures import value_digest
from wickwork.functions.routing import UNKNOWN, extract_feed
from wickwork.operators import feeds
from wickwork.operators.collector import route_frames
from wickwork.operators.feeds import FEED_KINDS, RECORD_ID
from wickwork.sinks.tables import BatchLog, create_empty_df
from wickwork.sources.files import FileSource
from wickwork.sources.kafka import Broker
from wickwork.sources.tables import RECORD_COLUMNS, read_table, union_all
from wickwork.streaming.runner import JobRunner, ResultReader, cached

TOPIC_PARTITIONS = 3


def collect(runner: JobRunner, broker: Broker | None = None) -> ResultReader:
    """Wrap socket frames in envelopes and publish them by topic; quarantine bad ones with a reason.

    Delivery is exactly-once to the `published` table and at-least-once to `broker`, if given.
    """
    return publish_frames(runner, broker).read


def publish_frames(runner: JobRunner, broker: Broker | None = None) -> BatchLog:
    """Start the collector query and return the table of published records, partitioned by topic.

    A record's partition ID is a hash of its key, and its offset is its frame ID. The `counts` table
    stores the number of frames read, rejected and published per batch and topic.
    """
    spark, source = runner.spark, runner.source
    if not isinstance(source, FileSource):
        raise ValueError("socket frames are read from a data folder, not from a broker")

    def route(frames: DataFrame) -> DataFrame:
        # Reload for each batch, since new collectors can start while the job is running.
        runs = read_table(spark, source.data_dir, "collector_runs")
        return route_frames(frames, runs).withColumns(
            {
                "partition_id": crc32("msg_key") % TOPIC_PARTITIONS,
                "msg_offset": col("frame_id"),
                "msg_ts": col("received_at"),
                "ts_type": lit(0),
            }
        )

    def count_by_topic(routed: DataFrame) -> DataFrame:
        return routed.groupBy(when(is_accepted, col("topic")).alias("topic")).agg(
            count("*").alias("frames_read"),
            count_if(~is_accepted).alias("rejected"),
            count_if(is_accepted).alias("published"),
        )

    is_accepted = col("reason").isNull()
    frames = source.stream_table(spark, "socket_frames", runner.settings.intake_cap)
    routed_template = route(create_empty_df(spark, frames.schema))
    published_template = routed_template.select(
        *RECORD_COLUMNS, "frame_id", "stream", "ts"
    )
    published_table = runner.table("published", published_template, ["topic"])
    rejected_table = runner.table(
        "rejected", routed_template.select(*frames.columns, "reason")
    )
    counts_table = runner.table("counts", count_by_topic(routed_template))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(route(batch)) as routed:
            rejected_table.append(routed.filter(~is_accepted), batch_id)
            counts_table.append(count_by_topic(routed), batch_id)
            if broker:
                broker.publish(routed.filter(is_accepted))
            published_table.append(routed.filter(is_accepted), batch_id)

    runner.each_batch("collect", frames, write_batch, published_table)
    return published_table


def depth_top(runner: JobRunner) -> ResultReader:
    """Append the first listed bid and ask of every depth record.

    Defaults to the earliest offset and a one-second trigger.
    """
    prices = feeds.first_listed_prices(runner.read("depth", default_start="earliest"))
    return runner.append("depth_top", prices, default_trigger="1 second")


def exchange_klines(runner: JobRunner) -> ResultReader:
    """Append every exchange candle message as a typed row."""
    return runner.append("klines", feeds.kline_rows(runner.read("kline")))


def closed_klines(runner: JobRunner) -> ResultReader:
    """Append the exchange's candles as they close."""
    return runner.append("closed_klines", feeds.closed_kline_rows(runner.read("kline")))


def trade_table(runner: JobRunner) -> ResultReader:
    """Append valid trades as typed rows, partitioned by date.

    Decoding dominates the cost of querying trades. Operators accept this table in place of
    `feeds.trades`, which enables partition and column pruning.
    """
    trades = feeds.trades(runner.read("trade"), feeds.COLLECTOR_TS_FIELD).select(
        *RECORD_ID,
        "symbol",
        *feeds.TRADE_FIELDS,
        *feeds.COLLECTOR_TS_FIELD,
        "msg_ts",
        "window_start",
        utc_date("event_ts").alias("trade_date"),
    )
    return runner.append("trades", trades, partition_by=["trade_date"])


def level_table(runner: JobRunner) -> ResultReader:
    """Append every price level update as a typed row, partitioned by date.

    Order book operators accept this table in place of `feeds.levels`.
    """
    levels = feeds.levels(runner.read("depth", default_start="earliest"))
    levels_with_date = levels.withColumn("msg_date", utc_date("msg_ts"))
    return runner.append("levels", levels_with_date, partition_by=["msg_date"])


def distinct_trades(runner: JobRunner) -> ResultReader:
    """Append each trade once, dropping byte-identical duplicates caused by producer retries.

    Uses an aggregation because streaming `dropDuplicates` shuffles every duplicate to the same
    task. A trade is emitted only in the first batch that contains it.
    """
    columns = (
        "event_ts",
        "symbol",
        "price",
        "quantity",
        "is_buyer_maker",
        "collector_ts",
    )
    trades = runner.expiring(
        feeds.trades(runner.read("trade"), feeds.COLLECTOR_TS_FIELD), "event_ts"
    )
    new_trades = (
        trades.withColumn("batch_time", current_timestamp())
        .groupBy(*columns, value_digest().alias("digest"))
        .agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
        .filter(col("first_batch") == col("last_batch"))
        .select("symbol", *(name for name in columns if name != "symbol"))
    )
    table = runner.table("trades", new_trades)
    runner.each_batch("trades", new_trades, table.append, table, "update")
    return table.read


def feed_fanout(runner: JobRunner) -> ResultReader:
    """Split the mixed topic into one typed table per feed kind, plus one for unknown records.

    The result counts each table's records, symbols and complete records per day.
    """
    fields = {
        name: field
        for kind in FEED_KINDS.values()
        for name, field in kind.fields.items()
    }
    feed = extract_feed("stream")
    target_cases = (
        when(feed.isin(*kind.feeds), name) for name, kind in FEED_KINDS.items()
    )
    decoded = feeds.decode(runner.read("other"), {**feeds.STREAM, **fields}).withColumn(
        "target", coalesce(*target_cases, lit(UNKNOWN))
    )
    tables = {
        name: runner.table(
            name, decoded.select(*RECORD_ID, "symbol", "msg_ts", *kind.fields)
        )
        for name, kind in FEED_KINDS.items()
    }
    tables[UNKNOWN] = runner.table(UNKNOWN, decoded.select(*RECORD_COLUMNS, "symbol"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for target, table in tables.items():
                table.append(batch.filter(col("target") == target), batch_id)

    def flag_complete_records(target: str) -> DataFrame:
        is_complete = lit(False)
        if kind := FEED_KINDS.get(target):
            required = [
                "symbol",
                *(name for name in kind.fields if name not in kind.optional),
            ]
            is_complete = reduce(and_, (col(name).isNotNull() for name in required))
        extra_cols = {"target": lit(target), "is_complete": is_complete}
        return (
            tables[target]
            .read()
            .withColumns(extra_cols)
            .select("msg_ts", "symbol", *extra_cols)
        )

    def read_summary() -> DataFrame:
        return (
            union_all(map(flag_complete_records, tables))
            .groupBy("target", utc_date("msg_ts").alias("msg_date"))
            .agg(
                count("*").alias("records"),
                count_distinct("symbol").alias("symbols"),
                count_if("is_complete").alias("complete"),
            )
        )

    payload_if_unknown = when(col("target") == UNKNOWN, col("msg_value"))
    pruned = decoded.withColumn("msg_value", payload_if_unknown)
    runner.each_batch("fanout", pruned, write_batch, tables[UNKNOWN])
    return read_summary
