"""Streaming jobs that monitor feed health: message rates and outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, unix_micros, when

from wickwork.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    millis_between,
)
from wickwork.functions.measures import min_time_literal, total_value_bytes
from wickwork.operators import feeds
from wickwork.sequences.scan import with_running_aggregates, sum_of, time_block_id
from wickwork.sequences.sessions import Sessionizer
from wickwork.sources.tables import TOPICS, union_all
from wickwork.streaming.runner import JobRunner, ResultReader

# Topics that are expected to receive messages continuously for every symbol.
CONTINUOUS_TOPICS = ("trade", "depth", "kline")


def message_rates(runner: JobRunner) -> ResultReader:
    """Upsert message and byte counts per topic and second.

    The running total is computed at read time, since one late record would change every later row.
    """

    def read_windowed(topic: str) -> DataFrame:
        records = runner.read(topic).withColumn(
            "second_start", floor_time("msg_ts", SECOND)
        )
        return runner.expiring(records, "second_start", SECOND, label=topic)

    keys = ["topic", "second_start"]
    grouped_records = union_all(map(read_windowed, TOPICS)).groupBy(*keys)
    read_rates = runner.upsert(
        "rates",
        grouped_records.agg(count("*").alias("messages"), total_value_bytes()),
        keys,
    )
    return lambda: with_running_aggregates(
        read_rates(),
        ["topic"],
        ["second_start"],
        time_block_id("second_start", HOUR),
        {"total_messages": sum_of("messages")},
        inclusive=True,
    )


def feed_outages(
    runner: JobRunner, max_silence: timedelta = 3 * MINUTE
) -> ResultReader:
    """Track outages per topic and symbol; `resumed_at` is null while an outage is ongoing.

    The table has one row per session of messages, with the gap that follows it. A late record
    that falls inside an outage splits or removes it.
    """
    feed_key = ["topic", "symbol"]
    sessionizer = Sessionizer(feed_key, max_silence)
    messages = (
        feeds.decode(union_all(map(runner.read, CONTINUOUS_TOPICS)), {})
        .dropna(subset=["symbol"])
        .select(
            *feed_key, col("msg_ts").alias("start_ts"), col("msg_ts").alias("end_ts")
        )
    )

    def may_be_affected_by(batch: DataFrame) -> Column:
        return col("resumed_at").isNull() | (
            col("resumed_at") >= min_time_literal(batch, "start_ts")
        )

    def with_outages(sessions: DataFrame) -> DataFrame:
        next_start = lead("start_ts").over(
            Window.partitionBy(*feed_key).orderBy("start_ts")
        )
        gap_end = coalesce("resumed_at", sessions.select(F.max("end_ts")).scalar())
        is_outage = unix_micros(gap_end) - unix_micros("end_ts") > to_micros(
            max_silence
        )
        return (
            sessionizer.merge(sessions)
            .withColumn("resumed_at", next_start)
            .withColumn("silent_ms", when(is_outage, millis_between("end_ts", gap_end)))
        )

    keys = ["resumed_at", *feed_key]
    read_sessions = runner.merge(
        "stretches",
        messages,
        keys,
        sessionizer.condense,
        may_be_affected_by,
        with_outages,
    )
    output_cols = (
        *feed_key,
        col("end_ts").alias("last_seen"),
        "resumed_at",
        "silent_ms",
    )
    return lambda: read_sessions().dropna(subset=["silent_ms"]).select(*output_cols)
