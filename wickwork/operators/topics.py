"""Topic diagnostics: offsets, offset gaps and consumer lag. Message values are not parsed."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    max_by,
    row_number,
    struct,
    when,
)

from wickwork.functions.clock import millis_between
from wickwork.functions.measures import is_true, total_value_bytes
from wickwork.operators.feeds import RECORD_ID
from wickwork.sequences.scan import (
    last_of,
    asof_join,
    max_of,
    numeric_block_id,
    with_running_aggregates,
    time_block_id,
)

PARTITION = ("topic", "partition_id")


def peek(records: DataFrame, count: int = 10) -> DataFrame:
    """Return the first `count` records of one topic, with key and value decoded as text.

    Record IDs are collected first so that the scan for the values can skip most of the topic.
    """
    record_ids = records.select(*RECORD_ID).orderBy(*RECORD_ID).take(count)
    predicates = (
        (col("partition_id") == partition) & (col("msg_offset") <= max_offset)
        for partition, max_offset in dict(record_ids).items()
    )
    peek_no = row_number().over(Window.partitionBy("topic").orderBy(*RECORD_ID))
    preview = (
        records.filter(reduce(or_, predicates, lit(False)))
        .orderBy(*RECORD_ID)
        .limit(count)
    )
    return preview.select(
        "topic",
        peek_no.alias("peek_no"),
        *RECORD_ID,
        "msg_ts",
        make_valid_utf8(col("msg_key").cast("string")).alias("key_text"),
        make_valid_utf8(col("msg_value").cast("string")).alias("value_text"),
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """Return each partition's start offset (inclusive) and end offset (exclusive)."""
    return records.groupBy(*PARTITION).agg(
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def partition_stats(records: DataFrame) -> DataFrame:
    """Compute each partition's offsets, size, distinct keys and share of the topic's records."""
    record_count = col("records")
    return (
        records.groupBy(*PARTITION)
        .agg(
            F.min("msg_offset").alias("start_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.count("*").alias("records"),
            total_value_bytes(),
            count_distinct("msg_key").alias("distinct_keys"),
        )
        .select(
            *PARTITION,
            "start_offset",
            "end_offset",
            record_count,
            (col("end_offset") - col("start_offset") - record_count).alias(
                "missing_offsets"
            ),
            "value_bytes",
            "distinct_keys",
            (
                record_count / F.sum(record_count).over(Window.partitionBy("topic"))
            ).alias("topic_share"),
        )
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records of a partition."""
    offset = col("msg_offset")
    prev_offset = col("previous")
    aggregates = {"previous": max_of(offset), "before_ts": last_of("msg_ts")}
    with_previous = with_running_aggregates(
        records, PARTITION, ["msg_offset"], numeric_block_id(offset), aggregates
    )
    return with_previous.filter(offset - prev_offset > 1).select(
        *PARTITION,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        "before_ts",
        col("msg_ts").alias("after_ts"),
    )


def key_partition_changes(records: DataFrame) -> DataFrame:
    """List the partitions of each symbol that appears in more than one, in first-seen order.

    The broker only guarantees ordering within a partition. If a symbol's time range overlaps its
    range in an earlier partition, consumers may have seen its messages out of order.
    """
    symbol = col("msg_key").cast("string")
    key_window = Window.partitionBy("topic", "symbol")
    ordered_window = key_window.orderBy("first_seen", "partition_id")
    prev_last_seen = F.max("last_seen").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        records.filter(is_valid_utf8(symbol))
        .groupBy(*PARTITION, symbol.alias("symbol"))
        .agg(
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
            F.count("*").alias("records"),
        )
        .withColumn("partitions", F.count("*").over(key_window))
        .filter(col("partitions") > 1)
        .select(
            "topic",
            "symbol",
            row_number().over(ordered_window).alias("move_no"),
            *("partition_id", "first_seen", "last_seen", "records"),
            is_true(col("first_seen") <= prev_last_seen).alias("is_overlap"),
        )
    )


def last_commits(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition, even if it has expired or is a rewind."""
    latest = max_by("committed_offset", struct("committed_at", "commit_id"))
    return commits.groupBy("group_name", *PARTITION).agg(
        latest.alias("committed_offset")
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer group's offset lag on every partition for which it has a commit."""
    committed = col("committed_offset")
    lag = col("offset_lag")
    status = (
        when(col("end_offset").isNull(), "no_records")
        .when(committed.isNull(), "expired")
        .when(lag < 0, "ahead")
        .when(committed < col("start_offset"), "data_lost")
        .when(lag == 0, "caught_up")
        .otherwise("behind")
    )
    return (
        last_commits(commits)
        .join(offset_ranges(records), list(PARTITION), "left")
        .withColumn("offset_lag", col("end_offset") - committed)
        .select(
            "group_name",
            *PARTITION,
            committed,
            "end_offset",
            lag,
            status.alias("status"),
        )
    )


def lag_history(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the offset lag and the age of the next unread record at every commit.

    Commit times and offsets are deduplicated before the as-of joins to avoid skewed blocks.
    """
    commits = commits.filter(col("committed_offset").isNotNull()).withColumns(
        {"msg_ts": col("committed_at"), "countdown": -col("committed_offset")}
    )
    time_keys = [*PARTITION, "msg_ts"]
    offset_keys = [*PARTITION, "countdown"]
    end_offsets = asof_join(
        commits.select(time_keys).distinct(),
        records.groupBy(time_keys).agg(F.max("msg_offset").alias("msg_offset")),
        PARTITION,
        ["msg_ts"],
        time_block_id("msg_ts"),
        {"end_offset": max_of(col("msg_offset") + 1)},
        may_crowd=False,
    )
    # Negating the offsets makes the as-of join look forward, to the next unread record.
    next_records = asof_join(
        commits.select(offset_keys).distinct(),
        records.withColumn("countdown", -col("msg_offset")),
        PARTITION,
        ["countdown"],
        numeric_block_id(col("countdown")),
        {"next_ts": last_of("msg_ts")},
        may_crowd=False,
    )
    wait_ms = millis_between("next_ts", "committed_at")
    return (
        commits.join(end_offsets, time_keys)
        .join(next_records, offset_keys)
        .select(
            "commit_id",
            "group_name",
            *PARTITION,
            "committed_at",
            "end_offset",
            (col("end_offset") - col("committed_offset")).alias("offset_lag"),
            when(wait_ms < 0, 0).otherwise(wait_ms).alias("wait_ms"),
        )
    )
