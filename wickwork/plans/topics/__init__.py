"""Topic operations plans: offsets, consumer lag, data quality and archiving."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from wickwork.jobs.archive import Archive
from wickwork.jobs.quarantine import validate_topics
from wickwork.operators import capacity, quality, topics
from wickwork.sinks.folders import create_scratch_dir
from wickwork.sources.tables import (
    TOPICS,
    read_all_topics,
    read_each_topic,
    read_table,
    union_all,
)

logger = logging.getLogger(__name__)

FIRST_ARCHIVE_RUN_CUTOFF = datetime(2024, 3, 1, 0, 2, tzinfo=timezone.utc)


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten raw records from the head of each topic.

    When a job reads nothing, use this first to check that data exists and looks correct.
    """
    return union_all(
        topics.peek(read_table(spark, data_dir, f"{name}_topic")) for name in TOPICS
    )


def topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range and size of each partition.

    Records are keyed by symbol, so `topic_share` reveals partition skew caused by a hot symbol.
    """
    return topics.partition_stats(read_all_topics(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, with the timestamps before and after each gap.

    Streaming jobs silently skip lost records, so this shows what they missed.
    """
    return topics.offset_gaps(read_all_topics(spark, data_dir))


def symbol_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that have changed partition, which breaks message ordering.

    Returns one row per topic, symbol and partition for symbols seen in multiple partitions.
    """
    return topics.key_partition_changes(read_all_topics(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer group and partition from the latest committed offset.

    `status` distinguishes normal lag from cases that need manual intervention: an expired commit,
    an offset beyond the log end, or records deleted before they were consumed.
    """
    commits = read_table(spark, data_dir, "group_commits")
    return topics.consumer_lag(commits, read_all_topics(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag as of each commit.

    Returns one row per commit that has an offset, with the number of unconsumed records and the age
    of the oldest. Plot it over time to see when a backlog began.
    """
    commits = read_table(spark, data_dir, "group_commits")
    return topics.lag_history(commits, read_all_topics(spark, data_dir))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog per consumer group and partition, and when it starts to expire.

    Offset lag alone is a poor estimate because offsets have gaps and message sizes vary. Data is
    lost unless the group advances before `expires_at`, one week after its oldest unconsumed record.
    """
    commits = read_table(spark, data_dir, "group_commits")
    return capacity.backlog(commits, read_all_topics(spark, data_dir))


def intake_cap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the backlog under five batch size limits, assuming one batch per minute.

    A limit keeps batches small after an outage, but a job never catches up if it is below the
    arrival rate. Returns one row per topic and limit, over the minutes in which records arrived.
    """
    return capacity.simulate_batch_caps(read_all_topics(spark, data_dir))


def dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return invalid records, each with its first validation error.

    Every record is written unmodified under `output` as either valid or quarantined, so invalid
    records can be inspected and replayed. Logs the counts per topic.
    """
    output = output or create_scratch_dir(spark, "validated")
    validation = validate_topics(read_each_topic(spark, data_dir), output)
    for topic, valid_count, invalid_count in validation.counts.collect():
        logger.info(
            "topic %s: %d good and %d bad records", topic, valid_count, invalid_count
        )
    value_bytes = octet_length("msg_value").cast("long").alias("value_bytes")
    return validation.quarantined.select(
        *topics.PARTITION, "msg_offset", "reason", value_bytes
    )


def envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collector errors per topic and day.

    Keys and stream names that do not match the symbol break ordering and routing, and duplicates
    from retries inflate volumes.
    """
    return quality.envelope_audit(union_all(read_each_topic(spark, data_dir).values()))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema drift by listing the payload fields and JSON types seen in each feed.

    Returns one row per topic, feed, field and type, with when it was first and last seen. This
    surfaces new fields and type changes before they cause nulls downstream.
    """
    return quality.schema_drift(union_all(read_each_topic(spark, data_dir).values()))


def topic_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_until: datetime = FIRST_ARCHIVE_RUN_CUTOFF,
) -> DataFrame:
    """Archive the topics in two overlapping runs and return the manifest.

    The archive keeps records for replay beyond the broker's one-week retention. The first run
    loads records before `first_run_until`; the second receives all records and adds only new ones.
    """
    records = read_all_topics(spark, data_dir)
    archive = Archive(spark, output or create_scratch_dir(spark, "archive"))
    archive.add(records.filter(col("msg_ts") < lit(first_run_until)))
    archive.add(records)
    return archive.manifest().withColumnRenamed(
        "added_by_last_run", "added_by_second_run"
    )
