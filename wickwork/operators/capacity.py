"""Capacity planning: consumer lag, backlog and simulated batch size limits."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from wickwork.functions.clock import MINUTE, WEEK, units_since_epoch, shift
from wickwork.functions.measures import total_value_bytes
from wickwork.operators.topics import PARTITION, last_commits, offset_ranges
from wickwork.sequences.scan import (
    asof_join,
    max_of,
    running_min,
    numeric_block_id,
    with_running_aggregates,
    sum_of,
)
from wickwork.sinks.folders import materialize

RETENTION = WEEK
CANDIDATE_CAPS = (100, 1_000, 10_000, 100_000, 1_000_000)

_MIN_OFFSET_SENTINEL = -(2**62)


def backlog(
    commits: DataFrame, records: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Return each consumer group's unread records and bytes, and when the oldest record expires.

    If a group's commit `is_expired`, all retained records count as unread.
    """
    is_expired = col("committed_offset").isNull()
    unread = _with_unread_totals(
        last_commits(commits).withColumn("is_expired", is_expired), records
    )
    return unread.withColumn("expires_at", shift("oldest_unread_ts", retention))


def partition_lag(commits: DataFrame, records: DataFrame, group: str) -> DataFrame:
    """Return a consumer group's lag per non-empty partition, including those with no commit."""
    group_commits = last_commits(commits.filter(col("group_name") == group))
    positions = offset_ranges(records).join(group_commits, list(PARTITION), "left")
    return _with_unread_totals(
        positions, records.withColumn("msg_value", lit(b""))
    ).select(
        lit(group).alias("group_name"),
        *PARTITION,
        "committed_offset",
        "end_offset",
        (col("end_offset") - col("committed_offset")).alias("offset_lag"),
        "unread_records",
    )


def simulate_batch_caps(
    records: DataFrame,
    caps: Sequence[int] = CANDIDATE_CAPS,
    trigger: timedelta = MINUTE,
) -> DataFrame:
    """Simulate a job's backlog for each topic and cap on records per batch.

    The backlog after a batch is the cumulative surplus (arrivals minus capacity) less its running
    minimum, so it can be computed with two running aggregates.
    """
    batch, cap = col("batch"), col("intake_cap")
    arrivals = records.groupBy(
        "topic", units_since_epoch("msg_ts", trigger).alias("batch")
    ).count()
    block = numeric_block_id(batch)
    aggregates = {"arrived": sum_of("count")}
    cumulative = with_running_aggregates(
        materialize(arrivals), ["topic"], ["batch"], block, aggregates, inclusive=True
    )

    capped = cumulative.withColumn("intake_cap", explode(lit(list(caps))))
    prior_headroom = cap * batch - (col("arrived") - col("count"))
    backlog_size = greatest(
        col("arrived") - cap * (batch + 1) + col("most_spare"), lit(0)
    )
    keys = ["topic", "intake_cap"]
    return (
        with_running_aggregates(
            capped,
            keys,
            ["batch"],
            block,
            {"most_spare": max_of(prior_headroom)},
            inclusive=True,
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("busy_batches"),
            F.max("count").alias("peak_arrivals"),
            count_if(backlog_size > 0).alias("batches_behind"),
            F.max(backlog_size).alias("max_backlog"),
            ceil(F.max(backlog_size) / cap).alias("max_delay_batches"),
        )
    )


def _with_unread_totals(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Add totals for the records at or after `committed_offset`, or all records if it is null.

    Records are pre-aggregated by offset block. Only blocks that contain a committed offset keep
    per-record granularity.
    """
    positions = materialize(positions)
    position = coalesce("committed_offset", lit(_MIN_OFFSET_SENTINEL))
    commit_blocks = positions.select(
        *PARTITION, numeric_block_id(position).alias("block")
    )
    first_offset = when(col("is_entered"), col("msg_offset")).otherwise(col("block"))
    subtotals = (
        records.withColumn("block", numeric_block_id(col("msg_offset")))
        .join(
            commit_blocks.distinct().withColumn("is_entered", lit(True)),
            commit_blocks.columns,
            "left",
        )
        .groupBy(*PARTITION, (-first_offset).alias("countdown"))
        .agg(
            count("*").alias("records"),
            total_value_bytes(),
            F.min("msg_ts").alias("oldest"),
        )
    )
    aggregates = {
        "unread_records": sum_of("records"),
        "unread_bytes": sum_of("value_bytes"),
        "oldest_unread_ts": running_min("oldest"),
    }
    probes = positions.withColumn("countdown", -position)
    block = numeric_block_id(col("countdown"))
    unread = asof_join(probes, subtotals, PARTITION, ["countdown"], block, aggregates)
    return unread.fillna(0, ["unread_records", "unread_bytes"]).drop("countdown")
