"""Wrap collector socket frames in envelopes and report on collector runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    struct,
    substring,
    to_json,
    transform,
    unix_micros,
    unix_millis,
    upper,
    when,
)

from wickwork.functions import json_fields as json
from wickwork.functions.clock import DAY, SECOND, to_micros, seconds_between
from wickwork.functions.routing import UNKNOWN, stream_name, resolve_topic
from wickwork.operators.feeds import STREAM
from wickwork.operators.skew import salted_join
from wickwork.sequences.scan import (
    max_of,
    numeric_block_id,
    with_running_aggregates,
    sum_of,
    time_block_id,
    with_position,
)
from wickwork.sequences.segments import SpreadRule, with_segments


def route_frames(frames: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a topic, key and envelope to each frame, and a rejection `reason` if it is invalid."""
    fields = {
        "stream": json.text("stream").if_absent(lit(UNKNOWN)),
        "data": json.json_text("data"),
    }
    reason = (
        when(col("symbol").isNull(), "unknown_run")
        .when(~col("is_object"), "malformed")
        .when(col("stream").isNull(), "bad_stream")
    )
    # The payload is already serialized JSON, so concatenate it to avoid double encoding.
    envelope = concat(
        regexp_replace(to_json(struct("symbol", "stream")), r"\}\z", ',"data":'),
        coalesce("data", lit("{}")),
        lit(',"ts":'),
        col("ts").cast("string"),
        lit("}"),
    )
    symbols = runs.select("run_id", upper("symbol").alias("symbol"))
    joined = salted_join(frames, symbols, "run_id", numeric_block_id(col("frame_id")))
    return (
        json.with_fields(joined, "frame_text", fields)
        .withColumn("ts", unix_millis("received_at"))
        .withColumns(
            {
                "reason": reason,
                "topic": resolve_topic(col("stream")),
                "msg_key": col("symbol").cast("binary"),
                "msg_value": envelope.cast("binary"),
            }
        )
    )


def run_report(runs: DataFrame, frames: DataFrame) -> DataFrame:
    """Report the message count, malformed frame count and average rate per run.

    A killed run is treated as ending at its last frame.
    """
    totals = (
        json.with_fields(frames, "frame_text", {})
        .groupBy("run_id")
        .agg(
            count("*").alias("total_messages"),
            count_if(~col("is_object")).alias("bad_frames"),
            F.max("received_at").alias("last_frame_at"),
        )
    )
    duration = seconds_between("started_at", _run_end())
    rate = when(duration > 0, col("total_messages") / duration).otherwise(0.0)
    return (
        runs.join(totals, "run_id", "left")
        .fillna(0, ["total_messages", "bad_frames"])
        .select(
            "run_id",
            upper("symbol").alias("symbol"),
            "total_messages",
            "bad_frames",
            duration.alias("duration_s"),
            rate.alias("avg_rate"),
        )
    )


def rate_reports(
    runs: DataFrame, frames: DataFrame, interval: timedelta = SECOND
) -> DataFrame:
    """Report throughput on the first frame at least `interval` after the previous report."""
    elapsed_micros = unix_micros("received_at") - unix_micros("started_at")
    frame_counts = (
        frames.groupBy("received_at", "run_id")
        .agg(F.min("frame_id").alias("frame_id"), count("*").alias("frames"))
        .join(runs.select("run_id", "started_at"), "run_id")
        .withColumn("elapsed", greatest(elapsed_micros, lit(0)).cast("double"))
        .drop("started_at")
    )
    numbered = with_position(
        frame_counts,
        ["run_id"],
        ["received_at"],
        time_block_id("received_at"),
        {"seen": sum_of("frames")},
        may_crowd=True,
    ).fillna(0, ["seen"])
    interval_micros = to_micros(interval)
    rule = SpreadRule(lambda low, high: high - low >= interval_micros, anchored=True)
    segmented = with_segments(numbered, "run_id", "elapsed", rule)

    # If frames share a timestamp, the first triggers the report; the rest count towards the next.
    has_report = col("closing_spread").isNotNull()
    split_counts = when(has_report, array(lit(1), col("frames") - 1)).otherwise(
        array("frames")
    )
    is_trigger = has_report & (col("ahead") == 0)
    trigger_columns = ("frame_id", "received_at", "closing_spread", "seen")
    return (
        segmented.select("*", posexplode(split_counts).alias("ahead", "share"))
        .groupBy("run_id", col("segment") + col("ahead"))
        .agg(
            F.sum("share").alias("messages"),
            *(
                F.max(when(is_trigger, col(name))).alias(name)
                for name in trigger_columns
            ),
        )
        .filter(has_report)
        .select(
            "frame_id",
            "run_id",
            col("received_at").alias("reported_at"),
            "messages",
            (col("messages") / (col("closing_spread") / to_micros(SECOND))).alias(
                "rate"
            ),
            (col("seen") + 1).alias("total_messages"),
        )
    )


def subscription_coverage(runs: DataFrame, frames: DataFrame) -> DataFrame:
    """Summarize the frames received on each stream that a run subscribed to."""
    subscribed = runs.withColumn("names", _stream_names()).select(
        "run_id",
        explode(array_distinct("names")).alias("stream"),
        array_join("names", "/").alias("subscription"),
    )
    delivered = (
        json.with_fields(frames, "frame_text", STREAM)
        .groupBy("run_id", "stream")
        .agg(
            count("*").alias("frames"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    coverage = subscribed.join(delivered, ["run_id", "stream"], "left").fillna(
        0, ["frames"]
    )
    return coverage.withColumn("silent", col("frames") == 0)


def overlapping_runs(runs: DataFrame, frames: DataFrame) -> DataFrame:
    """Find runs that subscribed to a stream while an earlier run was still subscribed.

    Both runs publish the same trades with different timestamps, so byte-level deduplication cannot
    remove them. A killed run is treated as ending at its last frame. If several earlier runs
    overlap, the one that ends last is reported.
    """
    last_frames = frames.groupBy("run_id").agg(
        F.max("received_at").alias("last_frame_at")
    )
    subscriptions = runs.join(last_frames, "run_id", "left").select(
        "run_id",
        explode(array_distinct(_stream_names())).alias("stream"),
        "started_at",
        _run_end().alias("ended_at"),
    )
    overlap = seconds_between("started_at", least("earlier.ended_at", "ended_at"))
    return (
        with_running_aggregates(
            subscriptions,
            ["stream"],
            ["started_at", "run_id"],
            time_block_id("started_at", DAY),
            {"earlier": max_of(struct("ended_at", "run_id"))},
            may_crowd=True,
        )
        .filter(col("earlier").isNotNull() & (overlap > 0))
        .select(
            "run_id",
            col("earlier.run_id").alias("earlier_run_id"),
            "stream",
            "started_at",
            overlap.alias("overlap_s"),
        )
    )


def first_samples(
    frames: DataFrame, num_samples: int = 10, excerpt_length: int = 500
) -> DataFrame:
    """Return the first well-formed frames of each run, truncated for display."""
    window_spec = Window.partitionBy("run_id").orderBy("received_at", "frame_id")
    # Spark applies the row_number limit per task before the shuffle, so large runs cause no skew.
    return (
        json.with_fields(frames, "frame_text", STREAM)
        .filter("is_object")
        .withColumn("sample_no", row_number().over(window_spec))
        .filter(col("sample_no") <= num_samples)
        .select(
            "run_id",
            "sample_no",
            "frame_id",
            "received_at",
            coalesce("stream", lit(UNKNOWN)).alias("stream"),
            substring("frame_text", 1, excerpt_length).alias("excerpt"),
            (length("frame_text") > excerpt_length).alias("is_cut"),
        )
    )


def _stream_names() -> Column:
    return transform(
        array_compact("feeds"), lambda feed: stream_name(col("symbol"), feed)
    )


def _run_end() -> Column:
    return coalesce("ended_at", "last_frame_at", "started_at")
