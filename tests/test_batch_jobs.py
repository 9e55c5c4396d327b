"""Tests for the table maintenance batch jobs, including reruns, using synthetic messages."""

import pytest
from pyspark.sql.functions import col, raise_error

from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.market import (
    DAY,
    MINUTE,
    LandingZone,
    Message,
    timestamp_at,
    make_dataframe,
    make_kline,
    records,
    trade,
)
from wickwork.jobs import repair
from wickwork.jobs.archive import Archive
from wickwork.jobs.catch_up import catch_up
from wickwork.jobs.quarantine import validate_topics
from wickwork.operators import feeds
from wickwork.operators.candles import minute_candles
from wickwork.operators.reconcile import exchange_minutes
from wickwork.plans.candles import candles_all_intervals
from wickwork.sinks.tables import read_output
from wickwork.sources.archive import ArchiveSource
from wickwork.sources.tables import SCHEMAS
from wickwork.streaming.runner import JobRunner, StreamSettings


def test_archive_stores_records_unchanged_without_duplicates(spark, tmp_path):
    retried_trade = trade(0, 1)
    topic_df = records(
        spark,
        "trade",
        retried_trade,
        Message(None, -DAY),
        retried_trade,
        Message(b"\xff", DAY),
    )
    archive = Archive(spark, str(tmp_path))
    archive.add(topic_df.filter("msg_offset in (0, 2)"))
    # Simulate staging files left by an interrupted run.
    topic_df.write.parquet(str(tmp_path / "_pending-interrupted"))
    archive.add(topic_df)
    assert_same_rows(archive.records(), topic_df)
    manifest = to_sorted_tuples(
        archive.manifest(), "msg_date", "records", "added_by_last_run"
    )
    assert [row[1:] for row in manifest] == [(1, 1), (2, 0), (1, 1)]
    archive.add(topic_df)
    assert_same_rows(archive.records(), topic_df)


def test_archive_detects_missing_offsets_at_bitmask_boundaries(spark, tmp_path):
    offsets = [0, 62, 63, 64, 127, 2**32 + 63, 2**40]
    rows = [(None, None, "trade", 0, offset, timestamp_at(0), 0) for offset in offsets]
    topic_df = make_dataframe(spark, SCHEMAS["trade_topic"], rows)
    archive = Archive(spark, str(tmp_path))
    archive.add(topic_df.filter(f"msg_offset in (62, 127, {2**40})"))
    archive.add(topic_df.filter("msg_offset != 62"))
    assert_same_rows(archive.records(), topic_df)


def test_archive_date_range_applies_to_batch_and_streaming_reads(spark, tmp_path):
    trades_df = records(spark, "trade", *(trade(ms, 1) for ms in (-1, 0, DAY - 1, DAY)))
    Archive(spark, f"{tmp_path}/a").add(
        trades_df.union(records(spark, "other", Message(None)))
    )
    source = ArchiveSource(
        f"{tmp_path}/a",
        first_day=timestamp_at(0).date(),
        last_day=timestamp_at(0).date(),
    )
    expected_df = trades_df.filter("msg_offset in (1, 2)")
    assert_same_rows(source.read(spark, "trade"), expected_df)

    settings = StreamSettings(f"{tmp_path}/o", f"{tmp_path}/p", until_drained=True)
    runner = JobRunner(spark, source, settings)
    read_sink = runner.append(
        "records", runner.read("trade").union(runner.read("depth"))
    )
    runner.wait()
    assert_same_rows(read_sink(), expected_df)


def test_archive_source_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ArchiveSource(f"{tmp_path}/misspelt").read(spark, "trade")


def test_catch_up_rebuilds_affected_candles_once(spark, tmp_path):
    messages = [
        trade(0, 1),
        trade(MINUTE, 2),
        trade(MINUTE + 1, 3),
        trade(1, 4, sent=DAY),
    ]
    topic_df = records(spark, "trade", *messages)
    commits_df = make_dataframe(
        spark,
        SCHEMAS["group_commits"],
        [(1, "candles-1m", "trade", 0, 2, timestamp_at(0))],
    )

    def run_catch_up(available_df) -> list[tuple]:
        result_df = catch_up(available_df, commits_df, str(tmp_path))
        return to_sorted_tuples(
            result_df, "window_start", "open", "close", "unread_trades"
        )

    assert run_catch_up(topic_df.filter("msg_offset < 3")) == [
        (timestamp_at(MINUTE), 2, 3, 1)
    ]
    assert run_catch_up(topic_df) == [(timestamp_at(0), 1, 4, 1)]
    assert run_catch_up(topic_df) == []
    assert to_sorted_tuples(read_output(spark, f"{tmp_path}/candles"), "close") == [
        (3,),
        (4,),
    ]


def test_catch_up_skips_parsing_when_all_records_are_consumed(spark, tmp_path):
    commits_df = make_dataframe(
        spark,
        SCHEMAS["group_commits"],
        [(1, "candles-1m", "trade", 0, 1, timestamp_at(0))],
    )
    records(spark, "trade", trade(0, 1)).write.parquet(f"{tmp_path}/topic")
    error_col = raise_error(col("topic")).cast("binary")
    topic_df = spark.read.parquet(f"{tmp_path}/topic").withColumn(
        "msg_value", error_col
    )
    assert catch_up(topic_df, commits_df, f"{tmp_path}/output").collect() == []


def test_valid_and_quarantined_counts_sum_to_input(spark, tmp_path):
    topics = {
        "trade": records(spark, "trade", trade(0, 1), Message(b"{cut")),
        "kline": records(spark, "kline", make_kline(0, [1] * 5)),
    }
    validation = validate_topics(topics, str(tmp_path))
    counts = to_sorted_tuples(validation.counts, "topic", "good", "bad")
    assert counts == [("kline", 1, 0), ("trade", 1, 1)]
    assert to_sorted_tuples(validation.quarantined, "msg_value", "reason") == [
        (b"{cut", "malformed")
    ]
    assert validation.good.count() == 2


def test_repair_is_idempotent(spark, tmp_path):
    trades_df = feeds.trades(
        records(spark, "trade", *(trade(n * MINUTE, 1) for n in range(3)))
    )
    klines = [
        make_kline(0, [1] * 5),
        make_kline(MINUTE, [2] * 5),
        make_kline(2 * MINUTE, [2, 2, 2, 2, 0]),
        make_kline(3 * MINUTE, [3] * 5),
    ]
    exchange_df = exchange_minutes(
        feeds.closed_klines(records(spark, "kline", *klines))
    )
    table = repair.upsert_unverified_candles(minute_candles(trades_df), str(tmp_path))
    for _ in range(2):
        repair.merge_exchange_candles(table, exchange_df)
    repaired_rows = to_sorted_tuples(table.read(), "window_start", "close", "outcome")
    expected = [(1, "confirmed"), (2, "corrected"), (1, "unverified"), (3, "inserted")]
    assert [row[1:] for row in repaired_rows] == expected
    assert table.log.read_last().isEmpty()

    repair.upsert_unverified_candles(minute_candles(trades_df), str(tmp_path))
    assert (
        to_sorted_tuples(table.read(), "window_start", "close", "outcome")
        == repaired_rows
    )


def test_backfill_overwrites_previous_output(spark, tmp_path):
    landing = LandingZone(tmp_path / "data")
    output_path = str(tmp_path / "candles")
    landing.publish("trade", trade(0, 1))
    candles_all_intervals(spark, landing.path, output_path)
    landing.publish("trade", trade(1, 2))
    rerun_df = candles_all_intervals(spark, landing.path, output_path)
    assert to_sorted_tuples(rerun_df, "close", "trades_count") == [(2, 2)] * 15
    assert rerun_df.select("interval_name").distinct().count() == 15
