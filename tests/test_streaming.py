"""Test streaming jobs by stopping and restarting them between batches of synthetic messages."""

import json
import logging
from dataclasses import replace
from datetime import timedelta
from math import log
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.comparison import to_sorted_tuples
from tests.market import (
    DAY,
    HOUR,
    MINUTE,
    ORIGIN_MS,
    SECOND,
    LandingZone,
    Message,
    timestamp_at,
    depth,
    make_dataframe,
    make_kline,
    make_liquidation,
    make_quote,
    trade,
)
from wickwork.operators.book import top_of_book
from wickwork.operators.candles import minute_candles
from wickwork.sinks.tables import BatchLog, HourlyLog, KeyedTable, read_output
from wickwork.sinks.versions import FileTable, get_latest_versions
from wickwork.sources.files import FileSource
from wickwork.sources.tables import SCHEMAS, read_table
from wickwork.streaming import candles
from wickwork.streaming.launcher import job_name, launch
from wickwork.streaming.positions import read_recorded_commits
from wickwork.streaming.replay import estimate_state_partitions
from wickwork.streaming.runner import JobRunner, StreamSettings

CANDLE_COLUMNS = (
    "window_start",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "trades_count",
)


class Pipeline(LandingZone):
    """A landing zone where each job run processes all available input, simulating a restart."""

    def __init__(self, spark, base_dir: Path):
        super().__init__(base_dir / "data")
        self.spark = spark
        self.settings = StreamSettings(
            str(base_dir / "output"),
            str(base_dir / "progress"),
            start="earliest",
            until_drained=True,
            conf={"spark.sql.shuffle.partitions": "2"},
        )

    def configure(self, **settings) -> None:
        self.settings = replace(self.settings, **settings)

    def run(self, name: str, *columns: str, **options) -> list[tuple]:
        self.job = launch(
            self.spark, name, FileSource(self.path), self.settings, **options
        )
        self.job.runner.wait()
        return to_sorted_tuples(self.job.result(), *columns) if columns else []

    def progress(self) -> list:
        return [
            batch for query in self.job.runner.queries for batch in query.recentProgress
        ]

    def forget_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.job.runner.settings.progress).glob(
            "queries/*/commits"
        ):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for file in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                file.unlink(missing_ok=True)


def spy(target_class: type, method: str):
    """Patch a method to record its calls while still running the original implementation."""
    return patch.object(
        target_class, method, autospec=True, side_effect=getattr(target_class, method)
    )


@pytest.fixture
def pipeline(spark, tmp_path) -> Pipeline:
    return Pipeline(spark, tmp_path)


def test_open_candle_recovers_from_crash_and_includes_late_trades(pipeline):
    pipeline.publish(
        "trade", trade(20, 11), trade(MINUTE, 50), Message(b'{"symbol": "AAA", "da')
    )
    pipeline.run("preprocess")
    pipeline.forget_last_commits()
    pipeline.publish(
        "trade", trade(10, 10, sent=DAY), trade(59_999, 12), trade(59_999, "n/a")
    )
    assert pipeline.run("preprocess", *CANDLE_COLUMNS) == [
        (timestamp_at(0), 10, 12, 10, 12, 4, 4),
        (timestamp_at(MINUTE), 50, 50, 50, 50, 1, 1),
    ]
    output = f"{pipeline.job.runner.settings.output}/candles"
    versions_df = BatchLog(
        pipeline.spark, output, pipeline.job.result().schema
    ).versions()
    expected_updates = [
        (0, timestamp_at(0)),
        (0, timestamp_at(MINUTE)),
        (1, timestamp_at(0)),
    ]
    assert to_sorted_tuples(versions_df, "batch", "window_start") == expected_updates


@pytest.mark.parametrize("job", ["preprocess", "warehouse"])
def test_output_file_count_does_not_grow_with_state_partitions(pipeline, job):
    pipeline.configure(conf={"spark.sql.shuffle.partitions": "17"})
    pipeline.publish("trade", *(trade(minute * MINUTE, 1) for minute in range(50)))
    assert pipeline.run(job, "trades_count") == [(1,)] * 50
    pipeline.publish("trade", *(trade(minute * MINUTE, 1) for minute in range(50)))
    assert pipeline.run(job, "trades_count") == [(2,)] * 50
    assert len(pipeline.job.result().inputFiles()) == 2


def test_replayed_batch_is_not_appended_twice(pipeline):
    pipeline.publish("depth", depth(0, [(9, 0), (10, 1)], [(11, 1)]), Message(None))
    pipeline.run("depth")
    pipeline.forget_last_commits()
    pipeline.publish("depth", depth(1, [], [(12, 1)]))
    actual = pipeline.run("depth", "msg_offset", "bid_price", "ask_price")
    assert actual == [(0, 9, 11), (1, None, None), (2, None, 12)]


def test_candle_job_starts_at_latest_offset_by_default(pipeline):
    pipeline.configure(start=None)
    pipeline.publish("trade", trade(0, 1))
    assert pipeline.run("preprocess", "open") == []
    assert [batch.numInputRows for batch in pipeline.progress()] == [0]
    pipeline.publish("trade", trade(1, 2))
    assert pipeline.run("preprocess", "open", "trades_count") == [(2, 1)]


def test_rate_limit_caps_batch_size(pipeline):
    pipeline.configure(intake_cap=1)
    for ms in range(3):
        pipeline.publish("kline", make_kline(ms, [1] * 5))
    pipeline.run("kline")
    assert [batch.numInputRows for batch in pipeline.progress()] == [1, 1, 1]


def test_live_job_runs_until_stopped(pipeline):
    pipeline.configure(until_drained=False, trigger="100 milliseconds")
    source = FileSource(pipeline.path)
    job = launch(pipeline.spark, "whales", source, pipeline.settings, threshold=50)
    try:
        pipeline.publish("trade", trade(0, 5, 10, maker=True), trade(1, 49))
        job.runner.queries[0].processAllAvailable()
        assert to_sorted_tuples(job.result(), "notional", "side") == [(50, "SELL")]
    finally:
        job.runner.stop()


def test_uses_console_sink_without_output_path(pipeline):
    pipeline.configure(output=None)
    pipeline.publish("trade", trade(0, 1))
    pipeline.run("preprocess")
    assert "Console" in pipeline.progress()[0].sink.description


def test_batches_are_logged(pipeline, caplog):
    pipeline.publish("trade", trade(0, 1), trade(1, 1))
    with caplog.at_level(logging.INFO, "wickwork"):
        pipeline.run("preprocess")
    assert "batch 0, 2 records" in caplog.text and "1 state rows" in caplog.text


def test_clean_start_reprocesses_input_and_preserves_previous_output(pipeline):
    pipeline.publish("kline", make_kline(0, [1] * 5))
    pipeline.run("kline")
    first_run = pipeline.job
    assert pipeline.run("kline", "msg_offset", clean=True) == [(0,)]
    assert pipeline.progress()[0].numInputRows == 1
    assert first_run.result().count() == 1


def test_rejects_output_from_different_checkpoint(pipeline, tmp_path):
    pipeline.publish("trade", trade(0, 1))
    pipeline.run("preprocess")
    settings = replace(
        pipeline.job.runner.settings, progress=str(tmp_path / "elsewhere")
    )
    with pytest.raises(ValueError, match="clean start"):
        candles.live_candles(
            JobRunner(pipeline.spark, FileSource(pipeline.path), settings)
        )


def test_state_partitions_scale_with_input_up_to_per_core_limit():
    sizes = (0, 5 * 2**20, 2**30, 2**35, 100 * 2**40)
    assert [estimate_state_partitions(size, cores=64) for size in sizes] == [
        1,
        3,
        64,
        128,
        512,
    ]


def test_resolves_job_names():
    requested = ("preprocess", "stream_preprocess", "kline", "anything", None)
    assert list(map(job_name, requested)) == [
        "preprocess",
        "preprocess",
        "kline",
        "depth",
        "depth",
    ]


@pytest.mark.parametrize(
    "job", ["preprocess", "rollup", "sliding_moves", "reconcile", "dedup"]
)
def test_max_lateness_evicts_state_and_counts_rejected_records(pipeline, job):
    pipeline.configure(max_lateness=timedelta(minutes=1))
    future_trade = trade(90 * DAY, 7, sent=0)
    late_trade = trade(-3 * DAY, 7, sent=0)
    pipeline.publish("trade", trade(0, 1), future_trade, late_trade)
    pipeline.publish("kline", make_kline(0, [1] * 5))
    pipeline.run(job)
    first_progress = pipeline.progress()[0]
    assert first_progress.observedMetrics["untimely_trade"]["rows"] == 2
    rejected_df = read_output(
        pipeline.spark, f"{pipeline.job.runner.settings.output}/untimely_trade"
    )
    assert to_sorted_tuples(rejected_df, "price") == [(7,), (7,)]

    pipeline.publish("trade", trade(3 * DAY, 2))
    pipeline.publish("kline", make_kline(3 * DAY, [2] * 5))
    pipeline.run(job)
    states = [batch.stateOperators[0] for batch in pipeline.progress()]
    assert states[-1].numRowsTotal == first_progress.stateOperators[0].numRowsTotal
    assert all(state.numRowsDroppedByWatermark == 0 for state in states)


def test_final_candles_are_emitted_once_and_evicted_from_state(pipeline):
    pipeline.publish("trade", trade(0, 1), trade(6 * MINUTE - 1, 2))
    assert pipeline.run("final_candles", "open") == []
    late_trade = trade(1, 9, sent=6 * MINUTE)
    pipeline.publish("trade", trade(6 * MINUTE, 3), late_trade)
    assert pipeline.run("final_candles", *CANDLE_COLUMNS) == [
        (timestamp_at(0), 1, 1, 1, 1, 1, 1)
    ]
    assert pipeline.progress()[-1].stateOperators[0].numRowsTotal == 2
    rejected_df = pipeline.spark.read.parquet(
        f"{pipeline.job.runner.settings.output}/untimely"
    )
    assert to_sorted_tuples(rejected_df, "price") == [(9,)]


def test_deduplicates_across_batches_and_replays(pipeline):
    original = trade(0, 1)
    same_values = trade(0, "1.0")
    pipeline.publish("trade", original, original)
    pipeline.run("dedup")
    pipeline.forget_last_commits()
    pipeline.publish(
        "trade", original._replace(partition=1), same_values, trade(-DAY, 2)
    )
    assert pipeline.run("dedup", "price") == [(1,), (1,), (2,)]


def test_streamed_candle_replaces_historical_candle(pipeline):
    history_rows = [
        (1, timestamp_at(ms), "AAA", 5.0, 5.0, 5.0, 5.0, 100.0, 9)
        for ms in (-MINUTE, 0)
    ]
    history = make_dataframe(pipeline.spark, SCHEMAS["candle_history"], history_rows)
    options = {"history": history, "database": FileTable(f"{pipeline.path}/versions")}
    pipeline.publish("trade", trade(0, 1, 2), trade(1, -1))
    pipeline.run("warehouse", **options)
    pipeline.forget_last_commits()
    pipeline.publish("trade", trade(2, 1, 3))
    actual = pipeline.run("warehouse", "window_start", "volume", "origin", **options)
    assert actual == [
        (timestamp_at(-MINUTE), 100, "history"),
        (timestamp_at(0), 5, "stream"),
    ]
    inserted_df = options["database"].read(pipeline.spark).distinct()
    assert to_sorted_tuples(inserted_df, "batch_id", "volume") == [
        (-1, 100),
        (-1, 100),
        (0, 2),
        (1, 5),
    ]
    assert len(pipeline.job.runner.queries) == 1

    output = Path(pipeline.job.runner.settings.output)
    date_partitions = {
        path.name for path in output.glob("candles/batch=*/trade_date=*")
    }
    assert date_partitions == {"trade_date=2024-02-29", "trade_date=2024-03-01"}
    quarantine_df = pipeline.spark.read.parquet(str(output / "quarantine"))
    assert to_sorted_tuples(quarantine_df, "msg_offset", "reason") == [
        (1, "bad_fields")
    ]


def test_database_returns_latest_candle_after_checkpoint_reset(pipeline, tmp_path):
    database = FileTable(f"{tmp_path}/versions")

    def ingest_trade_and_read_latest(**options) -> list[tuple]:
        pipeline.publish("trade", trade(0, 1))
        pipeline.run("warehouse", database=database, **options)
        latest_df = get_latest_versions(
            database.read(pipeline.spark), ["symbol", "window_start"]
        )
        return to_sorted_tuples(latest_df, "volume", "load_no", "loads")

    assert ingest_trade_and_read_latest() == [(1, 1, 1)]
    assert ingest_trade_and_read_latest() == [(2, 1, 1)]
    assert ingest_trade_and_read_latest(clean=True) == [(3, 2, 2)]
    pipeline.configure(
        output=f"{tmp_path}/new-output", progress=f"{tmp_path}/new-progress"
    )
    assert ingest_trade_and_read_latest() == [(4, 3, 3)]


def write_history(pipeline: Pipeline, *versions: tuple):
    """Write flat candles from (batch, start, symbol, price) tuples and return the history table."""
    pipeline.add(
        "candle_history", [(*key, *[price] * 5, 1) for *key, price in versions]
    )
    return read_table(pipeline.spark, pipeline.path, "candle_history")


def test_history_is_deduplicated_once_for_table_and_database(pipeline, tmp_path):
    versions = [
        (1, timestamp_at(0), "AAA", 5.0),
        *[(2, timestamp_at(0), "AAA", None)] * 2,
        (1, timestamp_at(0), None, 7.0),
    ]
    history = write_history(pipeline, *versions)
    database = FileTable(f"{tmp_path}/versions")
    pipeline.publish("trade", trade(MINUTE, 3))
    with spy(FileTable, "append") as append_spy:
        pipeline.run("warehouse", history=history, database=database)
    input_files = {
        file for call in append_spy.call_args_list for file in call.args[1].inputFiles()
    }
    assert input_files.isdisjoint(history.inputFiles())
    inserted_rows = to_sorted_tuples(
        database.read(pipeline.spark), "load_no", "window_start", "close"
    )
    assert inserted_rows == [(0, timestamp_at(0), None), (1, timestamp_at(MINUTE), 3)]


def test_history_added_after_first_run_is_backfilled_once(pipeline, tmp_path):
    history = write_history(pipeline, (1, timestamp_at(0), "AAA", 5.0))
    database = FileTable(f"{tmp_path}/versions")
    pipeline.publish("trade", trade(0, 3))
    for run_history in (None, history, history):
        pipeline.run("warehouse", history=run_history, database=database, clean=True)
    assert to_sorted_tuples(database.read(pipeline.spark), "load_no") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_batches_merge_with_streamed_candles_without_scanning_history(pipeline, capsys):
    history = write_history(pipeline, (1, timestamp_at(0), "AAA", 5.0))
    pipeline.configure(intake_cap=1)
    pipeline.publish("trade", trade(1, 3))
    pipeline.publish("trade", trade(0, 2))
    with spy(KeyedTable, "upsert") as upsert_spy:
        assert pipeline.run("warehouse", *CANDLE_COLUMNS, history=history) == [
            (timestamp_at(0), 2, 3, 2, 3, 2, 2)
        ]
    _, first_batch_df, second_batch_df = (
        call.args[1] for call in upsert_spy.call_args_list
    )
    assert not any("/candles/" in file for file in first_batch_df.inputFiles())
    second_batch_df.explain("formatted")
    assert "EqualTo(origin,stream)" in capsys.readouterr().out


def test_late_trade_updates_report_from_its_date_onward(pipeline):
    def run_report() -> list[tuple]:
        return pipeline.run("warehouse", "close", "realized_vol", "ema_26", report=True)

    pipeline.configure(compact_every=1)
    pipeline.publish("trade", trade(0, 54), trade(DAY, 108))
    assert run_report() == [
        (54, None, pytest.approx(54)),
        (108, None, pytest.approx(58)),
    ]
    pipeline.publish("trade", trade(-1, 27, sent=DAY))
    expected = [(27, None, 27), (54, log(2), 29), (108, None, 29 + 79 * 2 / 27)]
    assert run_report() == list(map(pytest.approx, expected))
    pipeline.forget_last_commits()
    pipeline.publish("trade", trade(-2, 99, sent=DAY))
    assert run_report() == list(map(pytest.approx, expected))


def test_late_trade_recomputes_only_affected_rollups(pipeline):
    pipeline.publish(
        "trade", trade(MINUTE, 5), trade(20 * MINUTE, 6), trade(3 * HOUR, 7)
    )
    pipeline.run("rollup")
    pipeline.publish("trade", trade(0, 9, sent=DAY))
    actual = pipeline.run("rollup", "interval_name", *CANDLE_COLUMNS)
    assert ("1d", timestamp_at(0), 9, 9, 5, 7, 4, 4) in actual and (
        "1h",
        timestamp_at(0),
        9,
        9,
        5,
        6,
        3,
        3,
    ) in actual
    output = pipeline.job.runner.settings.output
    assert pipeline.spark.read.parquet(f"{output}/candles/batch=1").count() == 5
    assert pipeline.progress()[0].stateOperators[0].numRowsTotal == 4


def test_offsets_are_recorded_once_per_batch_and_never_decrease(pipeline):
    pipeline.configure(intake_cap=1)
    for partition, offset in [(0, 7), (1, 3), (0, 5)]:
        pipeline.add(
            "kline_topic",
            [(None, None, "kline", partition, offset, timestamp_at(0), 0)],
        )
        pipeline.run("kline")
        pipeline.forget_last_commits()
    commits = read_recorded_commits(pipeline.spark, pipeline.settings.progress)
    assert (
        commits.dtypes
        == make_dataframe(pipeline.spark, SCHEMAS["group_commits"], []).dtypes
    )
    actual = to_sorted_tuples(
        commits, "commit_id", "group_name", "partition_id", "committed_offset"
    )
    assert [row[1:] for row in actual] == [
        ("kline", 0, 8),
        *[("kline", 0, 8), ("kline", 1, 4)] * 2,
    ]


@pytest.mark.parametrize(
    ("job", "unit"),
    [
        ("depth", "second"),
        ("whales", "second"),
        ("preprocess", "minute"),
        ("kline", "minute"),
    ],
)
def test_default_triggers(pipeline, job, unit):
    pipeline.configure(until_drained=False)
    with spy(DataStreamWriter, "trigger") as trigger_spy:
        launch(
            pipeline.spark, job, FileSource(pipeline.path), pipeline.settings
        ).runner.stop()
    assert trigger_spy.call_args.kwargs == {"processingTime": f"1 {unit}"}


def test_trade_at_epoch_zero_does_not_scan_unrelated_hour_partitions(pipeline):
    pipeline.publish(
        "other", *(make_liquidation(hour * HOUR + MINUTE) for hour in range(4))
    )
    pipeline.run("liquidation_trades")
    pipeline.publish(
        "trade", trade(-ORIGIN_MS, 1, sent=3 * HOUR), trade(3 * HOUR + MINUTE, 1)
    )
    with spy(HourlyLog, "read") as read_spy:
        assert pipeline.run("liquidation_trades", "trades_count") == [
            (0,),
            (0,),
            (0,),
            (1,),
        ]
    scanned_hours = {hour for call in read_spy.call_args_list for hour in call.args[1]}
    assert scanned_hours == {-1, 0, ORIGIN_MS // HOUR + 3}


def test_end_to_end_pipeline_recovers_at_every_stage(pipeline):
    def add_frames(first_id: int, *messages: Message) -> None:
        rows = [
            (n, 1, timestamp_at(msg.ms), msg.value.decode())
            for n, msg in enumerate(messages, first_id)
        ]
        pipeline.add("socket_frames", rows)

    pipeline.add("collector_runs", [(1, "aaa", [], timestamp_at(0), None)])
    add_frames(
        0, make_kline(0, [1] * 5, closed=False, sent=1), trade(5, 2), Message(b"{")
    )
    columns = ("open", "close", "trades_count", "ex_close", "ex_closed")
    assert pipeline.run("collect_candles", *columns) == [(2, 2, 1, 1, False)]
    pipeline.forget_last_commits()
    add_frames(3, trade(5, 3), make_kline(0, [3] * 5), make_kline(MINUTE, [4] * 5))
    assert pipeline.run("collect_candles", *columns) == [(2, 3, 2, 3, True)]
    counts = read_output(
        pipeline.spark, f"{pipeline.job.runner.settings.output}/counts"
    )
    assert counts.groupBy().sum("frames_read", "rejected", "published").first() == (
        6,
        1,
        5,
    )


def test_alert_is_retracted_when_later_messages_resolve_mismatch(pipeline):
    pipeline.publish("kline", make_kline(0, [1, 2, 1, 2, 2]))
    assert pipeline.run("reconcile", "status") == [("only_exchange",)]
    pipeline.publish("trade", trade(0, 1))
    assert pipeline.run("reconcile", "status") == [("mismatch",)]
    pipeline.publish("trade", trade(5, 2, sent=HOUR))
    assert pipeline.run("reconcile", "status") == []


def test_stale_update_does_not_overwrite_or_restore_book_level(pipeline):
    pipeline.publish("depth", depth(5, [("1.5", 0), ("2", 7)]))
    pipeline.run("book")
    pipeline.publish("depth", depth(1, [("1.500", 3), ("2.0", 3)], [("2", 4)]))
    assert pipeline.run("book", "side", "price", "quantity") == [
        ("ask", 2, 4),
        ("bid", 2, 7),
    ]


def test_market_state_keeps_latest_valid_event_per_type(pipeline):
    pipeline.publish("trade", trade(5, 10))
    pipeline.run("market_state")
    pipeline.publish("trade", trade(1, 99, sent=HOUR))
    pipeline.publish("other", make_quote(0, 9, 11), make_quote(1, 12, 11))
    actual = pipeline.run("market_state", "last_price", "bid_price", "mark_price")
    assert actual == [(10, 9, None)]


def test_late_liquidation_merges_two_sessions(pipeline):
    pipeline.configure(compact_every=1)
    columns = ("start_ts", "end_ts", "liquidations")
    pipeline.publish(
        "other", *(make_liquidation(s * SECOND) for s in (-900, 0, 1, 2, 62, 63))
    )
    assert pipeline.run("cascades", *columns) == [
        (timestamp_at(0), timestamp_at(2 * SECOND), 3)
    ]
    pipeline.publish("other", make_liquidation(32 * SECOND))
    assert pipeline.run("cascades", *columns) == [
        (timestamp_at(0), timestamp_at(63 * SECOND), 6)
    ]
    pipeline.forget_last_commits()
    pipeline.publish("other", make_quote(0, 1, 2))
    assert pipeline.run("cascades", *columns) == [
        (timestamp_at(0), timestamp_at(63 * SECOND), 6)
    ]


def test_outage_is_reported_while_ongoing_then_closed_or_retracted(pipeline):
    columns = ("symbol", "last_seen", "resumed_at", "silent_ms")
    heartbeats = [trade(minute * MINUTE, 1, symbol="STEADY") for minute in (0, 3, 5, 6)]
    pipeline.publish("trade", trade(0, 1), *heartbeats[:3])
    assert pipeline.run("outages", *columns) == [
        ("AAA", timestamp_at(0), None, 5 * MINUTE)
    ]
    pipeline.publish("trade", trade(6 * MINUTE, 1), heartbeats[3])
    assert pipeline.run("outages", *columns) == [
        ("AAA", timestamp_at(0), timestamp_at(6 * MINUTE), 6 * MINUTE)
    ]
    pipeline.publish("trade", trade(3 * MINUTE, 1))
    assert pipeline.run("outages", *columns) == []


def test_liquidations_join_trades_from_earlier_and_later_batches(pipeline):
    columns = ("msg_ts", "trades_count", "low", "high")
    pipeline.publish("trade", trade(-1, 1), trade(-2, 99))
    pipeline.run("liquidation_trades")
    pipeline.publish(
        "other", make_liquidation(-1), make_liquidation(-1), make_liquidation(HOUR)
    )
    pipeline.run("liquidation_trades")
    pipeline.publish("trade", trade(10 * SECOND - 2, 2), trade(10 * SECOND - 1, 99))
    actual = pipeline.run("liquidation_trades", *columns)
    assert actual == [
        (timestamp_at(-1), 2, 1, 2),
        (timestamp_at(-1), 2, 1, 2),
        (timestamp_at(HOUR), 0, None, None),
    ]


def test_operators_accept_typed_tables_in_place_of_decoded_topics(pipeline):
    pipeline.publish("trade", trade(-1, 3), trade(0, 1), trade(1, 2), trade(2, "n/a"))
    pipeline.run("trades")
    single_day_df = pipeline.job.result().filter("trade_date = '2024-03-01'")
    assert to_sorted_tuples(minute_candles(single_day_df), *CANDLE_COLUMNS) == [
        (timestamp_at(0), 1, 2, 1, 2, 2, 2)
    ]

    pipeline.publish(
        "depth", depth(-1, [(9, 1), (10, 1)]), depth(0, [(10, 0)]), Message(None)
    )
    pipeline.run("levels")
    best_bids = to_sorted_tuples(
        top_of_book(pipeline.job.result()), "window_start", "best_bid"
    )
    assert best_bids == [(timestamp_at(-MINUTE), 10), (timestamp_at(0), 9)]


def test_fanout_preserves_raw_payload_of_unknown_records(pipeline):
    pipeline.publish("other", make_quote(0, 1, 2), Message(b"\xff"))
    actual = pipeline.run("fanout", "target", "records", "complete")
    assert actual == [("book_ticker", 1, 1), ("unknown", 1, 0)]
    output = pipeline.job.runner.settings.output
    read_parquet = pipeline.spark.read.parquet
    assert to_sorted_tuples(read_parquet(f"{output}/unknown"), "msg_value") == [
        (b"\xff",)
    ]
    assert to_sorted_tuples(
        read_parquet(f"{output}/book_ticker"), "bid_price", "bid_qty"
    ) == [(1, 7)]


def test_frames_are_routed_to_topics_or_rejected_with_reason(pipeline):
    payloads = [
        '{"stream": "a@aggTrade", "data": {"p": "1"}}',
        "{}",
        '{"stream": null}',
        '{"str',
    ]
    frames = [
        (frame_id, 1, timestamp_at(0), payload)
        for frame_id, payload in enumerate(payloads)
    ]
    pipeline.add("collector_runs", [(1, "aaa", [], timestamp_at(0), None)])
    pipeline.add("socket_frames", [*frames, (4, 2, timestamp_at(0), "{}")])
    pipeline.run("collect")
    pipeline.forget_last_commits()
    published = pipeline.run("collect", "frame_id", "topic", "msg_key", "msg_value")

    def make_envelope(stream: str, data: dict) -> dict:
        return {"symbol": "AAA", "stream": stream, "data": data, "ts": ORIGIN_MS}

    assert [(*row[1:3], json.loads(row[3])) for row in published] == [
        ("trade", b"AAA", make_envelope("a@aggTrade", {"p": "1"})),
        ("other", b"AAA", make_envelope("unknown", {})),
    ]
    rejected_df = pipeline.spark.read.parquet(
        f"{pipeline.job.runner.settings.output}/rejected"
    )
    assert to_sorted_tuples(rejected_df, "reason") == [
        ("bad_stream",),
        ("malformed",),
        ("unknown_run",),
    ]
