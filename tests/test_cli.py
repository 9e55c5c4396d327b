"""Tests for the CLI, using a directory of synthetic messages."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.comparison import to_sorted_tuples
from tests.market import LandingZone, timestamp_at, make_kline, trade
from wickwork import cli


@pytest.fixture
def data(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli.shared, "create_session", lambda **_: spark)
    landing = LandingZone(tmp_path / "data")
    landing.publish("trade", trade(0, 10, 1), trade(1, 20, 3))
    landing.add("group_commits", [(1, "readers", "trade", 0, 1, timestamp_at(0))])
    landing.publish("kline", make_kline(0, [10, 25, 10, 25, 5]))
    landing.add(
        "candle_history", [(1, timestamp_at(0), "AAA", 1.0, 1.0, 1.0, 1.0, 4.0, 2)]
    )
    return landing.path


def test_list_prints_jobs_and_queries(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "preprocess" in stdout and "candle_reconcile" in stdout


def test_stream_passes_settings_to_job(spark, data, tmp_path):
    path_args = [
        "--data",
        data,
        "--progress",
        f"{tmp_path}/p",
        "--output",
        f"{tmp_path}/o",
    ]
    job_args = ["--start", "earliest", "--until-drained", "--threshold", "50"]
    cli.main(["stream", "whales", *path_args, *job_args])
    alerts_df = spark.read.parquet(f"{tmp_path}/o/whales/run=0/whales")
    assert to_sorted_tuples(alerts_df, "notional") == [(60,)]


def test_query_writes_full_result(spark, data, tmp_path):
    cli.main(["query", "candles_1m", "--data", data, "--output", f"{tmp_path}/result"])
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "open", "close"
    ) == [(10, 20)]


def test_only_forecast_queries_accept_training_period(data, capsys):
    training_args = ["--data", data, "--training-end", "2024-03-01"]
    cli.main(["query", "direction_classifier", *training_args])
    assert "p_up" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no training period"):
        cli.main(["query", "candles_1m", *training_args])


def test_topic_reports(data, tmp_path, capsys):
    expected = {
        ("peek", "trade", "1"): '"p": "10"',
        ("offsets", "--topics", "trade"): "end_offset",
        ("lag", "readers", "--commits", data): "behind",
        ("archive", "--output", f"{tmp_path}/archive"): "2024-03-01",
    }
    for command, text in expected.items():
        cli.main([*command, "--data", data])
        assert text in capsys.readouterr().out


def test_whale_thresholds_can_be_derived_from_history(spark, data, tmp_path):
    path_args = [
        "--data",
        data,
        "--progress",
        f"{tmp_path}/p",
        "--output",
        f"{tmp_path}/o",
    ]
    job_args = ["--start", "earliest", "--until-drained", "--history", data]
    cli.main(["stream", "whales", *path_args, *job_args])
    alerts_df = spark.read.parquet(f"{tmp_path}/o/whales/run=0/whales")
    assert to_sorted_tuples(alerts_df, "notional", "threshold") == [(60, 40)]


@pytest.mark.parametrize(
    "command, table, column, expected",
    [
        (["backfill", "--intervals", "1h"], "", "close", [20]),
        (["catch-up", "--group", "readers"], "/candles", "unread_trades", [1]),
        (["repair"], "", "outcome", ["corrected"]),
        (["compact-history"], "", "is_sound", [True]),
        (["validate", "--topics", "trade"], "", "verdict", ["good", "good"]),
    ],
)
def test_batch_job_is_idempotent(
    spark, data, tmp_path, command, table, column, expected
):
    for _ in range(2):
        cli.main([*command, "--data", data, "--output", f"{tmp_path}/job"])
    cli.main(["compact", f"{tmp_path}/job{table}"])
    cli.main(["show", f"{tmp_path}/job{table}", "--export", f"{tmp_path}/rows"])
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/rows"), column) == list(
        zip(expected)
    )


def test_stream_replays_from_archive(data, tmp_path, capsys):
    cli.main(["archive", "--data", data, "--output", f"{tmp_path}/a"])
    path_args = ["--archive", f"{tmp_path}/a", "--progress", f"{tmp_path}/p"]
    cli.main(
        [
            "stream",
            "preprocess",
            *path_args,
            "--output",
            f"{tmp_path}/o",
            "--until-drained",
        ]
    )
    cli.main(["show", f"{tmp_path}/o/preprocess/run=0/candles"])
    assert "|AAA   |10.0|20.0|10.0|20.0 |4.0   |2 " in capsys.readouterr().out


def test_source_argument_is_required():
    with pytest.raises(SystemExit, match="--brokers or --data"):
        cli.main(["offsets"])


def test_lag_uses_checkpointed_offsets_of_stopped_job(data, tmp_path, capsys):
    path_args = ["--data", data, "--progress", f"{tmp_path}/p"]
    cli.main(
        ["stream", "preprocess", *path_args, "--start", "earliest", "--until-drained"]
    )
    cli.main(["lag", "preprocess", *path_args])
    assert "caught_up" in capsys.readouterr().out


def test_history_queries_read_warehouse_stream_output(spark, data, tmp_path):
    path_args = [
        "--data",
        data,
        "--progress",
        f"{tmp_path}/p",
        "--output",
        f"{tmp_path}/o",
    ]
    cli.main(
        ["stream", "warehouse", *path_args, "--start", "earliest", "--until-drained"]
    )
    table_path = f"{tmp_path}/o/warehouse/run=0/candles"
    cli.main(
        ["query", "ema_macd", "--data", table_path, "--output", f"{tmp_path}/result"]
    )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/result"), "ema_26") == [
        (20,)
    ]


def test_options_and_history_are_passed_to_jdbc_connector(
    spark, data, tmp_path, monkeypatch
):
    calls = set()
    fake_db_path = f"{tmp_path}/database"

    def fake_jdbc_write(writer, *args, mode, properties):
        calls.add((*args, *properties.items()))
        writer.parquet(fake_db_path, mode)

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda reader, *_, **__: reader.parquet(fake_db_path)
    )
    path_args = [
        "--data",
        data,
        "--progress",
        f"{tmp_path}/p",
        "--output",
        f"{tmp_path}/o",
    ]
    jdbc_args = [
        "--jdbc",
        "jdbc:made-up",
        "candles",
        "--jdbc-option",
        "numPartitions=2",
    ]
    job_args = ["--start", "earliest", "--until-drained", "--history", data]
    cli.main(["stream", "warehouse", *path_args, *jdbc_args, *job_args])
    assert calls == {("jdbc:made-up", "candles", ("numPartitions", "2"))}
    assert to_sorted_tuples(spark.read.parquet(fake_db_path), "load_no", "close") == [
        (0, 1),
        (1, 20),
    ]
