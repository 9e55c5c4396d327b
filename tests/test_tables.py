"""Test batch logs, keyed tables and temporary storage."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.comparison import to_sorted_tuples
from tests.market import make_dataframe
from wickwork.sinks import folders
from wickwork.sinks.tables import (
    BatchLog,
    HourlyLog,
    KeyedTable,
    compact_output,
    publish,
    read_output,
)

ROW_SCHEMA = "key string, value int, is_deleted boolean"


@pytest.fixture
def log(spark, tmp_path) -> BatchLog:
    return BatchLog(
        spark, str(tmp_path / "table"), make_dataframe(spark, ROW_SCHEMA, []).schema
    )


def rows(spark, deleted: str = "", **values):
    upserts = [(key, value, False) for key, value in values.items()]
    return make_dataframe(
        spark, ROW_SCHEMA, upserts + [(key, None, True) for key in deleted]
    )


def test_batch_replay_is_idempotent(spark, log):
    log.append(rows(spark, a=1), 0)
    log.append(rows(spark, a=2), 0)
    log.append(rows(spark, b=3))
    assert to_sorted_tuples(log.versions(), "batch", "key", "value") == [
        (0, "a", 1),
        (1, "b", 3),
    ]


def test_failed_write_leaves_no_rows_and_can_be_retried(spark, log):
    failing_df = (
        rows(spark, a=1, b=0).repartition(2).withColumn("value", expr("1 div value"))
    )
    with pytest.raises(PySparkException):
        log.append(failing_df, 0)
    assert log.read().isEmpty()
    log.append(rows(spark, a=1), 0)
    assert to_sorted_tuples(log.read(), "key") == [("a",)]


def test_upsert_replaces_entire_row_with_latest_version(spark, log):
    table = KeyedTable(log, ["key"])
    table.upsert(rows(spark, a=1, b=2, c=3))
    table.upsert(rows(spark, deleted="cz", a=None))
    assert to_sorted_tuples(table.read(), "key", "value") == [("a", None), ("b", 2)]


def test_replace_writes_only_changed_rows(spark, log):
    table = KeyedTable(log, ["key"])
    table.upsert(rows(spark, a=1, b=2, c=3, d=4))
    table.replace(
        table.read().filter("key < 'd'"), rows(spark, a=1, b=9, e=5).drop("is_deleted")
    )
    assert to_sorted_tuples(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 9),
        ("d", 4),
        ("e", 5),
    ]
    assert to_sorted_tuples(log.read_last(), "key") == [("b",), ("c",), ("e",)]


def test_reads_start_from_latest_snapshot(spark, log):
    table = KeyedTable(log, ["key"], compact_every=2)
    batches = [
        rows(spark, a=1, b=1),
        rows(spark, deleted="b"),
        rows(spark, c=1),
        rows(spark, a=2),
    ]
    for batch_id, batch_df in enumerate(batches):
        table.upsert(batch_df, batch_id)
    assert to_sorted_tuples(table.read(), "key", "value") == [("a", 2), ("c", 1)]
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"batch=2", "batch=3"}


def test_compaction_skips_unchanged_partitions_and_reads_avoid_shuffle(
    spark, log, capsys
):
    table = KeyedTable(BatchLog(spark, log.path, log.schema, ["key"]), ["key"])
    table.upsert(rows(spark, a=1, b=1, c=1))
    table.compact()
    table.upsert(rows(spark, deleted="c", b=2))
    expired_partitions = [
        Path(path).parts[-2:] for path in table.compact() if "_snapshots" in path
    ]
    assert sorted(expired_partitions) == [("batch=0", "key=b"), ("batch=0", "key=c")]
    assert to_sorted_tuples(table.read(), "key", "value") == [("a", 1), ("b", 2)]
    scanned_partitions = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert scanned_partitions == {
        ("batch=0", "key=a"),
        ("batch=1", "key=b"),
        ("batch=1", "key=c"),
    }
    assert [Path(file).parent.name for file in table.read(key=["a"]).inputFiles()] == [
        "key=a"
    ]
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_compaction_returns_superseded_paths_without_deleting_them(spark, log):
    table = KeyedTable(log, ["key"])
    table.upsert(rows(spark, a=1))
    table.upsert(rows(spark, a=2))
    assert table.compact() == [f"{log.path}/batch=0"]
    assert log.batch_ids() == [0, 1]


def test_publish_supersedes_previous_snapshot(spark, tmp_path):
    publish(rows(spark, a=1, b=2), str(tmp_path), ["key"])
    latest_df = publish(rows(spark, a=3), str(tmp_path), ["key"])
    assert to_sorted_tuples(latest_df, "key", "value") == [("a", 3)]

    (tmp_path / "_pending-killed").mkdir()
    obsolete_paths = compact_output(spark, str(tmp_path))
    assert [Path(path).name for path in obsolete_paths] == [
        "_pending-killed",
        "batch=0",
    ]
    assert all(Path(path).exists() for path in obsolete_paths)


def test_read_output_detects_table_type(spark, log, tmp_path):
    append_log = BatchLog(spark, f"{tmp_path}/appended", log.schema, ["key"])
    for batch_df in (rows(spark, a=1, b=2), rows(spark, a=3)):
        KeyedTable(log, ["key"]).upsert(batch_df)
        append_log.append(batch_df)
        publish(batch_df, f"{tmp_path}/editions")
        batch_df.write.parquet(f"{tmp_path}/plain", mode="append")
    expected = {
        "table": [2, 3],
        "appended": [1, 2, 3],
        "editions": [3],
        "plain": [1, 2, 3],
    }
    for name, values in expected.items():
        assert to_sorted_tuples(
            read_output(spark, f"{tmp_path}/{name}"), "value"
        ) == list(zip(values))


def test_hourly_log_completes_interrupted_batch_and_prunes_partitions(spark, tmp_path):
    batch_df = spark.createDataFrame([(71, 1), (72, 2)], "hour long, value int")
    hourly_log = HourlyLog(spark, str(tmp_path), batch_df.schema)
    hourly_log.append(batch_df.filter("value = 1"), 0)
    assert to_sorted_tuples(hourly_log.append(batch_df, 0), "hour") == [(71,), (72,)]
    hourly_log.append(batch_df.filter("value = 2"), 1)
    assert to_sorted_tuples(hourly_log.read([71, 72]), "batch", "value") == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]
    assert all("hour=71" in file for file in hourly_log.read([71, 0]).inputFiles())
    assert not list(tmp_path.glob("_pending*"))


def test_move_fails_if_target_exists(spark, tmp_path):
    for name in ("source", "target"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        folders.move(spark, str(tmp_path / "source"), str(tmp_path / "target"))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = folders.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_only_materialized_dataframes_can_be_deleted(spark):
    materialized_df = folders.materialize(spark.range(3))
    with pytest.raises(KeyError):
        folders.delete_materialized(spark.read.parquet(*materialized_df.inputFiles()))
    folders.delete_materialized(materialized_df)
    assert not any(folders.exists(spark, file) for file in materialized_df.inputFiles())
