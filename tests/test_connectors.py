"""Tests for Kafka and JDBC connector options and row conversion. No broker or database is needed."""

import struct

from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.market import timestamp_at, make_dataframe, records, trade
from wickwork.sinks.jdbc import JdbcTable
from wickwork.sources.kafka import Broker, to_record_schema
from wickwork.sources.tables import SCHEMAS

# Placeholder broker address.
BROKER = Broker("broker.invalid:9092", "futures-", {"kafka.session.timeout.ms": "5"})
CONNECTOR_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def test_read_options():
    options = BROKER.read_options("trade", "latest", intake_cap=1_000)
    assert options["subscribe"] == "futures-trade"
    assert options["startingOffsets"] == "latest"
    assert options["maxOffsetsPerTrigger"] == "1000"
    assert options["failOnDataLoss"] == "false"
    assert options["kafka.session.timeout.ms"] == "5"
    assert "maxOffsetsPerTrigger" not in BROKER.read_options("trade", "earliest")


def test_converts_kafka_rows_to_record_schema(spark):
    message = trade(0, 1)
    row = (b"AAA", message.value, "futures-trade", 0, 0, timestamp_at(0), 0)
    kafka_df = make_dataframe(spark, CONNECTOR_SCHEMA, [row])
    actual_df = to_record_schema(kafka_df, "trade")
    expected_df = records(spark, "trade", message)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_decodes_commits_from_consumer_offsets_topic(spark):
    def encode_key(version: int, *names: str, partition: int = 7) -> bytes:
        encoded_names = (
            struct.pack(">h", len(name.encode())) + name.encode() for name in names
        )
        return (
            struct.pack(">h", version)
            + b"".join(encoded_names)
            + struct.pack(">i", partition)
        )

    def encode_value(offset: int) -> bytes:
        return struct.pack(">hqihq", 3, offset, -1, 0, 0)

    group_metadata_key = encode_key(2, "readers")[:-4]
    messages = [
        (encode_key(1, "青雾", "futures-trade"), encode_value(2**40)),
        (encode_key(0, "expired", "futures-depth", partition=300), None),
        (encode_key(1, "unset", "futures-trade"), encode_value(-1)),
        (encode_key(1, "readers", "payments"), encode_value(1)),
        (group_metadata_key, b"\x00\x03"),
        (None, None),
    ]
    rows = [
        (*message, "commits", index, 0, timestamp_at(0), 0)
        for index, message in enumerate(messages)
    ]
    commits_df = BROKER.decode_commits(make_dataframe(spark, CONNECTOR_SCHEMA, rows))
    assert (
        commits_df.dtypes == make_dataframe(spark, SCHEMAS["group_commits"], []).dtypes
    )
    assert to_sorted_tuples(commits_df, *commits_df.columns[:5]) == [
        (0, "青雾", "trade", 7, 2**40),
        (1, "expired", "depth", 300, None),
        (2, "unset", "trade", 7, None),
    ]


def test_records_are_published_with_key_and_prefixed_topic(spark):
    message = trade(0, 1)
    kafka_df = BROKER.to_connector(records(spark, "trade", message))
    assert to_sorted_tuples(kafka_df, *kafka_df.columns) == [
        (b"AAA", message.value, "futures-trade")
    ]


def test_jdbc_append_adds_batch_id(spark, monkeypatch):
    calls = []

    def fake_jdbc_write(writer, *args, **kwargs):
        calls.append((to_sorted_tuples(writer._df, "id", "batch_id"), *args, kwargs))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    JdbcTable("jdbc:made-up", "candles", {"numPartitions": "4"}).append(
        spark.range(1), 7
    )
    expected_kwargs = {"mode": "append", "properties": {"numPartitions": "4"}}
    assert calls == [([(0, 7)], "jdbc:made-up", "candles", expected_kwargs)]


def test_converts_kafka_offsets_to_positions(spark):
    positions_df = BROKER.positions(spark, "", {"futures-trade": {"0": 2**40, "2": 5}})
    assert to_sorted_tuples(positions_df, *positions_df.columns) == [
        ("trade", 0, 2**40),
        ("trade", 2, 5),
    ]


def test_read_from_assigns_partitions_and_starting_offsets(spark, monkeypatch):
    options = {}
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **kwargs: options.update(kwargs) or reader,
    )
    monkeypatch.setattr(
        DataFrameReader, "load", lambda _: make_dataframe(spark, CONNECTOR_SCHEMA, [])
    )
    BROKER.read_from(spark, "trade", {0: 10, 2: 0})
    assert (
        options["assign"] == '{"futures-trade": [0, 2]}' and "subscribe" not in options
    )
    assert options["startingOffsets"] == '{"futures-trade": {"0": 9, "2": 0}}'
