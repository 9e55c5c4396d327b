"""Kafka topic source and sink. Requires Spark's Kafka connector, see `create_session`."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, lit, substr, substring

# Consumer timeouts and backoff in milliseconds, long enough to tolerate a broker restart.
CONSUMER_OPTIONS = {
    "kafka.session.timeout.ms": "60000",
    "kafka.request.timeout.ms": "90000",
    "kafka.max.poll.interval.ms": "300000",
    "kafka.heartbeat.interval.ms": "10000",
    "kafka.metadata.max.age.ms": "300000",
    "kafka.reconnect.backoff.ms": "50",
    "kafka.reconnect.backoff.max.ms": "1000",
}
# Idempotence prevents producer retries from writing duplicates to the topic.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "gzip",
    "kafka.enable.idempotence": "true",
}

# Kafka's internal topic for consumer group offset commits.
COMMITS_TOPIC = "__consumer_offsets"

_MAX_COMMIT_PARTITIONS = 2**12


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. Topic `trade` is named `<topic_prefix>trade` on the broker.

    `options` are passed through to the connector; `minPartitions` splits a hot partition across
    tasks.
    """

    servers: str
    topic_prefix: str = ""
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(
        self, topic: str, start: str, intake_cap: int | None = None
    ) -> dict[str, str]:
        """Return connector options for reading a topic without failing on expired offsets."""
        rate_limit = {"maxOffsetsPerTrigger": str(intake_cap)} if intake_cap else {}
        return {
            **CONSUMER_OPTIONS,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic_prefix + topic,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return connector options for publishing."""
        return {
            **PRODUCER_OPTIONS,
            "kafka.bootstrap.servers": self.servers,
            **self.options,
        }

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all retained records of a topic as a batch."""
        reader = spark.read.format("kafka").options(
            **self.read_options(topic, "earliest")
        )
        return to_record_schema(reader.load(), topic)

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: str,
        intake_cap: int | None,
        progress: str,
    ) -> DataFrame:
        """Read a topic as a stream. The connector checkpoints its own starting offsets."""
        options = self.read_options(topic, start, intake_cap)
        return to_record_schema(
            spark.readStream.format("kafka").options(**options).load(), topic
        )

    def read_from(
        self, spark: SparkSession, topic: str, offsets: Mapping[int, int]
    ) -> DataFrame:
        """Read the given partitions, starting one record before each partition's offset.

        A lag report needs only these records, regardless of how much the topic retains.
        """
        full_topic = self.topic_prefix + topic
        start_offsets = {
            partition: max(offset - 1, 0) for partition, offset in offsets.items()
        }
        options = self.read_options(topic, json.dumps({full_topic: start_offsets}))
        options["assign"] = json.dumps({options.pop("subscribe"): list(offsets)})
        return to_record_schema(
            spark.read.format("kafka").options(**options).load(), topic
        )

    def positions(self, spark: SparkSession, log: str, offset: dict) -> DataFrame:
        """Return a batch's end offsets as rows. The connector keys them by topic and partition."""
        rows = [
            (topic.removeprefix(self.topic_prefix), int(partition), end_offset)
            for topic, partition_offsets in offset.items()
            for partition, end_offset in partition_offsets.items()
        ]
        return spark.createDataFrame(
            rows, "topic string, partition_id long, committed_offset long"
        )

    def read_commits(self, spark: SparkSession) -> DataFrame:
        """Read the offset commits retained by the broker, with the `group_commits` schema."""
        options = {**self.read_options("", "earliest"), "subscribe": COMMITS_TOPIC}
        return self.decode_commits(spark.read.format("kafka").options(**options).load())

    def decode_commits(self, raw_df: DataFrame) -> DataFrame:
        """Decode raw `COMMITS_TOPIC` rows into offset commits for topics matching `topic_prefix`.

        A commit's key contains a version (0 or 1), the group, the topic and the partition. Its
        value starts with a version and the offset. An expired commit is a tombstone (null value).
        """
        group_pos = lit(3)
        topic_pos = group_pos + 2 + _decode_big_endian_int("key", group_pos, 2)
        partition_pos = topic_pos + 2 + _decode_big_endian_int("key", topic_pos, 2)
        is_commit = _decode_big_endian_int("key", lit(1), 2) <= 1
        topic = _decode_length_prefixed_string("key", topic_pos)
        return raw_df.filter(is_commit & topic.startswith(self.topic_prefix)).select(
            (col("offset") * _MAX_COMMIT_PARTITIONS + col("partition")).alias(
                "commit_id"
            ),
            _decode_length_prefixed_string("key", group_pos).alias("group_name"),
            substr(topic, lit(len(self.topic_prefix) + 1)).alias("topic"),
            _decode_big_endian_int("key", partition_pos, 4).alias("partition_id"),
            _decode_big_endian_int("value", lit(3), 8).alias("committed_offset"),
            col("timestamp").alias("committed_at"),
        )

    def publish(self, records: DataFrame) -> None:
        """Send each record's key and value to its topic."""
        self.to_connector(records).write.format("kafka").options(
            **self.write_options()
        ).save()

    def to_connector(self, records: DataFrame) -> DataFrame:
        """Convert records to the key, value and topic columns that the Kafka sink expects."""
        return records.select(
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            concat(lit(self.topic_prefix), "topic").alias("topic"),
        )


def to_record_schema(raw_df: DataFrame, topic: str) -> DataFrame:
    """Convert raw Kafka connector rows to the record schema."""
    return raw_df.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        lit(topic).alias("topic"),
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_ts"),
        col("timestampType").alias("ts_type"),
    )


def _decode_big_endian_int(col_name: str, pos: Column, size: int) -> Column:
    """Decode `size` big-endian bytes at `pos`. An 8-byte -1, the "none" sentinel, becomes null."""
    hex_digits = F.hex(substring(col_name, pos.cast("int"), size))
    return conv(hex_digits, 16, 10).try_cast("long")


def _decode_length_prefixed_string(col_name: str, pos: Column) -> Column:
    """Decode the string whose two-byte length prefix starts at `pos`."""
    length = _decode_big_endian_int(col_name, pos, 2)
    return substring(col_name, (pos + 2).cast("int"), length.cast("int")).cast("string")
