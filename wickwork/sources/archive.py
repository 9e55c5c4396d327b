"""Raw record archive source, for reprocessing dates that Kafka no longer retains."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from wickwork.functions.clock import DAY, midnight, shift
from wickwork.sinks.tables import BATCH_COLUMN, BatchLog
from wickwork.sources.files import read_file_batch_offsets, create_file_stream_reader
from wickwork.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA


def open_archive_log(spark: SparkSession, path: str) -> BatchLog:
    """Open the archive table: one batch per run, partitioned by topic and UTC record date."""
    schema = StructType.fromDDL(f"{RECORD_SCHEMA}, msg_date date")
    return BatchLog(spark, path, schema, ["topic", "msg_date"])


@dataclass(frozen=True)
class ArchiveSource:
    """Reads the archive at `path`, optionally from `first_day` to `last_day`, both inclusive."""

    path: str
    first_day: date | None = None
    last_day: date | None = None

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic's records, pruning the partitions of other topics and dates."""
        records = self._increments(spark).read().filter(col("topic") == topic)
        return self._within_days(records, midnight(col("msg_date"))).select(
            *RECORD_COLUMNS
        )

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: str,
        max_per_trigger: int | None,
        progress_dir: str,
    ) -> DataFrame:
        """Stream all of a topic's records file by file, not in time order. `start` is ignored."""
        pattern = f"{self._increments(spark).path}/{BATCH_COLUMN}=*/topic={topic}"
        reader = create_file_stream_reader(spark, RECORD_SCHEMA, max_per_trigger)
        records = reader.parquet(pattern, recursiveFileLookup=True)
        return self._within_days(records, col("msg_ts")).withColumn("topic", lit(topic))

    def positions(self, spark: SparkSession, log_dir: str, offset: dict) -> DataFrame:
        """Return the end offsets of a micro-batch."""
        topic = regexp_extract("_metadata.file_path", "/topic=([^/]+)/msg_date=", 1)
        return read_file_batch_offsets(spark, log_dir, offset, topic)

    def _increments(self, spark: SparkSession) -> BatchLog:
        # Fail on a wrong path: treating it as an empty archive would make a backfill publish no candles.
        archive_log = open_archive_log(spark, self.path)
        if not archive_log.batch_ids():
            raise FileNotFoundError(f"there is no archive at {self.path}")
        return archive_log

    def _within_days(self, records: DataFrame, timestamp: Column) -> DataFrame:
        if self.first_day:
            records = records.filter(timestamp >= midnight(lit(self.first_day)))
        if self.last_day:
            records = records.filter(
                timestamp < shift(midnight(lit(self.last_day)), DAY)
            )
        return records
