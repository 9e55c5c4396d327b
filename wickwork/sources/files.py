"""Streaming sources for topics stored as Parquet: live landing directories and archive replays."""

import json
from dataclasses import dataclass
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wickwork.sinks import folders
from wickwork.sinks.tables import BatchLog
from wickwork.sources.tables import (
    RECORD_SCHEMA,
    SCHEMAS,
    read_table,
    read_topic,
    repartition_if_small,
    get_table_path,
)

MAX_FILES_PER_REPLAY_BATCH = 20_000

_SLICE_COLUMN = "slice"
# File streams read whole files, so a delivery needs multiple files to span multiple micro-batches.
_MIN_FILES = 8


def create_file_stream_reader(
    spark: SparkSession, schema: str, max_per_trigger: int | None
) -> DataStreamReader:
    """Create a reader limited to `max_per_trigger` files per batch that does not skip old files."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_per_trigger)
        if max_per_trigger
        else reader
    )


def read_file_batch_offsets(
    spark: SparkSession, log_dir: str, offset: dict, topic: Column
) -> DataFrame:
    """Compute a micro-batch's exclusive end offsets from the files listed in the file source log."""
    log_offset = offset["logOffset"]
    compacted_log = folders.read_text(spark, log_dir, f"{log_offset}.compact")
    _, *lines = (
        compacted_log or folders.read_text(spark, log_dir, str(log_offset))
    ).splitlines()
    files = [
        unquote(entry["path"])
        for entry in map(json.loads, lines)
        if entry["batchId"] == log_offset
    ]
    records = spark.read.schema(RECORD_SCHEMA).parquet(*files)
    end_offset = (F.max("msg_offset") + 1).alias("committed_offset")
    return (
        records.groupBy(topic.alias("topic"), "partition_id").agg(end_offset).dropna()
    )


@dataclass(frozen=True)
class FileSource:
    """Reads the tables in `data_dir`. Streams pick up new files in each table's directory."""

    data_dir: str

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all records currently in the topic."""
        return read_topic(spark, self.data_dir, topic)

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: str,
        max_per_trigger: int | None,
        progress_dir: str,
    ) -> DataFrame:
        """Stream a topic, reading at most `max_per_trigger` files per micro-batch."""
        records = self.stream_table(spark, f"{topic}_topic", max_per_trigger)
        if start == "earliest":
            return records
        # Filtering on the file path lets Spark skip these files without opening them.
        initial_files = self._files_at_first_start(
            spark, topic, f"{progress_dir}/start/{topic}"
        )
        return records.filter(~col("_metadata.file_path").isin(initial_files))

    def positions(self, spark: SparkSession, log_dir: str, offset: dict) -> DataFrame:
        """Return the end offsets of a micro-batch."""
        return read_file_batch_offsets(spark, log_dir, offset, col("topic"))

    def stream_table(
        self, spark: SparkSession, name: str, max_per_trigger: int | None
    ) -> DataFrame:
        """Stream any table from the beginning."""
        path = get_table_path(self.data_dir, name)
        if folders.is_file(spark, path):
            # File streams require a directory or glob, so use a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = create_file_stream_reader(spark, SCHEMAS[name], max_per_trigger)
        return reader.parquet(path, recursiveFileLookup=True)

    def _files_at_first_start(
        self, spark: SparkSession, topic: str, path: str
    ) -> list[str]:
        """List the topic's files as of the job's first start. The list persists across restarts."""
        records = read_table(spark, self.data_dir, f"{topic}_topic")
        files = records.select("_metadata.file_path").distinct()
        file_log = BatchLog(spark, path, StructType.fromDDL("file_path string"))
        file_log.append(files, 0)
        return [row.file_path for row in file_log.read().dropna().collect()]


@dataclass(frozen=True)
class ReplaySource(FileSource):
    """Replays stored tables in approximately `batches` micro-batches.

    A table with enough files is read in place; otherwise it is first split into `staging`.
    Set `decodes` for jobs that decode messages, to repartition small batches across the cores.
    """

    staging: str
    batches: int
    decodes: bool = True

    def stream_table(
        self, spark: SparkSession, name: str, max_per_trigger: int | None
    ) -> DataFrame:
        data_dir = self.data_dir
        df = read_table(spark, data_dir, name)
        if len(df.inputFiles()) < self.batches:
            data_dir = self.staging
            rows_per_file = ceil(df.count() / self.batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                get_table_path(data_dir, name)
            )
            df = read_table(spark, data_dir, name)
        files_per_batch = min(
            ceil(len(df.inputFiles()) / self.batches), MAX_FILES_PER_REPLAY_BATCH
        )
        stream = FileSource(data_dir).stream_table(
            spark, name, max_per_trigger or files_per_batch
        )
        if self.decodes and name.endswith("_topic"):
            return repartition_if_small(
                stream, get_table_path(self.data_dir, name), self.batches
            )
        return stream


class Delivery:
    """Splits a stored topic into numbered slices to move into a landing directory one at a time.

    `source` reads the slices delivered so far.
    """

    def __init__(self, records: DataFrame, topic: str, slice_id: Column):
        self._spark = records.sparkSession
        self._table = f"{topic}_topic"
        self._waiting = f"{folders.create_scratch_dir(self._spark, 'delivery')}/waiting"
        sliced_df = records.withColumn(_SLICE_COLUMN, slice_id.cast("int"))
        writer = sliced_df.write.option(
            "maxRecordsPerFile", ceil(records.count() / _MIN_FILES)
        )
        writer.partitionBy(_SLICE_COLUMN).parquet(self._waiting)
        self.recreate_topic()

    @classmethod
    def in_time_order(cls, records: DataFrame, topic: str, slices: int) -> "Delivery":
        """Split records into roughly equal slices by `msg_ts` quantile."""
        time_micros = unix_micros("msg_ts")
        quantiles = [i / slices for i in range(1, slices)]
        bounds = (
            records.select(percentile_approx(time_micros, quantiles, 100)).first()[0]
            or []
        )
        return cls(
            records,
            topic,
            sum(((time_micros > bound).cast("int") for bound in bounds), lit(0)),
        )

    def recreate_topic(self) -> None:
        """Switch subsequent deliveries to a new, empty topic directory."""
        self.source = FileSource(folders.create_scratch_dir(self._spark, "landing"))
        folders.make_dirs(
            self._spark, get_table_path(self.source.data_dir, self._table)
        )

    def deliver(self, slice_id: int) -> int:
        """Move a slice into the landing directory with a single rename and return its file count."""
        name = f"{_SLICE_COLUMN}={slice_id}"
        file_count = len(folders.names(self._spark, f"{self._waiting}/{name}"))
        if file_count:
            landing_dir = get_table_path(self.source.data_dir, self._table)
            folders.move(
                self._spark, f"{self._waiting}/{name}", f"{landing_dir}/{name}"
            )
        return file_count
