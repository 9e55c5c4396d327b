"""Shared streaming job infrastructure: settings, sources, checkpoints and exactly-once sinks."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickwork.functions.clock import SECOND, to_interval_string, shift
from wickwork.session import WRITE_CONF, scoped_conf
from wickwork.sinks import folders
from wickwork.sinks.tables import (
    BATCH_COLUMN,
    DELETED_COLUMN,
    BatchLog,
    HourlyLog,
    KeyedTable,
    rebalance_for_write,
    create_empty_df,
)
from wickwork.sources import Source
from wickwork.sources.files import create_file_stream_reader
from wickwork.streaming.positions import OffsetRecorder

logger = logging.getLogger(__name__)

ResultReader = Callable[[], DataFrame]

STREAM_CONF = {
    **WRITE_CONF,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a job. If `start` or `trigger` is None, the job's default is used.

    output: the folder for the job's tables; None prints to the console instead.
    progress: the folder for checkpointed offsets and state, from which a stopped job resumes.
    start: the starting offsets, "earliest" or "latest"; applies only on the first start.
    trigger: the interval between batches, such as "1 minute".
    intake_cap: the maximum number of offsets (broker) or files (file source) per batch and topic.
    until_drained: stop after processing all input that was available at startup.
    max_lateness: exclude events whose event time differs from the record timestamp by more than
        this, and evict state that can no longer change. If None, no event counts as late and
        state grows without bound.
    compact_every: the number of batches between snapshots of a keyed table.
    group: the consumer group under which the job records its offsets, if any.
    conf: Spark settings applied only to this job's queries.
    """

    output: str | None
    progress: str
    start: str | None = None
    trigger: str | None = None
    intake_cap: int | None = None
    until_drained: bool = False
    max_lateness: timedelta | None = None
    compact_every: int = 60
    group: str | None = None
    conf: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.start not in (None, "earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )


class JobRunner:
    """Connects a job to its source and sinks, and manages its streaming queries."""

    def __init__(self, spark: SparkSession, source: Source, settings: StreamSettings):
        self.spark = spark
        self.source = source
        self.settings = settings
        self.queries: list[StreamingQuery] = []
        self._side_queries: list[StreamingQuery] = []
        self._recorder: OffsetRecorder | None = None
        self._logged_batches: dict[str, int] = {}
        self._resumes = folders.exists(spark, f"{settings.progress}/queries")

    def read(self, topic: str, default_start: str = "latest") -> DataFrame:
        """Read a topic as a stream of records."""
        settings = self.settings
        start = settings.start or default_start
        return self.source.stream(
            self.spark, topic, start, settings.intake_cap, settings.progress
        )

    def follow(self, log: BatchLog, **partition_spec: str) -> DataFrame:
        """Stream the rows that an upstream stage appends to a table or to one of its partitions.

        With `until_drained`, this first waits for the upstream stages to finish.
        """
        if self.settings.until_drained:
            self.wait()
        folders.make_dirs(self.spark, log.path)
        path_glob = "/".join(
            [log.path, f"{BATCH_COLUMN}=*", *map("=".join, partition_spec.items())]
        )
        reader = create_file_stream_reader(
            self.spark, log.schema.toNullable().toDDL(), None
        )
        rows = reader.parquet(path_glob, recursiveFileLookup=True)
        return rows.withColumns(
            {name: lit(value) for name, value in partition_spec.items()}
        )

    def expiring(
        self,
        rows: DataFrame,
        time_col: str,
        window: timedelta = timedelta(0),
        label: str = "trade",
    ) -> DataFrame:
        """Add a watermark on `time_col`, the start of a `window`, if `max_lateness` is set.

        Future-dated rows are filtered out along with late rows, since one bad timestamp would
        otherwise expire all state. Both are counted in the observed metric `untimely_<label>` and,
        if the job has an output folder, written to a table of the same name.
        """
        max_lateness = self.settings.max_lateness
        if max_lateness is None:
            return rows
        is_on_time = col("msg_ts").between(
            shift(time_col, -max_lateness), shift(time_col, window + max_lateness)
        )
        name = f"untimely_{label}"
        if self.settings.output:
            rejected_writer = rows.filter(~is_on_time).writeStream.option(
                "path", self._path(name)
            )
            self._side_queries.append(
                self._started(name, rejected_writer.format("parquet"), "1 minute")
            )
        observed_df = rows.observe(name, count_if(~is_on_time).alias("rows"))
        watermark_delay = window + 2 * max_lateness + SECOND
        return observed_df.filter(is_on_time).withWatermark(
            time_col, to_interval_string(watermark_delay)
        )

    def table(
        self, name: str, template_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> BatchLog:
        """Open an output table with the schema of `template_df`."""
        log = BatchLog(self.spark, self._path(name), template_df.schema, partition_by)
        self._refuse_foreign(log.path, log.has(0))
        return log

    def keyed_table(
        self,
        name: str,
        template_df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Open an output table with one current row per key."""
        return KeyedTable(
            self.table(name, template_df, partition_by),
            keys,
            self.settings.compact_every,
        )

    def hourly_log(
        self, name: str, template_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> HourlyLog:
        """Open a table that stores the job's input by `hour` for lookback in later batches."""
        return HourlyLog(self.spark, self._path(name), template_df.schema, partition_by)

    def append(
        self,
        name: str,
        rows: DataFrame,
        default_trigger: str = "1 minute",
        partition_by: Sequence[str] = (),
    ) -> ResultReader:
        """Append each row to a Parquet table exactly once."""
        if self.settings.output is None:
            return self._print(name, rows, "append", default_trigger)
        path = self._path(name)
        self._refuse_foreign(
            path, folders.exists(self.spark, f"{path}/_spark_metadata")
        )
        writer = (
            rows.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        self.start(name, writer, default_trigger)
        return lambda: self.spark.read.schema(rows.schema).parquet(path)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> ResultReader:
        """Upsert updated aggregates into a keyed table.

        Each of the many state store partitions updates only a few rows. Rebalancing before the
        write avoids one small file per partition in every batch.
        """
        if self.settings.output is None:
            return self._print(name, rows, "update")
        table = self.keyed_table(name, rows, keys, partition_by)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(rebalance_for_write(batch_df, partition_by), batch_id)

        self.each_batch(name, rows, write_batch, table.log, "update")
        return table.read

    def merge(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        pre_aggregate: Callable[[DataFrame], DataFrame],
        build_key_filter: Callable[[DataFrame], Column],
        combine: Callable[[DataFrame], DataFrame],
    ) -> ResultReader:
        """Merge batches into a keyed table that doubles as state, adding and deleting keys.

        `pre_aggregate` reduces a batch to a few rows. From those, `build_key_filter` returns a key
        predicate so that only the stored rows that may change are read. `combine` takes the union
        of the new and stored rows and returns the rows that replace the stored ones.
        """
        template_df = combine(create_empty_df(self.spark, rows.schema)).withColumn(
            DELETED_COLUMN, lit(False)
        )
        table = self.keyed_table(name, template_df, keys)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            current_df = table.read_before(batch_id)
            with cached(pre_aggregate(batch_df)) as new_df, cached(
                current_df.filter(build_key_filter(new_df))
            ) as stored_df:
                combined_df = combine(
                    new_df.unionByName(stored_df.select(*new_df.columns))
                )
                table.replace(stored_df, combined_df, batch_id)

        self.each_batch(name, rows, write_batch, table.log)
        return table.read

    def each_batch(
        self,
        name: str,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        final_table: BatchLog,
        output_mode: str = "append",
    ) -> None:
        """Call `write_batch` for each batch not yet in `final_table`, the last table it writes."""

        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if final_table.has(batch_id):
                # Spark commits a batch's state only when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                # Re-enable AQE. Spark disables it for the streaming plan, which is final by now.
                with scoped_conf(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    write_batch(batch_df, batch_id)

        self.start(
            name,
            rows.writeStream.outputMode(output_mode).foreachBatch(write_idempotently),
        )

    def start(
        self, name: str, writer: DataStreamWriter, default_trigger: str = "1 minute"
    ) -> None:
        """Start a query with its own checkpoint. Only the first query's offsets are recorded."""
        query = self._started(name, writer, default_trigger)
        settings = self.settings
        if settings.group and not self.queries:
            self._recorder = OffsetRecorder(
                self.spark, self.source, query.name, settings.progress, settings.group
            )
        self.queries.append(query)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            active_queries = self.queries + self._side_queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
                if self._recorder:
                    self._recorder.catch_up()
                if logger.isEnabledFor(logging.INFO):
                    self._log_progress()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. The job can be resumed from its progress folder."""
        for query in self.queries + self._side_queries:
            query.stop()
        if self._recorder:
            self._recorder.catch_up()

    def _started(
        self, name: str, writer: DataStreamWriter, default_trigger: str
    ) -> StreamingQuery:
        settings = self.settings
        if settings.until_drained:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=settings.trigger or default_trigger)
        checkpoint_dir = f"{settings.progress}/queries/{name}"
        writer = writer.queryName(checkpoint_dir).option(
            "checkpointLocation", checkpoint_dir
        )
        with scoped_conf(self.spark, {**STREAM_CONF, **settings.conf}):
            return writer.start()

    def _log_progress(self) -> None:
        """Log each query's latest batch once: size, throughput, lag, state and dropped rows."""
        for query in self.queries:
            progress = query.lastProgress
            if (
                progress is None
                or self._logged_batches.get(query.name) == progress.batchId
            ):
                continue
            self._logged_batches[query.name] = progress.batchId
            lags = (
                source.metrics.get("maxOffsetsBehindLatest")
                for source in progress.sources
            )
            logger.info(
                "%s: batch %d, %d records at %.0f/s, lag %s, %d state rows, %d too late, %s",
                query.name,
                progress.batchId,
                progress.numInputRows,
                progress.processedRowsPerSecond,
                max(map(int, filter(None, lags)), default="unknown"),
                sum(state.numRowsTotal for state in progress.stateOperators),
                sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
                {
                    label: counts["rows"]
                    for label, counts in progress.observedMetrics.items()
                },
            )

    def _path(self, name: str) -> str:
        if self.settings.output is None:
            raise ValueError("this job keeps tables and needs an output folder")
        return f"{self.settings.output}/{name}"

    def _refuse_foreign(self, path: str, has_output: bool) -> None:
        # Batch IDs restart with a new checkpoint, so new batches would be skipped as replays.
        if has_output and not self._resumes:
            raise ValueError(
                f"{path} was written with other progress; make a clean start"
            )

    def _print(
        self, name: str, rows: DataFrame, output_mode: str, trigger: str = "1 minute"
    ) -> ResultReader:
        writer = (
            rows.writeStream.format("console")
            .outputMode(output_mode)
            .option("truncate", False)
        )
        self.start(name, writer, trigger)
        return _raise_no_stored_result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _raise_no_stored_result() -> DataFrame:
    raise ValueError("the job prints to the console and stores no result")
