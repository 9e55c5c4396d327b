"""Parquet tables with exactly-once batch writes.

A table is a directory of `batch=<n>` partitions. Each batch is staged and then committed with an
atomic rename, so readers never see a partial batch and replaying a committed batch is a no-op.
Nothing is ever overwritten. A table supports one writer at a time and, like Spark checkpoints,
requires storage with atomic renames.

Each table stores its schema and keys in a metadata file, so `read_output` needs only its path.
"""

import json
from bisect import bisect
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from wickwork.sinks import folders

BATCH_COLUMN = "batch"
DELETED_COLUMN = "is_deleted"
# Seed data must sort before the stream's first batch, whose ID is 0.
SEED_BATCH_ID = -1

_METADATA_FILE = "_table.json"
_LATEST_SNAPSHOTS_FILE = "_newest.json"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table of atomic batches, each partitioned by `partition_by`."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return folders.list_partition_numbers(self.spark, self.path, BATCH_COLUMN)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return folders.exists(self.spark, f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch unless it is already committed. `batch_id` defaults to the next ID."""
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=-1) + 1
        if self.has(batch_id):
            return
        self.describe()
        with folders.pending_folder(self.spark, self.path) as staging_dir:
            df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
                staging_dir
            )
            folders.move(
                self.spark, staging_dir, f"{self.path}/{BATCH_COLUMN}={batch_id}"
            )

    def describe(self, keys: Sequence[str] = (), has_editions: bool = False) -> None:
        """Write the table's metadata file if it does not already exist."""
        if is_batch_table(self.spark, self.path):
            return
        metadata = {
            "schema": self.schema.toNullable().jsonValue(),
            "partition_by": list(self.partition_by),
            "keys": list(keys),
            "has_editions": has_editions,
        }
        folders.write_text_atomic(
            self.spark, self.path, _METADATA_FILE, json.dumps(metadata)
        )

    def versions(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch` column."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        return self.parts((batch_id, "") for batch_id in batch_ids)

    def partitions(self, batch_id: int) -> list[str]:
        """List a batch's leaf partition paths, e.g. "/date=2024-03-01", or "" if unpartitioned."""
        batch_dir, paths = f"{self.path}/{BATCH_COLUMN}={batch_id}", (
            [""] if self.has(batch_id) else []
        )
        for column in self.partition_by:
            paths = [
                f"{parent}/{column}={value}"
                for parent in paths
                for value in folders.list_partition_values(
                    self.spark, batch_dir + parent, column
                )
            ]
        return paths

    def parts(self, batch_partitions: Iterable[tuple[int, str]]) -> DataFrame:
        """Read the given (batch ID, partition path) pairs, including the `batch` column."""
        subdirs = [
            f"{BATCH_COLUMN}={batch_id}{partition}"
            for batch_id, partition in batch_partitions
        ]
        return _read_parquet_subdirs(self.spark, self.path, subdirs, self.schema)

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self.versions().drop(BATCH_COLUMN)

    def read_last(self) -> DataFrame:
        """Read only the latest batch."""
        return self.versions(self.batch_ids()[-1:]).drop(BATCH_COLUMN)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table over a batch log that returns the latest row for each key.

    An upsert writes only the changed rows. If the schema has an `is_deleted` column, a row with it
    set is a tombstone for its key. With `compact_every`, modified partitions are snapshotted at that
    interval of explicit batch IDs. A key must not move between partitions.
    """

    log: BatchLog
    keys: Sequence[str]
    compact_every: int | None = None

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or fully replace rows by key. Keys must be unique within a batch."""
        self.log.describe(self.keys)
        self.log.append(df, batch_id)
        if (
            self.compact_every
            and (batch_id or 0) > 0
            and batch_id % self.compact_every == 0
        ):
            self.compact()

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace `old_df`, a subset of the current rows, with `new_df`.

        Only the differences are written. Requires an `is_deleted` column in the table.
        """
        values = struct(*(name for name in new_df.columns if name not in self.keys))
        changes_df = (
            new_df.select(*self.keys, values.alias("new"))
            .unionByName(
                old_df.select(*self.keys, values.alias("old")), allowMissingColumns=True
            )
            .groupBy(*self.keys)
            .agg(F.max("new").alias("new"), F.max("old").alias("old"))
            .filter(~col("new").eqNullSafe(col("old")))
            .select(*self.keys, "new.*", col("new").isNull().alias(DELETED_COLUMN))
        )
        self.upsert(changes_df, batch_id)

    def read(self, **partition_filters: Iterable) -> DataFrame:
        """Read the current rows, optionally pruned to the given partition column values."""
        return self._current(self.log.batch_ids(), partition_filters)

    def read_before(self, batch_id: int, **partition_filters: Iterable) -> DataFrame:
        """Read the table as it was before streaming batch `batch_id`.

        Unlike `read`, this avoids listing the table directory, which grows as the stream runs.
        """
        return self._current(range(SEED_BATCH_ID, batch_id), partition_filters)

    def compact(self) -> list[str]:
        """Snapshot the partitions that changed since their last snapshot.

        Returns the obsolete directories so that the storage retention policy can expire them.
        """
        batch_ids = self.log.batch_ids()
        if not batch_ids:
            return []
        _, changed_df = self._split(batch_ids, {})
        self._snapshots.append(
            rebalance_for_write(changed_df, self.log.partition_by), batch_ids[-1]
        )
        snapshot_partitions = self._snapshot_parts()
        latest_snapshots = {
            partition: snapshot_id for snapshot_id, partition in snapshot_partitions
        }
        snapshot_dir = f"{self._snapshots.path}/{BATCH_COLUMN}={batch_ids[-1]}"
        if not folders.exists(
            self.log.spark, f"{snapshot_dir}/{_LATEST_SNAPSHOTS_FILE}"
        ):
            folders.write_text_atomic(
                self.log.spark,
                snapshot_dir,
                _LATEST_SNAPSHOTS_FILE,
                json.dumps(latest_snapshots),
            )
        return [
            f"{self.log.path}/{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids[:-1]
        ] + [
            f"{self._snapshots.path}/{BATCH_COLUMN}={snapshot_id}{partition}"
            for snapshot_id, partition in snapshot_partitions
            if snapshot_id < latest_snapshots[partition]
        ]

    @property
    def _snapshots(self) -> BatchLog:
        log = self.log
        return BatchLog(
            log.spark, f"{log.path}/_snapshots", log.schema, log.partition_by
        )

    def _snapshot_parts(self) -> list[tuple[int, str]]:
        snapshots = self._snapshots
        return [
            (batch, part)
            for batch in snapshots.batch_ids()
            for part in snapshots.partitions(batch)
        ]

    def _newest_snapshots(self, last_snapshot_id: int) -> dict[str, int]:
        """Map each partition to its latest snapshot ID.

        Uses the last snapshot's manifest, or lists the snapshots if compaction was interrupted
        before writing it.
        """
        snapshot_dir = f"{self._snapshots.path}/{BATCH_COLUMN}={last_snapshot_id}"
        if manifest := folders.read_text(
            self.log.spark, snapshot_dir, _LATEST_SNAPSHOTS_FILE
        ):
            return json.loads(manifest)
        return {
            partition: snapshot_id for snapshot_id, partition in self._snapshot_parts()
        }

    def _current(
        self, batch_ids: Sequence[int], partition_filters: Mapping[str, Iterable]
    ) -> DataFrame:
        unchanged_df, changed_df = self._split(batch_ids, partition_filters)
        return self._live(unchanged_df.union(changed_df)).drop(DELETED_COLUMN)

    def _split(
        self, batch_ids: Sequence[int], partition_filters: Mapping[str, Iterable]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the latest rows of the (unchanged, changed) partitions since the last snapshot.

        Only changed partitions need a shuffle. Their new tombstones are retained so that even a
        fully deleted partition gets a directory in the next snapshot.
        """
        snapshots = self._snapshots
        columns = self.log.schema.names
        last_snapshot = snapshots.batch_ids()[-1:]
        latest_snapshots = (
            self._newest_snapshots(*last_snapshot) if last_snapshot else {}
        )
        allowed_dirs = [
            {f"{column}={value}" for value in values}
            for column, values in partition_filters.items()
        ]

        def prune(partitions: Iterable[str]) -> list[str]:
            return sorted(
                p
                for p in partitions
                if all(dirs & {*p.split("/")} for dirs in allowed_dirs)
            )

        def read_snapshots(partitions: Iterable[str]) -> DataFrame:
            return self._live(
                snapshots.parts(
                    (latest_snapshots[part], part) for part in prune(partitions)
                )
            )

        new_batch_ids = (
            batch_ids[bisect(batch_ids, *last_snapshot) :]
            if last_snapshot
            else batch_ids
        )
        new_parts = [
            (batch, part)
            for batch in new_batch_ids
            for part in prune(self.log.partitions(batch))
        ]
        changed_parts = {partition for _, partition in new_parts}
        upserts = (
            self.log.parts(new_parts)
            if partition_filters
            else self.log.versions(sorted(dict(new_parts)))
        )
        versions = read_snapshots(latest_snapshots.keys() & changed_parts).union(
            upserts
        )
        values = [
            max_by(name, BATCH_COLUMN).alias(name)
            for name in columns
            if name not in self.keys
        ]
        changed_df = versions.groupBy(*self.keys).agg(*values)
        return read_snapshots(latest_snapshots.keys() - changed_parts).select(
            *columns
        ), changed_df.select(*columns)

    def _live(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(~col(DELETED_COLUMN))
            if DELETED_COLUMN in self.log.schema.names
            else df
        )


@dataclass(frozen=True)
class HourlyLog:
    """A log of a job's input, partitioned by the integer `hour` column and then by batch.

    The cost of reading a few hours does not grow with the log. Batches are committed one hour at
    a time, and retrying the append completes a partially committed batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and read it back."""
        with folders.pending_folder(self.spark, self.path) as staging_dir:
            df.write.partitionBy("hour", *self.partition_by).parquet(staging_dir)
            hours = folders.list_partition_values(self.spark, staging_dir, "hour")
            for hour in hours:
                target = f"{self.path}/hour={hour}/{BATCH_COLUMN}={batch_id}"
                if not folders.exists(self.spark, target):
                    folders.make_dirs(self.spark, f"{self.path}/hour={hour}")
                    folders.move(self.spark, f"{staging_dir}/hour={hour}", target)
        subdirs = [f"hour={hour}/{BATCH_COLUMN}={batch_id}" for hour in hours]
        return _read_parquet_subdirs(self.spark, self.path, subdirs, self.schema)

    def read(self, hours: Iterable[int]) -> DataFrame:
        """Read the given hours, including the `batch` column."""
        hour_dirs = (f"hour={hour}" for hour in sorted(set(hours)))
        subdirs = [
            name
            for name in hour_dirs
            if folders.exists(self.spark, f"{self.path}/{name}")
        ]
        return _read_parquet_subdirs(self.spark, self.path, subdirs, self.schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = (lit(None).cast(column.dataType).alias(column.name) for column in schema)
    return spark.range(1).select(*nulls).limit(0)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits skewed partitions."""
    return df.hint("rebalance", *partition_by)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a full new version of a table, superseding the previous one, and read it back."""
    log = BatchLog(df.sparkSession, path, df.schema, partition_by)
    log.describe(has_editions=True)
    log.append(df)
    return log.read_last()


def is_batch_table(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains batch table metadata."""
    return folders.exists(spark, f"{path}/{_METADATA_FILE}")


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any job's output table."""
    log, metadata = _open_table(spark, path)
    if log is None:
        return spark.read.parquet(path)
    if metadata["keys"]:
        return KeyedTable(log, metadata["keys"]).read()
    return log.read_last() if metadata["has_editions"] else log.read()


def compact_output(spark: SparkSession, path: str) -> list[str]:
    """Return a table's obsolete directories, compacting it first if it is keyed.

    These include staging directories left by killed writers, so the table's job must not be running.
    """
    log, metadata = _open_table(spark, path)
    names = folders.names(spark, path)
    obsolete_dirs = [
        f"{path}/{name}" for name in names if name.startswith(folders.PENDING_PREFIX)
    ]
    if metadata.get("keys"):
        obsolete_dirs += KeyedTable(log, metadata["keys"]).compact()
    if metadata.get("has_editions"):
        obsolete_dirs += [
            f"{path}/{BATCH_COLUMN}={batch_id}" for batch_id in log.batch_ids()[:-1]
        ]
    return obsolete_dirs


def _open_table(spark: SparkSession, path: str) -> tuple[BatchLog | None, dict]:
    """Return a table's batch log and metadata, or `(None, {})` for a plain Parquet directory."""
    metadata = json.loads(folders.read_text(spark, path, _METADATA_FILE) or "{}")
    if not metadata:
        return None, metadata
    schema = StructType.fromJson(metadata["schema"])
    return BatchLog(spark, path, schema, metadata["partition_by"]), metadata


def _read_parquet_subdirs(
    spark: SparkSession, path: str, subdirs: Sequence[str], schema: StructType
) -> DataFrame:
    schema = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
    if not subdirs:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in subdirs)).select(*schema.names)
