"""Record a job's topic offsets in the same form as consumer group commits.

Spark stores offsets only in its checkpoint, where lag reports cannot see them. They are copied from
there once Spark has committed a batch, which happens after the batch's output is written.
"""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from wickwork.operators.topics import PARTITION
from wickwork.sinks import folders
from wickwork.sinks.tables import BatchLog, create_empty_df
from wickwork.sources import Source
from wickwork.sources.tables import SCHEMAS, union_all

_MAX_PARTITIONS = 2**20
# Each offset log entry has a version line and a metadata line, followed by one line per source.
_HEADER_LINES = 2


class OffsetRecorder:
    """Writes each committed batch's offsets to the `commits` table in a job's progress folder."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        checkpoint_dir: str,
        progress: str,
        group: str,
    ):
        self._spark = spark
        self._source = source
        self._checkpoint = checkpoint_dir
        self._group = group
        self._commits = _open_commit_log(spark, progress)
        self._recorded = self._commits.batch_ids()[-1:]

    def catch_up(self) -> None:
        """Record offsets for committed batches not yet recorded, including from earlier runs."""
        file_names = folders.names(self._spark, f"{self._checkpoint}/commits")
        for batch_id in sorted(map(int, filter(str.isdigit, file_names))):
            if [batch_id] > self._recorded:
                self._commits.append(self._positions_after(batch_id), batch_id)
                self._recorded = [batch_id]

    def _positions_after(self, batch_id: int) -> DataFrame:
        log_entry = folders.read_text(
            self._spark, f"{self._checkpoint}/offsets", str(batch_id)
        )
        offset_dfs = (
            self._source.positions(
                self._spark, f"{self._checkpoint}/sources/{i}", json.loads(line)
            )
            for i, line in enumerate(log_entry.splitlines()[_HEADER_LINES:])
            if line.startswith("{")
        )
        row_number = F.row_number().over(
            Window.partitionBy("group_name").orderBy(*PARTITION)
        )
        return (
            union_all([self._commits.versions(self._recorded), *offset_dfs])
            .withColumn("group_name", lit(self._group))
            .groupBy("group_name", *PARTITION)
            .agg(F.max("committed_offset").alias("committed_offset"))
            .withColumn(
                "commit_id", row_number.cast("long") + batch_id * _MAX_PARTITIONS
            )
            .withColumn("committed_at", current_timestamp())
        )


def read_recorded_commits(spark: SparkSession, progress: str) -> DataFrame:
    """Return the offset commits from the latest run of each job in the progress folder."""
    commit_dfs = [create_empty_df(spark, StructType.fromDDL(SCHEMAS["group_commits"]))]
    for job_name in folders.names(spark, progress):
        for run_id in folders.list_partition_numbers(
            spark, f"{progress}/{job_name}", "run"
        )[-1:]:
            commit_dfs.append(
                _open_commit_log(spark, f"{progress}/{job_name}/run={run_id}").read()
            )
    return union_all(commit_dfs)


def _open_commit_log(spark: SparkSession, progress: str) -> BatchLog:
    return BatchLog(
        spark, f"{progress}/commits", StructType.fromDDL(SCHEMAS["group_commits"])
    )
