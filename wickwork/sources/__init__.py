"""Input sources: Parquet tables, landing directories, archives and Kafka."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Source(Protocol):
    """Exposes topics in a common record schema so that jobs run unchanged on any source."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: str,
        max_per_trigger: int | None,
        progress_dir: str,
    ) -> DataFrame:
        """Stream a topic from its "earliest" or "latest" record, as of the job's first start.

        `progress_dir` is the job's directory, for sources that persist their own starting position.
        """

    def positions(self, spark: SparkSession, log_dir: str, offset: dict) -> DataFrame:
        """Return the `committed_offset` per `topic` and `partition_id` after a micro-batch.

        `offset` is the batch's entry in Spark's checkpoint, and `log_dir` is the source's directory
        within that checkpoint. Partitions that the batch did not read may be omitted.
        """
