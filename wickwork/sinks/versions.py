"""Append-only tables suited to data warehouses. A row is updated by appending a newer version.

Versions are ordered by `load_no`, which increases with every fresh start of the writing job, and
then by `batch_id`. Replaying a batch only adds duplicates, which are deduplicated by key on read.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, max_by, size, struct


class VersionTable(Protocol):
    """An append-only table of row versions, backed by a database or files."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Insert one batch tagged with its `batch_id`, creating the table on the first write."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all row versions."""


@dataclass(frozen=True)
class FileTable:
    """A file-backed `VersionTable`. `options` are passed to the `file_format` reader and writer."""

    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Insert one batch."""
        versions = df.withColumn("batch_id", lit(batch_id).cast("long"))
        versions.write.save(self.path, self.file_format, "append", **self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all row versions."""
        return spark.read.load(self.path, self.file_format, **self.options)


def get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version of each key, with the number of distinct `loads` that wrote the key."""
    value_cols = [name for name in versions.columns if name not in (*keys, "batch_id")]
    latest = max_by(struct(*value_cols), struct("load_no", "batch_id")).alias("newest")
    load_count = size(collect_set("load_no")).alias("loads")
    return (
        versions.groupBy(*keys)
        .agg(latest, load_count)
        .select(*keys, "newest.*", "loads")
    )
