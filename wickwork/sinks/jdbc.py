"""JDBC table sink. The database's JDBC driver jar must be on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class JdbcTable:
    """An append-only JDBC table of row versions; see `wickwork.sinks.versions`.

    `options` are passed through to Spark's JDBC data source; `numPartitions` limits connections.
    """

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Insert one batch."""
        versions = df.withColumn("batch_id", lit(batch_id).cast("long"))
        versions.write.jdbc(
            self.url, self.name, mode="append", properties=dict(self.options)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all row versions."""
        return spark.read.jdbc(self.url, self.name, properties=dict(self.options))
