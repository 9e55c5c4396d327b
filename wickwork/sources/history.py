"""Historical minute candles, read from earlier runs or from the streaming job's warehouse table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wickwork.operators.history import STORED_NAMES
from wickwork.sinks.tables import is_batch_table, read_output
from wickwork.sources.tables import read_table


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a data directory's `candle_history`, or the `warehouse` job's table in that schema."""
    if not is_batch_table(spark, path):
        return read_table(spark, path, "candle_history")
    return read_output(spark, path).select(
        lit(0).cast("long").alias("batch_id"),
        "window_start",
        "symbol",
        *(col(name).alias(stored_name) for name, stored_name in STORED_NAMES.items()),
    )
