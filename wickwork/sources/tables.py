"""Input tables, each stored as a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wickwork.sinks import folders

TOPICS = ("trade", "depth", "kline", "other")

RECORD_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_id bigint, msg_offset bigint, "
    "msg_ts timestamp, ts_type int"
)
RECORD_COLUMNS = tuple(column.split()[0] for column in RECORD_SCHEMA.split(","))

SCHEMAS = {
    **{f"{topic}_topic": RECORD_SCHEMA for topic in TOPICS},
    "collector_runs": (
        "run_id bigint, symbol string, feeds array<string>, started_at timestamp, "
        "ended_at timestamp"
    ),
    "socket_frames": "frame_id bigint, run_id bigint, received_at timestamp, frame_text string",
    "group_commits": (
        "commit_id bigint, group_name string, topic string, partition_id bigint, "
        "committed_offset bigint, committed_at timestamp"
    ),
    "candle_history": (
        "batch_id bigint, window_start timestamp, symbol string, open_price double, "
        "high_price double, low_price double, close_price double, volume double, "
        "trades_count bigint"
    ),
}

_MIN_BYTES_PER_TASK = 128 * 2**10
_MIN_FILE_SPLIT_BYTES = 4 * 2**20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a topic's records, repartitioning if needed to decode them in parallel."""
    name = f"{topic}_topic"
    return repartition_if_small(
        read_table(spark, data_dir, name), get_table_path(data_dir, name)
    )


def read_each_topic(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each topic into its own DataFrame, keyed by topic name."""
    return {topic: read_topic(spark, data_dir, topic) for topic in TOPICS}


def read_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all topics into one DataFrame without repartitioning."""
    return union_all(read_table(spark, data_dir, f"{topic}_topic") for topic in TOPICS)


def repartition_if_small(
    df: DataFrame,
    path: str,
    num_batches: int = 1,
    by: Iterable[str] = ("partition_id", "msg_offset"),
) -> DataFrame:
    """Repartition `df` if its table, read in `num_batches`, has too few splits to use every core.

    Decoding costs far more than this shuffle. Larger tables are returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes, num_files = folders.get_storage_usage(spark, path)
    splits_per_batch = (
        max(num_files, size_bytes // _MIN_FILE_SPLIT_BYTES) // num_batches
    )
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, num_cores)
    if num_partitions <= max(splits_per_batch, 1):
        return df
    return df.repartition(num_partitions, *by)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
