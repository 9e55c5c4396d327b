"""Utilities for Hadoop-compatible file systems and scratch space shared across executors."""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

PENDING_PREFIX = "_pending-"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class StorageUsage(NamedTuple):
    """Total size in bytes and file count."""

    size: int
    files: int


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir`, removed when the application ends."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/wickwork-{label}-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def pending_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, hidden staging path and delete anything left there on exit."""
    path = f"{parent}/{PENDING_PREFIX}{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    Use this for results that are read more than once: the data is computed once, survives executor
    loss, and has a known size when Spark decides whether to broadcast it.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "rows")
    df.write.parquet(f"{scratch_dir}/data")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/data")
    _MATERIALIZED_PATHS[materialized_df] = scratch_dir
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames from `materialize`. They must not be read again."""
    for df in dfs:
        fs, hadoop_path = _resolve_hadoop_path(
            df.sparkSession, _MATERIALIZED_PATHS.pop(df)
        )
        fs.delete(hadoop_path, True)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the partition values of the `<column>=<value>` subdirectories."""
    pairs = (name.partition("=") for name in names(spark, path))
    return [value for prefix, _, value in pairs if prefix == column]


def list_partition_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the integer values of the `<column>=<number>` subdirectories in ascending order."""
    return sorted(map(int, list_partition_values(spark, path, column)))


def get_storage_usage(spark: SparkSession, path: str) -> StorageUsage:
    """Return the size and file count of a path, or zeros if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return StorageUsage(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return StorageUsage(summary.getLength(), summary.getFileCount())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising `FileExistsError` if the target exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text_atomic(
    spark: SparkSession, directory: str, name: str, content: str
) -> None:
    """Create a small text file atomically."""
    with pending_folder(spark, directory) as staging_dir:
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{staging_dir}/{name}")
        with closing(fs.create(hadoop_path)) as file:
            file.write(content.encode())
        move(spark, f"{staging_dir}/{name}", f"{directory}/{name}")


def read_text(spark: SparkSession, directory: str, name: str) -> str | None:
    """Return the content of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
