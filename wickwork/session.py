"""Spark session setup."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock
from weakref import WeakKeyDictionary

import pyspark
from pyspark.sql import SparkSession

KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

WRITE_CONF = {
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tasks that write to at most this many partitions skip the sort by partition columns.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

DEFAULT_CONF = {
    **WRITE_CONF,
    "spark.ui.enabled": "false",
    # Results never depend on the session time zone; UTC only keeps displayed times consistent.
    "spark.sql.session.timeZone": "UTC",
    # Enlarge the codegen cache so that jobs with many stages do not recompile on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_LOCKS: WeakKeyDictionary[SparkSession, RLock] = WeakKeyDictionary()


def create_session(
    app_name: str = "wickwork",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
    with_kafka: bool = False,
) -> SparkSession:
    """Get or create a Spark session. `with_kafka` adds the Kafka connector package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if with_kafka:
        builder = builder.config("spark.jars.packages", KAFKA_PACKAGE)
    return builder.config(map={**DEFAULT_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def scoped_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block keep them.

    A per-session lock serializes these blocks so that jobs in different threads do not pick up
    each other's settings.
    """
    with _CONF_LOCKS.setdefault(spark, RLock()):
        previous = {key: spark.conf.get(key, None) for key in conf}
        try:
            for key, value in conf.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
