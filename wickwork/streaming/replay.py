"""Replay stored tables through streaming jobs, from the first record to the last."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from wickwork.sinks import folders
from wickwork.sources.files import Delivery, ReplaySource
from wickwork.sources.tables import TOPICS, read_topic, get_table_path
from wickwork.streaming.launcher import Job
from wickwork.streaming.runner import JobRunner, StreamSettings

# Replay stateful jobs in several micro-batches so that state carries over as in a live stream.
STATEFUL_BATCHES = 3

_MIN_INPUT_BYTES_PER_STORE = 2 * 2**20
_TARGET_INPUT_BYTES_PER_STORE = 256 * 2**20
_MAX_STORES_PER_CORE = 8


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Job,
    batches: int = STATEFUL_BATCHES,
    decodes: bool = True,
    **options,
) -> DataFrame:
    """Stream the tables in `data_dir` through a job and return its final result."""
    source = ReplaySource(
        data_dir, folders.create_scratch_dir(spark, "replay"), batches, decodes
    )
    runner = JobRunner(spark, source, build_replay_settings(spark, data_dir))
    read_result = job(runner, **options)
    runner.wait()
    return read_result()


def replay_in_time_order(
    spark: SparkSession, data_dir: str, job: Job, topic: str, settings: StreamSettings
) -> DataFrame:
    """Replay a topic in time slices, oldest first, for jobs that use a watermark."""
    delivery = Delivery.in_time_order(
        read_topic(spark, data_dir, topic), topic, STATEFUL_BATCHES
    )
    for slice_index in range(STATEFUL_BATCHES):
        delivery.deliver(slice_index)
        runner = JobRunner(spark, delivery.source, settings)
        read_result = job(runner)
        runner.wait()
    return read_result()


def build_replay_settings(spark: SparkSession, data_dir: str) -> StreamSettings:
    """Build settings for a full replay to scratch space, sizing state partitions to the input."""
    input_bytes = sum(
        folders.get_storage_usage(spark, get_table_path(data_dir, f"{t}_topic")).size
        for t in TOPICS
    )
    num_partitions = estimate_state_partitions(
        input_bytes, spark.sparkContext.defaultParallelism
    )
    conf = {"spark.sql.shuffle.partitions": str(num_partitions)}
    scratch_dir = folders.create_scratch_dir(spark, "stream")
    return StreamSettings(
        f"{scratch_dir}/output",
        f"{scratch_dir}/progress",
        start="earliest",
        until_drained=True,
        conf=conf,
    )


def estimate_state_partitions(input_bytes: int, cores: int) -> int:
    """Estimate the state store count. Each store costs a commit per batch and memory while open."""
    for_parallelism = min(ceil(input_bytes / _MIN_INPUT_BYTES_PER_STORE), cores)
    for_data_size = min(
        input_bytes // _TARGET_INPUT_BYTES_PER_STORE, _MAX_STORES_PER_CORE * cores
    )
    return max(for_parallelism, for_data_size, 1)
