"""Queries over collector runs and the socket frames they received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwork.operators import collector, feeds, quality
from wickwork.sources.tables import read_table, read_topic
from wickwork.streaming import ingest
from wickwork.streaming.replay import replay


def collect_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay socket frames through ingestion and return the published envelopes.

    Returns one row per accepted frame. Messages are keyed by the run's symbol to preserve
    per-symbol ordering, and routed to a topic by keywords in the stream name. Malformed frames and
    frames from unknown runs are quarantined so that they cannot fail the job.
    """
    return replay(spark, data_dir, ingest.collect, batches=1).select(
        "frame_id",
        "topic",
        col("msg_key").cast("string"),
        "stream",
        "ts",
        col("msg_value").cast("string").alias("envelope"),
    )


def collector_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data volume and throughput of each collector run.

    Returns one row per run, including runs with no frames. A low rate or many malformed frames
    suggest a poor connection.
    """
    return collector.run_report(*_read_runs_and_frames(spark, data_dir))


def collector_rate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's message rate over time, sampled about once a second.

    A frame emits a row if at least a second has passed since the run's previous row. Shows spikes
    and drops in throughput that a run's average hides.
    """
    return collector.rate_reports(*_read_runs_and_frames(spark, data_dir))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data received from each subscribed stream.

    Returns one row per run and stream name. The exchange accepts misspelled stream names without
    an error, so a `silent` row is the only sign of one.
    """
    return collector.subscription_coverage(*_read_runs_and_frames(spark, data_dir))


def collector_run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that collected the same stream concurrently and therefore published duplicates.

    Returns one row per later run and stream, with the earlier run and the overlap in seconds.
    Volumes are overcounted during these periods.
    """
    return collector.overlapping_runs(*_read_runs_and_frames(spark, data_dir))


def collector_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a collector's clock ran behind the exchange's.

    Returns one row per symbol and hour. The skew biases latencies and as-of joins in those hours.
    """
    trades = feeds.trades(
        read_topic(spark, data_dir, "trade"), feeds.COLLECTOR_TS_FIELD
    )
    return quality.clock_skew(trades)


def run_first_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten parseable frames of each run, truncated to 500 characters.

    Useful for inspecting a feed's payload before writing a decoder for it.
    """
    return collector.first_samples(read_table(spark, data_dir, "socket_frames"))


def _read_runs_and_frames(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs = read_table(spark, data_dir, "collector_runs")
    return runs, read_table(spark, data_dir, "socket_frames")
