"""Recovery drills that simulate job stops, restarts and topic recreation using stored tables."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timezone
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from wickwork.functions.measures import is_true
from wickwork.operators.capacity import partition_lag
from wickwork.sinks.folders import materialize
from wickwork.sinks.versions import VersionTable, get_latest_versions
from wickwork.sources.files import Delivery
from wickwork.sources.tables import read_table, read_topic, union_all
from wickwork.streaming.launcher import RunningJob, launch
from wickwork.streaming.positions import read_recorded_commits
from wickwork.streaming.replay import build_replay_settings
from wickwork.streaming.runner import StreamSettings

# Default time at which a drill's jobs are interrupted.
INTERRUPTION_TIME = datetime(2024, 3, 1, 0, 2, tzinfo=timezone.utc)

_BATCHES_PER_SLICE = 2
_EVENT_TIMEOUT_S = 300


def run_restart_drill(
    spark: SparkSession, data_dir: str, topics: Mapping[str, str]
) -> DataFrame:
    """Restart each job with new data (resumed), with no new data (idle) and from scratch (clean).

    `topics` maps each job name to its input topic. Returns the number of records read and the
    output row count for each job and phase.
    """
    settings = build_replay_settings(spark, data_dir)
    deliveries = {
        job: Delivery.in_time_order(read_topic(spark, data_dir, topic), topic, slices=2)
        for job, topic in topics.items()
    }
    counter = RecordCounter()

    def run(arriving: int | None = None, clean: bool = False) -> list[RunningJob]:
        return _run_jobs_on_slice(
            spark, deliveries, settings, arriving, batches=1, clean=clean
        )

    def summarize_phase(phase: str, *runs: list[RunningJob]) -> DataFrame:
        def summarize_job(*job_runs: RunningJob) -> DataFrame:
            records_read = sum(
                counter.total(query) for job in job_runs for query in job.runner.queries
            )
            return (
                job_runs[-1]
                .result()
                .select(
                    lit(job_runs[-1].name).alias("job"),
                    lit(phase).alias("phase"),
                    lit(records_read).cast("long").alias("records_read"),
                    count("*").alias("output_rows"),
                )
            )

        return union_all(map(summarize_job, *runs))

    spark.streams.addListener(counter)
    try:
        resumed_df = summarize_phase("resumed", run(arriving=0), run(arriving=1))
        return union_all(
            [
                resumed_df,
                summarize_phase("idle", run()),
                summarize_phase("clean", run(clean=True)),
            ]
        )
    finally:
        spark.streams.removeListener(counter)


def run_lag_drill(
    spark: SparkSession,
    data_dir: str,
    topics: Mapping[str, str],
    stop_time: datetime = INTERRUPTION_TIME,
) -> DataFrame:
    """Compute each job's partition lag from its committed offsets, when stopped and after resuming.

    In each partition, a job stops before the first record timestamped at or after `stop_time`.
    """
    settings = build_replay_settings(spark, data_dir)
    records_by_job = {
        job: read_table(spark, data_dir, f"{topic}_topic")
        for job, topic in topics.items()
    }

    def split_at_stop_time(job: str) -> Delivery:
        after_stop_df = records_by_job[job].filter(col("msg_ts") >= lit(stop_time))
        cutoffs_df = after_stop_df.groupBy("partition_id").agg(
            F.min("msg_offset").alias("cut")
        )
        cutoff_offsets = cutoffs_df.select(
            map_from_entries(collect_list(struct("*")))
        ).scalar()
        is_second_slice = is_true(
            col("msg_offset") >= cutoff_offsets[col("partition_id")]
        )
        return Delivery(
            read_topic(spark, data_dir, topics[job]), topics[job], is_second_slice
        )

    deliveries = {job: split_at_stop_time(job) for job in topics}

    def run_phase(phase: str, arriving: int) -> DataFrame:
        _run_jobs_on_slice(spark, deliveries, settings, arriving, _BATCHES_PER_SLICE)
        commits_df = read_recorded_commits(spark, settings.progress)
        lag_df = union_all(
            partition_lag(commits_df, records_df, job)
            for job, records_df in records_by_job.items()
        )
        return materialize(lag_df.select(lit(phase).alias("phase"), "*"))

    return run_phase("stopped", 0).union(run_phase("resumed", 1))


def run_recreated_topic_drill(
    spark: SparkSession,
    data_dir: str,
    target: VersionTable,
    recreated_at: datetime = INTERRUPTION_TIME,
) -> DataFrame:
    """Load candle history and trades into `target`, recreating the topic at `recreated_at`.

    The job restarts from a clean state on the recreated topic. Returns the latest version of
    each candle, read from `target` only.
    """
    settings = build_replay_settings(spark, data_dir)
    is_second_slice = col("msg_ts") >= lit(recreated_at)
    delivery = Delivery(read_topic(spark, data_dir, "trade"), "trade", is_second_slice)
    options = {
        "history": read_table(spark, data_dir, "candle_history"),
        "database": target,
    }
    for slice_index in (0, 1):
        delivery.recreate_topic()
        deliveries = {"warehouse": delivery}
        _run_jobs_on_slice(
            spark,
            deliveries,
            settings,
            slice_index,
            _BATCHES_PER_SLICE,
            clean=True,
            **options,
        )
    return get_latest_versions(target.read(spark), ["symbol", "window_start"])


class RecordCounter(StreamingQueryListener):
    """Counts input rows per query run in a session, with no limit on the number of micro-batches."""

    def __init__(self):
        self._records = Counter()
        self._ended = set()
        self._news = Condition()

    def total(self, query: StreamingQuery) -> int:
        """Wait for the query's termination event and return the input row count for its run."""
        with self._news:
            if not self._news.wait_for(
                lambda: query.runId in self._ended, _EVENT_TIMEOUT_S
            ):
                raise TimeoutError(f"the end of {query.name} was never reported")
        return self._records[query.runId]

    def onQueryStarted(self, event) -> None:
        self._records[str(event.runId)] = 0

    def onQueryProgress(self, event) -> None:
        self._records[str(event.progress.runId)] += event.progress.numInputRows

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()


def _run_jobs_on_slice(
    spark: SparkSession,
    deliveries: Mapping[str, Delivery],
    settings: StreamSettings,
    arriving: int | None,
    batches: int,
    **options,
) -> list[RunningJob]:
    """Deliver slice `arriving`, if given, and run the jobs concurrently until all input is consumed."""
    launched_jobs = []
    for job, delivery in deliveries.items():
        num_files = 0 if arriving is None else delivery.deliver(arriving)
        rate_limited_settings = replace(settings, intake_cap=-(-num_files // batches))
        launched_jobs.append(
            launch(spark, job, delivery.source, rate_limited_settings, **options)
        )
    for job in launched_jobs:
        job.runner.wait()
    return launched_jobs
