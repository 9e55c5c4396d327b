"""Start streaming jobs by name, resume them, or restart them from a clean state."""

import logging
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from wickwork.sinks import folders
from wickwork.sources import Source
from wickwork.streaming import candles, health, ingest, market, warehouse
from wickwork.streaming.runner import JobRunner, ResultReader, StreamSettings

logger = logging.getLogger(__name__)

Job = Callable[..., ResultReader]

JOBS: dict[str, Job] = {
    "depth": ingest.depth_top,
    "preprocess": candles.live_candles,
    "kline": ingest.exchange_klines,
    "closed_klines": ingest.closed_klines,
    "collect": ingest.collect,
    "trades": ingest.trade_table,
    "levels": ingest.level_table,
    "dedup": ingest.distinct_trades,
    "fanout": ingest.feed_fanout,
    "rollup": candles.candle_rollup,
    "warehouse": warehouse.warehouse,
    "collect_candles": warehouse.collected_candles,
    "final_candles": candles.final_candles,
    "sliding_moves": candles.sliding_moves,
    "reconcile": candles.reconcile_alerts,
    "whales": market.whale_alerts,
    "market_state": market.market_state,
    "book": market.book_levels,
    "cascades": market.liquidation_cascades,
    "liquidation_trades": market.liquidation_trades,
    "rates": health.message_rates,
    "outages": health.feed_outages,
}
ALIASES = {"stream_preprocess": "preprocess"}
DEFAULT_JOB = "depth"


class RunningJob(NamedTuple):
    """Handle to a started job: its runner, used to await or stop it, and its result reader."""

    name: str
    runner: JobRunner
    result: ResultReader


def job_name(requested: str | None) -> str:
    """Resolve a job name or alias, falling back to `DEFAULT_JOB` if it is missing or unknown."""
    name = ALIASES.get(requested, requested)
    if name in JOBS:
        return name
    if name:
        logger.warning("there is no job %r; starting %r", requested, DEFAULT_JOB)
    return DEFAULT_JOB


def launch(
    spark: SparkSession,
    requested: str | None,
    source: Source,
    settings: StreamSettings,
    clean: bool = False,
    **options,
) -> RunningJob:
    """Start or resume a job in `<job>/run=<n>` under the output and progress directories.

    A `clean` start, required after topics are recreated, begins a new run: earlier checkpoints and
    output are ignored but not deleted. `options` are passed to the job. The job records its offsets
    with its own name as the consumer group, unless `settings.group` is set.
    """
    name = job_name(requested)
    run_ids = folders.list_partition_numbers(
        spark, f"{settings.progress}/{name}", "run"
    )
    run_dir = f"{name}/run={run_ids[-1] + clean if run_ids else 0}"
    job_settings = replace(
        settings,
        output=settings.output and f"{settings.output}/{run_dir}",
        progress=f"{settings.progress}/{run_dir}",
        group=settings.group or name,
    )
    runner = JobRunner(spark, source, job_settings)
    return RunningJob(name, runner, JOBS[name](runner, **options))
