"""CLI command for launching streaming jobs."""

from argparse import Namespace
from datetime import timedelta

from wickwork.cli.shared import (
    CommandRegistry,
    broker,
    parse_key_values,
    session,
    source,
)
from wickwork.operators.history import valid_candles
from wickwork.operators.whales import WHALE_NOTIONAL, thresholds_from_history
from wickwork.sinks.jdbc import JdbcTable
from wickwork.sinks.versions import FileTable
from wickwork.sources.files import FileSource
from wickwork.sources.history import read_history
from wickwork.streaming.launcher import DEFAULT_JOB, JOBS, job_name, launch
from wickwork.streaming.runner import StreamSettings


def add_commands(commands: CommandRegistry) -> None:
    """Register the `stream` command."""
    add_argument = commands.add_with_source("stream", _cmd_stream).add_argument
    add_argument(
        "job", nargs="?", default=DEFAULT_JOB, help="one of: " + ", ".join(JOBS)
    )
    add_argument("--progress", required=True, help="the folder for offsets and state")
    add_argument(
        "--output", help="the folder for the job's tables; else batches are printed"
    )
    add_argument(
        "--start", choices=("earliest", "latest"), help="where a first start begins"
    )
    add_argument("--trigger", help="the time between batches, such as '1 minute'")
    add_argument(
        "--intake-cap", type=int, help="the most offsets or files per batch and topic"
    )
    add_argument(
        "--until-drained",
        action="store_true",
        help="stop once the present input is read",
    )
    add_argument(
        "--max-lateness",
        type=_parse_seconds,
        metavar="SECONDS",
        help="let state expire",
    )
    add_argument(
        "--clean", action="store_true", help="use no earlier progress or output"
    )
    add_argument(
        "--threshold",
        type=float,
        default=WHALE_NOTIONAL,
        help="whales: the least alerted value",
    )
    add_argument(
        "--history", help="warehouse, whales: the folder with candle_history.parquet"
    )
    add_argument(
        "--jdbc",
        nargs=2,
        metavar=("URL", "TABLE"),
        help="warehouse: also insert candles here",
    )
    add_argument(
        "--jdbc-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for --jdbc",
    )
    add_argument(
        "--versions", metavar="FOLDER", help="warehouse: files in the place of --jdbc"
    )
    add_argument(
        "--report", action="store_true", help="warehouse: also keep the daily report"
    )


def _cmd_stream(args: Namespace) -> None:
    """Start or resume a streaming job."""
    settings = StreamSettings(
        output=args.output,
        progress=args.progress,
        start=args.start,
        trigger=args.trigger,
        intake_cap=args.intake_cap,
        until_drained=args.until_drained,
        max_lateness=args.max_lateness,
    )
    name = job_name(args.job)
    # The collect job reads frames from --data; if --brokers is also set, Kafka is the sink.
    input_source = (
        FileSource(args.data) if name == "collect" and args.data else source(args)
    )
    job = launch(
        session(args),
        name,
        input_source,
        settings,
        args.clean,
        **_job_options(name, args)
    )
    job.runner.wait()


def _job_options(name: str, args: Namespace) -> dict:
    history = read_history(session(args), args.history) if args.history else None
    if name == "collect":
        return {"broker": broker(args)}
    if name == "warehouse":
        jdbc_table = args.jdbc and JdbcTable(
            *args.jdbc, parse_key_values(args.jdbc_option)
        )
        file_table = args.versions and FileTable(args.versions)
        return {
            "history": history,
            "database": jdbc_table or file_table,
            "report": args.report,
        }
    if name == "whales":
        historical_thresholds = (
            None if history is None else thresholds_from_history(valid_candles(history))
        )
        return {"threshold": args.threshold, "own_thresholds": historical_thresholds}
    return {}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
