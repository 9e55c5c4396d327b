"""CLI commands for running batch table maintenance jobs and reading their output."""

from argparse import Namespace

from pyspark.sql import DataFrame

from wickwork.cli.shared import (
    CommandRegistry,
    add_commit_options,
    commits,
    records,
    session,
)
from wickwork.functions.clock import INTERVALS
from wickwork.jobs.archive import Archive
from wickwork.jobs.catch_up import CANDLE_GROUP, catch_up
from wickwork.jobs.quarantine import validate_topics
from wickwork.jobs.repair import repair_candles
from wickwork.jobs.warehouse import backfill, compact_history
from wickwork.sinks.tables import compact_output, read_output
from wickwork.sources.tables import TOPICS, read_table

_MAX_SUMMARY_ROWS = 100


def add_commands(commands: CommandRegistry) -> None:
    """Register the batch job commands, plus `show` and `compact`."""
    archive_parser = commands.add_with_source("archive", _cmd_archive)
    validate_parser = commands.add_with_source("validate", _cmd_validate)
    for job_parser in (archive_parser, validate_parser):
        job_parser.add_argument("--topics", nargs="+", choices=TOPICS, default=TOPICS)
    backfill_parser = commands.add_with_source("backfill", _cmd_backfill)
    backfill_parser.add_argument(
        "--intervals", nargs="+", choices=INTERVALS, default=INTERVALS
    )
    catch_up_parser = commands.add_with_source("catch-up", _cmd_catch_up)
    catch_up_parser.add_argument(
        "--group", default=CANDLE_GROUP, help="whose commits to start from"
    )
    add_commit_options(catch_up_parser)
    repair_parser = commands.add_with_source("repair", _cmd_repair)
    history_parser = commands.add("compact-history", _cmd_compact_history)
    history_parser.add_argument(
        "--data", required=True, help="the folder with candle_history.parquet"
    )
    for job_parser in (
        archive_parser,
        validate_parser,
        backfill_parser,
        catch_up_parser,
        repair_parser,
        history_parser,
    ):
        job_parser.add_argument(
            "--output", required=True, help="the job's folder, the same in every run"
        )

    show_parser = commands.add("show", _cmd_show)
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    show_parser.add_argument(
        "--export", help="a new folder for all current rows, as plain Parquet"
    )
    for table_parser in (show_parser, commands.add("compact", _cmd_compact)):
        table_parser.add_argument("table", help="the table's folder")


def _cmd_archive(args: Namespace) -> None:
    """Append records that are not yet in the archive."""
    archive = Archive(session(args), args.output)
    archive.add(records(args, *args.topics))
    _print_summary(archive.manifest().filter("added_by_last_run > 0"))


def _cmd_validate(args: Namespace) -> None:
    """Validate topic records and quarantine the invalid ones."""
    records_by_topic = {topic: records(args, topic) for topic in args.topics}
    _print_summary(validate_topics(records_by_topic, args.output).counts)


def _cmd_backfill(args: Namespace) -> None:
    """Backfill candles for each interval from stored trades."""
    candles = backfill(records(args, "trade"), args.output, args.intervals)
    _print_summary(candles.groupBy("interval_name").count())


def _cmd_catch_up(args: Namespace) -> None:
    """Rebuild the minute candles affected by unconsumed trades."""
    candles = catch_up(records(args, "trade"), commits(args), args.output, args.group)
    print(f"{candles.count()} candles rebuilt")


def _cmd_repair(args: Namespace) -> None:
    """Upsert minute candles and correct them using the exchange's candles."""
    candles = repair_candles(
        records(args, "trade"), records(args, "kline"), args.output
    )
    _print_summary(candles.groupBy("outcome").count())


def _cmd_compact_history(args: Namespace) -> None:
    """Deduplicate the candle history, keeping the latest version of each candle."""
    candles = compact_history(
        read_table(session(args), args.data, "candle_history"), args.output
    )
    _print_summary(candles.groupBy("is_sound").count())


def _cmd_show(args: Namespace) -> None:
    """Print or export the current rows of a job's output table."""
    df = read_output(session(args), args.table)
    if args.export:
        df.write.parquet(args.export)
    else:
        df.show(args.rows, truncate=False)


def _cmd_compact(args: Namespace) -> None:
    """Compact a table and print its obsolete directories. Stop the table's job first."""
    for obsolete_dir in compact_output(session(args), args.table):
        print(obsolete_dir)


def _print_summary(summary: DataFrame) -> None:
    summary.orderBy(summary.columns).show(_MAX_SUMMARY_ROWS, truncate=False)
