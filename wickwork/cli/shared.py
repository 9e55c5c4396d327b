"""Shared CLI helpers for registering commands and resolving source options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.session import create_session
from wickwork.sources import Source
from wickwork.sources.archive import ArchiveSource
from wickwork.sources.files import FileSource
from wickwork.sources.kafka import Broker
from wickwork.sources.tables import read_table, union_all
from wickwork.streaming.positions import read_recorded_commits


class CommandRegistry:
    """Registers subcommands on a parser, using each handler's docstring as its help text."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="command")

    def add(self, name: str, run: Callable[[Namespace], None]) -> ArgumentParser:
        """Register a subcommand and return its parser."""
        parser = self._parsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        parser.set_defaults(run=run, brokers=None)
        return parser

    def add_with_source(
        self, name: str, run: Callable[[Namespace], None]
    ) -> ArgumentParser:
        """Register a subcommand with the source options for reading topics."""
        parser = self.add(name, run)
        add_argument = parser.add_argument_group("source").add_argument
        add_argument("--data", help="a folder of tables, such as trade_topic.parquet")
        add_argument("--brokers", help="Kafka bootstrap servers")
        add_argument(
            "--topic-prefix", default="", help="what precedes 'trade' on the broker"
        )
        add_argument(
            "--broker-option", action="append", default=[], metavar="KEY=VALUE"
        )
        add_argument("--archive", help="a folder that the archive command has filled")
        add_argument(
            "--first-day",
            type=date.fromisoformat,
            help="the first archived day to read",
        )
        add_argument(
            "--last-day", type=date.fromisoformat, help="the last archived day to read"
        )
        return parser


def add_commit_options(parser: ArgumentParser) -> None:
    """Add the options that specify where to read consumer group offset commits."""
    parser.add_argument(
        "--commits", help="a folder with group_commits.parquet, if not the source"
    )
    parser.add_argument(
        "--progress", help="streaming jobs' progress folder, for their own commits"
    )


def session(args: Namespace) -> SparkSession:
    """Return the SparkSession, with the Kafka connector if `--brokers` is set."""
    return create_session(with_kafka=bool(args.brokers))


def parse_key_values(options: list[str]) -> dict[str, str]:
    """Parse KEY=VALUE options into a dict."""
    return dict(option.split("=", 1) for option in options)


def broker(args: Namespace) -> Broker | None:
    """Return the configured Kafka broker, or None if `--brokers` is not set."""
    options = parse_key_values(args.broker_option)
    return Broker(args.brokers, args.topic_prefix, options) if args.brokers else None


def source(args: Namespace) -> Source:
    """Return the configured source. Exactly one must be specified."""
    if sum(map(bool, (args.archive, args.brokers, args.data))) != 1:
        raise SystemExit("name one source: --archive, --brokers or --data")
    if args.archive:
        return ArchiveSource(args.archive, args.first_day, args.last_day)
    if args.first_day or args.last_day:
        raise SystemExit("--first-day and --last-day need an --archive")
    return broker(args) or FileSource(args.data)


def records(args: Namespace, *topics: str) -> DataFrame:
    """Read all records of the given topics from the configured source."""
    record_source = source(args)
    return union_all(record_source.read(session(args), topic) for topic in topics)


def commits(args: Namespace) -> DataFrame:
    """Read offset commits from `--progress` or `--commits`, falling back to the source."""
    if args.progress:
        return read_recorded_commits(session(args), args.progress)
    if commits_dir := args.commits or args.data:
        return read_table(session(args), commits_dir, "group_commits")
    if args.brokers:
        return broker(args).read_commits(session(args))
    raise SystemExit("an archive holds no commits; name their folder with --commits")
