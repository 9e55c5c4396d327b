"""CLI commands for inspecting topics and consumer groups."""

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickwork.cli.shared import (
    CommandRegistry,
    add_commit_options,
    broker,
    commits,
    records,
)
from wickwork.operators import topics
from wickwork.sources.tables import TOPICS, union_all


def add_commands(commands: CommandRegistry) -> None:
    """Register the `peek`, `offsets` and `lag` commands."""
    add_argument = commands.add_with_source("peek", _cmd_peek).add_argument
    add_argument("topic", choices=TOPICS)
    add_argument("rows", type=int, nargs="?", default=10)

    offsets_parser = commands.add_with_source("offsets", _cmd_offsets)
    lag_parser = commands.add_with_source("lag", _cmd_lag)
    lag_parser.add_argument("group", nargs="?", help="by default, every group")
    add_commit_options(lag_parser)
    for parser in (offsets_parser, lag_parser):
        parser.add_argument("--topics", nargs="+", choices=TOPICS, default=TOPICS)
        parser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )


def _cmd_peek(args: Namespace) -> None:
    """Print the first messages of a topic."""
    first_messages = topics.peek(records(args, args.topic), args.rows)
    first_messages.orderBy("peek_no").show(args.rows, truncate=False)


def _cmd_offsets(args: Namespace) -> None:
    """Print the offsets and size of every partition."""
    stats = topics.partition_stats(records(args, *args.topics))
    stats.orderBy(*topics.PARTITION).show(args.rows, truncate=False)


def _cmd_lag(args: Namespace) -> None:
    """Print consumer group lag per partition."""
    selected_commits = commits(args).filter(
        ~col("topic").isin(set(TOPICS) - set(args.topics))
    )
    if args.group:
        selected_commits = selected_commits.filter(col("group_name") == args.group)
    lag = topics.consumer_lag(
        selected_commits,
        union_all(
            _read_topic_tail(args, topic, selected_commits) for topic in args.topics
        ),
    )
    lag.orderBy("group_name", *topics.PARTITION).show(args.rows, truncate=False)


def _read_topic_tail(
    args: Namespace, topic: str, selected_commits: DataFrame
) -> DataFrame:
    """Read a topic's records. Kafka reads start at each partition's lowest committed offset."""
    if not args.brokers:
        return records(args, topic)
    latest_commits = topics.last_commits(
        selected_commits.filter(col("topic") == topic)
    ).fillna(0, ["committed_offset"])
    starting_offsets = dict(
        latest_commits.groupBy("partition_id").min("committed_offset").collect()
    )
    if not starting_offsets:
        return records(args, topic).limit(0)
    return broker(args).read_from(
        selected_commits.sparkSession, topic, starting_offsets
    )
