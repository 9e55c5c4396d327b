"""Commands that list and run the built-in queries."""

from argparse import Namespace
from datetime import datetime, timezone
from inspect import signature

from wickwork.cli.shared import CommandRegistry, session
from wickwork.plans.catalog import get_all_queries
from wickwork.streaming.launcher import JOBS


def add_commands(commands: CommandRegistry) -> None:
    """Register the `list` and `query` subcommands."""
    commands.add("list", _cmd_list)

    add_argument = commands.add("query", _cmd_query).add_argument
    add_argument("name", choices=get_all_queries(), metavar="name")
    add_argument("--data", required=True, help="the folder of tables")
    add_argument(
        "--output", help="a new folder for the whole result; else rows are printed"
    )
    add_argument("--rows", type=int, default=20, help="how many rows to print")
    add_argument(
        "--training-end",
        type=_parse_utc_time,
        help="forecasts: the UTC time at which training ends",
    )


def _cmd_list(args: Namespace) -> None:
    """List the available streaming jobs and queries."""
    for title, entries in (("Streaming jobs", JOBS), ("Queries", get_all_queries())):
        print(f"{title}:")
        for name, function in entries.items():
            print(f"  {name:<29}{function.__doc__.splitlines()[0]}")


def _cmd_query(args: Namespace) -> None:
    """Run a query over stored tables."""
    query = get_all_queries()[args.name]
    options = {"training_end": args.training_end} if args.training_end else {}
    if not options.keys() <= signature(query).parameters.keys():
        raise SystemExit(f"{args.name} has no training period")
    result = query(session(args), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
