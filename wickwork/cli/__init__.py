"""Run streaming jobs and queries, inspect topics, and maintain tables."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from wickwork.cli import queries, streams, tables, topics
from wickwork.cli.shared import CommandRegistry


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run a subcommand. Cluster configuration comes from `spark-submit`."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickwork").setLevel(logging.INFO)
    parser = ArgumentParser(prog="wickwork", description=__doc__)
    commands = CommandRegistry(parser)
    for module in (queries, streams, topics, tables):
        module.add_commands(commands)
    args = parser.parse_args(argv)
    args.run(args)
