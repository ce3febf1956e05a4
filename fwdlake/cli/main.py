"""Parsing the command line and running one command."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import fwdlake
from fwdlake.cli import current, older, ongoing
from fwdlake.cli.options import Command
from fwdlake.errors import JobError
from fwdlake.session import open_session
from fwdlake.sinks.warehouse import Warehouse

log = logging.getLogger("fwdlake")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fwdlake", description=fwdlake.__doc__)
    parser.add_argument("--version", action="version", version=fwdlake.__version__)
    parser.add_argument(
        "--warehouse",
        default="warehouse",
        help="folder of the tables (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (current, older, ongoing):
        for command in (
            member for member in vars(module).values() if isinstance(member, Command)
        ):
            subparser = subparsers.add_parser(
                command.name, help=command.summary, description=command.summary
            )
            subparser.set_defaults(action=command.action)
            for add_option in command.options:
                add_option(subparser)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 if it was refused or failed a check."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(
            Warehouse(
                SparkSession.getActiveSession() or open_session(), args.warehouse
            ),
            args,
        )
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
