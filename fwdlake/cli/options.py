"""Helpers for declaring CLI commands, and their shared options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake.jobs.captures import require_usable_ids
from fwdlake.model.selection import DirectiveChoice
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.lines import read_id_list_lines

Option = Callable[[ArgumentParser], object]
Action = Callable[[Warehouse, Namespace], None]

_MAX_DISPLAY_ROWS = 100


@dataclass(frozen=True)
class Command:
    name: str
    summary: str
    options: tuple[Option, ...]
    action: Action


def option(*names: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


def required(name: str, help_text: str, **kwargs: object) -> Option:
    return option(name, required=True, help=help_text, **kwargs)


def flag(name: str, help_text: str) -> Option:
    return option(name, action="store_true", help=help_text)


def command(*options: Option) -> Callable[[Action], Command]:
    """Wrap a function as a CLI command, using its name as the command name and its docstring as the help text."""
    return lambda action: Command(
        action.__name__.replace("_", "-"), action.__doc__, options, action
    )


def id_list(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


NEW_TABLE = option("table", help="name of the table to create")
CAPTURE_FOLDER = required("--folder", "folder of fies2a-*.parquet files")
LEGACY_FOLDER = required(
    "--folder", "folder of older captures, exported as fies-<time>.parquet"
)
EVENT_FOLDER = required("--events", "folder of events-*.jsonl files")
OUTPUT = required("--output", "folder to create")
DRY_RUN = flag("--dry-run", "check and count, but write nothing")
KEEP_FAILED = flag(
    "--keep-failed",
    "if the load fails, keep the new table with what was written, for inspection",
)
INPUT_TABLES = (
    required("--observations", "observation table"),
    required("--directives", "directive table"),
)
DIRECTIVE_FILE = (
    required("--file", "JSON Lines file of directives, plain or gzip"),
    option("--first-id", type=int, default=0, help="id of the file's first directive"),
)
DIRECTIVE_FILTER = (
    option("--ids", type=id_list, help="only these directives, separated by commas"),
    option(
        "--ids-file",
        help="only the directives in this file, one id per line; adds to --ids",
    ),
    option(
        "--percent",
        type=float,
        help="only a repeatable sample of this share of the directives",
    ),
    option("--seed", type=int, default=0, help="seed of the sample"),
)


def build_directive_filter(spark: SparkSession, args: Namespace) -> DirectiveChoice:
    ids = args.ids
    if args.ids_file:
        lines = read_id_list_lines(spark, [args.ids_file])
        ids = require_usable_ids(lines).union(
            spark.range(1).select(F.explode(F.lit(ids or []).cast("array<bigint>")))
        )
    return DirectiveChoice(ids, args.percent, args.seed)


def show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
