"""Commands for legacy captures, the event log and routing-table dumps."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from fwdlake.analysis import dumps
from fwdlake.cli import options
from fwdlake.cli.options import (
    command,
    build_directive_filter,
    flag,
    option,
    required,
    show,
)
from fwdlake.errors import ConsistencyError
from fwdlake.functions.sampling import NESTED_PERCENTS, NESTED_SEED
from fwdlake.jobs import events, legacy, prefixes
from fwdlake.jobs.migrate import CampaignTables, migrate
from fwdlake.operators.lineage import materialize
from fwdlake.sinks.reports import report
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.legacy import read_legacy_captures
from fwdlake.sources.lines import read_dump_lines, read_event_lines, read_rib_lines

_JSONL_OPTION = option(
    "--jsonl", help="also write the rows as JSON Lines into this new folder"
)
_DUMP_OPTIONS = (
    required("--dump", "routing-table dump as text"),
    required("--date", "day of the dump", type=date.fromisoformat),
)


@command(options.LEGACY_FOLDER, options.OUTPUT, *options.DIRECTIVE_FILTER)
def export_legacy(warehouse: Warehouse, args: Namespace) -> None:
    """Convert legacy captures into compact Parquet."""
    directive_filter = build_directive_filter(warehouse.spark, args)
    legacy.export_lite(
        read_legacy_captures(warehouse.spark, args.folder),
        args.output,
        directive_filter,
    )


@command(
    options.LEGACY_FOLDER,
    options.OUTPUT,
    option(
        "--percents",
        type=int,
        nargs="+",
        default=NESTED_PERCENTS,
        help="sizes of the samples",
    ),
    option("--seed", type=int, default=NESTED_SEED, help="seed of the samples"),
)
def export_legacy_samples(warehouse: Warehouse, args: Namespace) -> None:
    """Export nested samples of the directives in legacy captures."""
    legacy.export_samples(
        read_legacy_captures(warehouse.spark, args.folder),
        args.output,
        args.percents,
        args.seed,
    )


@command(options.NEW_TABLE, required("--export", "compact Parquet export"))
def import_legacy(warehouse: Warehouse, args: Namespace) -> None:
    """Load a compact export into a table."""
    legacy.import_lite(warehouse, args.export, args.table)


@command(options.NEW_TABLE, options.LEGACY_FOLDER, options.EVENT_FOLDER)
def compute_legacy_decisions(warehouse: Warehouse, args: Namespace) -> None:
    """Build the legacy forwarding-decision table."""
    captures = read_legacy_captures(warehouse.spark, args.folder)
    legacy.build_decisions(
        warehouse, captures, read_event_lines(warehouse.spark, args.events), args.table
    )


@command(
    options.NEW_TABLE,
    options.LEGACY_FOLDER,
    options.EVENT_FOLDER,
    flag("--slim", "keep addresses and TTL only"),
)
def expand_legacy(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild full observations from legacy captures and the event log."""
    load = legacy.load_slim if args.slim else legacy.load_full
    captures = read_legacy_captures(warehouse.spark, args.folder)
    load(
        warehouse, captures, read_event_lines(warehouse.spark, args.events), args.table
    )


@command(
    *(
        option(name, help=f"new table of {name}")
        for name in ("directives", "observations", "decisions")
    ),
    options.LEGACY_FOLDER,
    options.EVENT_FOLDER,
)
def migrate_legacy(warehouse: Warehouse, args: Namespace) -> None:
    """Migrate a legacy campaign to the current directive, observation and decision tables."""
    inputs = read_legacy_captures(warehouse.spark, args.folder), read_event_lines(
        warehouse.spark, args.events
    )
    counts = migrate(
        warehouse,
        *inputs,
        CampaignTables(args.directives, args.observations, args.decisions),
    )
    show(
        counts.selectExpr(
            "count(agent_id) AS directives",
            "sum(observations) AS seen",
            "sum(fdh_rows) AS decided",
        )
    )


@command(options.NEW_TABLE, options.EVENT_FOLDER, _JSONL_OPTION)
def load_event_directives(warehouse: Warehouse, args: Namespace) -> None:
    """Recover the directives from the event log."""
    events.load_directives(
        warehouse,
        read_event_lines(warehouse.spark, args.events),
        args.table,
        args.jsonl,
    )


@command(options.NEW_TABLE, options.EVENT_FOLDER, _JSONL_OPTION)
def load_statuses(warehouse: Warehouse, args: Namespace) -> None:
    """Load the controller's status events as a time series."""
    events.load_statuses(
        warehouse,
        read_event_lines(warehouse.spark, args.events),
        args.table,
        args.jsonl,
    )


@command(options.NEW_TABLE, options.EVENT_FOLDER)
def load_connections(warehouse: Warehouse, args: Namespace) -> None:
    """Load each agent's history of addresses from the event log."""
    events.load_connections(
        warehouse, read_event_lines(warehouse.spark, args.events), args.table
    )


@command(option("name", help="name with which the two tables begin"), *_DUMP_OPTIONS)
def load_prefixes(warehouse: Warehouse, args: Namespace) -> None:
    """Resolve each prefix's origin AS by vote and load one table per address family."""
    show(
        prefixes.load_dump_file(warehouse, args.dump, args.date, args.name)
        .groupBy("ip_version")
        .count()
    )


@command(option("table", help="table of current origins"), *_DUMP_OPTIONS)
def update_prefixes(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a newer dump into the table of current prefix origins."""
    origins = prefixes.CurrentOrigins(warehouse, args.table)
    origins.apply(read_rib_lines(warehouse.spark, args.dump, args.date))
    show(
        origins.read_changes()
        .groupBy("dump_date", "kind")
        .count()
        .orderBy("dump_date", ascending=False)
    )


@command(
    required("--stored", "dump taken from storage"),
    required("--http", "dump taken over HTTP"),
)
def compare_dumps(warehouse: Warehouse, args: Namespace) -> None:
    """Compare two dumps of the same observations line by line."""
    lines = read_dump_lines(warehouse.spark, args.stored, args.http)
    comparison = materialize(dumps.compare(lines))
    show(comparison)
    report("first_mismatches", dumps.first_mismatches(lines, comparison))
    if problem := comparison.dropna(subset=["first_problem_line"]).first():
        raise ConsistencyError(f"{problem.status} at line {problem.first_problem_line}")
