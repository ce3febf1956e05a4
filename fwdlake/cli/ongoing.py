"""Commands for streaming data from a running campaign and for building and querying its archive."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, date, datetime

from fwdlake.cli.options import command, flag, option, required, show
from fwdlake.errors import InvalidInputError
from fwdlake.jobs import gather as gathering
from fwdlake.locations import Location
from fwdlake.plans.catalog import get_all_queries
from fwdlake.sinks.outputs import publish_parquet
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources import lines
from fwdlake.sources.archive import Archive
from fwdlake.sources.captures import CaptureFolder
from fwdlake.sources.inventory import read_subnets, read_vm_listing
from fwdlake.sources.legacy import read_legacy_captures
from fwdlake.streaming.connection_state import ConnectionState
from fwdlake.streaming.ingest import DecisionIngest
from fwdlake.streaming.link_discovery import LinkDiscovery
from fwdlake.streaming.reply_windows import ReplyWindows
from fwdlake.streaming.switch_counts import SwitchCounts

_JOBS_WITH_DIRECTIVES = {
    "decisions": DecisionIngest,
    "replies": ReplyWindows,
    "switches": SwitchCounts,
}
_OTHER_JOBS = {"links": LinkDiscovery, "connections": ConnectionState}
_ARCHIVE_OPTION = required("--archive", "folder of the campaign archive")


@command(
    option(
        "subject",
        choices=[*_JOBS_WITH_DIRECTIVES, *_OTHER_JOBS],
        help="what to keep track of",
    ),
    option("table", help="table to keep up to date"),
    required(
        "--folder",
        "folder in which capture files arrive, or event logs for connections",
    ),
    option("--directives", help="directive table, for decisions, replies and switches"),
    option(
        "--every", help='keep running with a batch at this interval, such as "1 minute"'
    ),
)
def follow(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update a table from the files that have arrived since the last run."""
    if args.subject in _OTHER_JOBS:
        job = _OTHER_JOBS[args.subject](warehouse, args.table)
    elif args.directives:
        job = _JOBS_WITH_DIRECTIVES[args.subject](
            warehouse, args.table, warehouse.read(args.directives)
        )
    else:
        raise InvalidInputError(f"following {args.subject} needs --directives")
    if isinstance(job, ConnectionState):
        stream = lines.stream_event_lines(warehouse.spark, args.folder)
    else:
        stream = CaptureFolder(warehouse.spark, args.folder).stream()
    job.start(stream, args.every).awaitTermination()


@command(
    _ARCHIVE_OPTION,
    option(
        "--captures", nargs="+", help="folders of capture files, with different names"
    ),
    option("--directives", help="directive table"),
    option(
        "--directive-file",
        nargs=2,
        metavar=("PATH", "FIRST_ID"),
        help="a directive file that is not loaded yet",
    ),
    option("--id-lists", nargs="+", help="files with one directive id per line"),
    option(
        "--inventory",
        nargs=3,
        metavar=("VMS", "SUBNETS", "LOOKUPS"),
        help="today's listings and lookup folder",
    ),
    option("--legacy", help="folder of older-format capture files"),
    option("--events", help="folder of event logs"),
    option(
        "--dump",
        nargs=2,
        metavar=("DATE", "PATH"),
        help="a routing-table dump and its day",
    ),
    option(
        "--snapshots",
        nargs="+",
        default=(),
        help="folders of VM snapshots named like 20250310T120000Z",
    ),
    option(
        "--dumps",
        nargs="+",
        default=(),
        help="folders of routing-table dumps named like 2025-03-10.txt",
    ),
    flag(
        "--append", "add new snapshots and dumps to those that the archive already has"
    ),
)
def gather(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest raw inputs into an archive for the predefined queries."""
    if (args.inventory and args.snapshots) or (args.dump and args.dumps):
        raise InvalidInputError(
            "snapshots and dumps are given either singly or as folders, not both ways"
        )
    spark = warehouse.spark
    archive = Archive(warehouse.spark, args.archive)
    tables = gathering.build_history_tables(archive, args.snapshots, args.dumps)
    if args.captures:
        tables.update(
            gathering.build_capture_tables(
                [CaptureFolder(spark, folder) for folder in args.captures]
            )
        )
    if args.directives:
        tables["directives"] = warehouse.read(args.directives)
    if args.directive_file:
        path, first_id = args.directive_file
        tables["directive_lines"] = lines.read_directive_lines(
            spark, path, int(first_id)
        )
    if args.id_lists:
        tables["id_list_lines"] = lines.read_id_list_lines(spark, args.id_lists)
    if args.inventory:
        vms, subnets, lookups = args.inventory
        tables["vm_listings"] = read_vm_listing(spark, vms, datetime.now(UTC), lookups)
        tables["subnets"] = read_subnets(spark, subnets)
    if args.legacy:
        tables["legacy_captures"] = read_legacy_captures(spark, args.legacy)
    if args.events:
        tables["event_lines"] = lines.read_event_lines(spark, args.events)
    if args.dump:
        tables["rib_lines"] = lines.read_rib_lines(
            spark, args.dump[1], date.fromisoformat(args.dump[0])
        )
    print(gathering.gather(archive, tables, args.append))


@command()
def list_queries(warehouse: Warehouse, args: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name}: {query_fn.__doc__}")


@command(
    option("name", choices=get_all_queries(), metavar="name", help="see list-queries"),
    _ARCHIVE_OPTION,
    option(
        "--output",
        help="write the result as Parquet into this new folder instead of showing its start",
    ),
)
def query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined query on an archive."""
    result = get_all_queries()[args.name](warehouse.spark, args.archive)
    if args.output:
        publish_parquet(result, Location(warehouse.spark, args.output))
    else:
        show(result)
