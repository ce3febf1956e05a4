"""Commands for current-format captures, directives and the agent inventory."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, datetime

from fwdlake import schemas
from fwdlake.analysis.captures import reconcile_source_counts
from fwdlake.analysis.fleet import fleet_report
from fwdlake.analysis.probing import count_directives_per_agent
from fwdlake.analysis.sketches import summarize_decisions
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
from fwdlake.jobs import agents, captures, cover, decisions, directives, merge, verify
from fwdlake.jobs.campaign import Campaign
from fwdlake.locations import Location
from fwdlake.model import inventory
from fwdlake.model.selection import Selection
from fwdlake.session import create_empty_df
from fwdlake.sinks.outputs import publish_parquet
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.captures import CaptureFolder
from fwdlake.sources.inventory import read_subnets, read_vm_listing
from fwdlake.sources.lines import read_directive_lines, read_file_lines


@command(
    options.NEW_TABLE,
    options.CAPTURE_FOLDER,
    *options.DIRECTIVE_FILTER,
    option(
        "--start",
        type=datetime.fromisoformat,
        help="only rows captured at or after this RFC 3339 time",
    ),
    option(
        "--end", type=datetime.fromisoformat, help="only rows captured before this time"
    ),
    option("--offset", type=int, default=0, help="skip this many matching rows"),
    option("--limit", type=int, help="load at most this many rows"),
    options.KEEP_FAILED,
    options.DRY_RUN,
    option(
        "--plan",
        help="with --dry-run, write what each file would give as Parquet into this new folder",
    ),
)
def load_captures(warehouse: Warehouse, args: Namespace) -> None:
    """Load a folder of capture files into an observation table."""
    selection = Selection(
        build_directive_filter(warehouse.spark, args),
        args.start,
        args.end,
        args.offset,
        args.limit,
    )
    if args.dry_run:
        source = CaptureFolder(warehouse.spark, args.folder)
        captures.require_loadable(source)
        plan = captures.plan_load(source, selection).orderBy("file_path")
        if args.plan:
            publish_parquet(plan, Location(warehouse.spark, args.plan))
        show(plan)
        show(captures.summarize_load_plan(source, plan))
    else:
        captures.load_folder(
            warehouse, args.folder, args.table, selection, args.keep_failed
        )
        show(captures.summarize_observations(warehouse.read(args.table)))


@command(
    options.CAPTURE_FOLDER,
    options.OUTPUT,
    flag("--overwrite", "set an existing output aside"),
    option(
        "--row-group-rows",
        type=int,
        default=merge.ROW_GROUP_ROWS,
        help="rows per Parquet row group",
    ),
    flag("--verify", "read the output back and check each segment's count and order"),
    options.DRY_RUN,
)
def merge_captures(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a folder of capture files into one ordered Parquet output."""
    plan = merge.merge_folder(
        warehouse.spark,
        args.folder,
        args.output,
        args.overwrite,
        args.dry_run,
        args.row_group_rows,
    )
    print(*plan.descriptions.values())
    if args.verify and not args.dry_run:
        outputs = dict.fromkeys(
            plan.descriptions, Location(warehouse.spark, args.output)
        )
        result = verify.summarize_folder_checks(
            verify.check_segments(plan, outputs)
        ).first()
        if result is None or not result.ok:
            raise ConsistencyError(
                "; ".join(result.problems)
                if result
                else f"{args.output} cannot be verified"
            )


@command(
    options.NEW_TABLE, *options.DIRECTIVE_FILE, options.KEEP_FAILED, options.DRY_RUN
)
def load_directives(warehouse: Warehouse, args: Namespace) -> None:
    """Load a directive file, assigning IDs by line position."""
    if args.dry_run:
        directives_df, _ = directives.read_valid_file(
            warehouse.spark, args.file, args.first_id
        )
    else:
        directives.load_file(
            warehouse, args.file, args.table, args.first_id, args.keep_failed
        )
        directives_df = warehouse.read(args.table)
    show(count_directives_per_agent(directives_df).orderBy("scope", "agent_id"))


@command(options.NEW_TABLE, required("--file", "exported directive file"))
def load_exported_directives(warehouse: Warehouse, args: Namespace) -> None:
    """Load a directive file with line numbers as IDs, preserving source IDs in a separate column."""
    directives.load_with_source_ids(
        warehouse, read_file_lines(warehouse.spark, args.file), args.table, strict=True
    )


@command(option("table", help="directive or cover table"), options.OUTPUT)
def export_directives(warehouse: Warehouse, args: Namespace) -> None:
    """Export a table's ICMP directives as JSON Lines for the controller."""
    print(directives.export(warehouse.read(args.table), args.output))


@command(options.NEW_TABLE, *options.INPUT_TABLES, options.KEEP_FAILED, options.DRY_RUN)
def compute_decisions(warehouse: Warehouse, args: Namespace) -> None:
    """Join observations with their directives into a forwarding-decision table."""
    if args.dry_run:
        show(
            reconcile_source_counts(
                warehouse.read(args.observations), warehouse.read(args.directives)
            )
        )
    else:
        decisions.build_decisions(
            warehouse, args.observations, args.directives, args.table, args.keep_failed
        )
        show(summarize_decisions(warehouse.read(args.table)))


@command(
    option("name", help="name with which the campaign's tables begin"),
    options.CAPTURE_FOLDER,
    *options.DIRECTIVE_FILE,
    option("--directives", help="table of directives that are already known"),
)
def build_campaign(warehouse: Warehouse, args: Namespace) -> None:
    """Build the directive, observation and decision tables; rerun to resume after an interruption."""
    spark = warehouse.spark
    existing_df = warehouse.resolve(
        args.directives or create_empty_df(spark, schemas.ARCHIVE_SCHEMAS["directives"])
    )
    # Validate up front: with only one file and one folder, skipping either completes its stage with an empty table.
    source = CaptureFolder(spark, args.folder)
    captures.require_loadable(source)
    directives.read_valid_file(spark, args.file, args.first_id)
    lines = read_directive_lines(spark, args.file, args.first_id)
    show(
        Campaign(warehouse, args.name)
        .build(existing_df, lines, source)
        .orderBy("agent_id")
    )


@command(options.NEW_TABLE, *options.INPUT_TABLES)
def select_cover(warehouse: Warehouse, args: Namespace) -> None:
    """Select a set of directives that covers every handle."""
    show(
        cover.select_cover(
            warehouse, args.observations, args.directives, args.table
        ).orderBy("agent_id")
    )


@command(
    options.NEW_TABLE,
    *options.INPUT_TABLES,
    required("--cover", "new table for the selection"),
    options.OUTPUT,
)
def prepare_next_campaign(warehouse: Warehouse, args: Namespace) -> None:
    """Select a cover, export it for the controller, and load the export as the next directive table."""
    inputs = args.observations, args.directives
    id_mapping = cover.prepare_next_campaign(
        warehouse, *inputs, args.cover, args.output, args.table
    )
    show(
        id_mapping.selectExpr(
            "count(*) AS selected",
            "count(next_pd_id) AS loaded",
            "sum(lost_fdhs) AS lost_handles",
        )
    )


@command(
    options.NEW_TABLE,
    required("--instances", "JSON listing of the VMs"),
    required("--subnets", "JSON listing of the subnets"),
    option(
        "--lookups",
        help="folder with <vm>.txt or <vm>.err for each VM that was asked for its state",
    ),
    option(
        "--time",
        type=datetime.fromisoformat,
        help="when the listing was taken; by default now",
    ),
    option(
        "--exclude",
        nargs="*",
        default=inventory.NON_AGENT_VMS,
        help="names of VMs that are no agents",
    ),
    flag("--append", "add the snapshot to the table if it exists"),
    options.KEEP_FAILED,
    options.DRY_RUN,
)
def load_agents(warehouse: Warehouse, args: Namespace) -> None:
    """Load a snapshot of the agents' VMs."""
    snapshot_time = (args.time or datetime.now(UTC)).astimezone(UTC)
    listing = read_vm_listing(
        warehouse.spark, args.instances, snapshot_time, args.lookups
    )
    if not args.dry_run:
        subnets = read_subnets(warehouse.spark, args.subnets)
        load_options = {
            "append": args.append,
            "exclude": args.exclude,
            "keep_failed": args.keep_failed,
        }
        agents.load_snapshots(
            warehouse, listing, subnets, args.table, strict=True, **load_options
        )
    show(
        fleet_report(
            inventory.with_lookups(
                inventory.filter_agent_listings(listing, args.exclude)
            )
        )
    )
