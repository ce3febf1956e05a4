"""Convert legacy captures into compact exports and tables enriched from the event log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake import schemas
from fwdlake.functions.columns import total
from fwdlake.functions.sampling import NESTED_PERCENTS, NESTED_SEED
from fwdlake.locations import Location
from fwdlake.model import events, legacy
from fwdlake.model.selection import DirectiveChoice
from fwdlake.operators.lineage import materialize, materialize_with_metric
from fwdlake.sinks.outputs import (
    OutputSpec,
    publish_outputs,
    publish_parquet,
    read_parquet,
    with_output_no,
)
from fwdlake.sinks.reports import report
from fwdlake.sinks.warehouse import Warehouse, quarantine_table_name

log = logging.getLogger(__name__)

_DECISION_ORDER = (
    "agent_id",
    "ip_version",
    "near_address",
    "destination_address",
    "capture_timestamp",
    "sequence_number",
)


def get_timestamped_slices(
    captures: DataFrame, report_target: Location, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return the slices of files with timestamped names and their total row count. Report the other files."""
    has_timestamp = F.col("base_time").isNotNull()
    slices, row_count = materialize_with_metric(
        legacy.count_capture_slices(captures, group_cols),
        total("slice_rows", has_timestamp),
    )
    skipped_files = (
        slices.filter(~has_timestamp)
        .groupBy(*group_cols, "file_name")
        .agg(F.sum("slice_rows").alias("row_count"))
    )
    report("files_without_a_time", skipped_files, report_target)
    return slices.filter(has_timestamp), row_count


def _first_definitions(event_lines: DataFrame, report_target: Location) -> DataFrame:
    """The first definition of each directive in the event log. Ids inserted again are reported."""
    definitions = materialize(
        events.get_first_definitions(events.parse_inserted_directives(event_lines))
    )
    report(
        "repeated_ids",
        definitions.select("probing_directive_id", "insertions").filter(
            "insertions > 1"
        ),
        report_target,
    )
    return definitions


def export_lite(
    captures: DataFrame,
    output_path: str | PathLike,
    directive_filter: DirectiveChoice = DirectiveChoice(),
) -> int:
    """Write the rows matching the filter as five-column Parquet in sequence order and return the row count."""
    target = Location(captures.sparkSession, output_path)
    target.require_new()
    filtered = directive_filter.apply(captures, "probing_directive_id")
    slices, row_count = get_timestamped_slices(filtered, target)
    publish_parquet(
        legacy.to_lite(legacy.assign_sequence_numbers(filtered, slices)),
        target,
        row_count,
    )
    log.info("exported %d rows to %s", row_count, target)
    return row_count


def export_samples(
    captures: DataFrame,
    folder: str | PathLike,
    percents: Sequence[int] = NESTED_PERCENTS,
    seed: int = NESTED_SEED,
) -> DataFrame:
    """Write nested samples to `<folder>/sample_<percent>` in one pass and read them back as a single DataFrame."""
    output_dir = Location(captures.sparkSession, folder)
    group_col = "sample_percent"
    sampled = legacy.explode_nested_samples(captures, sorted(set(percents)), seed)
    slices, _ = get_timestamped_slices(sampled, output_dir, [group_col])
    row_counts = dict(slices.groupBy(group_col).sum("slice_rows").collect())
    outputs = {
        percent: OutputSpec(
            output_dir / f"sample_{percent}", row_counts.get(percent, 0)
        )
        for percent in percents
    }
    sequenced = legacy.assign_sequence_numbers(
        sampled, with_output_no(slices, group_col, outputs), [group_col]
    )
    published = publish_outputs(
        legacy.to_lite(sequenced, [group_col, "output_no"]), group_col, outputs
    )
    for output in outputs.values():
        log.info("exported %d rows to %s", output.expected_rows, output.location)
    return published


def import_lite(warehouse: Warehouse, export_path: str | PathLike, table: str) -> int:
    """Load a five-column export into a new table, converting epoch seconds to timestamps."""
    with warehouse.run("import-legacy", table, export=export_path):
        warehouse.require_new(table)
        source = Location(warehouse.spark, export_path)
        source.require_existing()
        df = read_parquet(source, schemas.LEGACY_LITE_SCHEMA).withColumn(
            "capture_timestamp", F.timestamp_seconds("capture_timestamp")
        )
        return warehouse.create(table, df, ["sequence_number"], df.count())


def build_decisions(
    warehouse: Warehouse, captures: DataFrame, event_lines: DataFrame, table: str
) -> int:
    """Write the legacy forwarding-decision table using directive definitions from the event log."""
    with warehouse.run("compute-legacy-decisions", table):
        warehouse.require_new(table)
        target = warehouse.location(table)
        lite = legacy.to_lite(
            legacy.assign_sequence_numbers(
                captures, get_timestamped_slices(captures, target)[0]
            )
        )
        return warehouse.create(
            table,
            legacy.to_decisions(lite, _first_definitions(event_lines, target)),
            _DECISION_ORDER,
        )


def _load_expanded(
    warehouse: Warehouse,
    captures: DataFrame,
    event_lines: DataFrame,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> int:
    warehouse.require_new(table, quarantine_table_name(table))
    slices, row_count = get_timestamped_slices(captures, warehouse.location(table))
    sequenced = legacy.assign_sequence_numbers(captures, slices)
    definitions = _first_definitions(event_lines, warehouse.location(table))
    # Defer unpacking until after the sort by sequence number to keep the rows narrow.
    enriched = materialize(
        legacy.with_context(
            sequenced, definitions, events.get_connection_events(event_lines)
        )
    )
    is_complete = F.col("reason").isNull()
    with warehouse.together() as staged:
        quarantined_count = staged.quarantine(
            table, legacy.expand(enriched.filter(~is_complete), ["reason"])
        )
        return staged.create(
            table,
            enriched.filter(is_complete),
            ["sequence_number"],
            row_count - quarantined_count,
            transform,
        )


def load_full(
    warehouse: Warehouse, captures: DataFrame, event_lines: DataFrame, table: str
) -> int:
    """Write full observations. Rows without a directive or a connected agent go to `<table>_quarantine`."""
    with warehouse.run("expand-legacy", table):
        return _load_expanded(warehouse, captures, event_lines, table, legacy.expand)


def load_slim(
    warehouse: Warehouse, captures: DataFrame, event_lines: DataFrame, table: str
) -> int:
    """Write observations like `load_full`, keeping only the addresses, the destination and the near TTL."""
    with warehouse.run("expand-legacy", table, slim=True):
        return _load_expanded(warehouse, captures, event_lines, table, legacy.to_slim)
