"""Load the event log into tables. Invalid lines are written to `<table>_quarantine`."""

from __future__ import annotations

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.times import format_utc_seconds
from fwdlake.locations import Location
from fwdlake.model import events
from fwdlake.operators.lineage import materialize_with_count
from fwdlake.sinks.outputs import sort_for_write, publish_lines
from fwdlake.sinks.warehouse import Warehouse, quarantine_table_name


def _load_parsed_events(
    warehouse: Warehouse,
    lines: DataFrame,
    parsed: DataFrame,
    table: str,
    table_order: Sequence[str],
    log_order: Sequence[str],
    jsonl: str | PathLike | None,
) -> int:
    """Write parsed events to a table and optionally export their `json` column as JSON Lines in log order."""
    warehouse.require_new(table, quarantine_table_name(table))
    if jsonl is not None:
        Location(warehouse.spark, jsonl).require_new()
    parsed, row_count = materialize_with_count(parsed)
    with warehouse.together() as staged:
        staged.quarantine(table, events.malformed_lines(lines))
        staged.create(table, parsed.drop("json"), table_order, row_count)
        if jsonl is not None:
            publish_lines(
                sort_for_write(parsed, log_order).select("json"),
                Location(warehouse.spark, jsonl),
                row_count,
            )
    return row_count


def load_directives(
    warehouse: Warehouse,
    lines: DataFrame,
    table: str,
    jsonl: str | PathLike | None = None,
) -> int:
    """Extract inserted directives, including duplicates, into a new table and optionally a directive file."""
    with warehouse.run("load-event-directives", table, jsonl=jsonl):
        table_order = (
            "probing_directive_id",
            "agent_id",
            "destination_address",
            *events.LOG_ORDER,
        )
        return _load_parsed_events(
            warehouse,
            lines,
            events.parse_inserted_directives(lines),
            table,
            table_order,
            (*events.LOG_ORDER, "item_no"),
            jsonl,
        )


def load_statuses(
    warehouse: Warehouse,
    lines: DataFrame,
    table: str,
    jsonl: str | PathLike | None = None,
) -> int:
    """Load the controller's status events into a new time series table and optionally export them as JSON Lines."""
    with warehouse.run("load-statuses", table, jsonl=jsonl):
        nanos_suffix = F.format_string(".%09dZ", F.col("timestamp_ns") % 1_000_000_000)
        timestamp = F.replace(
            format_utc_seconds("status_time"), F.lit("Z"), nanos_suffix
        ).alias("timestamp")
        statuses = events.parse_status_series(lines).withColumn(
            "json", F.to_json(F.struct(timestamp, *events.STATUS_FIELDS))
        )
        return _load_parsed_events(
            warehouse,
            lines,
            statuses,
            table,
            ("timestamp_ns", *events.LOG_ORDER),
            events.LOG_ORDER,
            jsonl,
        )


def load_connections(warehouse: Warehouse, lines: DataFrame, table: str) -> int:
    """Write each agent's address history to a new table."""
    with warehouse.run("load-connections", table):
        warehouse.require_new(table, quarantine_table_name(table))
        history, event_count = materialize_with_count(
            events.build_connection_history(events.get_connection_events(lines))
        )
        with warehouse.together() as staged:
            staged.quarantine(table, events.get_invalid_connection_lines(lines))
            return staged.create(table, history, ["agent_id", "event_no"], event_count)
