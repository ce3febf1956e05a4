"""Queries for loading and auditing the controller's event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwdlake.analysis import controller
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs import events as jobs
from fwdlake.model.events import (
    get_connection_events,
    parse_status_series,
    with_source_address,
)
from fwdlake.model.observations import join_directives
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.archive import Archive


def load_event_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the directive table from the log's bulk insert events."""
    warehouse = Warehouse.scratch(spark)
    lines_df = Archive(spark, data_dir).table("event_lines")
    jobs.load_directives(
        warehouse,
        lines_df,
        "directives",
        jsonl=warehouse.location("directives_jsonl").path,
    )
    return with_hex_addresses(warehouse.read("directives"))


def load_status_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the status events into a time series table, preserving nanosecond precision."""
    warehouse = Warehouse.scratch(spark)
    lines_df = Archive(spark, data_dir).table("event_lines")
    jobs.load_statuses(
        warehouse, lines_df, "statuses", jsonl=warehouse.location("statuses_jsonl").path
    )
    return warehouse.read("statuses")


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per file and event type, including blank, malformed and duplicate lines."""
    return controller.audit_event_log(Archive(spark, data_dir).table("event_lines"))


def status_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the controller's cumulative counters to hourly rates, accounting for restarts."""
    return controller.compute_counter_rates(
        parse_status_series(Archive(spark, data_dir).table("event_lines"))
    )


def agent_connection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each agent's address history from connect and disconnect events."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_connections(
        warehouse, Archive(spark, data_dir).table("event_lines"), "connections"
    )
    return with_hex_addresses(warehouse.read("connections"))


def agent_address_at_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with its agent's source address as of capture time."""
    archive = Archive(spark, data_dir)
    observations_df = join_directives(
        archive.observations(), archive.directives(), ["agent_id"]
    )
    projected_df = observations_df.select(
        "file_path", "row_pos", "agent_id", "capture_time"
    )
    return with_hex_addresses(
        with_source_address(
            projected_df, get_connection_events(archive.table("event_lines"))
        )
    )


def agent_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total time each agent was connected to the controller per day."""
    return controller.compute_daily_uptime(
        Archive(spark, data_dir).table("event_lines")
    )
