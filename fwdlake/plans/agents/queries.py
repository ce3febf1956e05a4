"""Queries for agent inventory, software and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwdlake.analysis import fleet
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs.agents import load_snapshots
from fwdlake.model import inventory
from fwdlake.model.observations import to_decisions
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.archive import Archive


def _load_agent_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.with_lookups(
        inventory.filter_agent_listings(Archive(spark, data_dir).table("vm_listings"))
    )


def load_agent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the VM listings, enrich them with subnet prefixes, and write each valid snapshot."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_snapshots(
        warehouse, archive.table("vm_listings"), archive.table("subnets"), "agents"
    )
    return with_hex_addresses(warehouse.read("agents").drop(*inventory.LOOKUP_COLUMNS))


def parse_agent_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text read from each VM into image, container and service state."""
    return _load_agent_lookups(spark, data_dir).select(
        "snapshot_time", "agent_id", *inventory.LOOKUP_COLUMNS, "healthy"
    )


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deployed images and the number of unhealthy or unreachable agents per snapshot."""
    return fleet.fleet_report(_load_agent_lookups(spark, data_dir))


def agent_crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crash loops: periods in which an agent's restart count kept increasing."""
    return fleet.detect_crash_loops(_load_agent_lookups(spark, data_dir))


def agent_image_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of builds deployed on each agent."""
    return fleet.build_image_history(_load_agent_lookups(spark, data_dir))


def agent_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each agent's data delivery and report whether other agents were active during them."""
    archive = Archive(spark, data_dir)
    return fleet.detect_delivery_gaps(archive.observations(), archive.directives())


def agent_loss_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which an agent's reply loss was far above its baseline."""
    archive = Archive(spark, data_dir)
    return fleet.detect_loss_anomalies(archive.observations(), archive.directives())


def transit_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of observation latency from each agent to the controller."""
    archive = Archive(spark, data_dir)
    return fleet.compute_transit_percentiles(
        archive.observations(), archive.directives()
    )


def replies_in_agent_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replies that originate within the probing agent's own prefixes."""
    archive = Archive(spark, data_dir)
    listings_df = inventory.filter_valid_snapshots(
        inventory.filter_agent_listings(archive.table("vm_listings"))
    )
    agents_df = inventory.with_prefixes(
        inventory.get_latest_listings(listings_df), archive.table("subnets")
    )
    return fleet.count_replies_in_own_prefixes(
        archive.observations(), archive.directives(), agents_df
    )


def fdh_agent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each forwarding decision with its agent's zone, state and software as of capture time."""
    archive = Archive(spark, data_dir)
    decisions_df = to_decisions(
        archive.observations(), archive.directives(), keep=["file_path", "row_pos"]
    )
    projected_df = decisions_df.select(
        "file_path", "row_pos", "agent_id", "capture_time", "near_addr", "far_addr"
    )
    lookups_df = inventory.with_lookups(
        inventory.filter_agent_listings(archive.table("vm_listings"), exclude=())
    )
    return with_hex_addresses(fleet.with_agent_snapshot(projected_df, lookups_df))
