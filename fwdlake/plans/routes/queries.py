"""Queries on prefix origins and observations at the autonomous system (AS) level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwdlake.analysis import history, interdomain
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs.prefixes import CurrentOrigins, load_dumps
from fwdlake.model.routes import get_latest_dump, resolve_prefix_origins
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.archive import Archive


def load_prefix_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve prefix origins by vote and load a table per date and address family; also list dates that failed."""
    result = load_dumps(
        Warehouse.scratch(spark), Archive(spark, data_dir).table("rib_lines"), "origins"
    )
    return result.loaded.union(result.left_out)


def address_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every reply and destination address to its origin AS by longest prefix match."""
    archive = Archive(spark, data_dir)
    return with_hex_addresses(
        interdomain.resolve_campaign_origins(
            archive.observations(), archive.directives(), archive.latest_origins()
        )
    )


def origin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prefixes with conflicting origins or an origin that differs from the covering prefix's."""
    return interdomain.find_origin_conflicts(
        resolve_prefix_origins(Archive(spark, data_dir).table("rib_lines"))
    )


def origin_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each dump to a prefix table and return the announcements, withdrawals and origin changes."""
    origins = CurrentOrigins(Warehouse.scratch(spark), "origins")
    origins.apply(Archive(spark, data_dir).table("rib_lines"))
    return origins.read_changes()


def as_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed links into inter-AS links and flag those that also appear in the latest dump."""
    archive = Archive(spark, data_dir)
    return interdomain.find_inter_as_links(
        archive.observations(), get_latest_dump(archive.table("rib_lines"))
    )


def interdomain_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the next-hop switches that moved traffic from one AS to another."""
    archive = Archive(spark, data_dir)
    return interdomain.find_inter_as_switches(
        archive.decisions(), archive.latest_origins()
    )


def prefix_forwarding_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each near address's forwarding table by routed prefix."""
    archive = Archive(spark, data_dir)
    return with_hex_addresses(
        interdomain.build_forwarding_tables(
            archive.observations(), archive.directives(), archive.latest_origins()
        )
    )


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive archived routing-table dumps or VM snapshots."""
    archive = Archive(spark, data_dir)
    return history.build_archive_history(
        archive.table("vm_listings"), archive.table("rib_lines")
    )
