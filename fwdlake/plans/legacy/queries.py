"""Export, import and enrich legacy-format captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwdlake import schemas
from fwdlake.analysis.captures import compute_round_trip_times
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs import legacy as jobs
from fwdlake.jobs.migrate import CampaignTables, migrate
from fwdlake.model.legacy import flatten_sides
from fwdlake.sinks.outputs import read_parquet
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.archive import Archive


def export_legacy_lite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy captures to compact Parquet with a global sequence number."""
    output = Warehouse.scratch(spark).location("export")
    jobs.export_lite(Archive(spark, data_dir).table("legacy_captures"), output.path)
    return with_hex_addresses(read_parquet(output, schemas.LEGACY_LITE_SCHEMA))


def export_legacy_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export nested 1, 5, 25, 50 and 100 percent samples of legacy captures, sampled by directive."""
    output_dir = Warehouse.scratch(spark).location("samples")
    return with_hex_addresses(
        jobs.export_samples(
            Archive(spark, data_dir).table("legacy_captures"), output_dir.path
        )
    )


def import_legacy_lite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export legacy captures and load the export into a typed table."""
    warehouse = Warehouse.scratch(spark)
    export_path = warehouse.location("export").path
    jobs.export_lite(Archive(spark, data_dir).table("legacy_captures"), export_path)
    jobs.import_lite(warehouse, export_path, "observations")
    return with_hex_addresses(warehouse.read("observations"))


def compute_legacy_fdhs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy forwarding-decision table from legacy captures and the event log's directives."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jobs.build_decisions(
        warehouse,
        archive.table("legacy_captures"),
        archive.table("event_lines"),
        "decisions",
    )
    return with_hex_addresses(warehouse.read("decisions"))


def expand_legacy_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild full observations from packed captures, directives and agent addresses."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jobs.load_full(
        warehouse,
        archive.table("legacy_captures"),
        archive.table("event_lines"),
        "observations",
    )
    return with_hex_addresses(flatten_sides(warehouse.read("observations")))


def load_legacy_with_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legacy captures into a slim table enriched with each observation's destination and near TTL."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jobs.load_slim(
        warehouse,
        archive.table("legacy_captures"),
        archive.table("event_lines"),
        "observations",
    )
    return with_hex_addresses(warehouse.read("observations"))


def migrate_legacy_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy campaign to the current tables and reconcile them per directive."""
    archive = Archive(spark, data_dir)
    tables = CampaignTables("directives", "observations", "decisions")
    inputs = archive.table("legacy_captures"), archive.table("event_lines")
    return with_hex_addresses(migrate(Warehouse.scratch(spark), *inputs, tables))


def legacy_round_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute round-trip times in whole seconds from the packed time deltas, per directive and side."""
    return compute_round_trip_times(Archive(spark, data_dir).table("legacy_captures"))
