"""Queries for loading, validating and exporting directives and analyzing their probing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake.analysis import probing
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs import directives as jobs
from fwdlake.model import directives as model
from fwdlake.operators.skew import lookup_join
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.archive import Archive
from fwdlake.sources.lines import read_part_file_lines


def load_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the directive files that have no invalid lines, assigning IDs by line position."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_files(
        warehouse, Archive(spark, data_dir).table("directive_lines"), "directives"
    )
    return with_hex_addresses(warehouse.read("directives"))


def load_directives_with_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load directive files with line numbers as IDs, preserving each line's source ID in a separate column."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_with_source_ids(
        warehouse, Archive(spark, data_dir).table("directive_lines"), "directives"
    )
    return with_hex_addresses(warehouse.read("directives"))


def keep_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each directive file into its own table and return the partial output of failed loads."""
    lines_df = Archive(spark, data_dir).table("directive_lines")
    loaded_df, first_errors_df = jobs.load_each_file(
        Warehouse.scratch(spark), lines_df, "directives", keep_failed=True
    )
    failures_df = first_errors_df.select(
        "file_name", F.col("line_no").alias("failed_line_no"), "reason"
    )
    return with_hex_addresses(lookup_join(loaded_df, failures_df, ["file_name"]))


def check_directive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each directive file and report its status, first error and a summary of its contents."""
    return model.validate_files(Archive(spark, data_dir).table("directive_lines"))


def directive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every directive line that the controller would reject, with the reason."""
    return model.get_rejected_lines(
        model.validate_lines(Archive(spark, data_dir).table("directive_lines"))
    )


def export_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ICMP directives as JSON Lines, ordered so that identical probes are spaced far apart."""
    output_location = Warehouse.scratch(spark).location("export")
    jobs.export(Archive(spark, data_dir).directives(), output_location.path)
    pd_id = F.get_json_object("line", "$.probing_directive_id").cast("bigint")
    return read_part_file_lines(output_location).select(
        "line_no", pd_id.alias("pd_id"), "line"
    )


def directives_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the directive table by agent, IP version and protocol."""
    return probing.count_directives_per_agent(Archive(spark, data_dir).directives())


def duplicate_directive_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate directive IDs and distinguish exact duplicates from conflicting definitions."""
    archive = Archive(spark, data_dir)
    return probing.find_duplicate_ids(
        archive.directives(), archive.table("event_lines")
    )


def probe_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of directives that send the same probe and were captured in the same second."""
    archive = Archive(spark, data_dir)
    return probing.find_probe_collisions(archive.observations(), archive.directives())


def reply_rates_by_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare near and far probe reply rates by IP version, protocol and TTL."""
    archive = Archive(spark, data_dir)
    return probing.compute_reply_rates(archive.observations(), archive.directives())


def directive_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each directive was actually issued."""
    archive = Archive(spark, data_dir)
    return probing.compute_cadence(archive.observations(), archive.directives())


def adjacent_ttl_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare far replies with the near replies of the same flow at the next TTL."""
    archive = Archive(spark, data_dir)
    return probing.compute_adjacent_ttl_agreement(
        archive.observations(), archive.directives()
    )


def missing_directive_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the directive files to load or repair to resolve observations with no matching directive."""
    archive = Archive(spark, data_dir)
    validated_lines_df = model.validate_lines(archive.table("directive_lines"))
    return probing.find_missing_directive_sources(
        archive.observations(), archive.directives(), validated_lines_df
    )


def destination_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each agent to each destination and the probing wasted on higher TTLs."""
    archive = Archive(spark, data_dir)
    return with_hex_addresses(
        probing.compute_destination_distances(
            archive.observations(), archive.directives()
        )
    )
