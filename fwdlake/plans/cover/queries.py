"""Queries for selecting and evaluating sets of directives that cover every handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwdlake.analysis import cover
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs import cover as jobs
from fwdlake.model.selection import listed_ids
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.archive import Archive


def _load_occurrences(archive: Archive) -> DataFrame:
    return cover.count_occurrences(archive.observations(), archive.directives())


def select_cover_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most reliable directive for each handle to reduce probing in the next campaign."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jobs.select_cover(warehouse, archive.observations(), archive.directives(), "cover")
    return with_hex_addresses(warehouse.read("cover"))


def prepare_next_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a set cover, export and reload it, and map the new directive IDs to the original ones."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    inputs = (archive.observations(), archive.directives())
    export_path = warehouse.location("export").path
    return with_hex_addresses(
        jobs.prepare_next_campaign(
            warehouse, *inputs, "cover", export_path, "next_directives"
        )
    )


def cover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the set cover reduces the number of directives."""
    archive = Archive(spark, data_dir)
    return cover.build_selection_report(
        cover.select_directives(_load_occurrences(archive)), archive.directives()
    )


def id_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the handle coverage of each manually maintained directive ID list."""
    archive = Archive(spark, data_dir)
    return cover.compute_list_coverage(
        _load_occurrences(archive),
        listed_ids(archive.table("id_list_lines")),
        archive.directives(),
    )


def cover_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well a selection made on the first day covers the handles seen later."""
    archive = Archive(spark, data_dir)
    return cover.decay(archive.observations(), archive.directives())


def minimal_directive_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a set cover with no redundant directives."""
    archive = Archive(spark, data_dir)
    return cover.compute_minimal_cover(_load_occurrences(archive), archive.directives())
