"""Queries for loading, merging and profiling capture files."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from fwdlake.analysis import captures as profiles
from fwdlake.analysis import dumps
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs import captures as loading
from fwdlake.jobs import merge, verify
from fwdlake.locations import Location
from fwdlake.model.manifest import find_gaps_and_overlaps
from fwdlake.model.selection import DirectiveChoice, Selection
from fwdlake.operators.lineage import materialize
from fwdlake.sinks.reports import report
from fwdlake.sinks.warehouse import Warehouse, make_table_name
from fwdlake.sources.archive import Archive

# Select the middle 50% of rows from a 50% sample of directives within the campaign's main time window.
DEFAULT_SELECTION = Selection(
    directives=DirectiveChoice(percent=50, seed=0),
    start=datetime.fromisoformat("2025-03-10T04:00:00.5Z"),
    end=datetime.fromisoformat("2025-03-11T16:10:00Z"),
    offset=Fraction(1, 4),
    limit=Fraction(1, 2),
)

_REPLY_COLUMNS = ("pd_id", "capture_time", "near_reply_addr", "far_reply_addr")


def load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid capture folder into an observation table."""
    load_result = loading.load_folders(
        Warehouse.scratch(spark),
        Archive(spark, data_dir).capture_source(),
        "observations",
    )
    return with_hex_addresses(load_result.rows)


def load_captures_filtered(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Load a deterministic subset of each folder, defined by a time window, directive sample, offset and limit."""
    source = Archive(spark, data_dir).capture_source()
    load_result = loading.load_folders(
        Warehouse.scratch(spark), source, "observations", selection, keep=["row_no"]
    )
    return with_hex_addresses(
        load_result.rows.select("folder", "row_no", *_REPLY_COLUMNS)
    )


def load_captures_by_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations for the directives in each manually maintained ID list."""
    archive = Archive(spark, data_dir)
    provenance_cols = ["file_path", "row_pos"]
    id_lists_df = archive.table("id_list_lines")
    load_result = loading.load_by_lists(
        Warehouse.scratch(spark),
        archive.capture_source(),
        id_lists_df,
        "observations",
        keep=provenance_cols,
    )
    return with_hex_addresses(
        load_result.rows.select("list_name", *provenance_cols, *_REPLY_COLUMNS)
    )


def plan_capture_load(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Dry-run a filtered load and return the number of rows each file would contribute."""
    return loading.plan_load(Archive(spark, data_dir).capture_source(), selection)


def capture_load_totals(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the dry-run status and totals for each capture folder."""
    source = Archive(spark, data_dir).capture_source()
    return loading.summarize_load_plan(source, loading.plan_load(source, selection))


def _get_merge_locations(
    spark: SparkSession, plan: merge.MergePlan
) -> dict[str, Location]:
    warehouse = Warehouse.scratch(spark)
    return {
        folder: warehouse.location(make_table_name("merged", folder))
        for folder in plan.descriptions
    }


def merge_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each folder's files into one sorted output with absolute Unix timestamps."""
    plan = merge.plan_merge(Archive(spark, data_dir).capture_source())
    return with_hex_addresses(
        merge.write_merged(plan, _get_merge_locations(spark, plan))
    )


def verify_merged_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each folder, read the outputs back, and verify each time segment's row count and sort order."""
    plan = merge.plan_merge(Archive(spark, data_dir).capture_source())
    output_locations = _get_merge_locations(spark, plan)
    merge.write_merged(plan, output_locations)
    segment_checks_df = verify.check_segments(plan, output_locations)
    report("verification", verify.summarize_folder_checks(segment_checks_df))
    return segment_checks_df


def capture_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the capture folders with its metadata validation status and a summary of its contents."""
    archive = Archive(spark, data_dir)
    return profiles.build_manifest(
        archive.table("capture_files"), archive.table("captures")
    )


def capture_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between consecutive capture files."""
    return find_gaps_and_overlaps(Archive(spark, data_dir).table("capture_files"))


def capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the captured rows per file and overall."""
    return profiles.summary(Archive(spark, data_dir).table("captures"))


def sample_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the observed network each nested sample of directives retains."""
    return profiles.compute_sample_fidelity(Archive(spark, data_dir).observations())


def compare_capture_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two sides of each dump line by line and report the first mismatch."""
    lines_df = Archive(spark, data_dir).table("dump_lines")
    comparison_df = materialize(dumps.compare(lines_df))
    report("first_mismatches", dumps.first_mismatches(lines_df, comparison_df))
    return comparison_df
