"""Merge a folder's capture files into one ordered output with absolute timestamps."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.functions.times import format_utc_seconds
from fwdlake.jobs.captures import split_accepted_rejected
from fwdlake.locations import Location
from fwdlake.model.manifest import (
    get_accepted_files,
    validate_folders,
    file_order_window,
    find_gaps_and_overlaps,
)
from fwdlake.model.observations import to_merged
from fwdlake.operators.lineage import materialize
from fwdlake.operators.ordered import (
    Ordering,
    number_rows,
    position_slice,
    count_slice_rows,
)
from fwdlake.session import temporarily
from fwdlake.sinks.outputs import OutputSpec, publish_outputs, with_output_no
from fwdlake.sinks.reports import report
from fwdlake.sources.captures import FILE_PATTERN, CaptureFolder, CaptureSource

MERGED_FORMAT = "2m"
ROW_GROUP_ROWS = 1_000_000

_STORED_ORDER = Ordering(("output_no",), ("file_no", "slice"), ("row_pos",))


@dataclass(frozen=True)
class MergePlan:
    """A planned merge: the input `files` with their `row_count`, and each folder's metadata or rejection reason.

    `sizes` holds the per-slice counts of `rows`, so writing them takes only one more pass.
    """

    files: DataFrame
    rows: DataFrame
    sizes: DataFrame
    descriptions: dict[str, dict]
    refused: dict[str, str]


def plan_merge(
    source: CaptureSource, report_target: Location | None = None
) -> MergePlan:
    """Validate files and count rows. Reject folders with overlapping files and report gaps for `report_target`."""
    discontinuities = find_gaps_and_overlaps(source.files)
    overlaps = (
        discontinuities.filter(F.col("kind") == "overlap")
        .groupBy("folder")
        .agg(
            F.min(F.concat_ws(" overlaps ", "file_path", "previous_path")).alias(
                "overlap"
            )
        )
    )
    validated = validate_folders(source.files).join(overlaps, "folder", "left")
    folders, rejected = split_accepted_rejected(
        validated.select("folder", F.coalesce("problem", "overlap")), "folder"
    )
    report(
        "no_data_between_files",
        discontinuities.filter(F.col("folder").isin(folders)).drop("folder", "kind"),
        report_target,
    )

    files = with_output_no(get_accepted_files(source.files), "folder", folders)
    files = files.withColumn("file_no", F.row_number().over(file_order_window()))
    rows = source.rows_of(files.select("file_path", "folder", "output_no", "file_no"))
    rows = rows.withColumn("slice", position_slice("row_pos"))
    slice_counts = materialize(count_slice_rows(rows, _STORED_ORDER.cell))
    row_counts = slice_counts.groupBy("output_no", "file_no").agg(
        F.sum("slice_rows").alias("row_count")
    )
    files = materialize(
        files.join(row_counts, ["output_no", "file_no"], "left").fillna(
            {"row_count": 0}
        )
    )
    metadata_struct = F.struct(
        F.lit(MERGED_FORMAT).alias("format"),
        F.sum("row_count").alias("rows"),
        F.count("*").alias("files"),
        format_utc_seconds(F.min("interval_start")).alias("interval_start"),
        format_utc_seconds(F.max("interval_end")).alias("interval_end"),
    )
    metadata_rows = sorted(files.groupBy("folder").agg(metadata_struct).collect())
    return MergePlan(
        files,
        rows,
        slice_counts,
        {folder: metadata.asDict() for folder, metadata in metadata_rows},
        rejected,
    )


def write_merged(
    plan: MergePlan,
    outputs: Mapping[str, Location],
    overwrite: bool = False,
    row_group_rows: int = ROW_GROUP_ROWS,
) -> DataFrame:
    """Write each planned folder's rows, ordered by file and row position, and read them back with their `folder`."""
    merged = to_merged(
        number_rows(plan.rows, _STORED_ORDER, "row_no", plan.sizes),
        ["folder", "output_no", "row_no"],
    )
    output_specs = {
        folder: OutputSpec(outputs[folder], metadata["rows"], metadata)
        for folder, metadata in plan.descriptions.items()
    }
    with temporarily(
        merged.sparkSession, {"parquet.block.row.count.limit": str(row_group_rows)}
    ):
        return publish_outputs(merged, "folder", output_specs, replace=overwrite)


def merge_folder(
    spark: SparkSession,
    folder: str | PathLike,
    output_path: str | PathLike,
    overwrite: bool = False,
    dry_run: bool = False,
    row_group_rows: int = ROW_GROUP_ROWS,
) -> MergePlan:
    """Merge one capture folder into Parquet at `output_path`. With `dry_run`, only validate and count."""
    source = CaptureFolder(spark, folder)
    target = Location(spark, output_path)
    if (
        fnmatchcase(target.name, FILE_PATTERN)
        and target.parent.uri == source.location.uri
    ):
        raise InvalidInputError(f"{target} would be taken for a capture file")
    if f"{source.location.uri}/".startswith(f"{target.uri}/"):
        raise InvalidInputError(f"{target} holds the capture files themselves")
    if row_group_rows < 1:
        raise InvalidInputError("a row group must hold at least one row")
    if not overwrite:
        target.require_new()
    plan = plan_merge(source, None if dry_run else target)
    if not plan.descriptions:
        raise InvalidInputError(
            f"{source} cannot be merged: {'; '.join(plan.refused.values()) or 'no capture files'}"
        )
    if not dry_run:
        write_merged(
            plan, dict.fromkeys(plan.descriptions, target), overwrite, row_group_rows
        )
    return plan
