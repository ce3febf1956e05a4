"""Load capture files into observation tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.functions.columns import total
from fwdlake.model.manifest import get_folder_statuses, validate_folders
from fwdlake.model.observations import to_observation_table
from fwdlake.model.selection import (
    Selection,
    validate_id_lists,
    listed_ids,
    plan_selection,
    read_selected_rows,
    allocate_offset_and_limit,
)
from fwdlake.operators.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import OBSERVATION_ORDER
from fwdlake.sinks.outputs import with_output_no
from fwdlake.sinks.warehouse import Warehouse, make_table_name
from fwdlake.sources.captures import CaptureFolder, CaptureSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The output table or rejection reason for each folder or list, and all written rows labeled by folder or list."""

    tables: dict[str, str]
    refused: dict[str, str]
    rows: DataFrame


def split_accepted_rejected(
    validation_df: DataFrame, kind: str
) -> tuple[list[str], dict[str, str]]:
    """Split (name, problem) rows, one per output, into accepted names and rejection reasons. Log each rejection."""
    errors = dict(sorted(validation_df.collect()))
    rejected = {name: error for name, error in errors.items() if error is not None}
    for name, error in rejected.items():
        log.warning("%s %s is refused: %s", kind, name, error)
    return [name for name in errors if name not in rejected], rejected


def require_loadable(source: CaptureSource) -> None:
    """Raise InvalidInputError if the source has no loadable folder."""
    accepted, rejected = split_accepted_rejected(
        validate_folders(source.files), "folder"
    )
    if not accepted:
        raise InvalidInputError(
            f"{source} cannot be loaded: {'; '.join(rejected.values()) or 'no capture files'}"
        )


def require_usable_ids(id_list_lines: DataFrame) -> DataFrame:
    """Return the distinct `pd_id` values in the ID lists. Raise InvalidInputError if any list is invalid."""
    _, rejected = split_accepted_rejected(validate_id_lists(id_list_lines), "list")
    if rejected:
        raise InvalidInputError(
            "; ".join(f"list {name}: {error}" for name, error in rejected.items())
        )
    return materialize(listed_ids(id_list_lines).select("pd_id").distinct())


def plan_load(source: CaptureSource, selection: Selection = Selection()) -> DataFrame:
    """Dry-run a load: return row counts per file and matching directive counts per folder without writing a table."""
    files_df = selection.files_of(source)
    matching_df = selection.matching(source, files_df.select("file_path", "folder"))
    counts_df = materialize(matching_df.groupBy("folder", "file_path", "pd_id").count())
    file_counts_df = counts_df.groupBy("file_path").agg(
        F.sum("count").alias("matching_rows")
    )
    folder_counts_df = counts_df.groupBy("folder").agg(
        F.count_distinct("pd_id").alias("folder_directives")
    )
    plan_df = allocate_offset_and_limit(files_df, file_counts_df, selection).drop(
        "rows_before"
    )
    return (
        plan_df.join(folder_counts_df, "folder", "left")
        .select(*plan_df.columns, "folder_directives")
        .fillna(0)
    )


def summarize_load_plan(source: CaptureSource, plan_df: DataFrame) -> DataFrame:
    """Summarize a dry run with each folder's `status` and, for valid folders, its matching and planned load counts."""
    aggregations = {
        "window_files": F.count("file_path"),
        "matching_rows": total("matching_rows"),
        "directives": F.coalesce(F.max("folder_directives"), F.lit(0)),
        "rows_to_load": total("taken_rows"),
        "files_to_load": F.count_if(F.col("taken_rows") > 0),
    }
    return (
        get_folder_statuses(source.files)
        .join(plan_df, "folder", "left")
        .groupBy("folder", "status")
        .agg(
            *(
                F.when(F.col("status") == "ok", expr).alias(name)
                for name, expr in aggregations.items()
            )
        )
    )


def _write_observation_tables(
    warehouse: Warehouse,
    tables: Mapping[str, str],
    captures_df: DataFrame,
    split_col: str,
    planned_rows: Mapping[str, int],
    keep: Sequence[str],
) -> DataFrame:
    """Write the observation tables and return their rows. Columns in `keep` are returned but not stored."""
    if keep:
        captures_df = materialize(
            to_observation_table(captures_df, [split_col, "output_no", *keep])
        )
        warehouse.create_each(
            tables, captures_df.drop(*keep), split_col, OBSERVATION_ORDER, planned_rows
        )
        return captures_df.drop("output_no")
    transform = partial(to_observation_table, keep=[split_col, "output_no"])
    return warehouse.create_each(
        tables, captures_df, split_col, OBSERVATION_ORDER, planned_rows, transform
    )


def load_folder(
    warehouse: Warehouse,
    folder: str | PathLike,
    table: str,
    selection: Selection = Selection(),
    keep_failed: bool = False,
) -> int:
    """Load the selected rows of one capture folder into a new table and return the row count."""
    with warehouse.run("load-captures", table, folder=folder, selection=selection):
        warehouse.require_new(table)
        source = CaptureFolder(warehouse.spark, folder)
        require_loadable(source)
        selection = selection.settled(source)
        plan_df, planned_rows = materialize_with_metric(
            plan_selection(source, selection), total("taken_rows")
        )
        selected_df = read_selected_rows(source, selection, plan_df)
        return warehouse.create(
            table,
            selected_df,
            OBSERVATION_ORDER,
            planned_rows,
            to_observation_table,
            keep_failed,
        )


def load_folders(
    warehouse: Warehouse,
    source: CaptureSource,
    table_prefix: str,
    selection: Selection = Selection(),
    keep: Sequence[str] = (),
) -> LoadResult:
    """Load each valid source folder into its own new table `<table_prefix>_<folder>` in a single pass.

    `keep` adds lineage columns to the returned rows: `file_path`, `row_pos`, or `row_no` (the row number among the
    folder's matching rows).
    """
    with warehouse.run(
        "load-captures", table_prefix, source=source, selection=selection
    ):
        warehouse.location(table_prefix)
        folders, rejected = split_accepted_rejected(
            validate_folders(source.files), "folder"
        )
        tables = {folder: make_table_name(table_prefix, folder) for folder in folders}
        warehouse.require_new(*tables.values())
        selection = selection.settled(source)
        plan_df = materialize(
            with_output_no(plan_selection(source, selection), "folder", tables)
        )
        planned_rows = dict(plan_df.groupBy("folder").sum("taken_rows").collect())
        selected_df = read_selected_rows(source, selection, plan_df, "row_no" in keep)
        return LoadResult(
            tables,
            rejected,
            _write_observation_tables(
                warehouse, tables, selected_df, "folder", planned_rows, keep
            ),
        )


def load_by_lists(
    warehouse: Warehouse,
    source: CaptureSource,
    id_list_lines: DataFrame,
    table_prefix: str,
    selection: Selection = Selection(),
    keep: Sequence[str] = (),
) -> LoadResult:
    """Load the rows matching each valid ID list into its own new table `<table_prefix>_<list>` in a single pass.

    `selection` may only filter by time. `keep` adds the lineage columns `file_path` or `row_pos` to the returned rows.
    """
    with warehouse.run(
        "load-captures", table_prefix, source=source, selection=selection
    ):
        warehouse.location(table_prefix)
        if selection != Selection(start=selection.start, end=selection.end):
            raise InvalidInputError(
                "id lists can be combined with a time window, but not with a percentage, other ids or a slice"
            )
        split_accepted_rejected(validate_folders(source.files), "folder")
        list_names, rejected = split_accepted_rejected(
            validate_id_lists(id_list_lines), "list"
        )
        tables = {name: make_table_name(table_prefix, name) for name in list_names}
        warehouse.require_new(*tables.values())
        ids_df, id_count = materialize_with_count(
            with_output_no(listed_ids(id_list_lines), "list_name", tables)
        )
        captures_df = selection.matching(
            source, selection.files_of(source).select("file_path")
        )
        matching_df = lookup_join(captures_df, ids_df, ["pd_id"], table_rows=id_count)
        planned_rows = dict(matching_df.groupBy("list_name").count().collect())
        return LoadResult(
            tables,
            rejected,
            _write_observation_tables(
                warehouse, tables, matching_df, "list_name", planned_rows, keep
            ),
        )


def summarize_observations(observations: DataFrame) -> DataFrame:
    """Return one row with an observation table's row count, distinct directive count and capture time range."""
    return observations.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("pd_id").alias("directives"),
        F.min("capture_time").alias("first_capture"),
        F.max("capture_time").alias("last_capture"),
    )
