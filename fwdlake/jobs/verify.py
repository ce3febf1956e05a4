"""Read back merged outputs and verify them against their source files."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fwdlake import schemas
from fwdlake.functions.columns import floor_div
from fwdlake.functions.times import MICROS_PER_SECOND
from fwdlake.jobs.merge import MergePlan
from fwdlake.locations import Location
from fwdlake.operators.lineage import materialize
from fwdlake.operators.ordered import Ordering, position_slice, with_previous
from fwdlake.session import create_empty_df
from fwdlake.sinks.outputs import read_outputs
from fwdlake.sources.listing import parse_part_number
from fwdlake.tasks.merging import sorted_stretches

log = logging.getLogger(__name__)

_STORED_ROW_SCHEMA = "output_no int, part int, place bigint, segment bigint, pd_id bigint, capture_time bigint"
_SORTED_RUN_SCHEMA = (
    f"{_STORED_ROW_SCHEMA}, rows bigint, last_pd_id bigint, last_time bigint"
)
_MAX_REPORTED_PROBLEMS = 5


def _read_in_stored_order(
    outputs: Mapping[str, Location], time_grids: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Read merged outputs with each row's `segment` and physical position: its `part` file and row index (`place`)."""
    origins_s, lengths_s = zip(*time_grids.values())
    output_metadata = {
        "output_no": range(len(time_grids)),
        "origin_s": origins_s,
        "length_s": lengths_s,
    }
    position_cols = parse_part_number("_metadata.file_name").alias("part"), F.col(
        "_metadata.row_index"
    ).alias("place")
    return read_outputs(
        [outputs[folder] for folder in time_grids],
        schemas.MERGED_SCHEMA,
        output_metadata,
        *position_cols,
    ).select(
        F.col("output_no").cast("int"),
        "part",
        "place",
        floor_div(F.col("capture_time") - F.col("origin_s"), F.col("length_s")).alias(
            "segment"
        ),
        "pd_id",
        "capture_time",
    )


def _expected_segments(plan: MergePlan) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Return the expected row count per segment, and each verifiable folder's start time and segment length.

    Only folders whose files cover equal-length, aligned intervals have segments; the others are logged and skipped.
    """
    length = F.col("interval_seconds").cast("bigint")
    start = F.col("interval_start")
    elapsed = F.unix_micros(start) - F.unix_micros(
        F.min(start).over(Window.partitionBy("folder"))
    )
    files = plan.files.withColumns(
        {
            "segment": floor_div(elapsed, length * MICROS_PER_SECOND),
            "drift": elapsed % (length * MICROS_PER_SECOND),
        }
    )
    has_regular_intervals = (F.min(length) == F.max(length)) & (F.max("drift") == 0)
    layouts = files.groupBy("folder").agg(
        has_regular_intervals, F.unix_seconds(F.min(start)), F.min(length)
    )
    time_grids = {}
    for folder, is_regular, origin_s, length_s in layouts.collect():
        if is_regular:
            time_grids[folder] = (origin_s, length_s)
        else:
            log.warning(
                "folder %s cannot be verified: its files are not equal, aligned intervals",
                folder,
            )
    verifiable = files.filter(F.col("folder").isin(list(time_grids)))
    return (
        verifiable.select(
            "folder", "segment", F.col("row_count").alias("expected_rows")
        ),
        time_grids,
    )


def check_segments(plan: MergePlan, outputs: Mapping[str, Location]) -> DataFrame:
    """Verify the row count and sort order of each segment (one input file's time span) in the merged outputs.

    Each sorted run is collapsed to one row on read, so only the run boundaries are shuffled.
    """
    expected, time_grids = _expected_segments(plan)
    stored = (
        _read_in_stored_order(outputs, time_grids)
        if time_grids
        else create_empty_df(expected.sparkSession, _STORED_ROW_SCHEMA)
    )
    sorted_runs = materialize(
        stored.mapInArrow(sorted_stretches, _SORTED_RUN_SCHEMA)
    ).withColumn("slice", position_slice("place"))

    ordering = Ordering(("output_no",), ("part", "slice"), ("place",))
    run_start_key = F.struct(
        "segment",
        F.col("pd_id").alias("last_pd_id"),
        F.col("capture_time").alias("last_time"),
    )
    is_backward_step = F.col("previous.segment") > F.col("segment")
    folder = F.lit(list(time_grids)).cast("array<string>")[F.col("output_no")]
    actual = (
        with_previous(sorted_runs, ordering, ["segment", "last_pd_id", "last_time"])
        .groupBy(folder.alias("folder"), "segment")
        .agg(
            F.sum("rows").alias("actual_rows"),
            F.count_if(is_backward_step).alias("backward_steps"),
            F.count_if(~is_backward_step & (F.col("previous") > run_start_key)).alias(
                "unsorted_rows"
            ),
        )
    )
    is_valid = (F.col("expected_rows") == F.col("actual_rows")) & (
        F.col("backward_steps") + F.col("unsorted_rows") == 0
    )
    return materialize(
        expected.join(actual, ["folder", "segment"], "full")
        .fillna(0)
        .withColumn("ok", is_valid)
    )


def summarize_folder_checks(segments: DataFrame) -> DataFrame:
    """Return each checked folder's pass/fail status and its first five error messages."""
    message = F.format_string(
        "segment %d has %d of %d rows, %d steps back in time and %d rows out of order",
        *("segment", "actual_rows", "expected_rows", "backward_steps", "unsorted_rows"),
    )
    rank = F.row_number().over(Window.partitionBy("folder").orderBy("ok", "segment"))
    reported_problem = F.when(
        ~F.col("ok") & (F.col("rank") <= _MAX_REPORTED_PROBLEMS),
        F.struct("rank", message.alias("text")),
    )
    return (
        segments.withColumn("rank", rank)
        .groupBy("folder")
        .agg(
            F.bool_and("ok").alias("ok"),
            F.sort_array(F.collect_list(reported_problem))["text"].alias("problems"),
        )
    )
