"""Deterministic selection of capture rows by time range, directive, offset and limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.functions.columns import with_pushdown_barrier, floor_div
from fwdlake.functions.sampling import bucket_limit, in_sample
from fwdlake.functions.text import parse_uint32, strip
from fwdlake.functions.times import timestamp_literal
from fwdlake.model.manifest import get_accepted_files, file_order_window
from fwdlake.model.observations import with_capture_time
from fwdlake.operators.lineage import materialize_with_count
from fwdlake.operators.ordered import Ordering, number_rows, position_slice
from fwdlake.operators.skew import lookup_join, can_broadcast
from fwdlake.sources.captures import CaptureSource


@dataclass(frozen=True)
class DirectiveChoice:
    """Filter directives by `ids` (integers or a DataFrame of `pd_id`) or by sampling. Keeps all by default."""

    ids: Sequence[int] | DataFrame | None = None
    percent: float | None = None
    seed: int = 0

    def __post_init__(self):
        if self.percent is not None:
            bucket_limit(self.percent)
            if self.ids is not None:
                raise InvalidInputError(
                    "directives are chosen either by a list of ids or by a percentage, not by both"
                )

    def apply(self, df: DataFrame, id_column: str = "pd_id") -> DataFrame:
        if isinstance(self.ids, DataFrame):
            return lookup_join(
                df,
                self.ids.select(F.col("pd_id").alias(id_column)),
                [id_column],
                "left_semi",
            )
        if self.ids is not None:
            return df.filter(F.col(id_column).isin(list(self.ids)))
        return (
            df
            if self.percent is None
            else df.filter(in_sample(id_column, self.percent, self.seed))
        )


@dataclass(frozen=True)
class Selection:
    """Row selection criteria: a directive filter, a [start, end) capture time range, an `offset` and a `limit`.

    Offset and limit apply to each folder's matching rows in file order. A `Fraction` is a proportion of those rows.
    """

    directives: DirectiveChoice = DirectiveChoice()
    start: datetime | None = None
    end: datetime | None = None
    offset: int | Fraction = 0
    limit: int | Fraction | None = None

    def __post_init__(self):
        if any(
            bound is not None and bound.tzinfo is None
            for bound in (self.start, self.end)
        ):
            raise InvalidInputError("the start and the end need a time zone")
        if self.start is not None and self.end is not None and self.start >= self.end:
            raise InvalidInputError(
                f"the start {self.start} is not before the end {self.end}"
            )
        if self.offset < 0 or (self.limit is not None and self.limit < 0):
            raise InvalidInputError("the offset and the limit cannot be negative")

    @property
    def is_sliced(self) -> bool:
        return self.offset != 0 or self.limit is not None

    def files_of(self, source: CaptureSource) -> DataFrame:
        """Return accepted files whose interval overlaps the time range. Late-arriving rows elsewhere are ignored."""
        files = get_accepted_files(source.files)
        if self.start is not None:
            files = files.filter(F.col("interval_end") > timestamp_literal(self.start))
        if self.end is not None:
            files = files.filter(F.col("interval_start") < timestamp_literal(self.end))
        return files

    def settled(self, source: CaptureSource) -> Selection:
        """Return an equivalent selection for this source, with sampled IDs precomputed if they can be broadcast.

        Each directive has many rows, and an ID lookup is much cheaper than rehashing the ID on every pass.
        """
        if self.directives.percent in (None, 100):
            return self
        ids = (
            source.rows_of(self.files_of(source).select("file_path"))
            .select("pd_id")
            .distinct()
        )
        # The barrier stops the optimizer from pushing the predicate down and evaluating it on every capture row.
        is_sampled = with_pushdown_barrier(
            in_sample("pd_id", self.directives.percent, self.directives.seed)
        )
        sampled_ids, sample_count = materialize_with_count(
            ids.withColumn("drawn", is_sampled).filter("drawn").drop("drawn")
        )
        if not can_broadcast(sampled_ids, sample_count):
            return self
        return replace(self, directives=DirectiveChoice(sampled_ids))

    def matching(self, source: CaptureSource, files: DataFrame) -> DataFrame:
        """Read the rows in `files` that match the directive filter and time range, adding `capture_time`."""
        df = with_capture_time(source.rows_of(files, self.directives.apply))
        if self.start is not None:
            df = df.filter(F.col("capture_time") >= timestamp_literal(self.start))
        if self.end is not None:
            df = df.filter(F.col("capture_time") < timestamp_literal(self.end))
        return df


def _resolve_row_count(amount: int | Fraction, total_rows: Column) -> Column:
    return (
        floor_div(total_rows * amount.numerator, amount.denominator)
        if isinstance(amount, Fraction)
        else F.lit(amount)
    )


def allocate_offset_and_limit(
    files: DataFrame, counts: DataFrame, selection: Selection
) -> DataFrame:
    """Distribute the offset and limit across files using `matching_rows`. Files absent from `counts` have none."""
    matching_rows = F.col("matching_rows")
    folder_total = F.sum(matching_rows).over(Window.partitionBy("folder"))
    start = _resolve_row_count(selection.offset, folder_total)
    stop = (
        folder_total + start
        if selection.limit is None
        else start + _resolve_row_count(selection.limit, folder_total)
    )

    def count_rows_up_to(position: Column) -> Column:
        return F.greatest(
            F.least(position - F.col("rows_before"), matching_rows), F.lit(0)
        )

    return (
        files.join(counts, "file_path", "left")
        .fillna({"matching_rows": 0})
        .withColumn(
            "rows_before",
            F.sum(matching_rows).over(file_order_window()) - matching_rows,
        )
        .select(
            "file_path",
            "folder",
            "rows_before",
            matching_rows,
            count_rows_up_to(start).alias("skipped_rows"),
            (count_rows_up_to(stop) - count_rows_up_to(start)).alias("taken_rows"),
        )
    )


def plan_selection(source: CaptureSource, selection: Selection) -> DataFrame:
    """Build a read plan with each file's matching, skipped and selected row counts and its preceding match count."""
    files = selection.files_of(source)
    matching_df = selection.matching(source, files.select("file_path"))
    return allocate_offset_and_limit(
        files,
        matching_df.groupBy("file_path").agg(F.count("*").alias("matching_rows")),
        selection,
    )


def read_selected_rows(
    source: CaptureSource,
    selection: Selection,
    plan: DataFrame,
    add_row_numbers: bool = False,
) -> DataFrame:
    """Read the rows selected by `plan`, including the plan's columns.

    `add_row_numbers` adds `row_no`, the row's position among its folder's matches. Otherwise, positions are computed
    only for files that contain an offset or limit boundary. Files with no selected rows are not read.
    """
    selected_files = plan.filter(F.col("taken_rows") > 0)

    def read_row_range(files: DataFrame) -> DataFrame:
        df = selection.matching(source, files).withColumn(
            "slice", position_slice("row_pos")
        )
        position = F.col("place")
        skipped_rows = F.col("skipped_rows")
        return (
            number_rows(
                df,
                Ordering(("rows_before", "folder"), ("slice",), ("row_pos",)),
                "place",
            )
            .filter(
                (position >= skipped_rows)
                & (position < skipped_rows + F.col("taken_rows"))
            )
            .withColumn("row_no", F.col("rows_before") + position)
        )

    if add_row_numbers:
        return read_row_range(selected_files)
    if not selection.is_sliced:
        return selection.matching(source, selected_files)
    is_partial = F.col("taken_rows") < F.col("matching_rows")
    full_file_rows = selection.matching(source, selected_files.filter(~is_partial))
    return full_file_rows.union(
        read_row_range(selected_files.filter(is_partial)).select(
            *full_file_rows.columns
        )
    )


def _parse_id_list_entries(lines: DataFrame) -> DataFrame:
    entry = F.col("entry")
    return (
        lines.select("list_name", strip("line").alias("entry"))
        .withColumn("entry", F.when((entry != "") & ~entry.startswith("#"), entry))
        .withColumn("pd_id", parse_uint32(entry))
    )


def validate_id_lists(lines: DataFrame) -> DataFrame:
    """Return each `list_name` with its validation `problem`, or null if the list is valid."""
    invalid_line_error = F.min(
        F.when(F.col("pd_id").isNull(), F.concat(F.lit("invalid line: "), "entry"))
    )
    empty_list_error = F.when(F.count("entry") == 0, "no ids")
    return (
        _parse_id_list_entries(lines)
        .groupBy("list_name")
        .agg(F.coalesce(invalid_line_error, empty_list_error).alias("problem"))
    )


def listed_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct (`list_name`, `pd_id`) pairs from valid lists, skipping blank lines and # comments."""
    ids = _parse_id_list_entries(lines).select("list_name", "pd_id").dropna().distinct()
    invalid_lists = (
        validate_id_lists(lines)
        .filter(F.col("problem").isNotNull())
        .select("list_name")
    )
    return lookup_join(ids, invalid_lists, ["list_name"], "left_anti")
