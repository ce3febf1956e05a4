"""Window functions that scale to arbitrarily large groups.

A standard window processes each group in a single task. These operators split a group into ordered slices and
evaluate the window within each slice. State from preceding slices (their last row or running total) is computed
from one summary row per slice and joined back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fwdlake.functions.columns import floor_div, total
from fwdlake.functions.times import MINUTE, period_index
from fwdlake.operators.lineage import (
    materialize,
    materialize_with_metric,
    materialize_if_expensive,
)
from fwdlake.operators.skew import HeavyKeys, lookup_join, get_max_group_rows

_MIN_PARTITION_ROWS = 8192
# The low bits of `monotonically_increasing_id` hold the row's offset within its partition.
_PARTITION_OFFSET_MASK = 2**33 - 1


@dataclass(frozen=True)
class Ordering:
    """Specification for grouping rows by `keys` and sorting them by `slices`, then `order`.

    `slices` are listed from coarse to fine, for example a file and a block of its rows. Keys must be non-null. A
    group with null slice values is not split and costs no more than a standard window.
    """

    keys: tuple[str, ...]
    slices: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False

    @property
    def cell(self) -> list[str]:
        """The key columns that identify one slice of one group."""
        return [*self.keys, *self.slices]

    @property
    def window(self) -> WindowSpec:
        """The window over the rows of one slice."""
        direction = F.desc if self.descending else F.asc
        return Window.partitionBy(*self.cell).orderBy(*map(direction, self.order))

    @property
    def of_slices(self) -> Ordering:
        """The ordering for the summary rows of the finest slice level."""
        return replace(self, slices=self.slices[:-1], order=self.slices[-1:])

    def summarize(self, df: DataFrame, agg_expr: Column) -> DataFrame:
        """Aggregate each slice into one row with a `_summary` column, skipping unsliced groups."""
        sliced_df = df.filter(F.col(self.slices[-1]).isNotNull())
        return sliced_df.groupBy(*self.cell).agg(agg_expr.alias("_summary"))


def position_slice(position: Column | str, bits: int = 19) -> Column:
    """Bucket a unique integer position into slices of at most 2 ** `bits` rows."""
    return F.shiftright(position, bits)


def with_previous(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    output_col: str = "previous",
) -> DataFrame:
    """Add a struct of `columns` from the previous row in the group (lag); null for the group's first row."""
    value = F.struct(*columns)
    lagged_df = df.withColumn(output_col, F.lag(value).over(ordering.window))
    if not ordering.slices:
        return lagged_df
    last_value = (F.min_by if ordering.descending else F.max_by)(
        value, F.struct(*ordering.order)
    )
    boundary_df = with_previous(
        ordering.summarize(df, last_value), ordering.of_slices, ["_summary"], "_before"
    )
    boundary_df = boundary_df.select(
        *ordering.cell, F.col("_before._summary").alias("_carried")
    )
    return (
        lagged_df.join(boundary_df, ordering.cell, "left")
        .withColumn(output_col, F.coalesce(output_col, "_carried"))
        .drop("_carried")
    )


def with_next(
    df: DataFrame, ordering: Ordering, columns: Sequence[str], output_col: str = "next"
) -> DataFrame:
    """Add a struct of `columns` from the next row in the group (lead); null for the group's last row."""
    return with_previous(
        df, replace(ordering, descending=not ordering.descending), columns, output_col
    )


def _compute_slice_offsets(slice_totals_df: DataFrame, ordering: Ordering) -> DataFrame:
    cumulative_df = with_running_total(
        slice_totals_df, ordering.of_slices, F.col("_summary"), "_sum"
    )
    return cumulative_df.select(
        *ordering.cell, (F.col("_sum") - F.col("_summary")).alias("_offset")
    )


def with_running_total(
    df: DataFrame, ordering: Ordering, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of a non-null `value` within each group, including rows tied with the current row."""
    cumulative_df = df.withColumn(output_col, F.sum(value).over(ordering.window))
    if not ordering.slices:
        return cumulative_df
    return (
        cumulative_df.join(
            _compute_slice_offsets(ordering.summarize(df, F.sum(value)), ordering),
            ordering.cell,
            "left",
        )
        .withColumn(output_col, F.col(output_col) + F.coalesce("_offset", F.lit(0)))
        .drop("_offset")
    )


def count_slice_rows(df: DataFrame, slice_keys: Sequence[str]) -> DataFrame:
    """Return the row count of each slice as `slice_rows`."""
    return df.groupBy(*slice_keys).agg(F.count("*").alias("slice_rows"))


def number_rows(
    df: DataFrame,
    ordering: Ordering,
    output_col: str,
    sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group and return all rows sorted ascending, ready to write.

    Slice columns must be non-null. Slice sizes determine each slice's starting row number and target partition, so
    the data is shuffled and sorted once, without sampling. Pass the result of `count_slice_rows` as `sizes_df` to
    skip the counting pass. Its extra columns are added to the output, and rows of slices missing from it are dropped.
    """
    spark = df.sparkSession
    slice_keys = tuple(ordering.cell)
    sizes_df, (slice_count, row_count) = materialize_with_metric(
        count_slice_rows(df, slice_keys) if sizes_df is None else sizes_df,
        F.array(F.count("*"), total("slice_rows")),
    )
    rows_per_partition = max(
        _MIN_PARTITION_ROWS,
        math.ceil(row_count / int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    global_ordering = (
        Ordering((), (), slice_keys)
        if slice_count <= get_max_group_rows(spark)
        else Ordering((), slice_keys[:-1], slice_keys[-1:])
    )
    min_start = F.min("_start")
    partition_map_df = (
        with_running_total(sizes_df, global_ordering, F.col("slice_rows"), "_start")
        .withColumn("_start", F.col("_start") - F.col("slice_rows"))
        .withColumn("_part", floor_div("_start", rows_per_partition).cast("int"))
        .withColumn(
            "_shift",
            min_start.over(Window.partitionBy("_part"))
            - min_start.over(Window.partitionBy(*ordering.keys)),
        )
        .drop("slice_rows")
    )
    return (
        lookup_join(df, partition_map_df, slice_keys, table_rows=slice_count)
        .repartitionById(max(1, math.ceil(row_count / rows_per_partition)), "_part")
        .sortWithinPartitions("_start", *ordering.order)
        .withColumn(
            output_col,
            F.col("_shift")
            + F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK),
        )
        .drop("_start", "_part", "_shift")
    )


def prepare_timelines(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, Ordering]:
    """Prepare many, mostly small groups for time-ordered windows; `order_cols` must start with a timestamp.

    Small groups are not sliced. Skewed groups are deduplicated and then sliced by minute. The `copies` column
    holds the number of input rows that each output row represents.
    """
    df = materialize_if_expensive(df)
    # Sorting by a hash first resolves nearly all comparisons without reading the wide key columns.
    ordering = Ordering(("_group", *keys), (), tuple(order_cols))
    hashed_df = df.withColumn("_group", F.xxhash64(*keys))
    one = F.lit(1).cast("bigint")
    heavy_keys = HeavyKeys(df, keys)
    if not heavy_keys:
        return hashed_df.withColumn("copies", one), ordering
    flagged_df = heavy_keys.with_tasks(hashed_df)
    is_heavy = F.col("_tasks").isNotNull()
    deduplicated_df = materialize(
        flagged_df.filter(is_heavy)
        .groupBy(*hashed_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    unsliced_df = (
        flagged_df.filter(~is_heavy)
        .drop("_tasks")
        .withColumns({"copies": one, "_slice": F.lit(None).cast("bigint")})
    )
    sliced_df = deduplicated_df.withColumn(
        "_slice", period_index(order_cols[0], MINUTE)
    )
    return unsliced_df.unionByName(sliced_df), replace(ordering, slices=("_slice",))
