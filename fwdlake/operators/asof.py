"""Skew-tolerant as-of (point-in-time) join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fwdlake.functions.columns import floor_div
from fwdlake.functions.times import HOUR, period_index
from fwdlake.operators.lineage import (
    materialize_with_count,
    materialize_with_metric,
    materialize_if_expensive,
)
from fwdlake.operators.ordered import Ordering, with_running_total
from fwdlake.operators.sizing import TASK_ROWS_CONF
from fwdlake.operators.skew import lookup_join, get_max_group_rows

_MIN_TASK_ROWS = 8192


def _add_initial_states(
    changes: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a null-timestamp change to each (key, slice) cell that carries forward the state from earlier slices."""
    cell_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        changes.unionByName(cells.select(*cell_keys), allowMissingColumns=True)
        .groupBy(*cell_keys)
        .agg(F.max_by("state", "_time").alias("state"))
        .select(
            *cell_keys,
            F.last("state", ignorenulls=True).over(preceding_window).alias("state"),
        )
    )
    return changes.unionByName(initial_states, allowMissingColumns=True)


def _compute_cell_offsets(
    probe_df: DataFrame, changes: DataFrame, cell_keys: tuple[str, ...]
) -> tuple[DataFrame, int, int]:
    """Return the offsets of the cells that have probe rows, the number of such cells, and their total row count.

    Each cell spans a contiguous range ending at `_end`: one position per change, followed by its `_size` probe rows.
    """
    counts, cell_count = materialize_with_count(
        probe_df.select(*cell_keys, F.lit(True).alias("_is_probe"))
        .union(changes.select(*cell_keys, F.lit(False)))
        .groupBy(*cell_keys)
        .agg(F.count_if("_is_probe").alias("_size"), F.count("*").alias("_places"))
        .filter(F.col("_size") > 0)
    )
    fits_single_group = cell_count <= get_max_group_rows(probe_df.sparkSession)
    ordering = (
        Ordering((), (), cell_keys)
        if fits_single_group
        else Ordering((), cell_keys[:-1], cell_keys[-1:])
    )
    cells = with_running_total(counts, ordering, F.col("_places"), "_end").drop(
        "_places"
    )
    cells, total_rows = materialize_with_metric(cells, F.max("_end"))
    return cells, cell_count, total_rows or 0


def _plan_partitions(spark: SparkSession, total_rows: int) -> tuple[int, int, int]:
    """Return the task count, buckets per task and rows per bucket for partitioning `total_rows` rows."""
    max_group_rows = get_max_group_rows(spark)
    rows_per_partition = math.ceil(
        total_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    rows_per_task = min(
        max(rows_per_partition, min(_MIN_TASK_ROWS, max_group_rows)),
        int(spark.conf.get(*TASK_ROWS_CONF)),
    )
    buckets_per_task = math.ceil(rows_per_task / max_group_rows)
    return (
        max(1, math.ceil(total_rows / rows_per_task)),
        buckets_per_task,
        math.ceil(rows_per_task / buckets_per_task),
    )


def asof_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_column: str,
    slice_s: int = HOUR,
) -> DataFrame:
    """Join each row to the `state` of its key's latest change at or before `time_column`, or null if there is none.

    `changes` must have the join keys, a `since` timestamp that is unique per key, and a non-null `state` struct.

    Rows and changes are sorted together, so the cost does not depend on how many changes a row could match.
    To handle skew, rows are grouped into cells by key and time slice, so no task has to process an entire key.
    The ordered cells are range-partitioned into equal-sized buckets (`_lane`), and each cell's changes are replicated
    to all of its buckets. Each task processes adjacent buckets, so similar rows are shuffled together and compress well.
    """
    df = materialize_if_expensive(df)
    cell_keys = (*keys, "_slice")
    probe_df = df.withColumn("_slice", period_index(time_column, slice_s))
    changes = changes.select(
        *keys,
        period_index("since", slice_s).alias("_slice"),
        F.col("since").alias("_time"),
        "state",
    )
    cells, cell_count, total_rows = _compute_cell_offsets(probe_df, changes, cell_keys)
    task_count, buckets_per_task, rows_per_bucket = _plan_partitions(
        df.sparkSession, total_rows
    )

    size = F.col("_size")
    start = F.col("_end") - F.col("_size")
    # Rows with a null join key match no cell and no change, so they can go in any bucket.
    salt = F.xxhash64(*df.columns, F.spark_partition_id())
    probe_bucket = floor_div(
        F.coalesce(start + F.pmod("_draw", size), F.pmod("_draw", F.lit(total_rows))),
        rows_per_bucket,
    )
    cell_buckets = F.explode(
        F.sequence(
            floor_div(start, rows_per_bucket),
            floor_div(start + size - 1, rows_per_bucket),
        )
    )
    salted_df = lookup_join(
        probe_df.withColumn("_draw", salt), cells, cell_keys, "left", cell_count
    )
    cell_changes = lookup_join(
        _add_initial_states(changes, cells, keys), cells, cell_keys, "inner", cell_count
    )
    bucketed_df = (
        salted_df.select(*df.columns, probe_bucket.alias("_lane"))
        .unionByName(
            cell_changes.select(
                *cell_keys,
                F.col("_time").alias(time_column),
                "state",
                cell_buckets.alias("_lane"),
            ),
            allowMissingColumns=True,
        )
        .withColumn("_task", floor_div("_lane", buckets_per_task).cast("int"))
        .repartitionById(task_count, "_task")
    )

    # Initial states have null timestamps, so they sort first. Derived columns are added only after the shuffle.
    bucket_window = Window.partitionBy("_group", "_task", "_lane", *cell_keys).orderBy(
        time_column, "_is_probe"
    )
    latest_state = F.last("state", ignorenulls=True).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumn("_is_probe", F.col("_slice").isNull())
        .withColumn("_slice", F.coalesce("_slice", period_index(time_column, slice_s)))
        .withColumn("_group", F.xxhash64("_lane", *cell_keys))
        .withColumn("state", latest_state)
        .filter("_is_probe")
        .select(*df.columns, "state")
    )
