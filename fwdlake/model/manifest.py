"""Capture file validation based only on file names and footer metadata. All inputs have one row per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fwdlake.functions.times import add_seconds, seconds_between
from fwdlake.model.observations import CAPTURE_FORMAT


def file_order_window() -> WindowSpec:
    """Return a window that orders each folder's files by footer start time, breaking ties by path."""
    return Window.partitionBy("folder").orderBy("interval_start", "file_path")


def with_status(files: DataFrame) -> DataFrame:
    """Add each file's validation `status`, and its `interval_end` if the status is "ok"."""
    is_finalized = F.col("file_name").startswith("fies2a-") & F.col(
        "file_name"
    ).endswith(".parquet")
    status = (
        F.when(~is_finalized, "ignored")
        .when(~F.col("format").eqNullSafe(CAPTURE_FORMAT), "bad_format")
        .when(F.col("interval_start").isNull(), "bad_start")
        .when(F.col("interval_seconds") > 0, "ok")
        .otherwise("bad_length")
    )
    interval_end = F.when(
        F.col("status") == "ok",
        add_seconds("interval_start", F.col("interval_seconds")),
    )
    return files.withColumn("status", status).withColumn("interval_end", interval_end)


def _has_invalid_status() -> Column:
    return ~F.col("status").isin("ok", "ignored")


def get_accepted_files(files: DataFrame) -> DataFrame:
    """Return the finalized capture files, excluding folders in which any of them has invalid metadata."""
    is_folder_invalid = F.bool_or(_has_invalid_status()).over(
        Window.partitionBy("folder")
    )
    validated_df = with_status(files).withColumn("spoiled", is_folder_invalid)
    return validated_df.filter((F.col("status") == "ok") & ~F.col("spoiled")).drop(
        "spoiled", "status"
    )


def validate_folders(files: DataFrame) -> DataFrame:
    """Return each `folder` with the `problem` that prevents loading it, or null if it is valid."""
    first_file_error = F.min(
        F.when(_has_invalid_status(), F.concat_ws(": ", "file_name", "status"))
    )
    empty_folder_error = F.when(
        F.count_if(F.col("status") == "ok") == 0, "no capture files"
    )
    return (
        with_status(files)
        .groupBy("folder")
        .agg(F.coalesce(first_file_error, empty_folder_error).alias("problem"))
    )


def get_folder_statuses(files: DataFrame) -> DataFrame:
    """Return the `status` of each `folder`: "ok", "refused" (invalid metadata) or "empty" (no finalized captures)."""
    status = (
        F.when(F.bool_or(_has_invalid_status()), "refused")
        .when(F.bool_or(F.col("status") == "ok"), "ok")
        .otherwise("empty")
    )
    return with_status(files).groupBy("folder").agg(status.alias("status"))


def find_gaps_and_overlaps(files: DataFrame) -> DataFrame:
    """Return valid files whose interval does not start exactly where the folder's previous valid file ends."""
    start = F.col("interval_start")
    previous_end = F.col("previous_end")
    return (
        with_status(files)
        .filter(F.col("status") == "ok")
        .withColumn("previous_path", F.lag("file_path").over(file_order_window()))
        .withColumn("previous_end", F.lag("interval_end").over(file_order_window()))
        .filter(start != previous_end)
        .select(
            "file_path",
            "folder",
            "previous_path",
            F.when(start > previous_end, "gap").otherwise("overlap").alias("kind"),
            previous_end,
            start.alias("next_start"),
            F.abs(seconds_between(previous_end, start)).alias("seconds_apart"),
        )
    )
