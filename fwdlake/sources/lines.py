"""Readers for line-oriented inputs: directive files, ID lists, event logs, capture dumps and routing-table dumps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake import schemas
from fwdlake.locations import Location
from fwdlake.operators.lineage import materialize
from fwdlake.operators.ordered import Ordering, number_rows, position_slice
from fwdlake.session import create_empty_df
from fwdlake.sources.feeds import Feed
from fwdlake.sources.listing import (
    build_file_list,
    parse_part_number,
    scanned_file_name,
)
from fwdlake.tasks.files import numbered_lines

EVENT_FILE_PATTERN = "events-*.jsonl"
DUMP_NAME_PATTERN = r"(\d{4}-\d\d-\d\d)(?:\.[^/]*)?"
_GZIP_MAGIC = b"\x1f\x8b"


def _select_lines_with_split(df: DataFrame) -> DataFrame:
    split_offset = F.col("_metadata.file_block_start")
    return df.select(
        scanned_file_name().alias("file_name"),
        split_offset.alias("split"),
        F.col("value").alias("line"),
    )


def _with_position_in_split(lines: DataFrame) -> DataFrame:
    """Add each line's position within its split. Materialized eagerly, since a rescan may produce different splits."""
    indexed_df = materialize(lines.withColumn("place", F.monotonically_increasing_id()))
    return indexed_df.withColumn("slice", position_slice("place"))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` to lines that come directly from a file scan.

    Large uncompressed files are read in parallel splits, so line order is restored from the splits' byte offsets.
    """
    numbered_df = number_rows(
        _with_position_in_split(lines),
        Ordering(("file_name",), ("split", "slice"), ("place",)),
        "lines_before",
    )
    return numbered_df.select(
        "file_name", (F.col("lines_before") + 1).alias("line_no"), "line"
    )


def read_lines(folder: Location, names: Sequence[str]) -> DataFrame:
    """Read the named files in a directory as rows of `file_name`, `line_no` and `line`."""
    if not names:
        return create_empty_df(folder.spark, schemas.ARCHIVE_SCHEMAS["event_lines"])
    return with_line_numbers(
        _select_lines_with_split(
            folder.spark.read.text(
                [(folder / name).escaped for name in names], lineSep="\n"
            )
        )
    )


def read_part_file_lines(output: Location) -> DataFrame:
    """Read a text output in part file order, with a 0-based `line_no` that is continuous across files."""
    lines = _with_position_in_split(
        _select_lines_with_split(output.spark.read.text(output.escaped))
    ).withColumn("part", parse_part_number("file_name"))
    return number_rows(
        lines, Ordering((), ("part", "split", "slice"), ("place",)), "line_no"
    ).select("line_no", "line")


def read_file_lines(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read one file as numbered lines, detecting gzip compression from its magic bytes rather than its extension."""
    file = Location(spark, path)
    file.require_existing()
    is_gzipped = file.starts_with(_GZIP_MAGIC)
    if is_gzipped == file.name.endswith(".gz"):
        return read_lines(file.parent, [file.name])
    # Spark would infer the wrong codec from the extension. Materialize so this single-task read runs only once.
    return materialize(
        build_file_list(file.parent, [file.name])
        .withColumn("gzipped", F.lit(is_gzipped))
        .mapInArrow(numbered_lines, "line_no bigint, line binary")
        .select(
            F.lit(file.name).alias("file_name"), "line_no", F.col("line").cast("string")
        )
    )


def read_directive_lines(
    spark: SparkSession, path: str | PathLike, first_id: int = 0
) -> DataFrame:
    """Read one directive file with the columns of the archive's `directive_lines` table."""
    return read_file_lines(spark, path).withColumn(
        "first_id", F.lit(first_id).cast("bigint")
    )


def read_event_lines(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read the lines of a directory's event logs, returning an empty DataFrame if there are none."""
    folder = Location(spark, path)
    folder.require_existing()
    return read_lines(folder, folder.names(EVENT_FILE_PATTERN))


def stream_event_lines(
    spark: SparkSession, path: str | PathLike, files_per_batch: int = 24
) -> Feed:
    """Stream numbered lines from completed event log files as they arrive."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(
        Location(spark, path).escaped, lineSep="\n", pathGlobFilter=EVENT_FILE_PATTERN
    )
    return Feed(_select_lines_with_split(lines), with_line_numbers)


def read_dump_lines(
    spark: SparkSession, stored_path: str | PathLike, http_path: str | PathLike
) -> DataFrame:
    """Read the stored and HTTP dumps of the same observations, using the stored file's name as `dump_name`."""
    dump_dfs = [
        read_file_lines(spark, path).withColumn("side", F.lit(side))
        for side, path in (("stored", stored_path), ("http", http_path))
    ]
    return reduce(DataFrame.union, dump_dfs).withColumn(
        "dump_name", F.lit(Location(spark, stored_path).name)
    )


def read_id_list_lines(
    spark: SparkSession, paths: Sequence[str | PathLike]
) -> DataFrame:
    """Read ID lists, naming each after its file. A blank line is added per file so that empty files still appear."""
    id_list_dfs = []
    for file in (Location(spark, path) for path in paths):
        file.require_existing()
        lines = spark.read.text(file.escaped).union(spark.range(1).select(F.lit("")))
        id_list_dfs.append(
            lines.select(
                F.lit(file.name.removesuffix(".txt")).alias("list_name"),
                F.col("value").alias("line"),
            )
        )
    return reduce(DataFrame.union, id_list_dfs)


def read_rib_lines(
    spark: SparkSession, path: str | PathLike, dump_date: date
) -> DataFrame:
    """Read the pipe-delimited lines of one day's routing-table dump: a file or directory, optionally compressed."""
    dump = Location(spark, path)
    dump.require_existing()
    return spark.read.text(dump.escaped).select(
        F.lit(dump_date).alias("dump_date"), F.col("value").alias("line")
    )


def read_dated_rib_dumps(spark: SparkSession, dumps: Iterable[Location]) -> DataFrame:
    """Read dumps in a single scan. Each is a file or directory named by date, such as 2025-03-10.txt.gz."""
    if not (paths := [dump.escaped for dump in dumps]):
        return create_empty_df(spark, schemas.ARCHIVE_SCHEMAS["rib_lines"])
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    dump_date = F.regexp_extract(
        path_suffix, rf"\A(?:.*/)?{DUMP_NAME_PATTERN}(?:/.*)?\z", 1
    ).cast("date")
    return spark.read.text(paths).select(
        dump_date.alias("dump_date"), F.col("value").alias("line")
    )
