"""Validated, atomic output writes.

Each output is written to a hidden staging directory next to its target, read back to validate the row count, and
only then renamed into place. A failed or interrupted run therefore leaves no partial output.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fwdlake.errors import ConsistencyError
from fwdlake.locations import Location
from fwdlake.operators.skew import lookup_join
from fwdlake.session import create_empty_df, temporarily

log = logging.getLogger(__name__)

DESCRIPTION_FILE = "_description.json"

# Adjacent rows in sorted output are similar, so delta encoding is faster than dictionary encoding.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

# One scan per output adds planning time, whereas a shared scan needs a lookup to map each row to its output.
_MAX_SEPARATE_SCANS = 16

# An additional validation of the written rows, which raises to prevent publishing.
Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class OutputSpec:
    """An output's location, expected row count and optional metadata."""

    location: Location
    expected_rows: int
    description: Mapping[str, object] | None = None


def range_partition(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition by `sort_cols`, breaking ties by input partition ID so duplicates can span partitions."""
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
    )


def sort_for_write(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort rows so that part files, read in numeric order, follow `sort_cols`. No-op if `sort_cols` is empty."""
    return (
        range_partition(rows, sort_cols).sortWithinPartitions(*sort_cols)
        if sort_cols
        else rows
    )


def new_part_location(table: Location) -> Location:
    """Return a unique location for a new partition of an append-only table."""
    return table / f"part={datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_parquet(
    rows: DataFrame, location: Location, partition_by: str | None = None
) -> None:
    # Spark's default Parquet timestamps have no statistics, which prevents time filters from skipping row groups.
    with temporarily(
        rows.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        rows.write.options(**_PARQUET_OPTIONS).parquet(
            location.path, partitionBy=partition_by
        )


def read_parquet(location: Location, schema: StructType | str | None) -> DataFrame:
    reader = location.spark.read
    return (reader if schema is None else reader.schema(schema)).parquet(
        location.escaped
    )


def _check_row_count(target: Location, actual: int, expected: int) -> None:
    if actual != expected:
        raise ConsistencyError(
            f"{actual} rows were written for {target}, but {expected} were expected"
        )


def _preserve_failed_output(
    staging_dir: Location, schema: StructType, target: Location
) -> None:
    if not staging_dir.names("part-*"):
        staging_dir = staging_dir.parent / "nothing"
        write_parquet(create_empty_df(staging_dir.spark, schema), staging_dir)
    staging_dir.move_to(target)
    log.warning("what the failed run wrote is kept in %s", target)


def publish_parquet(
    rows: DataFrame,
    target: Location,
    expected_rows: int | None = None,
    check: Check | None = None,
    keep_failed: bool = False,
    stage_in: Location | None = None,
) -> int:
    """Write a new Parquet output and return its row count, which must match `expected_rows` (default: input count).

    With `keep_failed`, a failure still raises, but the staged output is moved to the target for inspection, even if
    it is empty.
    """
    target.require_new()
    metrics = Observation()
    with (stage_in or target.parent).staging() as staging_dir:
        try:
            write_parquet(
                (
                    rows.observe(metrics, F.count("*").alias("rows"))
                    if expected_rows is None
                    else rows
                ),
                staging_dir,
            )
            written_df = read_parquet(staging_dir, rows.schema)
            row_count = written_df.count()
            _check_row_count(
                target,
                row_count,
                metrics.get["rows"] if expected_rows is None else expected_rows,
            )
            if check is not None:
                check(written_df)
        except BaseException:
            if keep_failed:
                _preserve_failed_output(staging_dir, rows.schema, target)
            raise
        staging_dir.move_to(target)
    return row_count


def make_group_count_check(expected_df: DataFrame, group_col: str) -> Check:
    """Build a check that each `group_col` value in `expected_df` has the same row count in the written output."""

    def check(written_df: DataFrame) -> None:
        if (
            mismatch := expected_df.groupBy(group_col)
            .count()
            .subtract(written_df.groupBy(group_col).count())
            .first()
        ):
            raise ConsistencyError(
                f"{group_col} {mismatch[group_col]} was not written with its {mismatch['count']} rows"
            )

    return check


def publish_lines(lines: DataFrame, target: Location, expected_rows: int) -> int:
    """Write a single string column to a new directory of text files and return the line count."""
    target.require_new()
    with target.parent.staging() as staging_dir:
        lines.write.text(staging_dir.path)
        line_count = target.spark.read.text(staging_dir.escaped).count()
        _check_row_count(target, line_count, expected_rows)
        staging_dir.move_to(target)
    return line_count


def with_output_no(
    rows: DataFrame, label_col: str, labels: Iterable[Hashable]
) -> DataFrame:
    """Add `output_no`, the index of each row's `label_col` value in `labels`. Unmatched rows are dropped."""
    labels = list(labels)
    lookup = pa.table({label_col: labels, "output_no": range(len(labels))})
    schema = rows.select(label_col, F.lit(0).alias("output_no")).schema
    return lookup_join(
        rows,
        rows.sparkSession.createDataFrame(lookup, schema),
        [label_col],
        table_rows=len(labels),
    )


def read_outputs(
    outputs: Sequence[Location],
    schema: StructType | str,
    constants: Mapping[str, Sequence],
    *extra_cols: Column,
) -> DataFrame:
    """Read one or more outputs into one DataFrame, using a single scan when there are many.

    `constants` maps column names to add to their values, one per output. `extra_cols` are also added and may
    reference `_metadata`.
    """
    if len(outputs) <= _MAX_SEPARATE_SCANS:
        literals = (
            dict(zip(constants, map(F.lit, values)))
            for values in zip(*constants.values())
        )
        scans = (
            read_parquet(loc, schema).select("*", *extra_cols).withColumns(cols)
            for loc, cols in zip(outputs, literals)
        )
        return reduce(DataFrame.union, scans)
    spark = outputs[0].spark
    lookup_df = spark.createDataFrame(
        pa.table(
            {
                "_folder": [f"{loc.scanned_uri}/".encode() for loc in outputs],
                **constants,
            }
        )
    )
    # Slice the path as binary to avoid counting the characters of a long string for every row.
    path, name = (
        F.col(f"_metadata.file_{field}").cast("binary") for field in ("path", "name")
    )
    folder = F.substring(path, 1, F.length(path) - F.length(name)).alias("_folder")
    scan_df = (
        spark.read.schema(schema)
        .parquet(*(loc.escaped for loc in outputs))
        .select("*", *extra_cols, folder)
    )
    return lookup_join(scan_df, lookup_df, ["_folder"], "left", len(outputs)).drop(
        "_folder"
    )


def publish_outputs(
    rows: DataFrame,
    label_col: str,
    outputs: Mapping[Hashable, OutputSpec],
    replace: bool = False,
) -> DataFrame:
    """Write one Parquet output per label in a single pass, and read back their union with the label in `label_col`.

    The rows must already have an `output_no` column and be partitioned and sorted in the desired order. Nothing is
    published unless all row counts match. With `replace`, an existing output is renamed as a backup, never
    deleted.
    """
    output_df = rows.drop(label_col)
    file_schema = rows.drop(label_col, "output_no").schema
    if not outputs:
        return rows.select(label_col, *file_schema.names).limit(0)
    if not replace:
        for output in outputs.values():
            output.location.require_new()
    indexed_outputs = list(enumerate(outputs.values()))
    with indexed_outputs[0][1].location.parent.staging() as staging_dir:
        # Allow each task one concurrent writer per output so that Spark does not re-sort the rows.
        with temporarily(
            rows.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(len(outputs) + 1)},
        ):
            write_parquet(output_df, staging_dir, partition_by="output_no")
        row_counts = dict(
            read_parquet(staging_dir, output_df.schema)
            .groupBy("output_no")
            .count()
            .collect()
        )
        for index, output in indexed_outputs:
            _finalize_staged_output(
                staging_dir / f"output_no={index}",
                row_counts.get(index, 0),
                file_schema,
                output,
            )
        for index, output in indexed_outputs:
            _commit_staged_output(
                staging_dir / f"output_no={index}", output.location, replace
            )
    published_df = read_outputs(
        [output.location for output in outputs.values()],
        file_schema,
        {label_col: list(outputs)},
    )
    return published_df.select(
        F.col(label_col).cast(rows.schema[label_col].dataType), *file_schema.names
    )


def _finalize_staged_output(
    staging_dir: Location, row_count: int, schema: StructType | str, output: OutputSpec
) -> None:
    _check_row_count(output.location, row_count, output.expected_rows)
    if row_count == 0:
        write_parquet(create_empty_df(staging_dir.spark, schema), staging_dir)
    if output.description is not None:
        (staging_dir / DESCRIPTION_FILE).write_text(json.dumps(output.description))


def _commit_staged_output(
    staging_dir: Location, target: Location, replace: bool
) -> None:
    if replace and target.exists():
        backup_dir = target.parent / f"{target.name}.replaced-{uuid.uuid4().hex[:8]}"
        target.move_to(backup_dir)
        log.warning("the earlier %s is kept as %s", target, backup_dir)
    staging_dir.move_to(target)
