"""Load directive files into tables and export tables as directive files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.locations import Location
from fwdlake.model import directives as model
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import DIRECTIVE_COLUMNS
from fwdlake.sinks.outputs import publish_lines, with_output_no
from fwdlake.sinks.warehouse import Warehouse, require_columns, make_table_name
from fwdlake.sources.lines import read_directive_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The number of lines written and the number of directives skipped per unsupported protocol."""

    lines: int
    unsupported: dict[int, int]


def _format_line_error(row: Row) -> str:
    return f"{row.file_name}, line {row.line_no} (directive {row.pd_id}): invalid {row.reason}"


def _read_until_error(
    spark: SparkSession, path: str | PathLike, first_id: int
) -> tuple[DataFrame, int, str | None]:
    """Return the directives before a file's first invalid line, their count, and an error message or None."""
    if first_id < 0:
        raise InvalidInputError("the first id cannot be negative")
    validated, line_count = materialize_with_count(
        model.validate_lines(read_directive_lines(spark, path, first_id))
    )
    directives = validated.select(*DIRECTIVE_COLUMNS)
    if rejected := model.get_first_rejected_lines(validated).first():
        return (
            directives.filter(F.col("pd_id") < rejected.pd_id),
            rejected.pd_id - first_id,
            _format_line_error(rejected),
        )
    return directives, line_count, None if line_count else f"{path} holds no directives"


def read_valid_file(
    spark: SparkSession, path: str | PathLike, first_id: int = 0
) -> tuple[DataFrame, int]:
    """Return a plain or gzip file's directives and their count. Raise if it is empty or has an invalid line."""
    directives, directive_count, error = _read_until_error(spark, path, first_id)
    if error:
        raise InvalidInputError(error)
    return directives, directive_count


def load_file(
    warehouse: Warehouse,
    path: str | PathLike,
    table: str,
    first_id: int = 0,
    keep_failed: bool = False,
) -> int:
    """Load one directive file into a new table and return the number of directives.

    With `keep_failed`, an invalid file still raises, but the rows before its first invalid line are written.
    """
    with warehouse.run("load-directives", table, file=path, first_id=first_id):
        warehouse.require_new(table)
        directives, directive_count, error = _read_until_error(
            warehouse.spark, path, first_id
        )
        if keep_failed or not error:
            warehouse.create(
                table, directives, ["pd_id"], directive_count, keep_failed=keep_failed
            )
        if error:
            raise InvalidInputError(error)
        return directive_count


def load_each_file(
    warehouse: Warehouse, lines: DataFrame, base_name: str, keep_failed: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load multiple files like `load_file`, in one pass, each into a new table `<base_name>_<file name>`.

    Files fail independently, and the run log gets one row per file. Returns the rows of all tables with their
    `file_name`, and the first invalid line of each failed file.
    """
    with warehouse.run(
        "load-directives", base_name, keep_failed=keep_failed
    ) as table_errors:
        tables = {
            name: make_table_name(base_name, name)
            for (name,) in sorted(lines.select("file_name").distinct().collect())
        }
        warehouse.require_new(*tables.values())
        validated = materialize(model.validate_lines(lines))
        first_rejected = warehouse.report(
            base_name, "refused_files", model.get_first_rejected_lines(validated)
        )
        cutoffs = first_rejected.select("file_name", F.col("line_no").alias("stop"))
        is_before_cutoff = F.col("stop").isNull() | (F.col("line_no") < F.col("stop"))
        valid_rows = lookup_join(
            validated, cutoffs, ["file_name"], "left", len(tables)
        ).filter(is_before_cutoff)
        row_counts = dict(valid_rows.groupBy("file_name").count().collect())
        file_errors = {
            name: f"{name} holds no directives"
            for name in tables
            if name not in row_counts
        }
        file_errors.update(
            (row.file_name, _format_line_error(row)) for row in first_rejected.collect()
        )
        target_tables = {
            name: table
            for name, table in tables.items()
            if keep_failed or name not in file_errors
        }
        rows = with_output_no(
            valid_rows.select("file_name", *DIRECTIVE_COLUMNS),
            "file_name",
            target_tables,
        )
        loaded = warehouse.create_each(
            target_tables, rows, "file_name", ["pd_id"], row_counts
        )
        table_errors.update(
            (table, file_errors.get(name)) for name, table in tables.items()
        )
        return loaded, first_rejected


def get_valid_directives(
    warehouse: Warehouse, lines: DataFrame, table: str
) -> DataFrame:
    """Return the directives from valid files with their `file_name`, and report invalid or empty files."""
    validated = materialize(model.validate_lines(lines))
    warehouse.report(table, "refused_files", model.get_first_rejected_lines(validated))
    input_files, non_empty_files = (
        df.select("file_name").distinct() for df in (lines, validated)
    )
    warehouse.report(table, "empty_files", input_files.subtract(non_empty_files))
    return model.get_loadable_directives(validated)


def load_files(warehouse: Warehouse, lines: DataFrame, table: str) -> int:
    """Load all valid files, each with its own `first_id`, into one new table."""
    with warehouse.run("load-directives", table):
        warehouse.require_new(table)
        directives = get_valid_directives(warehouse, lines, table)
        return warehouse.create(
            table, directives, ["pd_id", "file_name"], directives.count()
        )


def load_with_source_ids(
    warehouse: Warehouse, lines: DataFrame, table: str, strict: bool = False
) -> int:
    """Load exported directive files with line numbers as ids, preserving each line's id from its source table.

    Ids are zero-based line positions, so a blank line also invalidates its file. Rejected files are reported
    and skipped, or fail the load if `strict` is set.
    """
    with warehouse.run("load-source-directives", table):
        warehouse.require_new(table)
        parsed = materialize(
            model.parse_lines(lines).withColumn("pd_id", F.col("line_no") - 1)
        )
        rejected, rejected_count = materialize_with_count(
            model.get_first_rejected_lines(parsed)
        )
        if strict and rejected_count:
            raise InvalidInputError(_format_line_error(rejected.first()))
        warehouse.report(table, "refused_files", rejected)
        valid_lines, valid_directives = (
            lookup_join(df, rejected, ["file_name"], "left_anti", rejected_count)
            for df in (lines, parsed)
        )
        rows = valid_directives.select(
            "file_name",
            F.col("pd_id").alias("probing_directive_id"),
            F.col("written_id").alias("source_probing_directive_id"),
            "agent_id",
            F.col("written_ip_version").alias("ip_version"),
            "protocol",
            F.col("destination_addr").alias("destination_address"),
            "near_ttl",
        )
        return warehouse.create(
            table, rows, ["probing_directive_id", "file_name"], valid_lines.count()
        )


def export(directives: DataFrame, output_path: str | PathLike) -> ExportResult:
    """Write a directive or cover table as JSON Lines for the controller. Only ICMP directives can be exported."""
    target = Location(directives.sparkSession, output_path)
    target.require_new()
    require_columns(directives, DIRECTIVE_COLUMNS[:6], "directive")
    counts = dict(
        directives.groupBy("protocol").agg(F.count_distinct("pd_id")).collect()
    )
    unsupported = {
        protocol: count
        for protocol, count in counts.items()
        if protocol not in model.EXPORTABLE_PROTOCOLS
    }
    for protocol, count in unsupported.items():
        log.warning(
            "%d directives with the unsupported protocol %d are left out",
            count,
            protocol,
        )
    lines = (
        model.export_lines(directives).sortWithinPartitions("line_no").select("line")
    )
    return ExportResult(
        publish_lines(lines, target, sum(counts.values()) - sum(unsupported.values())),
        unsupported,
    )
