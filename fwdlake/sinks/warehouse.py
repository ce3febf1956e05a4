"""A directory of named Parquet tables, with a log of the runs that produced them."""

from __future__ import annotations

import hashlib
import json
import logging
import re
import socket
import time
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fwdlake import __version__
from fwdlake.errors import InvalidInputError
from fwdlake.functions.times import timestamp_literal
from fwdlake.locations import Location
from fwdlake.operators.lineage import new_scratch_path
from fwdlake.operators.sizing import scale_parallelism
from fwdlake.sinks.incremental import VersionedTable
from fwdlake.sinks.outputs import (
    Check,
    OutputSpec,
    sort_for_write,
    range_partition,
    new_part_location,
    publish_outputs,
    publish_parquet,
    read_parquet,
    write_parquet,
)
from fwdlake.sinks.reports import report, get_report_location

log = logging.getLogger(__name__)

RUN_LOG = "run_log"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

# Row-wise conversion to the output schema. It runs after the sort, so the columns it adds are not shuffled or sorted.
Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def make_table_name(prefix: str, label: object) -> str:
    """Build a table name from a prefix and a label, such as a folder name. Distinct labels get distinct names."""
    suffix = re.sub(r"[^A-Za-z0-9_]", "_", str(label))[:100]
    if suffix != str(label):
        suffix += "_" + hashlib.sha256(str(label).encode()).hexdigest()[:8]
    return f"{prefix}_{suffix}"


def quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


def require_columns(
    rows: DataFrame, required_columns: Sequence[str], role: str
) -> None:
    missing = [name for name in required_columns if name not in rows.columns]
    if missing:
        raise InvalidInputError(
            f"the {role} table lacks the columns {', '.join(missing)}"
        )


class Warehouse:
    """Stores each table as a Parquet directory under `root` that any Spark job can read or register in a catalog."""

    def __init__(self, spark: SparkSession, root: str | PathLike):
        self.spark = spark
        self.root = Location(spark, root)
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    def location(self, table: str) -> Location:
        """Validate the table name and return its location, whether or not the table exists."""
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise InvalidInputError(
                f"{table!r} is no valid table name: use letters, digits and _, and no digit first"
            )
        return self.root / table

    def exists(self, table: str) -> bool:
        return self.location(table).exists()

    def require_new(self, *tables: str) -> None:
        for table in tables:
            if table == RUN_LOG or self.exists(table):
                raise InvalidInputError(f"table {table} already exists")

    def read(self, table: str) -> DataFrame:
        """Read a table: all parts of an append-only table, or the latest version of a versioned table."""
        location = self.location(table)
        if not location.exists():
            raise InvalidInputError(f"table {table} does not exist")
        if VersionedTable(location).latest() is not None:
            return VersionedTable(location).read()
        df = read_parquet(location, self._schemas.get(table))
        return df.drop("part") if location.names("part=*") else df

    def resolve(self, table: str | DataFrame) -> DataFrame:
        """Read a table by name, or return a given DataFrame unchanged."""
        return self.read(table) if isinstance(table, str) else table

    def create(
        self,
        table: str,
        rows: DataFrame,
        sort_columns: Sequence[str] = (),
        expected_rows: int | None = None,
        transform: Transform = _identity,
        keep_failed: bool = False,
    ) -> int:
        """Write a new table sorted by `sort_columns`, then validate and return its row count.

        With `keep_failed`, any output written before a failure remains readable under the table name.
        """
        self.require_new(table)
        with scale_parallelism(rows.sparkSession, expected_rows or 0):
            rows, target = transform(sort_for_write(rows, sort_columns)), self.location(
                table
            )
            return self._publish(
                table,
                target,
                rows,
                expected_rows=expected_rows,
                keep_failed=keep_failed,
            )

    def create_each(
        self,
        tables: Mapping[Hashable, str],
        rows: DataFrame,
        label_column: str,
        sort_columns: Sequence[str],
        expected_rows: Mapping[Hashable, int],
        transform: Transform = _identity,
    ) -> DataFrame:
        """Create a sorted, validated table per label and return their union, with the label in `label_column`.

        `rows` must have been passed through `with_output_no` for the same labels.
        """
        self.require_new(*tables.values())
        outputs = {
            label: OutputSpec(self.location(table), expected_rows.get(label, 0))
            for label, table in tables.items()
        }
        with scale_parallelism(
            rows.sparkSession, sum(output.expected_rows for output in outputs.values())
        ):
            sorted_df = range_partition(
                rows, ["output_no", *sort_columns]
            ).sortWithinPartitions(*sort_columns)
            return publish_outputs(transform(sorted_df), label_column, outputs)

    def report(
        self, table: str, topic: str, findings: DataFrame, level: int = logging.WARNING
    ) -> DataFrame:
        """Write and log the findings collected while building a table."""
        return report(topic, findings, self.location(table), level)

    def findings(self, table: str, topic: str) -> DataFrame:
        """Read all findings reported for a table and topic. The `part` column identifies the run."""
        folder = get_report_location(self.location(table), topic)
        folder.require_existing()
        return read_parquet(folder, None)

    def quarantine(self, table: str, rows: DataFrame) -> int:
        """Write rejected rows to `<table>_quarantine` and return their count."""
        count = self.create(quarantine_table_name(table), rows)
        if count:
            log.warning(
                "%d rows are set aside in %s", count, quarantine_table_name(table)
            )
        return count

    def append(
        self,
        table: str,
        rows: DataFrame,
        sort_columns: Sequence[str] = (),
        check: Check | None = None,
        keep_failed: bool = False,
    ) -> int:
        """Atomically add the rows as a new part of an append-only table, creating the table if needed.

        `keep_failed` applies only to the first part, so a failed append never corrupts an existing table.
        """
        if not self.exists(table):
            self.require_new(table)
        elif (
            not self.location(table).names("part=*")
            or self.read(table).dtypes != rows.dtypes
        ):
            raise InvalidInputError(
                f"table {table} holds something else and cannot be appended to"
            )
        else:
            keep_failed = False
        part = new_part_location(self.location(table))
        return self._publish(
            table,
            part,
            sort_for_write(rows, sort_columns),
            check=check,
            keep_failed=keep_failed,
        )

    @contextmanager
    def together(self) -> Iterator[Warehouse]:
        """Yield a staging warehouse whose tables are committed to this one only if the whole block succeeds."""
        with self.root.staging() as staging_dir:
            staging_warehouse = Warehouse(self.spark, staging_dir.path)
            yield staging_warehouse
            tables = staging_dir.names()
            self.require_new(*tables)
            for table in tables:
                staging_warehouse.location(table).move_to(self.location(table))
            self._schemas.update(staging_warehouse._schemas)

    @contextmanager
    def run(
        self, operation: str, table: str, **arguments: object
    ) -> Iterator[dict[str, str | None]]:
        """Record the enclosed operation in the run log, whether it succeeds, fails or is interrupted.

        To log per-table outcomes, map each table to its error message (None on success) in the yielded dictionary.
        """
        started_at = datetime.now(UTC)
        start_monotonic = time.monotonic()
        errors = {}
        try:
            yield errors
        except BaseException as exc:
            errors[table] = str(exc) or type(exc).__name__
            raise
        finally:
            self._log_run(
                errors or {table: None},
                time=timestamp_literal(started_at),
                operation=operation,
                table_name=F.col("table_name"),
                arguments=json.dumps(arguments, default=str, sort_keys=True),
                status=F.when(F.col("error").isNull(), "ok").otherwise("failed"),
                error=F.col("error"),
                duration_s=time.monotonic() - start_monotonic,
                version=__version__,
                os_user=F.current_user(),
                host=socket.gethostname(),
            )

    def _publish(
        self, table: str, target: Location, rows: DataFrame, **options: object
    ) -> int:
        row_count = publish_parquet(rows, target, stage_in=self.root, **options)
        self._schemas[table] = rows.schema
        log.info("wrote %d rows to %s", row_count, table)
        return row_count

    def _log_run(self, errors: Mapping[str, str | None], **fields: object) -> None:
        try:
            outcomes = pa.table(
                {
                    "table_name": list(errors),
                    "error": pa.array(errors.values(), pa.string()),
                }
            )
            log_df = self.spark.createDataFrame(outcomes).select(
                *(F.lit(fields[name]).alias(name) for name in fields)
            )
            with self.root.staging() as staging_dir:
                write_parquet(log_df.coalesce(1), staging_dir)
                staging_dir.move_to(new_part_location(self.location(RUN_LOG)))
        except Exception:
            # A failure to write the run log must not mask the job's own outcome.
            log.warning("the run could not be recorded in %s", RUN_LOG, exc_info=True)
