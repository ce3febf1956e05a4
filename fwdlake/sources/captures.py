"""Readers for current-format captures: one Parquet file per time interval, with the interval in its footer."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase
from functools import cached_property
from os import PathLike

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake import schemas
from fwdlake.errors import InvalidInputError
from fwdlake.functions.times import parse_rfc3339
from fwdlake.locations import Location
from fwdlake.model.manifest import validate_folders
from fwdlake.operators.lineage import materialize
from fwdlake.operators.skew import lookup_join
from fwdlake.session import create_empty_df
from fwdlake.sources.feeds import Feed
from fwdlake.sources.listing import build_file_list, scanned_file_name
from fwdlake.tasks.files import read_footer_values

FILE_PATTERN = "fies2a-*.parquet"

# Footer metadata keys of a capture file. The writer prefixes each with its own namespace and a dot.
FOOTER_KEYS = ("fies.format", "fies.interval_start", "fies.interval_seconds")

RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _read_footer_metadata(uri: Column) -> Column:
    @F.arrow_udf("array<string>")
    def read_footer(uris: pa.Array) -> pa.Array:
        return read_footer_values(uris, FOOTER_KEYS)

    return read_footer(uri)


class CaptureSource(ABC):
    """A source of capture files whose metadata can be inspected without reading any rows."""

    @property
    @abstractmethod
    def files(self) -> DataFrame:
        """One row per file, with the schema of the archive's `capture_files` table."""

    @abstractmethod
    def rows_of(self, files: DataFrame, row_filter: RowFilter = _identity) -> DataFrame:
        """Read the files listed in `file_path`, returning the `captures` columns plus the other columns of `files`.

        `row_filter` can filter rows on their stored columns before the join with `files`.
        """


class CaptureTables(CaptureSource):
    """A capture source backed by a table of rows and a table of file metadata."""

    def __init__(self, files: DataFrame, rows: DataFrame):
        self._files = files
        self._rows = rows

    def __str__(self) -> str:
        return "capture tables"

    @property
    def files(self) -> DataFrame:
        return self._files

    def rows_of(self, files: DataFrame, row_filter: RowFilter = _identity) -> DataFrame:
        listing = files.toArrow()
        # The join alone gives the same result, but filter pushdown lets the scan skip other files' row groups.
        df = self._rows.filter(
            F.col("file_path").isin(listing["file_path"].to_pylist())
        )
        files = files.sparkSession.createDataFrame(listing, files.schema)
        return lookup_join(
            row_filter(df), files, ["file_path"], table_rows=listing.num_rows
        )


class CaptureFolder(CaptureSource):
    """A directory of raw capture files from one controller run, optionally restricted to the files in `names`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        names: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self._names = names

    def __str__(self) -> str:
        return str(self.location)

    def _file_path(self, file_name: Column) -> Column:
        return F.concat(F.lit(f"{self.location.name}/"), file_name).alias("file_path")

    def _uri(self, file_name: Column) -> Column:
        return F.concat(F.lit(f"{self.location.uri}/"), file_name)

    @cached_property
    def files(self) -> DataFrame:
        """One row of metadata per file. Footers are read in parallel, and only for completed captures."""
        self.location.require_existing()
        names = self.location.names() if self._names is None else self._names
        completed_names = [name for name in names if fnmatchcase(name, FILE_PATTERN)]
        other_names = sorted(set(names) - set(completed_names))
        files_df = (
            build_file_list(self.location, completed_names)
            .withColumn("footer", _read_footer_metadata(F.col("uri")))
            .unionByName(
                build_file_list(self.location, other_names), allowMissingColumns=True
            )
        )
        footer = F.col("footer")
        return materialize(
            files_df.select(
                self._file_path(F.col("file_name")),
                F.lit(self.location.name).alias("folder"),
                "file_name",
                footer[0].alias("format"),
                parse_rfc3339(footer[1]).alias("interval_start"),
                footer[2].try_cast("int").alias("interval_seconds"),
            )
        )

    def rows_of(self, files: DataFrame, row_filter: RowFilter = _identity) -> DataFrame:
        files = materialize(
            files.join(
                self.files.select("file_path", "file_name", "interval_start"),
                "file_path",
            )
        )
        names = [row.file_name for row in files.select("file_name").collect()]
        if names:
            paths = [(self.location / name).escaped for name in names]
            metadata_columns = scanned_file_name(names).alias("file_name"), F.col(
                "_metadata.row_index"
            ).alias("row_pos")
            df = (
                self.spark.read.schema(schemas.CAPTURE_FILE_SCHEMA)
                .parquet(*paths)
                .select(*metadata_columns, "*")
            )
        else:
            df = create_empty_df(
                self.spark,
                f"file_name string, row_pos bigint, {schemas.CAPTURE_FILE_SCHEMA}",
            )
        return lookup_join(
            row_filter(df), files, ["file_name"], table_rows=len(names)
        ).drop("file_name")

    def stream(self, files_per_batch: int = 24) -> Feed:
        """Stream rows from completed captures as they arrive, oldest file first. A file never spans micro-batches.

        The stream itself contains only file names. Each micro-batch reads its files' footers once, and a file that
        would fail validation in a batch load fails the query.
        """
        names = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(pathGlobFilter=FILE_PATTERN, maxFilesPerTrigger=files_per_batch)
            .load(self.location.escaped)
            .select(F.substring_index("path", "/", -1))
        )
        return Feed(names, self._arrived_rows)

    def _arrived_rows(self, names: DataFrame) -> DataFrame:
        batch_source = CaptureFolder(
            self.spark, self.location.path, [name for (name,) in names.collect()]
        )
        if validation_error := validate_folders(batch_source.files).dropna().first():
            raise InvalidInputError(
                f"{self} cannot be followed: {validation_error.problem}"
            )
        return batch_source.rows_of(batch_source.files.select("file_path"))
