"""Reader for campaign archives, which consolidate the raw inputs into Parquet tables in one directory."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from fwdlake import schemas
from fwdlake.locations import Location
from fwdlake.model.observations import to_decisions, with_capture_time
from fwdlake.model.routes import get_latest_dump, resolve_prefix_origins
from fwdlake.operators.skew import repartition_small_scan
from fwdlake.sources.captures import CaptureTables

# Rows in these tables are far more expensive to parse than to shuffle.
_CPU_INTENSIVE_TABLES = {"event_lines", "dump_lines", "vm_listings"}


class Archive:
    """Reads `<folder>/<table>.parquet` using `schemas.ARCHIVE_SCHEMAS`. Tables may have appended parts."""

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = (
            self.spark.read.schema(schemas.ARCHIVE_SCHEMAS[name])
            .parquet(self.location(name).escaped)
            .drop("part")
        )
        return repartition_small_scan(df) if name in _CPU_INTENSIVE_TABLES else df

    def capture_source(self) -> CaptureTables:
        return CaptureTables(self.table("capture_files"), self.table("captures"))

    def observations(self) -> DataFrame:
        """Return all captured rows with their absolute capture time, regardless of file status."""
        return with_capture_time(self.table("captures"))

    def directives(self) -> DataFrame:
        return self.table("directives")

    def decisions(self) -> DataFrame:
        """Derive forwarding decisions from all observations on the fly."""
        return to_decisions(self.observations(), self.directives())

    def latest_origins(self) -> DataFrame:
        """Return the prefix origins from the most recent routing-table dump."""
        return resolve_prefix_origins(get_latest_dump(self.table("rib_lines")))
