"""Reader for legacy captures: one database file per interval with the base time in its name, exported as Parquet."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake import schemas
from fwdlake.errors import InvalidInputError
from fwdlake.locations import Location
from fwdlake.sources.listing import scanned_file_name


def read_legacy_captures(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read a directory's `fies-<time>.parquet` files into the archive's `legacy_captures` schema.

    Each file contains the rows of `fies-<time>.duckdb` in stored order, and `file_name` is set to that database name.
    A database without a matching Parquet export raises an error instead of being skipped.
    """
    folder = Location(spark, path)
    folder.require_existing()
    names = folder.names("fies-*.parquet")
    expected_exports = {
        f"{name.removesuffix('.duckdb')}.parquet"
        for name in folder.names("fies-*.duckdb")
    }
    if missing := expected_exports.difference(names):
        raise InvalidInputError(
            f"{len(missing)} databases in {folder} are not exported yet; the first lacks {min(missing)}"
        )
    if not names:
        raise InvalidInputError(f"{folder} holds no older-format captures")
    file_name = F.replace(
        scanned_file_name(names), F.lit(".parquet"), F.lit(".duckdb")
    ).alias("file_name")
    df = spark.read.schema(schemas.LEGACY_FILE_SCHEMA).parquet(
        *((folder / name).escaped for name in names)
    )
    return df.select(file_name, F.col("_metadata.row_index").alias("row_pos"), "*")
