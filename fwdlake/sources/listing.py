"""Helpers for working with file names as DataFrame columns."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.locations import Location


def build_file_list(folder: Location, names: Sequence[str]) -> DataFrame:
    """Build a DataFrame with the `file_name` and `uri` of each named file in a directory."""
    files_df = folder.spark.createDataFrame(
        pa.table({"file_name": pa.array(names, pa.string())})
    )
    return files_df.withColumn("uri", F.concat(F.lit(f"{folder.uri}/"), "file_name"))


def scanned_file_name(known_names: Sequence[str] | None = None) -> Column:
    """Return each row's source file name as it appears in a directory listing.

    Spark URL-encodes the name. Per-row decoding is skipped if `known_names` is given and none of them needs encoding.
    """
    encoded = F.col("_metadata.file_name")
    if known_names is not None and all(quote(name) == name for name in known_names):
        return encoded
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def parse_part_number(file_name: Column | str) -> Column:
    """Parse the number from a name like part-00012-<uuid>.parquet. Lexicographic order breaks from part 100,000 on."""
    return F.split_part(file_name, F.lit("-"), F.lit(2)).cast("int")
