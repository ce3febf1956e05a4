"""Ingest raw inputs into an archive for use by the predefined queries."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fwdlake import schemas
from fwdlake.errors import InvalidInputError
from fwdlake.locations import Location
from fwdlake.model.observations import CAPTURE_FORMAT
from fwdlake.operators.skew import lookup_join
from fwdlake.sinks.outputs import (
    new_part_location,
    publish_parquet,
    make_group_count_check,
)
from fwdlake.sources.archive import Archive
from fwdlake.sources.captures import CaptureSource
from fwdlake.sources.inventory import SNAPSHOT_NAME_PATTERN, read_snapshots
from fwdlake.sources.lines import DUMP_NAME_PATTERN, read_dated_rib_dumps

log = logging.getLogger(__name__)

# Tables that support appends, mapped to the key column used to detect already archived rows.
_INCREMENTAL_TABLE_KEYS = {
    "subnets": "self_link",
    "vm_listings": "snapshot_time",
    "rib_lines": "dump_date",
}


def build_capture_tables(sources: Sequence[CaptureSource]) -> dict[str, DataFrame]:
    """Build a table of all source files and a table of rows from files with a supported format and known start time."""
    is_readable = (F.col("format") == CAPTURE_FORMAT) & F.col(
        "interval_start"
    ).isNotNull()
    capture_dfs = (
        source.rows_of(source.files.filter(is_readable).select("file_path"))
        for source in sources
    )
    return {
        "capture_files": reduce(
            DataFrame.unionByName, (source.files for source in sources)
        ),
        "captures": reduce(DataFrame.unionByName, capture_dfs),
    }


def _require_writable(archive: Archive, name: str, append: bool) -> None:
    if not append:
        archive.location(name).require_new()
    elif archive.location(name).exists() and not (
        name in _INCREMENTAL_TABLE_KEYS and archive.location(name).names("part=*")
    ):
        raise InvalidInputError(f"{archive.location(name)} cannot be appended to")


def _archived_keys(archive: Archive, name: str) -> DataFrame:
    return archive.table(name).select(_INCREMENTAL_TABLE_KEYS[name]).distinct()


def gather(
    archive: Archive, tables: Mapping[str, DataFrame], append: bool = False
) -> dict[str, int]:
    """Write tables to an archive, all or nothing, and return the number of rows added to each.

    With `append`, new snapshots, subnets and dumps are appended, and already archived ones are skipped.
    """
    for name in tables:
        _require_writable(archive, name, append)
    row_counts = {}
    with archive.folder.staging() as staging_dir:
        for name, df in tables.items():
            if archive.location(name).exists():
                df = lookup_join(
                    df,
                    _archived_keys(archive, name),
                    [_INCREMENTAL_TABLE_KEYS[name]],
                    "left_anti",
                )
            df = df.select(StructType.fromDDL(schemas.ARCHIVE_SCHEMAS[name]).names)
            check = (
                make_group_count_check(df, _INCREMENTAL_TABLE_KEYS[name])
                if name in _INCREMENTAL_TABLE_KEYS
                else None
            )
            row_counts[name] = publish_parquet(df, staging_dir / name, check=check)
        for name in tables:
            if row_counts[name] or not archive.location(name).exists():
                (staging_dir / name).move_to(
                    new_part_location(archive.location(name))
                    if name in _INCREMENTAL_TABLE_KEYS
                    else archive.location(name)
                )
    return row_counts


def _find_new_entries(
    archive: Archive,
    name: str,
    folders: Sequence[str | PathLike],
    pattern: str,
    parse_time: Callable[[str], date],
) -> list[Location]:
    """Return folder entries whose names encode a time not yet archived, keeping the first entry for each time."""
    entries_by_time = {}
    for folder in (Location(archive.spark, path) for path in folders):
        folder.require_existing()
        for entry in folder.names():
            try:
                entries_by_time.setdefault(
                    parse_time(
                        match[1] if (match := re.fullmatch(pattern, entry)) else ""
                    ),
                    folder / entry,
                )
            except ValueError:
                if not entry.startswith((".", "_")):
                    log.warning(
                        "%s is left out, as its name gives no time", folder / entry
                    )
    archived_times = (
        set(_archived_keys(archive, name).toArrow()[0].to_pylist())
        if archive.location(name).exists()
        else set()
    )
    return [
        entry for time, entry in entries_by_time.items() if time not in archived_times
    ]


def build_history_tables(
    archive: Archive,
    snapshot_folders: Sequence[str | PathLike],
    dump_folders: Sequence[str | PathLike],
) -> dict[str, DataFrame]:
    """Build tables from new snapshots and dumps, without reading those that are already archived."""
    tables = {}
    if snapshot_folders:
        snapshots = _find_new_entries(
            archive,
            "vm_listings",
            snapshot_folders,
            SNAPSHOT_NAME_PATTERN,
            datetime.fromisoformat,
        )
        listings, subnets = read_snapshots(archive.spark, snapshots)
        # Subnets must be committed first: once a snapshot is in vm_listings, it is never read again.
        tables.update(subnets=subnets, vm_listings=listings)
    if dump_folders:
        dumps = _find_new_entries(
            archive, "rib_lines", dump_folders, DUMP_NAME_PATTERN, date.fromisoformat
        )
        tables["rib_lines"] = read_dated_rib_dumps(archive.spark, dumps)
    return tables
