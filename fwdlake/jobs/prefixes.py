"""Load prefix origins from routing-table dumps and maintain a table of current origins."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.model.routes import list_dump_dates, resolve_prefix_origins
from fwdlake.operators.lineage import ScratchSpace, materialize
from fwdlake.session import create_empty_df
from fwdlake.sinks.incremental import BatchTable, VersionedTable
from fwdlake.sinks.outputs import with_output_no
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.lines import read_rib_lines

log = logging.getLogger(__name__)

_FAMILIES = (4, 6)
_CHANGES_SCHEMA = "dump_date date, cidr string, previous_date date, kind string, old_asn bigint, new_asn bigint"


@dataclass(frozen=True)
class PrefixLoadResult:
    """The `loaded` rows, the `failed_dates`, and the rows skipped for those dates (`left_out`)."""

    loaded: DataFrame
    failed_dates: list[date]
    left_out: DataFrame


def origin_table_name(base_name: str, dump_date: date, ip_version: int) -> str:
    return f"{base_name}_{dump_date:%Y%m%d}_v{ip_version}"


def _load_origin_tables(
    warehouse: Warehouse, rib_lines: DataFrame, dates: Sequence[date], base_name: str
) -> PrefixLoadResult:
    tables_by_date = {
        day: [origin_table_name(base_name, day, family) for family in _FAMILIES]
        for day in dates
    }
    warehouse.require_new(
        *(table for tables in tables_by_date.values() for table in tables)
    )
    date_suffix = F.replace(F.col("dump_date").cast("string"), F.lit("-"))
    origins = materialize(
        resolve_prefix_origins(rib_lines)
        .select("dump_date", "cidr", "ip_version", "asn", "votes")
        .withColumn(
            "table", F.format_string(f"{base_name}_%s_v%d", date_suffix, "ip_version")
        )
    )
    row_counts = dict(origins.groupBy("table").count().collect())
    failed_dates = [
        day
        for day in dates
        if not all(table in row_counts for table in tables_by_date[day])
    ]
    for day in failed_dates:
        log.warning("the dump of %s lacks an address family and is not loaded", day)
    tables = {
        table: table
        for day in dates
        if day not in failed_dates
        for table in tables_by_date[day]
    }
    has_failed = F.col("dump_date").isin(failed_dates)
    loaded = warehouse.create_each(
        tables, with_output_no(origins, "table", tables), "table", ["cidr"], row_counts
    )
    return PrefixLoadResult(
        loaded.drop("table"), failed_dates, origins.filter(has_failed).drop("table")
    )


def load_dumps(
    warehouse: Warehouse, rib_lines: DataFrame, base_name: str
) -> PrefixLoadResult:
    """Write an IPv4 and an IPv6 table for every date that has both. A missing family indicates a truncated dump."""
    with warehouse.run("load-prefixes", base_name):
        return _load_origin_tables(
            warehouse, rib_lines, list_dump_dates(rib_lines), base_name
        )


def load_dump_file(
    warehouse: Warehouse, path: str | PathLike, dump_date: date, base_name: str
) -> DataFrame:
    """Write the IPv4 and IPv6 tables for one day's text dump and return their rows."""
    with warehouse.run("load-prefixes", base_name, dump=path, date=dump_date):
        result = _load_origin_tables(
            warehouse,
            read_rib_lines(warehouse.spark, path, dump_date),
            [dump_date],
            base_name,
        )
        if result.failed_dates:
            raise InvalidInputError(
                f"{path} does not have prefixes of both address families"
            )
        return result.loaded


class CurrentOrigins:
    """Maintains each prefix's latest origin in `<name>` and a per-dump change log in `<name>_changes`."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = VersionedTable(warehouse.location(name))
        self.changes = BatchTable(warehouse.location(f"{name}_changes"))

    def apply(self, rib_lines: DataFrame) -> None:
        """Merge the dumps in date order, skipping any that are not newer than the latest table version."""
        dates = [
            day
            for day in list_dump_dates(rib_lines)
            if not self.table.has_applied(day.toordinal())
        ]
        with ScratchSpace(rib_lines.sparkSession) as scratch:
            origins = scratch.store(
                resolve_prefix_origins(
                    rib_lines.filter(F.col("dump_date").isin(dates))
                ),
                "dump_date",
            )
            for day in dates:
                self._merge(
                    day, origins.filter(F.col("dump_date") == day).select("cidr", "asn")
                )

    def read_changes(self) -> DataFrame:
        """Return the prefix announcements, withdrawals and origin changes for each dump after the first."""
        if self.table.latest() is None:
            return create_empty_df(self.table.location.spark, _CHANGES_SCHEMA)
        return self.changes.read()

    def _merge(self, dump_date: date, new_origins: DataFrame) -> None:
        previous_version = self.table.latest()
        current_origins = new_origins if previous_version is None else self.table.read()
        old_asn = F.col("old_asn")
        new_asn = F.col("new_asn")
        self.changes.add(
            dump_date.toordinal(),
            current_origins.toDF("cidr", "old_asn")
            .join(new_origins.toDF("cidr", "new_asn"), "cidr", "full")
            .filter(~old_asn.eqNullSafe(new_asn))
            .select(
                F.lit(dump_date).alias("dump_date"),
                "cidr",
                F.lit(
                    dump_date
                    if previous_version is None
                    else date.fromordinal(previous_version)
                ).alias("previous_date"),
                F.when(old_asn.isNull(), "announced")
                .when(new_asn.isNull(), "withdrawn")
                .otherwise("moved")
                .alias("kind"),
                old_asn,
                new_asn,
            ),
        )
        changes = self.changes.read_batch(dump_date.toordinal())
        upserts = changes.filter(new_asn.isNotNull()).select(
            "cidr", new_asn.alias("asn")
        )
        self.table.commit(
            dump_date.toordinal(),
            current_origins.join(changes, "cidr", "left_anti").union(upserts),
        )
