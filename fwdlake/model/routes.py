"""Origin autonomous system (AS) resolution for prefixes and addresses, based on routing table (RIB) dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.columns import with_pushdown_barrier
from fwdlake.functions.prefixes import host_prefix, parse_cidr
from fwdlake.functions.text import parse_uint32
from fwdlake.operators.prefix_match import longest_prefix_match

# 1-based positions of the prefix and the AS path in a `|`-delimited dump line.
_PREFIX_FIELD = 6
_PATH_FIELD = 7

# Sentinel AS number for addresses with no matching prefix.
UNROUTED = 0


def _parse_announcements(rib_lines: DataFrame) -> DataFrame:
    """Extract `cidr` and the AS `path` from each line. Fields missing from a truncated line are null."""
    return rib_lines.withColumn(
        "fields", with_pushdown_barrier(F.split("line", r"\|", _PATH_FIELD + 1))
    ).select(
        "dump_date",
        F.get("fields", _PREFIX_FIELD - 1).alias("cidr"),
        F.get("fields", _PATH_FIELD - 1).alias("path"),
    )


def list_dump_dates(rib_lines: DataFrame) -> list:
    """Return the distinct dump dates in ascending order."""
    return sorted(
        row.dump_date for row in rib_lines.select("dump_date").distinct().collect()
    )


def get_latest_dump(rib_lines: DataFrame) -> DataFrame:
    """Return the lines of the latest dump. The date is collected first so the scan can prune other dates."""
    return rib_lines.filter(
        F.col("dump_date") == F.lit(rib_lines.agg(F.max("dump_date")).first()[0])
    )


def resolve_prefix_origins(rib_lines: DataFrame) -> DataFrame:
    """Return the most frequent origin `asn` per `dump_date` and `cidr`, breaking ties by lowest ASN.

    `votes` counts the lines for the selected ASN, `all_votes` the lines for any origin, and `origins` the distinct
    origins. Paths ending in an AS set have no single origin and are excluded.
    """
    last_element = F.substring_index(F.rtrim("path"), " ", -1)
    origin_counts = (
        _parse_announcements(rib_lines)
        .withColumn("asn", with_pushdown_barrier(parse_uint32(last_element)))
        .filter((F.col("cidr") != "") & F.col("asn").isNotNull())
        .groupBy("dump_date", "cidr", "asn")
        .agg(F.count("*").alias("votes"))
    )
    return (
        origin_counts.groupBy("dump_date", "cidr")
        .agg(
            F.min_by("asn", F.struct(-F.col("votes"), "asn")).alias("asn"),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("all_votes"),
            F.count("*").alias("origins"),
        )
        .withColumn(
            "ip_version",
            F.when(F.col("cidr").contains(":"), 6).otherwise(4).cast("smallint"),
        )
    )


def as_routes(origins: DataFrame) -> DataFrame:
    """Add the parsed `prefix` (null for an invalid CIDR) and the `route` struct returned by a prefix match."""
    return origins.withColumn(
        "prefix", with_pushdown_barrier(parse_cidr("cidr"))
    ).withColumn("route", F.struct("cidr", "asn"))


def resolve_address_origins(addresses: DataFrame, origins: DataFrame) -> DataFrame:
    """Resolve each distinct `address` to a `cidr` and `asn` by longest prefix match against one dump's origins."""
    host_prefixes = (
        addresses.select("address")
        .distinct()
        .withColumn("prefix", with_pushdown_barrier(host_prefix("address")))
    )
    return longest_prefix_match(host_prefixes, as_routes(origins)).select(
        "address", "route.cidr", F.coalesce("route.asn", F.lit(UNROUTED)).alias("asn")
    )


def get_as_adjacencies(rib_lines: DataFrame) -> DataFrame:
    """Return the distinct (`low_asn`, `high_asn`) pairs that are adjacent in any AS path."""
    path, next_asn = F.col("path"), F.col("following")
    asns = F.transform(
        F.array_remove(F.split(path, " "), ""), lambda element: parse_uint32(element)
    )
    return (
        _parse_announcements(rib_lines)
        .select(path)
        .distinct()
        .select(with_pushdown_barrier(asns).alias("path"))
        .select(path, F.posexplode(path).alias("place", "asn"))
        .select("asn", F.get(path, F.col("place") + 1).alias("following"))
        .dropna()
        .select(
            F.least("asn", next_asn).alias("low_asn"),
            F.greatest("asn", next_asn).alias("high_asn"),
        )
        .distinct()
    )
