"""Agent VM inventory: cloud listings flattened into snapshots, with the software state read from each VM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.addresses import parse_ip
from fwdlake.functions.columns import with_pushdown_barrier, bind_once
from fwdlake.functions.prefixes import canonical_cidr
from fwdlake.functions.text import last_segment, parse_uint32, strip
from fwdlake.functions.times import parse_rfc3339, utc_date
from fwdlake.operators.skew import lookup_join

NON_AGENT_VMS = ("hub-server",)

PREFIX_COLUMNS = ("internal_ipv4_prefix", "external_ipv6_prefix", "subnet_ipv6_prefix")

LOOKUP_KEYS = ("service", "restarts", "image", "digests", "state", "started", "status")

LOOKUP_COLUMNS = (
    "agent_image",
    "agent_image_digest",
    "agent_container_state",
    "agent_container_status",
    "agent_container_started_time",
    "agent_service_state",
    "agent_service_restarts",
    "version_error",
)


def filter_agent_listings(
    listings: DataFrame, exclude: Sequence[str] = NON_AGENT_VMS
) -> DataFrame:
    """Filter the listings to agent VMs and rename `name` to `agent_id`."""
    return listings.filter(~F.col("name").isin(list(exclude))).withColumnRenamed(
        "name", "agent_id"
    )


def _parse_lookup_output(output: Column) -> Column:
    """Parse `key=value` lines into a struct with the last value of each known key.

    Empty values become null. The struct itself is null if the `service` key is missing.
    """

    def get_last_value(lines: Column, prefix: Column) -> Column:
        rest_of_line = F.substring_index(
            F.call_function("substring_index", lines, prefix, F.lit(-1)), "\n", 1
        )
        return F.when(
            lines.contains(prefix),
            bind_once(strip(rest_of_line), lambda value: F.when(value != "", value)),
        )

    def parse_values(lines: Column) -> Column:
        values = F.transform(
            F.lit([f"\n{key}=" for key in LOOKUP_KEYS]),
            lambda prefix: get_last_value(lines, prefix),
        )
        fields = bind_once(
            values,
            lambda arr: F.struct(
                *(arr[i].alias(key) for i, key in enumerate(LOOKUP_KEYS))
            ),
        )
        return F.when(lines.contains("\nservice="), fields)

    # Prepend a newline and strip leading whitespace so that every key directly follows a newline.
    return bind_once(
        F.regexp_replace(F.concat(F.lit("\n"), output), r"(?U)\n\s+", "\n"),
        parse_values,
    )


def with_lookups(agents: DataFrame) -> DataFrame:
    """Add the `LOOKUP_COLUMNS` and `healthy`. `version_error` explains why the image is unknown."""
    lookup = F.col("said")
    is_running = F.col("status") == "RUNNING"
    is_reachable = is_running & F.col("lookup_error").isNull()
    error = (
        F.when(~is_running, F.concat(F.lit("VM is "), "status"))
        .when(
            F.col("lookup_error").isNotNull() | F.col("lookup_output").isNull(),
            F.col("lookup_error"),
        )
        .when(lookup.isNull(), "unexpected output")
        .when(lookup["image"].isNull(), "no container")
    )
    has_digest = lookup["image"].isNotNull() & lookup["digests"].contains("@")
    # A container that never ran reports a start time in year 1.
    start_time = bind_once(
        parse_rfc3339(lookup["started"]),
        lambda ts: F.when(F.year(utc_date(ts)) > 1, ts),
    )
    return (
        agents.withColumn(
            "said",
            with_pushdown_barrier(
                _parse_lookup_output(F.when(is_reachable, F.col("lookup_output")))
            ),
        )
        .withColumns(
            {
                "agent_image": lookup["image"],
                "agent_image_digest": F.when(
                    has_digest, F.regexp_extract(lookup["digests"], "@([^,]*)", 1)
                ),
                "agent_container_state": lookup["state"],
                "agent_container_status": lookup["status"],
                "agent_container_started_time": start_time,
                "agent_service_state": lookup["service"],
                "agent_service_restarts": parse_uint32(lookup["restarts"]),
                "version_error": error,
                "healthy": lookup["service"].eqNullSafe("active")
                & lookup["state"].eqNullSafe("running"),
            }
        )
        .drop("said")
    )


def refused_snapshots(agents: DataFrame) -> DataFrame:
    """Return the snapshots rejected because a VM has no valid creation time, each with one offending `agent_id`."""
    invalid_agents = agents.filter(parse_rfc3339("creation_timestamp").isNull())
    return invalid_agents.groupBy("snapshot_time").agg(
        F.min("agent_id").alias("agent_id")
    )


def filter_valid_snapshots(agents: DataFrame) -> DataFrame:
    """Drop the listings that belong to `refused_snapshots`."""
    return lookup_join(
        agents, refused_snapshots(agents), ["snapshot_time"], "left_anti"
    )


def get_latest_listings(agents: DataFrame) -> DataFrame:
    """Return the latest listing for each agent."""
    return (
        agents.groupBy("agent_id")
        .agg(F.max_by(F.struct("*"), "snapshot_time").alias("latest"))
        .select("latest.*")
    )


def _first_interface() -> Column:
    return F.get("network_interfaces", 0)


def _first_ipv6_access_config() -> Column:
    return F.get(_first_interface()["ipv6_access_configs"], 0)


def with_prefixes(agents: DataFrame, subnets: DataFrame) -> DataFrame:
    """Add the `PREFIX_COLUMNS`: the ranges of the first interface and its subnet, in canonical CIDR notation."""
    raw_cidrs = F.array("ip_cidr_range", "external_ipv6_prefix", "internal_ipv6_prefix")
    ranges = subnets.select(
        "self_link", F.transform(raw_cidrs, canonical_cidr).alias("ranges")
    )
    length = _first_ipv6_access_config()["external_ipv6_prefix_length"]
    interface_cidr = F.when(
        length > 0,
        F.concat(
            _first_ipv6_access_config()["external_ipv6"],
            F.lit("/"),
            length.cast("string"),
        ),
    )
    ipv4, external_ipv6, internal_ipv6 = (F.col("ranges")[i] for i in range(3))
    prefixes = (
        ipv4,
        canonical_cidr(interface_cidr),
        F.coalesce(external_ipv6, internal_ipv6),
    )
    joined = lookup_join(
        agents.withColumn("self_link", _first_interface()["subnetwork"]),
        ranges,
        ["self_link"],
        "left",
    )
    return joined.withColumns(dict(zip(PREFIX_COLUMNS, prefixes))).drop(
        "self_link", "ranges"
    )


def flatten(agents: DataFrame, subnets: DataFrame) -> DataFrame:
    """Flatten listings into agent table rows: location, first network interface, subnet prefixes and software state."""
    interface = _first_interface()
    raw_addresses = F.array(
        interface["network_ip"],
        F.get(interface["access_configs"], 0)["nat_ip"],
        interface["ipv6_address"],
        _first_ipv6_access_config()["external_ipv6"],
    )
    internal_ipv4, external_ipv4, internal_ipv6, external_ipv6 = (
        F.col("addresses")[i] for i in range(4)
    )

    def get_network_name(field: str) -> Column:
        return (
            F.when(interface.isNull(), "")
            .otherwise(last_segment(interface[field]))
            .alias(field)
        )

    enriched = with_lookups(with_prefixes(agents, subnets)).withColumn(
        "addresses", F.transform(raw_addresses, parse_ip)
    )
    return enriched.select(
        "snapshot_time",
        "agent_id",
        F.regexp_extract(last_segment("zone"), r"(?s)\A(.*)-", 1).alias("region"),
        last_segment("zone").alias("zone"),
        get_network_name("network"),
        get_network_name("subnetwork"),
        last_segment("machine_type").alias("machine_type"),
        F.col("status").alias("vm_status"),
        parse_rfc3339("creation_timestamp").alias("vm_created_time"),
        parse_rfc3339("last_start_timestamp").alias("vm_last_start_time"),
        internal_ipv4.alias("internal_ipv4"),
        "internal_ipv4_prefix",
        external_ipv4.alias("external_ipv4"),
        internal_ipv6.alias("internal_ipv6"),
        external_ipv6.alias("external_ipv6"),
        "external_ipv6_prefix",
        "subnet_ipv6_prefix",
        *LOOKUP_COLUMNS,
    )
