"""Directive files: JSON Lines in which a directive's id is its position among the non-blank lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions import strict_json as J
from fwdlake.functions.addresses import format_ip, ip_version, parse_ip, to_hex
from fwdlake.functions.columns import with_pushdown_barrier
from fwdlake.functions.text import UINT32_MAX, has_content, strip
from fwdlake.operators.ordered import Ordering, number_rows, position_slice
from fwdlake.operators.skew import HeavyKeys, lookup_join
from fwdlake.schemas import DIRECTIVE_COLUMNS

ICMP, UDP, ICMPV6 = 1, 17, 58

# Maps each supported protocol to its header name and the names of the header's two 16-bit fields.
HEADERS = {
    ICMP: ("icmp_next_header", ("first_half_word", "second_half_word")),
    UDP: ("udp_next_header", ("source_port", "destination_port")),
    ICMPV6: ("icmpv6_next_header", ("first_half_word", "second_half_word")),
}

EXPORTABLE_PROTOCOLS = (ICMP, ICMPV6)

_HEADER_FIELDS = ", ".join(
    f"{name} struct<{words[0]} int, {words[1]} int>" for name, words in HEADERS.values()
)
_FIELDS = (
    "probing_directive_id variant, ip_version variant, protocol bigint, agent_id variant, "
    f"destination_address variant, near_ttl int, next_header struct<{_HEADER_FIELDS}>"
)


def _has_invalid_types(fields: Column) -> Column:
    """Check for non-string values in string fields and for out-of-range numbers, including in unused headers."""
    violations = [~fields["near_ttl"].between(0, 255)]
    violations += [
        ~J.is_absent(fields[name]) & F.col(name).isNull()
        for name in ("agent_id", "destination_address")
    ]
    for header, words in HEADERS.values():
        violations += [
            ~fields["next_header"][header][word].between(0, 65535) for word in words
        ]
    return reduce(or_, violations)


def _cast_or_zero(value: Column, data_type: str) -> Column:
    return F.coalesce(value.try_cast(data_type), F.lit(0).cast(data_type))


def _extract_half_words(fields: Column) -> Column:
    """Return the probe's two 16-bit header values, or null if no header matches the protocol."""
    cases = []
    for protocol, (header_name, (first_field, second_field)) in HEADERS.items():
        header = fields["next_header"][header_name]
        # ICMP probes are always sent with a second half word of zero.
        second_word = (
            _cast_or_zero(header[second_field], "int") if protocol == UDP else F.lit(0)
        )
        half_words = F.array(_cast_or_zero(header[first_field], "int"), second_word)
        cases.append(
            F.when((fields["protocol"] == protocol) & header.isNotNull(), half_words)
        )
    return F.coalesce(*cases)


def _lowercase_json(text: Column) -> Column:
    """Lowercase JSON text, including the letters A to Z written as Unicode escapes."""
    lowered_a_to_o = F.regexp_replace(F.lower(text), r"(\\u00)4(?=[1-9a-f])", r"$1\6")
    lowered_a_to_z = F.regexp_replace(lowered_a_to_o, r"(\\u00)5(?=[0-9a])", r"$1\7")
    return F.when(text.contains("\\u00"), lowered_a_to_z).otherwise(F.lower(text))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with the parsed directive columns and a rejection `reason`, which is null for valid lines.

    Field names are case-insensitive, so lines are lowercased before parsing. Only lines with uppercase characters
    are also parsed unchanged, to preserve the agent id and validate the syntax. `ip_version` is derived from the
    destination; the unreliable id and version declared in the line are kept as `written_id` and `written_ip_version`.
    """
    fields = F.col("fields")
    members = F.col("members")
    has_uppercase = F.col("text") != F.col("lowered")
    agent_id = F.when(
        has_uppercase, J.get_member_ignore_case(members, "agent_id")
    ).otherwise(fields["agent_id"])
    reason = (
        F.when(
            fields.isNull()
            | (has_uppercase & members.isNull())
            | _has_invalid_types(fields),
            "json",
        )
        .when(F.coalesce("agent_id", F.lit("")) == "", "agent")
        .when(F.col("destination_addr").isNull(), "address")
        .when(F.col("half_words").isNull(), "protocol")
    )
    return (
        J.allow_duplicate_keys(lines)
        .withColumn("text", strip("line"))
        .withColumn("lowered", _lowercase_json(F.col("text")))
        .withColumn("fields", with_pushdown_barrier(J.parse_fields("lowered", _FIELDS)))
        .withColumn(
            "members",
            with_pushdown_barrier(F.when(has_uppercase, J.parse_members("text"))),
        )
        .withColumn("agent_id", J.as_string(agent_id))
        .withColumn("destination_address", J.as_string(fields["destination_address"]))
        .withColumn(
            "destination_addr", with_pushdown_barrier(parse_ip("destination_address"))
        )
        .withColumn("half_words", _extract_half_words(fields))
        .select(
            *lines.drop("line").columns,
            _cast_or_zero(J.as_integer(fields["probing_directive_id"]), "bigint").alias(
                "written_id"
            ),
            _cast_or_zero(J.as_integer(fields["ip_version"]), "smallint").alias(
                "written_ip_version"
            ),
            "agent_id",
            ip_version("destination_addr").alias("ip_version"),
            _cast_or_zero(fields["protocol"], "smallint").alias("protocol"),
            "destination_addr",
            _cast_or_zero(fields["near_ttl"], "smallint").alias("near_ttl"),
            F.col("half_words")[0].alias("first_half_word"),
            F.col("half_words")[1].alias("second_half_word"),
            reason.alias("reason"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate the non-blank lines, assigning each the same `pd_id` as the controller would."""
    non_blank = lines.filter(has_content("line")).withColumn(
        "slice", position_slice("line_no", bits=13)
    )
    numbered = number_rows(
        non_blank, Ordering(("file_name",), ("slice",), ("line_no",)), "place"
    )
    pd_id = (F.col("first_id") + F.col("place")).alias("pd_id")
    parsed = parse_lines(numbered.select("file_name", "line_no", pd_id, "line"))
    return parsed.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("pd_id") >= UINT32_MAX, "id"))
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the file name, line number, prospective id and rejection reason of each rejected line."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "pd_id", "reason"
    )


def get_first_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the first rejected line of each file, if any."""
    first_rejected = F.min(F.struct("line_no", "pd_id", "reason")).alias("first")
    return (
        get_rejected_lines(validated)
        .groupBy("file_name")
        .agg(first_rejected)
        .select("file_name", "first.*")
    )


def filter_valid_files(validated: DataFrame) -> DataFrame:
    """Keep only lines from files with no rejected lines. Dropping individual lines would shift all later ids."""
    rejected_files = (
        validated.filter(F.col("reason").isNotNull()).select("file_name").distinct()
    )
    return lookup_join(validated, rejected_files, ["file_name"], "left_anti")


def get_loadable_directives(validated: DataFrame) -> DataFrame:
    """Return the directives from valid files, each with its `file_name`."""
    return filter_valid_files(validated).select("file_name", *DIRECTIVE_COLUMNS)


def build_summary_aggregates() -> list[Column]:
    """Build aggregates for the directive counts by IP version and protocol, and for the id range."""
    return [
        F.count_if(F.col("ip_version") == 4).alias("ipv4"),
        F.count_if(F.col("ip_version") == 6).alias("ipv6"),
        F.count_if(F.col("protocol") == ICMP).alias("icmp"),
        F.count_if(F.col("protocol") == UDP).alias("udp"),
        F.count_if(F.col("protocol") == ICMPV6).alias("icmpv6"),
        F.min("pd_id").alias("first_pd_id"),
        F.max("pd_id").alias("last_pd_id"),
    ]


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's validation status, with its first rejected line or, if valid, its summary statistics."""
    stats = (
        validate_lines(lines)
        .groupBy("file_name")
        .agg(
            F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
            F.min(F.when(F.col("reason").isNotNull(), F.col("pd_id"))).alias(
                "first_bad_pd_id"
            ),
            F.count("*").alias("directives"),
            F.count_distinct("agent_id").alias("agents"),
            *build_summary_aggregates(),
        )
    )
    status_cols = ("file_name", "status", "first_bad_line", "first_bad_pd_id")
    status = (
        F.when(F.col("directives").isNull(), "empty")
        .when(F.col("first_bad_line").isNull(), "ok")
        .otherwise("refused")
    )
    summary_cols = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in stats.columns
        if name not in status_cols
    ]
    files = lines.select("file_name").distinct()
    return (
        files.join(stats, "file_name", "left")
        .withColumn("status", status)
        .select(*status_cols, *summary_cols)
    )


def export_lines(directives: DataFrame) -> DataFrame:
    """Serialize the ICMP directives as (`line_no`, `pd_id`, `line`), numbered in the order they should be issued.

    A directive's far probe is identical to the near probe of the directive at the next TTL, and an agent may drop
    one of two identical probes sent together. Ordering by TTL, with the same hash order within each TTL, keeps
    them far apart.
    """
    empty_header = F.struct(
        F.lit(0).alias("first_half_word"), F.lit(0).alias("second_half_word")
    )
    next_header = F.struct(
        *(
            F.when(F.col("protocol") == protocol, empty_header).alias(
                HEADERS[protocol][0]
            )
            for protocol in EXPORTABLE_PROTOCOLS
        )
    )
    record = F.struct(
        F.col("pd_id").alias("probing_directive_id"),
        "ip_version",
        "protocol",
        "agent_id",
        format_ip("destination_addr").alias("destination_address"),
        "near_ttl",
        next_header.alias("next_header"),
    )
    exportable = (
        directives.filter(F.col("protocol").isin(*EXPORTABLE_PROTOCOLS))
        .select(
            "pd_id",
            "ip_version",
            "protocol",
            "agent_id",
            "destination_addr",
            "near_ttl",
        )
        .distinct()
        .withColumn(
            "shuffle", F.md5(F.concat_ws(":", "agent_id", to_hex("destination_addr")))
        )
        .withColumn("band", F.substring("shuffle", 1, 2))
    )
    # Subpartition skewed hash buckets (`band`), such as those with many directives for the same probe.
    exportable = HeavyKeys(exportable, ["near_ttl", "band"]).with_tasks(exportable)
    is_skewed = F.col("_tasks").isNotNull()
    slice_key = F.struct(
        F.when(is_skewed, F.col("shuffle")), F.when(is_skewed, position_slice("pd_id"))
    )
    ordering = Ordering((), ("near_ttl", "band", "slice"), ("shuffle", "pd_id"))
    numbered = number_rows(
        exportable.withColumn("slice", slice_key), ordering, "line_no"
    )
    return numbered.select(
        "line_no",
        "pd_id",
        F.to_json(record, {"ignoreNullFields": "true"}).alias("line"),
    )
