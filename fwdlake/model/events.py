"""The controller's event log: one JSON object per line, with a `type` and a `timestamp`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions import strict_json as J
from fwdlake.functions.addresses import ip_version, parse_endpoint, parse_ip
from fwdlake.functions.columns import with_pushdown_barrier
from fwdlake.functions.times import fraction_nanos, parse_rfc3339, utc_date
from fwdlake.operators.asof import asof_join
from fwdlake.operators.lineage import materialize
from fwdlake.operators.ordered import prepare_timelines, with_next, with_running_total

# The event types that carry data.
INSERTION_EVENT = "PDBulkInsertionEvent"
STATUS_EVENT = "CurrentStatusEvent"
CONNECTED_EVENT = "AgentConnectedEvent"
DISCONNECTED_EVENT = "AgentDisconnectedEvent"

# Status event metrics and their column types.
STATUS_FIELDS = {
    "current_pd_count": "bigint",
    "cumulative_insertions": "bigint",
    "cumulative_issuances": "bigint",
    "cumulative_updates": "bigint",
    "aggregate_requested_rate": "double",
    "aggregate_period_between_issuances": "double",
    "realized_issuance_rate": "double",
    "realized_update_rate": "double",
    "distinct_impacted_addrs": "bigint",
    "period_min": "double",
    "period_max": "double",
    "pds_clamped_at_min": "bigint",
    "pds_clamped_at_max": "bigint",
    "pds_with_full_history": "bigint",
    "update_channel_occupancy": "bigint",
    "insert_channel_occupancy": "bigint",
    "cumulative_late_occurrences": "bigint",
}

LOG_ORDER = ("file_name", "line_no")

# The range of years whose timestamps fit in 64 bits as Unix nanoseconds.
_NANOSECOND_YEARS = (1970, 2261)


def is_blank() -> Column:
    return F.btrim("line", F.lit(" \t\r")) == ""


def with_envelope(lines: DataFrame) -> DataFrame:
    """Add an `event` struct with the line's `type` and `timestamp`, or null if the line is not one JSON object."""
    envelope = J.parse_fields("line", "type variant, timestamp string")
    return J.allow_duplicate_keys(lines).withColumn(
        "event", with_pushdown_barrier(envelope)
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not exactly one JSON object."""
    malformed = with_envelope(lines.filter(~is_blank())).filter(F.col("event").isNull())
    return malformed.select(*LOG_ORDER, F.lit("malformed").alias("reason"), "line")


def parse_events(
    lines: DataFrame, event_types: Sequence[str], schema: str
) -> DataFrame:
    """Parse the given event types into an `event` struct, dropping lines that are malformed or violate `schema`."""
    # Prefilter to avoid parsing most lines: a match must contain the type name or a Unicode escape.
    is_candidate = reduce(
        or_, (F.col("line").contains(text) for text in (*event_types, "\\u"))
    )
    return (
        J.allow_duplicate_keys(lines)
        .filter(is_candidate)
        .withColumn(
            "event",
            with_pushdown_barrier(J.parse_fields("line", f"type string, {schema}")),
        )
        .filter(F.col("event.type").isin(*event_types))
    )


def explode_insertion_items(lines: DataFrame) -> DataFrame:
    """Return one row per bulk insertion object, with its log position, the full `item` and its `fields` as variants."""
    field_names = (
        "probing_directive_id",
        "agent_id",
        "protocol",
        "destination_address",
        "near_ttl",
    )
    return (
        parse_events(lines, [INSERTION_EVENT], "pds variant")
        .select(
            *LOG_ORDER,
            F.posexplode(J.as_items(F.col("event.pds"))).alias("item_no", "item"),
        )
        .withColumn(
            "fields", with_pushdown_barrier(J.as_fields(F.col("item"), field_names))
        )
        .filter(F.col("fields").isNotNull())
    )


def parse_inserted_directives(lines: DataFrame) -> DataFrame:
    """Parse inserted directives into typed columns plus the full `json`. Missing or wrongly typed values are null."""
    fields = F.col("fields")
    return (
        explode_insertion_items(lines)
        .select(
            *LOG_ORDER,
            "item_no",
            J.as_integer(fields["probing_directive_id"]).alias("probing_directive_id"),
            J.as_string(fields["agent_id"]).alias("agent_id"),
            J.as_integer(fields["protocol"]).try_cast("smallint").alias("protocol"),
            parse_ip(J.as_string(fields["destination_address"])).alias(
                "destination_address"
            ),
            J.as_integer(fields["near_ttl"]).try_cast("smallint").alias("near_ttl"),
            F.to_json("item").alias("json"),
        )
        .withColumn("ip_version", ip_version("destination_address"))
    )


def insertions_as_lines(lines: DataFrame) -> DataFrame:
    """Return each bulk insertion object as a directive file `line`, with its log position and declared `pd_id`.

    Uses the raw JSON text because a variant would normalize 5.0 to 5.
    """
    join_keys = [*LOG_ORDER, "item_no"]
    ids = explode_insertion_items(lines).select(
        *join_keys, J.as_integer(F.col("fields")["probing_directive_id"]).alias("pd_id")
    )
    raw_insertions = parse_events(lines, [INSERTION_EVENT], "pds array<string>")
    return ids.join(
        raw_insertions.select(
            *LOG_ORDER, F.posexplode("event.pds").alias("item_no", "line")
        ),
        join_keys,
    )


def get_first_definitions(directives: DataFrame) -> DataFrame:
    """Return the first inserted definition of each directive id, with its insertion count as `insertions`."""
    definition = F.struct(
        "agent_id", "ip_version", "protocol", "destination_address", "near_ttl"
    )
    return (
        directives.filter(F.col("probing_directive_id").isNotNull())
        .groupBy("probing_directive_id")
        .agg(
            F.min_by(definition, F.struct(*LOG_ORDER, "item_no")).alias("first"),
            F.count("*").alias("insertions"),
        )
        .select("probing_directive_id", "first.*", "insertions")
    )


def parse_status_series(lines: DataFrame) -> DataFrame:
    """Return the status events with a valid timestamp and correctly typed metrics. Missing metrics default to 0.

    Spark timestamps have only microsecond precision, so the exact time is also kept as `timestamp_ns`.
    """
    metrics_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in STATUS_FIELDS.items()
    )
    return (
        parse_events(lines, [STATUS_EVENT], f"timestamp string, {metrics_schema}")
        .withColumn(
            "status_time", with_pushdown_barrier(parse_rfc3339("event.timestamp"))
        )
        .filter(F.year(utc_date("status_time")).between(*_NANOSECOND_YEARS))
        .select(
            *LOG_ORDER,
            "status_time",
            (
                F.unix_seconds("status_time") * 1_000_000_000
                + fraction_nanos("event.timestamp")
            ).alias("timestamp_ns"),
            *(
                F.coalesce(f"event.{name}", F.lit(0)).alias(name)
                for name in STATUS_FIELDS
            ),
        )
    )


def _parse_connection_lines(lines: DataFrame) -> DataFrame:
    event = F.col("event")
    is_connected = F.col("event.type") == CONNECTED_EVENT
    parsed_event = F.struct(
        J.as_string(event["agent_id"]).alias("agent_id"),
        parse_rfc3339(event["timestamp"]).alias("event_time"),
        is_connected.alias("connected"),
        F.when(is_connected, parse_endpoint(event["remote_address"])).alias(
            "agent_address"
        ),
    )
    return (
        parse_events(
            lines,
            [CONNECTED_EVENT, DISCONNECTED_EVENT],
            "timestamp string, agent_id variant, remote_address string",
        )
        .select(*LOG_ORDER, "line", F.inline(F.array(parsed_event)))
        .withColumn(
            "reason",
            F.when(F.col("agent_id").isNull(), "no agent")
            .when(F.col("event_time").isNull(), "invalid time")
            .when(
                F.col("connected") & F.col("agent_address").isNull(), "invalid address"
            ),
        )
    )


def get_connection_events(lines: DataFrame) -> DataFrame:
    """Return the valid connection events. `agent_address` is null if and only if the event is a disconnect."""
    return (
        _parse_connection_lines(lines)
        .filter(F.col("reason").isNull())
        .drop("line", "reason")
    )


def get_invalid_connection_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines and invalid events excluded from the connection history, with the `reason`."""
    invalid_events = _parse_connection_lines(lines).filter(F.col("reason").isNotNull())
    return malformed_lines(lines).unionByName(
        invalid_events.select(*LOG_ORDER, "reason", "line")
    )


def build_connection_history(events: DataFrame) -> DataFrame:
    """Convert each agent's events into validity intervals, numbered from 1, that end at the agent's next event."""
    events, ordering = prepare_timelines(
        materialize(events), ["agent_id"], ["event_time", *LOG_ORDER]
    )
    numbered = with_running_total(
        with_next(events, ordering, ["event_time"]), ordering, F.lit(1), "event_no"
    )
    return numbered.select(
        "agent_id",
        "event_no",
        F.col("event_time").alias("valid_from"),
        F.col("next.event_time").alias("valid_to"),
        "agent_address",
    )


def with_source_address(
    df: DataFrame, events: DataFrame, time_col: str = "capture_time"
) -> DataFrame:
    """Add the connection `status` and `source_address` of each row's agent as of `time_col`.

    When events share a timestamp, the first in log order applies at that timestamp and the last applies from the
    next microsecond on.
    """
    state = F.struct("agent_address")
    log_position = F.struct(*LOG_ORDER)
    delay = F.col("delay")
    state_changes = (
        events.withColumn("delay", F.explode(F.lit([0, 1])))
        .groupBy(
            "agent_id",
            F.timestamp_micros(F.unix_micros("event_time") + delay).alias("since"),
        )
        .agg(
            F.coalesce(
                F.min_by(state, F.when(delay == 0, log_position)),
                F.max_by(state, log_position),
            ).alias("state")
        )
    )
    address = F.col("state.agent_address")
    status = (
        F.when(F.col("state").isNull(), "unknown")
        .when(address.isNull(), "disconnected")
        .otherwise("connected")
    )
    joined = asof_join(df, materialize(state_changes), ["agent_id"], time_col)
    return joined.withColumns({"status": status, "source_address": address}).drop(
        "state"
    )
