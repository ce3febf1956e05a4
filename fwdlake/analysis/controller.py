"""Controller health metrics derived from its event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions import strict_json as J
from fwdlake.functions.columns import floor_div
from fwdlake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    parse_rfc3339,
    period_index,
    period_start,
)
from fwdlake.model.events import (
    LOG_ORDER,
    get_connection_events,
    build_connection_history,
    is_blank,
    with_envelope,
)
from fwdlake.operators.lineage import materialize
from fwdlake.operators.ordered import Ordering, with_previous

_COUNTERS = ("issuances", "updates", "late_occurrences")


def audit_event_log(event_lines: DataFrame) -> DataFrame:
    """Count lines per file, state and event type. Lines can be huge, so only their digests are shuffled."""
    event = F.col("event")
    event_type = J.as_string(event["type"])
    state = (
        F.when(is_blank(), "blank")
        .when(event.isNull(), "malformed")
        .when(event_type.isNull(), "untyped")
        .otherwise("typed")
    )
    return (
        with_envelope(event_lines)
        .select(
            "file_name",
            "line_no",
            state.alias("state"),
            F.coalesce(event_type, F.lit("")).alias("event_type"),
            F.sha2("line", 256).alias("digest"),
            parse_rfc3339(event["timestamp"]).alias("time"),
        )
        .groupBy("file_name", "state", "event_type")
        .agg(
            F.count("*").alias("line_count"),
            (F.count("*") - F.count_distinct("digest")).alias("repeated_lines"),
            F.min("line_no").alias("first_line_no"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def compute_counter_rates(statuses: DataFrame) -> DataFrame:
    """Compute hourly throughput from cumulative counters that reset when the controller restarts."""
    counters = F.struct(
        *(F.col(f"cumulative_{name}").alias(name) for name in _COUNTERS)
    )
    samples = (
        statuses.groupBy(
            period_start("status_time", HOUR).alias("hour_start"), "timestamp_ns"
        )
        .agg(F.min_by(counters, F.struct(*LOG_ORDER)).alias("first"))
        .select("hour_start", "timestamp_ns", "first.*")
    )
    previous = F.col("previous")

    def compute_delta(name: str) -> Column:
        return F.when(F.col(name) < previous[name], F.col(name)).otherwise(
            F.col(name) - previous[name]
        )

    elapsed_s = F.sum(F.col("timestamp_ns") - previous["timestamp_ns"]) / 1e9
    return (
        with_previous(
            samples,
            Ordering((), ("hour_start",), ("timestamp_ns",)),
            ["timestamp_ns", *_COUNTERS],
        )
        .filter(previous.isNotNull())
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("step_count"),
            F.count_if(F.col("issuances") < previous["issuances"]).alias("resets"),
            *(F.sum(compute_delta(name)).alias(name) for name in _COUNTERS),
            (F.sum(compute_delta("issuances")) / elapsed_s).alias(
                "issuances_per_second"
            ),
        )
    )


def compute_daily_uptime(event_lines: DataFrame) -> DataFrame:
    """Compute each agent's connected time per UTC day, from the day of its first event to the end of the log.

    The log ends at the latest event timestamp. Connections that are still open are counted up to that time.
    """
    log_end = (
        with_envelope(event_lines)
        .agg(F.max(F.unix_micros(parse_rfc3339("event.timestamp"))))
        .first()[0]
    )
    log_end = F.lit(log_end).cast("bigint")
    history = materialize(build_connection_history(get_connection_events(event_lines)))
    start = F.unix_micros("valid_from")
    end = F.coalesce(F.unix_micros("valid_to"), log_end)
    micros_per_day = DAY * MICROS_PER_SECOND
    day = F.col("day")
    overlap_micros = F.least(end, (day + 1) * micros_per_day) - F.greatest(
        start, day * micros_per_day
    )
    daily_uptime = (
        history.filter(F.col("agent_address").isNotNull() & (end > start))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    floor_div(start, micros_per_day), floor_div(end - 1, micros_per_day)
                )
            ),
        )
        .groupBy("agent_id", day)
        .agg(
            (F.sum(overlap_micros) / MICROS_PER_SECOND).alias("connected_s"),
            F.count_distinct("agent_address").alias("addresses"),
        )
    )
    return (
        history.groupBy("agent_id")
        .agg(period_index(F.min("valid_from"), DAY).alias("first_day"))
        .withColumn(
            "day",
            F.explode(F.sequence("first_day", floor_div(log_end, micros_per_day))),
        )
        .join(daily_uptime, ["agent_id", "day"], "left")
        .select(
            "agent_id",
            F.date_from_unix_date(day.cast("int")).alias("uptime_date"),
            "connected_s",
            "addresses",
        )
        .fillna(0)
    )
