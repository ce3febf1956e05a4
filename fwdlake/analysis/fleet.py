"""Agent fleet analysis: software versions, outages and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.functions.addresses import is_usable
from fwdlake.functions.columns import floor_div, total
from fwdlake.functions.prefixes import contains, host_prefix, parse_cidr
from fwdlake.functions.text import last_segment
from fwdlake.functions.times import (
    HOUR,
    add_seconds,
    period_index,
    period_start,
    seconds_between,
)
from fwdlake.model.inventory import PREFIX_COLUMNS
from fwdlake.model.observations import SATURATED_S, join_directives, with_replies
from fwdlake.operators.asof import asof_join
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.operators.ordered import (
    Ordering,
    prepare_timelines,
    with_next,
    with_previous,
    with_running_total,
)
from fwdlake.operators.skew import lookup_join


def fleet_report(lookups: DataFrame) -> DataFrame:
    """Count healthy agents, unhealthy agents and failed lookups per snapshot and image."""
    lookup_failed = (
        F.col("version_error").isNotNull() & F.col("agent_service_state").isNull()
    )
    return lookups.groupBy(
        "snapshot_time", F.coalesce("agent_image", F.lit("")).alias("agent_image")
    ).agg(
        F.count("*").alias("agents"),
        F.count_if("healthy").alias("healthy_agents"),
        F.count_if(~F.col("healthy") & ~lookup_failed).alias("unhealthy_agents"),
        F.count_if(lookup_failed).alias("failed_lookups"),
    )


def _sessionize_snapshots(
    lookups: DataFrame, columns: list[str], same_session: Column
) -> DataFrame:
    """Sessionize each agent's snapshots, adding the `next` snapshot and a session number (`stretch`).

    Snapshots with a null in the first of `columns` are dropped. A session continues while `same_session` holds
    between a snapshot and its `previous` one.
    """
    snapshots = materialize(
        lookups.select("agent_id", "snapshot_time", *columns).dropna(subset=columns[:1])
    )
    df, ordering = prepare_timelines(snapshots, ["agent_id"], ["snapshot_time"])
    df = with_next(with_previous(df, ordering, columns), ordering, ["snapshot_time"])
    return with_running_total(
        df, ordering, F.when(same_session, 0).otherwise(1), "stretch"
    )


def detect_crash_loops(lookups: DataFrame, min_restarts: int = 3) -> DataFrame:
    """Find periods in which an agent's restart count increased with every consecutive snapshot."""
    restarts_col = "agent_service_restarts"
    return (
        _sessionize_snapshots(
            lookups,
            [restarts_col],
            F.col(restarts_col) > F.col("previous")[restarts_col],
        )
        .groupBy("agent_id", "stretch")
        .agg(
            F.min("snapshot_time").alias("loop_start"),
            F.max("snapshot_time").alias("loop_end"),
            F.count("*").alias("snapshots"),
            (F.max(restarts_col) - F.min(restarts_col)).alias("restarts_added"),
            F.bool_or(F.col("next").isNull()).alias("ongoing"),
        )
        .filter(F.col("restarts_added") >= min_restarts)
        .drop("stretch")
    )


def build_image_history(lookups: DataFrame) -> DataFrame:
    """Return the validity interval of each image an agent ran. Failed lookups do not end an interval."""
    image_cols = ["agent_image", "agent_image_digest"]
    return (
        _sessionize_snapshots(
            lookups, image_cols, F.col("previous") == F.struct(*image_cols)
        )
        .groupBy("agent_id", "stretch", *image_cols)
        .agg(
            F.min("snapshot_time").alias("valid_from"),
            F.max_by("next.snapshot_time", "snapshot_time").alias("valid_to"),
            F.count("*").alias("snapshots"),
        )
        .select("agent_id", "valid_from", "valid_to", *image_cols, "snapshots")
    )


def with_agent_snapshot(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the time, zone, VM status and image of the agent's latest snapshot as of each row's `capture_time`."""
    state = F.struct(
        "snapshot_time",
        last_segment("zone").alias("zone"),
        F.col("status").alias("vm_status"),
        "agent_image",
    )
    changes = materialize(
        lookups.select(
            "agent_id", F.col("snapshot_time").alias("since"), state.alias("state")
        )
    )
    return asof_join(df, changes, ["agent_id"], "capture_time").select(
        *df.columns, "state.*"
    )


def detect_delivery_gaps(
    observations: DataFrame, directives: DataFrame, gap_threshold_s: int = 1800
) -> DataFrame:
    """Find gaps in each agent's deliveries and count the rows other agents delivered during each gap.

    A gap longer than the threshold cannot fit inside a time bucket of that width, so only the first and last
    timestamps of each bucket are needed.
    """
    captures = join_directives(
        observations.select("pd_id", "capture_time"), directives, ["agent_id"]
    )
    gaps = (
        captures.groupBy(
            "agent_id", period_index("capture_time", gap_threshold_s).alias("period")
        )
        .agg(
            F.min("capture_time").alias("silence_end"),
            F.max("capture_time").alias("last"),
        )
        .withColumn(
            "silence_start",
            F.lag("last").over(Window.partitionBy("agent_id").orderBy("period")),
        )
        .filter(F.col("silence_end") > add_seconds("silence_start", gap_threshold_s))
    )
    volume = (
        captures.groupBy("capture_time")
        .count()
        .withColumn("hour", period_index("capture_time", HOUR))
    )
    volume = materialize(
        with_running_total(
            volume, Ordering((), ("hour",), ("capture_time",)), F.col("count"), "so_far"
        )
    )
    start_totals = volume.select(
        F.col("capture_time").alias("silence_start"),
        F.col("so_far").alias("up_to_start"),
    )
    end_totals = volume.select(
        F.col("capture_time").alias("silence_end"),
        (F.col("so_far") - F.col("count")).alias("before_end"),
    )
    return (
        gaps.join(start_totals, "silence_start")
        .join(end_totals, "silence_end")
        .select(
            "agent_id",
            "silence_start",
            "silence_end",
            seconds_between("silence_start", "silence_end").alias("silence_s"),
            (F.col("before_end") - F.col("up_to_start")).alias("other_rows"),
        )
    )


def _with_agent_hour(observations: DataFrame, directives: DataFrame) -> DataFrame:
    return join_directives(observations, directives, ["agent_id"]).withColumn(
        "hour_start", period_start("capture_time", HOUR)
    )


def detect_loss_anomalies(
    observations: DataFrame,
    directives: DataFrame,
    min_rows: int = 10,
    min_excess: int = 200,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Compute each agent's hourly near-reply loss in permille and flag anomalously high values.

    Each hour is compared with the agent's median loss and median absolute deviation (MAD).
    """

    def agent_median(column: str) -> Column:
        return F.expr(
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column}) OVER (PARTITION BY agent_id)"
        ).cast("int")

    loss = floor_div(
        F.count_if(~is_usable("near_reply_addr")) * 1000, F.count("*")
    ).cast("int")
    excess = F.col("loss_permille") - F.col("usual_permille")
    is_outlier = (excess > min_excess) & (
        excess > mad_multiplier * F.col("spread_permille")
    )
    return (
        _with_agent_hour(observations, directives)
        .groupBy("agent_id", "hour_start")
        .agg(F.count("*").alias("observations"), loss.alias("loss_permille"))
        .withColumn("usual_permille", agent_median("loss_permille"))
        .withColumn("deviation", F.abs(excess))
        .withColumn("spread_permille", agent_median("deviation"))
        .withColumn("anomalous", (F.col("observations") >= min_rows) & is_outlier)
        .drop("deviation")
    )


def compute_transit_percentiles(
    observations: DataFrame, directives: DataFrame
) -> DataFrame:
    """Compute exact hourly percentiles of each agent's delay to the controller from a histogram of its 256 values."""
    delay = F.col("fie_transit_s")
    measured_rows = F.sum(F.when(delay.isNotNull(), F.col("count")))
    window = Window.partitionBy("agent_id", "hour_start")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to_here") * 100 >= F.col("in_hour") * percent, delay)
        ).cast("int")

    return (
        _with_agent_hour(observations, directives)
        .groupBy("agent_id", "hour_start", delay)
        .count()
        .withColumns(
            {
                "up_to_here": measured_rows.over(window.orderBy(delay)),
                "in_hour": measured_rows.over(window),
            }
        )
        .groupBy("agent_id", "hour_start")
        .agg(
            F.sum("count").alias("observations"),
            total("count", delay.isNotNull()).alias("measured"),
            total("count", delay == SATURATED_S).alias("saturated"),
            *(percentile(percent).alias(f"p{percent}_s") for percent in (50, 90, 99)),
            (percentile(99) == SATURATED_S).alias("p99_is_bound"),
        )
    )


def count_replies_in_own_prefixes(
    observations: DataFrame, directives: DataFrame, agents: DataFrame
) -> DataFrame:
    """Count replies from within each of the probing agent's own prefixes. `agents` must have one row per agent."""
    prefixes, prefix_count = materialize_with_count(
        agents.unpivot("agent_id", list(PREFIX_COLUMNS), "prefix_kind", "cidr")
        .dropna(subset=["cidr"])
        .withColumn("prefix", parse_cidr("cidr"))
    )
    replies = (
        join_directives(with_replies(observations), directives, ["agent_id"])
        .groupBy("agent_id", "near_addr", "far_addr")
        .count()
        .withColumns(
            {f"{side}_host": host_prefix(f"{side}_addr") for side in ("near", "far")}
        )
    )
    counts = (
        lookup_join(replies, prefixes, ["agent_id"], table_rows=prefix_count)
        .groupBy("agent_id", "prefix_kind")
        .agg(
            F.sum("count").alias("observations"),
            total("count", contains("prefix", "near_host")).alias("near_inside"),
            total("count", contains("prefix", "far_host")).alias("far_inside"),
        )
    )
    return (
        prefixes.drop("prefix")
        .join(counts, ["agent_id", "prefix_kind"], "left")
        .fillna(0)
    )
