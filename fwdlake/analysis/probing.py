"""Probing directive analysis: definitions, cadence and replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.functions import strict_json as J
from fwdlake.functions.addresses import is_usable
from fwdlake.functions.columns import floor_div, total
from fwdlake.functions.times import MICROS_PER_SECOND, seconds_between
from fwdlake.model.directives import build_summary_aggregates
from fwdlake.model.events import explode_insertion_items
from fwdlake.model.observations import join_directives, with_replies
from fwdlake.operators.lineage import (
    materialize,
    materialize_with_count,
    materialize_if_expensive,
)
from fwdlake.operators.ordered import prepare_timelines, with_previous
from fwdlake.operators.sizing import scale_parallelism
from fwdlake.operators.skew import HeavyKeys, grid_join, lookup_join
from fwdlake.operators.totals import aggregate_with_total
from fwdlake.schemas import FLOW_KEY


def count_directives_per_agent(directives: DataFrame) -> DataFrame:
    """Count distinct directives by IP version and protocol, per agent and in total."""
    return aggregate_with_total(
        directives.distinct(),
        "agent_id",
        "agent",
        F.count("*").alias("directives"),
        F.count_distinct("agent_id").alias("agents"),
        F.count_distinct("destination_addr").alias("destinations"),
        *build_summary_aggregates(),
    )


def _find_repeated_definitions(definitions: DataFrame, source: str) -> DataFrame:
    return (
        definitions.groupBy(*definitions.columns)
        .count()
        .groupBy("pd_id")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
        .filter(F.col("copies") > 1)
        .select(F.lit(source).alias("source"), "*")
    )


def find_duplicate_ids(directives: DataFrame, event_lines: DataFrame) -> DataFrame:
    """Find IDs defined more than once in the table or in the event log. One variant means harmless exact duplicates."""
    fields = F.col("fields")
    raw_fields = [
        F.when(~J.is_absent(fields[name]), F.to_json(fields[name])).alias(name)
        for name in ("agent_id", "protocol", "destination_address", "near_ttl")
    ]
    log_df = explode_insertion_items(event_lines).select(
        J.as_integer(fields["probing_directive_id"]).alias("pd_id"), *raw_fields
    )
    table_df = directives.select(
        "pd_id", "agent_id", "protocol", "destination_addr", "near_ttl"
    )
    return _find_repeated_definitions(table_df, "directives").union(
        _find_repeated_definitions(log_df.dropna(subset=["pd_id"]), "event_log")
    )


def find_missing_directive_sources(
    observations: DataFrame, directives: DataFrame, validated_lines: DataFrame
) -> DataFrame:
    """Count observations with no matching directive, grouped by the directive file that defines their ID.

    An ID defined in several files is attributed to the first by name. IDs not found in any file get an empty file name.
    """
    lines = materialize(validated_lines.select("file_name", "pd_id", "reason"))
    status = F.when(F.count("reason") > 0, "refused").otherwise("loadable")
    return (
        observations.groupBy("pd_id")
        .count()
        .join(directives.select("pd_id").distinct(), "pd_id", "left_anti")
        .join(
            lines.groupBy("pd_id").agg(F.min("file_name").alias("file_name")),
            "pd_id",
            "left",
        )
        .groupBy("file_name")
        .agg(F.count("*").alias("directives"), F.sum("count").alias("observations"))
        .join(
            lines.groupBy("file_name").agg(status.alias("status")), "file_name", "left"
        )
        .fillna({"file_name": "", "status": "unknown"})
    )


def compute_destination_distances(
    observations: DataFrame, directives: DataFrame
) -> DataFrame:
    """Find the lowest TTL at which each destination replied to an agent, and measure the probing beyond that TTL."""
    ttl = F.col("near_ttl").cast("int")
    destination = F.col("destination_addr")
    reply_ttl = F.when(F.col("near_addr") == destination, ttl).when(
        F.col("far_addr") == destination, ttl + 1
    )
    is_beyond = ttl > F.col("distance")
    return (
        join_directives(
            with_replies(observations),
            directives,
            ["agent_id", "destination_addr", "near_ttl"],
        )
        .groupBy("agent_id", destination, "near_ttl")
        .agg(
            F.min(reply_ttl).alias("answered_at"),
            F.count_distinct("pd_id").alias("ids"),
            F.count("*").alias("rows"),
        )
        .withColumn(
            "distance",
            F.min("answered_at").over(Window.partitionBy("agent_id", destination)),
        )
        .dropna(subset=["distance"])
        .groupBy("agent_id", destination, "distance")
        .agg(
            total("ids", is_beyond).alias("directives_beyond"),
            total("rows", is_beyond).alias("observations_beyond"),
        )
    )


def _with_shared_probes(directives: DataFrame, path_key: tuple[str, ...]) -> DataFrame:
    """Assign IDs to probes that are one directive's far probe and another's near probe on the same path.

    Each directive gets a `near_probe` and a `far_probe` ID, which is null if that probe is not shared.
    """
    df, row_count = materialize_with_count(
        directives.select("pd_id", *path_key, "near_ttl").distinct()
    )
    hop_key = [*path_key, "near_ttl"]
    path_window = Window.partitionBy(*path_key).orderBy("near_ttl")
    ttl, probe_id = F.col("near_ttl"), F.col("number")
    hops = (
        df.groupBy(*hop_key)
        .agg(F.min("pd_id").alias("number"))
        .select(
            *hop_key,
            F.when(F.lag(ttl).over(path_window) == ttl - 1, probe_id).alias(
                "near_probe"
            ),
            F.when(
                F.lead(ttl).over(path_window) == ttl + 1,
                F.lead(probe_id).over(path_window),
            ).alias("far_probe"),
        )
    )
    shared_probes = lookup_join(df, hops, hop_key, table_rows=row_count)
    return shared_probes.select(
        "pd_id", "agent_id", "near_ttl", "near_probe", "far_probe"
    )


def _collision_candidates(issued: DataFrame) -> DataFrame:
    """Return deduplicated observations, with one row for each `probe` on which they may collide.

    Observations of a non-skewed probe are sorted together and kept only at timestamps where it was sent as both a near
    and a far probe. Skewed probes skip this filter, as even one timestamp may have too many rows for a single task.
    """
    probe = F.col("probe")
    sent = issued.withColumn(
        "probe", F.explode(F.array("near_probe", "far_probe"))
    ).dropna(subset="probe")
    sent = HeavyKeys(sent, ["probe"]).with_tasks(sent)
    is_skewed = F.col("_tasks").isNotNull()
    window = Window.partitionBy("capture_time", probe).orderBy(
        "pd_id", "near_probe", "far_probe"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_near, has_far = (
        F.bool_or(probe == F.col(side)).over(full_window)
        for side in ("near_probe", "far_probe")
    )
    is_first_occurrence = F.row_number().over(window) == F.rank().over(window)
    return (
        sent.filter(~is_skewed)
        .drop("_tasks")
        # Partition by probe only, so each directive's rows stay adjacent and compress well.
        .repartition(probe)
        .withColumn("stays", has_near & has_far & is_first_occurrence)
        .filter("stays")
        .drop("stays")
        .unionByName(sent.filter(is_skewed).drop("_tasks").distinct())
    )


def find_probe_collisions(observations: DataFrame, directives: DataFrame) -> DataFrame:
    """Find directive pairs that share a probe and a capture time, in which case the agent may drop one.

    The join key is (probe, capture time), so only pairs that actually collide are generated.
    """
    probe_cols = ["near_probe", "far_probe"]
    aggregates = {
        "shared_seconds": F.count("*"),
        "first_shared": F.min("capture_time"),
        "last_shared": F.max("capture_time"),
    }
    captures = observations.select("pd_id", "capture_time")
    # An observation appears on both sides of the join, once for each of its probes.
    with scale_parallelism(
        captures.sparkSession,
        max(len(probe_cols) * captures.count(), directives.count()),
    ):
        probe_lookup, lookup_count = materialize_with_count(
            _with_shared_probes(directives, ("agent_id", "destination_addr")).dropna(
                "all", subset=probe_cols
            )
        )
        issued = materialize_if_expensive(
            lookup_join(
                captures,
                probe_lookup.select("pd_id", *probe_cols),
                ["pd_id"],
                "inner",
                lookup_count,
            )
        )
        candidates = materialize(_collision_candidates(issued))
        lower = candidates.filter("probe = far_probe").select(
            "probe", "capture_time", "pd_id"
        )
        upper = candidates.filter("probe = near_probe").select(
            "probe", "capture_time", F.col("pd_id").alias("upper_pd_id")
        )
        pairs = materialize(
            grid_join(lower, upper, ["probe", "capture_time"])
            .groupBy("pd_id", "upper_pd_id")
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )
    return lookup_join(pairs, probe_lookup, ["pd_id"], table_rows=lookup_count).select(
        F.col("pd_id").alias("lower_pd_id"),
        "upper_pd_id",
        "agent_id",
        "near_ttl",
        *aggregates,
    )


def compute_adjacent_ttl_agreement(
    observations: DataFrame, directives: DataFrame, tolerance_s: int = 300
) -> DataFrame:
    """Count how often a far reply matches the closest-in-time near reply of the same flow at the next TTL.

    Each probe's replies are shuffled and sorted together once. For skewed probes only, replies are pre-aggregated by
    time and address across all directives, then sorted in time buckets. Near replies close to a bucket boundary are
    replicated into the adjacent bucket, so no task needs all the rows of a skewed probe.
    """
    probe_lookup, directive_count = materialize_with_count(
        _with_shared_probes(directives, FLOW_KEY)
    )
    tolerance_us = tolerance_s * MICROS_PER_SECOND
    bucket_us = max(12 * tolerance_us, MICROS_PER_SECOND)
    time, is_far = F.col("time"), F.col("is_far")
    reply_structs = F.array(
        F.struct(
            F.lit(False).alias("is_far"),
            F.col("near_probe").alias("probe"),
            F.col("near_addr").alias("address"),
        ),
        F.struct(
            F.lit(True).alias("is_far"),
            F.col("far_probe").alias("probe"),
            F.col("far_addr").alias("address"),
        ),
    )
    answered = with_replies(observations).filter(
        is_usable("near_reply_addr") | is_usable("far_reply_addr")
    )
    joined = materialize_if_expensive(
        lookup_join(
            answered, probe_lookup, ["pd_id"], table_rows=directive_count
        ).select(
            "agent_id",
            "near_ttl",
            "near_probe",
            "far_probe",
            "near_addr",
            "far_addr",
            "capture_time",
        )
    )
    replies = joined.select(
        F.unix_micros("capture_time").alias("time"), F.inline(reply_structs)
    ).dropna()
    replies = HeavyKeys(replies, ["probe"]).with_tasks(replies)
    is_skewed = F.col("_tasks").isNotNull()
    margin = F.when(is_far, 0).otherwise(tolerance_us)
    non_skewed_replies = (
        replies.filter(~is_skewed).drop("_tasks").withColumn("rows", F.lit(1))
    )
    skewed_replies = (
        replies.filter(is_skewed)
        .groupBy("probe", "time", is_far, "address")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "slice",
            F.explode(
                F.sequence(
                    floor_div(time - margin, bucket_us),
                    floor_div(time + margin, bucket_us),
                )
            ),
        )
    )

    def build_candidate(side: str) -> Column:
        time_diff = F.abs(time - F.col(side)["time"])
        return F.when(
            time_diff <= tolerance_us,
            F.struct(time_diff.alias("distance"), f"{side}.time", f"{side}.address"),
        )

    window = Window.partitionBy("probe", "slice").orderBy(time, is_far, "address")
    latest_first_key = F.when(~is_far, F.struct(-time, "address"))
    closest_near_replies = {
        "earlier": F.min_by("near", latest_first_key).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "later": F.expr("lead(near) IGNORE NULLS").over(window),
    }
    closest_match = F.least(build_candidate("earlier"), build_candidate("later"))
    match_counts = (
        non_skewed_replies.unionByName(skewed_replies, allowMissingColumns=True)
        # Repartition explicitly: the window's own shuffle would also carry its arguments, duplicating time and address.
        .repartition("probe", "slice")
        .withColumn("near", F.when(~is_far, F.struct(time, "address")))
        .withColumns(closest_near_replies)
        .filter(is_far & closest_match.isNotNull())
        .groupBy(F.col("probe").alias("far_probe"))
        .agg(
            F.sum("rows").alias("paired_rows"),
            total("rows", closest_match["address"] == F.col("address")).alias(
                "agreeing_rows"
            ),
        )
    )
    # Each observation produces up to two replies.
    with scale_parallelism(observations.sparkSession, 2 * observations.count()):
        match_counts = materialize(match_counts)
    far_replies = joined.dropna(subset=["far_addr"]).select(
        "agent_id", "near_ttl", F.lit(1).alias("far_rows")
    )
    far_probes = (
        probe_lookup.select("far_probe", "agent_id", "near_ttl").dropna().distinct()
    )
    return (
        far_replies.unionByName(
            match_counts.join(far_probes, "far_probe"), allowMissingColumns=True
        )
        .groupBy("agent_id", "near_ttl")
        .agg(
            *(
                total(name).alias(name)
                for name in ("far_rows", "paired_rows", "agreeing_rows")
            )
        )
    )


def compute_reply_rates(observations: DataFrame, directives: DataFrame) -> DataFrame:
    """Compute near and far probe reply rates by IP version, protocol and TTL."""
    group_cols = ["ip_version", "protocol", "near_ttl"]
    near, far = F.col("near_addr"), F.col("far_addr")
    return (
        join_directives(
            with_replies(observations), directives, [*group_cols, "destination_addr"]
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("pd_id").alias("directives"),
            (F.count(near) / F.count("*")).alias("near_rate"),
            (F.count(far) / F.count("*")).alias("far_rate"),
            (F.count_if(near.isNotNull() & far.isNotNull()) / F.count("*")).alias(
                "both_rate"
            ),
            F.count_if(F.col("destination_addr").isin(near, far)).alias(
                "destination_rows"
            ),
        )
    )


def compute_cadence(observations: DataFrame, directives: DataFrame) -> DataFrame:
    """Compute how often each directive was actually issued, including directives that were never issued.

    The exact median is computed from a histogram of intervals. The histogram stays small because n distinct interval
    lengths require a time span of about n^2/2 seconds.
    """
    df, ordering = prepare_timelines(
        observations.select("pd_id", "capture_time"), ["pd_id"], ["capture_time"]
    )
    interval = F.col("interval_s")
    previous_time = F.col("previous.capture_time")
    histogram = (
        with_previous(df, ordering, ["capture_time"])
        .filter(~previous_time.eqNullSafe(F.col("capture_time")))
        .groupBy(
            "pd_id", seconds_between(previous_time, "capture_time").alias("interval_s")
        )
        .agg(
            F.count("*").alias("times"),
            F.min("capture_time").alias("first"),
            F.max("capture_time").alias("last"),
        )
    )
    interval_count = F.sum(F.when(interval.isNotNull(), F.col("times")))
    window = Window.partitionBy("pd_id").orderBy(interval)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    activity = (
        histogram.withColumn(
            "past_half",
            interval_count.over(window) * 2 >= interval_count.over(full_window),
        )
        .groupBy("pd_id")
        .agg(
            F.sum("times").alias("active_seconds"),
            F.min("first").alias("first_capture"),
            F.max("last").alias("last_capture"),
            F.min(F.when(F.col("past_half"), interval)).alias("median_interval_s"),
            F.max(interval).alias("max_interval_s"),
        )
    )
    return (
        directives.select("pd_id", "agent_id")
        .distinct()
        .join(activity, "pd_id", "left")
        .fillna({"active_seconds": 0})
    )
