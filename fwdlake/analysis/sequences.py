"""Next-hop changes over time for each handle. All functions take forwarding decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.functions.columns import total
from fwdlake.functions.times import add_seconds, period_index, seconds_between, utc_date
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.operators.ordered import (
    Ordering,
    prepare_timelines,
    with_previous,
    with_running_total,
)
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import HANDLE_KEY

# Capture times are coarse, so the directive and the far address break ties in a handle's history.
HISTORY_ORDER = ("capture_time", "pd_id", "far_addr")


def answered(decisions: DataFrame) -> DataFrame:
    """Filter to decisions with a known next hop, so that null hops neither cause nor hide a switch."""
    return decisions.filter(F.col("far_addr").isNotNull())


def steps(
    decisions: DataFrame, keys: Sequence[str] = HANDLE_KEY
) -> tuple[DataFrame, Ordering]:
    """Return each decision with the `previous` row in its group and its duplicate count, `copies`."""
    columns = dict.fromkeys([*keys, *HISTORY_ORDER])
    timelines, ordering = prepare_timelines(
        decisions.select(*columns), keys, HISTORY_ORDER
    )
    return with_previous(timelines, ordering, HISTORY_ORDER), ordering


def is_switch() -> Column:
    """Return whether a step changes from one known next hop to another. Never null."""
    return (F.col("far_addr") != F.col("previous.far_addr")).eqNullSafe(True)


def get_switch_steps(decisions: DataFrame) -> tuple[DataFrame, Ordering]:
    """Return the steps that are switches, and an ordering that later windows can reuse without a shuffle."""
    steps_df, ordering = steps(answered(decisions))
    return steps_df.filter(is_switch()), ordering


def switches(decisions: DataFrame) -> DataFrame:
    """Return every next-hop change, numbered from 1 within its handle."""
    switch_steps, ordering = get_switch_steps(decisions)
    return with_running_total(switch_steps, ordering, F.lit(1), "switch_no").select(
        *HANDLE_KEY,
        "switch_no",
        F.col("capture_time").alias("switch_time"),
        F.col("previous.capture_time").alias("previous_time"),
        "pd_id",
        F.col("previous.far_addr").alias("old_far_addr"),
        F.col("far_addr").alias("new_far_addr"),
    )


def runs(decisions: DataFrame) -> DataFrame:
    """Return maximal runs of the same next hop, numbered from 1 per handle. Time gaps do not end a run."""
    steps_df, ordering = steps(answered(decisions))
    return (
        with_running_total(
            steps_df, ordering, is_switch().cast("int"), "switches_so_far"
        )
        .groupBy(
            *HANDLE_KEY, (F.col("switches_so_far") + 1).alias("run_no"), "far_addr"
        )
        .agg(
            F.min("capture_time").alias("run_start"),
            F.max("capture_time").alias("run_end"),
            seconds_between(F.min("capture_time"), F.max("capture_time")).alias(
                "duration_s"
            ),
            F.sum("copies").alias("observations"),
        )
    )


def compute_run_duration_quantiles(
    decisions: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate run duration quantiles per agent and IP version, with a rank error of at most 1 / `accuracy`."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_s", [percent / 100 for percent in percents], accuracy
    )
    return (
        runs(decisions)
        .groupBy("agent_id", "ip_version")
        .agg(
            F.count("*").alias("runs"),
            *(
                quantiles[index].alias(f"p{percent}_s")
                for index, percent in enumerate(percents)
            ),
        )
    )


def find_decision_gaps(decisions: DataFrame, threshold_s: int = 7200) -> DataFrame:
    """Find gaps over `threshold_s` between a handle's decisions and flag next-hop changes (null if unknown)."""
    steps_df, _ = steps(decisions)
    previous = F.col("previous")
    return steps_df.filter(
        F.col("capture_time") > add_seconds(previous["capture_time"], threshold_s)
    ).select(
        *HANDLE_KEY,
        previous["capture_time"].alias("gap_start"),
        F.col("capture_time").alias("gap_end"),
        seconds_between(previous["capture_time"], "capture_time").alias("gap_s"),
        previous["far_addr"].alias("far_before"),
        F.col("far_addr").alias("far_after"),
        (previous["far_addr"] != F.col("far_addr")).alias("changed"),
    )


def compute_stability(decisions: DataFrame) -> DataFrame:
    """Compute each handle's switch count and the distribution of its far replies over next hops."""
    has_far = F.col("has_far")
    steps_df, _ = steps(
        decisions.withColumn("has_far", F.col("far_addr").isNotNull()),
        [*HANDLE_KEY, "has_far"],
    )
    per_hop = steps_df.groupBy(*HANDLE_KEY, has_far, "far_addr").agg(
        F.sum("copies").alias("rows"), F.count_if(is_switch()).alias("switches")
    )
    replies = F.when(has_far, F.col("rows"))
    entropy = F.log2(F.sum(replies)) - F.sum(replies * F.log2(replies)) / F.sum(replies)
    return per_hop.groupBy(*HANDLE_KEY).agg(
        F.sum("rows").alias("observations"),
        total(replies).alias("far_replies"),
        F.count(replies).alias("next_hops"),
        F.sum("switches").alias("switches"),
        F.min(F.when(has_far, F.struct(-replies, "far_addr")))["far_addr"].alias(
            "dominant_far_addr"
        ),
        (F.max(replies) / F.sum(replies)).alias("dominant_share"),
        F.when(F.count(replies) == 1, 0.0).otherwise(entropy).alias("entropy_bits"),
    )


def flaps(decisions: DataFrame, within_s: int = 3600) -> DataFrame:
    """Count route flaps, where a handle switches next hop and directly reverts (A -> B -> A) within `within_s`."""
    switch_steps, ordering = get_switch_steps(decisions)
    switch_steps = switch_steps.withColumn(
        "old_far_addr", F.col("previous.far_addr")
    ).drop("previous")
    flap_start = F.col("departure.capture_time")
    return (
        with_previous(
            switch_steps, ordering, ["capture_time", "old_far_addr"], "departure"
        )
        .filter(F.col("far_addr") == F.col("departure.old_far_addr"))
        .filter(F.col("capture_time") <= add_seconds(flap_start, within_s))
        .groupBy(
            *HANDLE_KEY,
            F.col("far_addr").alias("home_addr"),
            F.col("old_far_addr").alias("away_addr"),
        )
        .agg(
            F.count("*").alias("flaps"),
            F.sum(seconds_between(flap_start, "capture_time")).alias("away_s"),
            F.min(flap_start).alias("first_flap"),
            F.max(flap_start).alias("last_flap"),
        )
    )


def classify_load_balancers(decisions: DataFrame) -> DataFrame:
    """Classify each near address by what its next hop depends on: nothing, destination, flow, packet or time."""
    steps_df, _ = steps(answered(decisions), ["near_addr", "destination_addr", "pd_id"])
    per_route = steps_df.groupBy("near_addr", "destination_addr", "far_addr").agg(
        (F.sum("copies") - F.count_if(F.col("previous").isNull())).alias("pair_count"),
        F.count_if(is_switch()).alias("changes"),
    )
    next_hops = F.count_distinct("far_addr")
    pair_count = F.sum("pair_count")
    changes = F.sum("changes")
    behaviour = (
        F.when(next_hops == 1, "single")
        .when(F.count("*") == F.count_distinct("destination_addr"), "per_destination")
        .when(changes == 0, "per_flow")
        .when(changes * 3 >= pair_count, "per_packet")
        .otherwise("rerouted")
    )
    return per_route.groupBy("near_addr").agg(
        next_hops.alias("next_hops"),
        pair_count.alias("pair_count"),
        changes.alias("changes"),
        behaviour.alias("behaviour"),
    )


def detect_switch_bursts(decisions: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Sessionize switches per near address and return the bursts that involve at least two handles.

    Switches in the same `max_gap_s`-second period always share a burst, so only the periods need to be sorted.
    """
    switch_steps, _ = get_switch_steps(decisions)
    time_bounds = (
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
    )
    per_handle, row_count = materialize_with_count(
        switch_steps.withColumns(
            {"burst_start": F.col("capture_time"), "burst_end": F.col("capture_time")}
        )
        .groupBy(*HANDLE_KEY, period_index("capture_time", max_gap_s).alias("period"))
        .agg(*time_bounds, F.count("*").alias("switches"))
    )
    period_window = Window.partitionBy("near_addr").orderBy("period")
    is_new_burst = F.col("burst_start") > add_seconds(
        F.lag("burst_end").over(period_window), max_gap_s
    )
    periods = (
        per_handle.groupBy("near_addr", "period")
        .agg(*time_bounds)
        .withColumn("after_pause", is_new_burst)
        .select(
            "near_addr",
            "period",
            F.count_if("after_pause").over(period_window).alias("burst_no"),
        )
    )
    return (
        lookup_join(per_handle, periods, ["near_addr", "period"], table_rows=row_count)
        .groupBy("near_addr", "burst_no")
        .agg(
            *time_bounds,
            F.sum("switches").alias("switches"),
            F.count_distinct("agent_id", "ip_version", "destination_addr").alias(
                "handles"
            ),
            F.count_distinct("agent_id").alias("agents"),
            F.count_distinct("destination_addr").alias("destinations"),
        )
        .filter(F.col("handles") >= 2)
        .drop("burst_no")
    )


def diff_daily_next_hops(decisions: DataFrame) -> DataFrame:
    """Return handles whose next-hop set differs from the previous day's, when both days have far replies."""
    hops = materialize(
        answered(decisions)
        .select(*HANDLE_KEY, "far_addr", utc_date("capture_time").alias("day"))
        .distinct()
    )
    days = hops.select("day").distinct()
    comparable_dates = days.intersect(days.select(F.date_add("day", 1))).toDF(
        "diff_date"
    )
    today = F.col("today")
    yesterday = F.col("yesterday")
    presence = (
        lookup_join(
            hops.withColumn(
                "diff_date", F.explode(F.array("day", F.date_add("day", 1)))
            ),
            comparable_dates,
            ["diff_date"],
            "left_semi",
        )
        .groupBy("diff_date", *HANDLE_KEY, "far_addr")
        .agg(
            F.bool_or(F.col("day") == F.col("diff_date")).alias("today"),
            F.bool_or(F.col("day") < F.col("diff_date")).alias("yesterday"),
        )
    )

    def collect_addresses(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("far_addr"))))

    change_type = (
        F.when(~F.bool_or(yesterday), "appeared")
        .when(~F.bool_or(today), "vanished")
        .otherwise("changed")
    )
    return (
        presence.groupBy("diff_date", *HANDLE_KEY)
        .agg(
            change_type.alias("kind"),
            collect_addresses(~yesterday).alias("added"),
            collect_addresses(~today).alias("removed"),
            F.count_if(today & yesterday).alias("kept"),
        )
        .filter(F.size("added") + F.size("removed") > 0)
    )
