"""Root cause analysis of next-hop changes.

A change occurs when a directive sees a different far address for the same near address, so per-flow load balancing
never counts as one. Each flow's changes are sessionized into episodes by inactivity gap, regardless of window
boundaries. An episode is reported in the time window in which it starts. Each change is attributed to the first
matching cause:

* `load_balancer`: its router routinely changes next hop, on at least a third of all steps;
* otherwise it is traced upstream to its root, the lowest-TTL change in its episode, and attributed to
* `agent`: the agent reconnected and saw far more root routers than in other windows;
* `network`: multiple agents saw far more root routers in one AS than in other windows;
* `router`: the root router.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.analysis.interdomain import with_origins
from fwdlake.analysis.sequences import is_switch, steps
from fwdlake.functions.addresses import format_ip
from fwdlake.functions.columns import total
from fwdlake.functions.times import HOUR, add_seconds, period_index, period_start
from fwdlake.model.observations import filter_fully_answered, join_directives
from fwdlake.model.routes import UNROUTED
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import FLOW_KEY


def _changes(
    observations: DataFrame, directives: DataFrame, max_gap_s: int
) -> DataFrame:
    """Aggregate changes by directive, near address and `max_gap_s` period, flagging load balancers as `balancing`."""
    step_rows, _ = steps(filter_fully_answered(observations), ["near_addr", "pd_id"])
    change_period = F.when(is_switch(), period_index("capture_time", max_gap_s))
    period_stats, stats_row_count = materialize_with_count(
        step_rows.groupBy("near_addr", "pd_id", change_period.alias("period")).agg(
            (F.sum("copies") - F.count_if(F.col("previous").isNull())).alias("steps"),
            F.count_if(is_switch()).alias("switches"),
            F.min("capture_time").alias("first_switch"),
            F.max("capture_time").alias("last_switch"),
        )
    )
    switches = F.sum("switches")
    routers = period_stats.groupBy("near_addr").agg(
        ((switches >= 3) & (switches * 3 >= F.sum("steps"))).alias("balancing")
    )
    changes = lookup_join(
        period_stats.filter(F.col("switches") > 0),
        routers,
        ["near_addr"],
        table_rows=stats_row_count,
    )
    return join_directives(changes, directives, [*FLOW_KEY, "near_ttl"])


def _with_episode_roots(changes: DataFrame, max_gap_s: int, window_s: int) -> DataFrame:
    """Add the `root` and `window_start` of each change's episode.

    Changes within the same `max_gap_s` period always share an episode, so only the periods need to be sorted.
    """
    changes, change_count = materialize_with_count(changes)
    flow_window = Window.partitionBy(*FLOW_KEY).orderBy("period")
    episode_window = Window.partitionBy(*FLOW_KEY, "episode")
    nearest_hop = F.min(F.struct("near_ttl", "near_addr")).alias("nearest")
    periods = (
        changes.filter(~F.col("balancing"))
        .groupBy(*FLOW_KEY, "period")
        .agg(
            nearest_hop,
            F.min("first_switch").alias("begin"),
            F.max("last_switch").alias("end"),
        )
        .withColumn(
            "after_pause",
            F.col("begin") > add_seconds(F.lag("end").over(flow_window), max_gap_s),
        )
        .withColumn("episode", F.count_if("after_pause").over(flow_window))
        .select(
            *FLOW_KEY,
            "period",
            *(
                F.min(name).over(episode_window).alias(name)
                for name in ("nearest", "begin")
            ),
        )
    )
    root = F.when(F.col("balancing"), F.col("near_addr")).otherwise(
        F.col("nearest.near_addr")
    )
    start_time = F.when(F.col("balancing"), F.col("first_switch")).otherwise(
        F.col("begin")
    )
    joined = lookup_join(changes, periods, [*FLOW_KEY, "period"], "left", change_count)
    return joined.withColumns(
        {"root": root, "window_start": period_start(start_time, window_s)}
    ).drop("nearest", "begin")


def _detect_surges(
    changes: DataFrame, group_key: str, min_routers: int, factor: float
) -> DataFrame:
    """Find windows where a group's root router count is at least `factor` times its mean in other non-empty windows."""
    group_window = Window.partitionBy(group_key)
    router_count = F.col("routers")
    baseline = F.try_divide(
        F.sum(router_count).over(group_window) - router_count,
        F.count("*").over(group_window) - 1,
    )
    return (
        changes.filter(~F.col("balancing"))
        .groupBy(group_key, "window_start")
        .agg(
            F.count_distinct("root").alias("routers"),
            (F.min("agent_id") != F.max("agent_id")).alias("several_agents"),
        )
        .withColumn("usual", baseline)
        .filter(router_count >= F.greatest(F.col("usual") * factor, F.lit(min_routers)))
    )


def locate_causes(
    observations: DataFrame,
    directives: DataFrame,
    origins: DataFrame,
    connections: DataFrame,
    window_s: int = HOUR,
    max_gap_s: int = HOUR // 2,
    min_routers: int = 3,
    surge_factor: float = 2.5,
) -> DataFrame:
    """Return one row of impact metrics per window and cause. Every change is attributed to exactly one cause."""
    changes_with_roots = _with_episode_roots(
        _changes(observations, directives, max_gap_s), max_gap_s, window_s
    )
    changes = materialize(with_origins(changes_with_roots, origins, {"root": "asn"}))
    windows = (
        period_start(add_seconds("event_time", offset_s), window_s)
        for offset_s in (-max_gap_s, 0, max_gap_s)
    )
    reconnects = connections.filter("connected").select(
        "agent_id", F.explode(F.array(*windows)).alias("window_start")
    )
    agent_faults = (
        _detect_surges(changes, "agent_id", min_routers, surge_factor)
        .select(*reconnects.columns)
        .intersect(reconnects.distinct())
    )
    network_faults = (
        _detect_surges(changes, "asn", min_routers, surge_factor)
        .filter(F.col("several_agents") & (F.col("asn") != UNROUTED))
        .select("asn", "window_start")
    )
    for flag, faults in (
        ("agent_fault", agent_faults),
        ("network_fault", network_faults),
    ):
        flagged, fault_count = materialize_with_count(
            faults.withColumn(flag, F.lit(True))
        )
        changes = lookup_join(changes, flagged, faults.columns, "left", fault_count)

    kind = F.col("cause_kind")
    cause_kind_expr = (
        F.when(F.col("balancing"), "load_balancer")
        .when(F.col("agent_fault"), "agent")
        .when(F.col("network_fault"), "network")
        .otherwise("router")
    )
    cause_expr = (
        F.when(kind == "agent", F.col("agent_id"))
        .when(kind == "network", F.format_string("AS%d", "asn"))
        .otherwise(format_ip("root"))
    )
    return (
        changes.withColumn("cause_kind", cause_kind_expr)
        .withColumn("cause", cause_expr)
        .groupBy("window_start", "cause_kind", "cause")
        .agg(
            F.min("first_switch").alias("first_switch"),
            F.max("last_switch").alias("last_switch"),
            F.sum("switches").alias("switches"),
            total("switches", F.col("root") != F.col("near_addr")).alias(
                "downstream_switches"
            ),
            F.count_distinct("near_addr").alias("routers"),
            F.count_distinct("agent_id").alias("agents"),
            F.count_distinct("destination_addr").alias("destinations"),
        )
    )
