"""Alias resolution: group reply addresses into routers using probes sent directly to those addresses.

Two signals identify aliases. First, a router may reply from an address other than the one probed. Second, many routers
share one IP ID counter across all interfaces, so the IP IDs of two aliases never decrease when merged in send order
(the monotonic bounds test of Keys et al., 2013). No all-pairs comparison is needed: two addresses can pass the test
only if, in some batch, the first reading of one continues the series of the other, and a range join on IP ID finds
all such candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fwdlake.functions.addresses import usable
from fwdlake.operators.graph import connected_components
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.operators.skew import lookup_join

_PAIR_COLUMNS = ("source", "target")
_COUNTER_RANGE = 65_536
_BUCKET_WIDTH = 256


def _counter_delta(window: WindowSpec) -> Column:
    """Return the IP ID increment since the previous row, with wraparound. A decrease appears as a large increment."""
    return F.pmod(F.col("ip_id") - F.lag("ip_id").over(window), F.lit(_COUNTER_RANGE))


def _counter_readings(probes: DataFrame, max_step: int) -> DataFrame:
    """Drop outlier IP ID readings, then keep the series whose increments are all between 1 and `max_step`."""
    series_window = Window.partitionBy("batch_id", "address")
    ordered_window = series_window.orderBy("probe_id")
    step = F.col("step")
    return (
        probes.select(
            "batch_id", "probe_id", F.col("target_addr").alias("address"), "ip_id"
        )
        .dropna()
        .distinct()
        .withColumn("step", _counter_delta(ordered_window))
        .withColumn(
            "fits", F.least(step, F.lead(step).over(ordered_window)) <= max_step
        )
        .filter("fits")
        .withColumn("step", _counter_delta(ordered_window))
        .withColumn("counts", F.bool_and(step.between(1, max_step)).over(series_window))
        .filter("counts")
        .select("batch_id", "probe_id", "address", "ip_id")
    )


def _with_step_bounds(readings: DataFrame, max_step: int) -> DataFrame:
    """Add each reading's `step`, its address's `next_probe`, and `reach`, the bound on a shared counter's next step.

    The bound is normally the address's own next step. It falls back to `max_step` after the last reading, or when any
    address in the batch has advanced far enough by the next reading that the counter may have completed a full cycle.
    """
    window = Window.partitionBy("batch_id", "address").orderBy("probe_id")
    next_probe = F.col("next_probe")
    may_have_cycled = F.coalesce("advance", F.lit(0)) + 2 * max_step >= _COUNTER_RANGE
    first_cycle_probe = F.min(F.when(may_have_cycled, F.col("probe_id"))).over(
        Window.partitionBy("batch_id")
    )
    use_max_step = next_probe.isNull() | (first_cycle_probe < next_probe)
    return (
        readings.withColumns(
            {
                "step": _counter_delta(window),
                "next_probe": F.lead("probe_id").over(window),
            }
        )
        .withColumns(
            {
                "advance": F.sum("step").over(window),
                "next_step": F.lead("step").over(window),
            }
        )
        .withColumn(
            "reach",
            F.when(use_max_step, min(max_step, _COUNTER_RANGE)).otherwise(
                F.col("next_step")
            ),
        )
        .drop("advance", "next_step")
    )


def _find_candidate_pairs(readings: DataFrame, max_step: int) -> DataFrame:
    """Find pairs where one address's first reading in a batch is within `reach` of the other's preceding reading."""
    series = _with_step_bounds(readings, max_step)
    ip_id = F.col("ip_id")
    step_bound = F.col("reach")
    first_probe = F.col("first_probe")
    bucket = F.floor(ip_id / _BUCKET_WIDTH)
    wrapped_bucket = F.pmod("bucket", F.lit(_COUNTER_RANGE // _BUCKET_WIDTH))
    first_readings = (
        series.filter(F.col("step").isNull())
        .select("batch_id", bucket, "address", "probe_id", ip_id)
        .toDF("batch_id", "bucket", "other", "first_probe", "first_ip_id")
    )
    return (
        series.withColumn(
            "bucket",
            F.explode(
                F.sequence(bucket, F.floor((ip_id + step_bound) / _BUCKET_WIDTH))
            ),
        )
        .withColumn("bucket", wrapped_bucket)
        .join(
            first_readings.withColumn("bucket", wrapped_bucket), ["batch_id", "bucket"]
        )
        .filter(
            (first_probe > F.col("probe_id"))
            & F.coalesce(first_probe < F.col("next_probe"), F.lit(True))
        )
        .filter(
            F.pmod(F.col("first_ip_id") - ip_id, F.lit(_COUNTER_RANGE)) <= step_bound
        )
        .select(F.least("address", "other"), F.greatest("address", "other"))
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )


def _find_shared_counter_pairs(
    readings: DataFrame, max_step: int, min_alternations: int
) -> DataFrame:
    """Find pairs whose merged readings are monotonic in every batch and alternate often enough to rule out chance."""
    address = F.col("address")
    pairs, pair_count = materialize_with_count(
        _find_candidate_pairs(readings, max_step).withColumn(
            "address", F.explode(F.array(*_PAIR_COLUMNS))
        )
    )
    pair_window = Window.partitionBy(*_PAIR_COLUMNS, "batch_id").orderBy("probe_id")
    return (
        lookup_join(readings, pairs, ["address"], table_rows=pair_count)
        .withColumns(
            {
                "step": _counter_delta(pair_window),
                "is_turn": address != F.lag(address).over(pair_window),
            }
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max("step").alias("largest_step"), F.count_if("is_turn").alias("turns"))
        .filter(
            (F.col("largest_step") <= max_step) & (F.col("turns") >= min_alternations)
        )
        .select(*_PAIR_COLUMNS)
    )


def resolve_routers(
    probes: DataFrame, max_step: int = 5000, min_alternations: int = 6
) -> DataFrame:
    """Map every probed or replying `address` to its router.

    `router_id` is the router's smallest address and `interfaces` is its number of addresses.
    """
    reply_pairs = materialize(
        probes.select("target_addr", usable("reply_addr"))
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )
    ip_id_pairs = _find_shared_counter_pairs(
        materialize(_counter_readings(probes, max_step)), max_step, min_alternations
    )
    routers = connected_components(
        reply_pairs.filter(F.col("source") != F.col("target"))
        .union(ip_id_pairs)
        .distinct()
    )
    return (
        reply_pairs.select(
            F.explode(F.array_compact(F.array(*_PAIR_COLUMNS))).alias("node")
        )
        .distinct()
        .join(routers, "node", "left")
        .select("node", F.coalesce("component", "node"), F.coalesce("size", F.lit(1)))
        .toDF("address", "router_id", "interfaces")
    )
