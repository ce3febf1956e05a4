"""Approximate aggregations that use fixed-size sketches to avoid shuffling every handle or link."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.columns import floor_div, total
from fwdlake.functions.times import DAY, HOUR, period_start
from fwdlake.model.observations import (
    LINK_KEY,
    join_directives,
    filter_link_observations,
)
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.operators.ordered import Ordering, number_rows
from fwdlake.schemas import HANDLE_KEY

# Base-2 logarithms of the sketch sizes: about 0.8 percent error for counts and 0.006 for similarities.
_COUNT_SKETCH_BITS = 14
_SET_SKETCH_BITS = 13
# Limits each block of theta sketches to 4 MB.
_MOST_VIEWS_PER_BLOCK = 32


def _distinct_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), _COUNT_SKETCH_BITS)


def _estimate_distinct(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketch_column, allowDifferentLgConfigK=True)
    )


def summarize_decisions(decisions: DataFrame) -> DataFrame:
    """Return one row with exact row and agent counts and an approximate distinct handle count."""
    per_agent = decisions.groupBy("agent_id").agg(
        F.count("*").alias("rows"),
        F.count("far_addr").alias("far_rows"),
        _distinct_sketch(*HANDLE_KEY).alias("handles"),
    )
    return per_agent.agg(
        total("rows").alias("fdh_rows"),
        total(F.col("rows") - F.col("far_rows")).alias("null_far_rows"),
        F.count("*").alias("agents"),
        _estimate_distinct("handles").alias("approx_handles"),
    )


def build_hourly_summaries(decisions: DataFrame) -> DataFrame:
    """Build hourly row counts and mergeable HLL sketches (at most 17 KB each) of handles and near addresses."""
    return decisions.groupBy(
        period_start("capture_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("fdh_rows"),
        _distinct_sketch(*HANDLE_KEY).alias("handles"),
        _distinct_sketch("near_addr").alias("near_addrs"),
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate distinct handles and near addresses per hour, per day and overall, using only hourly summaries."""
    hour = F.col("hour_start")
    day = period_start("hour_start", DAY)
    periods = F.create_map(
        F.lit("hour"), hour, F.lit("day"), day, F.lit("all"), F.lit(None)
    )
    return (
        summaries.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.sum("fdh_rows").alias("fdh_rows"),
            _estimate_distinct("handles").alias("approx_handles"),
            _estimate_distinct("near_addrs").alias("approx_near_addrs"),
        )
        .drop("period")
    )


def find_heavy_hitter_links(
    observations: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the links that account for at least `min_share` of all link observations.

    A frequent-items pass yields at most 2 / `min_share` candidates, with no false negatives. A second pass counts
    only those candidates, so neither pass shuffles the full set of links, and the counts are exact.
    """
    hashed_df = filter_link_observations(observations).select(
        *LINK_KEY, F.xxhash64(*LINK_KEY).alias("link_hash")
    )
    candidates = hashed_df.freqItems(["link_hash"], min_share / 2).toDF("hashes")
    flagged_df = hashed_df.join(
        F.broadcast(
            candidates.select(
                F.explode("hashes").alias("link_hash"),
                F.lit(True).alias("is_candidate"),
            )
        ),
        "link_hash",
        "left",
    )
    counts = materialize(
        flagged_df.groupBy(
            *(F.when(F.col("is_candidate"), F.col(key)).alias(key) for key in LINK_KEY)
        ).count()
    )
    total_count = F.lit(counts.agg(total("count")).first()[0]).cast("bigint")
    return (
        counts.dropna()
        .filter(F.col("count") / total_count >= min_share)
        .select(
            *LINK_KEY,
            F.col("count").alias("approx_observations"),
            total_count.alias("total_observations"),
        )
    )


def estimate_agent_overlap(observations: DataFrame, directives: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the links observed by each pair of agents.

    The result has one row per agent pair. Each agent's links are first reduced to a theta sketch, which avoids a
    self-join on links. Sketches are joined in blocks, so each is shuffled once per block rather than once per pair.
    """
    agent_sketches = (
        join_directives(
            filter_link_observations(observations), directives, ["agent_id"]
        )
        .select("agent_id", F.concat(*LINK_KEY).alias("link"))
        .distinct()
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("links"),
            F.theta_sketch_agg("link", _SET_SKETCH_BITS).alias("sketch"),
        )
    )
    agent_sketches, agent_count = materialize_with_count(agent_sketches)
    block_size = max(1, min(_MOST_VIEWS_PER_BLOCK, math.isqrt(agent_count)))
    blocks = (
        number_rows(agent_sketches, Ordering((), ("agent_id",), ("agent_id",)), "rank")
        .groupBy(floor_div("rank", block_size).alias("block"))
        .agg(F.collect_list(F.struct(*agent_sketches.columns)).alias("views"))
    )
    block_count = max(1, math.ceil(agent_count / block_size))
    target_block = F.explode(F.sequence("block", F.lit(block_count - 1))).alias("block")
    replicated_blocks = blocks.select(
        target_block, F.col("views").alias("visitors")
    ).repartition(block_count, "block")
    union = F.col("either")
    # Intersecting with the union puts both estimates on the same sample of links, so their errors cancel.
    intersection = F.theta_intersection(
        F.theta_intersection("a.sketch", "b.sketch"), union
    )
    return (
        replicated_blocks.join(blocks.hint("shuffle_hash"), "block")
        .select(F.explode("visitors").alias("a"), "views")
        .select("a", F.explode("views").alias("b"))
        .filter(F.col("a.agent_id") < F.col("b.agent_id"))
        .withColumn("either", F.theta_union("a.sketch", "b.sketch", _SET_SKETCH_BITS))
        .select(
            F.col("a.agent_id").alias("agent_a"),
            F.col("b.agent_id").alias("agent_b"),
            F.col("a.links").alias("links_a"),
            F.col("b.links").alias("links_b"),
            (
                F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
            ).alias("similarity"),
        )
    )
