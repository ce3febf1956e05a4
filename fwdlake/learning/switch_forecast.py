"""Forecast which handles are about to change their next hop, so that they can be probed more often."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.analysis.sequences import answered, is_switch, steps
from fwdlake.functions.columns import total
from fwdlake.functions.times import (
    HOUR,
    add_seconds,
    timestamp_literal,
    seconds_between,
)
from fwdlake.learning.logistic import (
    LogisticModel,
    EvaluationMetrics,
    evaluate_predictions,
)
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import HANDLE_KEY

log = logging.getLogger(__name__)


def _build_handle_histories(
    decisions_df: DataFrame, cutoffs: list[Column], horizon_s: int
) -> DataFrame:
    """Aggregate handle and router history before each `cutoff`, and label handles that `switched` within the horizon."""
    capture_time = F.col("capture_time")
    cutoff = F.col("cutoff")
    is_past = capture_time < cutoff
    is_recent = is_past & (capture_time >= add_seconds(cutoff, -horizon_s))
    steps_df, _ = steps(answered(decisions_df))
    handle_stats_df, handle_count = materialize_with_count(
        steps_df.withColumn("cutoff", F.explode(F.array(*cutoffs)))
        .groupBy(*HANDLE_KEY, "cutoff")
        .agg(
            total("copies", is_past).alias("replies"),
            total("copies", is_recent).alias("recent_replies"),
            F.count_if(is_past & is_switch()).alias("past_switches"),
            F.count_if(is_recent & is_switch()).alias("recent_switches"),
            seconds_between(F.max(F.when(is_past, capture_time)), cutoff).alias(
                "idle_s"
            ),
            F.bool_or(
                ~is_past & (capture_time < add_seconds(cutoff, horizon_s)) & is_switch()
            ).alias("switched"),
        )
        .filter(F.col("replies") > 0)
    )
    router_stats_df = handle_stats_df.groupBy("near_addr", "cutoff").agg(
        F.sum("past_switches").alias("router_switches"),
        F.sum(F.col("replies") - 1).alias("router_steps"),
    )
    return lookup_join(
        handle_stats_df,
        router_stats_df,
        ["near_addr", "cutoff"],
        table_rows=handle_count,
    )


def _features() -> dict[str, Column]:
    """Return the feature expressions. Using rates instead of totals keeps histories of different lengths comparable."""
    router_rate = (F.col("router_switches") + 0.05) / (F.col("router_steps") + 1)
    handle_rate = (F.col("past_switches") + 2 * router_rate) / (F.col("replies") + 1)
    expected_switches = handle_rate * (F.col("recent_replies") + 0.5)
    return {
        "log_router_rate": F.log(router_rate + 0.005),
        "log_own_rate": F.log(handle_rate + 0.005),
        "own_rate": handle_rate,
        "chance_at_own_rate": 1 - F.exp(-expected_switches),
        "log_recent_replies": F.log1p("recent_replies"),
        "log_recent_switches": F.log1p("recent_switches"),
        "log_idle_hours": F.log1p(F.col("idle_s") / HOUR),
        "switched_just_once": (F.col("past_switches") == 1).cast("double"),
    }


def forecast_switches(
    decisions_df: DataFrame, cutoff: datetime, horizon_s: int = 12 * HOUR
) -> tuple[DataFrame, EvaluationMetrics]:
    """Predict the probability (`score`) that each handle seen before the cutoff switches within the horizon.

    Training uses a cutoff one horizon earlier, so no data after `cutoff` leaks into the model.
    The actual outcome is returned as `switched` and is used only for evaluation.
    """
    cutoff_ts = timestamp_literal(cutoff)
    features = _features()
    features_df = _build_handle_histories(
        decisions_df, [add_seconds(cutoff_ts, -horizon_s), cutoff_ts], horizon_s
    ).withColumns(features)
    model = LogisticModel.fit(
        features_df.filter(F.col("cutoff") < cutoff_ts), list(features), "switched"
    )
    scored_df = materialize(
        features_df.filter(F.col("cutoff") == cutoff_ts).select(
            *HANDLE_KEY, "past_switches", "switched", model.probability().alias("score")
        )
    )
    metrics = evaluate_predictions(scored_df, "switched", ranking="past_switches")
    log.info("switch forecast: %s", metrics)
    return scored_df, metrics
