"""Predict from a directive's own fields whether its near probe will mostly go unanswered."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.addresses import is_ipv4, is_usable
from fwdlake.functions.sampling import in_sample
from fwdlake.learning.logistic import (
    LogisticModel,
    EvaluationMetrics,
    evaluate_predictions,
)
from fwdlake.model.observations import join_directives
from fwdlake.operators.lineage import materialize, materialize_with_metric
from fwdlake.operators.skew import lookup_join
from fwdlake.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

# Grouping columns that define similar directives. Each entry becomes one target-encoded feature.
_PEER_GROUPS = {
    "ttl": ("near_ttl",),
    "protocol_ttl": ("protocol", "near_ttl"),
    "agent": ("agent_id", "ip_version"),
    "agent_ttl": ("agent_id", "ip_version", "near_ttl"),
    "network_ttl": ("network", "near_ttl"),
    "destination": ("destination_addr",),
    "destination_ttl": ("destination_addr", "near_ttl"),
    "probe": ("agent_id", "destination_addr", "near_ttl"),
}

# Additive smoothing: each peer group gets this many pseudo-observations at the global silence rate.
_SMOOTHING_PSEUDOCOUNT = 3


def label_directives(observations_df: DataFrame, directives_df: DataFrame) -> DataFrame:
    """Label each observed directive as `silent` if more than half of its observations have no near reply."""
    labels_df = observations_df.groupBy("pd_id").agg(
        (F.count_if(~is_usable("near_reply_addr")) * 2 > F.count("*")).alias("silent")
    )
    return join_directives(
        labels_df,
        directives_df,
        ["agent_id", "ip_version", "protocol", "destination_addr", "near_ttl"],
    )


def _peer_group_memberships(directives_df: DataFrame) -> DataFrame:
    """Explode each directive into one row per peer group `kind`, with the hashed group key in `peers`."""
    destination = F.col("destination_addr")
    # The destination's /24 or /48 prefix.
    network = F.substring(destination, 1, F.when(is_ipv4(destination), 15).otherwise(6))
    group_structs = [
        F.struct(F.lit(kind).alias("kind"), F.xxhash64(*group_cols).alias("peers"))
        for kind, group_cols in _PEER_GROUPS.items()
    ]
    return directives_df.withColumn("network", network).select(
        *directives_df.columns, F.inline(F.array(*group_structs))
    )


def _with_peer_log_odds(
    directives_df: DataFrame,
    group_stats_df: DataFrame,
    silence_rate: float,
    own_label: Column | None,
) -> DataFrame:
    """Add the smoothed log odds of silence for each peer group.

    For directives already counted in `group_stats_df`, pass `own_label` to apply leave-one-out encoding.
    """
    member_count = F.coalesce("members", F.lit(0))
    silent_count = F.coalesce("silent_members", F.lit(0))
    if own_label is not None:
        member_count = member_count - 1
        silent_count = silent_count - own_label.cast("int")
    odds = (silent_count + _SMOOTHING_PSEUDOCOUNT * silence_rate) / (
        member_count - silent_count + _SMOOTHING_PSEUDOCOUNT * (1 - silence_rate)
    )
    return (
        lookup_join(
            _peer_group_memberships(directives_df),
            group_stats_df,
            ["kind", "peers"],
            "left",
        )
        .groupBy(*directives_df.columns)
        .agg(
            *(
                F.max(F.when(F.col("kind") == kind, F.log(odds))).alias(kind)
                for kind in _PEER_GROUPS
            )
        )
    )


@dataclass(frozen=True)
class SilenceModel:
    """A logistic model (`formula`) over peer group counts (`records`), which grow with the number of directives."""

    records: DataFrame
    silent_share: float
    formula: LogisticModel

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> SilenceModel:
        """Train on directives with a `silent` label column."""
        labelled_df, silence_rate = materialize_with_metric(
            labelled_df, (F.count_if("silent") + 0.5) / (F.count("*") + 1)
        )
        group_stats_df = materialize(
            _peer_group_memberships(labelled_df)
            .groupBy("kind", "peers")
            .agg(
                F.count("*").alias("members"),
                F.count_if("silent").alias("silent_members"),
            )
        )
        train_df = _with_peer_log_odds(
            labelled_df, group_stats_df, silence_rate, F.col("silent")
        )
        return cls(
            group_stats_df,
            silence_rate,
            LogisticModel.fit(train_df, list(_PEER_GROUPS), "silent", penalty=0.01),
        )

    def score(self, directives_df: DataFrame) -> DataFrame:
        """Return the distinct directives, issued or not, with their probability of silence as `score`."""
        features_df = _with_peer_log_odds(
            directives_df, self.records, self.silent_share, None
        )
        return features_df.select(
            *directives_df.columns, self.formula.probability().alias("score")
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the model to the new tables `<name>` and `<name>_records`."""
        params = {
            "silent_share": self.silent_share,
            "intercept": self.formula.intercept,
            **self.formula.weights,
        }
        params_df = warehouse.spark.range(0, 1, 1, 1).select(
            *(F.lit(value).alias(key) for key, value in params.items())
        )
        with warehouse.together() as staged:
            staged.create(name, params_df)
            staged.create(f"{name}_records", self.records)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> SilenceModel:
        params = warehouse.read(name).first()
        logistic_model = LogisticModel(
            params.intercept, {kind: params[kind] for kind in _PEER_GROUPS}
        )
        return cls(
            warehouse.read(f"{name}_records"), params.silent_share, logistic_model
        )


def train_and_validate(
    warehouse: Warehouse,
    observations_df: DataFrame,
    directives_df: DataFrame,
    name: str,
    held_out_percent: float = 20,
    seed: int = 0,
) -> tuple[DataFrame, EvaluationMetrics]:
    """Train and save a model, then reload it to score and evaluate a held-out sample of the directives."""
    with warehouse.run(
        "train-silence-model", name, held_out_percent=held_out_percent, seed=seed
    ):
        warehouse.require_new(name, f"{name}_records")
        is_held_out = in_sample("pd_id", held_out_percent, seed)
        labelled_df, train_silence_rate = materialize_with_metric(
            label_directives(observations_df, directives_df),
            F.avg(F.when(~is_held_out, F.col("silent").cast("int"))),
        )
        SilenceModel.fit(labelled_df.filter(~is_held_out)).save(warehouse, name)
        scored_df = SilenceModel.load(warehouse, name).score(
            labelled_df.filter(is_held_out)
        )
        scored_df = materialize(scored_df.select("pd_id", "silent", "score"))
        metrics = evaluate_predictions(scored_df, "silent", constant=train_silence_rate)
        log.info("silence model: %s", metrics)
        return scored_df, metrics
