"""Cluster directives by reply behaviour so that probing policy can be set per cluster."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.columns import total
from fwdlake.model.observations import with_replies
from fwdlake.operators.lineage import materialize_with_count
from fwdlake.sinks.reports import report

FEATURE_COLUMNS = ("near_rate", "far_rate", "far_diversity")


def extract_features(observations: DataFrame) -> DataFrame:
    """Compute each directive's near and far reply rates and share of far replies not from the most frequent address."""
    far_reply_count = F.when(F.col("far_addr").isNotNull(), F.col("rows"))
    return (
        with_replies(observations)
        .groupBy("pd_id", "far_addr")
        .agg(F.count("*").alias("rows"), F.count("near_addr").alias("near_rows"))
        .groupBy("pd_id")
        .agg(
            (F.sum("near_rows") / F.sum("rows")).alias("near_rate"),
            (total(far_reply_count) / F.sum("rows")).alias("far_rate"),
            F.coalesce(
                1 - F.max(far_reply_count) / F.sum(far_reply_count), F.lit(0.0)
            ).alias("far_diversity"),
        )
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean feature values."""
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("directives"),
        *(F.avg(name).alias(name) for name in FEATURE_COLUMNS),
    )


def cluster_directives(
    observations: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each directive's features and k-means `cluster_id`. Features are already in [0, 1] and are not scaled."""
    features, directive_count = materialize_with_count(extract_features(observations))
    if directive_count == 0:
        return features.withColumn("cluster_id", F.lit(0))
    feature_vectors = features.withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    ).fit(feature_vectors)
    clustered = model.transform(feature_vectors).drop("features")
    report("clusters", summarize_clusters(clustered), level=logging.INFO)
    return clustered
