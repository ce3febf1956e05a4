"""Grouped aggregations with a grand total row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_total(
    df: DataFrame, key: str, scope: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by `key` under the given scope, and add a grand total row with scope "total" and an empty key.

    Unlike a rollup, this returns the total row even for empty input.
    """
    grouped_df = (
        df.groupBy(key).agg(*agg_exprs).select(F.lit(scope).alias("scope"), "*")
    )
    total_df = df.agg(*agg_exprs).select(
        F.lit("total").alias("scope"), F.lit("").alias(key), "*"
    )
    return grouped_df.unionByName(total_df)
