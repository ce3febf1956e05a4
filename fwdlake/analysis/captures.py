"""Data profiling for captures: file inventory, data quality metrics and sample coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.addresses import is_usable, widen
from fwdlake.functions.columns import total
from fwdlake.functions.sampling import (
    NESTED_PERCENTS,
    NESTED_SEED,
    bucket_limit,
    sample_bucket,
)
from fwdlake.model import legacy
from fwdlake.model.manifest import with_status
from fwdlake.model.observations import SATURATED_S, with_capture_time, with_replies
from fwdlake.operators.lineage import materialize
from fwdlake.operators.sizing import scale_parallelism
from fwdlake.operators.skew import lookup_join
from fwdlake.operators.totals import aggregate_with_total


def build_manifest(files: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each file's metadata validation status, row count and number of rows captured after its interval."""
    files_with_status = with_status(files)
    file_stats = (
        lookup_join(
            captures, files.select("file_path", "interval_seconds"), ["file_path"]
        )
        .groupBy("file_path")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("capture_second") >= F.col("interval_seconds")).alias(
                "late_rows"
            ),
            F.min("pd_id").alias("min_pd_id"),
            F.max("pd_id").alias("max_pd_id"),
        )
    )
    return (
        files_with_status.join(file_stats, "file_path", "left")
        .fillna({"row_count": 0, "late_rows": 0})
        .withColumn("late_rows", F.when(F.col("status") == "ok", F.col("late_rows")))
        .select(
            "file_path",
            "folder",
            "status",
            "interval_start",
            "interval_end",
            *file_stats.columns[1:],
        )
    )


def summary(captures: DataFrame) -> DataFrame:
    """Compute row and directive counts, the time range and data quality metrics, per file and in total."""
    near = F.col("near_reply_addr")
    far = F.col("far_reply_addr")

    def is_zero(address: Column) -> Column:
        return widen(address).isNotNull() & ~is_usable(address)

    quality_checks = {
        "null_near": near.isNull(),
        "null_far": far.isNull(),
        "malformed_rows": ~F.length(near).isin(4, 16) | ~F.length(far).isin(4, 16),
        "zero_rows": is_zero(near) | is_zero(far),
        "null_transit": F.col("fie_transit_s").isNull(),
        "saturated_rows": F.lit(SATURATED_S).isin(
            *map(F.col, ("fie_transit_s", "near_reply_age_s", "far_reply_age_s"))
        ),
    }
    file_stats = (
        with_capture_time(captures)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("rows"),
            F.min("capture_time").alias("first"),
            F.max("capture_time").alias("last"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    distinct_counts = (
        captures.drop("row_pos")
        .distinct()
        .groupBy("file_path")
        .agg(F.count("*").alias("different_rows"))
    )
    aggregations = (
        total("rows").alias("row_count"),
        F.count_distinct("pd_id").alias("directives"),
        F.min("first").alias("first_capture"),
        F.max("last").alias("last_capture"),
        *(total(name).alias(name) for name in quality_checks),
        (total("rows") - total("different_rows")).alias("repeated_rows"),
    )
    with scale_parallelism(captures.sparkSession, captures.count()):
        counts = materialize(
            file_stats.unionByName(distinct_counts, allowMissingColumns=True)
        )
        counts_with_ids = counts.unionByName(
            captures.select("file_path", "pd_id"), allowMissingColumns=True
        )
        return materialize(
            aggregate_with_total(counts_with_ids, "file_path", "file", *aggregations)
        )


def count_by_directive_id(observations: DataFrame, directives: DataFrame) -> DataFrame:
    """Count observation `rows`, usable near replies (`answered`) and `definitions` for each `pd_id` in either table."""
    observation_counts = observations.groupBy("pd_id").agg(
        F.count("*").alias("rows"),
        F.count_if(is_usable("near_reply_addr")).alias("answered"),
    )
    return observation_counts.join(
        directives.groupBy("pd_id").agg(F.count("*").alias("definitions")),
        "pd_id",
        "full",
    )


def reconcile_source_counts(
    observations: DataFrame, directives: DataFrame
) -> DataFrame:
    """Reconcile observations with directives, returning one row that counts expected decisions and unmatched records."""
    return aggregate_id_counts(count_by_directive_id(observations, directives))


def aggregate_id_counts(id_counts: DataFrame) -> DataFrame:
    is_unmatched = F.col("definitions").isNull()
    return id_counts.agg(
        total("rows").alias("observations"),
        total("answered").alias("near_rows"),
        total("answered", is_unmatched).alias("missing_pd_rows"),
        F.count_if(is_unmatched & (F.col("answered") > 0)).alias("missing_pd_ids"),
        total("answered", ~is_unmatched).alias("expected_fdh_rows"),
        F.count_if(F.col("rows").isNull()).alias("unobserved_pds"),
        F.count_if(F.col("definitions") > 1).alias("repeated_pd_ids"),
    )


def compute_sample_fidelity(
    observations: DataFrame,
    percents: Sequence[int] = NESTED_PERCENTS,
    seed: int = NESTED_SEED,
) -> DataFrame:
    """Count the observations, directives, addresses and links retained by each nested sample.

    Because samples are nested, an entity's minimum bucket determines which samples contain it, so one pass is enough.
    """
    near = F.col("near_addr")
    far = F.col("far_addr")
    pd_id = F.col("pd_id")

    def make_entity(kind: str, identity: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), identity.alias("identity"))

    row_entities = F.array(
        make_entity("directives", pd_id.cast("string").cast("binary")),
        make_entity("addresses", near),
        make_entity("addresses", far),
        make_entity("links", F.when(near != far, F.concat(near, far))),
    )
    entities = (
        with_replies(observations)
        .groupBy(pd_id, near, far)
        .agg(F.count("*").alias("rows"), sample_bucket(pd_id, seed).alias("bucket"))
        .select("rows", "bucket", F.inline(row_entities))
        .filter(F.col("identity").isNotNull())
        .groupBy("kind", "identity")
        .agg(F.sum("rows").alias("rows"), F.min("bucket").alias("bucket"))
    )

    def build_sample_metrics(percent: int) -> Column:
        def is_sampled(kind: str) -> Column:
            return (F.col("kind") == kind) & (F.col("bucket") < bucket_limit(percent))

        return F.struct(
            F.lit(percent).alias("sample_percent"),
            total("rows", is_sampled("directives")).alias("observations"),
            *(
                F.count_if(is_sampled(kind)).alias(kind)
                for kind in ("directives", "addresses", "links")
            ),
            F.try_divide(
                F.count_if(is_sampled("links")), F.count_if(F.col("kind") == "links")
            ).alias("link_share"),
        )

    return entities.agg(
        F.array(*map(build_sample_metrics, percents)).alias("samples")
    ).select(F.inline("samples"))


def compute_round_trip_times(legacy_captures: DataFrame) -> DataFrame:
    """Compute round-trip time statistics per directive and side from legacy captures' packed whole-second times."""
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            legacy.replied(side).alias("replied"),
            (
                legacy.unpack_delta(f"{side}_sent")
                - legacy.unpack_delta(f"{side}_received")
            ).alias("rtt"),
        )
        for side in legacy.SIDES
    ]
    rtt = F.col("rtt")
    return (
        legacy_captures.select("probing_directive_id", F.inline(F.array(*side_structs)))
        .filter("replied")
        .groupBy("probing_directive_id", "side")
        .agg(
            F.count("*").alias("replies"),
            F.count_if(rtt.isNull()).alias("untimed"),
            F.count_if(rtt < 0).alias("negative"),
            F.avg(F.when(rtt >= 0, rtt)).alias("mean_rtt_s"),
            F.max(F.when(rtt >= 0, rtt)).alias("max_rtt_s"),
        )
    )
