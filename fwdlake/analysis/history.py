"""Change history across consecutive archived VM snapshots and routing-table dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fwdlake.functions.times import DAY
from fwdlake.model.routes import resolve_prefix_origins
from fwdlake.operators.lineage import materialize_with_count
from fwdlake.operators.skew import lookup_join


def _diff_snapshots(kind: str, source_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Diff each snapshot's (`taken_at`, `name`, `value`) entries against the previous snapshot in one shuffle."""
    window = Window.orderBy("taken_at")
    snapshots, snapshot_count = materialize_with_count(
        source_df.groupBy("taken_at")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "next_at": F.lead("taken_at").over(window),
                "previous_at": F.lag("taken_at").over(window),
            }
        )
    )
    is_new = F.col("compared_at") == F.col("taken_at")
    new = F.col("new")
    old = F.col("old")
    counts = {
        "added": F.count_if(old.isNull()),
        "removed": F.count_if(new.isNull()),
        "changed": F.count_if(new != old),
    }
    diffs = (
        lookup_join(
            entries,
            snapshots.select("taken_at", "next_at"),
            ["taken_at"],
            table_rows=snapshot_count,
        )
        .withColumn(
            "compared_at", F.explode(F.array_compact(F.array("taken_at", "next_at")))
        )
        .groupBy("compared_at", "name")
        .agg(
            F.max(F.when(is_new, F.col("value"))).alias("new"),
            F.max(F.when(~is_new, F.col("value"))).alias("old"),
        )
        .groupBy(F.col("compared_at").alias("taken_at"))
        .agg(
            F.count(new).alias("entries"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    diff_cols = (
        F.when(F.col("previous_at").isNotNull(), F.col(name)).alias(name)
        for name in counts
    )
    return (
        snapshots.join(diffs, "taken_at", "left")
        .fillna(0)
        .select(
            F.lit(kind).alias("kind"), "taken_at", "row_count", "entries", *diff_cols
        )
    )


def build_archive_history(vm_listings: DataFrame, rib_lines: DataFrame) -> DataFrame:
    """Count each snapshot's and dump's rows, entries, and entries added, removed or changed since the previous one.

    Snapshot entries are VMs with their status. Dump entries are prefixes with their origin AS.
    """
    vms = vm_listings.select("snapshot_time", "name", "status").toDF(
        "taken_at", "name", "value"
    )
    dump_time = F.timestamp_seconds(
        F.unix_date("dump_date").cast("bigint") * DAY
    ).alias("taken_at")
    prefixes = (
        resolve_prefix_origins(rib_lines)
        .select(dump_time, "cidr", "asn")
        .toDF(*vms.columns)
    )
    return _diff_snapshots("snapshot", vms, vms).union(
        _diff_snapshots("dump", rib_lines.select(dump_time), prefixes)
    )
