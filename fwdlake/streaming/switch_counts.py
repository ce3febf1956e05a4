"""Incremental switch counts per handle, with support for out-of-order captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.analysis.sequences import HISTORY_ORDER, answered, is_switch, steps
from fwdlake.functions.columns import total
from fwdlake.model.observations import to_decisions, with_capture_time
from fwdlake.operators.lineage import materialize_with_count, materialize_with_metric
from fwdlake.operators.sizing import scale_parallelism
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import HANDLE_KEY
from fwdlake.sinks.incremental import BatchTable, VersionedTable, hash_shard
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.streaming.base import StreamJob


def _ledger_section() -> Column:
    """Return the handle's hash bucket. Ledger files are sorted by it so that selective scans skip most pages."""
    return hash_shard(*HANDLE_KEY, shards=1024)


def _aggregate_by_handle(rows: DataFrame) -> DataFrame:
    latest_aggs = (F.max(name).alias(name) for name in ("latest_switch", "newest"))
    return rows.groupBy(*HANDLE_KEY).agg(
        total("switches").alias("switches"), *latest_aggs
    )


class SwitchCounts(StreamJob):
    """Maintain one row per handle, plus a `<name>_steps` ledger of transitions between consecutive replies.

    A late reply falls between two stored replies and can add switches or move one. Each batch therefore retracts the
    stored transitions from its earliest reply onward (`sign` -1) and reinserts them with the new replies (+1). For a
    handle whose replies arrive in order, this needs only its latest reply, which is in the table. The ledger is read
    only for handles with late replies, pruned to their sections and to the time range that those replies affect.
    """

    def __init__(self, warehouse: Warehouse, name: str, directives: DataFrame):
        super().__init__(warehouse, name)
        self.directives = directives
        self.table = VersionedTable(self.location)
        self.ledger = BatchTable(warehouse.location(f"{name}_steps"))

    def _known_tails(self, replies: DataFrame, batch_id: int) -> DataFrame:
        """Return each handle's stored replies from its earliest new reply onward, plus the last one before that."""
        arrivals = replies.groupBy(*HANDLE_KEY).agg(
            F.min("capture_time").alias("since")
        )
        is_late = F.col("since") <= F.col("newest.capture_time")
        late_metric = F.struct(
            F.min(F.when(is_late, F.unix_micros("since"))),
            F.collect_set(F.when(is_late, _ledger_section())),
        )
        affected_handles, (min_late_micros, sections) = materialize_with_metric(
            arrivals.join(self.table.read(), list(HANDLE_KEY)), late_metric
        )
        in_order_tails = affected_handles.filter(~is_late).select(
            *HANDLE_KEY, "newest.*"
        )
        if min_late_micros is None:
            return in_order_tails
        is_recent = F.col("capture_time") >= F.timestamp_micros(F.lit(min_late_micros))
        recent_entries = self.ledger.read(before=batch_id).filter(
            F.col("section").isin(sections) & is_recent
        )
        reply = F.col("reply")
        out_of_order_tails = (
            lookup_join(
                recent_entries,
                affected_handles.filter(is_late).select(*HANDLE_KEY, "since"),
                HANDLE_KEY,
            )
            .filter(F.col("capture_time") >= F.col("since"))
            .select(
                *HANDLE_KEY,
                "since",
                F.explode(F.array(F.struct(*HISTORY_ORDER), "previous")).alias("reply"),
            )
            .filter(reply.isNotNull())
            .groupBy(
                *HANDLE_KEY,
                F.when(reply["capture_time"] >= F.col("since"), reply).alias("in_tail"),
            )
            .agg(F.max(reply).alias("reply"))
        )
        return in_order_tails.union(out_of_order_tails.select(*HANDLE_KEY, "reply.*"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            return
        decisions = to_decisions(with_capture_time(batch_df), self.directives)
        replies, entry_count = materialize_with_count(
            answered(decisions).select(*HANDLE_KEY, *HISTORY_ORDER)
        )
        entries = replies.withColumn("sign", F.lit(1))
        if self.table.latest() is not None:
            tails, tail_count = materialize_with_count(
                self._known_tails(replies, batch_id)
            )
            entries = entries.union(tails.withColumn("sign", F.explode(F.lit([-1, 1]))))
            entry_count += 2 * tail_count
        # Each task buffers its entries twice: once to sort by handle and once to sort by section.
        with scale_parallelism(entries.sparkSession, 2 * entry_count):
            transitions = steps(entries, [*HANDLE_KEY, "sign"])[0].select(
                *entries.columns, "previous"
            )
            self.ledger.add(
                batch_id,
                transitions.withColumn(
                    "section", _ledger_section()
                ).sortWithinPartitions("section"),
            )

        sign = F.col("sign")
        capture_time = F.col("capture_time")
        updates = self.ledger.read_batch(batch_id).select(
            *HANDLE_KEY,
            F.when(is_switch(), sign).alias("switches"),
            F.when(
                is_switch() & (sign > 0),
                F.struct(F.lit(batch_id).alias("batch_no"), capture_time),
            ).alias("latest_switch"),
            F.struct(*HISTORY_ORDER).alias("newest"),
        )
        self.table.upsert(
            batch_id, updates, _aggregate_by_handle, hash_shard("agent_id")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *HANDLE_KEY,
            "switches",
            F.col("latest_switch.capture_time").alias("last_switch"),
            F.col("newest.far_addr").alias("current_far_addr"),
        )
