"""Migrate a legacy campaign to the current table schemas so that current jobs can process it."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.analysis.captures import reconcile_source_counts
from fwdlake.errors import InvalidInputError
from fwdlake.jobs.legacy import get_timestamped_slices
from fwdlake.model import events, legacy
from fwdlake.model.directives import parse_lines
from fwdlake.model.observations import to_decisions
from fwdlake.operators.lineage import materialize, materialize_with_metric
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import DECISION_ORDER, DIRECTIVE_COLUMNS, OBSERVATION_ORDER
from fwdlake.sinks.warehouse import Warehouse

_EVENT_ITEM_ORDER = (*events.LOG_ORDER, "item_no")


@dataclass(frozen=True)
class CampaignTables:
    directives: str
    observations: str
    decisions: str


def _current_directives(
    warehouse: Warehouse, event_lines: DataFrame, table: str
) -> tuple[DataFrame, int]:
    """Return each id's first insertion, if the controller would accept it, and the row count. Report skipped input."""
    warehouse.report(table, "malformed_lines", events.malformed_lines(event_lines))
    pd_id = F.col("pd_id")
    log_position = F.struct(*_EVENT_ITEM_ORDER)
    reason = F.col("reason")
    insertions = materialize(parse_lines(events.insertions_as_lines(event_lines)))
    first_positions = insertions.groupBy(pd_id).agg(F.min(log_position).alias("first"))
    rejection_reason = (
        F.when(pd_id.isNull(), "no id")
        .when(log_position != F.col("first"), "inserted again")
        .otherwise(reason)
    )
    validated, directive_count = materialize_with_metric(
        lookup_join(
            insertions, first_positions, ["pd_id"], "left", insertions.count()
        ).withColumn("reason", rejection_reason),
        F.count_if(reason.isNull()),
    )
    warehouse.report(
        table,
        "unused_insertions",
        validated.filter(reason.isNotNull()).select(*_EVENT_ITEM_ORDER, pd_id, reason),
    )
    return validated.filter(reason.isNull()).select(*DIRECTIVE_COLUMNS), directive_count


def migrate(
    warehouse: Warehouse,
    captures: DataFrame,
    event_lines: DataFrame,
    tables: CampaignTables,
) -> DataFrame:
    """Write the three tables, all or nothing, from legacy captures and their event log. Return the reconciliation."""
    with warehouse.run("migrate-legacy", tables.decisions, tables=tables):
        if len(set(astuple(tables))) < len(astuple(tables)):
            raise InvalidInputError("the three tables need different names")
        warehouse.require_new(*astuple(tables))
        directives, directive_count = _current_directives(
            warehouse, event_lines, tables.directives
        )
        slices, row_count = get_timestamped_slices(
            captures, warehouse.location(tables.observations)
        )
        with warehouse.together() as staged:
            staged.create(tables.directives, directives, ["pd_id"], directive_count)
            staged.create(
                tables.observations,
                legacy.to_observations(captures, slices),
                OBSERVATION_ORDER,
                row_count,
            )
            inputs = staged.read(tables.observations), staged.read(tables.directives)
            decision_count = reconcile_source_counts(*inputs).first().expected_fdh_rows
            staged.create(
                tables.decisions, to_decisions(*inputs), DECISION_ORDER, decision_count
            )
    return reconcile(warehouse, tables)


def reconcile(warehouse: Warehouse, tables: CampaignTables) -> DataFrame:
    """Return the directive, observation statistics and decision count for each id with a directive or observation."""
    observation_stats = (
        warehouse.read(tables.observations)
        .groupBy("pd_id")
        .agg(
            F.count("*").alias("observations"),
            F.max("fie_transit_s").alias("max_transit_s"),
            F.min(F.least("near_probe_sent_time", "far_probe_sent_time")).alias(
                "first_sent"
            ),
            F.max(F.greatest("near_reply_recv_time", "far_reply_recv_time")).alias(
                "last_received"
            ),
        )
    )
    decision_counts = (
        warehouse.read(tables.decisions)
        .groupBy("pd_id")
        .agg(F.count("*").alias("fdh_rows"))
    )
    return (
        warehouse.read(tables.directives)
        .join(observation_stats.join(decision_counts, "pd_id", "left"), "pd_id", "full")
        .fillna(0, ["observations", "fdh_rows"])
        .select(
            *DIRECTIVE_COLUMNS,
            "observations",
            "fdh_rows",
            "max_transit_s",
            "first_sent",
            "last_received",
        )
    )
