"""Build the forwarding-decision table and the pre-aggregated summaries that can be queried in its place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from fwdlake.analysis.captures import count_by_directive_id, aggregate_id_counts
from fwdlake.analysis.sketches import build_hourly_summaries
from fwdlake.errors import InvalidInputError
from fwdlake.model.observations import to_decisions
from fwdlake.operators.lineage import materialize
from fwdlake.operators.sizing import scale_parallelism
from fwdlake.schemas import DECISION_ORDER
from fwdlake.sinks.warehouse import Warehouse, require_columns

OBSERVATION_COLUMNS = ("pd_id", "capture_time", "near_reply_addr", "far_reply_addr")
DIRECTIVE_COLUMNS = ("pd_id", "agent_id", "ip_version", "destination_addr", "near_ttl")


def build_decisions(
    warehouse: Warehouse,
    observations: str | DataFrame,
    directives: str | DataFrame,
    table: str,
    keep_failed: bool = False,
) -> Row:
    """Join observations and directives (table names or DataFrames) into a new table sorted by handle and time.

    Return the counts used to reconcile the output.
    """
    with warehouse.run(
        "compute-decisions", table, observations=observations, directives=directives
    ):
        warehouse.require_new(table)
        observations, directives = warehouse.resolve(observations), warehouse.resolve(
            directives
        )
        require_columns(observations, OBSERVATION_COLUMNS, "observation")
        require_columns(directives, DIRECTIVE_COLUMNS, "directive")
        with scale_parallelism(
            warehouse.spark, observations.count() + directives.count()
        ):
            id_counts_df = materialize(count_by_directive_id(observations, directives))
        counts = aggregate_id_counts(id_counts_df).first()
        warehouse.report(
            table,
            "unknown_ids",
            id_counts_df.filter("definitions IS NULL").drop("definitions"),
        )
        warehouse.report(
            table,
            "repeated_ids",
            id_counts_df.filter("definitions > 1").select("pd_id", "definitions"),
        )
        if counts.expected_fdh_rows == 0:
            raise InvalidInputError(
                "no observation has both a near reply and a directive"
            )
        decisions_df = to_decisions(observations, directives)
        warehouse.create(
            table,
            decisions_df,
            DECISION_ORDER,
            counts.expected_fdh_rows,
            keep_failed=keep_failed,
        )
        return counts


def store_hourly_summaries(
    warehouse: Warehouse, decisions: str | DataFrame, table: str
) -> int:
    """Append hourly sketches of the decisions. An hour may have several partial sketches, which merge during rollup."""
    with warehouse.run("summarize-decisions", table, decisions=decisions):
        return warehouse.append(
            table, build_hourly_summaries(warehouse.resolve(decisions))
        )
