"""Load agent VM inventory snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fwdlake.errors import InvalidInputError
from fwdlake.model import inventory
from fwdlake.operators.lineage import materialize
from fwdlake.operators.skew import lookup_join
from fwdlake.sinks.outputs import make_group_count_check
from fwdlake.sinks.warehouse import Warehouse


def load_snapshots(
    warehouse: Warehouse,
    listings: DataFrame,
    subnets: DataFrame,
    table: str,
    append: bool = False,
    exclude: Sequence[str] = inventory.NON_AGENT_VMS,
    strict: bool = False,
    keep_failed: bool = False,
) -> int:
    """Load snapshots into the agent table, which must not already exist unless `append` is set.

    Invalid snapshots are reported and skipped, or fail the load if `strict` is set.
    """
    with warehouse.run("load-agents", table, append=append, exclude=exclude):
        if not append:
            warehouse.require_new(table)
        agents_df = inventory.filter_agent_listings(listings, exclude)
        rejected_df = warehouse.report(
            table, "refused_snapshots", inventory.refused_snapshots(agents_df)
        )
        if strict and not rejected_df.isEmpty():
            raise InvalidInputError("a listed VM has no valid creation time")
        valid_df = lookup_join(agents_df, rejected_df, ["snapshot_time"], "left_anti")
        output_df = materialize(inventory.flatten(valid_df, subnets))
        check = make_group_count_check(valid_df, "snapshot_time")
        return warehouse.append(
            table, output_df, ["agent_id", "snapshot_time"], check, keep_failed
        )
