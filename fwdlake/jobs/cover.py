"""Write a covering set of directives and use it to prepare the next campaign."""

from __future__ import annotations

import logging
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.analysis import cover
from fwdlake.errors import ConsistencyError, InvalidInputError
from fwdlake.jobs.directives import export, load_with_source_ids
from fwdlake.locations import Location
from fwdlake.model.directives import EXPORTABLE_PROTOCOLS
from fwdlake.operators.lineage import materialize, materialize_with_count
from fwdlake.schemas import DIRECTIVE_COLUMNS
from fwdlake.sinks.warehouse import Warehouse, require_columns
from fwdlake.sources.lines import read_part_file_lines


def _write_cover(
    warehouse: Warehouse,
    observations: str | DataFrame,
    directives: str | DataFrame,
    table: str,
) -> tuple[DataFrame, DataFrame]:
    """Select, validate and write the covering set. Return its report and the occurrence counts used to select it."""
    observations = warehouse.resolve(observations)
    directives = warehouse.resolve(directives)
    require_columns(
        observations, ("pd_id", "near_reply_addr", "far_reply_addr"), "observation"
    )
    require_columns(directives, DIRECTIVE_COLUMNS, "directive")
    occurrences_df = materialize(cover.count_occurrences(observations, directives))
    selected_df, selected_count = materialize_with_count(
        cover.select_directives(occurrences_df)
    )
    cover.require_full_coverage(occurrences_df, selected_df)
    warehouse.create(
        table, cover.to_cover_table(selected_df, directives), ["pd_id"], selected_count
    )
    return (
        warehouse.report(
            table,
            "selection",
            cover.build_selection_report(selected_df, directives),
            logging.INFO,
        ),
        occurrences_df,
    )


def select_cover(
    warehouse: Warehouse,
    observations: str | DataFrame,
    directives: str | DataFrame,
    table: str,
) -> DataFrame:
    """Write a new table of directives verified to cover every handle, and return the selection report."""
    with warehouse.run(
        "select-cover", table, observations=observations, directives=directives
    ):
        warehouse.require_new(table)
        return _write_cover(warehouse, observations, directives, table)[0]


def prepare_next_campaign(
    warehouse: Warehouse,
    observations: str | DataFrame,
    directives: str | DataFrame,
    cover_table: str,
    output_path: str | PathLike,
    next_table: str,
) -> DataFrame:
    """Select a covering set, export it for the controller, and load the export as the next campaign's directive table.

    Return each selected directive with its old and new ID. Non-exportable directives have no new ID, and their
    `lost_fdhs` counts the handles assigned to them that no exported directive covers.
    """
    with warehouse.run(
        "prepare-next-campaign",
        next_table,
        observations=observations,
        directives=directives,
    ):
        if cover_table == next_table:
            raise InvalidInputError("the two tables need different names")
        warehouse.require_new(cover_table, next_table)
        target = Location(warehouse.spark, output_path)
        target.require_new()
        _, occurrences_df = _write_cover(
            warehouse, observations, directives, cover_table
        )
        selected_df = warehouse.read(cover_table)
        exported_count = export(selected_df, output_path).lines
        lines_df = read_part_file_lines(target).withColumns(
            {"file_name": F.lit(target.name), "line_no": F.col("line_no") + 1}
        )
        # A count of 0 is allowed: if the loader rejects the export, it reports that and loads no directives.
        if (
            loaded_count := load_with_source_ids(warehouse, lines_df, next_table)
        ) not in (0, exported_count):
            raise ConsistencyError(
                f"{exported_count} directives were exported, but {loaded_count} were loaded"
            )
    id_mapping_df = warehouse.read(next_table).select(
        "source_probing_directive_id", "probing_directive_id"
    )
    detail_cols = [
        "agent_id",
        "protocol",
        "destination_addr",
        "near_ttl",
        "covered_fdhs",
        "likely_null_near",
    ]
    lost_handles_df = cover.lost_handles(
        occurrences_df,
        selected_df.filter(F.col("protocol").isin(*EXPORTABLE_PROTOCOLS)),
    )
    return (
        selected_df.join(id_mapping_df.toDF("pd_id", "next_pd_id"), "pd_id", "left")
        .join(lost_handles_df, "pd_id", "left")
        .fillna({"lost_fdhs": 0})
        .select(
            F.col("pd_id").alias("source_pd_id"),
            "next_pd_id",
            *detail_cols,
            "lost_fdhs",
        )
    )
