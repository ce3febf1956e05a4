"""Build all of a campaign's main tables in a single resumable run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwdlake.analysis.captures import reconcile_source_counts
from fwdlake.jobs.captures import split_accepted_rejected
from fwdlake.jobs.directives import get_valid_directives
from fwdlake.model.manifest import get_accepted_files, validate_folders
from fwdlake.model.observations import (
    to_decisions,
    to_observation_table,
    with_capture_time,
)
from fwdlake.operators.lineage import materialize
from fwdlake.operators.sizing import scale_parallelism
from fwdlake.schemas import (
    DECISION_ORDER,
    DIRECTIVE_COLUMNS,
    HANDLE_KEY,
    OBSERVATION_ORDER,
)
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.captures import CaptureSource

log = logging.getLogger(__name__)


class Campaign:
    """Manages a campaign's `<name>_directives`, `<name>_observations` and `<name>_decisions` warehouse tables."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.directives = f"{name}_directives"
        self.observations = f"{name}_observations"
        self.decisions = f"{name}_decisions"

    def build(
        self,
        existing_directives: DataFrame,
        directive_lines: DataFrame,
        captures: CaptureSource,
    ) -> DataFrame:
        """Write any missing tables and return the reconciliation report.

        A table is only published once it is complete and validated, so its existence marks its stage as finished.
        """
        stages = {
            self.directives: lambda: self._merge_directives(
                existing_directives, directive_lines
            ),
            self.observations: lambda: self._load_observations(captures),
            self.decisions: self._compute_decisions,
        }
        for table, run_stage in stages.items():
            if self.warehouse.exists(table):
                log.info("%s is already finished", table)
                continue
            with self.warehouse.run("build-campaign", table):
                run_stage()
        return self.reconcile()

    def _merge_directives(self, existing_df: DataFrame, lines_df: DataFrame) -> None:
        """Merge and deduplicate directives by ID, preferring the existing definition, then the first file by name."""
        valid_df = get_valid_directives(self.warehouse, lines_df, self.directives)
        combined_df = existing_df.select(*DIRECTIVE_COLUMNS).unionByName(
            valid_df, allowMissingColumns=True
        )
        # Existing directives take precedence because their file_name is null, which sorts first.
        first_definition = F.min(F.struct("file_name", *DIRECTIVE_COLUMNS[1:])).alias(
            "first"
        )
        merged_df = (
            combined_df.groupBy("pd_id")
            .agg(first_definition)
            .select("pd_id", "first.*")
            .drop("file_name")
        )
        self.warehouse.create(
            self.directives,
            merged_df,
            ["pd_id"],
            combined_df.select("pd_id").distinct().count(),
        )

    def _load_observations(self, source: CaptureSource) -> None:
        split_accepted_rejected(validate_folders(source.files), "folder")
        captures_df = with_capture_time(
            source.rows_of(get_accepted_files(source.files).select("file_path"))
        )
        self.warehouse.create(
            self.observations,
            captures_df,
            OBSERVATION_ORDER,
            captures_df.count(),
            to_observation_table,
        )

    def _compute_decisions(self) -> None:
        input_dfs = self.warehouse.read(self.observations), self.warehouse.read(
            self.directives
        )
        with scale_parallelism(
            self.warehouse.spark, sum(df.count() for df in input_dfs)
        ):
            expected_rows = (
                reconcile_source_counts(*input_dfs).first().expected_fdh_rows
            )
        self.warehouse.create(
            self.decisions, to_decisions(*input_dfs), DECISION_ORDER, expected_rows
        )

    def reconcile(self) -> DataFrame:
        """Return per-agent counts and capture time ranges across the three stored tables."""
        row_count = sum(
            self.warehouse.read(table).count()
            for table in (self.observations, self.directives)
        )
        with scale_parallelism(self.warehouse.spark, row_count):
            return materialize(self._per_agent())

    def _per_agent(self) -> DataFrame:
        observation_stats_df = (
            self.warehouse.read(self.observations)
            .groupBy("pd_id")
            .agg(
                F.count("*").alias("rows"),
                F.min("capture_time").alias("first"),
                F.max("capture_time").alias("last"),
            )
        )
        decision_stats_df = (
            self.warehouse.read(self.decisions)
            .groupBy("agent_id")
            .agg(
                F.count("*").alias("fdh_rows"),
                F.count_distinct(*HANDLE_KEY).alias("handles"),
            )
        )
        return (
            self.warehouse.read(self.directives)
            .join(observation_stats_df, "pd_id", "left")
            .groupBy("agent_id")
            .agg(
                F.count("*").alias("directives"),
                F.sum("rows").alias("observations"),
                F.min("first").alias("first_capture"),
                F.max("last").alias("last_capture"),
            )
            .join(decision_stats_df, "agent_id", "left")
            .fillna(0)
            .select(
                "agent_id",
                "directives",
                "observations",
                "fdh_rows",
                "handles",
                "first_capture",
                "last_capture",
            )
        )
