"""Write job findings to report tables and log their location."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from fwdlake.locations import Location
from fwdlake.operators.lineage import materialize_with_count, new_scratch_path
from fwdlake.sinks.outputs import new_part_location, write_parquet

log = logging.getLogger("fwdlake")

_MAX_EXAMPLES = 5


def get_report_location(target: Location, topic: str) -> Location:
    """Return the report table location for a table or output. Each run with findings appends a partition."""
    return target.parent / "_reports" / target.name / topic


def report(
    topic: str,
    findings: DataFrame,
    target: Location | None = None,
    level: int = logging.WARNING,
) -> DataFrame:
    """Write the findings, if any, log their count, location and a few examples, and return them.

    Findings are written to `get_report_location(target, topic)`, or to the session's shared scratch directory if
    no `target` is given.
    """
    findings, count = materialize_with_count(findings)
    if count:
        spark = findings.sparkSession
        report_dir = (
            get_report_location(target, topic)
            if target
            else Location(spark, new_scratch_path(spark)) / topic
        )
        write_parquet(findings, new_part_location(report_dir))
        log.log(
            level, "%s: %d rows, all in %s", topic.replace("_", " "), count, report_dir
        )
        for row in findings.take(_MAX_EXAMPLES):
            log.log(
                level,
                "  %s",
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
    return findings
