"""Test helpers for comparing query results against reference SQL."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from fwdlake.plans.statements import build_statement
from fwdlake.schemas import ARCHIVE_SCHEMAS

# These settings let a few dozen rows exercise the code paths for large tables and skewed keys.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.fwdlake.groupRows": "20",
}


def sample_archive_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample archives")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def measure_max_stage_tasks(spark, action: Callable[[], object]) -> tuple[object, int]:
    """Run the action and return its result and the maximum task count across its Spark stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return result, max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in ARCHIVE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    return run_sql(build_statement(query_name), data_dir)


def _sorted_rows(table: pa.Table) -> list[tuple[str, list]]:
    """Return rows as (repr of non-float values, list of float values) pairs, sorted by the repr."""
    exact_columns, float_columns = [], []
    for column in table.columns:
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
        (float_columns if pa.types.is_floating(column.type) else exact_columns).append(
            values.to_pylist()
        )
    rows = [
        (repr([c[i] for c in exact_columns]), [c[i] for c in float_columns])
        for i in range(table.num_rows)
    ]
    return sorted(rows, key=lambda row: row[0])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for (actual_exact, actual_floats), (expected_exact, expected_floats) in zip(
        _sorted_rows(actual), _sorted_rows(expected)
    ):
        assert actual_exact == expected_exact, (actual_exact, expected_exact)
        assert actual_floats == expected_floats or actual_floats == pytest.approx(
            expected_floats, rel=1e-9
        ), (actual_exact, actual_floats)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
