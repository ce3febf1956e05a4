"""Test that table writes are atomic and validated, and that downstream jobs can be restarted."""

import pytest
from pyspark.sql import functions as F

from fwdlake.analysis import cover
from fwdlake.errors import ConsistencyError, InvalidInputError
from fwdlake.jobs.campaign import Campaign
from fwdlake.jobs.cover import select_cover
from fwdlake.jobs.decisions import build_decisions
from fwdlake.sinks.incremental import VersionedTable
from fwdlake.sinks.outputs import with_output_no
from fwdlake.sinks.warehouse import Warehouse, make_table_name
from fwdlake.sources.archive import Archive
from tests.builders import directive, observations, rows_of, table
from tests.support import assert_same_rows, run_reference_query


@pytest.mark.parametrize("name", ["", "1st", "a-b", "a.b", "../up", "a\n", "run_log"])
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(InvalidInputError):
        warehouse.create(name, spark.range(1))


def test_distinct_labels_produce_distinct_table_names():
    assert len({make_table_name("t", label) for label in ("a_b", "a-b", "a/b")}) == 3


def test_row_count_mismatch_or_task_failure_leaves_no_output(spark, warehouse):
    with pytest.raises(ConsistencyError):
        warehouse.create("short", spark.range(3), expected_rows=4)
    with pytest.raises(ConsistencyError):
        df = with_output_no(
            spark.range(4).withColumn("by", F.col("id") % 2), "by", [0, 1]
        )
        warehouse.create_each({0: "even", 1: "odd"}, df, "by", ["id"], {0: 2, 1: 3})
    with pytest.raises(Exception, match="broken"):
        warehouse.append(
            "failing",
            spark.range(3).filter(F.assert_true(F.col("id") < 2, "broken").isNull()),
        )
    assert warehouse.root.names() == []


def test_interrupted_run_is_logged_and_publishes_no_tables(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.run(
        "job", "first", size=1
    ), warehouse.together() as staged:
        staged.create("first", spark.range(1))
        raise KeyboardInterrupt
    assert warehouse.root.names() == ["run_log"]
    assert rows_of(warehouse.read("run_log"), "arguments", "status", "error") == [
        ('{"size": 1}', "failed", "KeyboardInterrupt")
    ]


def test_failed_append_leaves_table_unchanged(spark, warehouse):
    def fail_validation(_):
        raise ConsistencyError("no")

    warehouse.append("parts", spark.range(2))
    warehouse.append("parts", spark.range(2, 3))
    with pytest.raises(ConsistencyError):
        warehouse.append("parts", spark.range(9), check=fail_validation)
    with pytest.raises(InvalidInputError):
        warehouse.append("parts", spark.range(9).toDF("other"))
    with pytest.raises(InvalidInputError):
        warehouse.create("parts", spark.range(9))
    assert sorted(rows_of(warehouse.read("parts"))) == [(0,), (1,), (2,)]


def test_keep_failed_retains_new_tables_without_corrupting_existing_tables(
    spark, warehouse
):
    failing_df = spark.range(3).filter(
        F.assert_true(F.col("id") < 2, "broken").isNull()
    )
    with pytest.raises(ConsistencyError):
        warehouse.create("short", spark.range(3), expected_rows=4, keep_failed=True)
    warehouse.append("earlier", spark.range(1))
    for name in ("unwritten", "earlier"):
        with pytest.raises(Exception, match="broken"):
            warehouse.append(name, failing_df, keep_failed=True)
    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    assert [
        reopened_warehouse.read(name).count()
        for name in ("short", "unwritten", "earlier")
    ] == [3, 0, 1]
    with pytest.raises(InvalidInputError, match="already exists"):
        warehouse.create("short", spark.range(4))


def test_upsert_rewrites_only_changed_shards(spark, warehouse):
    state_table = VersionedTable(warehouse.location("state"))
    file_snapshots = []

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("seen").alias("seen"))

    for version, ids in enumerate(
        [range(0), range(6), range(1), range(0), range(1), range(1)]
    ):
        state_table.upsert(
            version,
            spark.range(ids.stop).withColumn("seen", F.lit(1)),
            sum_by_id,
            F.col("id") % 3,
        )
        file_snapshots.append(set(state_table.read().inputFiles()))
    assert (
        len(file_snapshots[1]) == 3 and len(file_snapshots[1] & file_snapshots[-1]) == 2
    )
    assert warehouse.location("state").names() == [
        f"version-{version:012d}" for version in (1, 4, 5)
    ]
    assert sorted(rows_of(warehouse.read("state"))) == [
        (0, 4),
        *((row_id, 1) for row_id in range(1, 6)),
    ]


def test_run_prunes_only_its_own_versions(spark, warehouse):
    VersionedTable(warehouse.location("state")).commit(0, spark.range(1))
    reopened_table = VersionedTable(warehouse.location("state"))
    for version in (1, 2, 3):
        reopened_table.commit(version, reopened_table.with_stored(spark.range(1)))
    assert [int(name[-1]) for name in warehouse.location("state").names()] == [0, 2, 3]
    assert warehouse.read("state").count() == reopened_table.read().count() == 4


def test_build_decisions_requires_valid_inputs_and_new_table_name(spark, warehouse):
    observations_df = observations(
        spark,
        [(1, 0, "192.0.2.1", None), (2, 0, "192.0.2.1", None), (3, 0, "0.0.0.0", None)],
    )
    warehouse.create("seen", observations_df)
    directives_df = table(spark, "directives", [directive(1), directive(1)])
    with pytest.raises(InvalidInputError, match="already exists"):
        build_decisions(warehouse, "seen", directives_df, "seen")
    with pytest.raises(InvalidInputError, match="lacks the columns pd_id"):
        build_decisions(
            warehouse,
            "seen",
            directives_df.withColumnRenamed("pd_id", "probing_directive_id"),
            "out",
        )
    with pytest.raises(InvalidInputError, match="no observation"):
        build_decisions(
            warehouse, "seen", table(spark, "directives", [directive(3)]), "out"
        )
    with pytest.raises(ConsistencyError):
        build_decisions(
            warehouse,
            "seen",
            table(spark, "directives", [directive(1), directive(1, "rival")]),
            "out",
        )
    counts = build_decisions(warehouse, "seen", directives_df, "out")
    assert (
        counts.expected_fdh_rows,
        counts.missing_pd_rows,
        counts.repeated_pd_ids,
    ) == (1, 1, 1)
    build_decisions(warehouse, "seen", directives_df, "again")
    assert sorted(
        rows_of(warehouse.findings("again", "unknown_ids"), "pd_id", "answered")
    ) == [(2, 1), (3, 0)]
    assert rows_of(
        warehouse.findings("again", "repeated_ids"), "pd_id", "definitions"
    ) == [(1, 2)]


def test_cover_report_is_stored_regardless_of_log_level(spark, warehouse, caplog):
    caplog.set_level("CRITICAL")
    observations_df = observations(spark, [(1, 0, "192.0.2.1", None)])
    select_cover(
        warehouse,
        observations_df,
        table(spark, "directives", [directive(1), directive(2)]),
        "cover",
    )
    assert sorted(
        rows_of(warehouse.findings("cover", "selection"), "scope", "selected_pct")
    ) == [
        ("agent", 50),
        ("total", 50),
    ]


def test_incomplete_cover_fails_validation(spark):
    observations_df = observations(
        spark, [(1, 0, "192.0.2.1", None), (2, 0, None, None)]
    )
    directives_df = table(spark, "directives", [directive(1), directive(2)])
    with pytest.raises(ConsistencyError, match="miss 1 handles"):
        cover.require_full_coverage(
            cover.count_occurrences(observations_df, directives_df),
            directives_df.filter("pd_id = 1"),
        )


def test_interrupted_campaign_build_reruns_only_unfinished_stage(
    spark, warehouse, rough_campaign
):
    class InterruptedCampaign(Campaign):
        def _compute_decisions(self):
            raise KeyboardInterrupt

    archive = Archive(spark, rough_campaign)
    inputs = (
        archive.directives(),
        archive.table("directive_lines"),
        archive.capture_source(),
    )
    with pytest.raises(KeyboardInterrupt):
        InterruptedCampaign(warehouse, "c").build(*inputs)
    result_df = Campaign(warehouse, "c").build(*inputs)
    assert_same_rows(
        result_df.toArrow(),
        run_reference_query("build_campaign_tables", rough_campaign),
    )
    assert rows_of(
        warehouse.read("run_log").orderBy("time"), "table_name", "status"
    ) == [
        ("c_directives", "ok"),
        ("c_observations", "ok"),
        ("c_decisions", "failed"),
        ("c_decisions", "ok"),
    ]


def test_large_table_is_sorted_across_small_partitions(
    spark, warehouse, twenty_rows_a_task
):
    warehouse.create("large", spark.range(799, -1, -1), ["id"], expected_rows=800)
    stored_rows = rows_of(
        warehouse.read("large"), "_metadata.file_name", "_metadata.row_index", "id"
    )
    assert [row_id for _, _, row_id in sorted(stored_rows)] == list(range(800))
    assert max(row_index for _, row_index, _ in stored_rows) < 40
