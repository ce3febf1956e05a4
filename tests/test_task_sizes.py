"""Tests that the task count scales with the row count, so task size stays bounded."""

from fwdlake.analysis.probing import (
    compute_adjacent_ttl_agreement,
    find_probe_collisions,
)
from fwdlake.operators.sizing import scale_parallelism
from fwdlake.session import temporarily
from tests.builders import at, directive, observations, rows_of, table
from tests.support import measure_max_stage_tasks


def test_scale_parallelism_never_lowers_partition_count_and_restores_conf(
    spark, twenty_rows_a_task
):
    original_conf = spark.conf.getAll
    with scale_parallelism(spark, 0):
        assert spark.conf.getAll == original_conf
    with scale_parallelism(spark, 20_000), scale_parallelism(spark, 10_000):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
    assert spark.conf.getAll == original_conf


def test_collision_task_count_scales_with_observations(spark, twenty_rows_a_task):
    observations_df = observations(
        spark,
        [(pd_id, second, None, None) for pd_id in (1, 2) for second in range(200)],
    )
    directives_df = table(
        spark, "directives", [directive(1, ttl=5), directive(2, ttl=6)]
    )
    collisions, max_tasks = measure_max_stage_tasks(
        spark,
        lambda: rows_of(
            find_probe_collisions(observations_df.coalesce(2), directives_df)
        ),
    )
    assert collisions == [(1, 2, "a", 5, 200, at(0), at(199))]
    assert max_tasks >= 30


def test_agreement_task_count_scales_with_replies(spark, twenty_rows_a_task):
    rows = [
        (pd_id, second, "192.0.2.1", "192.0.2.1")
        for pd_id in (1, 2)
        for second in range(200)
    ]
    observations_df = observations(spark, rows).coalesce(2)
    directives_df = table(
        spark, "directives", [directive(1, ttl=5), directive(2, ttl=6)]
    )
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        agreement, max_tasks = measure_max_stage_tasks(
            spark,
            lambda: rows_of(
                compute_adjacent_ttl_agreement(observations_df, directives_df)
            ),
        )
    assert sorted(agreement) == [("a", 5, 200, 200, 200), ("a", 6, 200, 0, 0)]
    assert max_tasks >= 40
