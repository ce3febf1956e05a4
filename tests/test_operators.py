"""Tests that the generic operators match plain windows, joins and brute force, and mitigate data skew."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from fwdlake.locations import Location
from fwdlake.operators import graph
from fwdlake.operators.asof import asof_join
from fwdlake.operators.lineage import (
    ScratchSpace,
    materialize_as_parquet,
    new_scratch_path,
)
from fwdlake.operators.ordered import (
    Ordering,
    number_rows,
    prepare_timelines,
    with_next,
    with_previous,
    with_running_total,
)
from fwdlake.operators.skew import HeavyKeys, grid_join, lookup_join
from fwdlake.session import temporarily
from fwdlake.sinks.outputs import sort_for_write
from tests import brute_force
from tests.builders import at, rows_of

FIXED_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_df(spark, column_names: str, rows):
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def largest_partition_share(df) -> float:
    partition_sizes = Counter(rows_of(df, F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sliced_windows_match_plain_windows(spark):
    rng = Random(0)
    df = create_df(
        spark,
        "key place",
        [
            (rng.choice("aaab"), position)
            for position in rng.sample(range(-500, 900), 300)
        ],
    )
    df = df.withColumns(
        {"coarse": F.shiftright("place", 8), "fine": F.shiftright("place", 3)}
    )
    ordering = Ordering(("key",), ("coarse", "fine"), ("place",))
    window = Window.partitionBy("key").orderBy("place")
    cases = [
        (
            with_previous(df, ordering, ["place"], "result"),
            F.lag(F.struct("place")).over(window),
        ),
        (
            with_next(df, ordering, ["place"], "result"),
            F.lead(F.struct("place")).over(window),
        ),
        (
            with_running_total(df, ordering, F.col("place"), "result"),
            F.sum("place").over(window),
        ),
        (number_rows(df, ordering, "result"), F.row_number().over(window) - 1),
    ]
    for actual_df, expected_col in cases:
        assert dict(rows_of(actual_df, "place", "result")) == dict(
            rows_of(df, "place", expected_col)
        )


def test_timelines_deduplicate_and_slice_only_skewed_groups(spark, as_if_huge):
    skewed_rows = [("heavy", at(second)) for second in range(0, 600, 10)] + [
        ("heavy", at(5))
    ] * 500
    df, ordering = prepare_timelines(
        create_df(
            spark, "key time", skewed_rows + [("light", at(0)), ("light", at(900))]
        ),
        ["key"],
        ["time"],
    )
    slice_counts = rows_of(
        df.groupBy(*ordering.cell).agg(
            F.count("*").alias("rows"), F.sum("copies").alias("all")
        ),
        "rows",
        "all",
    )
    assert len(slice_counts) == 11
    assert max(size for size, _ in slice_counts) == 7
    assert sum(copies for _, copies in slice_counts) == len(skewed_rows) + 2


def test_lookup_join_matches_plain_join(spark, either_size):
    df = spark.range(0, 300, 1, 6).select(
        F.when(F.col("id") < 200, 0).when(F.col("id") < 270, F.col("id")).alias("key")
    )
    lookup_df = create_df(
        spark, "key value", [(0, "x"), (0, "y"), (201, "z"), (999, "unused")]
    ).withColumn("key", F.col("key").cast("int"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert Counter(rows_of(lookup_join(df, lookup_df, ["key"], how))) == Counter(
            rows_of(df.join(lookup_df, "key", how))
        )


def test_lookup_join_distributes_skewed_key_above_broadcast_threshold(spark):
    df = spark.range(0, 6400, 1, 64).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).alias("key")
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.fwdlake.groupRows": "200",
    }
    with temporarily(spark, {**conf, **FIXED_PARTITIONS_CONF}):
        assert (
            largest_partition_share(
                lookup_join(df, spark.range(6400).toDF("key"), ["key"])
            )
            < 0.35
        )


def test_all_skewed_keys_are_detected_and_get_tasks_proportional_to_size(spark):
    df = spark.range(0, 70000, 1, 8).select(
        F.least(F.floor(F.col("id") / 5), F.lit(12000)).alias("key")
    )
    with temporarily(spark, {"spark.fwdlake.groupRows": "4"}):
        task_counts_df = HeavyKeys(df, ["key"]).with_tasks(df.distinct())
        assert Counter(rows_of(task_counts_df, "_tasks")) == {(2,): 12000, (2500,): 1}


def test_grid_join_matches_plain_join_and_distributes_skewed_key(spark):
    left_df = create_df(spark, "key a", [(0 if a < 90 else a, a) for a in range(100)])
    right_df = create_df(spark, "key b", [(0 if b < 50 else b, b) for b in range(95)])
    with temporarily(
        spark,
        {
            "spark.fwdlake.groupRows": "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        with temporarily(spark, FIXED_PARTITIONS_CONF):
            assert largest_partition_share(grid_join(left_df, right_df, ["key"])) < 0.35
        assert Counter(rows_of(grid_join(left_df, right_df, ["key"]))) == Counter(
            rows_of(left_df.join(right_df, "key"))
        )


def test_sort_for_write_distributes_duplicates_across_partitions(spark):
    with temporarily(spark, FIXED_PARTITIONS_CONF):
        duplicates_df = spark.range(0, 6400, 1, 64).select(
            (F.col("id") < 0).alias("key")
        )
        assert largest_partition_share(sort_for_write(duplicates_df, ["key"])) < 0.2


def test_asof_join_matches_latest_change_at_or_before_timestamp(spark, either_size):
    rng = Random(1)
    changes = {
        (rng.choice("ab"), at(rng.randrange(0, 90000, 1800))): number
        for number in range(25)
    }
    left_rows = [
        (rng.choice(("a", "b", "c", None)), at(rng.randrange(-9000, 120000, 900)))
        for _ in range(400)
    ]
    changes_df = create_df(
        spark,
        "key since number",
        [(*change, number) for change, number in changes.items()],
    )
    joined_df = asof_join(
        create_df(spark, "key time", left_rows),
        changes_df.withColumn("state", F.struct("number")),
        ["key"],
        "time",
    )

    def get_state_as_of(key, time):
        return changes.get(
            max(
                (
                    change
                    for change in changes
                    if change[0] == key and change[1] <= time
                ),
                default=None,
            )
        )

    assert Counter(rows_of(joined_df, "key", "time", "state.number")) == Counter(
        (*row, get_state_as_of(*row)) for row in left_rows
    )


def test_asof_join_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 6400, 1, 64).select(
        F.lit("a").alias("key"), F.lit(at(5)).alias("time")
    )
    changes_df = create_df(spark, "key since", [("a", at(-9000))]).withColumn(
        "state", F.struct("since")
    )
    with temporarily(
        spark, {"spark.fwdlake.groupRows": "100", **FIXED_PARTITIONS_CONF}
    ):
        joined_df = asof_join(duplicates_df, changes_df, ["key"], "time").dropna()
        assert largest_partition_share(joined_df) < 0.35
        assert joined_df.count() == 6400


def test_asof_join_shuffles_rows_once_without_derivable_columns(spark, capsys):
    df = create_df(
        spark, "key time payload", [("a", at(second), second) for second in range(50)]
    )
    changes_df = create_df(spark, "key since", [("a", at(-9000))]).withColumn(
        "state", F.struct("since")
    )
    asof_join(df, changes_df, ["key"], "time").explain("formatted")
    (exchange_input,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*payload.*)", capsys.readouterr().out
    )
    assert re.findall(r"(\w+)#", exchange_input) == [
        "key",
        "time",
        "payload",
        "_lane",
        "_slice",
        "state",
        "_task",
    ]


def test_asof_join_scales_tasks_with_row_count_and_colocates_adjacent_hours(spark):
    df = create_df(
        spark,
        "key time",
        [(key, at(3600 * hour)) for key in "abcd" for hour in range(150)],
    )
    changes_df = create_df(spark, "key since", [("a", at(-9000))]).withColumn(
        "state", F.struct("since")
    )
    with temporarily(
        spark, {"spark.fwdlake.taskRows": "30", "spark.fwdlake.groupRows": "10"}
    ):
        sorted_rows = sorted(
            rows_of(
                asof_join(df, changes_df, ["key"], "time"), "*", F.spark_partition_id()
            )
        )
    assert [partition_id for *_, partition_id in sorted_rows] == [
        i // 30 for i in range(600)
    ]


def test_asof_join_distributes_many_changes_even_with_small_left_side(spark):
    df = create_df(
        spark, "key time", [("a", at(3600 * hour + 100)) for hour in range(10)]
    )
    changes_df = create_df(
        spark, "key since", [("a", at(second)) for second in range(0, 36000, 120)]
    )
    with temporarily(spark, {"spark.fwdlake.taskRows": "30"}):
        joined_df = asof_join(
            df, changes_df.withColumn("state", F.struct("since")), ["key"], "time"
        ).dropna()
        assert largest_partition_share(joined_df) == 0.1


def test_asof_join_handles_nulls_duplicates_and_empty_input(spark, either_size):
    unmatched = [
        ("a", None),
        (None, at(3600)),
        (None, None),
        ("a", at(-1)),
        ("b", at(3600)),
    ] * 30
    df = create_df(
        spark,
        "key time",
        [*unmatched, *[("a", at(3599)), ("a", at(3600)), ("a", at(90000))] * 30],
    )
    change_rows = [
        ("a", at(0), 1),
        ("a", at(3600), 2),
        ("a", at(3600), 2),
        ("a", at(9000), None),
        (None, at(0), 3),
    ]
    changes_df = create_df(
        spark, "key since number", [*change_rows, ("a", None, 4), ("b", None, 5)]
    )
    changes_df = changes_df.withColumn("state", F.struct("number"))
    matched = [
        ("a", at(3599), True, 1),
        ("a", at(3600), True, 2),
        ("a", at(90000), True, None),
    ] * 30

    def count_joined_rows(left_df, right_df):
        joined_df = asof_join(left_df, right_df, ["key"], "time")
        return Counter(
            rows_of(
                joined_df, "key", "time", F.col("state").isNotNull(), "state.number"
            )
        )

    assert count_joined_rows(df, changes_df) == Counter(
        [*matched, *((*row, False, None) for row in unmatched)]
    )
    assert count_joined_rows(df, changes_df.limit(0)) == Counter(
        (*row, False, None) for row in rows_of(df)
    )
    assert not count_joined_rows(df.limit(0), changes_df)
    assert not count_joined_rows(df.repartition(2).filter("key = 'z'"), changes_df)


def test_connected_components_of_long_chain_star_and_pair(spark, either_size):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(900, 960)),
        (2001, 2000),
        (2000, 2001),
    ]
    components_df = graph.connected_components(create_df(spark, "source target", edges))
    assert set(
        rows_of(components_df, "node", "component", "size")
    ) == brute_force.connected_components(edges)


def test_strongly_connected_components_match_brute_force(spark, either_size):
    rng = Random(3)
    graphs = {
        "joined circles": [
            (1, 2),
            (2, 1),
            (2, 3),
            (3, 4),
            (4, 5),
            (5, 6),
            (6, 4),
            (6, 0),
        ],
        "no circle": [(1, 2), (1, 3), (2, 3)],
        "tangle": list(
            {
                tuple(rng.sample(range(offset, offset + 6), 2))
                for offset in (0, 5, 20)
                for _ in range(11)
            }
        ),
    }
    edges_df = create_df(
        spark,
        "name source target",
        [(name, *edge) for name, edges in graphs.items() for edge in edges],
    )
    expected = {
        (name, *member)
        for name, edges in graphs.items()
        for member in brute_force.strong_components(edges)
    }
    assert len(graphs["tangle"]) > 20
    assert (
        set(
            rows_of(
                graph.strongly_connected_components(edges_df, ["name"]),
                "name",
                "node",
                "component",
                "size",
            )
        )
        == expected
    )


def test_find_nearest_origins_breaks_ties_by_smallest_origin(spark):
    edges = [(9, 1), (8, 1), (1, 2), (2, 1), (9, 3), (2, 3), (3, 8), (5, 9)]
    actual_df = graph.find_nearest_origins(
        create_df(spark, "source target", edges),
        create_df(spark, "node", [(9,), (8,), (8,), (7,)]),
    )
    expected = brute_force.nearest_origins(edges, (7, 8, 9))
    assert {
        node: (distance, origin) for node, distance, origin in rows_of(actual_df)
    } == expected


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert first_path.rpartition("/")[0] in spark.sparkContext.getCheckpointDir()


def test_scratch_tables_are_deleted_on_exit_and_materialized_result_persists(spark):
    with ScratchSpace(spark) as scratch:
        scratch_df, row_count = scratch.store_counted(spark.range(5))
        scratch_file = scratch_df.inputFiles()[0]
        result_df = materialize_as_parquet(scratch_df)
    assert not Location(spark, scratch_file).exists()
    assert result_df.count() == row_count == 5


def test_lookup_join_can_deduplicate_rows_with_skewed_unskewed_and_null_keys(
    spark, either_size
):
    id_col = F.col("id")
    key_col = F.when(id_col < 200, 0).when(id_col < 290, id_col % 30)
    df = spark.range(0, 300, 1, 6).select(
        key_col.alias("key"), F.nullif(id_col % 15, F.lit(0)).alias("detail")
    )
    lookup_df = create_df(spark, "key value", [(0, "x"), (0, "y"), (7, "z")])
    for input_df in (df, df.filter("key > 0")):
        joined_df = lookup_join(input_df, lookup_df, ["key"], "left", drop_copies=True)
        assert Counter(rows_of(joined_df)) == Counter(
            rows_of(input_df.distinct().join(lookup_df, "key", "left"))
        )
