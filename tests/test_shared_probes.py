"""Tests that directives are matched on their shared probes with minimal shuffling, including edge cases.

All addresses and rows are synthetic.
"""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from fwdlake.analysis import probing
from fwdlake.operators.lineage import materialize
from fwdlake.operators.skew import grid_join
from tests.builders import at, directive, observations, rows_of, table

A, B, C = "192.0.2.1", "192.0.2.2", "192.0.2.3"
NO_TIME = -1


def seen(spark, rows):
    capture_time = F.col("capture_time")
    return observations(spark, rows).withColumn(
        "capture_time", F.when(capture_time != at(NO_TIME), capture_time)
    )


def make_single_flow_directives(spark, ttls: dict[int, int]):
    return table(
        spark, "directives", [directive(pd_id, ttl=ttl) for pd_id, ttl in ttls.items()]
    )


@pytest.fixture
def odd_directives(spark):
    """Edge cases: an adjacent-TTL pair with one duplicate, an ID with two definitions, and a pair with null agents."""
    rows = [
        directive(1),
        directive(1),
        directive(2, ttl=6),
        directive(3, ttl=7),
        directive(3, "b", ttl=20),
    ]
    return table(
        spark, "directives", [*rows, directive(4, None), directive(5, None, ttl=6)]
    )


def test_replies_to_unskewed_probes_use_one_shuffle_and_one_sort(
    spark, monkeypatch, capsys
):
    def materialize_and_explain(df):
        materialized_df = materialize(df)
        df.explain()
        return materialized_df

    monkeypatch.setattr(probing, "materialize", materialize_and_explain)
    observations_df = seen(
        spark,
        [(pd_id, second, A, A) for pd_id in (1, 2) for second in range(0, 9000, 100)],
    )
    agreement_df = materialize_and_explain(
        probing.compute_adjacent_ttl_agreement(
            observations_df, make_single_flow_directives(spark, {1: 5, 2: 6})
        )
    )
    assert sorted(rows_of(agreement_df)) == [("a", 5, 90, 90, 90), ("a", 6, 90, 0, 0)]
    final_plans = "".join(
        re.findall(
            r"(?s)== Final Plan ==.*?== Initial Plan ==", capsys.readouterr().out
        )
    )
    assert re.findall(r"(Sort|Exchange) .*\b(?:time|slice)#", final_plans) == [
        "Sort",
        "Exchange",
    ]


def test_agreement_matches_brute_force_for_skewed_and_unskewed_probes(
    spark, either_size
):
    rng = Random(4)
    ttls = {1: 5, 2: 5, 3: 6, 4: 7, 5: 8, 6: 9}
    pd_ids = [1] * 150 + [2] * 50 + [3] * 40 + [4, 5, 6] * 8
    replies = (A, B, C, None)
    rows = [
        (pd_id, rng.randrange(2400, 4800, 100), *rng.choices(replies, k=2))
        for pd_id in pd_ids
    ]
    far_counts = Counter()
    paired_counts = Counter()
    agreeing_counts = Counter()
    for ttl, far_time, far in (
        (ttls[pd_id], far_time, far) for pd_id, far_time, _, far in rows if far
    ):
        candidates = [
            (abs(near_time - far_time), near_time, near)
            for pd_id, near_time, near, _ in rows
            if near and ttls[pd_id] == ttl + 1
        ]
        far_counts[ttl] += 1
        if candidates and min(candidates)[0] <= 300:
            paired_counts[ttl] += 1
            agreeing_counts[ttl] += min(candidates)[2] == far
    agreement_df = probing.compute_adjacent_ttl_agreement(
        seen(spark, rows), make_single_flow_directives(spark, ttls)
    )
    assert sorted(rows_of(agreement_df)) == [
        ("a", ttl, far_counts[ttl], paired_counts[ttl], agreeing_counts[ttl])
        for ttl in range(5, 10)
    ]


def test_agreement_handles_nulls_duplicates_and_empty_input(
    spark, odd_directives, either_size
):
    far_rows = [
        (1, 10, None, A),
        (1, 10, None, A),
        (1, NO_TIME, None, A),
        (1, 11, None, "0.0.0.0"),
        (2, 5, None, C),
    ]
    near_rows = [
        (2, NO_TIME, C, None),
        (2, 5, B, None),
        (2, 5, A, None),
        (2, 15, C, None),
        (3, 5, B, A),
    ]
    ignored_rows = [
        (2, 10, None, None),
        (None, 10, A, A),
        (99, 10, A, A),
        (4, 10, A, A),
        (5, 10, A, A),
    ]
    observations_df = seen(spark, far_rows + near_rows + ignored_rows)
    expected = [
        ("a", 5, 3, 2, 2),
        ("a", 6, 1, 1, 0),
        ("a", 7, 1, 0, 0),
        ("b", 20, 1, 0, 0),
    ]
    assert (
        sorted(
            rows_of(
                probing.compute_adjacent_ttl_agreement(observations_df, odd_directives)
            )
        )
        == expected
    )
    assert (
        rows_of(
            probing.compute_adjacent_ttl_agreement(
                observations_df.limit(0), odd_directives
            )
        )
        == []
    )


def test_only_colliding_observations_are_joined(spark, monkeypatch):
    join_input_counts = []

    def grid_join_spy(left, right, keys):
        join_input_counts.append((left.count(), right.count()))
        return grid_join(left, right, keys)

    monkeypatch.setattr(probing, "grid_join", grid_join_spy)
    alternating_rows = [(1 + second % 2, second, A, A) for second in range(200)]
    collisions_df = probing.find_probe_collisions(
        seen(spark, alternating_rows + [(2, 10, A, A)] * 2),
        make_single_flow_directives(spark, {1: 5, 2: 6}),
    )
    assert rows_of(collisions_df) == [(1, 2, "a", 5, 1, at(10), at(10))]
    assert join_input_counts == [(1, 1)]


def test_collisions_match_brute_force_for_skewed_and_unskewed_probes(
    spark, either_size
):
    rng = Random(5)
    ttls = {1: 5, 2: 5, 3: 6, 4: 7, 5: 8, 6: 9, 7: 9}
    pd_ids = [1] * 150 + [2] * 50 + [3] * 40 + [4, 5, 6, 7] * 6
    rows = [(pd_id, rng.randrange(12), None, None) for pd_id in pd_ids]
    times_by_id = {
        pd_id: {at(second) for row_pd_id, second, *_ in rows if row_pd_id == pd_id}
        for pd_id in ttls
    }
    assert sorted(
        rows_of(
            probing.find_probe_collisions(
                seen(spark, rows), make_single_flow_directives(spark, ttls)
            )
        )
    ) == [
        (
            lower,
            upper,
            "a",
            ttls[lower],
            len(shared_times),
            min(shared_times),
            max(shared_times),
        )
        for lower in ttls
        for upper in ttls
        if ttls[upper] == ttls[lower] + 1
        and (shared_times := times_by_id[lower] & times_by_id[upper])
    ]


def test_collisions_handle_nulls_duplicates_and_empty_input(
    spark, odd_directives, either_size
):
    simultaneous_probes = [
        (pd_id, second)
        for pd_id in (1, 1, 2, 3, 4, 5, 99, None)
        for second in (10, NO_TIME)
    ]
    observations_df = seen(
        spark,
        [
            (*probe, None, None)
            for probe in [*simultaneous_probes, (1, 20), (2, 20.5), (1, 30), (3, 30)]
        ],
    )
    expected = [(1, 2, "a", 5, 1, at(10), at(10)), (2, 3, "a", 6, 1, at(10), at(10))]
    assert (
        sorted(rows_of(probing.find_probe_collisions(observations_df, odd_directives)))
        == expected
    )
    assert (
        rows_of(
            probing.find_probe_collisions(
                observations_df.filter("pd_id != 2"), odd_directives
            )
        )
        == []
    )
    assert (
        rows_of(probing.find_probe_collisions(observations_df.limit(0), odd_directives))
        == []
    )
