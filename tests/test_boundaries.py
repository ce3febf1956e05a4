"""Boundary condition tests for each analysis, with hand-computed expected results."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from fwdlake.analysis import controller, cover, fleet, probing, sequences, sketches
from fwdlake.analysis.aliases import infer_routers
from fwdlake.analysis.causes import locate_causes
from fwdlake.model.directives import validate_lines
from fwdlake.model.events import get_connection_events
from fwdlake.model.observations import to_decisions
from fwdlake.model.routes import resolve_prefix_origins
from tests.builders import (
    at,
    directive,
    directive_line,
    event_line,
    number_lines,
    observations,
    rows_of,
    table,
    wide,
)

NEAR = "10.0.0.1"
A = "10.0.1.1"
B = "10.0.2.1"
C = "10.0.3.1"


def decisions(spark, *histories: dict[int, str | None]):
    """Build forwarding decisions for one router, with one handle per {second: next hop} history."""
    rows = [
        (pd_id, second, NEAR, far)
        for pd_id, history in enumerate(histories)
        for second, far in history.items()
    ]
    directives = [
        directive(pd_id, destination=f"203.0.113.{pd_id}")
        for pd_id in range(len(histories))
    ]
    return to_decisions(
        observations(spark, rows), table(spark, "directives", directives)
    )


def make_single_prefix_origins(spark):
    return resolve_prefix_origins(
        table(
            spark,
            "rib_lines",
            [{"dump_date": at(0).date(), "line": "|||||10.0.0.0/8|7"}],
        )
    )


def test_flaps_last_at_most_one_hour_and_can_be_adjacent(spark):
    adjacent_flaps = {0: A, 10: B, 20: None, 3610: A, 3611: B}
    too_long = {0: A, 10: B, 3611: A}
    never_reverts = {0: A, 1: B, 2: C}
    flaps_df = sequences.flaps(
        decisions(spark, adjacent_flaps, too_long, never_reverts)
    )
    assert sorted(
        rows_of(flaps_df, "home_addr", "away_addr", "flaps", "away_s", "first_flap")
    ) == [
        (wide(A), wide(B), 1, 3600, at(10)),
        (wide(B), wide(A), 1, 1, at(3610)),
    ]


def test_decision_gap_exceeds_two_hours_and_changed_requires_both_next_hops(spark):
    gaps_df = sequences.find_decision_gaps(
        decisions(spark, {0: A, 7200: A, 14401: B, 30000: None})
    )
    assert sorted(rows_of(gaps_df, "gap_start", "gap_s", "changed")) == [
        (at(7200), 7201, True),
        (at(14401), 15599, None),
    ]


def test_burst_allows_ten_minute_gaps_and_requires_two_handles(spark):
    bursts_df = sequences.detect_switch_bursts(
        decisions(spark, {0: A, 599: B, 1799: A, 2400: B, 2401: A}, {0: A, 1199: B})
    )
    assert rows_of(bursts_df, "burst_start", "burst_end", "switches", "handles") == [
        (at(599), at(1799), 3, 2)
    ]


def test_delivery_gap_exceeds_30_minutes_and_counts_other_agent_rows_with_exclusive_bounds(
    spark,
):
    seconds_by_pd_id = {0: (0, 1800, 3601), 1: (1800, 1801, 1801, 3600, 3601)}
    observations_df = observations(
        spark,
        [
            (pd_id, second, None, None)
            for pd_id in seconds_by_pd_id
            for second in seconds_by_pd_id[pd_id]
        ],
    )
    gaps_df = fleet.detect_delivery_gaps(
        observations_df,
        table(spark, "directives", [directive(0, "a"), directive(1, "b")]),
    )
    assert rows_of(gaps_df) == [("a", at(1800), at(3601), 1801, 3)]


def test_cadence_deduplicates_seconds_and_uses_lower_median(spark):
    observations_df = observations(
        spark,
        [
            *((0, second, None, None) for second in (0, 0, 1, 11, 13, 33)),
            (1, 5, None, None),
        ],
    )
    cadence_df = probing.compute_cadence(
        observations_df,
        table(spark, "directives", [directive(pd_id) for pd_id in range(3)]),
    )
    assert sorted(
        rows_of(
            cadence_df, "pd_id", "active_seconds", "median_interval_s", "max_interval_s"
        )
    ) == [
        (0, 5, 2, 20),
        (1, 1, None, None),
        (2, 0, None, None),
    ]


def test_cover_prefers_more_rows_then_far_reply_then_larger_hash(spark):
    row_count_case = [(0, A, None), (0, A, None), (1, A, B)]
    far_reply_case = [(2, B, C), (3, B, None)]
    hash_case = [(4, C, A), (5, C, A)]
    observations_df = observations(
        spark,
        [
            (pd_id, 0, near, far)
            for pd_id, near, far in row_count_case + far_reply_case + hash_case
        ],
    )
    selected_df = cover.select_directives(
        cover.count_occurrences(
            observations_df,
            table(spark, "directives", [directive(pd_id) for pd_id in range(6)]),
        )
    )
    assert sorted(
        "2345", key=lambda pd_id: hashlib.md5(pd_id.encode()).hexdigest()
    ) == ["4", "2", "5", "3"]
    assert sorted(rows_of(selected_df, "pd_id")) == [(0,), (2,), (5,)]


def test_uptime_extends_to_end_of_log_and_is_zero_on_idle_days(spark):
    lines = [
        event_line("AgentConnectedEvent", 10, agent_id="a", remote_address=A),
        event_line("AgentConnectedEvent", 20, agent_id="b", remote_address=B),
        event_line("AgentConnectedEvent", 1, agent_id="c", remote_address=B),
        event_line("AgentConnectedEvent", 2, agent_id="c", remote_address=C),
        event_line("AgentDisconnectedEvent", 4, agent_id="c"),
        event_line("SomeOtherEvent", 47 * 3600),
    ]
    first_day = date(2025, 3, 10)
    second_day = date(2025, 3, 11)
    assert sorted(
        rows_of(
            controller.compute_daily_uptime(
                table(spark, "event_lines", number_lines(lines, file_name="f"))
            )
        )
    ) == [
        ("a", first_day, 86_390, 1),
        ("a", second_day, 82_800, 1),
        ("b", first_day, 86_380, 1),
        ("b", second_day, 82_800, 1),
        ("c", first_day, 3, 2),
        ("c", second_day, 0, 0),
    ]


def test_destination_distance_is_min_ttl_across_near_and_far_replies(spark):
    destination = "203.0.113.9"
    observations_df = observations(
        spark,
        [
            (3, 0, A, B),
            (4, 0, B, destination),
            (5, 0, destination, destination),
            *[(6, 0, None, None)] * 2,
        ],
    )
    directives_df = table(
        spark, "directives", [directive(ttl, ttl=ttl) for ttl in range(3, 8)]
    )
    assert rows_of(
        probing.compute_destination_distances(observations_df, directives_df)
    ) == [("a", wide(destination), 5, 1, 2)]


def test_missing_directive_is_attributed_to_first_defining_file(spark):
    lines = [
        *number_lines([directive_line()] * 2, file_name="a", first_id=1),
        *number_lines(
            [directive_line(), "deliberately broken"], file_name="b", first_id=2
        ),
    ]
    observations_df = observations(
        spark, [(pd_id, 0, None, None) for pd_id in (1, 2, 2, 3, 9)]
    )
    validated_df = validate_lines(table(spark, "directive_lines", lines))
    directives_df = table(spark, "directives", [directive(1)])
    assert sorted(
        rows_of(
            probing.find_missing_directive_sources(
                observations_df, directives_df, validated_df
            )
        )
    ) == [
        ("", 1, 1, "unknown"),
        ("a", 1, 2, "loadable"),
        ("b", 1, 1, "refused"),
    ]


@pytest.mark.parametrize(
    ("upstream_s", "downstream_s", "expected"),
    [(1790, 1810, [(A, 2)]), (3590, 3610, [(A, 2)]), (100, 1901, [(A, 1), (B, 1)])],
    ids=["within an hour", "across the full hour", "long apart"],
)
def test_switches_are_correlated_by_time_difference(
    spark, upstream_s, downstream_s, expected
):
    rows = [
        (0, 0, A, NEAR),
        (0, upstream_s, A, C),
        (1, 0, B, NEAR),
        (1, downstream_s, B, C),
    ]
    directives_df = table(
        spark, "directives", [directive(0, ttl=3), directive(1, ttl=6)]
    )
    connections_df = get_connection_events(table(spark, "event_lines", []))
    causes_df = locate_causes(
        observations(spark, rows),
        directives_df,
        make_single_prefix_origins(spark),
        connections_df,
    )
    assert sorted(rows_of(causes_df, "cause", "switches")) == expected


@pytest.mark.parametrize(("least_successors", "routers"), [(4, 1), (5, 2)])
def test_parallel_routers_are_merged_at_shared_successor_threshold(
    spark, least_successors, routers
):
    observations_df = observations(
        spark, [(0, 0, near, f"10.9.{far}.1") for near in (A, B) for far in range(4)]
    )
    directives_df = table(spark, "directives", [directive(0)])
    inferred_df = infer_routers(
        observations_df,
        directives_df,
        make_single_prefix_origins(spark),
        least_successors=least_successors,
    )
    router_id_by_address = dict(rows_of(inferred_df, "address", "router_id"))
    assert (
        len({router_id_by_address[wide(A)], router_id_by_address[wide(B)]}) == routers
    )


def test_overlap_estimate_is_within_error_bound_when_links_far_exceed_sketch_size(
    spark,
):
    links_by_agent = {
        "a": range(0, 200_000),
        "b": range(100_000, 300_000),
        "c": range(196_000, 500_000),
        "d": range(0, 20_000),
    }
    links_col = F.array(
        *(
            F.sequence(F.lit(link_range.start) + F.col("id"), F.lit(link_range.stop))
            for link_range in links_by_agent.values()
        )
    )
    observations_df = (
        spark.range(1, 2)
        .select(F.posexplode(links_col).alias("pd_id", "links"))
        .withColumn("link", F.explode("links"))
    )
    observations_df = observations_df.select(
        "pd_id",
        F.unhex(F.lpad(F.hex("link"), 8, "0")).alias("near_reply_addr"),
        F.lit(wide(A)).alias("far_reply_addr"),
    )
    directives_df = table(
        spark, "directives", [directive(*row) for row in enumerate(links_by_agent)]
    )
    actual = rows_of(sketches.estimate_agent_overlap(observations_df, directives_df))
    assert len(actual) == 6
    for agent_a, agent_b, links_a, links_b, similarity in actual:
        exact_jaccard = len(
            {*links_by_agent[agent_a]} & {*links_by_agent[agent_b]}
        ) / len({*links_by_agent[agent_a], *links_by_agent[agent_b]})
        assert (links_a, links_b) == (
            len(links_by_agent[agent_a]),
            len(links_by_agent[agent_b]),
        )
        assert similarity == pytest.approx(
            exact_jaccard, abs=0.005 + exact_jaccard / 10
        )
