"""Validate queries with no reference SQL against brute-force results, error bounds, or synthetic ground truth."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest

from fwdlake.plans.captures import queries as captures
from fwdlake.plans.cover import queries as cover
from fwdlake.plans.decisions import queries as decisions
from fwdlake.plans.topology import queries as topology
from fwdlake.schemas import HANDLE_KEY
from tests import brute_force
from tests.builders import (
    START,
    capture,
    directive,
    event_line,
    number_lines,
    rows_of,
    wide,
    write_archive,
)
from tests.support import run_sql, sample_archive_path, run_reference_query


@pytest.fixture(params=["sample", "rough"])
def data_dir(request, rough_campaign):
    return (
        sample_archive_path("sf0.01") if request.param == "sample" else rough_campaign
    )


def query_reference_relation(
    relation: str, data_dir: str, *columns: str
) -> list[tuple]:
    rows = run_reference_query(relation, data_dir)
    return list(zip(*(rows[column].to_pylist() for column in columns)))


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def get_reference_links(data_dir: str) -> list[tuple]:
    return query_reference_relation("linked", data_dir, "near_addr", "far_addr")


def to_archive_rows(rows: list[dict]) -> list[dict]:
    return [
        {**row, "file_path": "f", "row_pos": row_pos, "interval_start": START}
        for row_pos, row in enumerate(rows)
    ]


def test_router_components(spark, data_dir):
    assert set(
        rows_of(topology.router_components(spark, data_dir))
    ) == brute_force.connected_components(set(get_reference_links(data_dir)))


def test_router_hop_distances(spark, data_dir):
    edges = set(get_reference_links(data_dir))
    gateways = {
        near
        for near, ttl in query_reference_relation(
            "compute_fdhs", data_dir, "near_addr", "near_ttl"
        )
        if ttl == 1
    }
    expected = dict.fromkeys(
        brute_force.get_nodes(edges), (None, None)
    ) | brute_force.nearest_origins(edges, gateways)
    assert {
        row[0]: row[1:]
        for row in rows_of(topology.router_hop_distances(spark, data_dir))
    } == expected


def test_router_rank(spark, data_dir):
    edges = set(get_reference_links(data_dir))
    rows = rows_of(topology.router_rank(spark, data_dir))
    out_degrees, in_degrees = map(Counter, zip(*edges))
    assert {row[0]: row[3] for row in rows} == pytest.approx(
        brute_force.page_rank(edges, 20), rel=1e-10
    )
    assert all(row[1:3] == (in_degrees[row[0]], out_degrees[row[0]]) for row in rows)


def test_forwarding_loops(spark, data_dir):
    fdh_rows = query_reference_relation(
        "compute_fdhs",
        data_dir,
        "destination_addr",
        "capture_time",
        "near_addr",
        "far_addr",
    )
    graphs = group_by_key(
        {
            ((dst, time.date()), (near, far))
            for dst, time, near, far in fdh_rows
            if far not in (None, near)
        }
    )
    expected = {
        (*key, *member)
        for key, edges in graphs.items()
        for member in brute_force.strong_components(edges)
    }
    assert expected
    assert sorted(rows_of(topology.forwarding_loops(spark, data_dir))) == sorted(
        expected
    )


def test_minimal_cover_is_complete_non_redundant_and_no_larger_than_reference(
    spark, data_dir
):
    handles_by_directive = group_by_key(
        {
            (row[0], row[1:])
            for row in query_reference_relation(
                "joined", data_dir, "pd_id", "near_wide", "destination_addr"
            )
        }
    )
    selected = dict(
        rows_of(
            cover.minimal_directive_cover(spark, data_dir), "pd_id", "yielded_handles"
        )
    )
    coverage_counts = Counter(
        handle for pd_id in selected for handle in handles_by_directive[pd_id]
    )
    assert set(coverage_counts) == {
        handle for handles in handles_by_directive.values() for handle in handles
    }
    assert all(
        any(coverage_counts[handle] == 1 for handle in handles_by_directive[pd_id])
        for pd_id in selected
    )
    assert selected == {pd_id: len(handles_by_directive[pd_id]) for pd_id in selected}
    assert (
        len(selected)
        <= run_reference_query("select_cover_directives", data_dir).num_rows
    )


def test_fdh_summary(spark, data_dir):
    rows = query_reference_relation("compute_fdhs", data_dir, *HANDLE_KEY, "far_addr")
    exact_counts = (
        len(rows),
        sum(row[-1] is None for row in rows),
        len({row[0] for row in rows}),
    )
    approx_handle_count = pytest.approx(
        len({row[:-1] for row in rows}), rel=0.03, abs=1
    )
    assert rows_of(decisions.fdh_summary(spark, data_dir)) == [
        (*exact_counts, approx_handle_count)
    ]


def test_approx_handle_rollup(spark, data_dir):
    fdh_rows = query_reference_relation(
        "compute_fdhs", data_dir, "capture_time", *HANDLE_KEY
    )
    hourly_handles = [
        (row[0].replace(minute=0, second=0, microsecond=0), row[1:]) for row in fdh_rows
    ]
    handles_by_period = group_by_key(
        (period, handle)
        for hour, handle in hourly_handles
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", START))
    )
    expected = {
        period: (
            len(rows),
            *(
                pytest.approx(len(set(values)), rel=0.03, abs=1)
                for values in (rows, (row[2] for row in rows))
            ),
        )
        for period, rows in handles_by_period.items()
    }
    assert {
        row[:2]: row[2:]
        for row in rows_of(decisions.approx_handle_rollup(spark, data_dir))
    } == expected


def test_approx_heavy_links(spark, data_dir):
    counts = Counter(get_reference_links(data_dir))
    expected = [
        (*link, count, counts.total())
        for link, count in counts.items()
        if count * 1000 >= counts.total()
    ]
    assert sorted(rows_of(topology.approx_heavy_links(spark, data_dir))) == sorted(
        expected
    )


def test_approx_run_duration_quantiles(spark, data_dir):
    groups = group_by_key(
        (row[:2], row[2])
        for row in query_reference_relation(
            "fdh_runs", data_dir, "agent_id", "ip_version", "duration_s"
        )
    )
    rows = rows_of(decisions.approx_run_duration_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(durations) for key, durations in groups.items()
    }
    for agent, ip_version, run_count, *estimates in rows:
        ranked = list(enumerate(sorted(groups[agent, ip_version]), start=1))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert any(
                value == estimate
                and abs(rank - quantile * run_count) <= 0.002 * run_count + 1
                for rank, value in ranked
            )


def test_agent_view_overlap(spark, data_dir):
    fdh_rows = query_reference_relation(
        "compute_fdhs", data_dir, "agent_id", "near_addr", "far_addr"
    )
    views = {
        agent: set(links)
        for agent, links in group_by_key(
            (row[0], row[1:]) for row in fdh_rows if row[2] not in (None, row[1])
        ).items()
    }
    expected = [
        (
            a,
            b,
            len(views[a]),
            len(views[b]),
            pytest.approx(
                len(views[a] & views[b]) / len(views[a] | views[b]), abs=0.005
            ),
        )
        for a, b in combinations(sorted(views), 2)
    ]
    assert sorted(rows_of(topology.agent_view_overlap(spark, data_dir))) == expected


def parse_dump_line(line: str, side: str) -> dict | None:
    def normalize_timestamp(fields, key, offset_hours):
        if key in fields:
            fields[key] = datetime.fromisoformat(fields[key]).replace(
                microsecond=0
            ) - timedelta(hours=offset_hours)

    try:
        record = {**json.loads(line), "source_address": None}
    except ValueError:
        return None
    normalize_timestamp(record, "production_timestamp", 0)
    for info, key in product(
        ("near_info", "far_info"), ("sent_timestamp", "received_timestamp")
    ):
        normalize_timestamp(record.get(info) or {}, key, 2 if side == "http" else 0)
    return record


def test_compare_capture_dumps_on_sample_data(spark):
    data_dir = sample_archive_path("sf0.01")
    lines = run_sql("SELECT * FROM dump_lines", data_dir).to_pylist()
    pairs = group_by_key(
        ((row["dump_name"], row["line_no"]), parse_dump_line(row["line"], row["side"]))
        for row in lines
    )
    matching_keys = {
        key
        for key, records in pairs.items()
        if len(records) == 2 and records[0] and records[0] == records[1]
    }
    mismatches = group_by_key(set(pairs) - matching_keys)
    match_counts = Counter(name for name, _ in matching_keys)
    expected = {
        (
            name,
            min(mismatches[name], default=None),
            match_counts[name],
            len(mismatches[name]),
        )
        for name, _ in pairs
    }
    assert (
        set(rows_of(captures.compare_capture_dumps(spark, data_dir).drop("status")))
        == expected
    )


def test_compare_capture_dumps_on_edge_cases(spark, tmp_path, caplog):
    def make_record(
        produced="2025-03-10T00:00:09Z", sent="2025-03-09T23:00:07Z", **extra_fields
    ):
        return json.dumps(
            {
                **extra_fields,
                "production_timestamp": produced,
                "near_info": {"sent_timestamp": sent},
            }
        )

    stored = make_record(agent={"id": "a", "site": 1}, source_address="192.0.2.1")
    http = make_record(
        "2025-03-10T00:00:09.999Z",
        "2025-03-10T01:00:07.5Z",
        agent={"site": 1, "id": "a"},
    )
    with_tz_offset = make_record(sent="2025-03-10T01:00:07.5+02:00")
    # Some lines are intentionally malformed.
    cases = {
        "equal": (
            [stored, with_tz_offset, '{"far_info":3,"b":[]}'],
            [http, with_tz_offset, '{ "b": [], "far_info": 3 }'],
            ("match", None, 3, 0),
        ),
        "unshifted": (
            [stored, make_record()],
            [http, make_record()],
            ("mismatch", 2, 1, 1),
        ),
        "null and case": (
            ['{"a":null}', '{"a":1}', '{"a":1}'],
            ["{}", '{"A":1}', '{"a":"1"}'],
            ("mismatch", 1, 0, 3),
        ),
        "cut": ([stored, "[]"], [http[:-1], "[]"], ("invalid_json", 1, 0, 2)),
        "short stored": ([stored], [http, "{"], ("stored_ended", 2, 1, 1)),
        "short http": ([stored], [], ("http_ended", 1, 0, 1)),
    }
    lines = [
        row
        for name, case in cases.items()
        for side, side_lines in zip(("stored", "http"), case)
        for row in number_lines(side_lines, dump_name=name, side=side)
    ]
    results = rows_of(
        captures.compare_capture_dumps(spark, write_archive(tmp_path, dump_lines=lines))
    )
    assert {row[0]: row[1:] for row in results} == {
        name: case[2] for name, case in cases.items()
    }
    assert '"sent_timestamp":"2025-03-09T21:00:07Z"' in caplog.text


def test_infers_known_aliases_without_false_positives(spark, tmp_path):
    def make_next_hops(subnet, *hosts):
        return [f"10.9.{subnet}.{host * 10}" for host in hosts]

    successors = {
        ("10.0.0.1", "10.0.0.2", "10.0.0.4"): [
            make_next_hops(1, 1, 2),
            make_next_hops(1, 1, 2, 3),
            make_next_hops(1, 3),
        ],
        ("10.0.1.1", "10.0.7.1"): [make_next_hops(2, 1, 2, 3, 4)] * 2,
        ("10.0.2.1",): [make_next_hops(3, 1)],
        ("10.0.2.2",): [make_next_hops(3, 2)],
        ("10.0.255.255",): [make_next_hops(4, 1)],
        ("10.1.0.0",): [make_next_hops(4, 1)],
    }
    links = [
        (near, far)
        for router, hop_lists in successors.items()
        for near, hops in zip(router, hop_lists)
        for far in hops
    ]
    rows = [capture(0, 0, *link) for link in links] + [
        capture(0, 0, "10.0.3.1", "10.9.5.1"),
        capture(1, 0, "10.0.3.2", "10.9.5.1"),
    ]
    routes = [
        {"dump_date": START.date(), "line": f"|||||10.{asn}.0.0/16|{asn + 1}"}
        for asn in (0, 1)
    ]
    data_dir = write_archive(
        tmp_path,
        captures=to_archive_rows(rows),
        directives=[directive(0), directive(1, ttl=9)],
        rib_lines=routes,
    )
    routers = group_by_key(
        sorted(
            rows_of(
                topology.infer_router_aliases(spark, data_dir), "router_id", "address"
            )
        )
    )
    assert [members for members in routers.values() if len(members) > 1] == [
        [wide(address).hex() for address in router]
        for router in successors
        if len(router) > 1
    ]


def test_probed_aliases_group_by_reply_address_or_ip_id_without_false_positives(
    spark, tmp_path
):
    def get_wrapped_ip_id(probe_id):
        return (65_400 + 5 * probe_id) % 65_536

    # Probed host -> (function mapping probe ID to IP ID, reply source host)
    hosts = {
        1: (get_wrapped_ip_id, 1),
        2: (
            lambda probe_id: {31: 20_000, 51: None}.get(
                probe_id, get_wrapped_ip_id(probe_id)
            ),
            2,
        ),
        3: (get_wrapped_ip_id, None),
        4: (lambda probe_id: get_wrapped_ip_id(probe_id + 25) + 1, 4),
        5: (lambda probe_id: 0, 5),
        6: (lambda probe_id: 0, 6),
        7: (lambda probe_id: probe_id * 2000 % 65_536, 7),
        8: (lambda probe_id: probe_id * 2000 % 65_536, 8),
        9: (lambda probe_id: probe_id**7 % 65_536, 11),
        10: (lambda probe_id: None, 11),
    }
    probes = [
        {
            "probe_id": probe_id,
            "batch_id": 1,
            "target_addr": wide(f"10.0.0.{host}"),
            "reply_addr": hosts[host][1] and bytes([10, 0, 0, hosts[host][1]]),
            "ip_id": hosts[host][0](probe_id),
        }
        for probe_id, host in enumerate([*hosts] * 8)
    ]
    aliases_df = topology.probed_router_aliases(
        spark, write_archive(tmp_path, alias_probes=probes + probes[:15])
    )
    routers = group_by_key(
        (router, int(address[-2:], 16))
        for address, router, _ in sorted(rows_of(aliases_df))
    )
    assert list(routers.values()) == [[1, 2, 3], [4], [5], [6], [7], [8], [9, 10, 11]]


def test_classifies_route_change_causes(spark, tmp_path):
    single_switch = [1, 1, 1, 2, 2, 2]
    alternating = [1, 2, 1, 2, 1, 2]
    # (agent, flow, TTL, near address, next hops in time order)
    scenarios = [
        ("a", 0, 3, "10.1.0.1", single_switch),
        ("a", 0, 6, "10.2.0.1", single_switch),
        ("b", 0, 3, "10.1.0.1", single_switch),
        ("b", 0, 2, "10.3.0.1", alternating),
        *(("c", flow, 1, f"10.{4 + flow}.0.1", single_switch) for flow in range(3)),
        *(
            (agent, 0, 8, f"10.9.0.{host}", single_switch)
            for host, agent in enumerate("def")
        ),
    ]
    data_dir = write_archive(
        tmp_path,
        directives=[
            directive(pd_id, agent, ttl=ttl, word=flow)
            for pd_id, (agent, flow, ttl, _, _) in enumerate(scenarios)
        ],
        captures=to_archive_rows(
            [
                capture(pd_id, step * 100, near, f"192.0.2.{hop}")
                for pd_id, (*_, near, hops) in enumerate(scenarios)
                for step, hop in enumerate(hops)
            ]
        ),
        rib_lines=[
            {"dump_date": START.date(), "line": f"|||||10.{asn}.0.0/16|{asn}"}
            for asn in range(1, 10)
        ],
        event_lines=number_lines(
            [
                event_line(
                    "AgentConnectedEvent",
                    250,
                    agent_id=agent,
                    remote_address="192.0.2.9",
                )
                for agent in "ac"
            ],
            file_name="events-1.jsonl",
        ),
    )
    causes_df = decisions.locate_route_change_causes(spark, data_dir)
    assert sorted(
        rows_of(
            causes_df,
            "cause_kind",
            "cause",
            "switches",
            "downstream_switches",
            "agents",
        )
    ) == [
        ("agent", "c", 3, 0, 1),
        ("load_balancer", "10.3.0.1", 5, 0, 1),
        ("network", "AS9", 3, 0, 3),
        ("router", "10.1.0.1", 3, 1, 2),
    ]
