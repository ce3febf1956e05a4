"""Generate a small synthetic test campaign with many ties, duplicates, boundary values and malformed records."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from random import Random

from tests.builders import (
    at,
    directive,
    directive_line,
    event_line,
    number_lines,
    packed,
    wide,
    write_archive,
)

AGENTS = ("a", "A", 'ü"b')
DESTINATIONS = ("203.0.113.9", "10.1.0.2", "2001:db8::ffff:1")
ROUTERS = (
    "10.1.0.1",
    "10.1.0.2",
    "10.2.0.1",
    "198.51.100.7",
    "2001:db8::1",
    "2001:db8:0:1::1",
    "fe80::1",
)
MALFORMED_REPLIES = (
    None,
    None,
    b"",
    b"\x01\x02\x03",
    bytes(4),
    bytes(16),
    wide("0.0.0.0"),
    wide("10.1.0.1"),
)

# (folder, file_name, format, start_seconds, interval_seconds)
CAPTURE_FILES = (
    ("one", "fies2a-z.parquet", "2a", 0, 14400),
    ("one", "fies2a-y.parquet", "2a", 14400, 14400),
    ("one", "fies2a-x.parquet", "2a", 72000, 14400),
    ("one", "fies2a-w.parquet.tmp", None, 86400, 14400),
    ("two-b", "fies2a-1.parquet", "2a", 86400, 7200),
    ("two-b", "fies2a-2.parquet", "2a", 90000, 7200),
    ("two b", "fies2a-.parquet", "2a", 140400.5, 7200),
    ("spoiled", "fies2a-1.parquet", "2a", 122400, 3600),
    ("spoiled", "fies2a-2.parquet", "2A", 345600, 3600),
)


def _directives(rng: Random) -> list[dict]:
    rows = [
        directive(
            pd_id,
            rng.choice(AGENTS),
            rng.choice(DESTINATIONS),
            rng.choice((0, 1, 1, 2, 2, 3, 255)),
            rng.choice((1, 1, 1, 17, 58)),
        )
        for pd_id in range(60)
    ]
    return rows + rows[::7] + [directive(70, "idle")]


def _make_captures(rng: Random) -> list[dict]:
    def make_reply(addresses: tuple[str, ...]) -> bytes | None:
        return (
            rng.choice(MALFORMED_REPLIES)
            if rng.random() < 0.2
            else packed(rng.choice(addresses))
        )

    rows = []
    for folder, file_name, _, start_seconds, interval_seconds in CAPTURE_FILES:
        row_pos = 0
        for _ in range(250):
            pd_id = 0 if rng.random() < 0.35 else rng.randrange(64)
            row = {
                "file_path": f"{folder}/{file_name}",
                "interval_start": at(start_seconds),
                "pd_id": pd_id,
                "capture_second": rng.randrange(0, interval_seconds + 900, 300)
                + rng.choice((0, 0, 0, 1)),
                "near_reply_addr": make_reply(ROUTERS[:1] if pd_id == 0 else ROUTERS),
                "far_reply_addr": make_reply(ROUTERS[pd_id % 4 :][:3]),
                **{
                    f"{age_field}_s": rng.choice((0, 3, 255, None))
                    for age_field in ("near_reply_age", "far_reply_age")
                },
                "fie_transit_s": rng.choice((0, 1, 2, 255, None)),
            }
            for _ in range(rng.choice((1, 1, 1, 3))):
                row_pos += rng.choice((1, 1, 40_000))
                rows.append({**row, "row_pos": row_pos})
    rng.shuffle(rows)
    return rows


def _make_capture_files() -> list[dict]:
    return [
        {
            "file_path": f"{folder}/{file_name}",
            "folder": folder,
            "file_name": file_name,
            "format": file_format,
            "interval_start": at(start_seconds),
            "interval_seconds": interval_seconds,
        }
        for folder, file_name, file_format, start_seconds, interval_seconds in (
            *CAPTURE_FILES,
            ("one", "fies2a-empty.parquet", "2a", 28800, 14400),
        )
    ]


def _make_directive_lines() -> list[dict]:
    udp_header = {"UDP_next_header": {"Source_Port": 1, "destination_port": None}}
    valid_lines = [
        directive_line(),
        " ",
        directive_line(
            protocol=17, next_header=udp_header, destination_address="::ffff:1.2.3.4"
        ),
    ]
    base_lines = [
        directive_line(agent_id="new", probing_directive_id=4, ip_version=6),
        directive_line(near_ttl=None),
    ]
    return [
        *number_lines(valid_lines, file_name="b", first_id=59),
        *number_lines(base_lines, file_name="a", first_id=60),
        *number_lines(
            ["", *base_lines, directive_line(near_ttl=256), "{"],
            file_name="bad",
            first_id=62,
        ),
        *number_lines(base_lines, file_name="last", first_id=2**32 - 2),
        *number_lines(["\t"], file_name="empty", first_id=0),
    ]


def _make_event_lines(rng: Random) -> list[dict]:
    remote_addresses = (
        "192.0.2.1",
        "192.0.2.2:80",
        "[2001:db8::5]:80",
        "2001:db8::6",
        "host.invalid:80",
        None,
    )
    directives = [
        json.loads(
            directive_line(
                probing_directive_id=i % 6, agent_id=rng.choice(AGENTS), near_ttl=ttl
            )
        )
        for i, ttl in enumerate((1, 255, None, "7", 0, 3, 4, 255, None))
    ]
    lines = [
        event_line(
            "PDBulkInsertionEvent",
            pds=[*directives, None, 3, {"destination_address": "nowhere"}],
        ),
        event_line("PDBulkInsertionEvent", pds=None),
        *("", " \r", "[1]", '{"type":7}', '{"type":"CurrentStatusEvent"', "{} {}"),
    ]
    for _ in range(150):
        event_type = rng.choice(
            ("AgentConnectedEvent", "AgentConnectedEvent", "AgentDisconnectedEvent")
        )
        seconds = rng.randrange(600, 12000, 300) + rng.choice((0, 0, -0.000001))
        lines.append(
            event_line(
                event_type,
                seconds,
                agent_id=rng.choice(AGENTS),
                remote_address=rng.choice(remote_addresses),
            )
        )
        issuances = rng.choice((None, 1.5, "2", *range(20)))
        lines.append(
            event_line(
                "CurrentStatusEvent",
                seconds,
                cumulative_issuances=issuances,
                period_min=2,
            )
        )
    rng.shuffle(lines)
    return [
        row
        for part in range(4)
        for row in number_lines(lines[part::4], file_name=f"events-{part}.jsonl")
    ]


def _make_legacy_captures(rng: Random) -> list[dict]:
    file_names = (
        "fies-20250310T010000Z.duckdb",
        "fies-20250310T000000Z.duckdb",
        "fies-20250230T000000Z.duckdb",
        "x",
    )
    replies = (*MALFORMED_REPLIES, *map(packed, ROUTERS))
    return [
        {
            "file_name": file_name,
            "row_pos": row_pos,
            "probing_directive_id": rng.randrange(8),
            "capture_second": rng.randrange(0, 9000, 300),
            "near_reply_address": rng.choice(replies),
            "far_reply_address": rng.choice(replies),
            "time_deltas": sum(
                rng.choice((0, 1, 62, 63)) << shift for shift in range(0, 30, 6)
            ),
        }
        for file_name in file_names
        for row_pos in range(120)
    ]


def _make_rib_lines(rng: Random) -> list[dict]:
    prefixes = "0.0.0.0/0 10.0.0.0/8 10.1.0.0/16 10.1.0.9/16 10.1.0.2/32 10.0.0.0/33"
    prefixes += " ::/0 2001:db8::/32 2001:db8::1/127 bad"
    as_paths = (
        "1 2",
        "2 3 ",
        "3  1",
        "1 004",
        "2 {1,2}",
        "",
        "1 4294967295",
        "1 4294967296",
    )
    return [
        {
            "dump_date": date(2025, 3, day),
            "line": f"T|0|B|peer|1|{prefix}|{rng.choice(as_paths)}|IGP",
        }
        for day in (1, 5, 6)
        for prefix in (*prefixes.split(), "")
        for _ in range(rng.randrange(1, 5))
    ] + [{"dump_date": date(2025, 3, 3), "line": "T|0|B"}]


def _make_vm_listings(rng: Random) -> list[dict]:
    def make_lookup_output() -> str:
        image = rng.choice(("p:1", "p:1", "p:2", ""))
        return (
            f"hello\n service=x\nservice = y\nservice={rng.choice(('active', ''))}\r\nimage={image}\n"
            f"restarts={rng.choice((0, 2, 5, 9, -1, 2**32))}\ndigests={rng.choice(('a,b@c@d,e@f', '', 'x@'))}\n"
            f"state=running\nstarted={rng.choice(('0001-01-01T00:00:00Z', '2025-01-01T00:00:00.1234567+02:00'))}"
        )

    interface = {
        "network": "n/probes",
        "subnetwork": "s/one",
        "network_ip": "10.1.0.5",
        "access_configs": [],
        "ipv6_access_configs": [
            {"external_ipv6": "2001:DB8:0:0:0:0:0:7", "external_ipv6_prefix_length": 97}
        ],
    }
    return [
        {
            "snapshot_time": at(seconds),
            "name": name,
            "zone": rng.choice(("z/east-1-a", "plain")),
            "machine_type": "m/small",
            "status": rng.choice(("RUNNING",) * 7 + ("TERMINATED",)),
            "creation_timestamp": rng.choice(
                ("2025-01-01T00:00:00-07:00",) * 30 + ("2025-01-01", None)
            ),
            "network_interfaces": rng.choice(
                ([interface],) * 5 + (None, [], [{"subnetwork": "s/gone"}])
            ),
            "lookup_output": rng.choice((make_lookup_output(),) * 8 + (None, "locked")),
            "lookup_error": rng.choice((None,) * 9 + ("timeout",)),
        }
        for seconds in range(900, 90000, 1500)
        for name in (*AGENTS[1:], "unused", "hub-server")
    ]


def write_edge_case_campaign(output_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    id_lists = {
        "good": ["0", " 007\r", "7", "# 8", "", "63", "4294967295"],
        "bad": ["1", "+2"],
        "none": ["#"],
    }
    subnet = {
        "ip_cidr_range": "10.1.0.9/24",
        "external_ipv6_prefix": "",
        "internal_ipv6_prefix": "2001:db8:0:1:0::/64",
    }
    return write_archive(
        output_dir,
        captures=_make_captures(rng),
        capture_files=_make_capture_files(),
        directives=_directives(rng),
        directive_lines=_make_directive_lines(),
        id_list_lines=[
            {"list_name": name, "line": line}
            for name, lines in id_lists.items()
            for line in lines
        ],
        event_lines=_make_event_lines(rng),
        legacy_captures=_make_legacy_captures(rng),
        rib_lines=_make_rib_lines(rng),
        vm_listings=_make_vm_listings(rng),
        subnets=[{"self_link": "s/one", **subnet}],
    )
