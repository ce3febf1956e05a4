"""Tests for reading, validating and exporting directive files."""

import gzip
import json

import pytest

from fwdlake.errors import InvalidInputError
from fwdlake.jobs import directives as jobs
from fwdlake.model.directives import validate_lines
from fwdlake.session import temporarily
from fwdlake.sources.lines import read_file_lines
from tests.builders import directive, directive_line, number_lines, rows_of, table, wide

UDP_HEADER = {"udp_next_header": {"source_port": 24000, "destination_port": 33434}}
VALID_LINES = [
    directive_line(probing_directive_id=77, ip_version=6),
    "",
    directive_line(
        protocol=58,
        Agent_ID="B",
        destination_address="2001:DB8::1",
        next_header={"icmpv6_next_header": {}},
    ),
    " \t\r",
    directive_line(
        protocol=17,
        destination_address="::ffff:198.51.100.7",
        near_ttl=255,
        next_header=UDP_HEADER,
    )
    + " \r",
]


@pytest.mark.parametrize(
    ("name", "encode"),
    [
        ("d.jsonl", bytes),
        ("d.jsonl.gz", gzip.compress),
        ("packed.jsonl", gzip.compress),
        ("plain.gz", bytes),
    ],
)
def test_assigns_sequential_ids_to_non_blank_lines_for_any_file_extension(
    warehouse, tmp_path, name, encode
):
    (tmp_path / name).write_bytes(encode("\n".join(VALID_LINES).encode()))
    assert jobs.load_file(warehouse, tmp_path / name, "loaded", first_id=1000) == 3
    assert sorted(rows_of(warehouse.read("loaded"))) == [
        (1000, "a", 4, 1, wide("203.0.113.9"), 5, 7, 0),
        (1001, "B", 6, 58, wide("2001:db8::1"), 5, 0, 0),
        (1002, "a", 4, 17, wide("198.51.100.7"), 255, 24000, 33434),
    ]


def test_validation_reports_first_matching_rejection_reason(spark):
    # Synthetic, deliberately malformed lines.
    cases = {
        "not json": "json",
        "null": "json",
        directive_line() + " trailing": "json",
        directive_line(near_ttl=256, agent_id=""): "json",
        directive_line(near_ttl=5.0): "json",
        directive_line(protocol="1"): "json",
        directive_line(next_header=[]): "json",
        directive_line(next_header=""): "json",
        directive_line(near_ttl=""): "json",
        directive_line(agent_id=17): "json",
        directive_line(note=True).replace("true", "TRUE"): "json",
        directive_line(
            next_header={
                "icmp_next_header": {},
                "udp_next_header": {"source_port": 65536},
            }
        ): "json",
        directive_line(agent_id="", destination_address="x"): "agent",
        directive_line(destination_address=None): "address",
        directive_line(destination_address="fe80::1%eth0"): "address",
        directive_line(protocol=6): "protocol",
        directive_line(protocol=65537): "protocol",
        directive_line(next_header=UDP_HEADER): "protocol",
        directive_line(next_header={"icmp_next_header": None}): "protocol",
        directive_line(ip_version="ignored", near_ttl=None).replace(
            "agent_id", "AGENT_id"
        ): None,
    }
    validated_df = validate_lines(
        table(
            spark,
            "directive_lines",
            number_lines(list(cases), file_name="f", first_id=0),
        )
    )
    assert [
        reason for _, reason in sorted(rows_of(validated_df, "line_no", "reason"))
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("lines", "first_id", "message"),
    [
        (
            [*VALID_LINES, directive_line(agent_id=""), "{"],
            0,
            r"line 6 \(directive 3\): invalid agent",
        ),
        (VALID_LINES, 2**32 - 3, r"line 5 \(directive 4294967295\): invalid id"),
        ([], 0, "no directives"),
    ],
)
def test_rejected_file_creates_no_table(warehouse, tmp_path, lines, first_id, message):
    (tmp_path / "d.jsonl").write_text("\n".join(lines))
    with pytest.raises(InvalidInputError, match=message):
        jobs.load_file(warehouse, tmp_path / "d.jsonl", "loaded", first_id)
    assert not warehouse.exists("loaded")


def test_keep_failed_retains_rows_before_first_invalid_line(warehouse, tmp_path):
    (tmp_path / "d.jsonl").write_text("\n".join([*VALID_LINES[:3], "{", *VALID_LINES]))
    for message in (r"line 4 \(directive 12\)", "already exists"):
        with pytest.raises(InvalidInputError, match=message):
            jobs.load_file(
                warehouse, tmp_path / "d.jsonl", "kept", first_id=10, keep_failed=True
            )
    assert sorted(rows_of(warehouse.read("kept"), "pd_id")) == [(10,), (11,)]
    assert rows_of(warehouse.read("run_log"), "status") == [("failed",)] * 2


@pytest.mark.parametrize(
    ("keep_failed", "sizes"),
    [
        (False, {"t_good": 3}),
        (True, {"t_good": 3, "t_late": 1, "t_early": 0, "t_blank": 0}),
    ],
)
def test_load_each_file_isolates_failures(spark, warehouse, keep_failed, sizes):
    files = {
        "good": VALID_LINES,
        "late": [VALID_LINES[0], "{", *VALID_LINES],
        "early": ["{", *VALID_LINES],
        "blank": [""],
    }
    lines = [
        row
        for name, file_lines in files.items()
        for row in number_lines(file_lines, file_name=name, first_id=0)
    ]
    jobs.load_each_file(
        warehouse, table(spark, "directive_lines", lines), "t", keep_failed
    )
    assert {
        name: warehouse.read(name).count() for name in warehouse.root.names("t_*")
    } == sizes
    assert dict(rows_of(warehouse.read("run_log"), "table_name", "error")) == {
        "t_good": None,
        "t_late": "late, line 2 (directive 1): invalid json",
        "t_early": "early, line 1 (directive 0): invalid json",
        "t_blank": "blank holds no directives",
    }


def test_report_includes_every_rejected_file(spark, warehouse):
    lines = [
        row
        for i in range(80)
        for row in number_lines(["{"], file_name=f"f{i}", first_id=i)
    ]
    assert (
        jobs.load_files(warehouse, table(spark, "directive_lines", lines), "none") == 0
    )
    rejected_files = rows_of(
        warehouse.findings("none", "refused_files"), "file_name", "line_no", "pd_id"
    )
    assert set(rejected_files) == {(f"f{i}", 1, i) for i in range(80)}


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path):
    lines = ["" if i % 7 == 0 else f"line\r{i}" for i in range(2000)]
    (tmp_path / "lines").write_text("\n".join(lines))
    with temporarily(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = rows_of(read_file_lines(spark, tmp_path / "lines"), "line_no", "line")
    assert sorted(actual) == list(enumerate(lines, start=1))


def test_directives_round_trip_through_export_and_load(spark, warehouse, tmp_path):
    exportable = [
        directive(5, 'a"\\', ttl=9),
        directive(7, "é", "2001:db8::ffff:1", ttl=2, protocol=58),
    ]
    directives_df = table(
        spark, "directives", [*exportable, exportable[0], directive(6, protocol=17)]
    )
    assert jobs.export(directives_df, tmp_path / "export") == jobs.ExportResult(
        lines=2, unsupported={17: 1}
    )
    with pytest.raises(InvalidInputError):
        jobs.export(directives_df, tmp_path / "export")

    text = "".join(
        part.read_text() for part in sorted((tmp_path / "export").glob("part-*"))
    )
    assert [json.loads(line)["probing_directive_id"] for line in text.splitlines()] == [
        7,
        5,
    ]
    (tmp_path / "whole.jsonl").write_text(text)
    jobs.load_file(warehouse, tmp_path / "whole.jsonl", "again")
    assert [row[1:] for row in sorted(rows_of(warehouse.read("again")))] == [
        tuple(row.values())[1:] for row in exportable[::-1]
    ]
