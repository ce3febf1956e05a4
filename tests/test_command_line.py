"""End-to-end CLI tests starting from raw files. All inputs are synthetic."""

import json

import duckdb
import pytest

from fwdlake.cli.main import main
from fwdlake.plans.routes.queries import archive_history
from fwdlake.sources.archive import Archive
from tests.builders import (
    at,
    capture,
    directive_line,
    event_line,
    packed,
    rows_of,
    wide,
    write_capture_file,
)

INSERTED_DIRECTIVE = json.loads(directive_line(probing_directive_id=7, near_ttl=255))


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to the test's temporary directory."""
    return lambda command: main(
        [
            arg.replace("~", str(tmp_path))
            for arg in f"--warehouse ~/warehouse {command}".split()
        ]
    )


def test_pipeline_from_capture_files_to_exported_cover(
    run, warehouse, tmp_path, capsys
):
    rows = [
        capture(0, 1, far="192.0.2.2"),
        capture(1, 2, far="192.0.2.3"),
        capture(1, 3),
        capture(2, 3, near=None),
    ]
    write_capture_file(tmp_path / "run" / "fies2a-1.parquet", 0, rows)
    (tmp_path / "d.jsonl").write_text("\n".join([directive_line()] * 3))
    (tmp_path / "ids.txt").write_text("0\n1\n")
    assert (
        run("load-captures seen --folder ~/run --offset 1 --dry-run --plan ~/plan") == 0
    )
    assert "|run|ok|1|4|3|3|1|" in capsys.readouterr().out.replace(" ", "")
    assert rows_of(
        warehouse.spark.read.parquet(str(tmp_path / "plan")), "taken_rows"
    ) == [(3,)]
    assert run("load-directives asked --file ~/d.jsonl --dry-run") == 0
    assert not warehouse.root.exists()

    assert run("load-captures seen --folder ~/run --ids-file ~/ids.txt --ids 2,9") == 0
    assert run("load-captures seen --folder ~/run") == 1
    assert run("load-directives asked --file ~/d.jsonl") == 0
    assert run("compute-decisions decided --observations seen --directives asked") == 0
    assert run("select-cover cover --observations seen --directives asked") == 0
    assert run("export-directives cover --output ~/next") == 0
    (part_file,) = (tmp_path / "next").glob("part-*")
    assert run(f"load-exported-directives next --file {part_file}") == 0
    assert warehouse.read("decided").count() == 3
    assert sorted(
        rows_of(
            warehouse.read("next"),
            "probing_directive_id",
            "source_probing_directive_id",
        )
    ) == [(0, 1), (1, 2)]
    assert (
        run(
            "prepare-next-campaign again --observations seen --directives asked --cover chosen --output ~/o"
        )
        == 0
    )
    assert sorted(rows_of(warehouse.read("again").drop("file_name"))) == sorted(
        rows_of(warehouse.read("next").drop("file_name"))
    )


def test_pipeline_from_capture_files_to_archive_query(run, spark, tmp_path):
    write_capture_file(
        tmp_path / "run" / "fies2a-1.parquet",
        0,
        [capture(0, second, far=f"192.0.2.{second}") for second in (2, 3)],
    )
    (tmp_path / "d.jsonl").write_text(directive_line())
    assert run("merge-captures --folder ~/run --output ~/merged --verify") == 0
    assert run("build-campaign c --folder ~ --file ~/d.jsonl") == 1
    assert run("build-campaign c --folder ~/run --file ~/d.jsonl") == 0
    assert run("follow decisions live --folder ~/run --directives c_directives") == 0
    assert (
        run(
            "gather --archive ~/archive --captures ~/run --directives c_directives --directive-file ~/d.jsonl 5"
        )
        == 0
    )
    assert run("query fdh_switches --archive ~/archive --output ~/switches") == 0
    assert rows_of(
        spark.read.parquet(str(tmp_path / "switches")), "previous_time", "switch_time"
    ) == [(at(2), at(3))]


@pytest.fixture
def older_run(tmp_path):
    """Create ~/old with two legacy capture databases (one with an invalid name), their exports and an event log."""
    (tmp_path / "old").mkdir()
    packed_deltas = 1 | 4 << 6 | 63 << 12 | 3 << 18 | 2 << 24
    for name in ("fies-20250310T000000Z.duckdb", "fies-copy.duckdb"):
        with duckdb.connect(str(tmp_path / "old" / name)) as conn:
            conn.execute(
                "CREATE TABLE fies (probing_directive_id UINTEGER, near_reply_address BLOB, far_reply_address BLOB,"
                " capture_second USMALLINT, time_deltas UINTEGER)"
            )
            for pd_id, second in ((7, 5), (8, 20), (7, 20)):
                conn.execute(
                    "INSERT INTO fies VALUES (?, NULL, ?, ?, ?)",
                    [pd_id, packed("192.0.2.1"), second, packed_deltas],
                )
            conn.execute(
                f"COPY fies TO '{(tmp_path / 'old' / name).with_suffix('.parquet')}'"
            )
    log_lines = [
        event_line("PDBulkInsertionEvent", pds=[INSERTED_DIRECTIVE]),
        "deliberately broken",
        event_line(
            "AgentConnectedEvent", 10, agent_id="a", remote_address="[2001:db8::1]:9"
        ),
        event_line(
            "CurrentStatusEvent",
            timestamp="2025-03-10T02:00:00.123456789+02:00",
            current_pd_count=1,
        ),
    ]
    (tmp_path / "old" / "events-1.jsonl").write_text("\r\n".join(log_lines))


def test_exports_and_imports_legacy_captures(
    run, spark, warehouse, older_run, tmp_path
):
    assert run("export-legacy --folder ~/old --output ~/lite --ids 7") == 0
    assert run("import-legacy lite --export ~/lite") == 0
    assert sorted(
        rows_of(warehouse.read("lite"), "sequence_number", "capture_timestamp")
    ) == [(0, at(5)), (1, at(20))]

    assert (
        run("export-legacy-samples --folder ~/old --output ~/samples --percents 1 100")
        == 0
    )
    assert [
        spark.read.parquet(f"{tmp_path}/samples/sample_{percent}").count()
        for percent in (1, 100)
    ] == [0, 3]


def test_enriches_legacy_captures_from_event_log(run, warehouse, older_run):
    assert run("expand-legacy full --folder ~/old --events ~/old") == 0
    far = {
        "probe_ttl": 0,
        "reply_address": wide("192.0.2.1"),
        "sent_timestamp": at(17),
        "received_timestamp": at(18),
    }
    assert rows_of(
        warehouse.read("full"),
        "sequence_number",
        "source_address",
        "near_info",
        "far_info",
    ) == [(2, wide("2001:db8::1"), None, far)]
    assert sorted(rows_of(warehouse.read("full_quarantine"), "reason")) == [
        ("agent unknown",),
        ("no directive",),
    ]

    assert run("expand-legacy slim --slim --folder ~/old --events ~/old") == 0
    assert rows_of(warehouse.read("slim"), "sequence_number", "near_probe_ttl") == [
        (2, 255)
    ]
    assert (
        run("compute-legacy-decisions no_near_replies --folder ~/old --events ~/old")
        == 0
    )
    assert warehouse.read("no_near_replies").count() == 0


def test_rejects_legacy_database_without_parquet_export(run, older_run, tmp_path):
    (tmp_path / "old" / "fies-20250310T010000Z.duckdb").touch()
    assert run("export-legacy --folder ~/old --output ~/lite") == 1


def test_migrated_campaign_is_compatible_with_current_jobs(
    run, warehouse, older_run, tmp_path
):
    rejected = [
        {**INSERTED_DIRECTIVE, "near_ttl": 1},
        {**INSERTED_DIRECTIVE, "probing_directive_id": 8, "near_ttl": 5.0},
        {},
    ]
    (tmp_path / "old" / "events-2.jsonl").write_text(
        event_line("PDBulkInsertionEvent", pds=rejected)
    )
    assert run("migrate-legacy same same decided --folder ~/old --events ~/old") == 1
    assert run("migrate-legacy asked seen decided --folder ~/old --events ~/old") == 0
    assert rows_of(warehouse.read("asked")) == [
        (7, "a", 4, 1, wide("203.0.113.9"), 255, 7, 0)
    ]
    expected_first_row = (
        "1",
        7,
        at(5),
        1,
        None,
        wide("192.0.2.1"),
        None,
        None,
        at(2),
        at(3),
    )
    assert min(rows_of(warehouse.read("seen"))) == expected_first_row
    assert sorted(
        rows_of(warehouse.findings("asked", "unused_insertions"), "item_no", "reason")
    ) == list(enumerate(["inserted again", "json", "no id"]))
    assert rows_of(warehouse.findings("asked", "malformed_lines"), "line_no") == [(2,)]
    assert rows_of(warehouse.findings("seen", "files_without_a_time"), "file_name") == [
        ("fies-copy.duckdb",)
    ]
    assert run("select-cover cover --observations seen --directives asked") == 0


def test_archive_append_is_idempotent_for_snapshots_and_dumps(run, spark, tmp_path):
    files = {
        "late/vms/20250311T000000.5Z/instances.json": '[{"name":"a","status":"OFF"},{"name":"c","status":"ON"}]',
        "late/vms/20250311T000000.5Z/lookups.json": '[{"name":"a","error":"timed out"}]',
        "late/vms/20250311T000000.5Z/subnets.json": '[{"selfLink":"one"}]',
        "late/2025-01-01/2025-03-12/peers.txt": "|||||10.0.0.0/8|2\n\n|||||::/0|1\n",
        "early/vms/20250310T000000Z/instances.json": '[{"name":"a","status":"ON"},{"name":"b","status":"ON"}]',
        "early/vms/20250310T000000Z/subnets.json": '[{"selfLink":"one"},{"selfLink":"two"}]',
        "early/vms/20250399T000000Z/instances.json": "[]",
        "early/2025-01-01/2025-03-10.txt": "|||||10.0.0.0/8|1\n",
        "broken/vms/20250312T000000Z/instances.json": "deliberately broken",
        "broken/2025-01-01/2025-03-13.txt": "|||||10.0.0.0/8|1\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    def build_gather_command(*source_dirs: str) -> str:
        snapshots, dumps = (
            " ".join(f"~/{name}/{subdir}" for name in source_dirs)
            for subdir in ("vms", "2025-01-01")
        )
        return f"gather --archive ~/archive --snapshots {snapshots} --dumps {dumps}"

    assert [run(build_gather_command("late")), run(build_gather_command("early"))] == [
        0,
        1,
    ]
    assert [
        run(build_gather_command("early", "late", "early") + " --append")
        for _ in range(2)
    ] == [0, 0]
    with pytest.raises(Exception, match="instances.json"):
        run(build_gather_command("broken") + " --append")
    assert sorted(rows_of(archive_history(spark, str(tmp_path / "archive")))) == [
        ("dump", at(0), 1, 1, None, None, None),
        ("dump", at(2 * 86400), 3, 2, 1, 0, 1),
        ("snapshot", at(0), 2, 2, None, None, None),
        ("snapshot", at(86400.5), 2, 2, 1, 1, 1),
    ]
    archive = Archive(spark, tmp_path / "archive")
    assert sorted(rows_of(archive.table("subnets"), "self_link")) == [
        ("one",),
        ("two",),
    ]
    assert rows_of(
        archive.table("vm_listings").dropna(subset="lookup_error"), "name", "status"
    ) == [("a", "OFF")]


def test_gather_ingests_legacy_inputs_into_archive(run, spark, older_run, tmp_path):
    (tmp_path / "ids.txt").write_text("7\n")
    (tmp_path / "dump").write_text("|||||10.0.0.0/8|1\n")
    input_args = (
        "--legacy ~/old --events ~/old --id-lists ~/ids.txt --dump 2025-03-10 ~/dump"
    )
    assert run(f"gather --archive ~/archive {input_args}") == 0
    archive = Archive(spark, tmp_path / "archive")
    assert [
        len(rows_of(archive.table(name)))
        for name in ("legacy_captures", "event_lines", "rib_lines")
    ] == [6, 4, 1]
    assert ("ids", "7") in rows_of(archive.table("id_list_lines"))


def test_ingests_event_log_in_batch_and_streaming_modes(
    run, warehouse, older_run, tmp_path
):
    def read_exported_records(folder):
        return [
            json.loads(line)
            for part in (tmp_path / folder).glob("part-*")
            for line in part.read_text().splitlines()
        ]

    assert run("load-event-directives inserted --events ~/old --jsonl ~/inserted") == 0
    assert read_exported_records("inserted") == [INSERTED_DIRECTIVE]
    assert rows_of(warehouse.read("inserted_quarantine"), "file_name", "line_no") == [
        ("events-1.jsonl", 2)
    ]
    assert run("load-statuses statuses --events ~/old --jsonl ~/statuses") == 0
    assert [status["timestamp"] for status in read_exported_records("statuses")] == [
        "2025-03-10T00:00:00.123456789Z"
    ]
    assert run("load-connections history --events ~/old") == 0
    assert rows_of(warehouse.read("history")) == [
        ("a", 1, at(10), None, wide("2001:db8::1"))
    ]
    assert run("follow connections live --folder ~/old") == 0
    assert rows_of(warehouse.read("live"), "agent_id", "connects") == [("a", 1)]


def test_list_queries_prints_description_for_each_query(run, capsys):
    assert run("list-queries") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["fdh_switches"] == "List every change of next hop."
    assert all(description.endswith(".") for description in descriptions.values())


def test_accepts_empty_event_folder(run, warehouse):
    assert run("load-event-directives none --events ~") == 0
    assert warehouse.read("none").count() == 0


def test_load_agents_requires_append_flag_for_existing_table(run, warehouse, tmp_path):
    interface = {
        "subnetwork": "x/subnets/one",
        "accessConfigs": [{"natIP": "198.51.100.4"}],
        "ipv6AccessConfigs": [
            {"externalIpv6": "2001:db8:0:0:0:5:0:1", "externalIpv6PrefixLength": 96}
        ],
    }
    vm = {
        "zone": "x/east1-b",
        "machineType": "x/small",
        "status": "RUNNING",
        "creationTimestamp": "2025-01-01T00:00:00Z",
    }
    instances = [
        {**vm, "name": "a", "networkInterfaces": [interface]},
        *({**vm, "name": name} for name in ("b", "c", "hub-server")),
    ]
    files = {
        "vms.json": json.dumps(instances, indent=1),
        "subnets.json": json.dumps(
            [{"selfLink": "x/subnets/one", "ipCidrRange": "10.4.0.9/24"}]
        ),
        "a.txt": "service=active\nimage=probe:1\nstate=running\n",
        "b.err": "timed out",
        "c.txt": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    load_command = "load-agents agents --instances ~/vms.json --subnets ~/subnets.json"
    assert run(f"{load_command} --lookups ~") == 0
    columns = (
        "agent_id",
        "region",
        "external_ipv4",
        "internal_ipv4_prefix",
        "external_ipv6_prefix",
        "version_error",
    )
    assert sorted(rows_of(warehouse.read("agents"), *columns)) == [
        ("a", "east1", wide("198.51.100.4"), "10.4.0.0/24", "2001:db8::5:0:0/96", None),
        ("b", "east1", None, None, None, "timed out"),
        ("c", "east1", None, None, None, "unexpected output"),
    ]
    assert run(load_command) == 1
    assert run(f"{load_command} --append") == 0
    assert warehouse.read("agents").count() == 6
    assert (
        run("gather --archive ~/archive --inventory ~/vms.json ~/subnets.json ~") == 0
    )
    assert run("query fleet_report --archive ~/archive") == 0


def test_load_prefixes_requires_both_address_families(run, warehouse, tmp_path):
    (tmp_path / "half").write_text("|||||10.0.0.0/8|1 9\n|||||10.0.0.0/8|1 3\n")
    (tmp_path / "whole").write_text(
        (tmp_path / "half").read_text() + "|||||2001:db8::/32|4\n"
    )
    assert run("load-prefixes p --dump ~/half --date 2025-03-10") == 1
    assert run("load-prefixes p --dump ~/whole --date 2025-03-10") == 0
    assert run("load-prefixes p --dump ~/whole --date 2025-03-10") == 1
    assert rows_of(warehouse.read("p_20250310_v4"), "cidr", "asn") == [
        ("10.0.0.0/8", 3)
    ]
    assert run("update-prefixes current --dump ~/half --date 2025-03-10") == 0
    assert run("update-prefixes current --dump ~/whole --date 2025-03-11") == 0
    assert rows_of(warehouse.read("current_changes"), "cidr", "kind") == [
        ("2001:db8::/32", "announced")
    ]


def test_compare_dumps_fails_on_mismatch(run, tmp_path):
    (tmp_path / "one").write_text('{"a":1}\n{"a":2}\n')
    (tmp_path / "other").write_text('{"a": 1}\n')
    assert run("compare-dumps --stored ~/one --http ~/other") == 1
