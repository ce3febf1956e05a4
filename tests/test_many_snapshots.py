"""Tests that gathering snapshots delegates per-snapshot work to Spark. All listings are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from fwdlake.jobs.gather import gather, build_history_tables
from fwdlake.locations import Location
from fwdlake.sources.archive import Archive
from tests.builders import at, rows_of


def write_snapshots(base_dir, count):
    for i in range(count):
        snapshot_dir = base_dir / f"{at(i):%Y%m%dT%H%M%SZ}"
        snapshot_dir.mkdir(parents=True)
        (snapshot_dir / "instances.json").write_text('[{"name":"a","status":"ON"}]')
        if i % 2:
            (snapshot_dir / "lookups.json").write_text(
                f'[{{"name":"a","output":"{i}"}}]'
            )
    return base_dir


def test_jvm_calls_per_additional_snapshot_are_bounded(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    original_send = client.send_command

    def counting_send(command, *args, **kwargs):
        # Ignore commands starting with "m": they only release objects when Python garbage-collects them.
        call_counts[-1] += not command.startswith("m")
        return original_send(command, *args, **kwargs)

    for count in (2, 202):
        archive = Archive(spark, tmp_path / f"archive{count}")
        snapshots_dir = write_snapshots(tmp_path / str(count), count)
        call_counts.append(0)
        monkeypatch.setattr(client, "send_command", counting_send)
        assert gather(archive, build_history_tables(archive, [snapshots_dir], [])) == {
            "subnets": 0,
            "vm_listings": count,
        }
    assert call_counts[1] - call_counts[0] <= 4 * 200
    assert sorted(
        rows_of(archive.table("vm_listings"), "snapshot_time", "lookup_output")
    ) == [(at(i), str(i) if i % 2 else None) for i in range(202)]


def test_snapshot_missing_instances_file_raises(spark, tmp_path):
    (write_snapshots(tmp_path / "vms", 1) / "20250311T000000Z").mkdir()
    with pytest.raises(AnalysisException, match="instances.json"):
        build_history_tables(
            Archive(spark, tmp_path / "archive"), [tmp_path / "vms"], []
        )


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    assert Location(spark, tmp_path).names() == []
    names = sorted(["a, b", "50%20+", "é[1]", "two\nlines", "back\\slash"])
    for name in names:
        (tmp_path / name).touch()
    assert Location(spark, tmp_path).names() == names
