"""Tests for loading and merging capture files on disk."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fwdlake.analysis.captures import summary
from fwdlake.errors import InvalidInputError
from fwdlake.jobs import captures, merge, verify
from fwdlake.locations import Location
from fwdlake.model.manifest import with_status
from fwdlake.model.selection import DirectiveChoice, Selection
from fwdlake.sources.captures import CaptureFolder
from fwdlake.sources.lines import read_id_list_lines
from tests.builders import START, at, capture, rows_of, table, wide, write_capture_file
from tests.support import measure_max_stage_tasks

ROWS = [
    capture(pd_id, second) for pd_id in range(1, 51) for second in range(0, 600, 100)
]


@pytest.fixture
def folder(tmp_path):
    """Create two consecutive capture files whose names sort in reverse time order, plus temp and staging files."""
    folder = tmp_path / "run [1]"
    write_capture_file(folder / "fies2a-z 50%+.parquet", 0, ROWS)
    write_capture_file(folder / "fies2a-a.parquet", 600, ROWS)
    (folder / "fies2a-b.parquet.tmp").write_bytes(b"unfinished")
    (folder / "fies2a-c.staging.duckdb").write_bytes(b"")
    return folder


def read_output_rows(output_dir) -> list[dict]:
    return [
        row
        for part in sorted(output_dir.glob("part-*"))
        for row in pq.read_table(part).to_pylist()
    ]


def test_load_writes_absolute_times_and_16_byte_addresses_in_key_order(
    warehouse, folder, tmp_path
):
    assert captures.load_folder(warehouse, folder, "all") == 600
    rows = read_output_rows(tmp_path / "warehouse" / "all")
    assert [(row["pd_id"], row["capture_time"]) for row in rows] == [
        (pd_id, at(second)) for pd_id in range(1, 51) for second in range(0, 1200, 100)
    ]
    assert {name: value for name, value in rows[0].items() if value is not None} == {
        "source_format": "2a",
        "pd_id": 1,
        "capture_time": START,
        "fie_transit_s": 1,
        "near_reply_addr": wide("192.0.2.1"),
        "near_reply_recv_time": at(-1),
    }


@pytest.mark.parametrize(
    ("selection", "taken"),
    [
        (Selection(DirectiveChoice(ids=[3, 3, 7, 999])), [12, 12]),
        (Selection(start=at(500)), [50, 300]),
        (Selection(start=at(600), end=at(800)), [100]),
        (Selection(end=START), []),
        (Selection(end=at(0.5)), [50]),
        (Selection(offset=299), [1, 300]),
        (Selection(offset=300, limit=0), [0, 0]),
    ],
)
def test_dry_run_reports_selected_row_count_per_file(spark, folder, selection, taken):
    plan = captures.plan_load(CaptureFolder(spark, folder), selection)
    assert [
        count
        for _, count in sorted(rows_of(plan, "file_path", "taken_rows"), reverse=True)
    ] == taken


@pytest.mark.parametrize(("offset", "limit"), [(298, 4), (299, None), (600, 5)])
def test_offset_and_limit_count_rows_in_file_order(warehouse, folder, offset, limit):
    captures.load_folder(
        warehouse, folder, "part", Selection(offset=offset, limit=limit)
    )
    ordered_rows = [
        (row["pd_id"], at(start + row["capture_second"]))
        for start in (0, 600)
        for row in ROWS
    ]
    assert sorted(rows_of(warehouse.read("part"), "pd_id", "capture_time")) == sorted(
        ordered_rows[offset:][:limit]
    )


def test_samples_are_nested_and_consistent_across_files(warehouse, folder, either_size):
    def load_sample_counts(percent):
        captures.load_folder(
            warehouse,
            folder,
            f"sample_{percent}",
            Selection(DirectiveChoice(percent=percent, seed=7)),
        )
        return Counter(rows_of(warehouse.read(f"sample_{percent}"), "pd_id"))

    small_sample = load_sample_counts(20)
    large_sample = load_sample_counts(60)
    assert set(small_sample.values()) == set(large_sample.values()) == {12}
    assert small_sample < large_sample
    assert len(large_sample) < 50


def test_load_prunes_files_outside_time_window(warehouse, folder):
    # Deliberately corrupt this file's row data, leaving only its footer intact.
    file = folder / "fies2a-a.parquet"
    file.write_bytes(b"PAR1" + bytes(400) + file.read_bytes()[404:])
    assert (
        captures.load_folder(warehouse, folder, "early", Selection(end=at(600))) == 300
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: DirectiveChoice(ids=[1], percent=5),
        lambda: Selection(start=START, end=START),
        lambda: Selection(start=START.replace(tzinfo=None)),
        lambda: Selection(offset=-1),
    ],
)
def test_rejects_invalid_selections(make):
    with pytest.raises(InvalidInputError):
        make()


def test_load_rejects_folder_with_invalid_footers_and_logs_failure(
    spark, warehouse, folder
):
    write_capture_file(folder / "fies2a-other.parquet", 1200, ROWS, format="2b")
    write_capture_file(folder / "fies2a-timeless.parquet", 1200, ROWS, length_s=0)
    (folder / "fies2a-empty.parquet").write_bytes(b"")
    statuses = [
        status
        for _, status in sorted(
            rows_of(
                with_status(CaptureFolder(spark, folder).files), "file_name", "status"
            )
        )
    ]
    assert statuses == [
        "ok",
        "ignored",
        "ignored",
        "bad_format",
        "bad_format",
        "bad_length",
        "ok",
    ]
    with pytest.raises(InvalidInputError, match="bad_format"):
        captures.load_folder(warehouse, folder, "none")
    assert warehouse.root.names() == ["run_log"]
    assert rows_of(warehouse.read("run_log"), "operation", "table_name", "status") == [
        ("load-captures", "none", "failed")
    ]


def test_load_rejects_folder_without_capture_files(warehouse, tmp_path):
    with pytest.raises(InvalidInputError, match="no capture files"):
        captures.load_folder(warehouse, tmp_path, "none")


def test_load_creates_one_table_per_valid_id_list(spark, warehouse, folder, tmp_path):
    id_lists = {
        "some": "# note\n 03\r\n3\n\n999\n",
        "unknown": "999",
        "typo": "1\n2x\n",
        "blank": "",
    }
    for name, text in id_lists.items():
        (tmp_path / f"{name}.txt").write_text(text)
    source = CaptureFolder(spark, folder)
    lines_df = read_id_list_lines(spark, list(tmp_path.glob("*.txt")))
    result = captures.load_by_lists(warehouse, source, lines_df, "by")
    assert result.refused == {"blank": "no ids", "typo": "invalid line: 2x"}
    assert {name: warehouse.read(name).count() for name in result.tables.values()} == {
        "by_some": 12,
        "by_unknown": 0,
    }
    with pytest.raises(InvalidInputError, match="percentage"):
        captures.load_by_lists(
            warehouse, source, lines_df, "again", Selection(DirectiveChoice(percent=5))
        )


def test_merge_orders_files_by_footer_metadata_and_passes_verification(
    spark, folder, tmp_path
):
    output_dir = tmp_path / "merged"
    epoch = int(START.timestamp())
    plan = merge.merge_folder(spark, folder, output_dir)
    rows = read_output_rows(output_dir)
    assert [row["row_no"] for row in rows] == list(range(600))
    assert list(rows[0].values()) == [
        0,
        1,
        epoch,
        epoch - 1,
        epoch - 1,
        None,
        bytes([192, 0, 2, 1]),
        None,
    ]
    assert rows[-1]["capture_time"] == epoch + 1100
    assert json.loads((output_dir / "_description.json").read_text()) == {
        "format": "2m",
        "rows": 600,
        "files": 2,
        "interval_start": "2025-03-10T00:00:00Z",
        "interval_end": "2025-03-10T00:20:00Z",
    }
    segments_df = verify.check_segments(
        plan, {folder.name: Location(spark, output_dir)}
    )
    assert rows_of(verify.summarize_folder_checks(segments_df)) == [
        (folder.name, True, [])
    ]


def test_merge_preserves_edge_case_values_and_row_order_across_part_files(
    spark, folder, tmp_path
):
    edge_rows = [
        capture(2**32 - 1, 65535, None, "::", far_reply_age_s=255, fie_transit_s=secs)
        for secs in (255, None)
    ]
    write_capture_file(
        folder / "fies2a-odd.parquet",
        1200,
        [*edge_rows, capture(0, 0, far_reply_addr=b"")],
    )
    write_capture_file(folder / "fies2a-none.parquet", 1800, [])
    for i in range(3):
        write_capture_file(
            folder / f"fies2a-{9 - i}.parquet", 2400 + 600 * i, ROWS[::-1] * 30
        )
    merge.merge_folder(spark, folder, tmp_path / "merged", row_group_rows=1000)
    rows = read_output_rows(tmp_path / "merged")
    parts = sorted((tmp_path / "merged").glob("part-*"))
    assert len(parts) == 3 and pq.read_metadata(parts[0]).row_group(0).num_rows == 1000
    assert [row["row_no"] for row in rows] == list(range(27_603))
    assert [row["pd_id"] for row in rows[603:]] == [
        row["pd_id"] for row in ROWS[::-1] * 90
    ]
    start = int(at(1200).timestamp())
    assert [list(row.values())[1:] for row in rows[600:603]] == [
        [
            2**32 - 1,
            start + 65535,
            start + 65280,
            start + 65280,
            start + 65025,
            None,
            bytes(16),
        ],
        [2**32 - 1, start + 65535, None, None, None, None, bytes(16)],
        [0, start, start - 1, start - 1, None, bytes([192, 0, 2, 1]), b""],
    ]


def test_verification_detects_out_of_order_rows(spark, folder, tmp_path):
    plan = merge.merge_folder(spark, folder, tmp_path / "merged")
    reversed_table = pq.read_table(tmp_path / "merged").sort_by(
        [("row_no", "descending")]
    )
    (tmp_path / "backwards").mkdir()
    pq.write_table(
        reversed_table.slice(1), tmp_path / "backwards" / "part-0-rows.parquet"
    )
    segments_df = verify.check_segments(
        plan, {folder.name: Location(spark, tmp_path / "backwards")}
    )
    assert sorted(rows_of(segments_df.drop("folder"))) == [
        (0, 300, 300, 1, 299, False),
        (1, 300, 299, 0, 298, False),
    ]


def test_merge_requires_overwrite_and_backs_up_existing_output(spark, folder, tmp_path):
    (tmp_path / "merged").write_text("earlier")
    with pytest.raises(InvalidInputError, match="already exists"):
        merge.merge_folder(spark, folder, tmp_path / "merged")
    merge.merge_folder(spark, folder, tmp_path / "merged", overwrite=True)
    assert len(read_output_rows(tmp_path / "merged")) == 600
    assert [backup.read_text() for backup in tmp_path.glob("merged.replaced-*")] == [
        "earlier"
    ]


def test_merge_rejects_output_path_matching_or_containing_input(spark, folder):
    for output_path in (folder / "fies2a-merged.parquet", folder, folder.parent):
        with pytest.raises(InvalidInputError, match="capture file"):
            merge.merge_folder(spark, folder, output_path, overwrite=True)


def test_merge_warns_on_gaps_and_rejects_overlaps(spark, folder, tmp_path, caplog):
    write_capture_file(folder / "fies2a-late.parquet", 1800, [])
    assert (
        merge.merge_folder(
            spark, folder, tmp_path / "merged", dry_run=True
        ).descriptions[folder.name]["files"]
        == 3
    )
    assert "no data between" in caplog.text
    write_capture_file(folder / "fies2a-between.parquet", 300, ROWS)
    with pytest.raises(InvalidInputError, match="overlaps"):
        merge.merge_folder(spark, folder, tmp_path / "merged")
    assert not (tmp_path / "merged").exists()


def test_summary_parallelism_scales_with_row_count(spark, twenty_rows_a_task):
    rows = [
        capture(n % 300, 0, file_path="ab"[n // 400], row_pos=n, interval_start=at(0))
        for n in range(800)
    ]
    captures_df = table(spark, "captures", rows)
    columns = ("file_path", "row_count", "directives", "repeated_rows")
    profile, max_tasks = measure_max_stage_tasks(
        spark, lambda: rows_of(summary(captures_df.coalesce(2)), *columns)
    )
    assert sorted(profile) == [
        ("", 800, 300, 200),
        ("a", 400, 300, 100),
        ("b", 400, 300, 100),
    ]
    assert max_tasks >= 30
