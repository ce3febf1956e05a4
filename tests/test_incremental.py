"""Tests that incremental jobs match batch results for any arrival order and recover from a failure before commit."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.jobs.handle_state import HandleState
from fwdlake.jobs.prefixes import CurrentOrigins
from fwdlake.sources.archive import Archive
from fwdlake.sources.captures import CaptureFolder
from fwdlake.sources.lines import stream_event_lines
from fwdlake.streaming.connection_state import ConnectionState
from fwdlake.streaming.ingest import DecisionIngest
from fwdlake.streaming.link_discovery import LinkDiscovery
from fwdlake.streaming.replay import replay
from fwdlake.streaming.reply_windows import ReplyWindows
from fwdlake.streaming.switch_counts import SwitchCounts
from tests.builders import (
    at,
    capture,
    directive,
    event_line,
    rows_of,
    table,
    wide,
    write_capture_file,
)
from tests.support import assert_same_rows, run_reference_query

A, B = "198.51.100.1", "198.51.100.2"


def fail_before_batch_commit(job):
    """Patch the job to fail after writing its tables but before the batch is committed to the checkpoint."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.apply = apply_then_fail
    return job


@pytest.mark.parametrize(
    ("make", "columns", "expected"),
    [
        (DecisionIngest, ["capture_time"], [(at(0),), (at(650),), (at(700),)]),
        (
            SwitchCounts,
            ["switches", "last_switch", "current_far_addr"],
            [(2, at(700), wide(A))],
        ),
        (ReplyWindows, ["observations"], [(2,), (2,), (2,), (2,), (4,)]),
        (
            lambda warehouse, name, _: LinkDiscovery(warehouse, name),
            ["seen_links", "total_links"],
            [(2, 2)],
        ),
    ],
    ids=["decisions", "switches", "replies", "links"],
)
def test_file_stream_resumes_without_data_loss_or_duplicates(
    spark, warehouse, tmp_path, make, columns, expected
):
    folder = tmp_path / "arriving"
    directives_df = table(spark, "directives", [directive(1)])
    first_rows = [
        capture(1, 0, far=A),
        capture(1, 0, far=A),
        capture(1, 700, far=A),
        capture(2, 5),
    ]
    write_capture_file(folder / "fies2a-1.parquet", 0, first_rows)
    stream = CaptureFolder(spark, folder).stream()
    with pytest.raises(StreamingQueryException, match="stopped"):
        fail_before_batch_commit(make(warehouse, "kept", directives_df)).catch_up(
            stream
        )
    write_capture_file(folder / "fies2a-2.parquet", 600, [capture(1, 50, far=B)])
    assert (
        sorted(
            rows_of(make(warehouse, "kept", directives_df).catch_up(stream), *columns)
        )
        == expected
    )
    if make is DecisionIngest:
        assert rows_of(warehouse.read("kept_quarantine"), "pd_id") == [(2,)]


def test_stream_fails_on_invalid_capture_file(spark, warehouse, tmp_path):
    write_capture_file(
        tmp_path / "run 1" / "fies2a-50%+.parquet",
        0,
        [capture(1, 0, far=A)],
        format="2b",
    )
    with pytest.raises(
        StreamingQueryException, match=r"fies2a-50%\+.parquet: bad_format"
    ):
        LinkDiscovery(warehouse, "links").catch_up(
            CaptureFolder(spark, tmp_path / "run 1").stream()
        )
    assert not warehouse.exists("links")


def test_incremental_jobs_reject_tables_they_do_not_own(spark, warehouse, tmp_path):
    warehouse.create("taken", spark.range(1))
    with pytest.raises(InvalidInputError):
        LinkDiscovery(warehouse, "taken").start(CaptureFolder(spark, tmp_path).stream())
    with pytest.raises(InvalidInputError):
        HandleState(warehouse, "taken").apply(
            table(spark, "captures", []), table(spark, "directives", [])
        )
    assert warehouse.read("taken").count() == 1


def test_switch_counts_handle_out_of_order_rows(spark, warehouse, rough_campaign):
    archive = Archive(spark, rough_campaign)
    unordered_df = archive.table("captures").withColumn(
        "arrival", F.pmod(F.hash("file_path", "row_pos"), F.lit(4))
    )
    counts_df = replay(
        SwitchCounts(warehouse, "switches", archive.directives()),
        unordered_df,
        "arrival",
        per_batch=1,
    )
    assert_same_rows(
        with_hex_addresses(counts_df).toArrow(),
        run_reference_query("stream_fdh_switch_counts", rough_campaign),
    )


def test_late_event_file_does_not_overwrite_newer_state(spark, warehouse, tmp_path):
    folder = tmp_path / "events"
    folder.mkdir()
    job = ConnectionState(warehouse, "agents")
    stream = stream_event_lines(spark, folder)
    (folder / "events-2.jsonl").write_text(
        event_line("AgentConnectedEvent", 9, agent_id="a", remote_address=f"{A}:1")
    )
    job.catch_up(stream)
    # The last line is deliberately truncated.
    (folder / "events-1.jsonl").write_text(
        event_line("AgentDisconnectedEvent", 5, agent_id="a") + '\n\n{"type":'
    )
    assert rows_of(job.catch_up(stream)) == [("a", 1, 1, at(9), True, wide(A))]
    assert rows_of(warehouse.read("agents_quarantine"), "file_name", "line_no") == [
        ("events-1.jsonl", 3)
    ]


def test_handle_state_upsert_is_order_independent_and_idempotent(
    spark, warehouse, rough_campaign
):
    archive = Archive(spark, rough_campaign)
    captures_df = archive.table("captures")
    later_df = captures_df.filter(F.col("file_path").startswith("two"))
    new_file_counts = [
        HandleState(warehouse, "state").apply(df, archive.directives())
        for df in (later_df, captures_df, later_df)
    ]
    assert new_file_counts == [3, 6, 0]
    state_df = with_hex_addresses(HandleState(warehouse, "state").read())
    assert_same_rows(
        state_df.toArrow(), run_reference_query("upsert_fdh_state", rough_campaign)
    )


def test_dump_merge_keeps_latest_origins_and_is_idempotent(
    spark, warehouse, rough_campaign
):
    archive = Archive(spark, rough_campaign)
    lines_df = archive.table("rib_lines")
    for batch_df in (
        lines_df.filter(F.col("dump_date") <= date(2025, 3, 5)),
        lines_df,
        lines_df,
    ):
        origins = CurrentOrigins(warehouse, "origins")
        origins.apply(batch_df)
    assert sorted(rows_of(origins.table.read())) == sorted(
        rows_of(archive.latest_origins(), "cidr", "asn")
    )
    assert_same_rows(
        origins.read_changes().toArrow(),
        run_reference_query("origin_changes", rough_campaign),
    )


def test_large_batch_is_sorted_in_small_partitions(
    spark, warehouse, twenty_rows_a_task
):
    directives_df = table(
        spark, "directives", [directive(n, agent=str(n)) for n in range(400)]
    )
    job = SwitchCounts(warehouse, "switches", directives_df)
    job.apply(
        table(
            spark,
            "captures",
            [capture(n, 0, far=A, interval_start=at(0)) for n in range(400)],
        ),
        0,
    )
    rows_per_file_df = (
        job.ledger.read()
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(row_count for _, row_count in rows_of(rows_per_file_df)) <= 25
    assert rows_of(job.read(), "switches", "current_far_addr") == [(0, wide(A))] * 400
