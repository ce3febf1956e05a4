"""Tests that query plans prune their scans, minimize shuffles and execute entirely in the JVM."""

import re

import pytest
from pyspark.sql import functions as F

from fwdlake.analysis import sequences
from fwdlake.locations import Location
from fwdlake.model import legacy
from fwdlake.model.events import (
    get_connection_events,
    parse_inserted_directives,
    with_source_address,
)
from fwdlake.model.selection import DirectiveChoice, Selection
from fwdlake.sinks.outputs import OutputSpec, publish_outputs, with_output_no
from fwdlake.sources.archive import Archive
from fwdlake.streaming.ingest import DecisionIngest
from fwdlake.streaming.replay import split_into_batches
from tests.builders import at, capture, directive, rows_of, table
from tests.support import sample_archive_path


@pytest.fixture
def archive(spark):
    return Archive(spark, sample_archive_path("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_decisions_prune_capture_columns_and_use_broadcast_join(archive, plan_of):
    plan = plan_of(archive.decisions())
    read_schema = re.search(r"ReadSchema: struct<(interval_start.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "interval_start",
        "pd_id",
        "capture_second",
        "near_reply_addr",
        "far_reply_addr",
    ]
    assert "IsNotNull(near_reply_addr)" in plan
    assert "BroadcastHashJoin" in extract_operators(plan)


def test_large_directive_table_is_not_broadcast(archive, plan_of, as_if_huge):
    plan = plan_of(archive.decisions())
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    assert "SortMergeJoin" in extract_operators(plan)
    assert set(re.findall(r"(\w+)#", " ".join(broadcast_inputs))) == {
        "_key_hash",
        "_tasks",
    }


def test_id_and_file_filters_are_pushed_down(archive, plan_of):
    source = archive.capture_source()
    selection = Selection(DirectiveChoice(ids=[3, 7]), end=at(7200))
    plan = plan_of(
        selection.matching(source, selection.files_of(source).select("file_path"))
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert "In(pd_id, [3,7])" in pushed_filters
    assert "In(file_path" in pushed_filters


def test_file_filter_is_pushed_down_for_thousands_of_files(spark, archive, plan_of):
    files_df = spark.range(2000).select(
        F.format_string("run/fies2a-%d.parquet", "id").alias("file_path")
    )
    assert (
        "In(file_path"
        in re.search(
            r"PushedFilters: (.*)", plan_of(archive.capture_source().rows_of(files_df))
        )[1]
    )


def test_legacy_export_uses_one_scan_and_one_shuffle_without_range_partitioning(
    archive, plan_of
):
    captures_df = archive.table("legacy_captures")
    plan = plan_of(
        legacy.assign_sequence_numbers(
            captures_df, legacy.count_capture_slices(captures_df)
        )
    )
    assert (
        plan.count("legacy_captures.parquet"),
        plan.count("REPARTITION_BY_NUM"),
    ) == (1, 1)
    assert "rangepartitioning" not in plan


def test_outputs_at_arbitrary_paths_are_read_back_in_one_scan(
    spark, tmp_path, plan_of, either_size
):
    paths = [
        f"{tmp_path}/{name}"
        for name in (
            "a/out",
            "b/out",
            "with space+%20",
            "é[1]*",
            "c//d/../e",
            *range(14),
        )
    ]
    paths.append(f"file://{tmp_path}/by_uri")
    outputs = {
        label: OutputSpec(Location(spark, path), 10) for label, path in enumerate(paths)
    }
    df = spark.range(200).select((F.col("id") % 20).cast("int").alias("label"), "id")
    written_df = publish_outputs(with_output_no(df, "label", outputs), "label", outputs)
    assert (
        len(re.findall(r"^\(\d+\) Scan parquet", plan_of(written_df), re.MULTILINE))
        == 1
    )
    assert (written_df.dtypes, sorted(rows_of(written_df))) == (
        df.dtypes,
        sorted(rows_of(df)),
    )


def test_replay_batch_filter_is_pushed_down(archive, plan_of):
    batches = split_into_batches(archive.table("captures"), "interval_start")
    assert len(batches) > 1
    assert "GreaterThanOrEqual(interval_start" in plan_of(batches[1])


def test_switches_on_stored_table_use_one_shuffle_and_one_sort(
    archive, warehouse, plan_of
):
    warehouse.create("decisions", archive.decisions())
    operators = extract_operators(
        plan_of(sequences.switches(warehouse.read("decisions")))
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


@pytest.mark.parametrize("work", ["sequences", "as-of join"])
def test_shuffle_join_with_directives_is_not_recomputed(
    spark, archive, as_if_huge, work
):
    udf_calls = spark.sparkContext.accumulator(0)

    def count_calls(agent_id):
        udf_calls.add(1)
        return agent_id

    decisions_df = archive.decisions().withColumn(
        "agent_id", F.udf(count_calls, "string")("agent_id")
    )
    connections_df = get_connection_events(archive.table("event_lines"))
    (
        sequences.switches(decisions_df)
        if work == "sequences"
        else with_source_address(decisions_df, connections_df)
    ).toArrow()
    assert 0 < udf_calls.value <= archive.decisions().count()


def test_event_lines_are_parsed_once_without_python_udfs(archive, plan_of):
    plan = plan_of(
        parse_inserted_directives(archive.table("event_lines")).filter("near_ttl > 3")
    )
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_ingested_batch_is_evaluated_once_for_both_tables(spark, warehouse, as_if_huge):
    udf_calls = spark.sparkContext.accumulator(0)

    def count_calls(file_path):
        udf_calls.add(1)
        return file_path

    rows = [
        capture(1 + n % 2, n % 60, file_path="f", row_pos=n, interval_start=at(0))
        for n in range(120)
    ]
    job = DecisionIngest(
        warehouse, "decisions", table(spark, "directives", [directive(1), directive(1)])
    )
    job.apply(
        table(spark, "captures", rows).withColumn(
            "file_path", F.udf(count_calls, "string")("file_path")
        ),
        0,
    )
    assert udf_calls.value == len(rows)
    assert sorted(rows_of(job.read(), "pd_id", "capture_time")) == [
        (1, at(n)) for n in range(0, 60, 2)
    ]
    assert sorted(rows_of(job.unmatched.read(), "pd_id", "capture_second")) == [
        (2, n) for n in range(1, 60, 2)
    ]
