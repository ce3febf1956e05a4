"""Transformations for legacy captures, which store rows in arrival order and bit-pack five time deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.addresses import widen
from fwdlake.functions.sampling import bucket_limit, sample_bucket
from fwdlake.functions.times import add_seconds, parse_rfc3339
from fwdlake.model.events import with_source_address
from fwdlake.operators.ordered import (
    Ordering,
    number_rows,
    position_slice,
    count_slice_rows,
)
from fwdlake.operators.skew import lookup_join

# The 6-bit fields of `time_deltas`, least significant first. Each holds seconds before capture; 63 means unknown.
DELTA_FIELDS = ("production", "near_sent", "near_received", "far_sent", "far_received")
_DELTA_BITS = 6
_UNKNOWN_DELTA = 63

_FILE_NAME_PATTERN = r"\Afies-(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\.duckdb\z"

_CONTEXT_COLUMNS = (
    "sequence_number",
    "capture_time",
    "probing_directive_id",
    "agent_id",
    "ip_version",
    "protocol",
    "source_address",
    "destination_address",
)

SIDES = ("near", "far")
LEGACY_FORMAT = "1"


def unpack_delta(field: str) -> Column:
    """Extract one field of `time_deltas` in seconds, or null if it is unknown."""
    seconds = F.shiftright(
        "time_deltas", _DELTA_BITS * DELTA_FIELDS.index(field)
    ).bitwiseAND(2**_DELTA_BITS - 1)
    return F.nullif(seconds, F.lit(_UNKNOWN_DELTA)).cast("int")


def replied(side: str) -> Column:
    """Return whether this side's reply is non-empty, even if it is not a valid address. Never null."""
    return F.coalesce(F.length(f"{side}_reply_address"), F.lit(0)) > 0


def _with_slice(captures: DataFrame) -> DataFrame:
    return captures.withColumn("slice", position_slice("row_pos"))


def count_capture_slices(
    captures: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Count `slice_rows` per `file_name` and slice, and parse `base_time` from the file name where possible."""
    file_name = F.col("file_name")
    timestamp_str = F.when(
        file_name.rlike(_FILE_NAME_PATTERN),
        F.regexp_replace(file_name, _FILE_NAME_PATTERN, "$1-$2-$3T$4:$5:$6Z"),
    )
    slice_counts = count_slice_rows(
        _with_slice(captures), [*partition_by, "file_name", "slice"]
    )
    return slice_counts.withColumn("base_time", parse_rfc3339(timestamp_str))


def _capture_time() -> Column:
    return add_seconds("base_time", F.col("capture_second"))


def assign_sequence_numbers(
    captures: DataFrame, slices: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows in `slices` with `capture_time` and a consecutive `sequence_number` in storage order.

    `slices` comes from `count_capture_slices`. Numbering restarts for each `partition_by` group.
    """
    ordering = Ordering(tuple(partition_by), ("file_name", "slice"), ("row_pos",))
    return (
        number_rows(_with_slice(captures), ordering, "sequence_number", slices)
        .withColumn("capture_time", _capture_time())
        .drop("file_name", "row_pos", "slice", "base_time", "capture_second")
    )


def explode_nested_samples(
    captures: DataFrame, percents: Sequence[int], seed: int
) -> DataFrame:
    """Emit each row once per `sample_percent` whose sample includes the row's directive."""
    bucket = F.col("bucket")
    matching_percents = F.array(
        *(F.when(bucket < bucket_limit(percent), percent) for percent in percents)
    )
    return (
        captures.withColumn("bucket", sample_bucket("probing_directive_id", seed))
        .withColumn("sample_percent", F.explode(matching_percents))
        .filter(F.col("sample_percent").isNotNull())
        .drop("bucket")
    )


def to_lite(sequenced_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project to the five-column lite export schema, with 16-byte addresses and capture time in Unix seconds."""
    return sequenced_df.select(
        *keep,
        "sequence_number",
        "probing_directive_id",
        widen("near_reply_address").alias("near_reply_address"),
        widen("far_reply_address").alias("far_reply_address"),
        F.unix_seconds("capture_time").alias("capture_timestamp"),
    )


def to_decisions(lite_df: DataFrame, definitions: DataFrame) -> DataFrame:
    """Build legacy forwarding decisions. Unlike in the current format, all-zero addresses count as replies."""
    answered_df = lite_df.filter(F.col("near_reply_address").isNotNull())
    return lookup_join(answered_df, definitions, ["probing_directive_id"]).select(
        "sequence_number",
        "probing_directive_id",
        F.timestamp_seconds("capture_timestamp").alias("capture_timestamp"),
        F.col("near_reply_address").alias("near_address"),
        "destination_address",
        F.col("near_ttl").alias("ttl"),
        F.col("far_reply_address").alias("far_address"),
        "ip_version",
        "agent_id",
    )


def _unpack_timestamp(field: str) -> Column:
    return add_seconds("capture_time", -unpack_delta(field))


def to_observations(captures: DataFrame, slices: DataFrame) -> DataFrame:
    """Convert the rows in `slices` to the current observation schema, including the legacy send times.

    `slices` comes from `count_capture_slices`.
    """
    timestamped_df = lookup_join(
        _with_slice(captures), slices, ["file_name", "slice"]
    ).withColumn("capture_time", _capture_time())
    return timestamped_df.select(
        F.lit(LEGACY_FORMAT).alias("source_format"),
        F.col("probing_directive_id").alias("pd_id"),
        "capture_time",
        unpack_delta("production").cast("smallint").alias("fie_transit_s"),
        *(widen(f"{side}_reply_address").alias(f"{side}_reply_addr") for side in SIDES),
        *(
            F.when(replied(side), _unpack_timestamp(f"{side}_{field}")).alias(
                f"{side}_{name}"
            )
            for side in SIDES
            for field, name in (
                ("sent", "probe_sent_time"),
                ("received", "reply_recv_time"),
            )
        ),
    )


def _build_side_info(side: str, ttl: Column) -> Column:
    info = F.struct(
        ttl.cast("smallint").alias("probe_ttl"),
        widen(f"{side}_reply_address").alias("reply_address"),
        _unpack_timestamp(f"{side}_sent").alias("sent_timestamp"),
        _unpack_timestamp(f"{side}_received").alias("received_timestamp"),
    )
    return F.when(replied(side), info).alias(f"{side}_info")


def with_context(
    sequenced_df: DataFrame, definitions: DataFrame, connections: DataFrame
) -> DataFrame:
    """Enrich rows with their directive's columns and their agent's `source_address`, leaving time deltas packed.

    `reason` explains why a row could not be enriched and is null otherwise.
    """
    joined_df = lookup_join(sequenced_df, definitions, ["probing_directive_id"], "left")
    reason = F.when(F.col("insertions").isNull(), "no directive").when(
        F.col("status") != "connected", F.concat(F.lit("agent "), "status")
    )
    payload_columns = (
        "near_ttl",
        "near_reply_address",
        "far_reply_address",
        "time_deltas",
    )
    return with_source_address(joined_df, connections).select(
        *_CONTEXT_COLUMNS, *payload_columns, reason.alias("reason")
    )


def expand(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Expand `with_context` output into full observations with one struct per side, null if there was no reply."""
    return rows.select(
        *_CONTEXT_COLUMNS,
        _unpack_timestamp("production").alias("production_timestamp"),
        _build_side_info("near", F.col("near_ttl")),
        _build_side_info("far", F.pmod(F.col("near_ttl").cast("int") + 1, F.lit(256))),
        *keep,
    )


def flatten_sides(expanded_df: DataFrame) -> DataFrame:
    """Flatten the `near_info` and `far_info` structs into top-level columns such as `near_probe_ttl`."""
    flat_columns = [
        F.col(f"{side}_info.{name}").alias(f"{side}_{name}")
        for side in SIDES
        for name in expanded_df.schema[f"{side}_info"].dataType.names
    ]
    return expanded_df.select("*", *flat_columns).drop("near_info", "far_info")


def to_slim(rows: DataFrame) -> DataFrame:
    """Project `with_context` output to the slim schema, which keeps the reply addresses, destination and near TTL."""
    inferred_near_ttl = F.pmod(F.col("far_info.probe_ttl") - 1, F.lit(256)).cast(
        "smallint"
    )
    return expand(rows).select(
        "sequence_number",
        "probing_directive_id",
        "destination_address",
        F.col("near_info.reply_address").alias("near_reply_address"),
        F.col("far_info.reply_address").alias("far_reply_address"),
        F.coalesce("near_info.probe_ttl", inferred_near_ttl).alias("near_probe_ttl"),
        F.col("capture_time").alias("capture_timestamp"),
    )
