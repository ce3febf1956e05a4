"""Compare two dumps of the same observations: one read from storage and one fetched over HTTP."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions import strict_json as J
from fwdlake.functions.columns import bind_once
from fwdlake.functions.times import HOUR, add_seconds, format_utc_seconds, parse_rfc3339
from fwdlake.operators.skew import lookup_join

SIDES = ("stored", "http")


def _normalize_time(value: Column, offset_s: Column) -> Column:
    """Subtract `offset_s` from a UTC timestamp and truncate it to seconds. Return other values unchanged."""
    timestamp = bind_once(
        J.as_string(value), lambda text: F.when(text.endswith("Z"), parse_rfc3339(text))
    )
    return F.coalesce(
        format_utc_seconds(add_seconds(timestamp, -offset_s)).cast("variant"), value
    )


def normalized_record(http_offset_s: int = 2 * HOUR) -> Column:
    """Canonicalize a dump line, removing known differences between sources. Return null if it is not a JSON object."""
    offset_s = F.when(F.col("side") == "http", http_offset_s).otherwise(0)

    def normalize_probe_field(key: Column, value: Column) -> Column:
        return F.when(
            key.isin("sent_timestamp", "received_timestamp"),
            _normalize_time(value, offset_s),
        ).otherwise(value)

    def normalize_field(key: Column, value: Column) -> Column:
        probe = F.to_variant_object(
            F.transform_values(J.as_members(value), normalize_probe_field)
        )
        return (
            F.when(key == "production_timestamp", _normalize_time(value, F.lit(0)))
            .when(key.isin("near_info", "far_info"), F.coalesce(probe, value))
            .otherwise(value)
        )

    compared_fields = F.map_filter(
        J.parse_members("line"), lambda key, _: key != "source_address"
    )
    return J.canonical_text(
        F.to_variant_object(F.transform_values(compared_fields, normalize_field))
    )


def compare(dump_lines: DataFrame, http_offset_s: int = 2 * HOUR) -> DataFrame:
    """Report the line number and type of each dump's first discrepancy, along with its count of matching lines."""
    record = F.struct(F.sha2(normalized_record(http_offset_s), 256).alias("digest"))
    stored, http = F.col("stored"), F.col("http")
    problem = (
        F.when(stored.isNull(), "stored_ended")
        .when(http.isNull(), "http_ended")
        .when(stored["digest"].isNull() | http["digest"].isNull(), "invalid_json")
        .when(stored["digest"] != http["digest"], "mismatch")
    )
    problem_line = F.when(F.col("problem").isNotNull(), F.col("line_no"))
    return (
        _align_sides(dump_lines, record)
        .withColumn("problem", problem)
        .groupBy("dump_name")
        .agg(
            F.coalesce(F.min_by("problem", problem_line), F.lit("match")).alias(
                "status"
            ),
            F.min(problem_line).alias("first_problem_line"),
            F.count_if(F.col("problem").isNull()).alias("equal_lines"),
            F.count("problem").alias("problem_lines"),
        )
    )


def first_mismatches(
    dump_lines: DataFrame, comparison_results: DataFrame, http_offset_s: int = 2 * HOUR
) -> DataFrame:
    """Return both normalized records for each dump whose first discrepancy is a mismatch."""
    mismatch_keys = comparison_results.filter(F.col("status") == "mismatch").select(
        "dump_name", F.col("first_problem_line").alias("line_no")
    )
    return _align_sides(
        lookup_join(dump_lines, mismatch_keys, mismatch_keys.columns, "left_semi"),
        normalized_record(http_offset_s),
    )


def _align_sides(dump_lines: DataFrame, record: Column) -> DataFrame:
    return (
        J.allow_duplicate_keys(dump_lines)
        .filter(F.col("side").isin(*SIDES))
        .select("dump_name", "line_no", "side", record.alias("record"))
        .groupBy("dump_name", "line_no")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col("record"))).alias(side)
                for side in SIDES
            )
        )
    )
