"""Observations and the replies, links and forwarding decisions derived from them.

An observation is the result of one directive at one point in time. Functions that take `observations` require `pd_id`,
`capture_time` and both reply addresses, and accept either a loaded table or timestamped capture rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.addresses import is_usable, usable, widen
from fwdlake.functions.times import add_seconds
from fwdlake.operators.skew import lookup_join
from fwdlake.schemas import HANDLE_KEY

CAPTURE_FORMAT = "2a"

# Ages and transit times are stored in one byte and saturate at this value, so the actual duration may be longer.
SATURATED_S = 255

LINK_KEY = ("near_addr", "far_addr")

# Directive columns required to build a forwarding decision.
DIRECTIVE_LOOKUP_COLUMNS = ("agent_id", "ip_version", "destination_addr", "near_ttl")


def with_capture_time(captures: DataFrame) -> DataFrame:
    """Add the absolute `capture_time`. For late-arriving rows, it falls after the end of the file's interval."""
    return captures.withColumn(
        "capture_time", add_seconds("interval_start", F.col("capture_second"))
    )


def to_observation_table(captures: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert timestamped capture rows to the observation schema, with absolute times and 16-byte addresses.

    Send times are null because this capture format does not record them.
    """

    def build_time_columns(side: str) -> tuple[Column, Column]:
        delay = F.col("fie_transit_s").cast("int") + F.col(f"{side}_reply_age_s")
        received_time = F.when(
            F.length(f"{side}_reply_addr") > 0, add_seconds("capture_time", -delay)
        )
        return F.lit(None).cast("timestamp").alias(
            f"{side}_probe_sent_time"
        ), received_time.alias(f"{side}_reply_recv_time")

    return captures.select(
        *keep,
        F.lit(CAPTURE_FORMAT).alias("source_format"),
        "pd_id",
        "capture_time",
        "fie_transit_s",
        widen("near_reply_addr").alias("near_reply_addr"),
        widen("far_reply_addr").alias("far_reply_addr"),
        *build_time_columns("near"),
        *build_time_columns("far"),
    )


def to_merged(captures: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert capture rows to the merged schema, with times in Unix seconds and addresses unchanged."""
    capture_time = F.unix_seconds("interval_start") + F.col("capture_second")
    build_time = capture_time - F.col("fie_transit_s")
    return captures.select(
        *keep,
        "pd_id",
        capture_time.alias("capture_time"),
        build_time.alias("fie_build_time"),
        (build_time - F.col("near_reply_age_s")).alias("near_reply_time"),
        (build_time - F.col("far_reply_age_s")).alias("far_reply_time"),
        "near_reply_addr",
        "far_reply_addr",
    )


def with_replies(observations: DataFrame) -> DataFrame:
    """Add the replying routers' addresses as `near_addr` and `far_addr`, null if missing or unusable."""
    return observations.withColumns(
        {"near_addr": usable("near_reply_addr"), "far_addr": usable("far_reply_addr")}
    )


def filter_fully_answered(observations: DataFrame) -> DataFrame:
    """Keep observations with a usable reply on both sides, adding `near_addr` and `far_addr`."""
    return with_replies(
        observations.filter(is_usable("near_reply_addr") & is_usable("far_reply_addr"))
    )


def filter_link_observations(observations: DataFrame) -> DataFrame:
    """Keep observations that show a link: two distinct routers one hop apart."""
    return filter_fully_answered(observations).filter(
        F.col("near_addr") != F.col("far_addr")
    )


def join_directives(
    df: DataFrame,
    directives: DataFrame,
    columns: Sequence[str],
    how: str = "inner",
    drop_copies: bool = False,
) -> DataFrame:
    """Join directive columns on `pd_id`, deduplicating the lookup table so repeated rows cause no fan-out."""
    lookup_df = directives.select("pd_id", *columns).distinct()
    return lookup_join(
        df,
        lookup_df,
        ["pd_id"],
        how,
        table_rows=directives.count(),
        drop_copies=drop_copies,
    )


def project_decisions(joined_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project forwarding decisions from observations that already have `DIRECTIVE_LOOKUP_COLUMNS`."""
    answered_df = with_replies(joined_df.filter(is_usable("near_reply_addr")))
    return answered_df.select(
        *keep, *HANDLE_KEY, "capture_time", "pd_id", "near_ttl", "far_addr"
    )


def to_decisions(
    observations: DataFrame, directives: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one forwarding decision per observation with a near reply, including the handle's next hop if known."""
    answered_df = observations.filter(is_usable("near_reply_addr"))
    return project_decisions(
        join_directives(answered_df, directives, DIRECTIVE_LOOKUP_COLUMNS), keep
    )
