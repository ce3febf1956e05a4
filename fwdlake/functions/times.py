"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fwdlake.functions.columns import as_column, bind_once, floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC3339 = (
    rf"\A\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})\z"
)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(F.lit((dt - _EPOCH) // timedelta(microseconds=1)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_SECOND)
    )


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of the fixed-length period containing the timestamp."""
    return floor_div(F.unix_micros(timestamp), period_seconds * MICROS_PER_SECOND)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its fixed-length period, aligned to the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(period_seconds * MICROS_PER_SECOND))
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc_seconds(timestamp: Column | str) -> Column:
    """Format a timestamp as RFC 3339 in UTC, without fractional seconds."""
    wall_clock = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_seconds(timestamp)
    )
    return F.concat(
        F.replace(wall_clock.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def fraction_nanos(text: Column | str) -> Column:
    """Extract the fractional seconds of an RFC 3339 string as nanoseconds."""
    return F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 9, "0").cast("bigint")


def parse_rfc3339(text: Column | str) -> Column:
    """Parse an RFC 3339 string into a timestamp truncated to microseconds. Return null for invalid input."""

    def parse(ts_str: Column) -> Column:
        wall_clock = F.concat(F.substring(ts_str, 1, 19), F.lit("Z")).try_cast(
            "timestamp"
        )
        offset = (
            F.substring(ts_str, -5, 2).cast("int") * HOUR
            + F.substring(ts_str, -2, 2).cast("int") * MINUTE
        )
        signed_offset = (
            F.when(ts_str.endswith("Z"), 0)
            .when(F.substring(ts_str, -6, 1) == "+", offset)
            .otherwise(-offset)
        )
        micros = (
            F.unix_seconds(wall_clock) - signed_offset
        ) * MICROS_PER_SECOND + F.floor(fraction_nanos(ts_str) / 1000)
        return F.when(ts_str.rlike(_RFC3339), F.timestamp_micros(micros))

    return bind_once(as_column(text), parse)
