"""Functions for CIDR prefixes, represented as `struct<ipv4 boolean, bits int, high bigint, low bigint>`.

`high` and `low` are the upper and lower halves of the 16-byte network address. `bits` is the prefix length within
those 16 bytes, e.g. 104 for 10.0.0.0/8. This reduces containment to equality, so Spark can use an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fwdlake.functions.addresses import format_ip, is_ipv4, parse_ip
from fwdlake.functions.columns import as_column, bind_once

_MAPPED_BITS = 96


def _prefix_struct(ipv4: Column, bits: Column, high: Column, low: Column) -> Column:
    return F.struct(
        ipv4.alias("ipv4"), bits.alias("bits"), high.alias("high"), low.alias("low")
    )


def _extract_int64(address: Column | str, first_byte: int) -> Column:
    return F.conv(F.hex(F.substring(address, first_byte, 8)), 16, -10).cast("bigint")


def _keep_leading_bits(value: Column, bits: Column) -> Column:
    mask = F.call_function("shiftleft", F.lit(-1).cast("bigint"), 64 - bits)
    return (
        F.when(bits <= 0, 0).when(bits >= 64, value).otherwise(value.bitwiseAND(mask))
    )


def host_prefix(address: Column | str) -> Column:
    """Return the prefix that contains only this address."""
    return _prefix_struct(
        is_ipv4(address),
        F.lit(128),
        _extract_int64(address, 1),
        _extract_int64(address, 9),
    )


def truncate_prefix(prefix: Column | str, bits: Column) -> Column:
    """Return the supernet of length `bits` in the same address family."""
    prefix = as_column(prefix)
    return _prefix_struct(
        prefix["ipv4"],
        bits,
        _keep_leading_bits(prefix["high"], bits),
        _keep_leading_bits(prefix["low"], bits - 64),
    )


def prefix_length(prefix: Column | str) -> Column:
    """Return the prefix length as written in CIDR notation."""
    prefix = as_column(prefix)
    return prefix["bits"] - F.when(prefix["ipv4"], _MAPPED_BITS).otherwise(0)


def contains(outer: Column | str, inner: Column | str) -> Column:
    """Check whether `outer` contains `inner`. Address families must match, so ::/0 contains no IPv4 address."""
    outer, inner = as_column(outer), as_column(inner)
    return (inner["bits"] >= outer["bits"]) & (
        truncate_prefix(inner, outer["bits"]) == outer
    )


def parse_cidr(text: Column | str) -> Column:
    """Parse `address/length` into a prefix with host bits cleared. Return null for invalid input."""

    def parse(cidr_str: Column) -> Column:
        ipv4 = ~cidr_str.contains(":")
        length = F.regexp_extract(cidr_str, r"\A[^/]+/(0|[1-9]\d{0,2})\z", 1).try_cast(
            "int"
        )
        bits = length + F.when(ipv4, _MAPPED_BITS).otherwise(0)
        return bind_once(
            parse_ip(F.substring_index(cidr_str, "/", 1)),
            lambda address: F.when(
                address.isNotNull(),
                _prefix_struct(
                    ipv4, bits, _extract_int64(address, 1), _extract_int64(address, 9)
                ),
            ),
        )

    return bind_once(
        bind_once(as_column(text), parse),
        lambda raw: F.when(raw["bits"] <= 128, truncate_prefix(raw, raw["bits"])),
    )


def format_cidr(prefix: Column | str) -> Column:
    """Format a prefix in canonical CIDR notation."""

    def format_prefix(value: Column) -> Column:
        address = F.unhex(
            F.concat(
                *(F.lpad(F.hex(value[field]), 16, "0") for field in ("high", "low"))
            )
        )
        mapped_prefix = F.when(is_ipv4(address) & ~value["ipv4"], "::ffff:").otherwise(
            ""
        )
        return F.concat(
            mapped_prefix,
            format_ip(address),
            F.lit("/"),
            prefix_length(value).cast("string"),
        )

    return bind_once(as_column(prefix), format_prefix)


def canonical_cidr(text: Column | str) -> Column:
    """Normalize a CIDR string to canonical form with host bits cleared. Return null for invalid input."""
    return format_cidr(parse_cidr(text))
