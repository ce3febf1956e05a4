"""IP address functions. Addresses are represented internally as 16 bytes, with IPv4 mapped to ::ffff:a.b.c.d."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField

from fwdlake.functions.columns import as_column, bind_once

MAPPED_PREFIX = bytes(10) + b"\xff\xff"
_UNSPECIFIED = (bytes(16), MAPPED_PREFIX + bytes(4))

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOTTED = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9a-fA-F]{1,4}"
_GROUPS = f"{_GROUP}(?::{_GROUP}){{0,6}}"
_IPV6 = rf"\A(?:{_GROUP}(?::{_GROUP}){{7}}|(?:{_GROUPS})?::(?:{_GROUPS})?)\z"


def widen(stored: Column | str) -> Column:
    """Normalize a stored address to 16 bytes. Return null unless it is 4 or 16 bytes long."""
    stored = as_column(stored)
    size = F.length(stored)
    return F.when(size == 4, F.concat(F.lit(MAPPED_PREFIX), stored)).when(
        size == 16, stored
    )


def is_usable(stored: Column | str) -> Column:
    """Check whether a stored reply is a valid router address: 4 or 16 bytes, and not :: or 0.0.0.0. Never null."""
    stored = as_column(stored)
    return (
        stored.isNotNull()
        & F.length(stored).isin(4, 16)
        & ~stored.isin(bytes(4), *_UNSPECIFIED)
    )


def usable(stored: Column | str) -> Column:
    """Normalize a stored reply address to 16 bytes. Return null unless it is a valid router address."""
    return F.when(is_usable(stored), widen(stored))


def is_ipv4(address: Column | str) -> Column:
    return F.substring(address, 1, len(MAPPED_PREFIX)) == F.lit(MAPPED_PREFIX)


def ip_version(address: Column | str) -> Column:
    """Return 4 for IPv4-mapped addresses, 6 for other addresses, and null for null input."""
    return (
        F.when(is_ipv4(address), 4)
        .when(as_column(address).isNotNull(), 6)
        .cast("smallint")
    )


def to_hex(address: Column | str) -> Column:
    return F.lower(F.hex(address))


def with_hex_addresses(df: DataFrame) -> DataFrame:
    """Convert all binary address columns, including arrays of addresses, to lowercase hex strings."""

    def format_field(field: StructField) -> Column | str:
        if isinstance(field.dataType, BinaryType):
            return to_hex(field.name).alias(field.name)
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, BinaryType
        ):
            return F.transform(field.name, to_hex).alias(field.name)
        return field.name

    return df.select(*map(format_field, df.schema))


def _dotted_to_hex(dotted: Column) -> Column:
    value = F.aggregate(
        F.split(dotted, r"\."),
        F.lit(0).cast("bigint"),
        lambda acc, octet: acc * 256 + octet.cast("int"),
    )
    return F.lpad(F.hex(value), 8, "0")


def _without_dotted_tail(text: Column) -> Column:
    """Rewrite a trailing a.b.c.d in an IPv6 string as two hex groups."""
    hex_suffix = F.overlay(
        _dotted_to_hex(F.substring_index(text, ":", -1)), F.lit(":"), 5, 0
    )
    return F.when(
        text.rlike(rf":{_DOTTED}\z"),
        F.concat(F.regexp_extract(text, r"\A(.*:)", 1), hex_suffix),
    ).otherwise(text)


def _groups_to_hex(text: Column) -> Column:
    def pad_groups(part: Column) -> Column:
        groups = F.array_remove(F.split(part, ":"), "")
        return F.array_join(
            F.transform(groups, lambda group: F.lpad(group, 4, "0")), ""
        )

    def expand_zeros(parts: Column) -> Column:
        zero_count = 32 - F.length(F.array_join(parts, ""))
        expanded = F.concat(parts[0], F.repeat(F.lit("0"), zero_count), F.get(parts, 1))
        return F.when(F.size(parts) == 1, parts[0]).when(zero_count > 0, expanded)

    return F.when(
        text.rlike(_IPV6),
        bind_once(F.transform(F.split(text, "::"), pad_groups), expand_zeros),
    )


def parse_ip(text: Column | str) -> Column:
    """Parse dotted-decimal IPv4 (no leading zeros) or IPv6 (no zone ID). Return null for any other input."""

    def parse_to_hex(ip_str: Column) -> Column:
        mapped_hex = F.concat(F.lit(MAPPED_PREFIX.hex()), _dotted_to_hex(ip_str))
        return F.when(ip_str.rlike(rf"\A{_DOTTED}\z"), mapped_hex).otherwise(
            bind_once(_without_dotted_tail(ip_str), _groups_to_hex)
        )

    return F.unhex(bind_once(as_column(text), parse_to_hex))


def parse_endpoint(text: Column | str) -> Column:
    """Parse the address from `ip`, `ip:port` or `[ip]:port`. Return null for hostnames and any other input."""

    def extract_host(endpoint: Column) -> Column:
        has_port = endpoint.rlike(r"\A(?:\[[^\]]*\]|[^:]*):\d{1,5}\z")
        is_valid_port = F.substring_index(endpoint, ":", -1).try_cast("int") <= 65535
        return F.when(~has_port, endpoint).when(
            is_valid_port, F.regexp_replace(endpoint, r"\A\[(.*)\]:\d+\z|:\d+\z", "$1")
        )

    return parse_ip(bind_once(as_column(text), extract_host))


def format_ip(address: Column | str) -> Column:
    """Format IPv4-mapped addresses as dotted decimal and all others according to RFC 5952."""

    def format_address(value: Column) -> Column:
        octets = [
            F.conv(F.hex(F.substring(value, pos, 1)), 16, 10) for pos in range(13, 17)
        ]
        groups = F.regexp_replace(
            F.regexp_replace(to_hex(value), "(.{4})", ":$1"), ":0{1,3}", ":"
        )
        # Compress the leftmost longest run of two or more zero groups, i.e. the first not followed by a longer run.
        compressed = F.regexp_replace(
            F.concat(groups, F.lit(":")), r"\A(.*?)((?::0){2,}+)(?!.*\2:0):", "$1::"
        )
        return F.when(is_ipv4(value), F.concat_ws(".", *octets)).otherwise(
            F.regexp_replace(compressed, r"\A:(?!:)|(?<!:):\z", "")
        )

    return bind_once(as_column(address), format_address)
