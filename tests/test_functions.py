"""Tests for column functions, using Python's standard library as the reference."""

import hashlib
import ipaddress
from datetime import datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.functions import addresses, prefixes, sampling, strict_json, text, times
from tests.builders import packed, rows_of, wide


def apply(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"place": range(len(values)), "value": values}))
    return [
        result for _, result in sorted(rows_of(df, "place", column_fn(F.col("value"))))
    ]


def make_ipv6_with_zero_runs(count):
    """Generate IPv6 addresses with many runs of zero groups."""
    rng = Random(1)
    groups = ("0", "0", "0", "1", "a0", "f00", "ffff")
    return [
        ipaddress.IPv6Address(":".join(rng.choices(groups, k=8))) for _ in range(count)
    ]


def python_parse(written):
    try:
        return None if "%" in written else wide(str(ipaddress.ip_address(written)))
    except ValueError:
        return None


def test_parse_ip_accepts_only_valid_formats(spark):
    rng = Random(2)
    valid = [
        ip_str
        for address in make_ipv6_with_zero_runs(200)
        for ip_str in (str(address), address.exploded.upper())
    ]
    valid += [
        "1.2.3.4",
        "0.0.0.0",
        "255.255.255.255",
        "::",
        "::ffff:1.2.3.4",
        "1:2:3:4:5:6:7.8.9.10",
    ] * 20
    mutated = []
    for ip_str in valid * 3:
        pos = rng.randrange(len(ip_str) + 1)
        mutated.append(
            ip_str[:pos]
            + rng.choice(("", ":", ".", "0", "g"))
            + ip_str[pos + rng.randrange(2) :]
        )
    edge_cases = [
        "",
        "1.2.3.04",
        "1.2.3.256",
        "1.2.3.4\n",
        " ::1",
        "fe80::1%eth0",
        "1:2:3:4::5:6:7:8",
        "1:2:3:4:5:6:7::",
        "١.٢.٣.٤",
    ]
    inputs = valid + mutated + edge_cases
    assert apply(spark, addresses.parse_ip, [*inputs, None]) == [
        *map(python_parse, inputs),
        None,
    ]


def test_format_ip_returns_canonical_string(spark):
    values = [
        *make_ipv6_with_zero_runs(500),
        *map(
            ipaddress.IPv6Address, ("::", "::1", "1::", "::ffff:1.2.3.4", "1::ffff:1")
        ),
    ]
    expected = [str(address.ipv4_mapped or address) for address in values]
    assert apply(
        spark, addresses.format_ip, [*(address.packed for address in values), None]
    ) == [*expected, None]


def test_parse_endpoint_drops_the_port(spark):
    cases = {
        "1.2.3.4:80": "1.2.3.4",
        "1.2.3.4": "1.2.3.4",
        "[::1]:80": "::1",
        "1::80": "1::80",
    }
    cases |= dict.fromkeys(
        ("[::1]", "host:80", "1.2.3.4:", "1.2.3.4:65536", "1.2.3.4:x", "")
    )
    assert apply(spark, addresses.parse_endpoint, list(cases)) == list(
        map(wide, cases.values())
    )


def test_usable_returns_null_for_unspecified_and_malformed_addresses(spark):
    raw_addresses = [
        packed("1.2.3.4"),
        wide("1.2.3.4"),
        bytes(4),
        wide("0.0.0.0"),
        bytes(16),
        b"",
        b"12345",
        None,
    ]
    assert (
        apply(spark, addresses.usable, raw_addresses)
        == [wide("1.2.3.4")] * 2 + [None] * 6
    )
    assert (
        apply(spark, addresses.widen, raw_addresses)[2:]
        == [wide("0.0.0.0")] * 2 + [bytes(16)] + [None] * 3
    )


def test_canonical_cidr_clears_host_bits(spark):
    valid = [
        f"{address.exploded}/{length}"
        for length, address in enumerate(make_ipv6_with_zero_runs(129))
    ]
    valid += [f"255.254.253.251/{length}" for length in range(33)] + [
        f"ffff{':ffff' * 7}/{n}" for n in (1, 64, 65)
    ]
    invalid = [
        "",
        "1.2.3.4",
        "1.2.3.4/33",
        "1.2.3.4/08",
        "::/129",
        "::/-1",
        "x/8",
        "1.2.3.4/8/8",
        None,
    ]
    expected = [str(ipaddress.ip_network(cidr, strict=False)) for cidr in valid]
    assert apply(spark, prefixes.canonical_cidr, valid + invalid) == expected + [
        None
    ] * len(invalid)


def test_prefix_contains_only_addresses_of_same_family(spark):
    def contains_address(cidr):
        return prefixes.contains(
            prefixes.parse_cidr(cidr), prefixes.host_prefix(F.lit(wide("10.1.2.3")))
        )

    assert apply(
        spark, contains_address, ["0.0.0.0/0", "10.1.2.2/31", "10.1.2.0/31", "::/0"]
    ) == [True, True, False, False]


def test_parse_rfc3339_is_strict_and_truncates_to_microseconds(spark):
    valid = [
        "2025-03-09T02:30:00Z",
        "1969-12-31T23:59:59.9999999999Z",
        "2024-02-29T00:00:00.5-23:59",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-03-10T24:00:00Z",
        "2025-03-10 00:00:00Z",
        "2025-03-10T00:00:00",
        "",
        None,
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert apply(spark, times.parse_rfc3339, valid + invalid) == expected


def test_utc_timestamps_round_trip_across_dst_transitions(spark):
    inputs = [
        f"2025-{day}T{hour:02d}:30:00Z"
        for day in ("03-09", "11-02")
        for hour in range(9)
    ]
    assert (
        apply(
            spark,
            lambda value: times.format_utc_seconds(times.parse_rfc3339(value)),
            inputs,
        )
        == inputs
    )


def test_parse_uint32_accepts_only_ascii_digits(spark):
    cases = {"0": 0, "0" * 30 + "7": 7, "4294967295": 2**32 - 1}
    cases |= dict.fromkeys(
        ("4294967296", "9" * 30, "+1", "-0", "1.0", " 1", "1\n", "٣", "")
    )
    assert apply(spark, text.parse_uint32, list(cases)) == list(cases.values())


def test_parse_fields_requires_exactly_one_json_object(spark):
    valid = ['{"a":1}', ' {"a": [1, {"b": null}]} \r', "{}", '{"a":1,"a":2}']
    # Synthetic, deliberately malformed JSON lines.
    invalid = [
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "[{}]",
        "null",
        "3",
        "",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":1}]}',
        '{"z":"\\q"}',
    ]
    is_object = apply(
        spark,
        lambda line: strict_json.parse_fields(line, "a variant").isNotNull(),
        valid + invalid,
    )
    assert is_object == [True] * len(valid) + [False] * len(invalid)


def test_json_values_are_not_coerced(spark):
    def parse_as_each_type(line):
        def parse_field(data_type):
            return strict_json.parse_fields(line, f"a {data_type}")["a"]

        parsed_columns = (
            strict_json.as_integer(parse_field("variant")),
            parse_field("bigint"),
            parse_field("double"),
            strict_json.as_string(parse_field("variant")),
        )
        return F.array(*(column.cast("string") for column in parsed_columns))

    lines = [
        f'{{"a":{value}}}'
        for value in ("7", "7.0", '"7"', '"NaN"', '""', "true", "null")
    ]
    expected = [["7", "7", "7.0", None], [None, None, "7.0", None]]
    expected += [[None, None, None, string] for string in ("7", "NaN", "", None, None)]
    assert apply(spark, parse_as_each_type, lines) == expected


def test_sample_buckets_can_be_reproduced_outside_spark(spark):
    ids = [0, 1, 2**32 - 1]
    expected = [
        int(hashlib.md5(f"42:{pd_id}".encode()).hexdigest()[:8], 16) % 1_000_000
        for pd_id in ids
    ]
    assert (
        apply(spark, lambda value: sampling.sample_bucket(value, 42), ids) == expected
    )
    assert sampling.bucket_limit(0.07) == 700


@pytest.mark.parametrize("percent", [0, -1, 100.5, float("nan")])
def test_bucket_limit_rejects_out_of_range_percentage(percent):
    with pytest.raises(InvalidInputError):
        sampling.bucket_limit(percent)
