"""Tests that probe-based alias resolution matches a brute-force check of all address pairs. All probes are synthetic."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from fwdlake.plans.topology import queries as topology
from tests import brute_force
from tests.builders import rows_of, wide, write_archive


def host_address(host: int) -> bytes:
    return wide(f"10.0.{host // 256}.{host % 256}")


def resolve_aliases(spark, archive_dir, readings) -> set[tuple]:
    """Run alias resolution on (batch, host, IP ID) readings given in send order."""
    probes = [
        {
            "probe_id": probe_id,
            "batch_id": batch_id,
            "target_addr": host_address(host),
            "ip_id": ip_id % 65_536,
        }
        for probe_id, (batch_id, host, ip_id) in enumerate(readings)
    ]
    return set(
        rows_of(
            topology.probed_router_aliases(
                spark, write_archive(archive_dir, alias_probes=probes)
            )
        )
    )


def passes_monotonic_bounds_test(readings: list[tuple]) -> bool:
    """Apply the monotonic bounds test to two hosts' (probe, host, IP ID) readings from one batch."""
    alternations = 0
    for (_, host, ip_id), (_, next_host, next_ip_id) in pairwise(sorted(readings)):
        if (next_ip_id - ip_id) % 65_536 > 5000:
            return False
        alternations += host != next_host
    return alternations >= 6


def test_aliases_in_dense_batch_match_brute_force(spark, tmp_path, either_size):
    rng = Random(0)
    counters = [(rng.randrange(65_536), rng.uniform(0.01, 0.8)) for _ in range(700)]
    hosts = list(enumerate(rng.choices(counters, k=1500)))
    lost_probes = {host + 1500 * rng.randrange(16) for host, _ in hosts}
    readings = [
        (1, host, int(start + rate * time))
        for time, (host, (start, rate)) in enumerate(hosts * 8)
        if time not in lost_probes
    ]
    series = defaultdict(list)
    for probe_id, (_, host, ip_id) in enumerate(readings):
        series[host_address(host).hex()].append((probe_id, host, ip_id))
    alias_pairs = [
        (addr_a, addr_b)
        for addr_a, addr_b in combinations(series, 2)
        if passes_monotonic_bounds_test(series[addr_a] + series[addr_b])
    ]
    assert len(alias_pairs) > 1000
    assert resolve_aliases(
        spark, tmp_path, readings
    ) == brute_force.connected_components([*alias_pairs, *zip(series, series)])


@pytest.mark.parametrize(
    "readings",
    [
        [
            (batch_id, i // 2, 64_000 + 1000 * i)
            for batch_id in range(6)
            for i in range(4)
        ],
        [(1, i // 16 % 2, 4000 * i) for i in range(7 * 16)],
    ],
    ids=["one turn in each batch", "a lap of the counter between turns"],
)
def test_aliases_are_resolved_without_interleaved_ip_ids(spark, tmp_path, readings):
    addr_a = host_address(0).hex()
    addr_b = host_address(1).hex()
    assert resolve_aliases(spark, tmp_path, readings) == {
        (addr_a, addr_a, 2),
        (addr_b, addr_a, 2),
    }
