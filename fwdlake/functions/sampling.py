"""Deterministic sampling of directives. A given seed selects the same IDs across files, tables and engines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fwdlake.errors import InvalidInputError
from fwdlake.functions.columns import as_column

NUM_BUCKETS = 1_000_000

# Standard percentages and seed for nested samples.
NESTED_PERCENTS = (1, 5, 25, 50, 100)
NESTED_SEED = 42


def sample_bucket(directive_id: Column | str, seed: int) -> Column:
    """Hash a directive ID to a bucket from 0 to 999,999."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(directive_id).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS


def bucket_limit(percent: float) -> int:
    """Return the exclusive upper bound on sampled buckets. Smaller samples are subsets of larger ones."""
    if not 0 < percent <= 100:
        raise InvalidInputError(
            f"the sample percentage must lie in (0, 100], not {percent}"
        )
    return int(Decimal(str(percent)) * NUM_BUCKETS / 100)


def in_sample(directive_id: Column | str, percent: float, seed: int) -> Column:
    limit = bucket_limit(percent)
    return (
        F.lit(True)
        if limit == NUM_BUCKETS
        else sample_bucket(directive_id, seed) < limit
    )
