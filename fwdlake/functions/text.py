"""Strict string parsing helpers for hand-written and machine-generated input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fwdlake.functions.columns import as_column

UINT32_MAX = 2**32 - 1


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def has_content(text: Column | str) -> Column:
    """Check whether the string contains a non-whitespace character."""
    return as_column(text).rlike(r"(?U)\S")


def parse_uint32(text: Column | str) -> Column:
    """Parse ASCII digits as an unsigned 32-bit integer. Return null for invalid or out-of-range input."""
    text = as_column(text)
    number = text.try_cast("bigint")
    return F.when(text.rlike(r"\A[0-9]+\z") & (number <= UINT32_MAX), number)


def last_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)
