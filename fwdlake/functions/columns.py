"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` so that predicate pushdown cannot re-evaluate it in the scan. Use only as a top-level column."""
    return F.explode(F.array(value))


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer floor division, including for negative dividends."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Return 0 instead of null if there are no values to sum."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
