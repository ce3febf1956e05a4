"""Streaming input sources."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Feed:
    """A stream of `arrivals`, such as file names, and a function that maps each micro-batch to its data rows."""

    arrivals: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]
