"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "captures",
    "directives",
    "decisions",
    "cover",
    "legacy",
    "events",
    "agents",
    "routes",
    "topology",
    "streams",
    "learning",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = (import_module(f"fwdlake.plans.{area}.queries") for area in AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
