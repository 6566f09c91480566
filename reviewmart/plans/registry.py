"""Discover named queries and the reference SQL that computes their results independently of Spark."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

TOPICS = (
    "feeds",
    "star",
    "checks",
    "reports",
    "history",
    "catalogue",
    "audience",
    "live",
    "estimates",
    "storage",
    "relations",
    "values",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each topic's ``queries`` module, keyed by name."""
    modules = (import_module(f"{__package__}.{topic}.queries") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, both queries and shared dependencies, keyed by name."""
    return {path.stem: path for path in _PLANS_DIR.glob("*/*.sql")}


def load_sql_with_dependencies(name: str) -> dict[str, str]:
    """Load a SQL file and its transitive ``-- uses:`` dependencies, with dependencies first."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dependencies |= load_sql_with_dependencies(dependency)
    return dependencies | {name: sql}


def build_expected_sql(name: str) -> str:
    """Build a DuckDB statement for a query's expected result, over views named after the input tables."""
    ctes = ",\n".join(
        f'"{cte_name}" AS (\n{sql})'
        for cte_name, sql in load_sql_with_dependencies(name).items()
    )
    return f'WITH {ctes}\nSELECT * FROM "{name}"'
