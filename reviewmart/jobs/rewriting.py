"""Copy-on-write updates by key for large tables, at a cost that scales with the size of the change.

The lookup scans only the table's key columns. Spark broadcasts a small change set, so only the
files that contain a matching key are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.merge import semi_join, unmatched
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import FILE_PATH_COLUMN, Load


@dataclass(frozen=True)
class KeyMatches:
    """The ``keys`` matched in a table, each with its row ``count``, and the files containing them."""

    keys: DataFrame
    files: list[str]


def find_matches(
    load: Load,
    table: Table,
    wanted: DataFrame,
    keys: Sequence[str],
    months: Collection[str] | None = None,
) -> KeyMatches:
    """Look up the keys of ``wanted`` in the table, optionally scanning only the given months."""
    target = load.read_located(table, months).select(*keys, FILE_PATH_COLUMN)
    matches = load.save(
        semi_join(target, wanted, keys).groupBy(*keys, FILE_PATH_COLUMN).count(),
        files=F.collect_set(FILE_PATH_COLUMN),
    )
    return KeyMatches(
        matches.rows.groupBy(*keys).agg(F.sum("count").alias("count")),
        matches.totals["files"],
    )


def replace_rows_by_key(
    load: Load,
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    months: Collection[str] | None = None,
) -> None:
    """Replace the rows whose keys appear in ``source`` with the result of ``transform`` on them."""

    def rewrite(target: DataFrame) -> DataFrame:
        return unmatched(target, source, keys).union(
            transform(semi_join(target, source, keys)).select(*table.columns)
        )

    files = (
        find_matches(load, table, source, keys, months).files if load.has(table) else []
    )
    load.rewrite_files(table, files, rewrite)
