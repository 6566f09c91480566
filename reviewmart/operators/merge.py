"""MERGE operations implemented with joins. Each function returns a DataFrame for the caller to write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.skew import lookup_join

_UPDATE_COLUMN = "_update"


def unmatched(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df`` (anti join). Handles key skew on either side."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti").select(
        *df.columns
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``other_df``. Handles key skew on either side."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi").select(
        *df.columns
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Existing columns are unchanged, even where null."""
    missing_cols = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_cols)


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the source rows whose keys are not in the target. Existing rows are unchanged."""
    return target.unionByName(unmatched(source, target, keys))


def update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Overwrite ``update_cols`` in matching target rows with the source values.

    Source keys must be unique. Target keys may have duplicates: each row is updated and kept.
    """
    source_values = F.col(_UPDATE_COLUMN)
    assignments = {
        name: F.nvl2(source_values, source_values[name], name) for name in update_cols
    }
    return (
        _with_updates(target, source, keys, update_cols)
        .withColumns(assignments)
        .select(*target.columns)
    )


def update_if_newer(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    version_col: str,
) -> DataFrame:
    """Like :func:`update`, but only where the source has a greater ``version_col``.

    ``version_col`` must be one of ``update_cols``. The added ``outcome`` column is ``updated``,
    ``protected`` (matched, but the source is not newer) or ``untouched`` (no match).
    """
    source_values = F.col(_UPDATE_COLUMN)
    is_stale = F.col(version_col) < source_values[version_col]
    assignments = {
        name: F.when(is_stale, source_values[name]).otherwise(F.col(name))
        for name in update_cols
    }
    assignments["outcome"] = (
        F.when(is_stale, "updated")
        .when(source_values.isNull(), "untouched")
        .otherwise("protected")
    )
    return (
        _with_updates(target, source, keys, update_cols)
        .withColumns(assignments)
        .select(*target.columns, "outcome")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Apply :func:`update` to matching rows and insert source rows with new keys.

    Uses a left join and an anti join because Spark cannot split skewed partitions in a full outer join.
    """
    inserts = source.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return update(target, source, keys, update_cols).unionByName(
        inserts.select(*target.columns)
    )


def _with_updates(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    return lookup_join(
        target, source.select(*keys, F.struct(*update_cols).alias(_UPDATE_COLUMN)), keys
    )
