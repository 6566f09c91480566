"""Shared DataFrame and Column helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def any_null(col_names: Iterable[str]) -> Column:
    """Return a condition that is true if any of the named columns is null."""
    return any_of(F.isnull(name) for name in col_names)


def labelled(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify each row's source in a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown for later filters on them.

    The optimizer pushes a filter below a projection by inlining the projected expressions, so each
    value is parsed at least twice. It cannot push a filter on a generator's output below the generator.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def symmetrize_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return each row both unchanged and with the two columns swapped, in a single pass over ``df``."""
    other_cols = [name for name in df.columns if name not in (left_col, right_col)]
    return df.select(
        F.stack(F.lit(2), left_col, right_col, right_col, left_col).alias(
            left_col, right_col
        ),
        *other_cols,
    )
