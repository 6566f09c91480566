"""Helpers for splitting rows into accepted and rejected sets without losing any.

A *validated* DataFrame has two extra columns. ``reason`` is null for accepted rows. ``record``
holds the original contents of a rejected row, so that it can be repaired and reprocessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RejectedRowsError(ValueError):
    """Raised when a strict load encounters a rejected row."""


def get_first_error(**conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def row_to_json(df: DataFrame) -> Column:
    """Serialize the current columns of each row to a JSON string."""
    return F.to_json(F.struct(*df.columns))


def flag_rejects(
    df: DataFrame, reason: Column, record: Column | None = None
) -> DataFrame:
    """Flag rows with a non-null ``reason`` as rejected. ``record`` defaults to the row as JSON."""
    record = row_to_json(df) if record is None else record
    return df.withColumn("reason", reason).withColumn(
        "record", F.when(F.isnotnull("reason"), record)
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL").drop("reason", "record")


def get_rejected_rows(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected rows in the quarantine table schema, plus any ``extra_columns``."""
    has_delivered_at = "delivered_at" in validated.columns
    delivered_at = (
        F.col("delivered_at") if has_delivered_at else F.lit(None).cast("timestamp")
    )
    return validated.filter("reason IS NOT NULL").select(
        "reason", delivered_at.alias("delivered_at"), "record", *extra_columns
    )


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise :class:`RejectedRowsError` with one example if any rows were rejected."""
    example = rejects.first()
    if example is not None:
        raise RejectedRowsError(f"{example.reason}: {example.record}")
