"""Staging: overwrite the typed staging tables and quarantine rows that fail validation.

With ``strict``, any rejected row raises an error and the existing tables are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from reviewmart import model
from reviewmart.operators import staging
from reviewmart.operators.screening import raise_on_rejects
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Load

STANDARDIZED_VIEW = "standardized_products"


def stage_reviews(load: Load, feed: DataFrame, strict: bool = False) -> None:
    """Validate the review feed and overwrite the staged reviews."""
    validated = staging.validate_reviews(feed)
    _replace(load, validated, model.STAGED_REVIEWS, model.REJECTED_REVIEWS, strict)


def stage_products(load: Load, cleaned: DataFrame, strict: bool = False) -> None:
    """Validate an already cleaned product feed and overwrite the staged products."""
    validated = staging.validate_products(cleaned)
    _replace(load, validated, model.STAGED_PRODUCTS, model.REJECTED_PRODUCTS, strict)


def publish_standardized(staged: DataFrame, as_of: Column) -> DataFrame:
    """Create or replace the temp view of standardized products and return it as a DataFrame."""
    staging.standardize_products(staged, as_of).createOrReplaceTempView(
        STANDARDIZED_VIEW
    )
    return staged.sparkSession.table(STANDARDIZED_VIEW)


def _replace(
    load: Load, validated: DataFrame, table: Table, quarantine: Table, strict: bool
) -> None:
    load.create(table, quarantine)
    load.append_screened(table, quarantine, validated)
    if strict:
        raise_on_rejects(load.read(quarantine))
