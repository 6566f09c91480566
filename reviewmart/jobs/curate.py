"""Curation steps that each build or update one star schema table within a load."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.dates import year_month
from reviewmart.jobs.rewriting import find_matches
from reviewmart.model import (
    DATES,
    FACT_GRAIN,
    FACTS,
    PRODUCTS,
    REJECTED_FACTS,
    WAREHOUSE_COUNTERPART,
)
from reviewmart.operators import facts, products, quality
from reviewmart.operators.merge import semi_join, unmatched, update, with_defaults
from reviewmart.operators.screening import get_rejected_rows
from reviewmart.sources.inputs import resolve_table_paths
from reviewmart.sources.scratch import ScratchTable
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Load, Warehouse


class MultipleCurrentVersionsError(ValueError):
    """A product has more than one current version, which would duplicate its reviews in a join."""


def adopt_existing_tables(load: Load, data_dir: str) -> None:
    """Initialize the star schema from existing tables in a data folder, whose files are immutable.

    Tables that already exist in the warehouse are skipped.
    """
    table_paths = resolve_table_paths(load.spark, data_dir, *WAREHOUSE_COUNTERPART)
    for table, paths in zip(WAREHOUSE_COUNTERPART.values(), table_paths):
        if not load.has(table):
            load.adopt(table, *paths)


def merge_dates(load: Load, dates: DataFrame) -> DataFrame:
    """Insert the rows missing from the date dimension and return them."""
    new_dates = unmatched(dates, load.read(DATES), ["date_id"])
    load.append(DATES, new_dates)
    return new_dates


def load_initial_products(
    load: Load, staged_products: DataFrame, as_of: Column
) -> None:
    """Recreate the product dimension with one current version per staged product."""
    load.create(PRODUCTS)
    load.append(PRODUCTS, products.build_initial_versions(staged_products, as_of))


def refresh_products(load: Load, staged_products: DataFrame, as_of: Column) -> None:
    """Apply an SCD2 merge: add new products, close changed versions and open their successors."""
    source = products.get_latest_source(staged_products)
    load.replace(
        PRODUCTS, products.PRODUCT_SCD2.refresh(load.read(PRODUCTS), source, as_of)
    )


def open_missing_successors(
    load: Load, staged_products: DataFrame, as_of: Column
) -> None:
    """Repair a dimension whose SCD2 refresh stopped between closing versions and opening new ones.

    This library's loads are atomic, but an adopted dimension may have been left in that state.
    """
    source = products.get_latest_source(staged_products)
    load.append(
        PRODUCTS, products.PRODUCT_SCD2.successors(load.read(PRODUCTS), source, as_of)
    )


def require_one_current_version(product_dim: DataFrame) -> None:
    """Raise :class:`MultipleCurrentVersionsError` if any product has multiple current versions."""
    duplicate = quality.find_duplicate_values(
        product_dim.filter("is_current"), "asin"
    ).first()
    if duplicate is not None:
        raise MultipleCurrentVersionsError(
            f"{duplicate.key_value} has {duplicate.row_count}"
        )


def quarantine_incomplete(load: Load, aggregates: DataFrame) -> None:
    """Append review aggregates that fail validation to the rejected facts table."""
    load.append(
        REJECTED_FACTS, get_rejected_rows(facts.validate_review_aggregates(aggregates))
    )


def aggregate_staged_reviews(
    load: Load, staged_reviews: DataFrame, *extra_keys: str
) -> ScratchTable:
    """Aggregate staged reviews once for all downstream steps, and quarantine incomplete groups.

    The result's ``totals["months"]`` lists the months that the reviews fall in.
    """
    months = F.collect_set(year_month(F.col("date_value")))
    aggregates = load.save(
        facts.aggregate_reviews(staged_reviews, *extra_keys), months=months
    )
    quarantine_incomplete(load, aggregates.rows)
    return aggregates


def upsert_facts(load: Load, staged_reviews: DataFrame, as_of: Column) -> None:
    """Merge staged reviews into the fact table."""
    aggregates = aggregate_staged_reviews(load, staged_reviews)
    fact_rows = facts.build_facts(aggregates.rows, load.read(PRODUCTS), as_of)
    source = load.save(
        with_defaults(fact_rows, {"load_timestamp": as_of}).select(*FACTS.columns)
    ).rows
    merge_facts(load, source, aggregates.totals["months"])


def merge_facts(load: Load, source: DataFrame, months: Collection[str]) -> DataFrame:
    """Upsert facts for the given months, rewriting only the files that contain a matching key.

    Returns the keys that already existed, each with its row ``count``.
    """
    matches = find_matches(load, FACTS, source, FACT_GRAIN, months)
    inserts = unmatched(source, matches.keys, FACT_GRAIN).select(*FACTS.columns)
    updates = semi_join(source, matches.keys, FACT_GRAIN)
    load.rewrite_files(
        FACTS,
        matches.files,
        lambda target: update(
            target, updates, FACT_GRAIN, facts.MERGE_UPDATE_COLUMNS
        ).union(inserts),
    )
    return matches.keys


def write_clustered(warehouse: Warehouse, table: Table, df: DataFrame) -> Table:
    """Write facts partitioned by month and clustered by product, and return the table definition.

    Raises ``ValueError`` if the warehouse contains the input files, to avoid overwriting them.
    """
    if warehouse.root.holds_input_of(df):
        raise ValueError(f"{warehouse.root.uri} holds the input of this write")
    clustered_table = replace(
        table, monthly_by=FACTS.monthly_by, cluster_by=FACTS.cluster_by
    )
    with warehouse.load() as load:
        load.replace(clustered_table, df)
    return clustered_table
