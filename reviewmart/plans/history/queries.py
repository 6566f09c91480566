"""Queries that audit, repair and analyze the product dimension's SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart import model
from reviewmart.analytics import history
from reviewmart.functions.dates import timestamp_literal
from reviewmart.jobs import curate
from reviewmart.model import RAW_PRODUCTS, STORED_DATES, STORED_FACTS, STORED_PRODUCTS
from reviewmart.operators import products
from reviewmart.operators.products import with_string_timestamps
from reviewmart.operators.staging import staged_products
from reviewmart.plans import LOAD_TIME
from reviewmart.sources.inputs import read, read_tables, read_feed
from reviewmart.sources.warehouse import Warehouse


def product_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attribute changes a refresh would apply and those it would miss due to nulls."""
    source = products.get_latest_source(
        staged_products(read_feed(spark, data_dir, RAW_PRODUCTS))
    )
    return products.preview_changes(read(spark, data_dir, STORED_PRODUCTS), source)


def scd2_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the successor versions missing after an interrupted refresh."""
    staged = staged_products(read_feed(spark, data_dir, RAW_PRODUCTS))
    with Warehouse.in_scratch(spark).load() as load:
        curate.adopt_existing_tables(load, data_dir)
        curate.open_missing_successors(load, staged, timestamp_literal(LOAD_TIME))
    return with_string_timestamps(load.added(model.PRODUCTS))


def scd2_replay_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product history as if the dimension had been refreshed after each delivery."""
    source = products.get_source_per_delivery(
        staged_products(read_feed(spark, data_dir, RAW_PRODUCTS))
    )
    versions = products.PRODUCT_SCD2.replay(source)
    return with_string_timestamps(
        Warehouse.in_scratch(spark).store(model.NUMBERED_PRODUCTS, versions)
    )


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with zero or multiple current versions, or validity interval overlaps or gaps."""
    return history.audit_intervals(read(spark, data_dir, STORED_PRODUCTS))


def scd2_compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive versions with identical attributes and store the compacted dimension."""
    versions = history.compact_versions(read(spark, data_dir, STORED_PRODUCTS))
    return with_string_timestamps(
        Warehouse.in_scratch(spark).store(model.COMPACT_PRODUCTS, versions)
    )


def catalogue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product count, brand count and mean price per category as of each month's start."""
    return history.catalogue_by_month(
        *read_tables(spark, data_dir, STORED_PRODUCTS, STORED_DATES)
    )


def price_change_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review volume and rating in the 90 days before and after each price change."""
    return history.price_change_effect(
        *read_tables(spark, data_dir, STORED_PRODUCTS, STORED_FACTS)
    )


def metrics_as_of_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics using each product's category as of the review date."""
    return history.metrics_as_of_review(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    )
