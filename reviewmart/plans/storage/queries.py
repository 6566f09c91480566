"""Queries that exercise one way of reading or writing a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart import model
from reviewmart.functions.dates import timestamp_literal
from reviewmart.jobs import curate, ingest
from reviewmart.model import (
    BIGINT,
    DATES,
    FACTS,
    PRODUCTS,
    STORED_FACTS,
    STORED_PRODUCTS,
)
from reviewmart.operators import facts, merge, products, ratings, staging
from reviewmart.plans import LOAD_TIME
from reviewmart.sources.inputs import read
from reviewmart.sources.table import Table, required
from reviewmart.sources.warehouse import Warehouse

_FACT_EXPORT = Table("fact_export", STORED_FACTS.fields, "csv")
_CURRENT_PRODUCTS = Table(
    "current_products", PRODUCTS.only("asin", *products.TRACKED_ATTRIBUTES)
)
_DAILY_REVIEWS = Table(
    "daily_reviews",
    (*FACTS.only("date_value", "asin"), required("total_reviews", BIGINT)),
    monthly_by="date_value",
)


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product CSV files as string columns, converting missing-value tokens to null."""
    feed = ingest.from_records(
        read(spark, data_dir, model.PRODUCT_RECORDS), model.PRODUCT_FILES
    )
    return staging.nullify_missing_tokens(feed.rows, model.PRODUCT_FIELDS)


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete product CSV records, preserving line breaks and missing-value tokens."""
    records_df = read(spark, data_dir, model.PRODUCT_RECORDS)
    return ingest.from_records(records_df, model.PRODUCT_FILES, pad_short=False).rows


def drop_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review CSV files and drop the exported index column, with no other cleaning."""
    feed = ingest.from_records(
        read(spark, data_dir, model.REVIEW_RECORDS), model.REVIEW_FILES
    )
    return ingest.drop_index(feed.rows)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored facts as CSV and read them back with their schema."""
    return Warehouse.in_scratch(spark).store(
        _FACT_EXPORT, read(spark, data_dir, STORED_FACTS)
    )


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the current product versions as a separate table."""
    current_df = read(spark, data_dir, STORED_PRODUCTS).filter("is_current")
    return Warehouse.in_scratch(spark).store(_CURRENT_PRODUCTS, current_df)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored star schema tables as views, and count reviews per year with SQL."""
    with Warehouse.in_scratch(spark).load() as load:
        curate.adopt_existing_tables(load, data_dir)
    load.create_views(DATES, PRODUCTS, FACTS)
    return spark.sql(f"""SELECT year_num, sum(review_count) AS total_reviews
        FROM {FACTS.name} LEFT JOIN {DATES.name} USING (date_id) GROUP BY year_num""")


def create_empty_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty date dimension, and populate it with the dates of the stored facts."""
    with Warehouse.in_scratch(spark).load() as load:
        load.create(DATES)
        curate.merge_dates(
            load, facts.date_dimension(read(spark, data_dir, STORED_FACTS))
        )
    return load.read(DATES)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored date dimension by appending missing dates from the facts."""
    with Warehouse.in_scratch(spark).load() as load:
        curate.adopt_existing_tables(load, data_dir)
        curate.merge_dates(
            load, facts.date_dimension(read(spark, data_dir, STORED_FACTS))
        )
    return load.read(DATES)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily review counts per product, partitioned by month."""
    daily_df = ratings.aggregate_ratings(
        read(spark, data_dir, STORED_FACTS), "date_value", "asin"
    )
    return Warehouse.in_scratch(spark).store(_DAILY_REVIEWS, daily_df)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the stored facts into the warehouse's layout, by month and product, and read them."""
    return Warehouse.in_scratch(spark).store(FACTS, read(spark, data_dir, STORED_FACTS))


def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fact table's constraints to the stored facts. A NOT NULL violation fails on read."""
    return FACTS.conform(read(spark, data_dir, STORED_FACTS))


def column_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's facts as they would be inserted, with a default ``load_timestamp``."""
    as_of = timestamp_literal(LOAD_TIME)
    aggregated_df = facts.aggregate_reviews(
        staging.staged_reviews(read(spark, data_dir, model.RAW_REVIEWS))
    )
    facts_df = facts.build_facts(
        aggregated_df, read(spark, data_dir, STORED_PRODUCTS), as_of
    )
    return merge.with_defaults(facts_df, {"load_timestamp": as_of}).select(
        *FACTS.columns
    )
