"""Queries that report ratings from the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.analytics import brands, restatement
from reviewmart.functions.dates import timestamp_literal
from reviewmart.jobs import curate, reports, views
from reviewmart.model import (
    STORED_CATEGORIES,
    STORED_DATES,
    STORED_FACTS,
    STORED_PRODUCTS,
)
from reviewmart.operators import metrics
from reviewmart.plans import LOAD_TIME
from reviewmart.sources.catalog import quote_identifier, create_scratch_database
from reviewmart.sources.inputs import read_tables, read_both_feeds
from reviewmart.sources.scratch import checkpoint
from reviewmart.sources.warehouse import Warehouse

_STAR_TABLES = (STORED_FACTS, STORED_PRODUCTS, STORED_DATES)


def _publish_monthly_metrics(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    metrics_df = metrics.compute_monthly_metrics(
        *read_tables(spark, data_dir, *_STAR_TABLES), label_col
    )
    with Warehouse.in_scratch(spark).load() as load:
        return reports.publish_metrics(load, metrics_df, label_col)


def _compute_top_trend(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    metrics_df = metrics.compute_monthly_metrics(
        *read_tables(spark, data_dir, *_STAR_TABLES), label_col
    )
    return metrics.get_top_label_trends(checkpoint(metrics_df), label_col)


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish average rating and review count by month and current category as a view and as CSV."""
    return _publish_monthly_metrics(spark, data_dir, "category")


def metrics_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish average rating and review count by month and current brand as a view and as CSV."""
    return _publish_monthly_metrics(spark, data_dir, "brand")


def metrics_by_category_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the legacy monthly report, which counts fact rows by category ID."""
    input_tables = read_tables(
        spark, data_dir, STORED_FACTS, STORED_CATEGORIES, STORED_DATES
    )
    output_table = reports.metrics_table("categories_name", as_csv=False)
    stored_df = Warehouse.in_scratch(spark).store(
        output_table, metrics.compute_metrics_by_category_key(*input_tables)
    )
    return metrics.sort_metrics(stored_df, "categories_name")


def live_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports as persistent views, load both feeds, and read the views from a new session."""
    warehouse = Warehouse.in_scratch(spark)
    database = create_scratch_database(spark)
    with warehouse.load() as load:
        curate.adopt_existing_tables(load, data_dir)
    views.publish_views(warehouse, database)
    views.load_through_views(
        *read_both_feeds(spark, data_dir), warehouse, database, LOAD_TIME
    )
    reader_session = spark.newSession()
    view_names = {
        label: quote_identifier(database, reports.metrics_table(label).name)
        for label in reports.LABELS
    }
    return reports.union_reports(
        {label: reader_session.table(name) for label, name in view_names.items()}
    )


def top_brand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ratings for the two non-placeholder brands that appear in the most months."""
    return _compute_top_trend(spark, data_dir, "brand")


def top_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ratings for the two categories that appear in the most months."""
    return _compute_top_trend(spark, data_dir, "category")


def metrics_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly category metrics that loading both feeds would restate."""
    feeds = read_both_feeds(spark, data_dir)
    star_tables = read_tables(spark, data_dir, *_STAR_TABLES)
    return restatement.restated_metrics(
        *feeds, *star_tables, timestamp_literal(LOAD_TIME)
    )


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's review share and rank by review count, per category and year."""
    return brands.brand_share(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    )


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings for every combination of year, category and brand, with subtotals."""
    return brands.rating_cube(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    )


def brand_rating_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly ratings per brand, with a moving average and the prior-year value."""
    return brands.rating_momentum(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    )


def brand_rating_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of each brand's rating trend, in stars per year."""
    return brands.rating_slope(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products per category and year."""
    return brands.top_products(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    )
