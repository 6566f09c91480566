"""Persistent warehouse views, which store no data and automatically reflect later loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from reviewmart import model
from reviewmart.functions.dates import timestamp_literal
from reviewmart.jobs import curate, reports, stage
from reviewmart.operators import facts, products, staging
from reviewmart.sources.catalog import create_database, quote_identifier, replace_view
from reviewmart.sources.warehouse import Warehouse

# The catalog stores views as SQL. These queries mirror operators.metrics.compute_monthly_metrics and
# operators.staging.standardize_products, and the tests verify that the results match.
_METRICS_SQL = """
WITH totals AS (
    SELECT asin, year_month, count(*) AS fact_rows, sum(review_count) AS reviews,
        sum(round(average_rating * 100D)) AS hundredths
    FROM {facts} LEFT JOIN {dates} USING (date_id)
    GROUP BY asin, year_month
),
labels AS (SELECT asin, {label}, count(*) AS versions FROM {products} WHERE is_current GROUP BY ALL)
SELECT year_month, {label},
    round(sum(hundredths * nvl(versions, 1)) / sum(fact_rows * nvl(versions, 1))) / 100 AS avg_review_rating,
    sum(reviews * nvl(versions, 1)) AS total_reviews
FROM totals LEFT JOIN labels USING (asin)
GROUP BY year_month, {label}
"""
_STANDARDIZED_SQL = """
SELECT record_id, asin, title, nvl(abs(staged.price), 0D) AS price, imurl AS image_url, brand,
    categories AS category, delivered_at, current_timestamp() AS dw_ingest_timestamp,
    md5(concat_ws('', title, string(staged.price + 0D), imurl, brand, categories)) AS m_hash
FROM {staged} AS staged
"""
_TABLES = {
    "facts": model.FACTS,
    "dates": model.DATES,
    "products": model.PRODUCTS,
    "staged": model.STAGED_PRODUCTS,
}


def publish_views(warehouse: Warehouse, database: str) -> None:
    """Create or replace views for the star schema, both monthly reports and the standardized products.

    The views last as long as the session's catalog, so they are permanent with a metastore.
    """
    spark = warehouse.spark
    create_database(spark, database)
    with warehouse.load() as load:
        load.show_in(database, *_TABLES.values())
    table_names = {
        placeholder: quote_identifier(database, table.name)
        for placeholder, table in _TABLES.items()
    }
    replace_view(
        spark,
        database,
        stage.STANDARDIZED_VIEW,
        _STANDARDIZED_SQL.format(**table_names),
    )
    for label in reports.LABELS:
        replace_view(
            spark,
            database,
            reports.metrics_table(label).name,
            _METRICS_SQL.format(label=label, **table_names),
        )


def load_through_views(
    reviews: DataFrame,
    product_feed: DataFrame,
    warehouse: Warehouse,
    database: str,
    load_time: datetime,
) -> None:
    """Stage both feeds in full, then merge them into the star schema via the standardized product view."""
    with warehouse.load() as load:
        stage.stage_reviews(load, reviews)
        stage.stage_products(load, staging.clean_products(product_feed))

    as_of = timestamp_literal(load_time)
    source = products.get_latest_records(
        warehouse.spark.table(quote_identifier(database, stage.STANDARDIZED_VIEW))
    )
    with warehouse.load() as load:
        staged = load.read(model.STAGED_REVIEWS)
        curate.merge_dates(load, facts.date_dimension(staged, "reviewdate"))
        load.replace(
            model.PRODUCTS,
            products.PRODUCT_SCD2.refresh(load.read(model.PRODUCTS), source, as_of),
        )
        curate.upsert_facts(load, staged, as_of)
