"""Full refresh: rebuild the entire star schema from both feeds, discarding existing history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.functions.dates import timestamp_literal
from reviewmart.jobs import curate, stage
from reviewmart.operators import facts, staging
from reviewmart.operators.metrics import with_year_month
from reviewmart.operators.products import build_initial_versions, with_current_version
from reviewmart.sources.warehouse import Load, Snapshot, Warehouse


def full_refresh(
    reviews: DataFrame,
    products: DataFrame,
    output_folder: str,
    load_time: datetime,
    strict: bool = False,
) -> Snapshot:
    """Atomically replace both staging tables, both dimensions and the fact table.

    The feeds' deliveries are recorded as loaded, so an incremental load resumes after them.
    """
    model.RAW_REVIEWS.check(reviews.schema)
    model.RAW_PRODUCTS.check(products.schema)
    warehouse = Warehouse(reviews.sparkSession, output_folder)
    with warehouse.load() as load:
        stage.stage_reviews(load, reviews, strict)
        stage.stage_products(load, staging.clean_products(products), strict)
        load.create(model.LOAD_LOG)
        load.replace(model.LOADED_DELIVERIES, staging.deliveries(reviews, products))
        build_star(load, load.read(model.STAGED_PRODUCTS), timestamp_literal(load_time))
    return warehouse.snapshot()


def build_star(load: Load, staged_products: DataFrame, as_of: Column) -> None:
    """Rebuild the three star schema tables from ``staged_products`` and the load's staged reviews.

    Prices are stored as absolute values, as in an SCD2 refresh. Each product gets a single version,
    which is validated at the end, so the facts need no join with the product dimension.
    """
    versions = build_initial_versions(staged_products, as_of)
    load.replace(model.PRODUCTS, versions.withColumn("price", F.abs("price")))

    load.create(model.REJECTED_FACTS)
    aggregates = curate.aggregate_staged_reviews(
        load, load.read(model.STAGED_REVIEWS)
    ).rows
    fact_rows = facts.with_fact_columns(facts.complete(aggregates), as_of)
    load.replace(model.FACTS, fact_rows.withColumn("load_timestamp", as_of))
    load.replace(model.DATES, facts.date_dimension(aggregates))

    curate.require_one_current_version(load.read(model.PRODUCTS))


def join_star(snapshot: Snapshot) -> DataFrame:
    """Join each fact to its month and its product's current version."""
    facts_with_month = with_year_month(
        snapshot.read(model.FACTS), snapshot.read(model.DATES)
    )
    attributes = ("title", "price", "brand", "category")
    return with_current_version(
        facts_with_month, snapshot.read(model.PRODUCTS), *attributes
    ).select(
        "reviewer_rating_pk",
        *model.FACT_GRAIN,
        "average_rating",
        "review_count",
        "year_month",
        *attributes,
    )
