"""Queries that build the star schema or merge the feeds into its existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.analytics.history import with_valid_interval
from reviewmart.functions.dates import date_key, timestamp_literal, format_utc_timestamp
from reviewmart.jobs import curate, repair
from reviewmart.jobs.csv_project import run_project
from reviewmart.jobs.full_refresh import full_refresh, join_star
from reviewmart.jobs.incremental import load_deliveries
from reviewmart.operators import facts
from reviewmart.operators.metrics import with_year_month
from reviewmart.operators.products import with_current_version, with_string_timestamps
from reviewmart.operators.staging import staged_products, staged_reviews
from reviewmart.plans import LOAD_TIME
from reviewmart.sources.inputs import get_table_path, read, read_both_feeds, read_feed
from reviewmart.sources.scratch import save
from reviewmart.sources.warehouse import Warehouse


def merge_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored date dimension plus the feed's new dates, which are flagged ``inserted``."""
    staged_df = staged_reviews(read_feed(spark, data_dir, model.RAW_REVIEWS))
    with Warehouse.in_scratch(spark).load() as load:
        curate.adopt_existing_tables(load, data_dir)
        stored_df = load.read(model.DATES)
        curate.merge_dates(load, facts.date_dimension(staged_df, "reviewdate"))
    inserted_df = load.added(model.DATES).withColumn("inserted", F.lit(True))
    return stored_df.withColumn("inserted", F.lit(False)).union(inserted_df)


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the product dimension, with one current version for every staged product."""
    staged_df = staged_products(read_feed(spark, data_dir, model.RAW_PRODUCTS))
    with Warehouse.in_scratch(spark).load() as load:
        curate.load_initial_products(load, staged_df, timestamp_literal(LOAD_TIME))
    return with_string_timestamps(load.read(model.PRODUCTS))


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored product dimension after one SCD2 refresh from the product feed."""
    staged_df = staged_products(read_feed(spark, data_dir, model.RAW_PRODUCTS))
    with Warehouse.in_scratch(spark).load() as load:
        curate.adopt_existing_tables(load, data_dir)
        curate.refresh_products(load, staged_df, timestamp_literal(LOAD_TIME))
    return with_string_timestamps(load.read(model.PRODUCTS))


def build_review_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the review feed: average rating and count per reviewer, product and review time."""
    as_of = timestamp_literal(LOAD_TIME)
    staged_df = staged_reviews(read_feed(spark, data_dir, model.RAW_REVIEWS))
    aggregated_df = save(facts.aggregate_reviews(staged_df)).rows
    with Warehouse.in_scratch(spark).load() as load:
        curate.quarantine_incomplete(load, aggregated_df)
    facts_df = facts.build_facts(
        aggregated_df, read(spark, data_dir, model.STORED_PRODUCTS), as_of
    )
    return model.FACTS.conform(facts_df.withColumn("load_timestamp", as_of)).drop(
        "load_timestamp"
    )


def upsert_review_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the review feed into the stored fact table and return the result."""
    staged_df = staged_reviews(read_feed(spark, data_dir, model.RAW_REVIEWS))
    with Warehouse.in_scratch(spark).load() as load:
        curate.adopt_existing_tables(load, data_dir)
        curate.upsert_facts(load, staged_df, timestamp_literal(LOAD_TIME))
    return load.read(model.FACTS)


def clustered_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts clustered by month and product, and return a daily summary of the output."""
    warehouse = Warehouse.in_scratch(spark)
    stored_df = read(spark, data_dir, model.STORED_FACTS)
    written_df = warehouse.read(
        curate.write_clustered(warehouse, model.STORED_FACTS, stored_df)
    )
    return facts.summarize_by_day(written_df)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from both feeds, and return its facts joined to month and product."""
    reviews, products = read_both_feeds(spark, data_dir)
    output_uri = Warehouse.in_scratch(spark).root.uri
    return join_star(full_refresh(reviews, products, output_uri, LOAD_TIME))


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending deliveries into the stored star schema, and return the load log."""
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.load() as load:
        curate.adopt_existing_tables(load, data_dir)
    reviews, products = read_both_feeds(spark, data_dir)
    return load_deliveries(reviews, products, warehouse.root.uri)


def reload_quarantined_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge repairable quarantined reviews into the stored facts and return the result."""
    rejected_df = read_feed(spark, data_dir, model.STORED_REJECTS)
    with Warehouse.in_scratch(spark).load() as load:
        curate.adopt_existing_tables(load, data_dir)
        return repair.reload_rejects(load, rejected_df, timestamp_literal(LOAD_TIME))


def repair_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored star schema, and return its facts with month, brand, category and product version."""
    with Warehouse.in_scratch(spark).load() as load:
        curate.adopt_existing_tables(load, data_dir)
        repair.repair_star(load)
    dim_df = load.read(model.PRODUCTS)
    facts_df = with_valid_interval(load.read(model.FACTS), dim_df).withColumn(
        "date_id", date_key(F.col("date_value"))
    )
    joined_df = with_year_month(facts_df, load.read(model.DATES))
    return with_current_version(joined_df, dim_df, "brand", "category").select(
        *model.FACT_GRAIN,
        "average_rating",
        "review_count",
        "year_month",
        "brand",
        "category",
        *(
            format_utc_timestamp(F.col(bound)).alias(bound)
            for bound in ("version_start", "version_end")
        ),
    )


def csv_to_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw CSV records, and return both monthly reports."""
    return run_project(
        spark,
        review_folder=get_table_path(data_dir, model.REVIEW_RECORDS),
        product_folder=get_table_path(data_dir, model.PRODUCT_RECORDS),
        output_folder=Warehouse.in_scratch(spark).root.uri,
        load_time=LOAD_TIME,
        as_records=True,
    )
