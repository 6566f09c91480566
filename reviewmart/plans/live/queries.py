"""Queries that stream all available files of a feed and return the stream's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.model import (
    FACTS,
    RAW_PRODUCTS,
    RAW_REVIEWS,
    REVIEW_FIELDS,
    STORED_PRODUCTS,
)
from reviewmart.operators.products import with_string_timestamps
from reviewmart.sources.inputs import read, read_stream
from reviewmart.sources.warehouse import Warehouse
from reviewmart.streaming import monitors, star


def stream_stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage reviews as they arrive and count accepted and rejected rows per delivery."""
    warehouse = Warehouse.in_scratch(spark)
    star.stage_reviews(read_stream(spark, data_dir, RAW_REVIEWS)).catch_up(warehouse)
    return star.count_staging_outcomes(warehouse.snapshot())


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reviews into the fact table, with later deliveries overwriting earlier measures."""
    job = star.upsert_facts(read_stream(spark, data_dir, RAW_REVIEWS))
    return job.catch_up(Warehouse.in_scratch(spark)).select(*FACTS.columns)


def stream_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 product dimension, including changes to and from null."""
    job = star.product_versions(read_stream(spark, data_dir, RAW_PRODUCTS))
    return with_string_timestamps(job.catch_up(Warehouse.in_scratch(spark)))


def stream_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the review stream so that redelivered reviews are emitted only once."""
    job = star.distinct_reviews(read_stream(spark, data_dir, RAW_REVIEWS))
    return job.catch_up(Warehouse.in_scratch(spark)).select(*REVIEW_FIELDS)


def stream_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly ratings per category."""
    feed = read_stream(spark, data_dir, RAW_REVIEWS)
    job = monitors.category_metrics(feed, read(spark, data_dir, STORED_PRODUCTS))
    return job.catch_up(Warehouse.in_scratch(spark)).drop("fact_rows", "hundredths_sum")


def stream_low_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on products with a spike in one- and two-star reviews within a seven-day window."""
    job = monitors.low_rating_alerts(read_stream(spark, data_dir, RAW_REVIEWS))
    return job.catch_up(Warehouse.in_scratch(spark))


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the review stream by reviewer."""
    job = monitors.reviewer_sessions(read_stream(spark, data_dir, RAW_REVIEWS))
    return job.catch_up(Warehouse.in_scratch(spark))


def stream_reviews_awaiting_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track reviews that arrived before their product record."""
    job = monitors.reviews_awaiting_product(
        read_stream(spark, data_dir, RAW_REVIEWS),
        read_stream(spark, data_dir, RAW_PRODUCTS),
        read(spark, data_dir, STORED_PRODUCTS),
    )
    return job.catch_up(Warehouse.in_scratch(spark))
