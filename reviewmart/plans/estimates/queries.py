"""Approximate and predictive queries. Models hold out the most recent data for evaluation."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.analytics import sketches
from reviewmart.functions.dates import timestamp_literal
from reviewmart.learning import bias, forecast, imputation, recommend, segments, topics
from reviewmart.model import RAW_PRODUCTS, RAW_REVIEWS, STORED_FACTS, STORED_PRODUCTS
from reviewmart.sources.inputs import read, read_tables
from reviewmart.sources.warehouse import Warehouse

FIRST_HELD_OUT_DELIVERY = datetime(2023, 10, 1, tzinfo=UTC)
HELD_OUT_YEAR = 2022


def approx_reviewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per category, by month and over the trailing twelve months."""
    return sketches.reviewer_reach(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for each category."""
    return sketches.price_quantiles(read(spark, data_dir, STORED_PRODUCTS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, reviewers and dates with a disproportionate share of the review feed."""
    feed = read(spark, data_dir, RAW_REVIEWS)
    return sketches.hot_keys(feed, ("asin", "reviewerid", "reviewtime"))


def approx_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and distinct counts per review field and delivery to monitor data drift."""
    return sketches.delivery_profile(read(spark, data_dir, RAW_REVIEWS))


def approx_new_review_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a persisted Bloom filter to identify reviewer-product pairs that are definitely new."""
    bloom_filter = sketches.build_pair_bloom_filter(read(spark, data_dir, STORED_FACTS))
    stored_filter = Warehouse.in_scratch(spark).store(
        sketches.PAIR_BLOOM_FILTER, bloom_filter
    )
    return sketches.probe_pair_bloom_filter(
        read(spark, data_dir, RAW_REVIEWS), stored_filter
    )


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust product ratings for reviewer bias, shrinking small samples toward the mean."""
    return bias.adjusted_ratings(read(spark, data_dir, STORED_FACTS))


def predict_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each recent or unrated review from its text."""
    feed = read(spark, data_dir, RAW_REVIEWS)
    return imputation.predict_rating(feed, timestamp_literal(FIRST_HELD_OUT_DELIVERY))


def predict_review_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the helpful-vote ratio for recent reviews and reviews without votes."""
    feed = read(spark, data_dir, RAW_REVIEWS)
    return imputation.predict_helpfulness(
        feed, timestamp_literal(FIRST_HELD_OUT_DELIVERY)
    )


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing product categories from product text."""
    return imputation.predict_category(read(spark, data_dir, RAW_PRODUCTS))


def predict_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid product prices."""
    return imputation.predict_price(read(spark, data_dir, RAW_PRODUCTS))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per reviewer, training on data before the holdout year."""
    facts = read(spark, data_dir, STORED_FACTS)
    return recommend.recommend(
        facts.filter(F.col("date_value") < date(HELD_OUT_YEAR, 1, 1))
    )


def forecast_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly review counts per category for the holdout year from earlier years."""
    facts, dimension = read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    return forecast.forecast_volume(facts, dimension, HELD_OUT_YEAR)


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviewers into five segments by activity, rating level and recency."""
    return segments.segment_reviewers(read(spark, data_dir, STORED_FACTS))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from low-rated reviews and compute their monthly share per brand."""
    return topics.complaint_topics(
        *read_tables(spark, data_dir, RAW_REVIEWS, STORED_PRODUCTS)
    )
