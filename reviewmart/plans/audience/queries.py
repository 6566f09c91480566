"""Queries on reviews and reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.analytics import co_reviews, networks, reviews
from reviewmart.model import RAW_REVIEWS, STORED_FACTS, STORED_PRODUCTS
from reviewmart.sources.inputs import read, read_tables


def product_star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rating histogram and median, which the mean alone does not capture."""
    return reviews.star_histogram(read(spark, data_dir, RAW_REVIEWS))


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most helpful reviews for each product."""
    return reviews.most_helpful(read(spark, data_dir, RAW_REVIEWS))


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reviewer's activity, rating behaviour and favourite category."""
    return reviews.reviewer_profiles(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    )


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning reviewers in each month after their first review."""
    return reviews.cohort_retention(read(spark, data_dir, STORED_FACTS))


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-reviewed products for each product."""
    return co_reviews.top_co_reviewed(read(spark, data_dir, STORED_FACTS))


def review_five_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review graph's 5-core: at least five products per reviewer and vice versa."""
    return networks.review_k_core(read(spark, data_dir, STORED_FACTS))
