"""Queries that apply one expression to every row. Unparseable values become null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions import dates, keys, numbers, parsing, text
from reviewmart.model import JSON_LIKE_FIELDS, RAW_PRODUCTS, RAW_REVIEWS, STORED_FACTS
from reviewmart.operators import facts, scd2, staging
from reviewmart.operators.products import with_string_timestamps
from reviewmart.plans import LOAD_TIME
from reviewmart.sources.inputs import read


def _apply_to_columns(
    df: DataFrame, transform: Callable[[Column], Column], *columns: str
) -> DataFrame:
    """Select the first column (the row identifier) and each of ``columns`` with ``transform`` applied."""
    return df.select(
        df.columns[0], *(transform(F.col(name)).alias(name) for name in columns)
    )


# Text


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from product titles and descriptions."""
    feed_df = read(spark, data_dir, RAW_PRODUCTS)
    return _apply_to_columns(feed_df, text.strip_whitespace, "title", "description")


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove special characters from product titles and descriptions."""
    return _apply_to_columns(
        read(spark, data_dir, RAW_PRODUCTS), text.scrub_text, "title", "description"
    )


def default_if_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null or empty product brands with the default label."""
    return _apply_to_columns(
        read(spark, data_dir, RAW_PRODUCTS), text.default_if_blank, "brand"
    )


def rewrite_json_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the quotes and separators in the sales rank and related product fields."""
    return _apply_to_columns(
        read(spark, data_dir, RAW_PRODUCTS), text.rewrite_json_like, *JSON_LIKE_FIELDS
    )


def first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first category of each product record."""
    return _apply_to_columns(
        read(spark, data_dir, RAW_PRODUCTS), parsing.first_category, "categories"
    )


# Numbers


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each fact's date to a string and its date key to an integer. A non-integer key fails the query."""
    date_value = F.col("date_value")
    date_id = F.col("date_id")
    return read(spark, data_dir, STORED_FACTS).select(
        "reviewer_rating_pk",
        date_value.cast("string").alias("date_text"),
        parsing.require_parsed(
            date_id, parsing.parse_integer(date_id), "an integer"
        ).alias("date_number"),
    )


def cast_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product record's price as a number."""
    return _apply_to_columns(
        read(spark, data_dir, RAW_PRODUCTS), parsing.parse_number, "price"
    )


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize product prices for the dimension: take the absolute value, or 0 if missing."""
    return _apply_to_columns(cast_safe(spark, data_dir), numbers.clean_price, "price")


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each review's rating to whole stars."""
    return _apply_to_columns(
        read(spark, data_dir, RAW_REVIEWS), numbers.whole_stars, "overall"
    )


def parse_int_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review's helpfulness votes as an integer array."""
    return _apply_to_columns(
        read(spark, data_dir, RAW_REVIEWS), parsing.parse_int_array, "helpful"
    )


# Dates


def parse_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review's ``reviewtime`` as a date."""
    return _apply_to_columns(
        read(spark, data_dir, RAW_REVIEWS), parsing.parse_review_date, "reviewtime"
    )


def _build_review_date_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.with_date_attributes(
        parse_review_date(spark, data_dir).toDF("row_index", "date_value")
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's date dimension key."""
    return _build_review_date_attributes(spark, data_dir).select("row_index", "date_id")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's date, year and month."""
    return _build_review_date_attributes(spark, data_dir).select(
        "row_index", "date_value", "year_num", "month_num"
    )


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's year-month label."""
    return _build_review_date_attributes(spark, data_dir).select(
        "row_index", "year_month"
    )


def parse_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review's year-month label into a month start date, as the trend reports do."""
    parsed_df = _apply_to_columns(
        year_month(spark, data_dir), parsing.parse_year_month, "year_month"
    )
    return parsed_df.withColumnRenamed("year_month", "month_start")


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit columns a load adds to each product record: open SCD2 interval and load date."""
    as_of = dates.timestamp_literal(LOAD_TIME)
    audit_cols = [*scd2.open_interval(as_of), dates.utc_day(as_of).alias("load_day")]
    return with_string_timestamps(
        read(spark, data_dir, RAW_PRODUCTS).select("record_id", *audit_cols)
    )


# Hashes


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the attributes of each staged product record."""
    staged_df = staging.staged_products(read(spark, data_dir, RAW_PRODUCTS))
    standardized_df = staging.standardize_products(
        staged_df, dates.timestamp_literal(LOAD_TIME)
    )
    return standardized_df.select("record_id", "m_hash")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's stored key and the surrogate key recomputed from its grain."""
    computed_key = keys.surrogate_key(keys.FACT_KEY_PARTS).alias("computed_key")
    return read(spark, data_dir, STORED_FACTS).select(
        "reviewer_rating_pk", computed_key
    )
