"""Queries that each return the result of a single filter, join, aggregation or merge in a load."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions.dates import timestamp_literal
from reviewmart.model import (
    FACT_GRAIN,
    RAW_PRODUCTS,
    RAW_REVIEWS,
    REVIEW_KEYS,
    STORED_DATES,
    STORED_FACTS,
    STORED_PRODUCTS,
)
from reviewmart.operators import (
    facts,
    frames,
    merge,
    metrics,
    products,
    quality,
    ratings,
    staging,
)
from reviewmart.operators.products import (
    TRACKED_ATTRIBUTES,
    PRODUCT_SCD2,
    with_string_timestamps,
)
from reviewmart.operators.skew import lookup_join
from reviewmart.plans import LOAD_TIME
from reviewmart.sources.inputs import read, read_tables, read_feed


def _read_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staged_reviews(read_feed(spark, data_dir, RAW_REVIEWS))


def _read_dimension_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    staged_df = staging.staged_products(read_feed(spark, data_dir, RAW_PRODUCTS))
    return read(spark, data_dir, STORED_PRODUCTS), products.get_latest_source(staged_df)


def _compute_monthly_metrics(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    star_tables = read_tables(
        spark, data_dir, STORED_FACTS, STORED_PRODUCTS, STORED_DATES
    )
    return metrics.compute_monthly_metrics(*star_tables, label_col)


# Projections and filters


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staged product attributes, renamed to the dimension's column names."""
    staged_df = staging.staged_products(read_feed(spark, data_dir, RAW_PRODUCTS))
    return staging.with_dimension_names(staged_df).select(
        "record_id", "asin", *TRACKED_ATTRIBUTES
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current product versions."""
    return with_string_timestamps(
        read(spark, data_dir, STORED_PRODUCTS).filter("is_current")
    )


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw reviews with a null reviewer or product key."""
    return read(spark, data_dir, RAW_REVIEWS).filter(frames.any_null(REVIEW_KEYS))


def filter_outside_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts whose average rating is outside the range of 1 to 5."""
    return quality.find_out_of_range(
        read(spark, data_dir, STORED_FACTS), "average_rating"
    )


def attributes_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag current versions that differ from the feed, with and without null-safe comparison."""
    dimension_df, source_df = _read_dimension_and_source(spark, data_dir)
    changed_null_safe = replace(PRODUCT_SCD2, null_safe=True).differs(F.col("incoming"))
    return PRODUCT_SCD2.compare(dimension_df.filter("is_current"), source_df).select(
        "asin",
        F.col("differ").alias("changed"),
        changed_null_safe.alias("changed_null_safe"),
    )


def exclude_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly brand metrics, excluding placeholder brands."""
    return metrics.exclude_placeholders(
        _compute_monthly_metrics(spark, data_dir, "brand"), "brand"
    )


# Joins


def join_current_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the current category and brand that the reports group it by."""
    facts_df = read(spark, data_dir, STORED_FACTS).select("reviewer_rating_pk", "asin")
    dimension_df = read(spark, data_dir, STORED_PRODUCTS)
    return products.with_current_version(facts_df, dimension_df, "category", "brand")


def join_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the date dimension to get its reporting month."""
    joined_df = metrics.with_year_month(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_DATES)
    )
    return joined_df.select("reviewer_rating_pk", "date_id", "year_month")


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with no match in the date dimension. Reports show these without a month."""
    return merge.unmatched(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_DATES), ["date_id"]
    )


def semi_join_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions that the next refresh will expire."""
    dimension_df, source_df = _read_dimension_and_source(spark, data_dir)
    changed_df = PRODUCT_SCD2.compare(dimension_df, source_df).filter(
        "is_current AND differ"
    )
    return with_string_timestamps(changed_df.select(*dimension_df.columns))


def latest_version_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest stored versions of each product to its matching feed record."""
    dimension_df, source_df = _read_dimension_and_source(spark, data_dir)
    records_df = source_df.select("asin", "record_id")
    return with_string_timestamps(
        lookup_join(
            PRODUCT_SCD2.newest_versions(dimension_df), records_df, "asin", "inner"
        )
    )


# Aggregations


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (reviewer, product) pairs."""
    return read(spark, data_dir, STORED_FACTS).select(*REVIEW_KEYS).distinct()


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average staged ratings at the fact grain, including groups that cannot be loaded as facts."""
    aggregated_df = facts.aggregate_reviews(_read_staged_reviews(spark, data_dir))
    return aggregated_df.select(
        *FACT_GRAIN, facts.average_rating().alias("average_rating")
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged ratings at the fact grain, before any downstream double counting."""
    return facts.aggregate_reviews(_read_staged_reviews(spark, data_dir)).select(
        *FACT_GRAIN, "review_count"
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored review counts per product."""
    totals_df = ratings.aggregate_ratings(read(spark, data_dir, STORED_FACTS), "asin")
    return totals_df.select("asin", "total_reviews")


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start timestamp of each product's latest version."""
    return PRODUCT_SCD2.newest_starts(read(spark, data_dir, STORED_PRODUCTS))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all reviews in the feed and those that pass staging validation."""
    return staging.validate_reviews(read_feed(spark, data_dir, RAW_REVIEWS)).agg(
        F.count("*").alias("feed_rows"),
        F.count_if(F.isnull("reason")).alias("accepted_rows"),
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct reviewers in the review feed."""
    feed_df = read(spark, data_dir, RAW_REVIEWS)
    return feed_df.agg(F.count_distinct("reviewerid").alias("reviewer_count"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months in which each brand appears. The brand trend ranks by this count."""
    return metrics.value_counts(
        _compute_monthly_metrics(spark, data_dir, "brand"), "brand"
    )


def scalar_subquery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact table's row count minus its distinct key count."""
    keys_df = read(spark, data_dir, STORED_FACTS).select("reviewer_rating_pk")
    return quality.compare_row_counts(keys_df, keys_df.distinct())


# Sorting and set operations


def sort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly category metrics in report order, without publishing them."""
    return metrics.sort_metrics(
        _compute_monthly_metrics(spark, data_dir, "category"), "category"
    )


def top_k_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two categories that appear in the most months."""
    return metrics.get_most_frequent(
        _compute_monthly_metrics(spark, data_dir, "category"), "category", 2
    )


def except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewers in the staged feed who have no stored review yet."""
    existing_df = read(spark, data_dir, STORED_FACTS).select("reviewerid").distinct()
    return (
        _read_staged_reviews(spark, data_dir)
        .select("reviewerid")
        .distinct()
        .subtract(existing_df)
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and staged reviews. Only staged rows have a ``delivered_at`` value."""
    stored_df = read(spark, data_dir, STORED_FACTS).select(*REVIEW_KEYS, "date_value")
    staged_df = _read_staged_reviews(spark, data_dir).withColumnRenamed(
        "reviewdate", "date_value"
    )
    return frames.union_all(
        [stored_df, staged_df.select(*stored_df.columns, "delivered_at")]
    )


# Merges


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build date dimension rows from the staged review dates."""
    return facts.date_dimension(_read_staged_reviews(spark, data_dir), "reviewdate")


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after the next load's insert-only merge."""
    dates_df = build_date_dimension(spark, data_dir)
    return merge.insert_missing(
        read(spark, data_dir, STORED_DATES), dates_df, ["date_id"]
    )


def scd2_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after only SCD2 step 1: insert new products."""
    dimension_df, source_df = _read_dimension_and_source(spark, data_dir)
    inserted_df = PRODUCT_SCD2.first_versions(
        dimension_df, source_df, timestamp_literal(LOAD_TIME)
    )
    return with_string_timestamps(dimension_df.unionByName(inserted_df))


def scd2_expire_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after only SCD2 step 2: expire changed versions."""
    dimension_df, source_df = _read_dimension_and_source(spark, data_dir)
    return with_string_timestamps(
        PRODUCT_SCD2.expire_changed(
            dimension_df, source_df, timestamp_literal(LOAD_TIME)
        )
    )


def scd2_insert_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after only SCD2 step 3: insert new versions of expired products."""
    dimension_df, source_df = _read_dimension_and_source(spark, data_dir)
    inserted_df = PRODUCT_SCD2.successors(
        dimension_df, source_df, timestamp_literal(LOAD_TIME)
    )
    return with_string_timestamps(dimension_df.unionByName(inserted_df))


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of every fact after the next load's upsert."""
    aggregated_df = facts.aggregate_reviews(_read_staged_reviews(spark, data_dir))
    source_df = facts.build_facts(
        aggregated_df,
        read(spark, data_dir, STORED_PRODUCTS),
        timestamp_literal(LOAD_TIME),
    )
    target_df = read(spark, data_dir, STORED_FACTS).select(
        *FACT_GRAIN, *facts.MERGE_UPDATE_COLUMNS
    )
    return merge.upsert(target_df, source_df, FACT_GRAIN, facts.MERGE_UPDATE_COLUMNS)
