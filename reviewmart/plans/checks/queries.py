"""Data quality queries for the feeds and the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.analytics import reviews
from reviewmart.model import (
    PRODUCT_KEYS,
    RAW_PRODUCTS,
    RAW_REVIEWS,
    REVIEW_KEYS,
    STORED_DATES,
    STORED_FACTS,
    STORED_PRODUCTS,
)
from reviewmart.operators import quality, staging
from reviewmart.operators.frames import labelled, union_all
from reviewmart.sources.inputs import read, read_tables, read_both_feeds, read_feed

# A review needs all of these columns to be loaded into the fact table.
_REQUIRED_FACT_COLUMNS = (*REVIEW_KEYS, "overall", "unixreviewtime", "reviewtime")


def _union_feed_results(
    review_results: DataFrame, product_results: DataFrame
) -> DataFrame:
    return labelled(review_results, table_name=RAW_REVIEWS.name).union(
        labelled(product_results, table_name=RAW_PRODUCTS.name)
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight load checks, covering reconciliation, null keys, integrity and rating range."""
    star_tables = read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    return quality.check_feeds(*read_both_feeds(spark, data_dir), *star_tables)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, row count and completeness of every column in both raw feeds."""
    return _union_feed_results(
        quality.profile(read(spark, data_dir, RAW_REVIEWS)),
        quality.profile(read(spark, data_dir, RAW_PRODUCTS)),
    )


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product key of each fact row with no matching version in the dimension."""
    dimension = read(spark, data_dir, STORED_PRODUCTS)
    return quality.find_orphan_keys(
        read(spark, data_dir, STORED_FACTS), dimension, "asin"
    )


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged reviews whose rounded rating is outside one to five stars."""
    staged = staging.staged_reviews(read_feed(spark, data_dir, RAW_REVIEWS))
    return quality.find_out_of_range(staged, "overall").select(*REVIEW_KEYS, "overall")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in the star schema's three unenforced unique keys."""
    unique_keys = {
        "fact_key": (read(spark, data_dir, STORED_FACTS), "reviewer_rating_pk"),
        "current_product": (
            read(spark, data_dir, STORED_PRODUCTS).filter("is_current"),
            "asin",
        ),
        "date_key": (read(spark, data_dir, STORED_DATES), "date_id"),
    }
    return union_all(
        labelled(quality.find_duplicate_values(df, key), test_name=name)
        for name, (df, key) in unique_keys.items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed value that is absent in a column that the warehouse requires."""
    products = staging.nullify_missing_tokens(
        read(spark, data_dir, RAW_PRODUCTS), PRODUCT_KEYS
    )
    return _union_feed_results(
        quality.find_null_values(
            read(spark, data_dir, RAW_REVIEWS), "row_index", _REQUIRED_FACT_COLUMNS
        ),
        quality.find_null_values(products, "record_id", PRODUCT_KEYS),
    )


def check_distinct_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct reviewer or catalogue ID counts that differ before and after staging."""
    review_layers, product_layers = quality.build_feed_layers(
        *read_both_feeds(spark, data_dir)
    )
    return _union_feed_results(
        quality.distinct_parity(review_layers, "reviewerid"),
        quality.distinct_parity(product_layers, "metadataid"),
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count difference between each feed and its staged table."""
    return _union_feed_results(
        *map(
            quality.rows_lost,
            quality.build_feed_layers(*read_both_feeds(spark, data_dir)),
        )
    )


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with a null reviewer or product key, before and after staging."""
    validated = staging.validate_reviews(read_feed(spark, data_dir, RAW_REVIEWS))
    return quality.count_null_keys(quality.with_layer_flags(validated), REVIEW_KEYS)


def keys_lost_in_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer, product and catalogue IDs whose rows were all rejected in staging."""
    review_feed = read_feed(spark, data_dir, RAW_REVIEWS)
    cleaned_products = staging.clean_products(read_feed(spark, data_dir, RAW_PRODUCTS))
    return _union_feed_results(
        quality.find_fully_rejected_keys(
            staging.validate_reviews(review_feed), REVIEW_KEYS
        ),
        quality.find_fully_rejected_keys(
            staging.validate_products(cleaned_products), PRODUCT_KEYS
        ),
    )


def repeated_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reviews in the feed and flag conflicting ratings."""
    return reviews.duplicate_review_keys(
        staging.staged_reviews(read_feed(spark, data_dir, RAW_REVIEWS))
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's review arrival lag and the number of review dates its load affects."""
    return reviews.delivery_lateness(read(spark, data_dir, RAW_REVIEWS))
