"""Build the review fact table and the date dimension from staged reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.dates import date_key, utc_day, year_month
from reviewmart.functions.keys import FACT_KEY_PARTS, surrogate_key
from reviewmart.functions.numbers import mean_of_hundredths
from reviewmart.model import FACT_GRAIN
from reviewmart.operators.merge import upsert, with_defaults
from reviewmart.operators.products import get_current_labels
from reviewmart.operators.ratings import aggregate_ratings
from reviewmart.operators.screening import accepted, get_first_error, flag_rejects
from reviewmart.operators.skew import lookup_join

# Columns that a merge overwrites in an existing fact row.
MERGE_UPDATE_COLUMNS = ("average_rating", "review_count", "start_date")


def aggregate_reviews(staged_reviews: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate staged reviews into additive measures at the fact grain plus ``extra_keys``.

    ``review_count`` counts the non-null ratings, and ``rating_hundredths`` is their sum times 100.
    """
    return (
        staged_reviews.withColumnRenamed("reviewdate", "date_value")
        .groupBy(*FACT_GRAIN, *extra_keys)
        .agg(
            F.sum(F.col("overall") * 100.0).alias("rating_hundredths"),
            F.count("overall").alias("review_count"),
        )
    )


def sum_review_aggregates() -> list[Column]:
    """Return the expressions that sum partial review aggregates for the same key."""
    return [F.sum(name).alias(name) for name in ("rating_hundredths", "review_count")]


def validate_review_aggregates(aggregates: DataFrame) -> DataFrame:
    """Flag aggregates with no date, Unix timestamp or rating as rejected."""
    reason = get_first_error(
        no_date=F.isnull("date_value"),
        no_epoch=F.isnull("unixreviewtime"),
        no_rating=F.col("review_count") == 0,
    )
    return flag_rejects(aggregates, reason)


def complete(aggregates: DataFrame) -> DataFrame:
    """Return the review aggregates that pass validation."""
    return accepted(validate_review_aggregates(aggregates))


def average_rating() -> Column:
    """Return the mean rating of a review aggregate, to two decimal places."""
    return mean_of_hundredths(F.col("rating_hundredths"), F.col("review_count"))


def with_fact_columns(aggregates: DataFrame, as_of: Column) -> DataFrame:
    """Add the derived fact columns: surrogate key, date key, average rating and load date."""
    return aggregates.withColumns(
        {
            "reviewer_rating_pk": surrogate_key(FACT_KEY_PARTS),
            "date_id": date_key(F.col("date_value")),
            "average_rating": average_rating(),
            "start_date": utc_day(as_of),
        }
    )


def scale_by_version_count(facts: DataFrame, version_counts: DataFrame) -> DataFrame:
    """Multiply ``review_count`` by the product's number of current versions to match join fan-out.

    ``version_counts`` holds the join keys and a ``versions`` column. Only products with multiple
    current versions are joined, and a valid dimension has none.
    """
    join_keys = [name for name in version_counts.columns if name != "versions"]
    return (
        lookup_join(facts, version_counts.filter("versions > 1"), join_keys)
        .withColumn("review_count", F.expr("review_count * coalesce(versions, 1)"))
        .drop("versions")
    )


def build_facts(
    aggregates: DataFrame, product_dim: DataFrame, as_of: Column
) -> DataFrame:
    """Build the fact rows for one load, keeping reviews of products missing from ``product_dim``."""
    facts = with_fact_columns(complete(aggregates), as_of)
    return scale_by_version_count(facts, get_current_labels(product_dim))


def merge_facts(existing: DataFrame, incoming: DataFrame, as_of: Column) -> DataFrame:
    """Upsert incoming facts into the existing facts.

    Measures are overwritten, not summed, so a load must include every review for each fact it updates.
    ``load_timestamp`` defaults to ``as_of`` on insert and is never updated.
    """
    source = with_defaults(incoming, {"load_timestamp": as_of})
    return upsert(existing, source, FACT_GRAIN, MERGE_UPDATE_COLUMNS)


def summarize_by_day(facts: DataFrame) -> DataFrame:
    """Return daily counts of fact rows, products and reviews, with the minimum and maximum ASIN."""
    return (
        aggregate_ratings(facts, "date_value", "asin")
        .groupBy("date_value")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.count("*").alias("product_count"),
            F.sum("total_reviews").alias("total_reviews"),
            F.min("asin").alias("first_asin"),
            F.max("asin").alias("last_asin"),
        )
    )


def with_date_attributes(df: DataFrame) -> DataFrame:
    """Add the date dimension columns derived from ``date_value``."""
    date_value = F.col("date_value")
    return df.select(
        date_key(date_value).alias("date_id"),
        "*",
        F.year(date_value).cast("bigint").alias("year_num"),
        F.month(date_value).cast("bigint").alias("month_num"),
        year_month(date_value).alias("year_month"),
    )


def date_dimension(df: DataFrame, date_col: str = "date_value") -> DataFrame:
    """Build a date dimension with one row per distinct non-null date. Calendar gaps are not filled."""
    return with_date_attributes(
        df.select(F.col(date_col).alias("date_value")).dropna().distinct()
    )
