"""Monthly rating metrics by category or brand, and the trends derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.parsing import parse_year_month
from reviewmart.functions.text import is_placeholder
from reviewmart.operators import ratings


def with_year_month(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``year_month`` from the date dimension, or null if the date has no match.

    The dimension has one row per day, so it is small enough for Spark to broadcast automatically.
    """
    return facts.join(dates.select("date_id", "year_month"), "date_id", "left")


def aggregate_metrics(
    totals: DataFrame, label: str, volume: str = "total_reviews"
) -> DataFrame:
    """Roll up totals by ``year_month`` and ``label`` into the four report columns."""
    return ratings.roll_up(totals, "year_month", label).select(
        "year_month",
        label,
        ratings.rounded_mean_rating().alias("avg_review_rating"),
        F.col(volume).alias("total_reviews"),
    )


def aggregate_product_months(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate ratings by product and month. This is the only fact table scan the metrics need."""
    return ratings.aggregate_ratings(
        with_year_month(facts, dates), "asin", "year_month"
    )


def compute_metrics_by_label(
    monthly_totals: DataFrame, dimension: DataFrame, label: str
) -> DataFrame:
    """Compute mean rating and review count per month and label from :func:`aggregate_product_months`.

    A product's current label applies to its entire history. Unknown products form a null group,
    separate from ``Not Mapped``. The mean is unweighted over fact rows; the count is of reviews.
    """
    return aggregate_metrics(
        ratings.with_current_labels(monthly_totals, dimension, label), label
    )


def compute_monthly_metrics(
    facts: DataFrame, dimension: DataFrame, dates: DataFrame, label: str
) -> DataFrame:
    """Run :func:`compute_metrics_by_label` directly from the three star schema tables."""
    return compute_metrics_by_label(
        aggregate_product_months(facts, dates), dimension, label
    )


def compute_metrics_by_category_key(
    facts: DataFrame, categories: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the legacy report, which joins categories by id and counts fact rows, not reviews."""
    totals = ratings.aggregate_ratings(
        with_year_month(facts, dates), "categories_id", "year_month"
    )
    labeled_totals = totals.join(categories, "categories_id", "left")
    return aggregate_metrics(labeled_totals, "categories_name", volume="fact_rows")


def sort_metrics(metrics: DataFrame, label: str) -> DataFrame:
    """Sort by month and rating, both descending, breaking ties by label."""
    return metrics.orderBy(
        F.desc_nulls_last("year_month"),
        F.desc("avg_review_rating"),
        F.asc_nulls_last(label),
    )


def exclude_placeholders(df: DataFrame, label: str) -> DataFrame:
    """Drop rows with a placeholder label. Null labels are kept."""
    return df.filter(~is_placeholder(F.col(label)))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value."""
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def get_most_frequent(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values, breaking ties by ascending value."""
    return value_counts(df, column).orderBy(F.desc("row_count"), column).limit(k)


def get_top_label_trends(metrics: DataFrame, label: str, k: int = 2) -> DataFrame:
    """Return the rating time series of the ``k`` labels that appear in the most months.

    Placeholder brands are excluded because they are not real brands; the unmapped category is included.
    """
    candidates = exclude_placeholders(metrics, label) if label == "brand" else metrics
    top_labels = get_most_frequent(candidates, label, k)
    return metrics.join(F.broadcast(top_labels), label, "left_semi").select(
        label,
        "year_month",
        parse_year_month(F.col("year_month")).alias("month_start"),
        "avg_review_rating",
    )


def compute_change_set(old: DataFrame, new: DataFrame, label: str) -> DataFrame:
    """Return the inserts, deletes and updates that turn the ``old`` metrics into the ``new`` ones."""

    def prefix_metrics(metrics: DataFrame, prefix: str) -> DataFrame:
        column_mapping = {
            "avg_review_rating": f"{prefix}_rating",
            "total_reviews": f"{prefix}_total",
        }
        return metrics.withColumnsRenamed(column_mapping)

    # Union and group so that null keys match, which they would not in an equi-join.
    metric_columns = ("old_rating", "new_rating", "old_total", "new_total")
    paired = (
        prefix_metrics(old, "old")
        .unionByName(prefix_metrics(new, "new"), allowMissingColumns=True)
        .groupBy("year_month", label)
        .agg(*(F.max(name).alias(name) for name in metric_columns))
    )
    change_kind = (
        F.when(F.isnull("old_total"), "inserted")
        .when(F.isnull("new_total"), "deleted")
        .otherwise("updated")
    )
    changed = paired.filter(
        "NOT (old_rating <=> new_rating AND old_total <=> new_total)"
    )
    return changed.select(
        "year_month", label, change_kind.alias("change_kind"), *metric_columns
    )
