"""Reports comparing brands, categories and products over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.dates import month_number, month_start
from reviewmart.operators import ratings
from reviewmart.operators.metrics import exclude_placeholders
from reviewmart.operators.products import get_current_labels
from reviewmart.operators.skew import lookup_join, get_top_k_per_group


def _yearly_product_totals(facts: DataFrame) -> DataFrame:
    return ratings.aggregate_ratings(
        facts, "asin", F.year("date_value").alias("review_year")
    )


def _monthly_brand_totals(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate ratings by brand and ``month`` number, excluding placeholder brands."""
    monthly_totals = ratings.aggregate_ratings(
        facts, "asin", month_number(F.col("date_value")).alias("month")
    )
    branded_products = exclude_placeholders(dimension, "brand")
    labelled = ratings.with_current_labels(
        monthly_totals, branded_products, "brand", keep_unknown=False
    )
    return ratings.roll_up(labelled, "brand", "month")


def brand_share(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute each brand's review share and rank by review count, per category and year.

    The ranking window runs over distinct totals rather than brands to keep it small: ``n`` reviews
    produce at most about ``sqrt(2n)`` distinct totals, regardless of the number of brands.
    """
    group_keys = ["review_year", "category"]
    labelled = ratings.with_current_labels(
        _yearly_product_totals(facts),
        dimension,
        "category",
        "brand",
        keep_unknown=False,
    )
    brand_totals = ratings.roll_up(labelled, *group_keys, "brand")

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy(F.desc("total_reviews")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_reviews = F.sum(F.col("total_reviews") * F.col("count")).over(group_window)
    metric_columns = {
        "review_share": F.try_divide("total_reviews", group_reviews),
        "brand_rank": (
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
        ).cast("int"),
    }
    rankings = (
        brand_totals.groupBy(*group_keys, "total_reviews")
        .count()
        .withColumns(metric_columns)
    )
    return lookup_join(
        brand_totals, rankings, [*group_keys, "total_reviews"], "inner"
    ).select(*group_keys, "brand", "total_reviews", *metric_columns)


def rating_cube(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate ratings for every combination of year, category and brand, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up columns (year = 4, category = 2, brand = 1) that
    distinguishes subtotals from the null labels of unknown products. The cube expands its input
    eightfold, so the facts are pre-aggregated to its finest grain.
    """
    cube_columns = ("review_year", "category", "brand")
    labelled = ratings.with_current_labels(
        _yearly_product_totals(facts), dimension, "category", "brand"
    )
    return (
        ratings.roll_up(labelled, *cube_columns)
        .cube(*cube_columns)
        .agg(F.grouping_id().cast("int").alias("rollup_level"), *ratings.sum_totals())
        .select(
            "rollup_level",
            *cube_columns,
            "fact_rows",
            "total_reviews",
            ratings.mean_rating().alias("avg_rating"),
            F.try_divide("weighted_sum", "total_reviews").alias("weighted_rating"),
        )
    )


def rating_momentum(
    facts: DataFrame, dimension: DataFrame, moving_months: int = 3
) -> DataFrame:
    """Build a gap-filled monthly rating series per brand, with a moving average and 12-month lag."""
    brand_window = Window.partitionBy("brand").orderBy("month")
    months_until_next = F.sequence(
        "month", F.coalesce(F.lead("month").over(brand_window) - 1, "month")
    )
    zero_filled_totals = {
        name: F.expr(f"if(month = months[0], {name}, 0)")
        for name in ratings.TOTAL_COLUMNS
    }
    gap_filled = (
        _monthly_brand_totals(facts, dimension)
        .withColumn("months", months_until_next)
        .withColumn("month", F.explode("months"))
        .withColumns(zero_filled_totals)
    )
    moving_window = brand_window.rowsBetween(1 - moving_months, 0)
    moving_avg = F.try_divide(
        F.sum("rating_sum").over(moving_window), F.sum("fact_rows").over(moving_window)
    )
    return gap_filled.select(
        "brand",
        month_start(F.col("month")).alias("month_start"),
        "total_reviews",
        ratings.mean_rating().alias("avg_rating"),
        moving_avg.alias("moving_rating"),
        F.lag(ratings.mean_rating(), 12).over(brand_window).alias("year_ago_rating"),
    )


def rating_slope(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each brand's monthly rating, in stars per year."""
    monthly_ratings = _monthly_brand_totals(facts, dimension).withColumn(
        "rating", ratings.mean_rating()
    )
    return monthly_ratings.groupBy("brand").agg(
        F.count("*").alias("month_count"),
        F.avg("rating").alias("mean_rating"),
        (F.regr_slope("rating", "month") * 12).alias("slope_per_year"),
    )


def top_products(facts: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most reviewed products per category and year."""
    group_keys = ["category", "review_year"]
    product_totals = _yearly_product_totals(facts).join(
        get_current_labels(dimension, "category"), "asin"
    )
    return get_top_k_per_group(
        product_totals, group_keys, [F.desc("total_reviews"), "asin"], k
    ).select(
        *group_keys,
        "place",
        "asin",
        "total_reviews",
        ratings.mean_rating().alias("avg_rating"),
    )
