"""Forecast review volume one year ahead as recent level * annual growth * monthly seasonal share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.dates import year_month
from reviewmart.operators import ratings
from reviewmart.sources.scratch import checkpoint

_MONTHS = range(1, 13)
# Exponential decay factor: the weight of each year relative to the following year.
_DECAY = 0.7
# Prior strength: at this many reviews, a category's own growth and seasonality get half the weight.
# The rest goes to the estimate pooled over all categories, which stabilizes small categories.
_PRIOR_REVIEWS = 2000.0
# A month is an outlier if, relative to its year, it is this many times larger than in most other years.
_OUTLIER_RATIO = 6


def forecast_volume(facts: DataFrame, dimension: DataFrame, year: int) -> DataFrame:
    """Forecast each category's monthly volume for ``year`` from earlier years, alongside the actuals."""
    date_parts = [
        F.year("date_value").alias("year"),
        F.month("date_value").alias("month"),
    ]
    totals = ratings.aggregate_ratings(facts, "asin", *date_parts)
    labelled = ratings.with_current_labels(
        totals, dimension, "category", keep_unknown=False
    )
    volume = F.sum("total_reviews").alias("total_reviews")
    monthly = checkpoint(labelled.groupBy("category", "year", "month").agg(volume))
    stats = _forecast_statistics(monthly, year)

    def pooled_ratio(numerator: str, denominator: str, default: float) -> Column:
        return F.coalesce(
            F.expr(f"try_divide(sum({numerator}), sum({denominator}))"), F.lit(default)
        )

    pooled_growth, *pooled_seasonality = stats.agg(
        pooled_ratio("later", "earlier", 1.0),
        *(
            pooled_ratio(f"by_month[{month - 1}]", "weighted", 1 / 12)
            for month in _MONTHS
        ),
    ).first()

    def smoothed_ratio(
        numerator: Column, denominator: str, prior: Column | float
    ) -> Column:
        return (numerator + _PRIOR_REVIEWS * prior) / (
            F.col(denominator) + _PRIOR_REVIEWS
        )

    growth = smoothed_ratio(F.col("later"), "earlier", pooled_growth)
    # A growth-adjusted average of the last two years estimates the level better than the last year alone.
    level = F.when(F.col("year_before") == 0, F.col("last_year")).otherwise(
        (F.col("last_year") + _DECAY * F.col("year_before"))
        * growth
        / (growth + _DECAY)
    )
    month = F.col("month")
    seasonality = smoothed_ratio(
        F.element_at("by_month", month),
        "weighted",
        F.element_at(F.lit(pooled_seasonality), month),
    )
    return stats.withColumn("month", F.explode(F.lit(list(_MONTHS)))).select(
        "category",
        year_month(F.make_date(F.lit(year), month, F.lit(1))).alias("year_month"),
        (level * growth * seasonality).alias("forecast_reviews"),
        F.element_at("actual", month).alias("actual_reviews"),
    )


def _adjust_outliers(monthly: DataFrame, year: int) -> DataFrame:
    """Add the outlier-adjusted training ``volume`` for the months before ``year``.

    Recurring peaks are treated as seasonality, regardless of size. A spike not seen in the same
    month of other years is an outlier and is replaced with the value expected from those years.
    """
    count = F.when(F.col("year") < year, F.greatest("total_reviews", F.lit(0)))
    level = F.median(count).over(Window.partitionBy("category", "year")) + 1
    median_ratio = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY count / level) OVER (PARTITION BY category, month)"
    )
    with_expected = monthly.withColumns({"count": count, "level": level}).withColumn(
        "expected", median_ratio * F.col("level")
    )
    is_outlier = F.col("count") > _OUTLIER_RATIO * F.greatest("expected", "level")
    return with_expected.withColumn(
        "volume", F.when(is_outlier, F.col("expected")).otherwise(F.col("count"))
    )


def _forecast_statistics(monthly: DataFrame, year: int) -> DataFrame:
    """Aggregate the forecast inputs and the actuals for ``year``, for each category with history.

    Year-over-year growth is ``later / earlier``, each summed over pairs of months one year apart.
    A month is paired only if the overall history covers the same month of the previous year.
    """
    decayed = _adjust_outliers(monthly, year).selectExpr(
        "*",
        f"{year} - 1 - year AS age",
        f"volume * pow({_DECAY}, age) AS decayed",
    )
    month_index = F.expr("year * 12 + month")
    has_year_before = month_index - 12 >= monthly.agg(F.min(month_index)).scalar()

    def sum_if(value: str, condition: str) -> Column:
        return F.expr(f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)")

    def sum_by_month(value: str, condition: str) -> Column:
        return F.array(
            *(sum_if(value, f"{condition} AND month = {month}") for month in _MONTHS)
        )

    return (
        decayed.withColumn("has_year_before", has_year_before)
        .groupBy("category")
        .agg(
            F.sum("decayed").alias("weighted"),
            sum_if("volume", "age = 0").alias("last_year"),
            sum_if("volume", "age = 1").alias("year_before"),
            sum_if("decayed", "has_year_before").alias("later"),
            (sum_if("decayed", "age >= 1") / _DECAY).alias("earlier"),
            sum_by_month("decayed", "age >= 0").alias("by_month"),
            sum_by_month("total_reviews", "age = -1").alias("actual"),
        )
        .filter("weighted IS NOT NULL")
    )
