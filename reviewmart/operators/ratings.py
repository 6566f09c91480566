"""Rating totals: the pre-aggregated facts that every report is built on.

A best seller can account for a third of the facts, but has only one total per month or year.
Reports therefore aggregate first, join labels to the totals, and then roll up by label. The
optimizer prunes any total columns that a report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.numbers import to_hundredths, mean_of_hundredths
from reviewmart.operators.products import get_current_labels

TOTAL_COLUMNS = (
    "fact_rows",
    "total_reviews",
    "rating_sum",
    "hundredths_sum",
    "weighted_sum",
)


def aggregate_ratings(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate facts into additive measures per key."""
    return facts.groupBy(*keys).agg(
        F.expr("count(*) AS fact_rows"),
        F.expr("sum(review_count) AS total_reviews"),
        F.expr("sum(average_rating) AS rating_sum"),
        F.sum(to_hundredths(F.col("average_rating"))).alias("hundredths_sum"),
        F.expr("sum(average_rating * review_count) AS weighted_sum"),
    )


def sum_totals() -> list[Column]:
    """Return aggregate expressions that sum each total column, defaulting to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in TOTAL_COLUMNS]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return totals.groupBy(*keys).agg(*sum_totals())


def with_current_labels(
    totals: DataFrame, dimension: DataFrame, *labels: str, keep_unknown: bool = True
) -> DataFrame:
    """Join current labels to per-product totals, counting the totals once per current version.

    A product without a current version gets null labels, or is dropped if ``keep_unknown`` is false.
    """
    how = "left" if keep_unknown else "inner"
    scaled_totals = {
        name: F.expr(f"{name} * coalesce(versions, 1)") for name in TOTAL_COLUMNS
    }
    joined = totals.join(get_current_labels(dimension, *labels), "asin", how)
    return joined.withColumns(scaled_totals).drop("versions")


def mean_rating() -> Column:
    """Return the unweighted, unrounded mean rating over fact rows, or null if there are none."""
    return F.try_divide("rating_sum", "fact_rows")


def rounded_mean_rating() -> Column:
    """Return the unweighted mean rating over fact rows, rounded exactly to two decimal places."""
    return mean_of_hundredths(F.col("hundredths_sum"), F.col("fact_rows"))
