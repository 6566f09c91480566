"""Dry-run report of how a load would restate published metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from reviewmart.model import FACTS
from reviewmart.operators import facts, metrics, products, staging
from reviewmart.operators.merge import insert_missing
from reviewmart.sources.scratch import save


def restated_metrics(
    review_feed: DataFrame,
    product_feed: DataFrame,
    stored_facts: DataFrame,
    dimension: DataFrame,
    dates: DataFrame,
    as_of: Column,
    label: str = "category",
) -> DataFrame:
    """Return the monthly metrics that loading both feeds would change, without committing the load.

    Late-arriving reviews, corrected ratings and product label changes all restate prior months.
    """
    source = products.get_latest_source(staging.staged_products(product_feed))
    refreshed = products.PRODUCT_SCD2.refresh(dimension, source, as_of)
    new_dimension = save(
        refreshed.filter("is_current").select("asin", label, "is_current")
    ).rows

    review_totals = save(
        facts.aggregate_reviews(staging.staged_reviews(review_feed))
    ).rows
    new_dates = insert_missing(dates, facts.date_dimension(review_totals), ["date_id"])
    incoming_facts = facts.build_facts(review_totals, new_dimension, as_of)
    new_facts = facts.merge_facts(
        stored_facts.select(*FACTS.columns), incoming_facts, as_of
    )

    return metrics.compute_change_set(
        old=metrics.compute_monthly_metrics(stored_facts, dimension, dates, label),
        new=metrics.compute_monthly_metrics(
            new_facts, new_dimension, save(new_dates).rows, label
        ),
        label=label,
    )
