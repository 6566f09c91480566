"""Streaming jobs that incrementally update reports and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.dates import year_month
from reviewmart.functions.numbers import LOW_RATING_THRESHOLD, in_rating_range
from reviewmart.functions.parsing import parse_review_date
from reviewmart.jobs.rewriting import replace_rows_by_key
from reviewmart.model import (
    BIGINT,
    DATE,
    DOUBLE,
    FACT_GRAIN,
    FACTS,
    PRODUCT_KEYS,
    PRODUCTS,
    TIMESTAMP,
)
from reviewmart.operators import facts, ratings, staging
from reviewmart.operators.frames import union_all
from reviewmart.operators.merge import semi_join, unmatched
from reviewmart.operators.products import get_current_labels
from reviewmart.sources.table import Table, optional, required
from reviewmart.sources.warehouse import Load
from reviewmart.streaming.runner import StreamJob, append_state

_RATING_COUNTS = (required("low_count", BIGINT), required("rated_count", BIGINT))

FACT_TALLIES = Table(
    "fact_tallies",
    (
        *FACTS.only(*FACT_GRAIN),
        required("rating_hundredths", DOUBLE),
        required("review_count", BIGINT),
    ),
)
PINNED_CATEGORIES = Table(
    "pinned_categories", PRODUCTS.only("asin", "category", "is_current")
)
LIVE_CATEGORY_METRICS = Table(
    "live_category_metrics",
    (
        required("year_month"),
        optional("category"),
        required("avg_review_rating", DOUBLE),
        required("total_reviews", BIGINT),
        required("fact_rows", BIGINT),
        required("hundredths_sum", DOUBLE),
    ),
)
DAILY_RATINGS = Table(
    "daily_ratings", (required("asin"), required("day", DATE), *_RATING_COUNTS)
)
LOW_RATING_ALERTS = Table(
    "low_rating_alerts",
    (required("asin"), required("period_start", DATE), *_RATING_COUNTS),
)
REVIEWER_SESSIONS = Table(
    "reviewer_sessions",
    (
        required("reviewerid"),
        required("first_day", DATE),
        required("last_day", DATE),
        required("review_count", BIGINT),
    ),
)
UNKNOWN_ARRIVALS = Table(
    "unknown_product_arrivals",
    (
        required("asin"),
        required("delivered_at", TIMESTAMP),
        required("reviews", BIGINT),
        required("records", BIGINT),
    ),
)
WAITING_PRODUCTS = Table(
    "waiting_products",
    (
        required("asin"),
        required("waiting_since", TIMESTAMP),
        optional("product_arrived_at", TIMESTAMP),
        required("waiting_reviews", BIGINT),
    ),
)


def category_metrics(feed: DataFrame, dimension: DataFrame) -> StreamJob:
    """Incrementally update the monthly category metrics.

    The metric is a mean of rounded means, so a new review changes its fact row's contribution.
    Each batch retracts the old contribution of the affected facts and adds the new one. This
    requires stable categories, so they are pinned to the dimension's values at the first batch.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        if not load.has(PINNED_CATEGORIES):
            load.replace(PINNED_CATEGORIES, dimension.filter("is_current"))
        existing_df, incoming_df = append_state(
            load, FACT_TALLIES, facts.aggregate_reviews(batch_df)
        )
        categories_df = semi_join(load.read(PINNED_CATEGORIES), incoming_df, ["asin"])

        previous_df = load.save(semi_join(existing_df, incoming_df, FACT_GRAIN)).rows
        negated_totals = {name: -F.col(name) for name in ratings.TOTAL_COLUMNS}
        retractions_df = _aggregate_monthly_ratings(
            previous_df, categories_df
        ).withColumns(negated_totals)
        delta_df = _aggregate_monthly_ratings(
            previous_df.union(incoming_df), categories_df
        ).union(retractions_df)

        labelled_df = ratings.with_current_labels(delta_df, categories_df, "category")
        combined_df = union_all([labelled_df, load.read(LIVE_CATEGORY_METRICS)])
        totals_df = ratings.roll_up(combined_df, "year_month", "category")
        load.replace(
            LIVE_CATEGORY_METRICS,
            totals_df.withColumn("avg_review_rating", ratings.rounded_mean_rating()),
        )

    required_columns = ("reviewerid", "asin", "reviewdate", "unixreviewtime", "overall")
    stream_df = staging.staged_reviews(feed).select(*required_columns).dropna()
    return StreamJob(LIVE_CATEGORY_METRICS, stream_df, process_batch)


def _aggregate_monthly_ratings(
    aggregates_df: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Combine partial aggregates into facts, then total their ratings by product and month."""
    facts_df = aggregates_df.groupBy(*FACT_GRAIN).agg(*facts.sum_review_aggregates())
    rated_df = facts_df.withColumn("average_rating", facts.average_rating())
    scaled_df = facts.scale_by_version_count(rated_df, get_current_labels(dimension))
    month = year_month(F.col("date_value")).alias("year_month")
    return ratings.aggregate_ratings(scaled_df, "asin", month)


def low_rating_alerts(
    feed: DataFrame, window_days: int = 7, min_low_count: int = 5
) -> StreamJob:
    """Alert on sliding windows in which a product receives many low ratings.

    An alert requires at least ``min_low_count`` low ratings, making up half or more of the total.
    Alerts are recomputed for each product in a batch, so later ratings can retract one.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        counts = [
            F.count_if("low").alias("low_count"),
            F.count("*").alias("rated_count"),
        ]
        daily_df = batch_df.dropna().groupBy("asin", "day").agg(*counts)
        existing_df, incoming_df = append_state(load, DAILY_RATINGS, daily_df)

        alerts_df = _compute_low_rating_alerts(
            semi_join(existing_df, incoming_df, ["asin"]).union(incoming_df),
            window_days,
            min_low_count,
        )
        replace_rows_by_key(
            load, LOW_RATING_ALERTS, incoming_df, ["asin"], lambda _: alerts_df
        )

    stream_df = feed.filter(in_rating_range(F.col("overall"))).select(
        "asin",
        parse_review_date(F.col("reviewtime")).alias("day"),
        (F.col("overall") < LOW_RATING_THRESHOLD).alias("low"),
    )
    return StreamJob(LOW_RATING_ALERTS, stream_df, process_batch)


def _compute_low_rating_alerts(
    daily_df: DataFrame, window_days: int, min_low_count: int
) -> DataFrame:
    """Compute sliding-window alerts, first pruning the many days with too few low ratings nearby."""
    counts = [F.sum(field.name).alias(field.name) for field in _RATING_COUNTS]
    nearby_window = (
        Window.partitionBy("asin")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, window_days - 1)
    )
    return (
        daily_df.groupBy("asin", "day")
        .agg(*counts)
        .withColumn("low_nearby", F.sum("low_count").over(nearby_window))
        .filter(F.col("low_nearby") >= min_low_count)
        .withColumn(
            "period_start",
            F.explode(F.sequence(F.date_sub("day", window_days - 1), "day")),
        )
        .groupBy("asin", "period_start")
        .agg(*counts)
        .filter(
            (F.col("low_count") >= min_low_count)
            & F.expr("2 * low_count >= rated_count")
        )
    )


def reviewer_sessions(feed: DataFrame, max_gap_days: int = 3) -> StreamJob:
    """Sessionize each reviewer's review dates. A late-arriving review can merge two sessions."""

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        daily_df = (
            batch_df.dropna()
            .groupBy("reviewerid", "first_day")
            .agg(
                F.col("first_day").alias("last_day"), F.count("*").alias("review_count")
            )
        )
        incoming_df = load.save(daily_df).rows

        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            return _merge_session_intervals(
                existing_df.unionByName(incoming_df), max_gap_days
            )

        replace_rows_by_key(
            load, REVIEWER_SESSIONS, incoming_df, ["reviewerid"], merge_sessions
        )

    stream_df = feed.select(
        "reviewerid", parse_review_date(F.col("reviewtime")).alias("first_day")
    )
    return StreamJob(REVIEWER_SESSIONS, stream_df, process_batch)


def _merge_session_intervals(intervals_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge intervals at most ``max_gap_days`` apart. A reviewer has at most two per day."""
    reviewer_window = Window.partitionBy("reviewerid").orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        reviewer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "apart", F.datediff("first_day", max_previous_end) > max_gap_days
        )
        .withColumn("session", F.count_if("apart").over(reviewer_window))
        .groupBy("reviewerid", "session")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("review_count").alias("review_count"),
        )
    )


def reviews_awaiting_product(
    reviews: DataFrame, products: DataFrame, dimension: DataFrame
) -> StreamJob:
    """Track reviews that were delivered before their product record.

    An unbounded stream-stream join would keep every review in state forever. Aggregating the union
    of both streams needs only a row per delivery, and only for products missing from the dimension.
    """

    def aggregate_arrivals(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("reviews", "records"))
        return df.groupBy("asin", "delivered_at").agg(*sums)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        arrivals_df = load.save(aggregate_arrivals(batch_df)).rows
        unmatched_df = unmatched(
            arrivals_df, semi_join(dimension, arrivals_df, ["asin"]), ["asin"]
        )
        existing_df, incoming_df = append_state(load, UNKNOWN_ARRIVALS, unmatched_df)
        product_arrived_at = F.expr(
            "min(if(records > 0, delivered_at, NULL)) OVER (PARTITION BY asin)"
        )
        waiting_df = (
            aggregate_arrivals(
                semi_join(existing_df, incoming_df, ["asin"]).union(incoming_df)
            )
            .withColumn("product_arrived_at", product_arrived_at)
            .filter("product_arrived_at IS NULL OR delivered_at < product_arrived_at")
            .groupBy("asin", "product_arrived_at")
            .agg(
                F.min("delivered_at").alias("waiting_since"),
                F.sum("reviews").alias("waiting_reviews"),
            )
        )
        replace_rows_by_key(
            load, WAITING_PRODUCTS, incoming_df, ["asin"], lambda _: waiting_df
        )

    product_records_df = staging.nullify_missing_tokens(products, PRODUCT_KEYS).dropna(
        subset=PRODUCT_KEYS
    )
    stream_df = (
        reviews.filter("asin IS NOT NULL")
        .selectExpr("asin", "delivered_at", "1 AS reviews", "0 AS records")
        .union(
            product_records_df.selectExpr(
                "asin", "delivered_at", "0 AS reviews", "1 AS records"
            )
        )
    )
    return StreamJob(WAITING_PRODUCTS, stream_df, process_batch)
