"""Reports on the review feed and on reviewer activity."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from operator import ge, gt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions import dates
from reviewmart.functions.numbers import MAX_RATING, MIN_RATING, whole_stars
from reviewmart.functions.parsing import (
    parse_int_array,
    parse_number,
    parse_review_date,
)
from reviewmart.operators import ratings
from reviewmart.operators.frames import with_pushdown_barrier
from reviewmart.operators.products import get_current_labels
from reviewmart.operators.skew import lookup_join, plurality_vote, get_top_k_per_group
from reviewmart.sources.scratch import save

# Maximum delay in days for each band; longer delays are classified as backlog.
LATENESS_BANDS = {"future": -1, "on_time": 32, "late": 365}


def deduplicate_by_row_index(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``row_index`` and ``columns`` once per index. Rows sharing an index are exact duplicates."""
    return feed.select("row_index", *columns).distinct()


def with_votes(feed: DataFrame) -> DataFrame:
    """Add ``helpful_votes`` and ``total_votes``, both null unless they form a valid pair."""
    is_valid = "array_size(votes) = 2 AND get(votes, 0) >= 0 AND get(votes, 0) <= get(votes, 1)"
    return with_pushdown_barrier(
        feed, votes=parse_int_array(F.col("helpful"))
    ).selectExpr(
        *feed.columns,
        f"if({is_valid}, get(votes, 0), NULL) AS helpful_votes",
        f"if({is_valid}, get(votes, 1), NULL) AS total_votes",
    )


def with_review_stats(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Add review counts and the mean rating to ``products``, parsing the ratings from strings."""
    rating = parse_number(F.col("overall"))
    review_stats = reviews.groupBy("asin").agg(
        F.count("*").alias("review_rows"),
        F.count(rating).alias("rated_rows"),
        F.avg(rating).alias("avg_rating"),
    )
    joined = lookup_join(products, review_stats, "asin").select(
        *products.columns, *review_stats.columns[1:]
    )
    return joined.fillna(0, ["review_rows", "rated_rows"])


def delivery_lateness(feed: DataFrame) -> DataFrame:
    """Compute review count, distinct review days and maximum delay per delivery and lateness band."""
    delay = F.datediff(
        dates.utc_day(F.col("delivered_at")), parse_review_date(F.col("reviewtime"))
    )
    band = F.when(F.isnull("delay"), "undated")
    for name, max_delay in LATENESS_BANDS.items():
        band = band.when(F.col("delay") <= max_delay, name)
    return (
        feed.groupBy("delivered_at", "reviewtime")
        .count()
        .withColumn("delay", delay)
        .groupBy("delivered_at", band.otherwise("backlog").alias("band"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("delay").alias("day_count"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def duplicate_review_keys(staged: DataFrame) -> DataFrame:
    """Find duplicate keys in staged reviews and classify each as ``copy``, ``resent`` or ``conflict``.

    Exact distinct counts are expensive and few keys repeat, so rows are first filtered to those
    whose key hash occurs more than once.
    """
    key_columns = ["reviewerid", "asin", "reviewdate", "unixreviewtime"]
    reviews = save(
        staged.dropna(subset=key_columns).select(
            *key_columns, "row_index", "delivered_at", "overall"
        )
    ).rows
    hashed = reviews.withColumn("hash", F.xxhash64(*key_columns))
    duplicate_kind = (
        F.when(F.col("min_rating") != F.col("max_rating"), "conflict")
        .when(F.col("index_count") > 1, "resent")
        .otherwise("copy")
    )
    return (
        lookup_join(
            hashed,
            hashed.groupBy("hash").count().filter("count > 1"),
            "hash",
            "left_semi",
        )
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("row_index").alias("index_count"),
            F.count_distinct("delivered_at").alias("delivery_count"),
            F.min("overall").alias("min_rating"),
            F.max("overall").alias("max_rating"),
        )
        .filter("row_count > 1")
        .withColumn("kind", duplicate_kind)
    )


def star_histogram(feed: DataFrame) -> DataFrame:
    """Build a star rating histogram per product and derive the median from its counts."""
    star_values = range(MIN_RATING, MAX_RATING + 1)
    bin_columns = [f"stars_{stars}" for stars in star_values]
    counts = (
        deduplicate_by_row_index(
            feed, "asin", whole_stars(F.col("overall")).alias("stars")
        )
        .filter("asin IS NOT NULL")
        .groupBy("asin")
        .agg(
            F.count("*").alias("reviews"),
            *(
                F.expr(f"count_if(stars = {stars}) AS {name}")
                for stars, name in zip(star_values, bin_columns)
            ),
        )
    )
    running_counts = list(accumulate(map(F.col, bin_columns)))
    rated_count = running_counts[-1]

    def get_median_bound(compare: Callable[[Column, Column], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(compare(count * 2, rated_count), stars)
                for stars, count in zip(star_values, running_counts)
            )
        )

    return counts.select(
        "asin",
        *bin_columns,
        (F.col("reviews") - rated_count).alias("unrated"),
        ((get_median_bound(ge) + get_median_bound(gt)) / 2).alias("median_stars"),
    )


def most_helpful(feed: DataFrame, k: int = 3) -> DataFrame:
    """Return each product's top ``k`` reviews by helpful votes, breaking ties by fewest total votes."""
    output_columns = ("reviewerid", "summary", "helpful_votes", "total_votes")
    candidates = with_votes(feed).filter("asin IS NOT NULL AND helpful_votes > 0")
    order_by = [F.desc("helpful_votes"), "total_votes", "row_index"]
    top_reviews = get_top_k_per_group(
        deduplicate_by_row_index(candidates, "asin", *output_columns),
        ["asin"],
        order_by,
        k,
    )
    return top_reviews.select("asin", "place", "row_index", *output_columns)


def reviewer_profiles(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Summarize each reviewer's activity, mean rating and most reviewed category."""
    # A product in multiple categories votes for each, but counts only once in the activity totals.
    is_secondary = (
        F.row_number().over(Window.partitionBy("asin").orderBy("category")) > 1
    )
    categories = get_current_labels(dimension, "category").withColumn(
        "further", is_secondary
    )
    measures = ("product_count", "total_reviews", "fact_rows", "rating_sum")
    reviewer_totals = (
        lookup_join(
            ratings.aggregate_ratings(facts, "reviewerid", "asin"), categories, "asin"
        )
        .withColumn("product_count", F.lit(1))
        .groupBy("reviewerid", "category")
        .agg(
            F.sum("fact_rows").alias("votes"),
            *(F.expr(f"sum(if(further, 0, {name})) AS {name}") for name in measures),
        )
        .groupBy("reviewerid")
        .agg(
            plurality_vote("category", "votes").alias("favourite_category"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    previous_day = F.lag("date_value").over(
        Window.partitionBy("reviewerid").orderBy("date_value")
    )
    date_stats = (
        facts.select("reviewerid", "date_value")
        .distinct()
        .withColumn("gap", F.datediff("date_value", previous_day))
        .groupBy("reviewerid")
        .agg(
            F.min("date_value").alias("first_day"),
            F.max("date_value").alias("last_day"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return reviewer_totals.join(date_stats, "reviewerid").select(
        "reviewerid",
        "total_reviews",
        "product_count",
        "first_day",
        "last_day",
        "longest_gap_days",
        ratings.mean_rating().alias("avg_rating"),
        "favourite_category",
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly reviewer retention, with cohorts defined by the month of the first review."""
    first_month = F.min("month").over(Window.partitionBy("reviewerid"))
    cohort_size = F.max("active_reviewers").over(Window.partitionBy("cohort"))
    return (
        facts.select(
            "reviewerid", dates.month_number(F.col("date_value")).alias("month")
        )
        .distinct()
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_reviewers"))
        .select(
            dates.year_month(dates.month_start(F.col("cohort"))).alias("cohort_month"),
            F.expr("month - cohort AS months_since"),
            "active_reviewers",
            cohort_size.alias("cohort_size"),
            (F.col("active_reviewers") / cohort_size).alias("retention"),
        )
    )
