"""Reports on product labels and on product feed fields that are not in the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions import parsing, text
from reviewmart.functions.dates import year_month
from reviewmart.functions.numbers import recover_price
from reviewmart.operators import ratings
from reviewmart.operators.products import RECENCY_COLUMNS, get_current_labels
from reviewmart.operators.skew import (
    RangePartitionedWindow,
    lookup_join,
    plurality_vote,
    get_latest_per_key,
    get_top_k_per_group,
)


def _drop_missing_asins(feed: DataFrame) -> DataFrame:
    return feed.filter(text.null_if_missing(F.col("asin")).isNotNull())


def listed_products(feed: DataFrame) -> DataFrame:
    """Return the distinct, non-missing ``asin`` values in the raw feed."""
    return _drop_missing_asins(feed).select("asin").distinct()


def product_records(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the raw ``columns`` of the latest record for each product."""
    records = _drop_missing_asins(feed).select("asin", *columns, *RECENCY_COLUMNS)
    return get_latest_per_key(records, ["asin"], RECENCY_COLUMNS).drop(*RECENCY_COLUMNS)


def primary_category() -> Column:
    """Return a raw record's first category, or null if it is missing or empty."""
    return F.nullif(parsing.first_category(F.col("categories")), F.lit(""))


def product_links(feed: DataFrame) -> DataFrame:
    """Return the distinct ``(asin, relation, related_asin)`` links, excluding self-links."""
    relations = F.explode(parsing.parse_link_map(F.col("related"))).alias(
        "relation", "targets"
    )
    return (
        product_records(feed, "related")
        .select("asin", relations)
        .select(
            "asin",
            "relation",
            F.explode(F.array_distinct("targets")).alias("related_asin"),
        )
        .filter("asin <> related_asin")
    )


def links_with_flags(feed: DataFrame) -> DataFrame:
    """Flag whether each product link targets a catalogue product and whether it is mutual."""
    endpoints = ("asin", "related_asin")
    pair_window = Window.partitionBy(
        "relation", F.least(*endpoints), F.greatest(*endpoints)
    )
    flagged_links = product_links(feed).withColumn(
        "mutual", F.count("*").over(pair_window) == 2
    )
    listed = listed_products(feed).selectExpr("asin AS related_asin", "true AS listed")
    return lookup_join(flagged_links, listed, "related_asin").selectExpr(
        "asin",
        "relation",
        "related_asin",
        "listed IS NOT NULL AS in_catalogue",
        "mutual",
    )


def sales_rank_leaders(feed: DataFrame, facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best-selling products per sales rank category, with their review metrics."""
    entries = F.explode(parsing.parse_rank_map(F.col("salesrank")))
    ranks = product_records(feed, "salesrank").select(
        "asin", entries.alias("rank_category", "sales_rank")
    )
    top_products = get_top_k_per_group(
        ranks, ["rank_category"], ["sales_rank", "asin"], k
    )
    return top_products.join(
        ratings.aggregate_ratings(facts, "asin"), "asin", "left"
    ).select(
        "rank_category",
        "place",
        "asin",
        "sales_rank",
        F.zeroifnull("total_reviews").alias("total_reviews"),
        ratings.mean_rating().alias("avg_rating"),
    )


def category_tree(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate products, reviews and ratings by category node, counting a product once per node."""

    def expand_path(path: Column) -> Column:
        return F.transform(
            path,
            lambda _, index: F.struct(
                F.array_join(F.slice(path, 1, index + 1), " > ").alias("category_path"),
                (index + 1).alias("depth"),
            ),
        )

    paths = parsing.parse_category_paths(F.col("categories"))
    nodes = F.array_distinct(F.flatten(F.transform(paths, expand_path)))
    return (
        product_records(feed, "categories")
        .join(ratings.aggregate_ratings(facts, "asin"), "asin", "left")
        .select(F.inline(nodes), *ratings.TOTAL_COLUMNS)
        .groupBy("category_path", "depth")
        .agg(F.count("*").alias("product_count"), *ratings.sum_totals())
        .withColumn("avg_rating", ratings.mean_rating())
        .select(
            "category_path", "depth", "product_count", "total_reviews", "avg_rating"
        )
    )


def price_recovery(feed: DataFrame) -> DataFrame:
    """Compare each price as parsed in staging with one recovered from its digits and decimal points."""
    prices = feed.select(
        "record_id",
        parsing.parse_number(F.col("price")).alias("safe_price"),
        recover_price(F.col("price")).alias("clean_price"),
    )
    safe_price = F.col("safe_price")
    clean_price = F.col("clean_price")
    outcome = (
        F.when(safe_price == clean_price, "same")
        .when(safe_price.isNotNull(), "different")
        .when(clean_price > 0, "recovered")
        .otherwise("absent")
    )
    return prices.withColumn("outcome", outcome)


def brand_spellings(dimension: DataFrame) -> DataFrame:
    """Find brands with multiple spellings and map each to the spelling used by the most products."""
    spellings = (
        get_current_labels(dimension, "brand")
        .groupBy("brand")
        .agg(F.count("*").alias("product_count"))
        .withColumn("brand_key", text.normalize_label(F.col("brand")))
    )
    canonical_brands = (
        spellings.groupBy("brand_key")
        .agg(
            plurality_vote("brand", "product_count").alias("main_brand"),
            F.count("*").alias("ways"),
        )
        .filter("ways > 1 AND brand_key <> ''")
    )
    variants = lookup_join(spellings, canonical_brands, "brand_key", "inner")
    return variants.select("brand", "brand_key", "main_brand", "product_count")


def label_coverage(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count the reviews per month that cannot be attributed to a valid category or brand."""
    is_current = F.col("is_current")
    product_flags = dimension.groupBy("asin").agg(
        (~F.bool_or(is_current)).alias("closed_product"),
        F.bool_or(is_current & (F.col("category") == text.NOT_MAPPED)).alias(
            "unmapped_category"
        ),
        F.bool_or(is_current & text.is_placeholder(F.col("brand"))).alias(
            "placeholder_brand"
        ),
    )
    flag_columns = (
        "unknown_product",
        "closed_product",
        "unmapped_category",
        "placeholder_brand",
    )
    return (
        ratings.aggregate_ratings(
            facts, "asin", F.trunc("date_value", "month").alias("month")
        )
        .join(product_flags, "asin", "left")
        .withColumn("unknown_product", F.isnull("closed_product"))
        .groupBy("month")
        .agg(
            year_month(F.col("month")).alias("year_month"),
            F.sum("total_reviews").alias("total_reviews"),
            *(
                F.expr(f"sum(if({flag}, total_reviews, 0)) AS {flag}_reviews")
                for flag in flag_columns
            ),
        )
        .drop("month")
    )


def price_bands(
    dimension: DataFrame, facts: DataFrame, num_bands: int = 4
) -> DataFrame:
    """Aggregate ratings by exact price quantile band per category. Equal prices share a band."""
    offers = get_current_labels(dimension.filter("price > 0"), "category", "price")
    price_window = RangePartitionedWindow(["category"], ["price"])
    price_totals = price_window.split(
        lookup_join(offers, ratings.aggregate_ratings(facts, "asin"), "asin")
        .groupBy("category", "price")
        .agg(F.count("*").alias("offers"), *ratings.sum_totals())
    )
    offer_counts = price_totals.groupBy("category").agg(F.sum("offers").alias("size"))
    ranked = lookup_join(
        price_window.total_before(price_totals, F.col("offers"), "cheaper"),
        offer_counts,
        "category",
    )
    band = F.expr(f"int(({num_bands} * cheaper) DIV size) + 1 AS price_band")
    return ranked.groupBy("category", band).agg(
        F.sum("offers").alias("offer_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("total_reviews").alias("total_reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("fact_rows")).alias("avg_rating"),
    )
