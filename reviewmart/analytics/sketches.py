"""Approximate analytics with mergeable sketches: a single pass that shuffles sketches, not rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions import dates
from reviewmart.model import BIGINT, REVIEW_FIELDS, REVIEW_KEYS
from reviewmart.operators.products import get_current_labels
from reviewmart.operators.skew import lookup_join
from reviewmart.sources.table import Table, required

# HyperLogLog with 2**13 registers has a standard error of about 1%.
_REGISTER_BITS = 13

# Blocked Bloom filter: all bits of a key share one 64-bit word. False positive rate is under 1%.
_BITS_PER_KEY = 14
_BITS_SET_PER_KEY = 6

PAIR_BLOOM_FILTER = Table(
    "stored_pair_filter",
    (
        required("word", BIGINT),
        required("bits", BIGINT),
        required("word_count", BIGINT),
    ),
)


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch. Values are hashed because it skips empty strings and rejects doubles."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def reviewer_reach(facts: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per category for each month and its trailing 12-month window."""
    trailing_year = Window.partitionBy("category").orderBy("month").rangeBetween(-11, 0)
    year_sketch = F.hll_union_agg("sketch").over(trailing_year)
    return (
        lookup_join(facts, get_current_labels(product_dim, "category"), "asin")
        .groupBy("category", dates.month_number(F.col("date_value")).alias("month"))
        .agg(_distinct_sketch("reviewerid").alias("sketch"))
        .select(
            dates.year_month(dates.month_start(F.col("month"))).alias("year_month"),
            "category",
            F.hll_sketch_estimate("sketch").alias("month_reviewers"),
            F.hll_sketch_estimate(year_sketch).alias("year_reviewers"),
        )
    )


def delivery_profile(
    feed: DataFrame, columns: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per delivery and column."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_estimate(_distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in columns
    )
    per_delivery = feed.groupBy("delivered_at").agg(
        F.array(*profiles).alias("profiles")
    )
    return per_delivery.select("delivered_at", F.inline("profiles"))


def price_quantiles(
    product_dim: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate current price percentiles per category, with rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "price", [pct / 100 for pct in percentiles], accuracy
    )
    price_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "prices")
    return (
        product_dim.filter("is_current AND price > 0")
        .groupBy("category")
        .agg(F.count("*").alias("price_count"), estimates.alias("prices"))
        .select("*", F.explode(price_by_percentile).alias("pct", "price"))
        .select("category", "pct", "price_count", "price")
    )


def hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002, shards: int = 64
) -> DataFrame:
    """Find heavy hitters: string column values that occur in at least ``min_share`` of the rows.

    Values below half of ``min_share`` are never returned. Each task builds a frequent-items sketch,
    and sketches are merged in ``shards`` groups so that no single task merges them all. A shard's
    estimation error and top-k truncation error are each under a tenth of ``min_share``, so a
    threshold of three quarters of ``min_share`` leaves a margin on both sides.
    """
    top_k = math.ceil(10 / min_share)
    max_tracked = math.ceil(35 / min_share)

    def aggregate_top_k(name: str) -> Column:
        top_k_sql = f"approx_top_k({name}, {top_k}, {max_tracked}) FILTER (WHERE {name} IS NOT NULL)"
        return F.struct(
            F.lit(name).alias("column_name"), F.expr(top_k_sql).alias("items")
        )

    return (
        df.withColumn("shard", F.pmod(F.spark_partition_id(), shards))
        .groupBy("shard")
        .agg(F.array(*map(aggregate_top_k, columns)).alias("lists"))
        .select(F.inline("lists"))
        .select("column_name", F.inline("items"))
        .groupBy("column_name", F.col("item").alias("key_value"))
        .agg(F.sum("count").alias("approx_rows"))
        .filter(
            F.col("approx_rows") >= df.agg(F.count("*")).scalar() * (0.75 * min_share)
        )
    )


def _with_bloom_position(pairs: DataFrame, word_count: int) -> DataFrame:
    """Add the Bloom filter ``word`` index and bit ``mask`` for each reviewer-product pair."""
    positions = (
        f"int(shiftright(draws, {6 * n}) & 63)" for n in range(_BITS_SET_PER_KEY)
    )
    bits = (f"shiftleft(1L, {position})" for position in positions)
    hashes = {
        "word": F.pmod(F.xxhash64(*REVIEW_KEYS), word_count),
        "draws": F.xxhash64(*REVIEW_KEYS, F.lit("mask")),
    }
    return pairs.withColumns(hashes).withColumn("mask", F.expr(" | ".join(bits)))


def build_pair_bloom_filter(facts: DataFrame) -> DataFrame:
    """Build a Bloom filter of the stored reviewer-product pairs, using about three bytes per pair.

    The filter is a table of 64-bit words rather than one object, so it can scale past one machine.
    """
    word_count = facts.count() * _BITS_PER_KEY // 64 + 1
    return (
        _with_bloom_position(facts, word_count)
        .groupBy("word")
        .agg(
            F.bit_or("mask").alias("bits"),
            F.lit(word_count).cast("bigint").alias("word_count"),
        )
    )


def probe_pair_bloom_filter(feed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the feed's distinct pairs; ``maybe_stored`` is false only for definitely new pairs."""
    first_row = bloom_filter.first()
    pairs = feed.select(*REVIEW_KEYS).dropna().distinct()
    return (
        _with_bloom_position(pairs, first_row.word_count if first_row else 1)
        .join(bloom_filter, "word", "left")
        .selectExpr(*REVIEW_KEYS, "(bits & mask) <=> mask AS maybe_stored")
    )
