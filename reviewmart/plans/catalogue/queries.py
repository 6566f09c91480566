"""Queries on the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.analytics import catalogue, networks
from reviewmart.model import RAW_PRODUCTS, STORED_FACTS, STORED_PRODUCTS
from reviewmart.sources.inputs import read, read_tables


def clean_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged prices with those recovered by keeping only digits and decimal points."""
    return catalogue.price_recovery(read(spark, data_dir, RAW_PRODUCTS))


def sales_rank_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each sales ranking, with their review metrics."""
    return catalogue.sales_rank_leaders(
        *read_tables(spark, data_dir, RAW_PRODUCTS, STORED_FACTS)
    )


def related_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product links, flagging whether each is reciprocal and its target is in the catalogue."""
    return catalogue.links_with_flags(read(spark, data_dir, RAW_PRODUCTS))


def category_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product, review and rating metrics for every node in the full category tree."""
    return catalogue.category_tree(
        *read_tables(spark, data_dir, RAW_PRODUCTS, STORED_FACTS)
    )


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a brand's metrics and map each to the most frequent one."""
    return catalogue.brand_spellings(read(spark, data_dir, STORED_PRODUCTS))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly reviews of products that are unknown, expired or have placeholder labels."""
    return catalogue.label_coverage(
        *read_tables(spark, data_dir, STORED_FACTS, STORED_PRODUCTS)
    )


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings into four price bands within each category."""
    return catalogue.price_bands(
        *read_tables(spark, data_dir, STORED_PRODUCTS, STORED_FACTS)
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the bought-together graph."""
    return networks.product_families(read(spark, data_dir, RAW_PRODUCTS))


def related_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the also-bought graph."""
    return networks.product_centrality(read(spark, data_dir, RAW_PRODUCTS))


def category_from_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer categories for unmapped products by label propagation over related-product links."""
    return networks.propose_categories(read(spark, data_dir, RAW_PRODUCTS))
